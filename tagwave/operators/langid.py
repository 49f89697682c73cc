"""Language identification learned from the feed itself.

A multinomial naive Bayes model over the words and character trigrams of the
text (links, mentions, hashtags and digits removed, lower-cased) is trained on
posts whose language code is trusted, meaning it has a display name. It then
assigns a code to posts whose language is null, 'und' or unknown. Words and
trigrams are hashed into a fixed number of features, so the model has a fixed size
per language, however large the vocabulary, and is always broadcast.

Training counts n-grams per (language, n-gram). Scoring adds up, per language, the
log-likelihood gains of a post's n-grams over unseen ones and the language's baseline
(prior plus unseen n-grams). Posts are scored one by one as they stream through a task,
so its memory holds the model and one batch, however many posts there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwave.operators.languages import bounded_broadcast, name_table
from tagwave.operators.posts import dedup_feed
from tagwave.session import stored

# Additive smoothing of n-gram counts.
SMOOTHING = 0.5
MAX_NGRAM = 3
# Hashed features: the model has at most so many rows per named language.
FEATURES = 1 << 15

_NOISE = r"https?://\S+|@\w+|#\S+|[0-9]+"


def clean_text(text: Column) -> Column:
    """Lower-cased text without links, mentions, hashtags and digits, blanks collapsed."""
    stripped = F.regexp_replace(F.lower(text), _NOISE, " ")
    return F.trim(F.regexp_replace(stripped, r"\s+", " "))


def _word_features(word: Column, n: int = MAX_NGRAM) -> Column:
    """The features of a word: itself, prefixed ``w:``, and the character n-grams of the blank-padded word."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    count = F.greatest(F.length(padded) - F.lit(n - 1), F.lit(1))
    grams = F.transform(F.sequence(F.lit(1), count), lambda i: F.substring(padded, i, n))
    return F.concat(F.array(F.concat(F.lit("w:"), word)), grams)


def _hashed(feature: Column) -> Column:
    return F.pmod(F.xxhash64(feature), F.lit(FEATURES)).cast("int")


def _features(df: DataFrame, *carry: str, n: int = MAX_NGRAM) -> DataFrame:
    """One row per feature occurrence, with its hash below FEATURES.

    Words are exploded first, so each word's n-grams come from one flat
    expression rather than a lambda nested in a lambda.
    """
    words = (df.select(*carry, F.explode(F.split(clean_text(F.col("text")), " ")).alias("_w"))
             .where(F.col("_w") != F.lit("")))
    return words.select(*carry, F.explode(_word_features(F.col("_w"), n)).alias("gram")).withColumn("gram", _hashed(F.col("gram")))


def feature_list(text: Column) -> Column:
    """The hashed features of a whole text in one array; empty or null for a text without words."""
    words = F.filter(F.split(clean_text(text), " "), lambda w: w != F.lit(""))
    return F.transform(F.flatten(F.transform(words, lambda w: _word_features(w))), _hashed)


def feature_count(text: Column) -> Column:
    """Number of feature occurrences of a text, without generating them.

    Each word gives itself plus one trigram per character of the word (the
    word is padded by one blank on each side), and the cleaned text separates
    words by single blanks, so the total is ``length(cleaned) + 1`` for a
    non-empty text and 0 otherwise.
    """
    cleaned = clean_text(text)
    return F.when(F.length(cleaned) > 0, F.length(cleaned) + 1).otherwise(F.lit(0)).cast("long")


def post_ngrams(posts: DataFrame, key: str = "post_key") -> DataFrame:
    """``key, gram, n``: feature counts per post."""
    return _features(posts, key).groupBy(key, "gram").agg(F.count(F.lit(1)).alias("n"))


def train(labelled: DataFrame, alpha: float = SMOOTHING) -> tuple[DataFrame, DataFrame]:
    """Fit the model on ``lang, text`` rows.

    Returns ``(gains, langs)``: ``gains`` holds ``gram, lang, gain`` with
    gain = log((count + alpha) / alpha); ``langs`` holds per language the
    log prior and the log-probability of an unseen n-gram. Both derive from
    one stored table of n-gram counts per language, so the texts are read once.
    """
    grams = stored(_features(labelled, "lang").groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("c")), "language-features")
    per_lang = grams.groupBy("lang").agg(F.sum("c").alias("total"))
    posts_per_lang = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    all_docs = posts_per_lang.agg(F.sum("docs").alias("all_docs"))
    # Per-language and one-row tables joined on a constant key, never on posts.
    langs = stored(
        posts_per_lang.join(per_lang, "lang").withColumn("_k", F.lit(1)).join(all_docs.withColumn("_k", F.lit(1)), "_k")
        .select("lang", F.log(F.col("docs") / F.col("all_docs")).alias("log_prior"),
                F.log(F.lit(alpha) / (F.col("total") + F.lit(alpha * FEATURES))).alias("log_unseen")), "languages")
    gains = grams.select("gram", "lang", F.log((F.col("c") + F.lit(alpha)) / F.lit(alpha)).alias("gain"))
    return gains, langs


def detect(posts: DataFrame, gains: DataFrame, langs: DataFrame, key: str = "post_key") -> DataFrame:
    """``key, detected_lang``: the most likely language of each post with any n-gram.

    ``posts`` holds one row per key. Equal scores go to the language last in code-point order.
    """
    # The model as one table of FEATURES gains per language that occurs in the labelled posts.
    summary = sorted(langs.collect(), key=lambda r: r["lang"], reverse=True)
    place = {r["lang"]: i for i, r in enumerate(summary)}
    prior = np.array([r["log_prior"] for r in summary])
    unseen = np.array([r["log_unseen"] for r in summary])
    model = np.zeros((FEATURES, len(summary)))
    learnt = gains.select("gram", "lang", "gain").toArrow()
    codes = learnt["lang"].combine_chunks().dictionary_encode()
    columns = np.array([place[lang] for lang in codes.dictionary.to_pylist()], dtype=int)
    if len(columns):
        model[learnt["gram"].to_numpy(), columns[codes.indices.to_numpy()]] = learnt["gain"].to_numpy()

    def likeliest(features: np.ndarray) -> str | None:
        if not len(features) or not summary:
            return None
        scores = prior + len(features) * unseen + model[features].sum(axis=0)
        return names[int(scores.argmax())]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, ends = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
            found = [likeliest(features[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=[key, "detected_lang"])

    names = list(place)
    schema = T.StructType([posts.schema[key], T.StructField("detected_lang", T.StringType())])
    return (posts.select(key, feature_list(F.col("text")).alias("features")).mapInArrow(score, schema)
            .where(F.col("detected_lang").isNotNull()))


def trusted_and_unresolved(posts: DataFrame, lang_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts into trusted (named code) and unresolved (null, 'und' or unknown) rows."""
    names = bounded_broadcast(name_table(lang_names).select("lang"))
    trusted = posts.join(names, "lang", "left_semi")
    unresolved = posts.join(names, "lang", "left_anti")
    return trusted, unresolved


def assign_languages(posts: DataFrame, lang_names: DataFrame) -> DataFrame:
    """Detected codes for posts whose lang is null, 'und' or unknown.

    Output: ``tweet_id, received_at, lang, detected_lang``; one row per such
    row of the feed, detected_lang null when the text has no usable characters.
    Training and detection use the first delivery of each post.
    """
    keyed = posts.withColumn("post_key", F.col("tweet_id"))
    trusted, unresolved = trusted_and_unresolved(keyed, lang_names)
    gains, langs = train(dedup_feed(trusted).select("lang", "text"))
    targets = dedup_feed(unresolved).select(F.col("tweet_id").alias("post_key"), "text")
    detected = detect(targets, gains, langs)
    return (unresolved.join(detected, "post_key", "left")
            .select("tweet_id", "received_at", "lang", "detected_lang"))
