"""Judge documents by a text classifier and by what else their site publishes.

A logistic model scores each text from hashed words and its typography. Every
document is then scored again in the light of its site: the mean score of each
host, and of each path on it, is shrunk towards the level above, the more so
the fewer documents it has and the less sites differ at all (empirical Bayes).
A sparse site thus stays near the global mean, and a large site with little but
junk pulls down its doubtful documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwave.llm.tables import release_memory
from tagwave.llm.textscan import WordScanner, text_slices

SCANNER = WordScanner(lambda b: b >= 128 or chr(b).isalpha())
WORD_BITS = 18
# Shares of these bytes in the text, and of upper case among letters, tell tables, shouting and noise from prose.
BYTE_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "|", "!", "#$%&*@^~<>{}[]\\=+_", ".,;:", "\n", " "]
N_STYLE = len(BYTE_CLASSES) + 5
SITE_TRUST = 0.5
MIN_DOCS, WORD_DECAY = 10, 2e-5


class Model(NamedTuple):
    words: np.ndarray
    style: np.ndarray
    bias: float
    mean: np.ndarray
    deviation: np.ndarray


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: the buckets of its distinct words, and its style figures."""
    classes = np.zeros(256, np.int64)
    for i, chars in enumerate(BYTE_CLASSES, 1):
        classes[np.frombuffer(chars.encode(), np.uint8)] = i
    for _, data, offsets in text_slices(column):
        words = SCANNER.scan(data, offsets)
        kinds, buckets = classes[data], (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)
        sizes = words.ends - words.starts
        for a, b, first, last in zip(offsets[:-1], offsets[1:], words.first[:-1], words.first[1:]):
            distinct, n_bytes, n_words = np.unique(buckets[first:last]), max(1, b - a), max(1, last - first)
            shares = np.bincount(kinds[a:b], minlength=len(BYTE_CLASSES) + 1)[1:] / n_bytes
            same_next = np.count_nonzero(buckets[first + 1:last] == buckets[first:last - 1]) / n_words
            letters = sizes[first:last].sum()
            yield distinct, np.array([*shares, len(distinct) / n_words ** 0.8, same_next, letters / n_words / 10,
                                      np.log1p(n_words) / 10, shares[0] * n_bytes / max(1, letters)], np.float32)


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, rounds: int = 300) -> Model:
    """Fit the classifier on up to ``sample`` labelled documents, chosen by a hash of doc_id.

    A document counts as good if its quality label is 1 and it isn't toxic.
    Labels that are null are left out. Only word buckets and style figures of
    the sample reach the driver.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good")
    chosen = labels.where("quality is not null").select("doc_id", good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(w.tobytes(), s.tobytes()) for w, s in features(batch.column("text"))]
            columns = list(zip(*rows)) or [(), ()]
            yield pa.RecordBatch.from_arrays([batch.column("good"), *[pa.array(c, pa.binary()) for c in columns]],
                                             names=["good", "words", "style"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good")
    rows = labelled.mapInArrow(extract, "good int, words binary, style binary").toArrow()
    if not rows.num_rows:
        return Model(np.zeros(1 << WORD_BITS, np.float32), np.zeros(2 * N_STYLE), 0.0, np.zeros(N_STYLE), np.ones(N_STYLE))
    y = rows["good"].to_numpy()
    words = [np.frombuffer(w, np.int32) for w in rows["words"].to_pylist()]
    return _fit(words, np.stack([np.frombuffer(s, np.float32) for s in rows["style"].to_pylist()]), y, rounds)


def _fit(words: list[np.ndarray], style: np.ndarray, y: np.ndarray, rounds: int) -> Model:
    """Logistic regression by Adam over all rows; words of fewer than MIN_DOCS texts carry no weight."""
    mean, deviation = style.mean(0), style.std(0) + 1e-3
    x = np.hstack([_shape(style, mean, deviation), np.ones((len(style), 1))])
    row, bucket = np.repeat(np.arange(len(words)), [len(w) for w in words]), np.concatenate(words)
    common = np.bincount(bucket, minlength=1 << WORD_BITS) >= MIN_DOCS
    row, bucket = row[common[bucket]], bucket[common[bucket]]
    used, column = np.unique(bucket, return_inverse=True)
    size = len(used) + x.shape[1]
    weights, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    decay = np.concatenate([np.full(len(used), WORD_DECAY), np.full(x.shape[1], 1e-5)])
    for step in range(1, rounds + 1):
        margin = np.bincount(row, weights[column], len(words)) + x @ weights[len(used):]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
        gradient = np.concatenate([np.bincount(column, error[row], len(used)), error @ x]) + decay * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    table = np.zeros(1 << WORD_BITS, np.float32)
    table[used] = weights[:len(used)]
    return Model(table, weights[len(used):-1], float(weights[-1]), mean, deviation)


def _shape(style: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """Standardised style figures and their squares, so that both extremes can count against a text."""
    x = np.clip((style - mean) / deviation, -5, 5)
    return np.hstack([x, x * x])


def scores(model: Model, column: pa.Array) -> np.ndarray:
    """Log-odds that each text is good."""
    rows = [(model.words[words].sum(), style) for words, style in features(column)]
    if not rows:
        return np.empty(0)
    style = _shape(np.stack([s for _, s in rows]), model.mean, model.deviation) @ model.style
    return np.clip(np.array([w for w, _ in rows]) + style + model.bias, -30, 30)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``text_score``, the classifier's log-odds that the text is good."""
    from pyspark.sql import types as T

    docs = docs.drop("text_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores(shared.value, batch.column("text")), pa.float64())],
                                             names=[*batch.schema.names, "text_score"])
        release_memory()

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("text_score", T.DoubleType())]))


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def site_posteriors(scored: DataFrame, host: str, path: str) -> DataFrame:
    """Per host and path: the share of good documents, shrunk towards the host, and the host's towards all.

    The weight of the upper level, in documents, is estimated from how much the
    means of the groups differ beyond chance.
    """
    p = 1 / (1 + F.exp(-F.col("text_score")))
    paths = scored.groupBy(F.col(host).alias("host"), F.col(path).alias("path")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(p).alias("good"), F.sum(p * p).alias("squares"))
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "good", "squares")])

    def prior_size(groups: DataFrame) -> float:
        """Within-group variance over between-group variance, in documents; many if groups don't differ."""
        mean = F.col("good") / F.col("n")
        t = groups.agg(F.sum("n"), F.sum("good"), F.sum(F.col("squares") - mean * F.col("good")), F.count(F.lit(1)),
                       F.sum(F.col("n") * mean * mean), F.sum(F.col("n") * F.col("n"))).first()
        n, good, within, k, spread, n_squares = (float(v or 0) for v in t)
        if k < 2 or n <= k:
            return 1e6
        within /= n - k
        between = (spread - good * good / n - (k - 1) * within) / (n - n_squares / n)
        return float(np.clip(within / between, 1, 1e6)) if between > 0 else 1e6

    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    prior = F.lit(float(total if total is not None else 0.5))
    k_host, k_path = prior_size(hosts), prior_size(paths)
    by_host = hosts.select("host", ((F.col("good") + k_host * prior) / (F.col("n") + k_host)).alias("host_share"))
    p, h = paths.alias("p"), by_host.alias("h")
    share = (F.col("good") + k_path * F.col("host_share")) / (F.col("n") + k_path)
    return p.join(h, F.col("p.host").eqNullSafe(F.col("h.host"))).select(
        "p.host", "path", "host_share", share.alias("path_share"), (_logit(share) - _logit(prior)).alias("site_evidence"))


def judge_quality(docs: DataFrame, model: Model, host: str = "source", path: str = "lang", threshold: float = 0.0) -> DataFrame:
    """``docs`` with text_score, host_share, path_share, quality_score and accepted.

    ``quality_score`` adds the site's evidence, at half weight, to the text's
    log-odds; documents at or above ``threshold`` are accepted. Null hosts and
    paths are groups of their own; null and empty texts are scored as texts
    without words, and repeated rows are judged alike. Columns of ``docs`` with
    the output names are replaced.
    """
    docs = docs.drop("text_score", "host_share", "path_share", "quality_score", "accepted")
    scored = score_documents(docs, model)
    sites = site_posteriors(score_documents(docs.select("text", *dict.fromkeys([host, path])), model), host, path)
    d, s = scored.alias("d"), sites.alias("s")
    joined = d.join(s, F.col(f"d.{host}").eqNullSafe(F.col("s.host")) & F.col(f"d.{path}").eqNullSafe(F.col("s.path")))
    score = F.col("d.text_score") + SITE_TRUST * F.col("s.site_evidence")
    return joined.select("d.*", "s.host_share", "s.path_share", score.alias("quality_score"), (score >= threshold).alias("accepted"))
