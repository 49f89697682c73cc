"""Language detection: held-out accuracy on posts with a trusted code."""

from pyspark.sql import functions as F

from helpers import data_dir
from tagwave.operators import langid
from tagwave.sources.tables import read_lang_names, read_tweets


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    posts = read_tweets(spark, folder).dropDuplicates(["tweet_id"]).withColumn("post_key", F.col("tweet_id"))
    trusted, _ = langid.trusted_and_unresolved(posts, read_lang_names(spark, folder))
    held = F.pmod(F.xxhash64("tweet_id"), F.lit(5)) == 0
    gains, langs = langid.train(trusted.where(~held).select("post_key", "lang", "text"))
    test = trusted.where(held)
    pred = langid.detect(test.select("post_key", "text"), gains, langs)
    scored = test.join(pred, "post_key").agg(
        F.avg((F.col("lang") == F.col("detected_lang")).cast("double")).alias("acc"),
        F.count(F.lit(1)).alias("n")).first()
    majority = test.groupBy("lang").count().agg(F.max("count")).first()[0] / test.count()
    assert scored["n"] > 500
    assert scored["acc"] >= 0.95 and scored["acc"] > majority + 0.3


def test_assigns_only_unresolved_rows(spark):
    folder = data_dir("odd")
    out = langid.assign_languages(read_tweets(spark, folder), read_lang_names(spark, folder))
    names = {r.lang for r in read_lang_names(spark, folder).collect()}
    rows = out.collect()
    assert rows and all(r.lang is None or r.lang not in names for r in rows)
    assert all(r.detected_lang is None or r.detected_lang in names for r in rows)
    expected = read_tweets(spark, folder).where(
        F.col("lang").isNull() | ~F.col("lang").isin(*names)).count()
    assert len(rows) == expected


def test_feature_count_matches_features(spark):
    # Made-up texts covering links, mentions, tags, digits, blanks and scripts.
    texts = ["Hello World", "  a  b\tc ", "", None, "#tag @user http://x.y/z 123", "éte à Paris",
             "東京 タワー", "x", "mixed #a words\nand lines"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_key long, text string")
    counted = {r.post_key: r.n for r in langid.post_ngrams(df).groupBy("post_key").agg(F.sum("n").alias("n")).collect()}
    formula = {r.post_key: r.g for r in df.select("post_key", langid.feature_count(F.col("text")).alias("g")).collect()}
    for key, g in formula.items():
        assert counted.get(key, 0) == g


def test_feature_list_is_the_features_of_the_text(spark):
    # Made-up texts.
    df = spark.createDataFrame([(1, "Hello  hello #tag World 12"), (2, "éte 東京 タワー x"), (3, "#only @tags"), (4, None)], "post_key long, text string")
    listed = df.select("post_key", F.explode(langid.feature_list(F.col("text"))).alias("gram")).groupBy("post_key", "gram").count()
    assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, langid.post_ngrams(df).collect()))


def test_scoring_keeps_no_posts_in_memory(spark):
    labelled = spark.createDataFrame([("en", "the cat and the dog"), ("de", "der hund und die katze")], "lang string, text string")
    gains, langs = langid.train(labelled)
    posts = spark.createDataFrame([(1, "the dog"), (2, "die katze"), (3, "#cat"), (4, None)], "post_key long, text string")
    found = langid.detect(posts, gains, langs)
    assert {r.post_key: r.detected_lang for r in found.collect()} == {1: "en", 2: "de"}
    # Sorting, joining or grouping n-grams would hold a whole partition's posts at once.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Aggregate", "Sort", "Exchange", "Join"))
