"""Operators on tables whose columns have the names they use themselves, and on rows without an id. All texts are made up."""

from pyspark.sql import functions as F

from tagwave.llm import decontaminate, licenses, mixing, near_duplicates, neighbours, quality, url_filter


def test_urls(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id int, url string").selectExpr("*", "1 as best", "2 as rule", "3 as u", "4 as h")
    row = url_filter.judge_urls(pages, url_filter.rules_table(spark, [("com", "/", "block")])).first()
    assert (row.best, row.u, row.rule, row.verdict) == (1, 3, "com/", "block")


def test_mixing(spark):
    docs = spark.createDataFrame([(None, f"some words {i}", "big" if i % 3 else "small") for i in range(90)], "doc_id long, text string, source string")
    odd = docs.selectExpr("*", "1 as copies", "2 as full", "3 as cut", "4 as passes")
    got = mixing.mix_sources(odd, max_repeats=2.0)
    assert got.where("copies = 1 and full = 2 and cut = 3 and passes = 4").count() == got.count()
    assert got.select("text").distinct().count() == 90
    plain = mixing.mix_sources(docs.withColumn("doc_id", F.monotonically_increasing_id()), max_repeats=2.0)
    assert abs(got.count() - plain.count()) <= 1


def test_quality(spark):
    docs = spark.createDataFrame([(i, "good words here" if i % 2 else "bad spam spam", "s", "en") for i in range(60)] + [(None, None, None, None)],
                                 "doc_id long, text string, source string, lang string")
    labels = docs.where("doc_id is not null").selectExpr("doc_id", "cast(doc_id % 2 as int) as quality", "0 as toxic")
    odd = docs.selectExpr("*", "1 as site_evidence", "2 as host", "3 as s")
    got = quality.judge_quality(odd, quality.train(docs, labels))
    assert got.count() == 61 and got.where("site_evidence = 1 and host = 2").count() == 61


def test_licenses_without_id(spark):
    docs = spark.createDataFrame([(None, "SPDX-License-Identifier: MIT"), (None, "x"), (1, "x")], "doc_id long, text string")
    known = spark.createDataFrame([("MIT", "SPDX-License-Identifier: MIT")], "license string, text string")
    assert {r.doc_id: r.licenses for r in licenses.scan_licenses(docs, known).collect()} == {None: ["MIT"], 1: []}


def test_vectors_of_another_length_come_first(spark):
    rows = [(0, [1.0, 2.0, 3.0]), *[(i, [float(i), 1.0]) for i in range(1, 6)]]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1), F.col("vec_id") == 1, k=2)
    assert [(r.vec_id, r.score) for r in got.orderBy("rank").collect()] == [(2, 1.0), (3, 2.0)]


def test_keys_of_texts_and_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "x y z")], "doc_id long, text string").selectExpr("*", "doc_id as row_key", "doc_id as text_key")
    kept = near_duplicates.first_of_each_group(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id, r.row_key) for r in kept.collect()) == [(1, 1), (3, 3)]
    benchmark = spark.createDataFrame([(1, "b c d"), (2, "q r s"), (3, "x y z")], "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark, n=3, max_grams=1)
    assert {r.text_key: r.found.n_hit for r in found.collect()} == {1: 3, 2: 3, 3: 3}
