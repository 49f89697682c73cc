"""The training-data operators applied to stored tables, one function per report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.llm import (decontaminate, licenses, mixing, near_duplicates, neighbours, passages, quality, shards, token_files,
                         url_filter, wrappers)
from tagwave.llm.tables import read
from tagwave.session import new_work_dir

URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def word_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it lies inside passages of benchmark items, and which items."""
    return decontaminate.contamination_report(read(spark, data_dir, "documents", "doc_id", "text"),
                                              read(spark, data_dir, "benchmark", "item_id", "text"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for 24 shards of nearly equal bytes."""
    return shards.assign_shards(read(spark, data_dir, "documents", "doc_id", "text", "lang", "source"), 24)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url may be used, and the rule that says so."""
    return url_filter.judge_urls(read(spark, data_dir, "pages", "page_id", "url"),
                                 url_filter.rules_table(spark, URL_RULES)).drop("url")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier score, site evidence and verdict for every document."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    model = quality.train(docs, read(spark, data_dir, "labels", "doc_id", "quality", "toxic"))
    return quality.judge_quality(docs, model).drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.scan_licenses(read(spark, data_dir, "documents", "doc_id", "text"), licenses.known_texts(spark))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents, with small sources repeated up to twice."""
    return mixing.mix_sources(read(spark, data_dir, "documents", "doc_id", "text", "source"), max_repeats=2.0).drop("text")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's position and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_tokens(read(spark, data_dir, "documents", "doc_id", "text"), path, word_tokenizer())
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and markup."""
    articles = wrappers.extract_text(read(spark, data_dir, "pages", "page_id", "url", "html"))
    return articles.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest(read(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 100 == 0)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur again, and a digest of the words left."""
    cut = passages.without_repeats(read(spark, data_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
