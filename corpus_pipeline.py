"""Turn raw documents into token files for training, in five stages.

Each stage is a function of (spark, docs, data_dir) that gets all documents the
stage before kept. ``run`` writes every stage's result to the shared work folder
and reads it back, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.llm import decontaminate, mixing, near_duplicates, quality, token_files
from tagwave.llm.queries import word_tokenizer
from tagwave.llm.tables import ship_package
from tagwave.session import new_work_dir
from tagwave.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    originals = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    model = quality.train(originals, spark.read.parquet(table_path(data_dir, "labels")))
    return quality.judge_quality(docs, model).where("accepted").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with benchmark passages."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat the documents of small sources, up to twice, for a more even mixture, and give the order to train in."""
    return mixing.mix_sources(docs, max_repeats=2.0).select(*docs.columns, "mix_position")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files in the order of the mixture; return each document's place and checksum as read back from them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_tokens(docs, path, word_tokenizer(), order="mix_position")
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
    ("token-ID output", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    work = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{work}/stage-{number}")
        docs = spark.read.parquet(f"{work}/stage-{number}")
    return docs
