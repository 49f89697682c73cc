"""Streaming sources: stored post files, the raw line feed, and clock heartbeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.sources.tables import FEED_SCHEMA, TWEETS_SCHEMA


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, so the file source accepts a single file as well."""
    path = path.rstrip("/")
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]" if last.isalnum() else path


def read_post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the post rows of Parquet files under ``path`` with the declared schema.

    Files are taken in modification-time order; new files are picked up once.
    """
    reader = spark.readStream.schema(TWEETS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw feed lines (``received_at, value``) of Parquet files under ``path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def heartbeats(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Untagged post-shaped rows stamped with the current time, one per second.

    Unioned with a live post stream, they move the arrival-time watermark on
    while the feed is quiet, so windows close and empty ticks are published.
    """
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return rate.select(
        F.lit(None).cast("long").alias("tweet_id"), F.col("timestamp").alias("received_at"),
        F.col("timestamp").alias("created_at"), F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("long").alias("retweet_of"))
