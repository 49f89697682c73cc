"""Streaming jobs that read the stored tables directly as file streams.

Each function starts the stream over the table, lets it process everything
available (``availableNow``), and returns the table it wrote. The work folder
comes from the session's checkpoint setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwave.session import new_work_dir
from tagwave.sources.tables import table_path
from tagwave.streaming import jobs as stream
from tagwave.streaming import withdrawals
from tagwave.streaming.source import read_feed_stream, read_post_stream


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``tweets`` delivered through a file stream with the declared schema."""
    work = new_work_dir(spark, "stream_source")
    q = stream.start_copy(read_post_stream(spark, table_path(data_dir, "tweets")),
                          f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def ingest_tweet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed post table written by streaming the raw feed; rejects go to ``rejects``."""
    work = new_work_dir(spark, "ingest_tweet_feed")
    q = stream.start_feed_ingest(read_feed_stream(spark, table_path(data_dir, "tweet_feed")),
                                 f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return stream.read_ingested(spark, f"{work}/out", "posts")


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts of the raw feed that no delete notice withdraws."""
    work = new_work_dir(spark, "apply_delete_notices")
    withdrawals.start_post_keeping(read_feed_stream(spark, table_path(data_dir, "tweet_feed")),
                                   f"{work}/out", f"{work}/checkpoint", stream.REPLAY).awaitTermination()
    withdrawals.purge(spark, f"{work}/out")
    return withdrawals.read_kept_posts(spark, f"{work}/out")
