"""A lasting archive of tag counts per minute, hour and day, kept up by a stream.

Each micro-batch adds the counts of its own rows, so posts are read once, may come
in any order, and need not be kept. Counts of many batches are added up when their
files are merged, which keeps the archive about as large as its distinct rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwave import DEFAULT_TOP_K
from tagwave.functions.time import epoch_seconds
from tagwave.operators.counts import tag_occurrences
from tagwave.operators.ranking import by_count, top_k
from tagwave.streaming.live import MERGE_EVERY
from tagwave.streaming.tables import merge_batches, read_table, write_batch

GRAINS = (60, 3600, 86_400)
KEYS = ["grain_s", "bucket_start", "lang", "tag"]


def grain_counts(posts: DataFrame) -> DataFrame:
    """``grain_s, bucket_start, lang, tag, cnt`` of ``posts`` for every grain; buckets are aligned to the epoch."""
    seconds = epoch_seconds("received_at")
    minutes = (tag_occurrences(posts).groupBy((seconds - F.pmod(seconds, F.lit(GRAINS[0]))).alias("minute"), "lang", "tag")
               .agg(F.count(F.lit(1)).alias("cnt")))
    grains = minutes.select(F.explode(F.array(*[F.lit(g) for g in GRAINS])).alias("grain_s"), "minute", "lang", "tag", "cnt")
    return added_up(grains.withColumn("bucket_start", F.col("minute") - F.pmod("minute", "grain_s")))


def added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.sum("cnt").cast("long").alias("cnt"))


@dataclass
class ArchiveWriter:
    """``foreachBatch`` step: add the counts of a micro-batch to the archive at ``path``."""

    path: str
    merge_every: int = MERGE_EVERY

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(grain_counts(batch), self.path, batch_id)
        if batch_id % self.merge_every == self.merge_every - 1:
            merge_batches(batch.sparkSession, self.path, added_up)


def start_archive(posts: DataFrame, path: str, checkpoint_dir: str, trigger: dict | None = None,
                  merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the archive at ``path`` up to date with a post stream, once a minute by default."""
    return (posts.writeStream.foreachBatch(ArchiveWriter(path, merge_every)).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": f"{GRAINS[0]} seconds"})).start())


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``grain_s, bucket_start, lang, tag, cnt``, one row per bucket, language and tag."""
    return added_up(read_table(spark, path))


def archived_top_tags(archive: DataFrame, grain_s: int, start: int, end: int, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``bucket_start, rank, tag, cnt``: the top ``k`` tags of each bucket of a grain in [start, end), in epoch seconds."""
    buckets = archive.where((F.col("grain_s") == grain_s) & (F.col("bucket_start") >= start) & (F.col("bucket_start") < end))
    totals = buckets.groupBy("bucket_start", "tag").agg(F.sum("cnt").alias("cnt"))
    return top_k(totals, ["bucket_start"], by_count(), k).select("bucket_start", "rank", "tag", "cnt")
