"""Batch replay of the live job over stored posts, written as a table.

One row per tick: ``window_end``, the global and per-language payloads, and the
idle flag. Both rankings share one tag extraction and one pane aggregation, and
the tick table needs only a min/max scan of ``received_at``. Each run writes
a new version of the table and readers see the latest one, so a rerun over
the same input replaces the table's rows without deleting earlier files.
"""

from __future__ import annotations

import time
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave import DEFAULT_SLIDE_SECONDS, DEFAULT_TOP_K, DEFAULT_WINDOW_SECONDS
from tagwave.operators import counts, monitor, payloads, ranking
from tagwave.session import checkpoint_root
from tagwave.sources.tables import read_tweets


def trending_boards(posts: DataFrame, window: int = DEFAULT_WINDOW_SECONDS,
                    slide: int = DEFAULT_SLIDE_SECONDS, k: int = DEFAULT_TOP_K,
                    max_empty: int = 3) -> DataFrame:
    """``window_end, top_tags, top_tags_by_lang, tripped`` for every tick of ``posts``."""
    by_lang = counts.lang_tag_counts(posts, window, slide)
    global_counts = counts.global_from_lang_counts(by_lang)
    top_global = ranking.top_tags(global_counts, k)
    top_by_lang = ranking.top_tags_by_lang(by_lang, k)
    ticks = monitor.tick_range(posts, window, slide)
    totals = global_counts.groupBy("window_end").agg(F.sum("cnt").alias("n_tags"))
    tick_rows = (monitor.ticks_with(ticks, totals, ["n_tags"])
                 .withColumn("is_empty", F.col("n_tags") == 0))
    idle = monitor.idle_trip(tick_rows, max_empty)
    g = payloads.global_payloads(top_global).withColumnRenamed("payload", "top_tags")
    lp = payloads.lang_payloads(top_by_lang).withColumnRenamed("payload", "top_tags_by_lang")
    return (idle.join(g, "window_end", "left").join(lp, "window_end", "left")
            .select("window_end",
                    F.coalesce("top_tags", F.lit(payloads.EMPTY_PAYLOAD)).alias("top_tags"),
                    F.coalesce("top_tags_by_lang", F.lit(payloads.EMPTY_PAYLOAD)).alias("top_tags_by_lang"),
                    "tripped"))


def write_trending_boards(posts: DataFrame, out_path: str, **params) -> str:
    """Compute the boards and write them as a new version of the table at ``out_path``.

    Each run adds a folder ``versions/version=T`` (T increases with time), then
    a row to the table ``finished``, and deletes nothing. Readers take the
    latest finished version, so a rerun over the same input replaces the
    table's rows, and a run that failed or is under way is not seen. Returns the
    folder written.
    """
    version = time.time_ns()
    target = f"{out_path.rstrip('/')}/versions/version={version}"
    trending_boards(posts, **params).write.mode("errorifexists").parquet(target)
    posts.sparkSession.range(version, version + 1).withColumnRenamed("id", "version").write.mode("append").parquet(
        f"{out_path.rstrip('/')}/finished")
    return target


def read_trending_boards(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest finished version of the boards table at ``out_path``."""
    latest = spark.read.parquet(f"{out_path.rstrip('/')}/finished").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{out_path.rstrip('/')}/versions/version={latest}")


def backfill_trending_boards(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Replay ``data_dir``'s posts into the boards table and return the table.

    Without ``out_path`` each input folder has a table of its own under the
    session's checkpoint folder.
    """
    target = out_path or f"{checkpoint_root(spark)}/trending_boards-{zlib.crc32(data_dir.encode()):08x}"
    write_trending_boards(read_tweets(spark, data_dir), target)
    return read_trending_boards(spark, target)
