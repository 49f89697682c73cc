"""Other streaming jobs: pass-through source, closed-window counts, event-time
counts with late-row dropping, and ingestion of the raw line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwave import DEFAULT_SLIDE_SECONDS, DEFAULT_WINDOW_SECONDS
from tagwave.sources import feed
from tagwave.streaming.tables import read_table, write_batch
from tagwave.streaming.windows import LANDING_SECONDS, WindowCounter

REPLAY = {"availableNow": True}


def _file_sink(df: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    """Append to a Parquet folder; the sink's log makes each batch land exactly once."""
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", out_path).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or REPLAY)).start())


def start_copy(posts: DataFrame, out_path: str, checkpoint_dir: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Deliver every row of a post stream unchanged to a Parquet table."""
    return _file_sink(posts, out_path, checkpoint_dir, trigger)


def start_window_counts(posts: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict | None = None,
                        window: int = DEFAULT_WINDOW_SECONDS, slide: int = DEFAULT_SLIDE_SECONDS,
                        delay_seconds: int = LANDING_SECONDS) -> StreamingQuery:
    """Per-language tag counts of each window, written once the window has closed; see ``read_window_counts``."""
    return _window_counts(posts, out_path, checkpoint_dir, trigger, window=window, slide=slide, delay_seconds=delay_seconds)


def _window_counts(posts: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict | None, **options) -> StreamingQuery:
    def publish(closed: DataFrame, batch_id: int) -> None:
        write_batch(closed.where(F.col("tag").isNotNull()), out_path, batch_id)

    counter = WindowCounter(publish, f"{checkpoint_dir.rstrip('/')}/windows", **options)
    return (posts.writeStream.foreachBatch(counter).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or REPLAY)).start())


def read_window_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The counts of every closed window, each once, also if a micro-batch was tried again."""
    return read_table(spark, out_path)


def start_event_time_counts(posts: DataFrame, out_path: str, checkpoint_dir: str,
                            trigger: dict | None = None, delay_seconds: int = 30) -> StreamingQuery:
    """Tag counts per window of writing time (``created_at``), written once the window has closed.

    Rows whose ``created_at`` is behind the watermark (greatest ``created_at``
    seen minus the delay) are dropped as too late; redeliveries of a post
    within the watermark delay count once. See ``read_window_counts``.
    """
    first = (posts.withWatermark("created_at", f"{int(delay_seconds)} seconds")
             .dropDuplicatesWithinWatermark(["tweet_id"]))
    return _window_counts(first, out_path, checkpoint_dir, trigger, keys=(), time_col="created_at", delay_seconds=delay_seconds)


class FeedIngest:
    """``foreachBatch`` step writing typed posts and classified rejects of each batch.

    Both tables are keyed by batch id, so a retried batch rewrites its rows
    and every line lands in exactly one of the two tables once.
    """

    def __init__(self, out_dir: str):
        self.posts_path = f"{out_dir.rstrip('/')}/posts"
        self.rejects_path = f"{out_dir.rstrip('/')}/rejects"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parsed(batch).persist()
        try:
            write_batch(feed.posts_of(parsed), self.posts_path, batch_id)
            write_batch(feed.rejects_of(parsed), self.rejects_path, batch_id)
        finally:
            parsed.unpersist()


def start_feed_ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Stream raw feed lines into a post table and a quarantine table under ``out_dir``."""
    return (lines.writeStream.foreachBatch(FeedIngest(out_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or REPLAY)).start())


def ingest_feed_batch(lines: DataFrame, out_dir: str) -> None:
    """Batch form of the ingestion: one run writes both tables as batch 0."""
    FeedIngest(out_dir)(lines, 0)


def read_ingested(spark: SparkSession, out_dir: str, table: str = "posts") -> DataFrame:
    return read_table(spark, f"{out_dir.rstrip('/')}/{table}")
