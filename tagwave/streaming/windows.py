"""Tag counts of sliding windows on a stream, kept per pane until the windows close.

A pane is one slide-wide stretch of time. Each micro-batch is counted per pane, and a
window is added up from its panes once, when it closes. What is kept between batches
is thus one row per tag and pane of the windows still open, not one per tag and window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave import DEFAULT_SLIDE_SECONDS, DEFAULT_WINDOW_SECONDS
from tagwave.functions.text import hashtag_array
from tagwave.functions.time import MICROS, check_window
from tagwave.operators.counts import pane_counts, panes_to_windows
from tagwave.operators.leaders import window_leaders
from tagwave.streaming.tables import forget_batches, pieces, read_batch, write_batch

# A window closes this long after its end, so that posts still count whose files land late.
LANDING_SECONDS = 30


@dataclass
class WindowCounter:
    """``foreachBatch`` step: count the tags of posts and hand on each window's counts once it has closed.

    ``publish(closed, batch_id)`` gets ``window_end, keys, tag, cnt``. Windows that hold a
    post without tags also have a row with a null tag, so quiet stretches close as well.
    A window closes when a post comes that is ``delay_seconds`` past its end. A post that
    comes later than that counts in those of its windows that are still open.
    With ``leaders``, only the rows that can be among so many best of a window are handed
    on, with the column ``others``; see ``window_leaders``.

    Under ``path``, which belongs with the stream's checkpoint, each batch writes the
    panes that later windows need and the end of the last closed window. A batch that is
    tried again starts from what the batch before it wrote.
    """

    publish: Callable[[DataFrame, int], None]
    path: str
    keys: tuple[str, ...] = ("lang",)
    time_col: str = "received_at"
    window: int = DEFAULT_WINDOW_SECONDS
    slide: int = DEFAULT_SLIDE_SECONDS
    delay_seconds: int = LANDING_SECONDS
    leaders: int | None = None
    _last: tuple[int, int] | None = field(default=None, init=False)

    def __post_init__(self) -> None:
        check_window(self.window, self.slide)
        base = self.path.rstrip("/")
        self._panes, self._closed = f"{base}/panes", f"{base}/closed"

    def _before(self, spark: SparkSession, batch_id: int) -> tuple[int, int] | None:
        """(batch_id, end of the last closed window) of the newest batch with posts before ``batch_id``."""
        if self._last and self._last[0] < batch_id:
            return self._last
        earlier = [p.last for p in pieces(spark, self._closed) if p.last < batch_id]
        return (max(earlier), read_batch(spark, self._closed, max(earlier)).first()["until"]) if earlier else None

    def _counted(self, posts: DataFrame) -> DataFrame:
        """``pane, keys, tag, cnt, newest``; untagged posts of a pane share one row."""
        tags = posts.where(F.col(self.time_col).isNotNull()).select(
            self.time_col, *self.keys, F.explode_outer(hashtag_array("text")).alias("tag"))
        keyed = tags.select(self.time_col, *[F.when(F.col("tag").isNotNull(), F.col(k)).alias(k) for k in self.keys], "tag")
        return pane_counts(keyed, self.time_col, self.slide, [*self.keys, "tag"],
                           {"cnt": F.count(F.lit(1)), "newest": F.max(F.unix_micros(self.time_col))})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = self._counted(batch).persist()
        try:
            newest = counted.agg(F.max("newest")).first()[0]
            if newest is None:
                return
            until = (newest // MICROS - self.delay_seconds) // self.slide * self.slide
            panes = counted.drop("newest")
            before = self._before(spark, batch_id)
            end = F.col("window_end")
            due = end <= until
            if before:
                until = max(until, before[1])
                due = (end > before[1]) & (end <= until)
                panes = panes.unionByName(read_batch(spark, self._panes, before[0]))
            if not before or until > before[1]:
                if self.leaders:
                    closed = window_leaders(panes, before and before[1], until, self.window, self.slide, self.leaders)
                else:
                    # All rows of a tag meet in one task, so its windows are not shuffled.
                    closed = panes_to_windows(panes.repartition("tag"), self.window, self.slide, [*self.keys, "tag"]).where(due)
                self.publish(closed, batch_id)
            write_batch(panes.where(F.col("pane") * self.slide + self.window > until), self._panes, batch_id)
            write_batch(spark.createDataFrame([(until,)], "until long"), self._closed, batch_id)
            self._last = (batch_id, until)
            if before:
                for path in (self._panes, self._closed):
                    forget_batches(spark, path, before=before[0])
        finally:
            counted.unpersist()
