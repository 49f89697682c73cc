"""The live boards as a service: runs that stop when the feed falls idle.

A run starts with empty windows and no empty ticks. It ends at the first tick with
``max_empty`` + 1 earlier empty ticks in the run; that tick carries no boards. The
next run starts with the tick after it and leaves out all posts received before.

The stream counts tags per tick, not per window, so its state holds each count once.
A window is added up from the ticks of its run when it is published. Untagged marks
for the ticks a post's windows reach into let those ticks close as well.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwave import DEFAULT_SLIDE_SECONDS, DEFAULT_TOP_K, DEFAULT_WINDOW_SECONDS
from tagwave.functions.text import hashtag_array
from tagwave.functions.time import check_window
from tagwave.operators import counts, payloads, ranking
from tagwave.streaming.live import LANDING_SECONDS, MERGE_EVERY
from tagwave.streaming.source import heartbeats, read_post_stream
from tagwave.streaming.tables import forget_batches, merge_batches, pieces, read_batch, read_table, write_batch

TICK_COUNTS = "window_end long, lang string, tag string, cnt long"


def closed_ticks(posts: DataFrame, window: int = DEFAULT_WINDOW_SECONDS, slide: int = DEFAULT_SLIDE_SECONDS,
                 delay_seconds: int = LANDING_SECONDS) -> DataFrame:
    """Streaming ``window_end, lang, tag, cnt``: tags received in the last ``slide`` seconds before window_end.

    Ticks that a post's windows reach into have a row with a null tag at least.
    """
    check_window(window, slide)
    marked = posts.withWatermark("received_at", f"{int(delay_seconds)} seconds").select(
        F.window("received_at", f"{window} seconds", f"{slide} seconds").alias("window"), "received_at", "lang", "text")
    newest = F.unix_micros("window.end") - F.unix_micros("received_at") <= slide * 1_000_000
    tags = marked.select("window", "lang", F.explode_outer(F.when(newest, hashtag_array("text"))).alias("tag"))
    ticks = tags.groupBy("window", F.when(F.col("tag").isNotNull(), F.col("lang")).alias("lang"), "tag").agg(F.count(F.lit(1)).alias("cnt"))
    return ticks.select(F.unix_seconds("window.end").alias("window_end"), "lang", "tag", "cnt")


@dataclass
class RunState:
    """Where a run stands: its number, the end of the run before it, its empty ticks, and the last tick published."""

    run: int = 1
    since: int = 0
    empties: int = 0
    last_tick: int | None = None
    stopped: bool = False

    def ticks(self, first: int, last: int, tagged: dict[int, int], window: int, slide: int, max_empty: int) -> Iterator[tuple[int, int, int, bool]]:
        """(window_end, run, since, stopped) of the ticks up to ``last``; ``tagged`` has the tags that came in with each tick."""
        inside = sum(n for tick, n in tagged.items() if max(first - slide - window, self.since) < tick < first)
        for tick in range(first, last + slide, slide):
            inside += tagged.get(tick, 0)
            if tick - window > self.since:
                inside -= tagged.get(tick - window, 0)
            self.stopped = self.empties > max_empty
            yield tick, self.run, self.since, self.stopped
            if self.stopped:
                self.run, self.since, self.empties, inside = self.run + 1, tick, 0, 0
            else:
                self.empties += inside == 0
            self.last_tick = tick


@dataclass
class RunPublisher:
    """``foreachBatch`` step: publish the boards of each closed tick, run after run.

    Under ``out_dir``: ``boards`` with ``window_end, run, stopped, top_tags,
    top_tags_by_lang`` for every tick; ``recent``, per batch the tag counts of the
    ticks that later windows still need; ``state``, per batch where the run stands.
    ``idle`` is true once the last tick published has ended a run.
    """

    out_dir: str
    window: int = DEFAULT_WINDOW_SECONDS
    slide: int = DEFAULT_SLIDE_SECONDS
    k: int = DEFAULT_TOP_K
    max_empty: int = 3
    merge_every: int = MERGE_EVERY
    idle: bool = field(default=False, init=False)

    def path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"

    def _before(self, spark: SparkSession, batch_id: int) -> tuple[RunState, DataFrame | None]:
        """State and recent tag counts after the last batch before ``batch_id`` that closed a tick."""
        earlier = [p.last for p in pieces(spark, self.path("state")) if p.last < batch_id]
        if not earlier:
            return RunState(), None
        state = read_batch(spark, self.path("state"), max(earlier)).first()
        return RunState(**state.asDict()), read_batch(spark, self.path("recent"), max(earlier))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed = batch.persist()
        try:
            per_tick = closed.groupBy("window_end").agg(F.count("tag").alias("kinds"), F.sum(F.when(F.col("tag").isNotNull(), F.col("cnt"))).alias("n"))
            new = {row["window_end"]: row["n"] or 0 for row in per_tick.collect()}  # one number a tick
            if not new:
                return
            state, recent = self._before(spark, batch_id)
            tagged = closed.where("tag is not null").select("window_end", "lang", "tag", "cnt")
            if recent is not None:
                new |= {row["window_end"]: row["n"] for row in recent.groupBy("window_end").agg(F.sum("cnt").alias("n")).collect()}
                tagged = tagged.unionByName(recent)
            last = max(new)
            first = min(new) if state.last_tick is None else state.last_tick + self.slide
            ticks = spark.createDataFrame(list(state.ticks(first, last, new, self.window, self.slide, self.max_empty)),
                                          "window_end long, run int, since long, stopped boolean")
            write_batch(self._boards(ticks, tagged), self.path("boards"), batch_id)
            write_batch(tagged.where(F.col("window_end") > last + self.slide - self.window), self.path("recent"), batch_id)
            write_batch(spark.createDataFrame([tuple(vars(state).values())], "run int, since long, empties long, last_tick long, stopped boolean"),
                        self.path("state"), batch_id)
            self.idle = state.stopped
            if batch_id % self.merge_every == self.merge_every - 1:
                merge_batches(spark, self.path("boards"))
                for name in ("recent", "state"):
                    forget_batches(spark, self.path(name), before=batch_id - 1)
        finally:
            closed.unpersist()

    def _boards(self, ticks: DataFrame, tagged: DataFrame) -> DataFrame:
        """Both payloads of each tick, from the tag counts of the ticks in its window and run."""
        ends = F.sequence("tick", F.col("tick") + self.window - self.slide, F.lit(self.slide))
        spread = tagged.withColumnRenamed("window_end", "tick").select(F.explode(ends).alias("window_end"), "tick", "lang", "tag", "cnt")
        shown = ticks.where("not stopped").select("window_end", "since")
        by_lang = (spread.join(shown, "window_end").where("tick > since")
                   .groupBy("window_end", "lang", "tag").agg(F.sum("cnt").alias("cnt")))
        top = payloads.global_payloads(ranking.top_tags(counts.global_from_lang_counts(by_lang), self.k)).withColumnRenamed("payload", "top_tags")
        langs = payloads.lang_payloads(ranking.top_tags_by_lang(by_lang, self.k)).withColumnRenamed("payload", "top_tags_by_lang")
        payload = {name: F.when(~F.col("stopped"), F.coalesce(name, F.lit(payloads.EMPTY_PAYLOAD))).alias(name) for name in ("top_tags", "top_tags_by_lang")}
        return ticks.join(top, "window_end", "left").join(langs, "window_end", "left").select("window_end", "run", "stopped", *payload.values())


def start_board_runs(posts: DataFrame, publisher: RunPublisher, checkpoint_dir: str, trigger: dict | None = None,
                     delay_seconds: int = LANDING_SECONDS) -> StreamingQuery:
    """Start publishing runs of boards from a post stream, one micro-batch every tick by default."""
    ticks = closed_ticks(posts, publisher.window, publisher.slide, delay_seconds)
    return (ticks.writeStream.outputMode("append").foreachBatch(publisher).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": f"{publisher.slide} seconds"})).start())


def serve(spark: SparkSession, posts_dir: str, out_dir: str, runs: int | None = None, delay_seconds: int = LANDING_SECONDS,
          on_stop: Callable[[int], None] | None = None, **options) -> None:
    """Publish the boards of posts as their files arrive in ``posts_dir``; stop each run when the feed is idle.

    A run is left to go on into the next one while posts still come in. Else the
    stream ends, and the service waits for new files before it starts the next run.
    It returns after ``runs`` such stops, if given, and calls ``on_stop`` at each. It
    goes on where it was after a restart; its checkpoint lies in ``out_dir``. Clock
    ticks let windows close while no posts arrive.
    """
    publisher = RunPublisher(out_dir, **options)
    quiet_seconds = publisher.window + delay_seconds
    done = 0
    while runs is None or done < runs:
        posts = read_post_stream(spark, posts_dir).unionByName(heartbeats(spark))
        query = start_board_runs(posts, publisher, f"{out_dir.rstrip('/')}/checkpoint", delay_seconds=delay_seconds)
        last_post = time.time()
        while not query.awaitTermination(1):
            progress = query.lastProgress
            if progress and progress["sources"][0]["numInputRows"]:
                last_post = time.time()
            if publisher.idle and time.time() - last_post > quiet_seconds:
                query.stop()
        done += 1
        if on_stop:
            on_stop(done)
        if runs is None or done < runs:
            _wait_for_files(spark, posts_dir, last_post + publisher.slide)


def _wait_for_files(spark: SparkSession, folder: str, since: float, every_seconds: float = 1) -> None:
    """Return once ``folder`` has a file written after the time ``since``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    while max((f.getModificationTime() for f in files.listStatus(path)), default=0) < since * 1000:
        time.sleep(every_seconds)


def read_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """``window_end, run, stopped, top_tags, top_tags_by_lang`` of every tick published."""
    return read_table(spark, f"{out_dir.rstrip('/')}/boards")
