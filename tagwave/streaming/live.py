"""The live trending job on Structured Streaming.

Each micro-batch counts tag occurrences per language on arrival time. A window
(60 s, sliding by 5 s) is handed on once, with all its counts, when it closes;
see ``windows``. The closed windows are then ranked (a stream itself cannot be
ranked), turned into payloads and idle flags, and written to tables keyed by
batch id.

Untagged posts count as well in closing windows; heartbeats can be unioned in for
the same purpose while the feed is quiet. Windows that hold no row at all are
filled in by the publisher from the last tick it wrote, so every tick of the
feed's span gets a row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagwave import DEFAULT_SLIDE_SECONDS, DEFAULT_TOP_K, DEFAULT_WINDOW_SECONDS
from tagwave.operators import counts as batch_counts
from tagwave.operators import payloads, ranking
from tagwave.operators.boards import latest_lang_boards
from tagwave.streaming.source import heartbeats
from tagwave.streaming.tables import forget_batches, merge_batches, read_batch, read_batches, write_batch
from tagwave.streaming.windows import LANDING_SECONDS, WindowCounter

OUTPUTS = ("ticks", "rankings", "boards")
# Small files of the output tables are merged after so many micro-batches.
MERGE_EVERY = 60


@dataclass
class TickPublisher:
    """``foreachBatch`` step: rank the closed windows of a micro-batch and publish them.

    A batch has ``window_end, lang, tag, cnt``. Tags that reach no board may be left out, if
    a column ``others`` adds up to their occurrences in each window.

    Tables under ``out_dir`` (each partitioned by ``batch_id``):

    - ``ticks``: ``window_end, top_tags, top_tags_by_lang, n_tags, is_empty,
      empties_before, tripped`` for every tick, empty ones included;
    - ``rankings``: ``window_end, scope, lang, rank, tag, cnt``;
    - ``boards``: a full snapshot per batch of each language's latest
      non-empty list, ``lang, rank, window_end, tag, cnt`` (copy-on-write upsert);
    - ``state``: one row per batch with the last published tick and the
      running count of empty ticks, which carries the idle counter across
      restarts.
    """

    out_dir: str
    window: int = DEFAULT_WINDOW_SECONDS
    slide: int = DEFAULT_SLIDE_SECONDS
    k: int = DEFAULT_TOP_K
    max_empty: int = 3
    outputs: tuple[str, ...] = OUTPUTS
    print_report: bool = False
    merge_every: int = MERGE_EVERY
    _paths: dict = field(init=False)
    _states: dict = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        base = self.out_dir.rstrip("/")
        self._paths = {name: f"{base}/{name}" for name in (*OUTPUTS, "state")}
        self._states = {}

    def path(self, name: str) -> str:
        return self._paths[name]

    def _previous_state(self, spark: SparkSession, batch_id: int):
        """(batch_id, last_tick, empties) of the newest batch before ``batch_id``, or None.

        Kept on the driver between batches; read from the state table only
        after a restart or when a batch is retried.
        """
        known = [b for b in self._states if b < batch_id]
        if known:
            return self._states[max(known)]
        state = read_batches(spark, self.path("state"), before=batch_id)
        if state is None:
            return None
        row = state.orderBy(F.col("batch_id").desc()).select("batch_id", "last_tick", "empties").first()
        return None if row is None else (row["batch_id"], row["last_tick"], row["empties"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed = batch.persist()
        try:
            # One pass: the range of closed windows and how many of them hold a tag.
            bounds = closed.agg(
                F.min("window_end").alias("lo"), F.max("window_end").alias("hi"),
                F.count_distinct(F.when(F.col("tag").isNotNull(), F.col("window_end"))).alias("tagged"),
            ).first()
            if bounds["hi"] is None:
                return
            prev = self._previous_state(spark, batch_id)
            lo = prev[1] + self.slide if prev else bounds["lo"]
            hi = bounds["hi"]
            empties_so_far = prev[2] if prev else 0
            new_empties = (hi - lo) // self.slide + 1 - bounds["tagged"]
            self._publish(spark, closed, batch_id, lo, hi, empties_so_far, prev[0] if prev else None)
            state = spark.createDataFrame([(hi, empties_so_far + new_empties)], "last_tick long, empties long")
            write_batch(state, self.path("state"), batch_id)
            self._states = {b: v for b, v in self._states.items() if b < batch_id}
            self._states[batch_id] = (batch_id, hi, empties_so_far + new_empties)
            if batch_id % self.merge_every == self.merge_every - 1:
                self._tidy(spark, batch_id)
        finally:
            closed.unpersist()

    def _tidy(self, spark: SparkSession, batch_id: int) -> None:
        """Merge the small files of the growing tables; drop snapshots that later ones replace."""
        for name in {"ticks", "rankings"} & set(self.outputs):
            merge_batches(spark, self.path(name))
        for name in ("boards", "state"):
            forget_batches(spark, self.path(name), before=batch_id - 1)

    def _publish(self, spark: SparkSession, closed: DataFrame, batch_id: int, lo: int, hi: int,
                 empties_so_far: int, prev_batch: int | None) -> None:
        tagged = closed.where(F.col("tag").isNotNull()).select("window_end", "lang", "tag", "cnt")
        top_by_lang = ranking.top_tags_by_lang(tagged, self.k)
        top_global = ranking.top_tags(batch_counts.global_from_lang_counts(tagged), self.k)

        if "ticks" in self.outputs:
            # Ticks of this batch: from the one after the last published tick to the
            # last closed window. They span one batch, so one ordered window suffices.
            ticks = spark.range(lo, hi + self.slide, self.slide).select(F.col("id").alias("window_end"))
            others = F.col("others") if "others" in closed.columns else F.lit(0)
            totals = (closed.where(F.col("tag").isNotNull()).groupBy("window_end")
                      .agg(F.sum(F.col("cnt") + others).alias("n_tags")))
            earlier = Window.orderBy("window_end").rowsBetween(Window.unboundedPreceding, -1)
            g = payloads.global_payloads(top_global).withColumnRenamed("payload", "top_tags")
            lp = payloads.lang_payloads(top_by_lang).withColumnRenamed("payload", "top_tags_by_lang")
            rows = (ticks.join(totals, "window_end", "left")
                    .withColumn("n_tags", F.coalesce("n_tags", F.lit(0)).cast("long"))
                    .withColumn("is_empty", F.col("n_tags") == 0)
                    .withColumn("empties_before", F.lit(empties_so_far).cast("long") + F.coalesce(
                        F.sum(F.col("is_empty").cast("long")).over(earlier), F.lit(0)))
                    .withColumn("tripped", F.col("empties_before") > F.lit(self.max_empty))
                    .join(g, "window_end", "left").join(lp, "window_end", "left")
                    .select("window_end",
                            F.coalesce("top_tags", F.lit(payloads.EMPTY_PAYLOAD)).alias("top_tags"),
                            F.coalesce("top_tags_by_lang", F.lit(payloads.EMPTY_PAYLOAD))
                            .alias("top_tags_by_lang"),
                            "n_tags", "is_empty", "empties_before", "tripped"))
            write_batch(rows, self.path("ticks"), batch_id)
        if "rankings" in self.outputs:
            write_batch(ranking_rows(top_global, top_by_lang), self.path("rankings"), batch_id)
        if "boards" in self.outputs:
            self._upsert_boards(spark, top_by_lang, batch_id, prev_batch)
        if self.print_report:
            # The report of one batch: its closed windows times their languages.
            report = payloads.text_report(top_by_lang).orderBy("window_end", F.col("lang").asc_nulls_first())
            for row in report.collect():
                print(f"[{row['window_end']}] {row['report']}")

    def _upsert_boards(self, spark: SparkSession, top_by_lang: DataFrame, batch_id: int,
                       prev_batch: int | None) -> None:
        """Replace each language's rows by its newest list of this batch; keep the others.

        The previous snapshot is the latest attempt of the previous batch; the
        new one is written as a new attempt, so the batch can be retried safely.
        """
        latest = latest_per_lang(top_by_lang)
        merged = latest
        if prev_batch is not None:
            previous = read_batch(spark, self.path("boards"), prev_batch)
            kept = previous.join(latest.select(F.col("lang").alias("_l")).distinct(),
                                 F.col("lang").eqNullSafe(F.col("_l")), "left_anti")
            merged = kept.unionByName(latest)
        write_batch(merged.select("lang", "rank", "window_end", "tag", "cnt"), self.path("boards"), batch_id)


def latest_per_lang(top_by_lang: DataFrame) -> DataFrame:
    """Each language's newest list among ``top_by_lang``."""
    return latest_lang_boards(top_by_lang).select("lang", "rank", "window_end", "tag", "cnt")


def ranking_rows(top_global: DataFrame, top_by_lang: DataFrame) -> DataFrame:
    """Both rankings as ``window_end, scope, lang, rank, tag, cnt``."""
    return (top_global.select("window_end", F.lit("global").alias("scope"),
                              F.lit(None).cast("string").alias("lang"), "rank", "tag", "cnt")
            .unionByName(top_by_lang.select("window_end", F.lit("lang").alias("scope"), "lang", "rank",
                                            "tag", "cnt")))


def start_live_boards(posts: DataFrame, out_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None, window: int = DEFAULT_WINDOW_SECONDS,
                      slide: int = DEFAULT_SLIDE_SECONDS, k: int = DEFAULT_TOP_K,
                      delay_seconds: int = LANDING_SECONDS,
                      max_empty: int = 3, outputs: tuple[str, ...] = OUTPUTS,
                      print_report: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start the live job on a post stream; returns the running query.

    ``trigger`` defaults to one micro-batch every ``slide`` seconds, the tick
    of the live dashboard; pass ``{"availableNow": True}`` to replay stored files.
    A live job adds heartbeats to the posts, so ticks are published, and the
    feed is declared idle, while no post arrives. A post counts in all its
    windows if it lands within ``delay_seconds`` of ``received_at``. The counts of
    open windows lie in ``checkpoint_dir`` with the stream's own progress.
    """
    if trigger is None or "processingTime" in trigger:
        posts = posts.unionByName(heartbeats(posts.sparkSession))
    publisher = TickPublisher(out_dir, window, slide, k, max_empty, outputs, print_report)
    counter = WindowCounter(publisher, f"{checkpoint_dir.rstrip('/')}/windows", window=window, slide=slide,
                            delay_seconds=delay_seconds, leaders=k)
    writer = (posts.writeStream.foreachBatch(counter)
              .option("checkpointLocation", checkpoint_dir)
              .trigger(**(trigger or {"processingTime": f"{slide} seconds"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_ticks(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/ticks").drop("batch_id")


def read_rankings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/rankings").drop("batch_id")


def read_boards(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest board snapshot: each language's most recent non-empty list."""
    boards = read_batches(spark, f"{out_dir.rstrip('/')}/boards")
    last = boards.agg(F.max("batch_id")).first()[0]
    return boards.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
