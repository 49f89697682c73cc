"""Feed health per tick: the tick table, idle detection and window summaries.

A tick is one slide step, named by the end of its window. The tick table holds
every tick from the first window that can hold a row to the last, so ticks
inside arrival gaps appear as rows with zero counts. Tick tables grow with the
time span covered (17,280 ticks a day at 5 s), never with the number of posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave import DEFAULT_SLIDE_SECONDS, DEFAULT_WINDOW_SECONDS
from tagwave.functions.time import check_window, pane_index
from tagwave.operators.counts import pane_activity, panes_to_windows

# Running sums are computed per block of this many seconds and then offset by
# the totals of earlier blocks, so no single task sorts the whole time span.
PREFIX_BLOCK_SECONDS = 86_400


def running_total(rows: DataFrame, order_col: str, value_col: str, out_col: str,
                  how: str = "sum", inclusive: bool = True, block: int = PREFIX_BLOCK_SECONDS) -> DataFrame:
    """Running sum or maximum of ``value_col`` in ``order_col`` order (a unique bigint key).

    Distributed in two levels: a running total inside each block of ``block``
    order units, combined with the total of all earlier blocks. Only the
    per-block totals, one row per block, are ordered in a single task. Rows
    with no earlier value get 0 for a sum and null for a maximum.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    rows = rows.withColumn("_blk", blk)
    upper = 0 if inclusive else -1
    within = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, upper)
    totals = rows.groupBy("_blk").agg(agg(value_col).alias("_blk_total"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", agg("_blk_total").over(earlier).alias("_blk_offset"))
    joined = (rows.withColumn("_run", agg(value_col).over(within))
              .join(offsets, "_blk", "left"))
    if how == "sum":
        combined = (F.coalesce("_run", F.lit(0)) + F.coalesce("_blk_offset", F.lit(0))).cast("long")
    else:
        combined = F.greatest("_run", "_blk_offset")
    return joined.withColumn(out_col, combined).drop("_blk", "_run", "_blk_offset")


def prefix_sum(rows: DataFrame, order_col: str, value_col: str, out_col: str,
               inclusive: bool = True, block: int = PREFIX_BLOCK_SECONDS) -> DataFrame:
    """Running sum of ``value_col`` in ``order_col`` order; see ``running_total``."""
    return running_total(rows, order_col, value_col, out_col, "sum", inclusive, block)


def tick_range(posts: DataFrame, window: int = DEFAULT_WINDOW_SECONDS,
               slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """Every tick of the feed's span: ``tick_no`` (0-based) and ``window_end``.

    From the first multiple of ``slide`` above the earliest ``received_at`` to
    the last one not above the latest ``received_at`` plus ``window``.
    """
    n = check_window(window, slide)
    bounds = posts.agg(F.min(pane_index("received_at", slide)).alias("lo"),
                       F.max(pane_index("received_at", slide)).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.posexplode(F.sequence(
        (F.col("lo") + 1) * F.lit(slide), (F.col("hi") + n) * F.lit(slide),
        F.lit(slide).cast("long"))).alias("tick_no", "window_end"))


def ticks_with(ticks: DataFrame, metrics: DataFrame, names: Sequence[str],
                only_ticks: bool = True) -> DataFrame:
    """Attach window metrics to every tick, 0 where a tick has none.

    A union followed by one aggregation instead of an outer join: ticks carry
    zeros, metric rows carry values, and ``_tick`` marks which keys are ticks.
    With ``only_ticks`` false, metric keys outside the tick range are kept too.
    """
    zeros = ticks.select("window_end", F.lit(True).alias("_tick"),
                         *[F.lit(0).cast("long").alias(m) for m in names])
    values = metrics.select("window_end", F.lit(False).alias("_tick"), *names)
    merged = (zeros.unionByName(values).groupBy("window_end")
              .agg(F.max("_tick").alias("_tick"),
                   *[F.sum(m).cast("long").alias(m) for m in names]))
    return (merged.where("_tick") if only_ticks else merged).drop("_tick")


def window_ticks(posts: DataFrame, window: int = DEFAULT_WINDOW_SECONDS,
                 slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """``window_end, n_tags, is_empty`` for every tick of the feed's span."""
    panes = pane_activity(posts, slide)
    ticks = tick_range(posts, window, slide)
    sums = panes_to_windows(panes, window, slide, [], ["n_tags"])
    return (ticks_with(ticks, sums, ["n_tags"])
            .select("window_end", "n_tags", (F.col("n_tags") == 0).alias("is_empty")))


def idle_trip(ticks: DataFrame, max_empty: int = 3) -> DataFrame:
    """Flag the feed idle from the tick after the (max_empty + 1)-th empty tick.

    ``empties_before`` counts earlier empty ticks cumulatively (a non-empty tick
    does not reset it); ``tripped`` is ``empties_before > max_empty``.
    """
    flagged = ticks.withColumn("_e", F.col("is_empty").cast("long"))
    counted = prefix_sum(flagged, "window_end", "_e", "empties_before", inclusive=False)
    return counted.select("window_end", "n_tags", "is_empty", "empties_before",
                          (F.col("empties_before") > F.lit(max_empty)).alias("tripped"))


def idle_periods(ticks: DataFrame, slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """Maximal runs of consecutive empty ticks: ``first_tick, last_tick, n_ticks``.

    A run starts at an empty tick whose previous tick is not empty; numbering
    the starts with a running sum gives every empty tick its run.
    """
    prev = ticks.select((F.col("window_end") + F.lit(slide)).alias("window_end"),
                        F.col("is_empty").alias("prev_empty"))
    marked = (ticks.join(prev, "window_end", "left")
              .withColumn("_start", (F.col("is_empty") & ~F.coalesce("prev_empty", F.lit(False)))
                          .cast("long")))
    runs = prefix_sum(marked, "window_end", "_start", "run_id")
    return (runs.where("is_empty").groupBy("run_id")
            .agg(F.min("window_end").alias("first_tick"), F.max("window_end").alias("last_tick"))
            .select("first_tick", "last_tick",
                    ((F.col("last_tick") - F.col("first_tick")) / F.lit(slide) + 1).cast("long")
                    .alias("n_ticks")))


def distinct_per_window(rows: DataFrame, keys: Sequence[str], time_col: str,
                        window: int = DEFAULT_WINDOW_SECONDS,
                        slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """``window_end, delta``: changes of the number of distinct ``keys`` per window.

    Exact without expanding rows into windows: each key's panes are merged into
    runs of overlapping window ranges; a run adds 1 at its first window and
    subtracts 1 after its last. A running sum of ``delta`` over ticks gives the
    distinct count of each window.
    """
    n = check_window(window, slide)
    d = rows.select(*keys, pane_index(time_col, slide).alias("pane")).dropDuplicates()
    w = Window.partitionBy(*keys).orderBy("pane")
    d = d.withColumn("_prev", F.lag("pane").over(w)).withColumn("_next", F.lead("pane").over(w))
    prev, nxt = F.col("_prev"), F.col("_next")
    starts = prev.isNull() | (F.col("pane") - prev > n)
    ends = nxt.isNull() | (nxt - F.col("pane") > n)
    start_mark = F.when(starts, F.struct(((F.col("pane") + 1) * slide).alias("window_end"),
                                         F.lit(1).cast("long").alias("delta")))
    end_mark = F.when(ends, F.struct(((F.col("pane") + n + 1) * slide).alias("window_end"),
                                     F.lit(-1).cast("long").alias("delta")))
    marks = d.select(F.explode(F.array(start_mark, end_mark)).alias("m"))
    return (marks.where(F.col("m").isNotNull()).select("m.window_end", "m.delta")
            .groupBy("window_end").agg(F.sum("delta").alias("delta")))


def tick_summary(posts: DataFrame, tag_counts: DataFrame, window: int = DEFAULT_WINDOW_SECONDS,
                 slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """One health row per tick: rows, distinct posts, tagged posts, tag occurrences,
    distinct tags and distinct non-null languages in its window."""
    ticks = tick_range(posts, window, slide)
    activity = panes_to_windows(pane_activity(posts, slide), window, slide, [],
                                ["n_rows", "n_tagged", "n_tags"])
    tags = tag_counts.groupBy("window_end").agg(F.count(F.lit(1)).alias("n_distinct_tags"))
    langs = (panes_to_windows(
        posts.where(F.col("lang").isNotNull())
        .select(pane_index("received_at", slide).alias("pane"), "lang").dropDuplicates()
        .withColumn("one", F.lit(1)), window, slide, ["lang"], ["one"])
        .groupBy("window_end").agg(F.count(F.lit(1)).alias("n_langs")))
    names = ["n_rows", "n_tagged", "n_tags", "n_distinct_tags", "n_langs", "delta"]

    def fill(df: DataFrame) -> DataFrame:
        return df.select("window_end", *[F.col(m) if m in df.columns else F.lit(0).cast("long").alias(m)
                                         for m in names])

    metrics = (fill(activity).unionByName(fill(tags)).unionByName(fill(langs))
               .unionByName(fill(distinct_per_window(posts, ["tweet_id"], "received_at", window, slide))))
    # Deltas may land one slide past the last tick; keep them for the running sum.
    merged = ticks_with(ticks, metrics, names, only_ticks=False)
    with_posts = prefix_sum(merged, "window_end", "delta", "n_posts")
    return (with_posts.join(ticks.select("window_end"), "window_end", "left_semi")
            .select("window_end", "n_rows", "n_posts", "n_tagged", "n_tags", "n_distinct_tags",
                    "n_langs"))


def lang_activity(posts: DataFrame, lang_tag_counts: DataFrame, window: int = DEFAULT_WINDOW_SECONDS,
                  slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """Per (window_end, lang) with rows: ``n_rows, n_tagged, n_tags, n_distinct_tags``."""
    activity = panes_to_windows(pane_activity(posts, slide, ["lang"]), window, slide, ["lang"],
                                ["n_rows", "n_tagged"])
    tags = lang_tag_counts.groupBy("window_end", "lang").agg(
        F.sum("cnt").alias("n_tags"), F.count(F.lit(1)).alias("n_distinct_tags"))
    names = ["n_rows", "n_tagged", "n_tags", "n_distinct_tags"]

    def fill(df: DataFrame) -> DataFrame:
        return df.select("window_end", "lang", *[F.col(m).cast("long") if m in df.columns
                                                 else F.lit(0).cast("long").alias(m) for m in names])

    return (fill(activity).unionByName(fill(tags)).groupBy("window_end", "lang")
            .agg(*[F.sum(m).cast("long").alias(m) for m in names])
            .select("window_end", "lang", *names))
