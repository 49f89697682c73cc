"""Approximate window statistics with bounded summaries.

- Heavy hitters: per pane, a frequent-items sketch of fixed size (Anderson et al.,
  2017), merged per window. It keeps the tags that can be frequent, with counts that
  are never too low and too high by at most a set share of all occurrences.
- Distinct tags: a HyperLogLog sketch per pane, unioned per window.
- Per-tag counts: a Count-Min sketch (Cormode and Muthukrishnan, 2005) kept as
  a table of (pane, row, column) cells, summed over the panes of each window;
  a tag's estimate is its smallest cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave import DEFAULT_SLIDE_SECONDS, DEFAULT_TOP_K, DEFAULT_WINDOW_SECONDS
from tagwave.functions.time import check_window, window_ends
from tagwave.operators.counts import expand_sums, pane_counts, tag_occurrences, window_sums
from tagwave.operators.ranking import by_count, top_k

# Largest error of heavy hitters, as a share of the window's occurrences.
HEAVY_HITTER_ERROR = 0.001

# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def heavy_hitters(posts: DataFrame, group: Sequence[str] = (), k: int = DEFAULT_TOP_K,
                  error: float = HEAVY_HITTER_ERROR, window: int = DEFAULT_WINDOW_SECONDS,
                  slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """Top-k tags per (window_end, group) with over-estimated counts ``est_cnt``.

    Guarantee for a window with N occurrences: c <= est_cnt <= c + ``error`` * N
    for each listed tag.
    """
    # A sketch with a table of m places errs by 3.5 / m at most; three quarters of them hold tags.
    places = 1 << math.ceil(math.log2(max(3.5 / error, 2 * k)))
    kept = places * 3 // 4
    occ = tag_occurrences(posts, ["received_at", *group])
    panes = pane_counts(occ, "received_at", slide, group, {"sketch": F.expr(f"approx_top_k_accumulate(tag, {kept})")})
    windows = (panes.select(F.explode(window_ends("pane", window, slide)).alias("window_end"), *group, "sketch")
               .groupBy("window_end", *group).agg(F.expr(f"approx_top_k_combine(sketch, {kept})").alias("sketch")))
    listed = windows.select("window_end", *group, F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("tag", "est_cnt"))
    return top_k(listed, ["window_end", *group], by_count("est_cnt"), k).select("window_end", *group, "rank", "tag", "est_cnt")


def distinct_tags(posts: DataFrame, ticks: DataFrame, window: int = DEFAULT_WINDOW_SECONDS,
                  slide: int = DEFAULT_SLIDE_SECONDS, lg_k: int = HLL_LG_K) -> DataFrame:
    """``window_end, est_distinct`` for every tick: HLL sketches per pane, unioned per window."""
    occ = tag_occurrences(posts, ["received_at"])
    sketches = pane_counts(occ, "received_at", slide, [], {"sk": F.hll_sketch_agg("tag", lg_k)})
    per_window = (sketches.select(F.explode(window_ends("pane", window, slide)).alias("window_end"), "sk")
                  .groupBy("window_end").agg(F.hll_union_agg("sk").alias("sk"))
                  .select("window_end", F.hll_sketch_estimate("sk").cast("double").alias("est")))
    return (ticks.select("window_end").join(per_window, "window_end", "left")
            .select("window_end", F.coalesce("est", F.lit(0.0)).alias("est_distinct")))


def count_min_shape(epsilon: float, failure: float, row_failure: float = 0.01) -> tuple[int, int]:
    """(depth, width) of a Count-Min sketch whose estimate exceeds the count by
    more than epsilon * N with probability at most ``failure`` per tag.

    One row overshoots with probability at most 1 / (width * epsilon) (Markov),
    so width = 1 / (row_failure * epsilon) and depth = log(failure) / log(row_failure).
    Cells are stored sparsely, so a wide, shallow sketch costs no more memory
    than the occupied cells and needs fewer probes per tag.
    """
    width = math.ceil(1.0 / (row_failure * epsilon))
    depth = max(1, math.ceil(math.log(failure) / math.log(row_failure)))
    return depth, width


def count_min_counts(posts: DataFrame, epsilon: float = 0.002, failure: float = 1e-6,
                     window: int = DEFAULT_WINDOW_SECONDS, slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """``window_end, tag, est_cnt`` for every tag present in a window, from a Count-Min sketch.

    Each occurrence adds 1 to one cell per sketch row of every window holding
    it; the cells of a window are bounded by depth x width.
    ``est_cnt`` is never below the true count. Cells are kept per pane and summed
    over the panes of each window, so no shuffle carries a row per window.
    """
    depth, width = count_min_shape(epsilon, failure)
    n = check_window(window, slide)
    tags = pane_counts(tag_occurrences(posts, ["received_at"]), "received_at", slide, ["tag"])
    cell = F.pmod(F.xxhash64(F.col("row"), F.col("tag")), F.lit(width)).alias("col")
    cells = (tags.select("pane", "tag", "cnt", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
             .select("pane", "tag", "cnt", "row", cell))
    # The sketch's cells in the windows of each pane, beside the tags that fall into them.
    probes = cells.select("pane", "tag", window_sums("cnt", ["row", "col"], n).alias("sums"))
    smallest = (probes.select("pane", "tag", *[F.col("sums")[k].alias(f"s{k}") for k in range(n)]).repartition("tag")
                .groupBy("tag", "pane").agg(*[F.min(f"s{k}").alias(f"s{k}") for k in range(n)])
                .select("pane", "tag", F.array(*[f"s{k}" for k in range(n)]).alias("sums")))
    return expand_sums(smallest, ["tag"], "sums", slide, "est_cnt")
