"""Bursts of a tag: session-style runs of activity separated by quiet gaps.

A burst is a maximal run of a tag's occurrences (by arrival time) in which
consecutive occurrences are less than ``gap`` seconds apart, the session
window of streaming systems applied per tag. Occurrences are first reduced to
one row per (5 s pane, tag) with the first and last arrival in it; since a
pane is shorter than the gap, bursts never split inside a pane and can be
found exactly from those rows. A hot tag therefore costs one row per pane,
not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions.time import pane_index
from tagwave.operators.counts import tag_occurrences

BURST_GAP_SECONDS = 60
PANE_SECONDS = 5


def tag_bursts(posts: DataFrame, gap: int = BURST_GAP_SECONDS, pane: int = PANE_SECONDS) -> DataFrame:
    """``tag, burst_start, burst_end, n_occurrences, peak_pane_cnt`` per burst.

    ``peak_pane_cnt`` is the most occurrences of the tag in one 5 s bucket of
    the burst.
    """
    if pane >= gap:
        raise ValueError("the pane must be shorter than the gap")
    occ = tag_occurrences(posts, ["received_at"])
    panes = (occ.groupBy(pane_index("received_at", pane).alias("pane"), "tag")
             .agg(F.count(F.lit(1)).alias("cnt"), F.min("received_at").alias("t_first"),
                  F.max("received_at").alias("t_last")))
    w = Window.partitionBy("tag").orderBy("pane")
    prev_last = F.lag("t_last").over(w)
    gap_us = F.lit(gap * 1_000_000)
    starts = (prev_last.isNull()
              | ((F.unix_micros("t_first") - F.unix_micros(prev_last)) >= gap_us)).cast("long")
    numbered = (panes.withColumn("_start", starts)
                .withColumn("_burst", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("tag", "_burst").agg(
        F.min("t_first").alias("burst_start"), F.max("t_last").alias("burst_end"),
        F.sum("cnt").cast("long").alias("n_occurrences"), F.max("cnt").alias("peak_pane_cnt"))
        .select("tag", "burst_start", "burst_end", "n_occurrences", "peak_pane_cnt"))
