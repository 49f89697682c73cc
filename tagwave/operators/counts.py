"""Hashtag counts over sliding and tumbling windows.

Three equivalent plans are used, chosen by the cardinality of the key:

- Per-tag counts expand each occurrence into the ``window / slide`` windows
  holding it and aggregate once. Map-side partial aggregation merges the
  overlapping windows of a tag seen in adjacent panes of the same task, so a
  hot tag costs about (panes in the task + 11) rows, and a one-off tag 12 rows,
  in a single shuffle.
- Low-cardinality keys (per tick or per tick and language) are first counted
  per pane (one slide-wide bucket), and only the pane rows are expanded into
  windows and summed again (Li et al., "No Pane, No Gain", SIGMOD Record 2005),
  which touches one row per pane instead of one per post.
- Keys with very many values that are summarised further, such as accounts, are counted
  per pane and summed over ranges of panes, so only pane rows are shuffled and held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwave import DEFAULT_SLIDE_SECONDS, DEFAULT_WINDOW_SECONDS
from tagwave.functions.text import hashtag_array, hashtag_count, may_hold_tags
from tagwave.functions.time import check_window, pane_index, window_ends


def tag_occurrences(posts: DataFrame, carry: Sequence[str] = ("received_at", "lang")) -> DataFrame:
    """One row per hashtag occurrence with the ``carry`` columns and ``tag``."""
    return posts.where(may_hold_tags("text")).select(*carry, F.explode(hashtag_array("text")).alias("tag"))


def pane_counts(rows: DataFrame, time_col: str, slide: int, keys: Sequence[str],
                measures: dict[str, Column] | None = None) -> DataFrame:
    """Aggregate ``rows`` per (pane, keys); by default ``cnt`` = number of rows."""
    aggs = measures or {"cnt": F.count(F.lit(1))}
    return (rows.groupBy(pane_index(time_col, slide).alias("pane"), *keys)
            .agg(*[expr.alias(name) for name, expr in aggs.items()]))


def panes_to_windows(panes: DataFrame, window: int, slide: int, keys: Sequence[str],
                     measures: Sequence[str] = ("cnt",)) -> DataFrame:
    """Sum additive pane measures into every window holding the pane.

    Output: ``window_end`` (epoch seconds), ``keys`` and the summed measures.
    """
    check_window(window, slide)
    expanded = panes.select(F.explode(window_ends("pane", window, slide)).alias("window_end"),
                            *keys, *measures)
    return (expanded.groupBy("window_end", *keys)
            .agg(*[F.sum(m).cast("long").alias(m) for m in measures]))


def windowed_tag_counts(posts: DataFrame, keys: Sequence[str] = ("tag",),
                        window: int = DEFAULT_WINDOW_SECONDS, slide: int = DEFAULT_SLIDE_SECONDS,
                        time_col: str = "received_at") -> DataFrame:
    """Occurrences per (window_end, keys) over windows of ``time_col``.

    ``keys`` must include ``tag`` and may add post columns such as ``lang``.
    """
    check_window(window, slide)
    carry = [k for k in keys if k != "tag"]
    occ = posts.where(may_hold_tags("text")).select(pane_index(time_col, slide).alias("pane"), *carry,
                                                    F.explode(hashtag_array("text")).alias("tag"))
    expanded = occ.select(F.explode(window_ends("pane", window, slide)).alias("window_end"), *keys)
    return expanded.groupBy("window_end", *keys).agg(F.count(F.lit(1)).alias("cnt"))


def window_sums(measure: str, keys: Sequence[str], n: int) -> Column:
    """Array with the sums of ``measure`` per ``keys`` in each of the ``n`` windows holding the row's pane, first window first."""
    by_pane = Window.partitionBy(*keys).orderBy("pane")
    return F.array(*[F.sum(measure).over(by_pane.rangeBetween(k - n + 1, k)) for k in range(n)])


def expand_sums(panes: DataFrame, keys: Sequence[str], sums: str, slide: int, name: str) -> DataFrame:
    """``window_end, keys, name``: one row per window from rows per (pane, keys) with an array of ``window_sums``.

    Each pane gives the windows up to the next pane of the same keys, so every window comes
    once and nothing is grouped or shuffled after the rows are multiplied.
    """
    following = F.lead("pane").over(Window.partitionBy(*keys).orderBy("pane"))
    n = F.size(sums)
    own = panes.where(F.col("pane").isNotNull()).withColumn("_own", F.least(n, F.coalesce(following - F.col("pane"), n)).cast("int"))
    return (own.select("pane", *keys, F.posexplode(F.slice(sums, F.lit(1), F.col("_own"))).alias("_k", name))
            .select(((F.col("pane") + F.col("_k") + 1) * F.lit(slide)).alias("window_end"), *keys, name))


def tag_counts(posts: DataFrame, window: int = DEFAULT_WINDOW_SECONDS,
               slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """``window_end, tag, cnt``: occurrences per arrival-time window and tag."""
    return windowed_tag_counts(posts, ("tag",), window, slide).select("window_end", "tag", "cnt")


def lang_tag_counts(posts: DataFrame, window: int = DEFAULT_WINDOW_SECONDS,
                    slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """``window_end, lang, tag, cnt``: occurrences per window, language and tag."""
    return (windowed_tag_counts(posts, ("lang", "tag"), window, slide)
            .select("window_end", "lang", "tag", "cnt"))


def global_from_lang_counts(lang_counts: DataFrame) -> DataFrame:
    """Sum per-language windowed counts over languages."""
    return (lang_counts.groupBy("window_end", "tag")
            .agg(F.sum("cnt").cast("long").alias("cnt")))


def _with_tag_count(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Evaluate the tag regex once per row, before aggregating.
    return posts.select("received_at", *keys, hashtag_count("text").alias("k"))


def tick_buckets(posts: DataFrame, slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """Per non-empty arrival bucket: ``bucket_end, n_rows, n_tags``."""
    stats = pane_counts(_with_tag_count(posts, []), "received_at", slide, [], {
        "n_rows": F.count(F.lit(1)),
        "n_tags": F.sum("k"),
    })
    return stats.select(((F.col("pane") + 1) * F.lit(slide)).alias("bucket_end"),
                        F.col("n_rows").cast("long"), F.col("n_tags").cast("long"))


def pane_activity(posts: DataFrame, slide: int, keys: Sequence[str] = ()) -> DataFrame:
    """Per (pane, keys): ``n_rows``, ``n_tagged`` (rows with a tag) and ``n_tags``."""
    return pane_counts(_with_tag_count(posts, keys), "received_at", slide, keys, {
        "n_rows": F.count(F.lit(1)),
        "n_tagged": F.count(F.when(F.col("k") > 0, F.lit(1))),
        "n_tags": F.sum("k"),
    })
