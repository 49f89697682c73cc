"""Leaderboards: bounded top-k lists per window and per window and language.

Ranking uses ``row_number`` over a window partition filtered by ``rank <= k``
with a literal k, which Spark plans as a ``WindowGroupLimit`` on both sides of
the shuffle: each map task forwards at most k rows per group, so a dominant
language or window never sends its whole tail through the exchange. Ties are
broken by tag in code-point order (Spark's binary string order), giving ranks
1..n without gaps or shared ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwave import DEFAULT_TOP_K


def top_k(rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..n in ``rank_col``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def by_count(score: str = "cnt", tie: str = "tag") -> list[Column]:
    return [F.col(score).desc(), F.col(tie).asc()]


def top_tags(tag_counts: DataFrame, k: int = DEFAULT_TOP_K, time_col: str = "window_end") -> DataFrame:
    """``window_end, rank, tag, cnt``: the k most frequent tags of each window."""
    return top_k(tag_counts, [time_col], by_count(), k).select(time_col, "rank", "tag", "cnt")


def top_tags_by_lang(lang_tag_counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``window_end, lang, rank, tag, cnt``: the k most frequent tags per window and language."""
    return (top_k(lang_tag_counts, ["window_end", "lang"], by_count(), k)
            .select("window_end", "lang", "rank", "tag", "cnt"))


def tag_list(rank: str = "rank", tag: str = "tag", cnt: str = "cnt") -> Column:
    """Aggregate: the group's entries as ``array<struct<tag, count>>`` in rank order.

    Groups are already cut to k entries, so the collected list is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(tag).alias("t"),
                                                   F.col(cnt).alias("c"))))
    return F.transform(entries, lambda e: F.struct(e["t"].alias("tag"), e["c"].alias("count")))


def ranked_lists(top_global: DataFrame, top_by_lang: DataFrame) -> DataFrame:
    """One ordered list per (window_end, scope, lang): scope 'global' or 'lang'."""
    rows = (top_global.select("window_end", F.lit("global").alias("scope"),
                              F.lit(None).cast("string").alias("lang"), "rank", "tag", "cnt")
            .unionByName(top_by_lang.select("window_end", F.lit("lang").alias("scope"),
                                            "lang", "rank", "tag", "cnt")))
    return (rows.groupBy("window_end", "scope", "lang").agg(tag_list().alias("top_tags"))
            .select("window_end", "scope", "lang", "top_tags"))


def top_langs_by_tag(top_global: DataFrame, lang_tag_counts: DataFrame) -> DataFrame:
    """For each tag of each window's global list, all its languages by count.

    Output: ``window_end, tag, tag_rank, lang, cnt, lang_rank``; languages are
    ordered by cnt descending, then code point, the null language last.
    """
    leaders = top_global.select("window_end", "tag", F.col("rank").alias("tag_rank"))
    joined = lang_tag_counts.join(leaders, ["window_end", "tag"], "inner")
    w = Window.partitionBy("window_end", "tag").orderBy(F.col("cnt").desc(),
                                                       F.col("lang").asc_nulls_last())
    return (joined.withColumn("lang_rank", F.row_number().over(w))
            .select("window_end", "tag", "tag_rank", "lang", "cnt", "lang_rank"))


def top_langs(lang_occurrences: DataFrame, k: int = 4) -> DataFrame:
    """``window_end, lang_rank, lang, n_tags``: the k languages with most tag occurrences.

    ``lang_occurrences`` holds ``window_end, lang, n_tags``; null languages are not ranked.
    """
    ranked = top_k(lang_occurrences.where(F.col("lang").isNotNull()), ["window_end"],
                   by_count("n_tags", "lang"), k, "lang_rank")
    return ranked.select("window_end", "lang_rank", "lang", "n_tags")


def rising_tags(tag_counts: DataFrame, window: int = 60, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Tags whose count rose most against the previous, non-overlapping window.

    ``prev_cnt`` is the tag's count at ``window_end - window`` (0 if absent).
    Output: ``window_end, rank, tag, cnt, prev_cnt, rise``.
    """
    prev = tag_counts.select((F.col("window_end") + F.lit(window)).alias("window_end"), "tag",
                             F.col("cnt").alias("prev_cnt"))
    rises = (tag_counts.join(prev, ["window_end", "tag"], "left")
             .withColumn("prev_cnt", F.coalesce("prev_cnt", F.lit(0)).cast("long"))
             .withColumn("rise", F.col("cnt") - F.col("prev_cnt"))
             .where(F.col("rise") > 0))
    return (top_k(rises, ["window_end"], by_count("rise"), k)
            .select("window_end", "rank", "tag", "cnt", "prev_cnt", "rise"))


def top_tag_tenure(top_global: DataFrame) -> DataFrame:
    """For each tag that ever ranked: ticks on the board, first/last tick, best rank, peak count."""
    return (top_global.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.min("window_end").alias("first_tick"),
        F.max("window_end").alias("last_tick"),
        F.min("rank").alias("best_rank"),
        F.max("cnt").alias("peak_cnt"))
        .select("tag", "n_ticks", "first_tick", "last_tick", "best_rank", "peak_cnt"))
