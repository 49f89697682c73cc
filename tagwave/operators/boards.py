"""Board state over time: the boards as of a moment and changes between ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave import DEFAULT_SLIDE_SECONDS, DEFAULT_TOP_K, DEFAULT_WINDOW_SECONDS
from tagwave.functions.text import hashtag_array
from tagwave.operators import ranking
from tagwave.operators.languages import block_table, bounded_broadcast, name_table


def latest_lang_boards(top_by_lang: DataFrame, as_of: int | None = None) -> DataFrame:
    """Each language's last non-empty list at or before ``as_of`` (all ticks if None).

    The latest tick per language is found by aggregation (one row per
    language) and joined back, so no language's history is gathered in one task.
    Output: ``lang, window_end, rank, tag, cnt``; null is a language of its own.
    """
    rows = top_by_lang if as_of is None else top_by_lang.where(F.col("window_end") <= F.lit(as_of))
    latest = rows.groupBy(F.col("lang").alias("latest_lang")).agg(F.max("window_end").alias("latest_end"))
    joined = rows.join(latest, F.col("lang").eqNullSafe(F.col("latest_lang"))
                       & (F.col("window_end") == F.col("latest_end")), "inner")
    return joined.select("lang", "window_end", "rank", "tag", "cnt")


def boards_from_posts(posts: DataFrame, as_of: int, window: int = DEFAULT_WINDOW_SECONDS,
                      slide: int = DEFAULT_SLIDE_SECONDS, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``latest_boards`` straight from the posts, counting only the windows that are shown.

    These are the window that ends at ``as_of`` and, per language, the last one
    that ends by then and holds a tag. The first is known beforehand; the others
    follow from each language's last tagged arrival.
    """
    until = as_of - as_of % slide
    tagged = (posts.where((F.col("received_at") < F.timestamp_seconds(F.lit(until))) & F.col("text").contains("#"))
              .select("received_at", F.unix_seconds("received_at").alias("at"), "lang", hashtag_array("text").alias("tags"))
              .where(F.size("tags") > 0))
    last_end = F.max("at") - F.max("at") % slide + window
    ends = tagged.groupBy(F.col("lang").alias("of")).agg(F.least(last_end, F.lit(until)).alias("window_end"))
    in_last = tagged.join(ends, F.col("lang").eqNullSafe(F.col("of"))).where(
        (F.col("at") >= F.col("window_end") - window) & (F.col("at") < F.col("window_end")))
    now = tagged.where(F.col("received_at") >= F.timestamp_seconds(F.lit(until - window))).withColumn("window_end", F.lit(until).cast("long"))

    def counted(rows: DataFrame, *group: str) -> DataFrame:
        return (rows.select("window_end", *group, F.explode("tags").alias("tag"))
                .groupBy("window_end", *group, "tag").agg(F.count(F.lit(1)).alias("cnt")))

    top_global = ranking.top_tags(counted(now), k).where(F.lit(as_of == until))
    return latest_boards(top_global, ranking.top_tags_by_lang(counted(in_last, "lang"), k), as_of)


def latest_boards(top_global: DataFrame, top_by_lang: DataFrame, as_of: int) -> DataFrame:
    """The global list at ``as_of`` plus every language's latest list up to ``as_of``.

    Output: ``scope, lang, window_end, rank, tag, cnt``; the global rows have
    scope 'global' and lang null, and are absent when that tick has no tag.
    """
    global_rows = top_global.where(F.col("window_end") == F.lit(as_of)).select(
        F.lit("global").alias("scope"), F.lit(None).cast("string").alias("lang"),
        "window_end", "rank", "tag", "cnt")
    lang_rows = latest_lang_boards(top_by_lang, as_of).select(
        F.lit("lang").alias("scope"), "lang", "window_end", "rank", "tag", "cnt")
    return global_rows.unionByName(lang_rows)


def dashboard_view(boards: DataFrame, lang_names: DataFrame, blocked_langs: DataFrame) -> DataFrame:
    """Boards as the page shows them: global rows as they are; language rows only
    for named, unblocked codes, with the display name attached."""
    names = bounded_broadcast(name_table(lang_names))
    blocked = bounded_broadcast(block_table(blocked_langs))
    global_rows = boards.where(F.col("scope") == "global").withColumn(
        "lang_name", F.lit(None).cast("string"))
    lang_rows = (boards.where(F.col("scope") == "lang").join(names, "lang", "inner")
                 .join(blocked, "lang", "left_anti"))
    cols = ["scope", "lang", "lang_name", "window_end", "rank", "tag", "cnt"]
    return global_rows.select(*cols).unionByName(lang_rows.select(*cols))


def board_changes(ticks: DataFrame, top_global: DataFrame, slide: int = 5) -> DataFrame:
    """Tags entering or leaving the global list between consecutive ticks.

    ``ticks`` holds ``tick_no`` and ``window_end``; every tick but the first is
    compared with the tick one slide earlier. Output: ``window_end, tag, change, rank``.
    """
    cur = top_global.select("window_end", "tag", F.col("rank").alias("cur_rank"))
    prev = top_global.select((F.col("window_end") + F.lit(slide)).alias("window_end"), "tag",
                             F.col("rank").alias("prev_rank"))
    changed = (cur.join(prev, ["window_end", "tag"], "full_outer")
               .where(F.col("cur_rank").isNull() | F.col("prev_rank").isNull()))
    compared = ticks.where(F.col("tick_no") > 0).select("window_end")
    return (changed.join(compared, "window_end", "left_semi")
            .select("window_end", "tag",
                    F.when(F.col("cur_rank").isNotNull(), F.lit("enter")).otherwise(F.lit("leave"))
                    .alias("change"),
                    F.coalesce("cur_rank", "prev_rank").alias("rank")))
