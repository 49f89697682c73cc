"""Leaderboard messages: JSON payloads per tick and the console text report.

Every tick of the tick table gets a payload, ``[]`` when its window holds no
tag. Lists are built from rows already cut to k per group, so each collected
array is bounded by k (and the per-language message by k times the number of
languages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.operators.ranking import tag_list

EMPTY_PAYLOAD = "[]"


def _per_tick(ticks: DataFrame, payloads: DataFrame) -> DataFrame:
    return (ticks.select("window_end").join(payloads, "window_end", "left")
            .select("window_end", F.coalesce("payload", F.lit(EMPTY_PAYLOAD)).alias("payload")))


def global_payloads(top_global: DataFrame) -> DataFrame:
    """``window_end, payload`` for windows with tags: ``[{"tag", "count"}, ...]``."""
    return top_global.groupBy("window_end").agg(F.to_json(tag_list()).alias("payload"))


def payload_top_tags(ticks: DataFrame, top_global: DataFrame) -> DataFrame:
    """The global message of every tick, ``[]`` for ticks without tags."""
    return _per_tick(ticks, global_payloads(top_global))


def _lang_objects(top_by_lang: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (window_end, lang) with its ordered ``topTags`` list."""
    return top_by_lang.groupBy("window_end", "lang", *extra).agg(tag_list().alias("topTags"))


def lang_payloads(top_by_lang: DataFrame) -> DataFrame:
    """``window_end, payload`` with ``[{"lang", "topTags"}, ...]`` ordered by lang, null first.

    The null language's object has no ``lang`` key, as ``to_json`` omits null fields.
    """
    objs = _lang_objects(top_by_lang)
    keyed = F.struct(F.col("lang").isNotNull().alias("k"), F.col("lang").alias("lang"),
                     F.col("topTags").alias("topTags"))
    ordered = F.transform(F.array_sort(F.collect_list(keyed)),
                          lambda o: F.struct(o["lang"].alias("lang"), o["topTags"].alias("topTags")))
    return objs.groupBy("window_end").agg(F.to_json(ordered).alias("payload"))


def payload_top_tags_by_lang(ticks: DataFrame, top_by_lang: DataFrame) -> DataFrame:
    """The per-language message of every tick, ``[]`` for ticks without tags."""
    return _per_tick(ticks, lang_payloads(top_by_lang))


def named_payloads(named_top_by_lang: DataFrame) -> DataFrame:
    """``[{"lang", "name", "topTags"}, ...]`` per window_end, ordered by lang.

    Input rows carry ``lang_name`` and have already passed the name and block filters.
    """
    objs = _lang_objects(named_top_by_lang, ("lang_name",))
    keyed = F.struct(F.col("lang").alias("lang"), F.col("lang_name").alias("name"),
                     F.col("topTags").alias("topTags"))
    return objs.groupBy("window_end").agg(F.to_json(F.array_sort(F.collect_list(keyed))).alias("payload"))


def named_board_payload(ticks: DataFrame, named_top_by_lang: DataFrame) -> DataFrame:
    """The page's per-language message of every tick, ``[]`` when no language remains."""
    return _per_tick(ticks, named_payloads(named_top_by_lang))


def text_report(top_by_lang: DataFrame) -> DataFrame:
    """``window_end, lang, report``: ``'<lang> :'``, LF, then `` (tag,count)`` per entry."""
    objs = _lang_objects(top_by_lang)
    entries = F.transform("topTags", lambda e: F.concat(F.lit(" ("), e["tag"], F.lit(","),
                                                        e["count"].cast("string"), F.lit(")")))
    report = F.concat(F.coalesce(F.col("lang"), F.lit("null")), F.lit(" :\n"), F.array_join(entries, ""))
    return objs.select("window_end", "lang", report.alias("report"))
