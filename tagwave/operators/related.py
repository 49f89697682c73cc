"""Hashtags that belong together, and the way of trends across languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave import DEFAULT_TOP_K
from tagwave.functions.text import hashtag_array, may_hold_tags
from tagwave.operators.ranking import top_k


def related_tags(posts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``tag, rank, related_tag, n_both, overlap``: the ``k`` tags most often used in the same posts.

    ``posts`` has one row per post. ``overlap`` is the share of posts with both tags
    among those with either. Pairs are counted by pair, so the pairs of a hot tag are
    spread over all tasks, and each task passes on ``k`` of them at most.
    """
    tags = posts.where(may_hold_tags("text")).select(F.array_sort(F.array_distinct(hashtag_array("text"))).alias("tags")).where("size(tags) > 0")
    totals = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    firsts = tags.where("size(tags) > 1").select("tags", F.posexplode("tags").alias("at", "a"))
    pairs = (firsts.select("a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both")))
    counted = (pairs.join(totals.select(F.col("tag").alias("a"), F.col("n").alias("n_a")), "a")
               .join(totals.select(F.col("tag").alias("b"), F.col("n").alias("n_b")), "b")
               .withColumn("overlap", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))))
    both_ways = counted.select("n_both", "overlap", F.explode(F.array(
        F.struct(F.col("a").alias("tag"), F.col("b").alias("related_tag")),
        F.struct(F.col("b").alias("tag"), F.col("a").alias("related_tag")))).alias("pair")).select("pair.*", "n_both", "overlap")
    order = [F.col("overlap").desc(), F.col("n_both").desc(), F.col("related_tag").asc()]
    return top_k(both_ways, ["tag"], order, k).select("tag", "rank", "related_tag", "n_both", "overlap")


def tag_spread(top_by_lang: DataFrame) -> DataFrame:
    """``tag, lang, first_tick, lag_s`` of tags on the boards of several languages.

    ``lag_s`` is how long after the first language a language picked the tag up.
    """
    firsts = top_by_lang.groupBy("tag", "lang").agg(F.min("window_end").alias("first_tick"))
    of_tag = Window.partitionBy("tag")  # one row per language
    return (firsts.withColumn("n", F.count(F.lit(1)).over(of_tag)).withColumn("lag_s", F.col("first_tick") - F.min("first_tick").over(of_tag))
            .where("n > 1").select("tag", "lang", "first_tick", "lag_s"))
