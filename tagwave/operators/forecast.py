"""Forecast which tags will be on the global board a minute from now.

What tells most is where a tag stands now and where it comes from. So each tag of a
tick falls into a class by its count against the tenth of the board, and by its count
against that of a minute ago. How often tags of each class were on the board a minute
later is learnt from the ticks before a given moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwave import DEFAULT_TOP_K
from tagwave.operators.ranking import top_tags
from tagwave.session import stored

# Class bounds: shares of the tenth count, and of the tag's own count a minute ago.
STANDING = (0.2, 0.4, 0.6, 0.8, 1.0, 1.25, 1.6, 2.2, 4.0)
TREND = (0.5, 0.8, 1.25, 2.0)
# Each class starts with so many made-up cases of average outcome.
PRIOR_CASES = 5.0


def _class_of(value: Column, bounds: tuple[float, ...]) -> Column:
    return sum((value >= bound).cast("int") for bound in bounds)


def _classes(tag_counts: DataFrame, horizon: int, k: int) -> tuple[DataFrame, DataFrame]:
    """``window_end, tag, standing, trend`` of every tag and tick, and the boards."""
    board = stored(top_tags(tag_counts, k).select("window_end", "tag", "cnt"), "boards")
    last = board.groupBy("window_end").agg(F.min("cnt").alias("last"), F.count(F.lit(1)).alias("listed"))
    before = tag_counts.select((F.col("window_end") + horizon).alias("window_end"), "tag", F.col("cnt").alias("before"))
    # A board that isn't full has room for every tag.
    bar = F.when(F.col("listed") == k, F.col("last")).otherwise(F.lit(1))
    classed = (tag_counts.join(last, "window_end").join(before, ["window_end", "tag"], "left")
               .select("window_end", "tag", _class_of(F.col("cnt") / bar, STANDING).alias("standing"),
                       _class_of(F.col("cnt") / F.coalesce("before", F.lit(0.5)), TREND).alias("trend")))
    return classed, board


def board_forecast(tag_counts: DataFrame, after: int, horizon: int = 60, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``window_end, tag, chance`` for every tag of each tick after ``after``.

    ``chance`` is the estimated probability that the tag is among the top ``k`` at
    window_end + ``horizon``. It depends on the tag's counts so far and on what was
    learnt up to ``after``; without any earlier tick it is the same for all.
    """
    classed, board = _classes(tag_counts, horizon, k)
    outcome = board.select((F.col("window_end") - horizon).alias("window_end"), "tag", F.lit(1.0).alias("hit"))
    past = classed.where(F.col("window_end") + horizon <= after).join(outcome, ["window_end", "tag"], "left")
    learnt = stored(past.groupBy("standing", "trend").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("hit"), F.lit(0.0)).alias("hits")), "forecast-classes")
    total = learnt.agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).first()
    mean = (total["hits"] or 0.0) / total["n"] if total["n"] else 0.5
    chances = learnt.select("standing", "trend", ((F.col("hits") + PRIOR_CASES * mean) / (F.col("n") + PRIOR_CASES)).alias("chance"))
    # One row per class, 50 at most.
    return (classed.where(F.col("window_end") > after).join(F.broadcast(chances), ["standing", "trend"], "left")
            .select("window_end", "tag", F.coalesce("chance", F.lit(mean)).alias("chance")))
