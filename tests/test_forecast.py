"""Board forecasts: better than the mean on stored posts, and blind to what comes later."""

from pyspark.sql import functions as F

from helpers import data_dir
from tagwave.operators import counts, forecast, monitor, ranking
from tagwave.plans import jobs
from tagwave.sources.tables import read_tweets


def test_forecast_beats_the_mean(spark):
    folder = data_dir("sf0.01")
    tweets = read_tweets(spark, folder)
    made = jobs.board_forecast(spark, folder)
    ticks = monitor.tick_range(tweets).select((F.col("window_end") - 60).alias("window_end"))
    board = ranking.top_tags(counts.tag_counts(tweets)).select((F.col("window_end") - 60).alias("window_end"), "tag", F.lit(1.0).alias("y"))
    judged = made.join(ticks, "window_end", "left_semi").join(board, ["window_end", "tag"], "left").fillna(0.0, ["y"])
    mean, error, n, least, most = judged.agg(F.avg("y"), F.avg((F.col("chance") - F.col("y")) ** 2), F.count("chance"), F.min("chance"), F.max("chance")).first()
    assert n == judged.count() > 1000 and 0 <= least <= most <= 1
    assert error <= 0.8 * mean * (1 - mean)


def test_later_posts_change_nothing(spark):
    tweets = read_tweets(spark, data_dir("sf0.001"))
    after, until = jobs.FORECAST_AFTER, jobs.FORECAST_AFTER + 600
    seen = tweets.where(F.col("received_at") < F.timestamp_seconds(F.lit(until)))
    rows = [sorted(map(tuple, forecast.board_forecast(counts.tag_counts(t), after).where(F.col("window_end") <= until).collect())) for t in (tweets, seen)]
    assert rows[0] == rows[1] and rows[0]


def test_nothing_to_learn_from(spark):
    tweets = read_tweets(spark, data_dir("sf0.001"))
    assert {r.chance for r in forecast.board_forecast(counts.tag_counts(tweets), 0).collect()} == {0.5}
