"""Batch jobs over a folder of stored tables, one function per report.

Each job takes a session and the folder holding ``tweets.parquet`` and the
lookup tables, reads them with declared schemas and returns a lazy DataFrame.
Intermediate results shared by several reports (windowed counts, rankings, the
tick table) are built by the helpers below, so every report is one Catalyst
plan that reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions.normalize import normalized_tag
from tagwave.operators import (accounts, automation, boards, bursts, counts, extract, forecast, langid, languages,
                               monitor, payloads, posts, ranking, related, retweets, sketches)
from tagwave.sources import feed
from tagwave.sources.tables import (read_blocked_langs, read_feed, read_lang_names,
                                    read_tweets)

# The moment the as-of boards are shown for: 2025-03-01 13:45:00 UTC.
BOARDS_AS_OF = 1740836700
# Forecasts are made after this moment and learnt from what came before: 2025-03-01 13:00:00 UTC.
FORECAST_AFTER = 1740834000


# -- extraction -------------------------------------------------------------

def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.tokens(read_tweets(spark, data_dir))


def tokens_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.tokens_by_lang(read_tweets(spark, data_dir))


def hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.hashtags(read_tweets(spark, data_dir))


def hashtags_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.hashtags_by_lang(read_tweets(spark, data_dir))


# -- counts -----------------------------------------------------------------

def tick_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.tick_buckets(read_tweets(spark, data_dir))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.tag_counts(read_tweets(spark, data_dir))


def lang_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.lang_tag_counts(read_tweets(spark, data_dir))


# -- rankings ---------------------------------------------------------------

def _rankings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-language counts, global top 10 and per-language top 10 from one scan.

    The global counts are the per-language counts summed over languages, so
    both rankings share one tag extraction and one pane aggregation.
    """
    by_lang = counts.lang_tag_counts(read_tweets(spark, data_dir))
    top_global = ranking.top_tags(counts.global_from_lang_counts(by_lang))
    top_by_lang = ranking.top_tags_by_lang(by_lang)
    return by_lang, top_global, top_by_lang


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_tags(counts.tag_counts(read_tweets(spark, data_dir)))


def top_tags_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_tags_by_lang(counts.lang_tag_counts(read_tweets(spark, data_dir)))


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    _, top_global, top_by_lang = _rankings(spark, data_dir)
    return ranking.ranked_lists(top_global, top_by_lang)


def top_langs_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    by_lang, top_global, _ = _rankings(spark, data_dir)
    return ranking.top_langs_by_tag(top_global, by_lang)


def top_langs(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = read_tweets(spark, data_dir)
    occ = counts.tag_occurrences(tweets.where(F.col("lang").isNotNull()), ["received_at", "lang"])
    per_lang = counts.panes_to_windows(counts.pane_counts(occ, "received_at", 5, ["lang"]),
                                       60, 5, ["lang"]).withColumnRenamed("cnt", "n_tags")
    return ranking.top_langs(per_lang, k=4)


def custom_window_top_tags(spark: SparkSession, data_dir: str, window: int = 300,
                           slide: int = 60, k: int = 20) -> DataFrame:
    return ranking.top_tags(counts.tag_counts(read_tweets(spark, data_dir), window, slide), k)


def hourly_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = counts.windowed_tag_counts(read_tweets(spark, data_dir), ("tag",), 3600, 3600)
    hourly = hourly.withColumn("hour_start", F.timestamp_seconds(F.col("window_end") - F.lit(3600)))
    return ranking.top_tags(hourly, time_col="hour_start")


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rising_tags(counts.tag_counts(read_tweets(spark, data_dir)))


def top_tag_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_tag_tenure(top_tags(spark, data_dir))


def retweet_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global top 10 over original posts, so that repeated retweets of one post don't decide it."""
    return ranking.top_tags(counts.tag_counts(read_tweets(spark, data_dir).where("retweet_of is null")))


def tag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return related.tag_spread(top_tags_by_lang(spark, data_dir))


# -- ticks and monitoring ---------------------------------------------------

def window_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.window_ticks(read_tweets(spark, data_dir))


def idle_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.idle_trip(window_ticks(spark, data_dir))


def idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.idle_periods(window_ticks(spark, data_dir))


def tick_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = read_tweets(spark, data_dir)
    return monitor.tick_summary(tweets, counts.tag_counts(tweets))


def lang_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = read_tweets(spark, data_dir)
    return monitor.lang_activity(tweets, counts.lang_tag_counts(tweets))


def board_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = read_tweets(spark, data_dir)
    return boards.board_changes(monitor.tick_range(tweets), ranking.top_tags(counts.tag_counts(tweets)))


# -- payloads ---------------------------------------------------------------

def payload_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = read_tweets(spark, data_dir)
    return payloads.payload_top_tags(monitor.tick_range(tweets),
                                      ranking.top_tags(counts.tag_counts(tweets)))


def payload_top_tags_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = read_tweets(spark, data_dir)
    return payloads.payload_top_tags_by_lang(
        monitor.tick_range(tweets), ranking.top_tags_by_lang(counts.lang_tag_counts(tweets)))


def text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.text_report(top_tags_by_lang(spark, data_dir))


def _named_top_by_lang(spark: SparkSession, data_dir: str, top_by_lang: DataFrame) -> DataFrame:
    named = languages.language_names(top_by_lang, read_lang_names(spark, data_dir))
    return languages.blocked_languages(named, read_blocked_langs(spark, data_dir))


def named_board_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = read_tweets(spark, data_dir)
    named = _named_top_by_lang(spark, data_dir, ranking.top_tags_by_lang(counts.lang_tag_counts(tweets)))
    return payloads.named_board_payload(monitor.tick_range(tweets), named)


# -- languages and boards ---------------------------------------------------

def language_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return (languages.language_names(top_tags_by_lang(spark, data_dir), read_lang_names(spark, data_dir))
            .select("window_end", "lang", "lang_name", "rank", "tag", "cnt"))


def blocked_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return (languages.blocked_languages(top_tags_by_lang(spark, data_dir),
                                        read_blocked_langs(spark, data_dir))
            .select("window_end", "lang", "rank", "tag", "cnt"))


def unknown_lang_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return languages.unknown_lang_codes(read_tweets(spark, data_dir), read_lang_names(spark, data_dir))


def latest_boards(spark: SparkSession, data_dir: str, as_of: int = BOARDS_AS_OF) -> DataFrame:
    return boards.boards_from_posts(read_tweets(spark, data_dir), as_of)


def dashboard_view(spark: SparkSession, data_dir: str, as_of: int = BOARDS_AS_OF) -> DataFrame:
    return boards.dashboard_view(latest_boards(spark, data_dir, as_of),
                                 read_lang_names(spark, data_dir), read_blocked_langs(spark, data_dir))


# -- per-post reports -------------------------------------------------------

def dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.dedup_feed(read_tweets(spark, data_dir))


def tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.tag_totals(read_tweets(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, delay_seconds: int = 30) -> DataFrame:
    return posts.late_arrivals(read_tweets(spark, data_dir), delay_seconds)


def event_time_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    firsts = posts.dedup_feed(read_tweets(spark, data_dir))
    return (counts.windowed_tag_counts(firsts, ("tag",), 60, 5, time_col="created_at")
            .select("window_end", "tag", "cnt"))


def event_time_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_tags(event_time_tag_counts(spark, data_dir))


# -- retweets and related tags ------------------------------------------------

def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return related.related_tags(dedup_feed(spark, data_dir))


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    return retweets.retweet_cascades(dedup_feed(spark, data_dir))


def trend_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retweets.trend_posts(dedup_feed(spark, data_dir), top_tags(spark, data_dir))


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return retweets.account_influence(dedup_feed(spark, data_dir))


def restore_cut_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return retweets.restore_cut_retweets(read_tweets(spark, data_dir))


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return automation.automated_accounts(dedup_feed(spark, data_dir))


# -- raw feed ---------------------------------------------------------------

def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_posts(read_feed(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_rejects(read_feed(spark, data_dir))


# -- normalised, approximate and learned reports -----------------------------

def normalized_tag_counts(spark: SparkSession, data_dir: str, window: int = 60, slide: int = 5) -> DataFrame:
    """Windowed counts of tags in normal form (NFKC, lower case, no trailing punctuation).

    Occurrences are counted per (pane, exact tag) first, so the normalising
    UDF sees each distinct spelling once per pane, not every occurrence; the
    pane rows are then expanded into windows and summed per normal form.
    """
    occ = counts.tag_occurrences(read_tweets(spark, data_dir), ["received_at"])
    exact = counts.pane_counts(occ, "received_at", slide, ["tag"])
    normal = (exact.select("pane", normalized_tag("tag").alias("norm_tag"), "cnt")
              .where(F.col("norm_tag") != F.lit("#")))
    return counts.panes_to_windows(normal, window, slide, ["norm_tag"]).select("window_end", "norm_tag", "cnt")


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(read_tweets(spark, data_dir))


def approx_top_tags_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(read_tweets(spark, data_dir), group=["lang"])


def approx_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets = read_tweets(spark, data_dir)
    return sketches.distinct_tags(tweets, monitor.tick_range(tweets))


def approx_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.count_min_counts(read_tweets(spark, data_dir))


def board_forecast(spark: SparkSession, data_dir: str, after: int = FORECAST_AFTER) -> DataFrame:
    return forecast.board_forecast(counts.tag_counts(read_tweets(spark, data_dir)), after)


def lang_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    return langid.assign_languages(read_tweets(spark, data_dir), read_lang_names(spark, data_dir))


def top_account_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.top_account_share(read_tweets(spark, data_dir))


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bursts.tag_bursts(read_tweets(spark, data_dir))
