"""Per-post operations: first delivery of each post, tag totals and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions.text import hashtag_array, may_hold_tags
from tagwave.functions.time import pane_index
from tagwave.operators.monitor import running_total

POST_COLUMNS = ("tweet_id", "received_at", "created_at", "user_id", "lang", "text", "retweet_of")


def dedup_feed(posts: DataFrame) -> DataFrame:
    """One row per tweet_id: the earliest delivery.

    Ties on received_at are broken by created_at, user_id, lang, text and
    retweet_of, nulls first. Groups are the deliveries of one post, so they
    stay small even when one account writes a large share of the feed; Spark
    plans the ``rank == 1`` filter as a group limit before the shuffle.
    """
    order = [F.col(c).asc_nulls_first() for c in POST_COLUMNS[1:]]
    w = Window.partitionBy("tweet_id").orderBy(*order)
    return (posts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select(*POST_COLUMNS))


def tag_totals(posts: DataFrame) -> DataFrame:
    """Whole-feed totals per tag: occurrences, distinct posts, first and last arrival."""
    occ = (posts.where(may_hold_tags("text"))
           .select("tweet_id", "received_at", F.explode(hashtag_array("text")).alias("tag")))
    return (occ.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.count_distinct("tweet_id").alias("n_posts"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"))
        .select("tag", "n_occurrences", "n_posts", "first_seen", "last_seen"))


# Rows are grouped into arrival buckets of this many seconds for the running maximum.
LATE_BUCKET_SECONDS = 1


def late_arrivals(posts: DataFrame, delay_seconds: int = 30,
                  bucket_seconds: int = LATE_BUCKET_SECONDS) -> DataFrame:
    """Rows written more than ``delay_seconds`` before what the feed had already shown.

    For a row r, M is the greatest created_at among rows received strictly
    before r, and r's watermark is M - delay; r is late when created_at is
    earlier than its watermark. The running maximum is computed in two levels:
    over arrival buckets (one row per bucket, itself a two-level running
    maximum over day blocks) and within a bucket (partitioned by bucket), so no
    task orders the whole feed or its whole time span.
    Output: ``tweet_id, received_at, created_at, watermark, lateness_ms``.
    """
    rows = posts.select("tweet_id", "received_at", "created_at",
                        pane_index("received_at", bucket_seconds).alias("_b"),
                        F.unix_micros("received_at").alias("_rt"))
    per_bucket = rows.groupBy("_b").agg(F.max(F.unix_micros("created_at")).alias("_bmax"))
    bucket_prefix = running_total(per_bucket, "_b", "_bmax", "_before", how="max", inclusive=False,
                                  block=max(1, 86_400 // bucket_seconds))
    # Strictly earlier arrivals in the same bucket: range frame ending one microsecond back.
    same_bucket = Window.partitionBy("_b").orderBy("_rt").rangeBetween(Window.unboundedPreceding, -1)
    with_max = (rows.withColumn("_within", F.max(F.unix_micros("created_at")).over(same_bucket))
                .join(bucket_prefix.select("_b", "_before"), "_b", "left")
                .withColumn("_m", F.greatest("_before", "_within")))
    watermark_us = F.col("_m") - F.lit(int(delay_seconds) * 1_000_000)
    late = (with_max.withColumn("_wm", watermark_us)
            .where(F.col("_wm").isNotNull() & (F.unix_micros("created_at") < F.col("_wm"))))
    lateness = ((F.col("_wm") - F.unix_micros("created_at")) / F.lit(1000)).cast("long")
    return late.select("tweet_id", "received_at", "created_at", F.timestamp_micros("_wm").alias("watermark"),
                       lateness.alias("lateness_ms"))
