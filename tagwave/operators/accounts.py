"""Account concentration: how much of each window's tagging one account writes.

A single automated account can write a large share of a feed and push its
tags onto every board. This report names, per window, the account with the
most tag occurrences and its share of the window's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave import DEFAULT_SLIDE_SECONDS, DEFAULT_WINDOW_SECONDS
from tagwave.functions.text import hashtag_count, may_hold_tags
from tagwave.functions.time import check_window
from tagwave.operators.counts import expand_sums, pane_counts, window_sums


def top_account_share(posts: DataFrame, window: int = DEFAULT_WINDOW_SECONDS,
                      slide: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """``window_end, user_id, n_tags, total_tags, share`` for every window with tags.

    ``user_id`` is the account with most tag occurrences in the window (ties
    to the smaller id), ``n_tags`` its occurrences, ``total_tags`` the
    window's, and ``share = n_tags / total_tags``. Occurrences are summed per
    account and pane first, so the hottest account costs one row per pane and
    task, never one per post. Accounts with equal counts in a window are then
    folded into one row, so a task holds few rows per window, however many accounts there are.
    """
    n = check_window(window, slide)
    # Filter on the cheap '#' test only: a filter on the regex count itself would be
    # pushed below the projection and evaluate the regex twice.
    tagged = (posts.where(may_hold_tags("text"))
              .select("received_at", "user_id", hashtag_count("text").alias("n_tags")))
    panes = (pane_counts(tagged, "received_at", slide, ["user_id"], {"n_tags": F.sum("n_tags")})
             .where(F.col("n_tags") > 0))
    sums = panes.select("pane", "user_id", window_sums("n_tags", ["user_id"], n).alias("sums"))
    per_user = expand_sums(sums, ["user_id"], "sums", slide, "n_tags")
    levels = per_user.groupBy("window_end", "n_tags").agg(
        F.count(F.lit(1)).alias("users"), F.min("user_id").alias("first"), F.max(F.col("user_id").isNull()).alias("unnamed"))
    totals = levels.groupBy("window_end").agg(F.sum(F.col("n_tags") * F.col("users")).alias("total_tags"),
                                              F.max_by(F.struct("n_tags", F.when(~F.col("unnamed"), F.col("first")).alias("user_id")),
                                                       "n_tags").alias("leader"))
    return totals.select("window_end", "leader.user_id", "leader.n_tags", "total_tags",
                         (F.col("leader.n_tags") / F.col("total_tags")).alias("share"))
