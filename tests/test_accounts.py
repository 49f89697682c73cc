"""Account shares on hand-built posts."""

import re

from pyspark.sql import functions as F

from helpers import data_dir
from tagwave.operators import accounts
from tagwave.plans import jobs


def test_leader_and_share_of_each_window(spark):
    # Made-up posts: seconds, account, text. Account 7 returns within the window of its first post.
    rows = [(0, 7, "#a #b"), (1, 5, "#a #c"), (12, 7, "#a"), (12, 9, "no tag"), (62, 5, "#x"), (200, 3, "#y"), (200, 2, "#y"), (None, 1, "#z")]
    df = spark.createDataFrame(rows, "s long, user_id long, text string").withColumn("received_at", F.timestamp_seconds("s"))
    got = {r.window_end: (r.user_id, r.n_tags, r.total_tags, r.share) for r in accounts.top_account_share(df).collect()}
    expected = {end: (5, 2, 4, 0.5) for end in (5, 10)}
    expected |= {end: (7, 3, 5, 0.6) for end in range(15, 61, 5)}
    expected |= {end: (5, 1, 2, 0.5) for end in (65, 70)}
    expected |= {end: (5, 1, 1, 1.0) for end in range(75, 121, 5)}
    expected |= {end: (2, 1, 2, 0.5) for end in range(205, 261, 5)}
    assert got == expected


def test_account_shares_hold_no_row_per_account_and_window(spark):
    plan = jobs.top_account_share(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"keys=\[([^\]]*)\]", plan)
    assert keys and not any("window_end" in k and "user_id" in k for k in keys)
