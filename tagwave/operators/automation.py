"""Tell automated accounts from people by how they post, without labelled examples.

Three habits are measured: how often an account's posts have the same first hashtag, how
many it writes in a busy minute, and how seldom it pauses. Each is cut into a few
steps. A mixture of two kinds of accounts, whose habits are independent within a kind,
is then fitted to the number of accounts in each combination of steps. The table of
combinations has a fixed size, however many accounts there are.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwave.functions.text import hashtag_array, token_array
from tagwave.functions.time import pane_index

STEPS = {
    "same_opening": (0.2, 0.4, 0.6, 0.8),
    "per_minute": (1.5, 2.5, 4.0, 8.0),
    "steadiness": (0.1, 0.25, 0.5, 0.75),
}


def posting_habits(posts: DataFrame) -> DataFrame:
    """``user_id, n_posts`` and the habits of each account; ``posts`` has one row per post.

    ``same_opening`` is the share of its posts with its commonest first hashtag, or
    first word where a post has no tag, ``per_minute`` the posts in minutes with any, ``steadiness`` the share of
    minutes with posts from its first to its last.
    """
    rows = posts.select("user_id", pane_index("created_at", 60).alias("minute"),
                        F.coalesce(F.get(hashtag_array("text"), F.lit(0)), F.get(token_array("text"), F.lit(0)), F.lit("")).alias("opening"))
    openings = rows.groupBy("user_id", "opening").agg(F.count(F.lit(1)).alias("n")).groupBy("user_id").agg(F.sum("n").alias("n_posts"), F.max("n").alias("most"))
    minutes = rows.groupBy("user_id", "minute").agg(F.count(F.lit(1)).alias("n")).groupBy("user_id").agg(
        F.avg("n").alias("per_minute"), (F.count(F.lit(1)) / (F.max("minute") - F.min("minute") + 1)).alias("steadiness"))
    return openings.join(minutes, "user_id").select(
        "user_id", "n_posts", (F.col("most") / F.col("n_posts")).alias("same_opening"), "per_minute", "steadiness")


def _step(habit: str) -> Column:
    """The number of the habit's bounds that the account reaches."""
    return sum((F.col(habit) >= bound).cast("int") for bound in STEPS[habit]).alias(f"{habit}_step")


def fit_kinds(cells: dict[tuple[int, ...], int], rounds: int = 200) -> dict[tuple[int, ...], float]:
    """The chance of each combination of steps to belong to an automated account.

    ``cells`` has the number of accounts per combination. Expectation maximisation
    starts from the combinations that reach most steps; one made-up account per step
    and kind keeps every chance above zero.
    """
    sizes = [len(bounds) + 1 for bounds in STEPS.values()]
    keys = np.array(list(itertools.product(*map(range, sizes))))
    n = np.array([cells.get(tuple(key), 0) for key in keys.tolist()], float)
    chance = (keys.sum(1) >= 0.75 * sum(s - 1 for s in sizes)).astype(float)
    for _ in range(rounds):
        likelihood = []
        for weight in (chance * n, (1 - chance) * n):
            value = np.full(len(keys), weight.sum() + 1)
            for column, size in enumerate(sizes):
                counts = np.bincount(keys[:, column], weight, size) + 1 / size
                value *= (counts / counts.sum())[keys[:, column]]
            likelihood.append(value)
        chance = likelihood[0] / (likelihood[0] + likelihood[1])
    return {tuple(key): float(c) for key, c in zip(keys.tolist(), chance)}


def automated_accounts(posts: DataFrame, least_posts: int = 10) -> DataFrame:
    """``user_id, n_posts``, the habits, ``chance`` and ``automated`` for every account.

    Accounts with fewer than ``least_posts`` posts show no habits: their chance is null,
    and they count as people.
    """
    habits = posting_habits(posts)
    steps = [_step(habit) for habit in STEPS]
    enough = habits.where(F.col("n_posts") >= least_posts)
    counted = enough.select(*steps).groupBy(*[f"{habit}_step" for habit in STEPS]).count().collect()  # 125 rows at most
    chances = fit_kinds({tuple(row)[:-1]: row["count"] for row in counted})
    table = F.create_map(*[F.lit(x) for key, chance in chances.items() for x in ("-".join(map(str, key)), chance)])
    key = F.concat_ws("-", *steps)
    judged = habits.withColumn("chance", F.when(F.col("n_posts") >= least_posts, table[key]))
    return judged.withColumn("automated", F.coalesce(F.col("chance") >= 0.5, F.lit(False)))
