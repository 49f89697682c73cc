"""What retweets tell: cascades, the posts behind trends, influence, and texts that were cut off.

All functions take posts with one row per tweet_id, as from ``dedup_feed``, unless
they say otherwise. A post may be retweeted by any share of all posts: counts are
aggregated before they are shuffled, and adaptive execution splits skewed joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave import DEFAULT_TOP_K
from tagwave.functions.text import hashtag_array, may_hold_tags
from tagwave.operators.components import connected_components
from tagwave.operators.posts import dedup_feed
from tagwave.operators.ranking import top_k
from tagwave.session import stored


def retweet_cascades(posts: DataFrame) -> DataFrame:
    """``cascade_id, n_posts, n_users, first_created, last_created`` of posts that repeat one another.

    Posts are linked to the id they repeat, even if no post has it; all ids joined by
    links in either direction form a cascade, named by its least id.
    """
    links = posts.where("retweet_of != tweet_id").select(F.col("tweet_id").alias("a"), F.col("retweet_of").alias("b"))
    members = connected_components(links).select(F.col("node").alias("tweet_id"), F.col("component").alias("cascade_id"))
    return posts.join(members, "tweet_id").groupBy("cascade_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_users"),
        F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"))


def trend_posts(posts: DataFrame, trends: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """For each ``tag`` of ``trends``, the ``k`` original posts carrying it that were retweeted most.

    Output: ``tag, rank, tweet_id, n_retweets, user_id, created_at, text``.
    """
    retweets = posts.where("retweet_of is not null").groupBy(F.col("retweet_of").alias("tweet_id")).agg(F.count(F.lit(1)).alias("n_retweets"))
    originals = posts.where(F.col("retweet_of").isNull() & may_hold_tags("text")).join(retweets, "tweet_id")
    tagged = originals.select(F.explode(F.array_distinct(hashtag_array("text"))).alias("tag"), "tweet_id", "n_retweets", "user_id", "created_at", "text")
    carried = tagged.join(trends.select("tag").distinct(), "tag", "left_semi")
    order = [F.col("n_retweets").desc(), F.col("created_at").asc(), F.col("tweet_id").asc()]
    return top_k(carried, ["tag"], order, k).select("tag", "rank", "tweet_id", "n_retweets", "user_id", "created_at", "text")


def account_influence(posts: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``user_id, n_retweets, influence``: how far an account's posts are carried on through retweets.

    Influence is the chance to meet an account when one follows retweets to the
    accounts they repeat, and starts at a random account with chance 1 - ``damping``
    or after an account that never retweets. It is added up step by step: what comes
    in over paths of one retweet, two, and so on, until a step adds less than
    ``tolerance`` of any account's sum.
    """
    authors = posts.select(F.col("tweet_id").alias("retweet_of"), F.col("user_id").alias("to"))
    links = stored(posts.where("retweet_of is not null").select("retweet_of", F.col("user_id").alias("from")).join(authors, "retweet_of")
                   .where("from != to").groupBy("from", "to").agg(F.count(F.lit(1)).alias("n")), "retweet-links")
    made = links.groupBy("from").agg(F.sum("n").alias("made"))
    weights = stored(links.join(made, "from").select("from", "to", (damping * F.col("n") / F.col("made")).alias("weight")), "retweet-weights")
    steps = [posts.select("user_id").distinct().withColumn("value", F.lit(1.0))]
    last = steps[0]
    while True:
        taken = []
        for _ in range(4):  # some steps in one job
            last = (weights.join(last.withColumnRenamed("user_id", "from"), "from").groupBy(F.col("to").alias("user_id"))
                    .agg(F.sum(F.col("weight") * F.col("value")).alias("value")))
            taken.append(last.withColumn("step", F.lit(len(taken))))
        done = stored(reduce(DataFrame.unionByName, taken), "influence-steps")
        last = done.where(F.col("step") == len(taken) - 1).select("user_id", "value")
        steps = [stored(reduce(DataFrame.unionByName, [*steps, done.select("user_id", "value")]).groupBy("user_id")
                        .agg(F.sum("value").alias("value")), "influence-sums")]
        added = last.join(steps[0].withColumnRenamed("value", "total"), "user_id").agg(F.max(F.col("value") / F.col("total"))).first()[0]
        if (added or 0) < tolerance:
            break
    total = steps[0].agg(F.sum("value")).first()[0]
    received = links.groupBy(F.col("to").alias("user_id")).agg(F.sum("n").alias("n_retweets"))
    return steps[0].join(received, "user_id", "left").select(
        "user_id", F.coalesce("n_retweets", F.lit(0)).cast("long").alias("n_retweets"), (F.col("value") / F.lit(total)).alias("influence"))


def restore_cut_retweets(posts: DataFrame) -> DataFrame:
    """All rows of ``posts``, deliveries included, with the full text of retweets that were cut off.

    A retweet 'RT @name: text…' gets the text of the post it repeats, if that begins
    with the part left and is longer. That post may be a cut retweet itself: texts are
    restored from the originals on, one retweet of a retweet at a time. Rows that
    lead into a circle keep their text.
    """
    split = F.instr("text", ": ") + 1
    cut = F.col("retweet_of").isNotNull() & F.col("text").startswith("RT @") & F.col("text").endswith("…") & (split > 1)
    marked = posts.withColumn("cut", F.coalesce(cut, F.lit(False)))
    full = F.concat(F.substring("text", F.lit(1), split), "source_text")
    rest = F.substring("text", split + 1, F.length("text") - split - 1)
    restored = F.when(F.col("source_text").startswith(rest) & (F.length("source_text") > F.length(rest)), full).otherwise(F.col("text"))

    firsts = dedup_feed(posts).withColumn("cut", F.coalesce(cut, F.lit(False)))
    wanted = posts.where(cut).select(F.col("retweet_of").alias("tweet_id")).distinct()
    sources = stored(firsts.join(wanted, "tweet_id", "left_semi").select("tweet_id", "retweet_of", "text", "cut"), "retweet-sources")
    known = sources.select("tweet_id")
    # Sources that are whole, or whose own source is missing, are final.
    final = sources.where("not cut").unionByName(sources.where("cut").join(known.withColumnRenamed("tweet_id", "retweet_of"), "retweet_of", "left_anti"))
    ready = final.select("tweet_id", F.col("text").alias("source_text"))
    levels = [ready]
    waiting = sources.where("cut")
    while True:
        ready = stored(waiting.join(ready.withColumnRenamed("tweet_id", "retweet_of"), "retweet_of")
                       .select("tweet_id", restored.alias("source_text")), "restored-texts")
        if ready.isEmpty():
            break
        levels.append(ready)
    texts = reduce(DataFrame.unionByName, levels).withColumnRenamed("tweet_id", "source_id")
    joined = marked.join(texts, F.col("cut") & (F.col("retweet_of") == F.col("source_id")), "left")
    return joined.select(*[F.when(F.col("source_text").isNotNull(), restored).otherwise(F.col("text")).alias("text") if c == "text" else c
                           for c in posts.columns])
