"""Retweet reports against plain statements on made-up posts: chains, loops and missing posts."""

import random
from collections import Counter, defaultdict

import pytest

from helpers import at
from tagwave.operators import automation, related, retweets
from tagwave.sources.tables import TWEETS_SCHEMA


def frame(spark, rows):
    """rows: tweet_id, user_id, text, retweet_of; written one second apart."""
    return spark.createDataFrame([(i, at(n), at(n), user, "en", text, of) for n, (i, user, text, of) in enumerate(rows)], TWEETS_SCHEMA)


def test_cascades_join_chains_loops_and_missing_posts(spark):
    chain = [(i, i % 3, "x", i - 1) for i in range(11, 80)]  # 10 itself is missing
    rows = [*chain, (100, 1, "x", 102), (101, 1, "x", 100), (102, 2, "x", 101), (200, 5, "x", 200), (201, 5, "x", None),
            (300, 7, "x", 999), (301, 8, "x", 999), (400, 9, "x", None), (401, 9, "x", 400)]
    got = {r.cascade_id: r for r in retweets.retweet_cascades(frame(spark, rows)).collect()}
    assert {k: (r.n_posts, r.n_users) for k, r in got.items()} == {10: (69, 3), 100: (3, 2), 300: (2, 2), 400: (2, 1)}
    assert got[10].first_created == at(0).replace(tzinfo=None) and got[10].last_created == at(68).replace(tzinfo=None)


def test_cut_retweets_are_restored_along_chains(spark):
    full = "the whole story #tag and #more"
    rows = [(1, 1, full, None), (2, 2, "RT @a: the whole sto…", 1), (3, 3, "RT @b: RT @a: the wh…", 2), (4, 4, "RT @x: other…", 1),
            (5, 5, "RT @a: the…", None), (6, 6, "RT @a: the…", 77), (7, 7, "RT @a: …", 8), (8, 8, "RT @a: …", 7), (9, 9, "RT @c: RT…", 7),
            (10, 1, None, 1), (11, 1, "RT @a: " + full + "…", 1), (12, 1, "RT @é: the…", 1), (13, 1, "RT @a: RT @a: th…", 6)]
    got = {r.tweet_id: r.text for r in retweets.restore_cut_retweets(frame(spark, rows)).collect()}
    expected = {i: text for i, _, text, _ in rows} | {
        2: "RT @a: " + full, 3: "RT @b: RT @a: " + full, 12: "RT @é: " + full, 13: "RT @a: RT @a: the…"}
    assert got == expected


def test_influence_solves_its_equation(spark):
    rng = random.Random(9)
    rows = [(i, rng.randint(0, 25), "x", rng.choice([None, rng.randint(0, 120)])) for i in range(100)]
    got = {r.user_id: r for r in retweets.account_influence(frame(spark, rows)).collect()}
    author = {i: user for i, user, _, _ in rows}
    links = Counter((user, author[of]) for _, user, _, of in rows if of in author and author[of] != user)
    made = Counter()
    for (user, _), n in links.items():
        made[user] += n
    value = dict.fromkeys(set(author.values()), 1 / len(set(author.values())))
    for _ in range(300):
        idle = sum(v for user, v in value.items() if not made[user])
        new = dict.fromkeys(value, (0.15 + 0.85 * idle) / len(value))
        for (user, to), n in links.items():
            new[to] += 0.85 * value[user] * n / made[user]
        value = new
    assert {u: r.n_retweets for u, r in got.items()} == {u: sum(n for (_, to), n in links.items() if to == u) for u in value}
    assert {u: r.influence for u, r in got.items()} == pytest.approx(value, rel=1e-3)


def test_related_tags_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["#hot", f"#t{rng.randint(0, 15)}", "word"]) for _ in range(rng.randint(0, 6))) for _ in range(200)]
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for token in text.split():
            if token.startswith("#"):
                holders[token].add(i)
    expected = []
    for tag, own in holders.items():
        others = [(-len(own & x) / len(own | x), -len(own & x), other) for other, x in holders.items() if other != tag and own & x]
        expected += [(tag, rank, other, -n, -share) for rank, (share, n, other) in enumerate(sorted(others)[:10], 1)]
    got = related.related_tags(frame(spark, [(i, 1, text, None) for i, text in enumerate(texts)]))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_automated_accounts_are_found(spark):
    """Made-up accounts: people post now and then about anything, bots every minute with the same opening."""
    rng = random.Random(2)
    rows = []
    for user in range(300):
        for _ in range(rng.randint(5, 40)):
            rows.append((user, rng.uniform(0, 7200), f"w{rng.randint(0, 30)} #x"))
    for bot in range(1000, 1006):
        for minute in range(120):
            rows += [(bot, minute * 60 + rng.uniform(0, 60), f"#buy now {rng.random()}") for _ in range(rng.randint(1, 6))]
    posts = spark.createDataFrame([(i, at(s), at(s), user, "en", text, None) for i, (user, s, text) in enumerate(rows)], TWEETS_SCHEMA)
    got = automation.automated_accounts(posts)
    assert {r.user_id for r in got.where("automated").collect()} == set(range(1000, 1006))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, automation.automated_accounts(posts.repartition(3, "text")).collect()))
