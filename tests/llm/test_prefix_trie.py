"""The trie of conversation openings, against a table of all openings."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tagwave.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def by_all_openings(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(opening[:-1] for opening in members if opening)
    leaves, saved = Counter(), Counter()
    for opening, convs in members.items():
        words = len(opening[-1][1].split()) if opening else 0
        for depth in range(len(opening) + 1):
            saved[opening[:depth]] += (len(convs) - 1) * words
            leaves[opening[:depth]] += children[opening] == 0
    rows = []
    for opening, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(opening))
        rows.append((min(convs), len(opening), min(members[opening[:-1]]) if opening else None, len(convs), children[opening],
                     leaves[opening], saved[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_find_close():
    rng = random.Random(1)
    for size in [1, 2, 3, 50, 500]:
        steps, depth = [1], 1
        for _ in range(size):
            steps.append(1 if depth == 1 or rng.random() < 0.5 else -1)
            depth += steps[-1]
        tree = prefix_trie.Parentheses(np.array(steps + [-1] * depth))
        stack, expected = [], {}
        for i, step in enumerate(steps + [-1] * depth):
            stack.append(i) if step > 0 else expected.update({stack.pop(): i})
        assert dict(zip(tree.opens.tolist(), tree.find_close(tree.opens).tolist())) == expected


def test_trie_equals_all_openings(spark):
    """The turns are made up; a third of the conversations are equal, and one is very long."""
    rng = random.Random(3)
    rows = [(c, t if rng.random() > 0.1 else None, rng.choice(["u", "a", None]), rng.choice(["x y", "z", None, "p  q\tr"]))
            for c in rng.sample(range(10 ** 12), 300) for t in range(rng.choice([1, 2, 3, 4, 9]))]
    rows += [(5000 + i, t, "u", f"t {t}") for i in range(200) for t in range(3)] + [(7000, t, "u", f"t {t}") for t in range(900)]
    frame = spark.createDataFrame([*rows, (None, 1, "u", "x")], TURNS).selectExpr("*", "1 as turns", "2 as words", "3 as name")
    gathered = prefix_trie.gather_turns(frame).union(spark.createDataFrame([(1, []), (2, [])], "conv_id long, turns array<struct<role string, text string>>"))
    expected = defaultdict(list, {1: [], 2: []})
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        expected[conv_id].append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in gathered.collect()} == expected
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    try:
        for partitions in ("1", "23"):  # one shard, or many with spines to merge
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert sorted((tuple(r) for r in prefix_trie.opening_trie(gathered).collect()), key=str) == by_all_openings(expected)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_no_conversations(spark):
    gathered = prefix_trie.gather_turns(spark.createDataFrame([], TURNS))
    assert prefix_trie.opening_trie(gathered.withColumn("extra", F.lit(1))).count() == 0
