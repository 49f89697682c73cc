"""Removal of repeated passages, against counting every window."""

import random
import re
from collections import Counter

import pytest

from tagwave.llm import passages

DOCS = "doc_id long, text string"


def by_counting(rows, n):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(words[i:i + n]) for words in texts for i in range(len(words) - n + 1))
    expected = []
    for (doc_id, _), words in zip(rows, texts):
        gone = {k for i in range(len(words) - n + 1) if seen[tuple(words[i:i + n])] > 1 for k in range(i, i + n)}
        expected.append((doc_id, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(expected, key=str)


@pytest.mark.parametrize("period", passages.COVERS)
def test_covers_align_any_two_positions(period):
    cover = set(passages.COVERS[period])
    for i in range(period):
        for j in range(period):
            assert any({(i + d) % period, (j + d) % period} <= cover for d in range(period))


@pytest.mark.parametrize("n", [1, 2, 12, 35])
def test_repeats_equal_counting(spark, n):
    rng = random.Random(n)
    pool = [" ".join(rng.choice(["a", "B", "b", "ü", "dd"]) for _ in range(rng.randint(1, 3 * n))) for _ in range(8)]
    rows = [(i, rng.choice([" ", "\n\t", "\x0b"]).join(rng.choice([rng.choice(pool), str(i)]) for _ in range(rng.randint(0, 6)))) for i in range(150)]
    rows += [(1000, None), (1001, ""), (1002, "\u00a0 \r"), (None, pool[0]), (5, pool[1]), (5, pool[1])]
    got = passages.without_repeats(spark.createDataFrame(rows, DOCS), n)
    assert sorted((tuple(r) for r in got.collect()), key=str) == by_counting(rows, n)


def test_passage_in_every_document(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    rows = [(i, f"{i} {shared} {-i}") for i in range(300)] + [(300, "long " * 40_000)]
    frame = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as node", "2 as places", "3 as key")
    got = {r.doc_id: r for r in passages.without_repeats(frame).collect()}
    assert all(got[i].text == f"{i} {-i}" and got[i].n_removed == 60 for i in range(1, 300))
    assert got[300].n_removed == got[300].n_words == 40_000


def test_empty_table(spark):
    assert passages.without_repeats(spark.createDataFrame([], DOCS)).count() == 0
