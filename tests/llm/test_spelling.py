"""Spelling variants, against comparing every pair of words."""

import random

import pytest

from tagwave.llm import spelling

WORDS = "word string, n long"


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def by_all_pairs(counts, ratio=10):
    partners = {word: [other for other in counts if near(word, other)] for word in counts}
    best = {word: min(found, key=lambda x: (-counts[x], x)) for word, found in partners.items() if found}
    form = {word: top for word, top in best.items() if counts[top] >= ratio * counts[word]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return sorted((w, form.get(w), root(w), n, len(partners[w]), counts.get(form.get(w))) for w, n in counts.items())


@pytest.mark.parametrize("letters, longest", [("ab", 6), ("abcéÿ", 5), ("abcdefghijklmnopqrst", 3)])
def test_variants_equal_all_pairs(spark, letters, longest):
    rng = random.Random(longest)
    counts = {"".join(rng.choice(letters) for _ in range(rng.randint(1, longest))): 10 ** rng.randint(0, 7) for _ in range(500)}
    counts |= {"z" * 300: 5, "z" * 299 + "y": 500, "漢字": 1, "漢": 10}
    frame = spark.createDataFrame([*counts.items(), (None, 3), ("lost", None)], WORDS).selectExpr("*", "1 as half", "2 as root", "3 as near")
    assert sorted(tuple(r) for r in spelling.spelling_variants(frame).collect()) == by_all_pairs(counts)


def test_small_batches_give_the_same_pairs(spark):
    """A trie spread over many batches is searched as one."""
    rows = [(f"word{i:03d}", i) for i in range(300)]
    expected = sorted(tuple(r) for r in spelling.near_words(spark.createDataFrame(rows, WORDS)).collect())
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert sorted(tuple(r) for r in spelling.near_words(spark.createDataFrame(rows, WORDS)).collect()) == expected
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(expected) == sum(near(a, b) for a, _ in rows for b, _ in rows)


def test_counted_words(spark):
    texts = ["Straße1straße STRAßE", "naïveté,Naïveté x", None, "", "naÏveté"]
    got = spelling.count_words(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string"), 6, 1)
    assert {r.word: r.n for r in got.collect()} == {"straße": 3, "naïveté": 2, "naÏveté": 1}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], WORDS)).count() == 0
