"""How n-grams are counted and handed on before documents are compared."""

import numpy as np

from tagwave.llm import near_duplicates as nd

DOCS = "doc_id long, text string"


def test_only_shared_shingles_are_handed_on(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(own)), DOCS)
    assert nd._first_fragments(docs, 5, 75, nd._frequent(docs, 5)).count() == 0
    # Two texts that differ in the last word share all 5-word shingles but one each.
    docs = spark.createDataFrame(list(enumerate([*own, own[3] + " a", own[3] + " b"])), DOCS)
    rows = nd._first_fragments(docs, 5, 75, nd._frequent(docs, 5)).collect()
    assert len({r.node for r in rows}) == 3 and {r.size for r in rows} == {36, 37}


def test_tables_hold_every_shingle_of_enough_sets(spark):
    common = "one two three four five"
    docs = spark.createDataFrame([(i, f"{common} t{i}" + " pair of words in two" * (i < 2)) for i in range(70)], DOCS).repartition(7)
    tables = nd._frequent(docs, 5)
    words = nd.SCANNER.scan(np.frombuffer(common.encode(), np.uint8), np.array([0, len(common)]))
    shingle = nd.windows(words.hashes, 5)
    assert [int(nd._is_set(table, shingle)[0]) for table in tables] == [int(70 >= least) for least in nd.FREQUENT]
    # Besides it, only "pair of words in two" is in several sets.
    assert [int(np.unpackbits(table).sum()) for table in tables] == [2, 1, 1, 0, 0]
