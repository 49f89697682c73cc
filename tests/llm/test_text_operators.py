"""Decontamination, near duplicates, token files and licences against plain Python on made-up rows."""

import hashlib
import os
import random
import re
import tempfile
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwave.llm import decontaminate, licenses, near_duplicates, rans, token_files

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string"


def words_of(text, pattern):
    return re.findall(pattern, (text or "").translate(LOWER))


def made_up_docs(seed=5):
    """Texts with copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Größe", "naïve", "it's", "中文", "A-B"]
    passage = [rng.choice(vocabulary) for _ in range(20)]
    texts = []
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(8, 120))]
        texts.append(base)
        for _ in range(rng.randint(0, 3)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
        texts.append(base[:3] + passage + base[3:])
    rows = [" ".join(t) for t in texts] + [None, "", "  \n", "One two", "one TWO", "w1 " * 5000]
    return [(i * 3, t) for i, t in enumerate(rows)] + [(0, rows[0])], " ".join(passage)


def test_contamination_equals_brute_force(spark):
    docs, passage = made_up_docs()
    items = [(1, passage), (2, "One two"), (2, passage.upper()), (3, None), (None, "w7"), (5, "...")]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    grams = {}
    for item, text in items:
        w = words_of(text, pattern)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            grams.setdefault(tuple(w[k:k + n]), set()).update([str(item)] if item is not None else [])
    expected = []
    for doc_id, text in docs:
        w, hit, found = words_of(text, pattern), set(), set()
        for n in {len(g) for g in grams}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in grams:
                    hit.update(range(k, k + n))
                    found |= grams[tuple(w[k:k + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    frame, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r)[:6] for r in decontaminate.contamination_report(frame, benchmark).collect()]
    assert sorted(got) == sorted(expected)
    blocks = decontaminate.find_contamination(frame, benchmark, max_grams=4).select("doc_id", "found.n_words", "found.n_hit")
    assert sorted(map(tuple, blocks.collect())) == sorted(e[:3] for e in expected)


def test_passages_are_cut_and_other_columns_kept(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    docs = spark.createDataFrame([(1, f"Für alle: {passage}! Ende", "x"), (2, None, None)], DOCS + ", found string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = decontaminate.without_passages(docs.withColumnRenamed("found", "note"), benchmark).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, "Für alle: ! Ende", "x"), (2, None, None)]
    assert decontaminate.without_contaminated(docs.drop("found"), benchmark).count() == 1
    assert decontaminate.find_contamination(docs.limit(0), benchmark.limit(0)).count() == 0


def jaccard_groups(docs):
    sets = []
    for _, text in docs:
        w = words_of(text, r"[^\x20\x09-\x0D]+")
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(docs):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), smallest[find(i)]) for i, (doc_id, _) in enumerate(docs))


def test_near_duplicates_equal_all_pairs(spark):
    docs, _ = made_up_docs()
    frame = spark.createDataFrame(docs, DOCS)
    assert sorted(map(tuple, near_duplicates.near_duplicates(frame).collect())) == jaccard_groups(docs)
    kept = [r.doc_id for r in near_duplicates.first_of_each_group(frame).collect()]
    assert sorted(kept) == sorted({g for _, _, g in jaccard_groups(docs)})


def test_first_of_each_group_keeps_different_texts_without_own_id(spark):
    docs = [(None, "one text of its own"), (None, "another text of its own"), (7, "a third text"), (7, "a fourth text"), (7, "a fourth text"),
            (None, "a third text"), (None, None)]
    kept = near_duplicates.first_of_each_group(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [*docs[:4], docs[6]]))


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_coder_round_trip():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 5000, 300_000):
        ids = np.minimum(rng.geometric(0.01, size), 3000).astype(np.uint16)
        model = rans.Frequencies(rans.Frequencies.scale(np.bincount(ids, minlength=3001)))
        if size:
            block = rans.encode(ids, model)
            assert (rans.decode(block, size, model) == ids).all()
            last = len(block.positions) // 8 - 1
            start = last * rans.CHECKPOINT_ROWS * block.lanes
            assert (rans.decode(block, size, model, checkpoint=last) == ids[start:]).all()


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer_file = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(tokenizer_file):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    docs, _ = made_up_docs()
    docs += [(10_000, "It's <|endoftext|> 'S x.'s é, a\u0301b! 12ab\tz"), (10_001, "¿Qué? “ok”…x")]
    docs = docs[:-3] + docs[-2:]  # without the repeated row, whose place among equals is free
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected, start = [], 0
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    folder = tempfile.mkdtemp() + "/tokens"
    token_files.write_tokens(spark.createDataFrame(docs, DOCS), folder, tokenizer_file)
    got = token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids"))
    assert sorted(map(tuple, got.collect())) == expected


def test_token_files_follow_the_mixture(spark):
    import corpus_pipeline

    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    docs = spark.createDataFrame([(i, f"text {i}", "big" if i % 5 else "small") for i in range(60)], "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    got = [r.doc_id for r in corpus_pipeline.tokenise(spark, mixed, "").orderBy("start").collect()]
    assert got == [r.doc_id for r in mixed.orderBy("mix_position", "doc_id").collect()] != sorted(got)


def test_licenses(spark):
    docs = [(1, "Some text.\nreleased under the  MIT licence!"), (2, "Copyright 2020 A. Person\nLicensed under CC BY 4.0."),
            (3, "It is not Released under the MIT License. Really"), (4, None), (5, ""),
            (6, "x\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0")]
    got = licenses.scan_licenses(spark.createDataFrame(docs, DOCS), licenses.known_texts(spark)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, ["MIT"], False), (2, ["CC-BY-4.0"], True), (3, [], False), (4, [], False),
                                       (5, [], False), (6, ["Apache-2.0", "MIT"], False)]


def test_full_licenses_embedded_and_wrapped_anew(spark):
    texts = {name: text for name, text in reversed(licenses.full_texts())}
    docs, expected = [], []
    for name, text in sorted(texts.items()):
        terms = licenses.TERMS.search(text)[1]
        for form in (text, f"Made by us.\n{text}\nThe end.", f"See here: {' '.join(terms.split())} The end.",
                     "Made by us.\n" + "\n".join(terms.split()),
                     *("Made by us.\n" + textwrap.fill(terms, width) for width in (33, 60, 97))):
            docs.append((len(docs), form))
            expected.append(([name], form == text))
    # Made up for the test: no such licence exists.
    docs += [(len(docs), texts["MIT"].replace("free of charge", "for a fee")), (len(docs) + 1, "x\nLicensed under the\nMIT License.\ny")]
    expected += [([], False), (["MIT"], False)]
    got = licenses.scan_licenses(spark.createDataFrame(docs, DOCS), licenses.known_texts(spark)).orderBy("doc_id").collect()
    assert [(r.licenses, r.only_license) for r in got] == expected
