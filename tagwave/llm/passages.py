"""Remove passages that occur more than once in a corpus, anchored at difference-cover positions.

A window is a run of ``n`` consecutive words. To find equal windows without
comparing all of them, short runs of words, the anchors, are hashed at only some
places: word positions whose remainder by a period is in a difference cover. For
any two remainders the cover has two places at equal distance from them, so two
equal windows always hold the same anchor at the same offset. Only around anchors
that occur twice are the matches extended: the windows there are compared whole,
by 64-bit hashes. No pair of documents is ever formed.

A passage may be in any share of the documents. Repeats within a block of
documents are found where the block is read, and only one row per block and
distinct window is shuffled by its hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.llm.textscan import Words, WordScanner, mix, text_slices, windows

SCANNER = WordScanner(lambda b: b not in b" \t\n\v\f\r", fold=False)
# Perfect difference sets: every remainder but 0 is the difference of just one pair.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
BLOCK_WINDOWS = 1 << 20


def cover_for(n: int) -> tuple[int, tuple[int, ...]]:
    """The longest period whose anchors still have a third of a window's words, and its cover."""
    period = max(p for p in COVERS if p == 1 or 3 * p <= 2 * n)
    return period, COVERS[period]


def _text_of(words: Words) -> np.ndarray:
    """The text, by its place in the slice, that each word belongs to."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def _rows(hashes: list[np.ndarray], nodes: list[np.ndarray], places: list[np.ndarray]) -> pa.RecordBatch:
    """The windows of a block for the search of repeats.

    A window that the block has once travels under its hash, and so does the first
    of several. All of several are known to repeat and travel under keys of their own.
    """
    key, node, place = (np.concatenate(parts) for parts in (hashes, nodes, places))
    order = np.argsort(key, kind="stable")
    equal = key[order][1:] == key[order][:-1]
    known = np.zeros(len(key), bool)
    known[order[1:][equal]] = known[order[:-1][equal]] = True
    later = np.zeros(len(key), bool)
    later[order[1:][equal]] = True
    first, known = np.flatnonzero(~later), np.flatnonzero(known)
    own = mix(node[known].view(np.uint64) ^ mix(place[known].astype(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate((key[first], own)).view(np.int64)), pa.array(np.concatenate((node[first], node[known]))),
         pa.array(np.concatenate((place[first], place[known])).astype(np.int32)), pa.array(np.arange(len(first) + len(known)) >= len(first))],
        names=["key", "node", "place", "known"])


def _repeated(texts: DataFrame, chosen: Callable[[Words, pa.RecordBatch, int], np.ndarray], size: int) -> DataFrame:
    """Per node the places of its runs of ``size`` words that occur more than once, of those that ``chosen`` picks.

    Equal texts have the same node and are scanned once in a task.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        found, waiting = ([], [], []), 0
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            new = np.array([not (node in seen or seen.add(node)) for node in nodes.tolist()], bool)
            for row, data, offsets in text_slices(batch.column("text")):
                words = SCANNER.scan(data, offsets)
                at = chosen(words, batch, row)
                text = np.searchsorted(words.first, at, "right") - 1
                at, text = (x[new[row + text]] for x in (at, text))
                for part, rows in zip(found, (windows(words.hashes, size)[at], nodes[row + text], at - words.first[text])):
                    part.append(rows)
                waiting += len(at)
                if waiting >= BLOCK_WINDOWS:
                    yield _rows(*found)
                    found, waiting = ([], [], []), 0
        if waiting:
            yield _rows(*found)

    rows = texts.mapInArrow(scan, "key long, node long, place int, known boolean")
    return (rows.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("known or n > 1")
            .groupBy("node").agg(F.collect_set("place").alias("places")))


def _anchor_places(n: int, period: int, cover: tuple[int, ...]) -> Callable:
    """Picks the cover positions of texts that have a window."""
    covered = np.isin(np.arange(period), cover)
    size = n - period + 1

    def chosen(words: Words, batch: pa.RecordBatch, row: int) -> np.ndarray:
        text = _text_of(words)
        length = np.diff(words.first)
        place = np.arange(len(text)) - words.first[text]
        return np.flatnonzero(covered[place % period] & (place + size <= length[text]) & (length[text] >= n))

    return chosen


def _windows_with(n: int, period: int) -> Callable:
    """Picks the windows that hold one of the anchors in the column ``places``."""
    def chosen(words: Words, batch: pa.RecordBatch, row: int) -> np.ndarray:
        anchors = batch.column("places").slice(row, len(words.first) - 1)
        text = np.repeat(np.arange(len(anchors)), anchors.value_lengths().to_numpy())
        place = words.first[text] + anchors.flatten().to_numpy()
        first = np.maximum(place - period + 1, words.first[text])
        last = np.minimum(place, words.first[text + 1] - n)
        change = np.zeros(len(words.hashes) + 2, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, last + 1, -1)
        return np.flatnonzero(np.cumsum(change) > 0)

    return chosen


def _cut(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the words of each text that no repeated window covers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            copied = batch.column("copied").to_pylist()
            for i, (text, places) in enumerate(zip(batch.column("text"), batch.column("places"))):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if copied[i] and len(words) >= n:
                    words = []
                elif places.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = places.values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + n, -1)
                    covered = np.cumsum(change)[:-1] > 0
                    words = [word for word, gone in zip(words, covered.tolist()) if not gone]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"])

    return run


def without_repeats(docs: DataFrame, n: int = 35) -> DataFrame:
    """Per row of ``docs``: doc_id, text without repeated passages, n_words of the whole text, and n_removed.

    A word goes if any window of ``n`` words over it occurs a second time, in
    another document or the same one. Every occurrence goes, the first as well.
    Words are runs between ASCII white space and are compared exactly; those kept
    are joined by one space. A null text counts as an empty one, and texts of fewer
    than ``n`` words stay whole. Repeated rows are separate documents, so their long
    texts go. ``doc_id`` may be null or repeated; other columns are left out.
    """
    if n < 1:
        raise ValueError("a window has at least one word")
    period, cover = cover_for(n)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    anchors = _repeated(docs.select("node", "text"), _anchor_places(n, period, cover), n - period + 1)
    repeated = _repeated(docs.join(anchors, "node"), _windows_with(n, period), n)
    copies = docs.groupBy("node").count().where("count > 1").select("node", F.lit(True).alias("copied"))
    found = copies.join(repeated, "node", "full")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long"
    return docs.join(found, "node", "left").select("doc_id", "text", "copied", "places").mapInArrow(_cut(n), schema)
