"""Find and remove benchmark passages in training documents.

The word n-grams of the benchmark items form a hash set that is broadcast to
every task. Each task slides a window over the words of its documents, looks
the windows up, and compares the words of every hit. Documents are never
shuffled. A hash set above ``max_grams`` is handled in blocks of that size,
one pass over the documents per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwave.llm.tables import free_name, release_memory
from tagwave.llm.textscan import WordScanner, text_slices, windows

# Words are runs of ASCII letters and digits and of all non-ASCII characters.
SCANNER = WordScanner(lambda b: b >= 128 or chr(b).isalnum())
GRAM_SCHEMA = "size int, hash long, words binary, item string"
FOUND_SCHEMA = "n_words long, n_hit long, items array<string>, spans array<struct<first:int,last:int,start:int,end:int>>"


def _window_text(words, first: int, size: int) -> bytes:
    """The folded words of a window, joined by spaces."""
    spans = zip(words.starts[first:first + size], words.ends[first:first + size])
    return b" ".join(SCANNER.folded[words.data[a:b]].tobytes() for a, b in spans)


def benchmark_grams(benchmark: DataFrame, n: int = 13) -> DataFrame:
    """Every distinct n-gram of the items, with each item it occurs in.

    An item shorter than ``n`` words is one gram; one without words has none.
    Rows with equal item_id count as one item. Text under a null item_id is
    still searched for, but names no item.
    """
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            items = batch.column("item").to_pylist()
            for row, data, offsets in text_slices(batch.column("text")):
                words = SCANNER.scan(data, offsets)
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    size = int(min(n, b - a))
                    if size:
                        hashes = windows(words.hashes[a:b], size).view(np.int64)
                        rows += [(size, int(h), _window_text(words, int(a) + k, size), items[row + i])
                                 for k, h in enumerate(hashes)]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.string()))],
                names=["size", "hash", "words", "item"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    return items.mapInArrow(grams, GRAM_SCHEMA).distinct()


def _lookup(grams: DataFrame) -> dict[int, tuple]:
    """Per gram size: sorted distinct hashes, and for each hash its texts with their items."""
    by_size: dict[int, dict[int, dict[bytes, list[str]]]] = {}
    for g in grams.collect():  # at most max_grams rows
        texts = by_size.setdefault(g["size"], {}).setdefault(g["hash"], {})
        texts.setdefault(bytes(g["words"]), []).extend([g["item"]] if g["item"] is not None else [])
    return {size: (np.array(sorted(found), np.int64), found) for size, found in by_size.items()}


def _search(words, a: int, b: int, hits: dict[int, np.ndarray], lookup) -> tuple[int, set, list]:
    """Confirm the hits in the words a..b of one text; count and join the words they cover."""
    covered, items = np.zeros(b - a + 1, np.int32), set()
    for size, positions in hits.items():
        found = lookup[size][1]
        hashes = windows(words.hashes[a:b], size).view(np.int64)
        for p in positions[np.searchsorted(positions, a):np.searchsorted(positions, b - size, "right")]:
            named = found[int(hashes[p - a])].get(_window_text(words, int(p), size))
            if named is not None:
                covered[p - a] += 1
                covered[p - a + size] -= 1
                items.update(named)
    hit = np.cumsum(covered[:-1]) > 0
    edge = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    return int(hit.sum()), items, [(int(s), int(e)) for s, e in zip(edge[::2], edge[1::2])]


def _scan(docs: DataFrame, text: str, lookup) -> DataFrame:
    """``docs`` with a struct column ``found`` for the grams of one lookup."""
    shared = docs.sparkSession.sparkContext.broadcast(lookup)
    span_type = pa.struct([(k, pa.int32()) for k in ("first", "last", "start", "end")])
    types = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "spans": pa.list_(span_type)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = shared.value
        for batch in batches:
            out: dict[str, list] = {name: [] for name in types}
            for _, data, offsets in text_slices(batch.column(text)):
                words = SCANNER.scan(data, offsets)
                hits = {size: np.flatnonzero(np.isin(windows(words.hashes, size).view(np.int64), hashes))
                        for size, (hashes, _) in grams.items()}
                hits = {size: p for size, p in hits.items() if len(p)}
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    near = any(np.searchsorted(p, a) < np.searchsorted(p, b) for p in hits.values())
                    n_hit, items, spans = _search(words, a, b, hits, grams) if near else (0, (), ())
                    out["n_words"].append(b - a)
                    out["n_hit"].append(n_hit)
                    out["items"].append(sorted(items))
                    out["spans"].append([{"first": s, "last": e - 1, "start": int(words.starts[a + s] - offsets[i]),
                                          "end": int(words.ends[a + e - 1] - offsets[i])} for s, e in spans])
            found = pa.StructArray.from_arrays([pa.array(out[k], t) for k, t in types.items()], names=list(types))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "found"])
        release_memory()

    schema = T.StructType([*docs.schema.fields, T.StructField("found", T.StructType.fromDDL(FOUND_SCHEMA))])
    return docs.mapInArrow(scan, schema)


def _merged(parts: DataFrame) -> DataFrame:
    """Join what the blocks found in each text: all items, and the union of the covered words."""
    def join(spans: Column) -> Column:
        """Merge spans, sorted by their first word, that overlap or touch."""
        def step(done, s):
            last = F.element_at(done, -1)
            longer = F.when(s["last"] > last["last"], s).otherwise(last)
            joined = F.struct(last["first"].alias("first"), longer["last"].alias("last"),
                              last["start"].alias("start"), longer["end"].alias("end"))
            return (F.when(F.size(done) == 0, F.array(s))
                    .when(s["first"] <= last["last"] + 1,
                          F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)))
                    .otherwise(F.concat(done, F.array(s))))
        return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), step)

    merged = parts.groupBy("text_key").agg(
        F.max("found.n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
        join(F.flatten(F.collect_list("found.spans"))).alias("spans"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return merged.select("text_key", F.struct("n_words", n_hit.alias("n_hit"), "items", "spans").alias("found"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 13, text: str = "text",
                       max_grams: int = 200_000) -> DataFrame:
    """``docs`` with a struct column ``found``, one output row per input row.

    ``found`` holds n_words, n_hit (words inside any benchmark n-gram), items
    (sorted ids, as strings) and the covered spans, by word and by UTF-8 byte.
    A null or empty text has no words. Any column of ``docs`` may be null and
    rows may repeat; only the name ``found`` is replaced.
    """
    docs = docs.drop("found")
    grams = benchmark_grams(benchmark, n).persist()
    blocks = max(1, math.ceil(grams.count() / max_grams))
    if blocks == 1:
        result = _scan(docs, text, _lookup(grams))
        grams.unpersist()
        return result
    name = free_name(docs, "text_key")
    key = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    texts = docs.select(key.alias("text_key"), F.col(text).alias("text"))
    parts = None
    for block in range(blocks):
        part = _scan(texts, "text", _lookup(grams.where(F.pmod("hash", F.lit(blocks)) == block)))
        part = part.where((F.col("found.n_hit") > 0) | F.lit(block == 0)).select("text_key", "found").distinct()
        parts = part if parts is None else parts.unionByName(part)
    grams.unpersist()
    return docs.withColumn(name, key).join(_merged(parts).withColumnRenamed("text_key", name), name, "left").drop(name)


def contaminated(found: str = "found", share: int = 20) -> Column:
    """True where at least one word in ``share`` lies inside a benchmark passage."""
    return (F.col(f"{found}.n_hit") > 0) & (share * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return find_contamination(docs, benchmark, **options).where(~contaminated()).select(*docs.columns)


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents, with the benchmark passages cut out of their texts."""
    found = find_contamination(docs, benchmark, text=text, **options)
    raw, spans = F.encode(F.col(text), "UTF-8"), F.col("found.spans")
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(F.col(text))))
    kept = F.zip_with(starts, ends, lambda a, b: F.decode(F.substring(raw, a + 1, b - a), "UTF-8"))
    cut = F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(F.col(text))
    return found.withColumn(text, cut).select(*docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, matching items with their digest, and the verdict."""
    found = find_contamination(docs.select("doc_id", "text"), benchmark)
    items = F.col("found.items")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"), items.alias("items"))
