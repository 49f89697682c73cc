"""Tokenise documents and keep their token ids in compact, ordered files.

``write_tokens`` writes two Parquet tables below a folder: ``model`` holds the
frequency of each token id over the whole corpus, ``blocks`` the entropy-coded
ids of consecutive documents, in ascending order of doc_id or a given column. Every block carries its
position in the corpus (``start``), checkpoints and a checksum, and is decoded on its own, so reading is
parallel and a damaged block is noticed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tagwave.llm import rans
from tagwave.llm.tables import release_memory, small_batches, stored
from tagwave.llm.textscan import WordScanner, text_slices

BLOCK_TOKENS = 1 << 18
CACHED_PIECES = 500_000
BLOCK_FIELDS = {
    "start": pa.int64(), "n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
    "lanes": pa.int32(), "words": pa.binary(), "positions": pa.binary(), "states": pa.binary(), "crc32": pa.int64()}
BLOCK_SCHEMA = ("start long, n_tokens long, doc_ids array<long>, lengths array<long>, lanes int, words binary, "
                "positions binary, states binary, crc32 long")

_encoders: dict[tuple, "PieceEncoder"] = {}  # kept by a worker process from task to task


def _kind(byte: int) -> int:
    """0 for blanks, 1 for ASCII letters and digits, 2 for ASCII marks except the apostrophe, else 5."""
    char = chr(byte)
    return 0 if char in " \n" else 5 if byte >= 127 or byte < 32 or char == "'" else 1 if char.isalnum() else 2


class PieceEncoder:
    """Encodes texts with a tokenizer, each distinct piece only once while it is remembered.

    Beyond CACHED_PIECES, only the pieces that came up again lately stay remembered: most
    others, such as rare names and numbers, never return.

    Made for tokenizers that drop white space and split words from punctuation:
    the pieces between blanks, and between a letter and a mark, are then coded
    independently. Remembered pieces are told apart by 64-bit hashes and looked
    up for many texts at once.
    """

    def __init__(self, tokenizer_json: str, end_id: int, dtype):
        from tokenizers import Tokenizer

        self.tokenizer, self.dtype, self.end = Tokenizer.from_str(tokenizer_json), dtype, end_id
        ids = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("AbCd Z", "abcd z")]
        self.scanner = WordScanner(_kind, fold=ids[0] == ids[1])
        # Piece 0 is the end of a text.
        self.hashes, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.starts, self.sizes, self.ids = np.zeros(1, np.int64), np.ones(1, np.int64), np.array([self.end], self.dtype)
        self.again = np.zeros(1, bool)

    def _forget(self) -> None:
        """Remember only the pieces that came up again since the last time."""
        kept = self.again[self.place]
        pieces = np.concatenate(([0], self.place[kept]))
        self.ids, self.sizes = self._ids_of(pieces), self.sizes[pieces]
        self.starts, self.again = np.cumsum(self.sizes) - self.sizes, np.zeros(len(pieces), bool)
        self.hashes, self.place = self.hashes[kept], np.arange(1, len(pieces))

    def _ids_of(self, pieces: np.ndarray) -> np.ndarray:
        sizes = self.sizes[pieces]
        upto = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[pieces] - upto + sizes, sizes) + np.arange(upto[-1])]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        raw = data.tobytes()
        pieces = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        at = np.searchsorted(self.hashes, hashes)
        self.place = np.insert(self.place, at, len(self.starts) + np.arange(len(coded)))
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.again = np.append(self.sizes, sizes), np.append(self.again, np.zeros(len(coded), bool))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), self.dtype, int(sizes.sum())))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts between the offsets, each with the end id, and how many each text has."""
        if len(self.starts) > CACHED_PIECES:
            self._forget()
        words = self.scanner.scan(data, offsets)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(0, len(self.hashes) - 1))
        new = self.hashes[at] != distinct if len(self.hashes) else np.ones(len(distinct), bool)
        self.again[self.place[at[~new]]] = True
        if new.any():
            self._learn(data, words.starts[first[new]], words.ends[first[new]], distinct[new])
        piece = self.place[np.searchsorted(self.hashes, distinct)][which]
        piece = np.insert(piece, words.first[1:], 0)
        upto = np.cumsum(self.sizes[piece])
        return self._ids_of(piece), np.diff(upto[words.first[1:] + np.arange(len(offsets) - 1)], prepend=0)

    def encode_whole(self, text: str) -> np.ndarray:
        """The ids of a text that may name special tokens, such as <|endoftext|>, which no piece shows."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids + [self.end], self.dtype)


def remembered_encoder(tokenizer_json: str, end_id: int, dtype: np.dtype) -> PieceEncoder:
    """The worker process's encoder for this tokenizer, with what earlier tasks have learnt."""
    key = (zlib.crc32(tokenizer_json.encode()), end_id, dtype.str)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(tokenizer_json, end_id, dtype)
    return _encoders[key]


def _tokenised(docs: DataFrame, tokenizer_file: str, end_id: int, order: str) -> tuple[DataFrame, np.dtype, int]:
    """Documents in the order of a column with their ids, and the position of each within its ordered part."""
    with open(tokenizer_file, encoding="utf-8") as f:
        source = f.read()
    from tokenizers import Tokenizer

    size = max(Tokenizer.from_str(source).get_vocab_size(), end_id + 1)
    dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        encoder, position = remembered_encoder(shared.value, end_id, dtype), 0
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                ids, sizes = encoder.encode(data, offsets)
                if b"<|" in data.tobytes():
                    parts = np.split(ids, np.cumsum(sizes)[:-1])
                    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                        if b"<|" in (text := data[a:b].tobytes()):
                            parts[i] = encoder.encode_whole(text.decode("utf-8", "replace"))
                    ids, sizes = np.concatenate(parts), np.array([len(p) for p in parts])
                ends = np.cumsum(sizes)
                offsets = pa.py_buffer(np.concatenate(([0], ends * dtype.itemsize)).astype(np.int32))
                coded = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row:row + len(sizes)], pa.array(position + ends - sizes), pa.array(sizes), coded],
                    names=["doc_id", "position", "n_tokens", "ids"])
                position += int(ends[-1])
        release_memory()

    columns = dict.fromkeys(["doc_id", "text", order])
    ordered = docs.select(*columns).repartitionByRange(order).sortWithinPartitions(*dict.fromkeys([order, "doc_id"]))
    encoded = ordered.select("doc_id", "text").mapInArrow(encode, "doc_id long, position long, n_tokens long, ids binary")
    return stored(encoded.withColumn("part", F.spark_partition_id()), "token-ids"), dtype, size


def _frequencies(tokens: DataFrame, dtype: np.dtype, size: int) -> DataFrame:
    """How often each id occurs in the corpus, scaled for the coder: one row per id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), dtype), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").sum("n").collect():  # one per id
        counts[row[0]] = row[1]
    scaled = rans.Frequencies.scale(counts)
    return tokens.sparkSession.createDataFrame([(int(i), int(scaled[i])) for i in np.flatnonzero(scaled)], "id long, frequency long")


def _load_model(spark: SparkSession, path: str):
    """The frequency table of a folder of token files, broadcast; it has one row per token id."""
    rows = spark.read.parquet(f"{path}/model").collect()
    scaled = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        scaled[r["id"]] = r["frequency"]
    return spark.sparkContext.broadcast(scaled)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, order: str = "doc_id") -> None:
    """Tokenise whole texts, append ``end_id`` to each, and write the files to the new folder ``path``.

    Needs doc_id, text and the column ``order``, by which documents follow each
    other. A null text counts as empty and gives just the end
    id; repeated rows are written one by one; an empty table gives no blocks.
    """
    with small_batches(docs.sparkSession):
        _write_tokens(docs, path, tokenizer_file, end_id, order)


def _write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, order: str) -> None:
    spark = docs.sparkSession
    tokens, dtype, size = _tokenised(docs, tokenizer_file, end_id, order)
    _frequencies(tokens, dtype, size).coalesce(1).write.parquet(f"{path}/model")
    model = _load_model(spark, path)
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row per part
    offsets = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = rans.Frequencies(model.value)
        docs_in, filled = [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(d[3] for d in docs_in), dtype)
            row = {"start": docs_in[0][1], "n_tokens": len(ids), "doc_ids": [d[0] for d in docs_in],
                   "lengths": [d[2] for d in docs_in], **rans.encode(ids, frequencies)._asdict(),
                   "crc32": zlib.crc32(ids.astype("<u4").tobytes())}
            return pa.RecordBatch.from_arrays([pa.array([row[k]], t) for k, t in BLOCK_FIELDS.items()], names=list(BLOCK_FIELDS))

        for batch in batches:
            for doc in zip(*(column.to_pylist() for column in batch.columns)):
                if docs_in and (filled >= BLOCK_TOKENS or doc[1] != docs_in[0][1] + filled):
                    yield block()
                    docs_in, filled = [], 0
                docs_in.append(doc)
                filled += doc[2]
        if docs_in:
            yield block()

    placed = tokens.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("part_start") + F.col("position")).alias("start"), "n_tokens", "ids")
    placed.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of token files: doc_id, start, n_tokens and ids (little-endian unsigned 32 bit).

    ``start`` counts the ids of all documents before. A block that does not
    match its checksum raises an error.
    """
    model = _load_model(spark, path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = rans.Frequencies(model.value)
        for batch in batches:
            for b in batch.to_pylist():
                ids = rans.decode(rans.Block(*(b[k] for k in rans.Block._fields)), b["n_tokens"], frequencies)
                data = ids.astype("<u4").tobytes()
                if zlib.crc32(data) != b["crc32"]:
                    raise ValueError(f"block at token {b['start']} is damaged")
                ends = np.cumsum(b["lengths"], dtype=np.int64)
                starts = ends - b["lengths"]
                offsets = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int64))
                values = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(starts + b["start"]), pa.array(b["lengths"], pa.int64()),
                     values.cast(pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])
        release_memory()

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
