"""Group documents whose word n-gram sets are similar, by an exact Jaccard join.

The global order of all n-grams, rare ones first, is cut into fragments, and a
pair's overlap is the sum of its partial overlaps:

* The first fragment of a document holds its rarest n-grams, just so many that
  similar documents must share one there. Only these are shuffled, by n-gram,
  and the partial overlaps of documents that meet are counted.
* Where the partial overlap leaves a pair in reach of the threshold, the rest of
  both sets is compared.

Documents with equal sets are one node. In a group of documents that share an
n-gram, all are first compared with one of them: that with the fewest n-grams of
its own, most likely the original of the others. This joins nearly all copies.
Only pairs from different components are left to count. Of these, a copy with too
many n-grams of its own can't be similar to any other and is left out. Two copies
compared with the same original share at most what both have in common with it,
and what both add to it. Where the first is too little, only copies that share an
addition are paired. So a large group of copies never gives all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwave.llm.tables import free_name, small_batches, stored
from tagwave.llm.textscan import WordScanner, mix, text_slices, windows
from tagwave.operators.components import connected_components

SCANNER = WordScanner(lambda b: b not in b" \t\n\v\f\r")
TABLE_BITS = 1 << 26
# n-grams are counted by the part of the bit tables that they fall in.
PART_BITS = 1 << 14
FREQUENT = [2, 8, 64, 512, 4096]
PAIR_BLOCK = 1 << 20
# So many sets with one n-gram are a crowd.
CROWD = 16
# n-grams that a task hands on at once.
GRAM_BLOCK = 1 << 17


def _sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; all words at once if there are fewer than ``n``."""
    for _, data, offsets in text_slices(column):
        words = SCANNER.scan(data, offsets)
        grams = windows(words.hashes, n)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= n:
                found = np.sort(grams[a:b - n + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield windows(words.hashes[a:b], b - a) if b > a else grams[:0]


def _node(grams: np.ndarray) -> int:
    """A 64-bit name for a set, equal for equal sets."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _scan(docs: DataFrame, n: int) -> DataFrame:
    """Per document its set's size and node."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(grams), _node(grams)) for grams in _sets(batch.column("text"), n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([size for size, _ in found], pa.int64()), pa.array([node for _, node in found], pa.int64())],
                names=["doc_id", "n_shingles", "node"])

    return docs.mapInArrow(scan, "doc_id long, n_shingles long, node long")


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A table of TABLE_BITS bits, set at the low bits of the long ``key`` of each row.

    Spark builds the table; its size is fixed, whatever the number of keys.
    """
    place = F.pmod("key", F.lit(TABLE_BITS)) + 1
    chunks = (keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("chunk"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for row in chunks.collect():
        start = (row["chunk"] - 1) * len(row["bits"])
        table[start:start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return table


def _is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """1 for each 64-bit key whose bit is set; other keys can share the bit of one that was put in."""
    place = keys.astype(np.int64) & (TABLE_BITS - 1)
    return table[place >> 3] >> (place & 7).astype(np.uint8) & 1


def _once_per_task(docs: DataFrame, n: int, emit, schema: str, nodes: np.ndarray | None = None) -> DataFrame:
    """Apply ``emit`` to the sets of documents, to equal sets only once in a task.

    With the bit table ``nodes``, other sets are left out.
    """
    wanted = None if nodes is None else docs.sparkSession.sparkContext.broadcast(nodes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        new, waiting = [], 0
        for batch in batches:
            for grams in _sets(batch.column("text"), n):
                node = _node(grams)
                if not len(grams) or node in seen or wanted and not _is_set(wanted.value, np.array([node]))[0]:
                    continue
                seen.add(node)
                new.append((node, grams))
                waiting += len(grams)
                if waiting >= GRAM_BLOCK:
                    yield emit(new)
                    new, waiting = [], 0
        if new:
            yield emit(new)

    return docs.select("text").mapInArrow(run, schema)


def _frequent(docs: DataFrame, n: int) -> np.ndarray:
    """A bit table per number in FREQUENT, of the n-grams that at least so many sets have.

    The tables decide the order of n-grams, so they change the cost of the join but not
    its result. n-grams can be in a table without cause, but never lack in one.

    Nearly all n-grams are rare, so tasks don't count them before the shuffle. They pack
    them by part of the tables, 4 bytes each, and one task counts all n-grams of a part.
    """
    def emit(sets) -> pa.RecordBatch:
        grams = np.concatenate([g for _, g in sets])
        part = (grams % TABLE_BITS // PART_BITS).astype(np.uint16)
        # The place within the part, and above it 18 bits that tell n-grams of one place apart.
        short = (grams % PART_BITS + grams // TABLE_BITS * PART_BITS).astype(np.uint32)
        order = np.argsort(part, kind="stable")
        start, _ = _runs(part[order])
        offsets = (4 * np.append(start, len(order))).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(short[order])])
        return pa.RecordBatch.from_arrays([pa.array(part[order][start].astype(np.int32)), packed], names=["part", "grams"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part, blocks in groupby(rows, key=lambda row: row[0]):
            grams = np.sort(np.frombuffer(b"".join(block for _, block in blocks), np.uint32))
            start, _ = _runs(grams)
            place, sets = grams[start] % PART_BITS, np.diff(np.append(start, len(grams)))
            bits = np.zeros((len(FREQUENT), PART_BITS), np.uint8)
            for level, least in enumerate(FREQUENT):
                bits[level, place[sets >= least]] = 1
            if bits.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([np.packbits(bits, axis=1, bitorder="little").tobytes()])], names=["part", "bits"])

    packed = _once_per_task(docs, n, emit, "part int, grams binary").repartition("part").sortWithinPartitions("part")
    tables = np.zeros((len(FREQUENT), TABLE_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in packed.mapInArrow(count, "part int, bits binary").collect():
        tables[:, row["part"]] = np.frombuffer(row["bits"], np.uint8).reshape(len(FREQUENT), -1)
    return tables.reshape(len(FREQUENT), -1)


def _first_fragments(docs: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """The rarest n-grams of each set, so many that similar sets share at least one; those of no other set are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def emit(sets) -> pa.RecordBatch:
        grams = []
        for _, g in sets:
            level = sum(_is_set(table, g) for table in shared.value)
            first = np.argsort(level, kind="stable")[:_fragment(len(g), percent)]
            grams.append(g[first[level[first] > 0]])
        lengths = [len(g) for g in grams]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.repeat([node for node, _ in sets], lengths)),
             pa.array(np.repeat([len(g) for _, g in sets], lengths).astype(np.int32))], names=["gram", "node", "size"])

    return _once_per_task(docs, n, emit, "gram long, node long, size int")


def _fragment(size, percent: int):
    """n-grams in the first fragment of a set: those that a similar set can lack, and one more."""
    return size - (percent * size + 99) // 100 + 1


def _groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Rows sorted by their first column, as arrays that hold whole groups of its values."""
    rest = None
    for batch in batches:
        now = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in columns}
        rest = {c: np.concatenate((rest[c], now[c])) for c in columns} if rest else now
        cut = int(np.searchsorted(rest[columns[0]], rest[columns[0]][-1]) if len(rest[columns[0]]) else 0)
        if cut:
            yield {c: v[:cut] for c, v in rest.items()}
            rest = {c: v[cut:] for c, v in rest.items()}
    if rest and len(rest[columns[0]]):
        yield rest


def _shared_grams(fragments: DataFrame) -> DataFrame:
    """The first-fragment n-grams that several sets have; ``met`` is the number of them in the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, ["gram", "node", "size"]):
            gram, node = rows["gram"], rows["node"]
            new = np.concatenate(([True], (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])))  # equal sets of several tasks
            gram, node, size = gram[new], node[new], rows["size"][new]
            start = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1])))
            length = np.diff(np.append(start, len(gram)))
            many = np.repeat(length, length) > 1
            yield pa.RecordBatch.from_arrays([pa.array(c[many]) for c in (gram, node, size)], names=["gram", "node", "size"])

    dealt = fragments.repartition("gram").sortWithinPartitions("gram", "node")
    shared = stored(dealt.mapInArrow(run, "gram long, node long, size int"), "shared-shingles")
    return stored(shared.join(shared.groupBy("node").agg(F.count("*").cast("int").alias("met")), "node"), "shared-shingles")


def _pivot_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """For each set, the pivot that it has most n-grams in common with, if it is in reach of the threshold.

    Sets that meet a crowd have a pivot in any case: what they lack of it rules out most of the crowd.
    """
    alone = _fragment_column(F.col("size"), percent) - F.col("met")
    pivots = shared.groupBy("gram").agg(F.min(F.struct(alone.alias("alone"), "node", "size")).alias("pivot"), F.count("*").alias("members"))
    met = shared.join(pivots, "gram").where("node != pivot.node").select(
        F.col("pivot.node").alias("a"), F.col("node").alias("b"), F.col("pivot.size").alias("a_size"), F.col("size").alias("b_size"), "members")
    overlaps = met.groupBy("a", "b", "a_size", "b_size").agg(F.count("*").alias("n"), F.max("members").alias("members"))
    reach = _reaches(percent).alias("reach")
    best = (overlaps.select("a", "b", "n", "members", reach).where(F.col("reach") | (F.col("members") >= CROWD))
            .groupBy("b").agg(F.max(F.struct("reach", "n", "a")).alias("best")))
    return best.select("best.a", "b")


def _needed(a: Column, b: Column, percent: int) -> Column:
    """The least overlap of similar sets of these sizes."""
    return F.ceil(percent * (a + b) / (100 + percent) - 1e-9)


def _compared(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs a, b with ``added``, the n-grams of b that a lacks, ``common``, the number of others, and ``similar``."""
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def added(left: pd.Series, right: pd.Series) -> pd.Series:
        sets = ((np.frombuffer(x, np.int32), np.frombuffer(y, np.int32)) for x, y in zip(left, right))
        return pd.Series([y[~np.isin(y, x)] for x, y in sets], dtype=object)

    def emit(sets) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([node for node, _ in sets]), pa.array([g.astype(np.uint32).tobytes() for _, g in sets], pa.binary())],
            names=["node", "grams"])

    pairs = stored(pairs.select("a", "b"), "duplicate-candidates")
    # Sets without a candidate partner stay where they are read.
    nodes = _bit_table(pairs.select(F.explode(F.array("a", "b")).alias("key")))
    sets = stored(_once_per_task(docs, n, emit, "node long, grams binary", nodes).dropDuplicates(["node"]), "shingle-sets")
    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("right"))
    a_size, b_size = F.length("left") / 4, F.length("right") / 4
    common = (b_size - F.size("added")).cast("int")
    return stored(pairs.join(left, "a").join(right, "b").withColumn("added", added("left", "right")).withColumn("common", common)
                  .select("a", "b", "added", "common", (100 * F.col("common") >= percent * (a_size + b_size - F.col("common"))).alias("similar")),
                  "compared-sets")


def _additions(compared: DataFrame) -> DataFrame:
    """The n-grams that several sets compared with the same pivot have and the pivot lacks.

    ``gram`` names the pivot as well. ``inside`` counts the set's n-grams that the pivot has, ``beside`` its rows here.
    """
    added = compared.select("a", "b", F.col("common").alias("inside"), (F.col("common") + F.size("added")).alias("size"), F.explode("added").alias("gram"))
    several = added.groupBy("a", "gram").count().where("count > 1").drop("count")
    shared = stored(added.join(several, ["a", "gram"]).select(F.xxhash64("a", "gram").alias("gram"), F.col("b").alias("node"), "size", "inside"), "shared-additions")
    return shared.join(shared.groupBy("node").agg(F.count("*").cast("int").alias("beside")), "node")


def _reaches(percent: int) -> Column:
    """Whether a pair a, b can still be similar with the overlap ``n`` of its first fragments."""
    a, b = F.col("a_size"), F.col("b_size")
    # What the pair can share besides lies after the first fragment of one of the two.
    rest = F.greatest(a - _fragment_column(a, percent), b - _fragment_column(b, percent))
    return (F.least(a, b) * 100 >= percent * F.greatest(a, b)) & (F.col("n") + rest >= _needed(a, b, percent))


def _in_reach(pairs: DataFrame, percent: int) -> DataFrame:
    """Sum the partial overlaps ``n`` of each pair a, b; keep pairs that can still be similar."""
    return pairs.groupBy("a", "b", "a_size", "b_size").agg(F.sum("n").alias("n")).where(_reaches(percent))


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each run of equal values, and the run of each row."""
    new = np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0)))
    return np.flatnonzero(new), np.cumsum(new) - 1


def _unlinked(rows: dict[str, np.ndarray], percent: int) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Blocks of the pairs of rows with one ``gram`` and two components: the rows, and the places of both in them.

    A set shares at most ``met`` n-grams with another, and the ``rest`` of one of both.
    """
    start, group = _runs(rows["gram"])
    rest = rows["rest"]
    # Leave out sets that would miss the threshold with the best partner their group could hold.
    most, least = np.maximum.reduceat(rest, start)[group], np.minimum.reduceat(rows["size"], start)[group]
    hopeful = (rows["met"] + most) * (100 + percent) >= percent * (rows["size"] + least)
    if not hopeful.any():
        return
    rows = {c: v[hopeful] for c, v in rows.items()}
    order = np.lexsort((rows["component"], rows["gram"]))
    start, run = _runs(rows["gram"][order], rows["component"][order])
    length = np.diff(np.append(start, len(order)))
    # With the largest component of each group last, its rows are paired with others only.
    order = order[np.lexsort((run, length[run], rows["gram"][order]))]
    rows = {c: v[order] for c, v in rows.items()}
    ends = []
    for columns in (("gram", "component"), ("gram",)):
        start, run = _runs(*(rows[c] for c in columns))
        ends.append(np.append(start[1:], len(order))[run])
    partners = ends[1] - ends[0]
    upto = np.cumsum(partners)
    first = 0
    while first < len(order) and upto[-1] > upto[first] - partners[first]:
        done = upto[first] - partners[first]
        last = max(first + 1, int(np.searchsorted(upto, done + PAIR_BLOCK, "right")))
        n = partners[first:last]
        i = np.repeat(np.arange(first, last), n)
        yield rows, i, np.repeat(ends[0][first:last] - (upto[first:last] - n - done), n) + np.arange(len(i))
        first = last


def _pairs_between(shared: DataFrame, components: DataFrame, with_pivot: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b from different components in reach of the threshold.

    They come from two searches: pairs that share n-grams in their first fragments,
    and, for sets compared with the same pivot, pairs that share additions to it.
    The first leaves out pairs with one pivot that aren't similar without additions.
    """
    def search(rows: DataFrame, reach_of, rest_of) -> DataFrame:
        names = rows.columns

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in _groups(batches, names):
                group = {c: v.astype(np.int64) for c, v in group.items()}
                for found, i, j in _unlinked(group | {"rest": rest_of(group["size"])}, percent):
                    sizes, least = found["size"][i] + found["size"][j], np.minimum(found["size"][i], found["size"][j])
                    near = (reach_of(found, i, j, percent * sizes) * (100 + percent) >= percent * sizes) & (least * 100 >= percent * (sizes - least))
                    i, j = i[near], j[near]
                    swap = found["node"][i] > found["node"][j]
                    a, b = np.where(swap, j, i), np.where(swap, i, j)
                    inside = np.minimum(found["inside"][a], found["inside"][b])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found["node"][a]), pa.array(found["node"][b]),
                         *(pa.array(c.astype(np.int32)) for c in (found["size"][a], found["size"][b], inside))],
                        names=["a", "b", "a_size", "b_size", "inside"])

        dealt = rows.repartition("gram").sortWithinPartitions("gram")
        return dealt.mapInArrow(run, "a long, b long, a_size int, b_size int, inside int").withColumn("n", F.lit(1))

    def by_fragments(rows, i, j, needed):
        reach = np.minimum(rows["met"][i], rows["met"][j]) + np.maximum(rows["rest"][i], rows["rest"][j])
        # Without additions in common, two sets share at most what both have in common with their pivot.
        return np.where(rows["pivot"][i] == rows["pivot"][j], np.minimum(reach, np.minimum(rows["inside"][i], rows["inside"][j])), reach)

    def by_additions(rows, i, j, needed):
        inside, beside = (np.minimum(rows[c][i], rows[c][j]) for c in ("inside", "beside"))
        return np.where(inside * (100 + percent) >= needed, 0, inside + beside)

    # A set without a pivot counts as its own.
    pivots = with_pivot.select(F.col("b").alias("node"), F.col("a").alias("pivot"), F.col("common").alias("inside"))
    fragments = shared.join(components, "node", "left").join(pivots, "node", "left").select(
        "gram", "node", "size", "met", F.coalesce("component", "node").alias("component"), F.coalesce("pivot", "node").alias("pivot"),
        F.coalesce("inside", "size").alias("inside"))
    additions = _additions(with_pivot).join(components, "node", "left").select(
        "gram", "node", "size", (F.col("inside") + F.col("beside")).alias("met"), F.coalesce("component", "node").alias("component"), "inside", "beside")
    first = _in_reach(search(fragments, by_fragments, lambda size: size - _fragment(size, percent)), percent)
    second = (search(additions, by_additions, np.zeros_like).groupBy("a", "b", "a_size", "b_size", "inside").agg(F.sum("n").alias("n"))
              .where(F.col("n") + F.col("inside") >= _needed(F.col("a_size"), F.col("b_size"), percent)))
    return first.select("a", "b").unionByName(second.select("a", "b")).distinct()


def _fragment_column(size: Column, percent: int) -> Column:
    return size - F.floor((percent * size + 99) / 100) + 1


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked with.

    Documents are linked if their sets of ``n``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. A text of fewer words is one
    shingle; a null text, or one without words, has none and is linked with
    nothing. Repeated rows are kept, and rows with equal doc_id are told apart
    by their texts. Sets are compared by 32-bit hashes, which can add to the
    overlap of two sets, by one in some thousands of pairs, but never reduce it.
    """
    docs = docs.select("doc_id", "text")
    with small_batches(docs.sparkSession):
        found = stored(_scan(docs, n), "shingle-counts")
        shared = _shared_grams(_first_fragments(docs, n, percent, _frequent(docs, n)))

        # Not every pair with a pivot has to be found here; the next step counts those left apart.
        with_pivot = _compared(_pivot_pairs(shared, percent), docs, n, percent)
        links = with_pivot.where("similar").select("a", "b")
        known = with_pivot.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        between = _pairs_between(shared, connected_components(links), with_pivot, percent).join(known, ["a", "b"], "left_anti")
        components = connected_components(links.unionByName(_compared(between, docs, n, percent).where("similar").select("a", "b")))
    labelled = (found.join(components.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
                .withColumn("component", F.coalesce("component", "node")))
    smallest = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return labelled.join(smallest, "component", "left").select("doc_id", "n_shingles", component_id.alias("component_id"))


def first_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest doc_id.

    Documents without words are kept. Rows with equal doc_id are told apart by
    their texts; a null doc_id comes last. Of equal rows, one is kept.
    """
    row_key = free_name(docs, "row_key")
    keyed = docs.withColumn(row_key, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col(row_key).alias("doc_id"), "text"), **options).select(
        F.col("doc_id").alias(row_key), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row_key)
    kept = keyed.select("doc_id", row_key).join(groups, row_key).groupBy("component_id").agg(F.min_by(row_key, order).alias(row_key))
    return keyed.join(kept.select(row_key), row_key, "left_semi").dropDuplicates([row_key]).drop(row_key)
