"""Split documents into shards of nearly equal bytes with a k-d tree over their metadata.

Every tree node splits at the weighted median of its widest metadata dimension,
so a shard holds documents that are alike in source, language and length.
Medians are found by narrowing histograms: each pass is one small aggregation
over the metadata, for all nodes of a level at once. Only the tree, which has
one split per shard, passes through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tagwave.llm.tables import literal_table, stored

DIMENSION_BITS, TIE_BITS, BIN_BITS = 20, 40, 20
ROWS_PER_BLOCK = 100_000


def category(name: str) -> Column:
    """A stable coordinate for equal values of a text column; null has its own."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(name), F.col(name)), 64 - DIMENSION_BITS)


def magnitude(value: Column) -> Column:
    """A logarithmic coordinate for sizes and counts; null and negative values count as 0."""
    log = F.log2(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)) + 1.0)
    return F.least((log * (1 << DIMENSION_BITS) / 64).cast("long"), F.lit((1 << DIMENSION_BITS) - 1))


def _with_nodes(rows: DataFrame, nodes: dict[int, tuple], columns: str) -> DataFrame:
    """Join what is known of each tree node, at most one row per shard, to the rows in it."""
    known = literal_table(rows.sparkSession, [(n, *values) for n, values in nodes.items()], f"node int, {columns}")
    return rows.join(F.broadcast(known), "node")


def _medians(rows: DataFrame, wanted: dict[int, float]) -> dict[int, int]:
    """For each node, the ``key`` below which rows of nearly the wanted total size lie."""
    low, shift, found = dict.fromkeys(wanted, 0), DIMENSION_BITS + TIE_BITS, {}
    while len(found) < len(wanted):
        width, shift = shift, max(0, shift - BIN_BITS)
        still = {n: (low[n], float(wanted[n])) for n in wanted if n not in found}
        inside = (_with_nodes(rows, still, "low long, want double").withColumn("at", F.col("key") - F.col("low"))
                  .where((F.col("at") >= 0) & (F.shiftright("at", width) == 0)))
        bins = inside.groupBy("node", F.shiftright("at", shift).alias("bin")).agg(
            F.first("want").alias("want"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
        running = bins.withColumn("upto", F.sum("size").over(W.partitionBy("node").orderBy("bin")))
        crossing = (running.where(F.col("upto") >= F.col("want")).groupBy("node")
                    .agg(F.min_by(F.struct("bin", "size", "n", "first", "upto"), "bin").alias("b")))
        for node, b in crossing.collect():
            before = b["upto"] - b["size"]
            if b["n"] == 1 or shift == 0:
                found[node] = low[node] + b["first"] + (wanted[node] - before > b["size"] / 2)
            low[node] += b["bin"] << shift
            wanted[node] -= before
    return found


def shard_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to rows with ``dims`` (an array of coordinates), ``tie`` and ``size``."""
    counts, dims = {1: shards}, len(rows.select("dims").first()["dims"]) if rows.take(1) else 0
    level = rows.withColumn("node", F.lit(1))
    while dims and any(k > 1 for k in counts.values()):
        spread = [(F.max(F.col("dims")[i]) - F.min(F.col("dims")[i])).alias(f"d{i}") for i in range(dims)]
        stats = {r["node"]: r for r in level.groupBy("node").agg(F.sum("size").alias("size"), *spread).collect()}
        splits = {n: k for n, k in counts.items() if k > 1 and n in stats}
        if not splits:
            break
        widest = {n: (max(range(dims), key=lambda i, n=n: stats[n][f"d{i}"]),) for n in splits}
        key = F.shiftleft(F.element_at("dims", F.col("widest") + 1), TIE_BITS) + F.col("tie")
        keyed = _with_nodes(level, widest, "widest int").withColumn("key", key)
        medians = _medians(keyed, {n: stats[n]["size"] * (k // 2) / k for n, k in splits.items()})
        paths = {n: (*widest[n], medians[n]) if n in splits else (0, None) for n in counts}
        below = F.when(F.col("median").isNull(), F.col("node")).otherwise(
            2 * F.col("node") + (key >= F.col("median")).cast("int"))
        level = _with_nodes(level, paths, "widest int, median long").withColumn("node", below).drop("widest", "median")
        for n, k in splits.items():
            del counts[n]
            counts |= {2 * n: k // 2, 2 * n + 1: k - k // 2}
    leaves = sorted(counts, key=lambda n: n / (1 << n.bit_length()))
    return _with_nodes(level, {leaf: (i,) for i, leaf in enumerate(leaves)}, "shard int").drop("node")


def with_slots(rows: DataFrame, key: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in blocks that stay small."""
    largest = rows.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    blocked = rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(math.ceil(largest / ROWS_PER_BLOCK) or 1)))
    before = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    offsets = (blocked.groupBy("shard", "block").count()
               .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(W.partitionBy("shard", "block").orderBy(key))
    return (blocked.withColumn("within", within).join(offsets, ["shard", "block"])
            .withColumn("slot", F.col("offset") + F.col("within") - 1).drop("block", "offset", "within"))


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, balanced by text bytes.

    A document weighs its UTF-8 bytes plus 8, so null and empty texts weigh 8.
    Shard sizes differ by a few documents at most. Ties in a dimension, such as
    one source with most of the rows, are split by a hash of text and doc_id.
    Repeated rows are placed one by one. Returns doc_id, size, text_crc32, law,
    shard, slot and grown_shard, which is null because adding a shard moves
    documents between all shards.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    dimensions = [category("source"), category("lang"), magnitude(F.length("text"))]
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("text", "doc_id"), 64 - TIE_BITS).alias("tie"),
        F.array(*dimensions).alias("dims")), "shard-metadata")
    placed = with_slots(shard_rows(rows, shards), "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
