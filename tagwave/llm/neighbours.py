"""Approximate nearest neighbours by few stable projections and a chi-square stopping test.

Vectors are projected to a few dimensions with Gaussian weights. The squared
projected distance of two vectors, divided by their squared true distance, then
follows a chi-square distribution. A k-d tree over the projections deals the
vectors into leaves, each searched by one task. A query first searches its own
leaf; then it visits the others, and the vectors in them, by projected distance,
and stops where a nearer neighbour would lie beyond with probability below
``miss``. The expected recall is therefore at least ``1 - miss``.

Equal vectors are searched once, so neither many copies nor many equal queries
meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwave.llm.tables import stored

DIMENSIONS = 8  # of the projection; must be even
LEAF_ROWS, MAX_LEAVES, MOST_ROWS = 1024, 4096, 8192
SAMPLE = 1 << 16
VERIFY = 256


def chi_square_quantile(p: float, freedom: int = DIMENSIONS) -> float:
    """The value below which a share ``p`` of the distribution lies, for even degrees of freedom."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        half = (low + high) / 4
        above = math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = ((low + high) / 2, high) if 1 - above < p else (low, (low + high) / 2)
    return high


class Tree(NamedTuple):
    """Leaf boxes of a k-d tree, and the splits that lead to them: node i has children 2i + 1 and 2i + 2."""
    projection: np.ndarray
    dimension: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.projection

    def leaves(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        while len(self.dimension) and node[:1].size and node[0] < len(self.dimension):  # all leaves are equally deep
            node = 2 * node + 1 + (points[np.arange(len(points)), self.dimension[node]] >= self.threshold[node])
        return node - len(self.dimension)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared projected distance from a point to each leaf's box."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(1)


def build_tree(sample: np.ndarray, size: int, leaves: int, seed: int = 0) -> Tree:
    """Split the projected sample at medians of its widest dimension, down to ``leaves`` boxes (a power of two)."""
    projection = np.random.default_rng(seed).standard_normal((size, DIMENSIONS))
    points = sample @ projection
    groups, boxes = [points], [(np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf))]
    dimension, threshold = [], []
    while len(groups) < leaves:
        halves, smaller = [], []
        for group, (low, high) in zip(groups, boxes):
            d = int(np.argmax(np.ptp(group, axis=0))) if len(group) else 0
            t = float(np.median(group[:, d])) if len(group) else 0.0
            dimension.append(d)
            threshold.append(t)
            right = group[:, d] >= t
            halves += [group[~right], group[right]]
            upper, lower = high.copy(), low.copy()
            upper[d], lower[d] = t, t
            smaller += [(low, upper), (lower, high)]
        groups, boxes = halves, smaller
    return Tree(projection, np.array(dimension, np.int64), np.array(threshold), *map(np.array, zip(*boxes)))


def _usable(vector: Column, size: int | None = None) -> Column:
    """Neither null, zero, nor with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0)
    return F.coalesce(usable & (F.size(vector) == size) if size else usable, F.lit(False))


def _search_bucket(index: list[tuple], queries: pd.DataFrame, k: int, limit: float) -> list[tuple]:
    """The k nearest rows of one leaf for each query, as (query, distances, ids)."""
    vectors, points, ids = index
    found = []
    for key, query, point, bound in zip(queries["key"], queries["vector"], queries["point"], queries["bound"]):
        far = ((points - point) ** 2).sum(1)
        order, best = np.argsort(far), []
        for start in range(0, len(order), VERIFY):
            rows = order[start:start + VERIFY]
            if far[rows[0]] > limit * bound * bound:
                break
            rows = rows[far[rows] <= limit * bound * bound]
            distance = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
            best += [(d, int(i)) for d, r in zip(distance.tolist(), rows) if d <= bound for i in ids[r]]
            best = sorted(best)[:k]
            bound = min(bound, best[-1][0]) if len(best) == k else bound
        if best:
            found.append((key, [d for d, _ in best], [i for _, i in best]))
    return found


def _search(index: DataFrame, queries: DataFrame, k: int, limit: float) -> DataFrame:
    """Search each bucket for the queries sent to it; a task holds one bucket of vectors at a time."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, ready = None, [], None
        for frame in frames:
            for bucket, rows in frame.groupby("bucket", sort=False):
                if bucket != current:
                    current, parts, ready = bucket, [], None
                stored_rows, asked = rows[rows["bound"].isna()], rows[rows["bound"].notna()]
                if len(stored_rows):
                    parts.append(stored_rows)
                if len(asked) and parts:
                    if ready is None:
                        all_rows = pd.concat(parts)
                        ready = (np.stack(all_rows["vector"]).astype(np.float64), np.stack(all_rows["point"]), all_rows["ids"].tolist())
                    found = _search_bucket(ready, asked.assign(vector=[np.asarray(v, np.float64) for v in asked["vector"]]), k, limit)
                    yield pd.DataFrame(found, columns=["key", "distances", "ids"])

    columns = ["bucket", "key", "vector", "point", "ids", "bound"]
    both = index.withColumn("bound", F.lit(None).cast("double")).select(columns).unionByName(
        queries.withColumn("ids", F.lit(None).cast("array<long>")).select(columns))
    dealt = both.repartition("bucket").sortWithinPartitions("bucket", F.col("bound").isNotNull())
    return dealt.mapInPandas(run, "key long, distances array<double>, ids array<long>")


def nearest(vectors: DataFrame, queries: Column, k: int = 10, miss: float = 0.03, vector: str = "embedding") -> DataFrame:
    """The k nearest other rows of each row for which ``queries`` holds: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller vec_id. Fewer than k other rows give all of them. Rows take no part
    if their vector is null, zero, has null or non-finite components, or
    another length than most usable vectors, or the shorter of equally common lengths. The tree is fitted on up to
    SAMPLE vectors; all vectors are indexed.
    """
    rows = vectors.select("vec_id", F.col(vector).alias("vector")).where("vec_id is not null")
    first = (rows.where(_usable(F.col("vector"))).groupBy(F.size("vector").alias("size")).count()
             .orderBy(F.desc("count"), "size").select("size").head())
    schema = "query_id long, rank int, vec_id long, score double"
    if first is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = first[0]
    rows = rows.where(_usable(F.col("vector"), size)).withColumn("asks", queries)
    # Of equal vectors, only the k + 1 smallest ids can be among the nearest.
    smallest = F.row_number().over(W.partitionBy("vector").orderBy("vec_id"))
    kept = rows.select("vector", "vec_id").withColumn("n", smallest).where(F.col("n") <= k + 1)
    asked = rows.where("asks").groupBy("vector").agg(F.lit(True).alias("asked"))
    distinct = stored(kept.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
                      .join(asked, "vector", "left").withColumn("key", F.col("ids")[0]), "neighbour-vectors")
    n = distinct.count()
    leaves = min(MAX_LEAVES, 1 << max(0, math.ceil(math.log2(n / LEAF_ROWS))))
    sample = distinct.select("vector").orderBy(F.xxhash64("key")).limit(SAMPLE).toArrow()["vector"]
    sample = np.array(sample.combine_chunks().flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, size)
    tree = vectors.sparkSession.sparkContext.broadcast(build_tree(sample, size, leaves))
    limit = chi_square_quantile(1 - miss)

    @F.pandas_udf("point array<double>, leaf int")
    def locate(batch: pd.Series) -> pd.DataFrame:
        points = tree.value.project(np.stack(batch).astype(np.float64))
        return pd.DataFrame({"point": list(points), "leaf": tree.value.leaves(points).astype(np.int32)})

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def near_leaves(point: pd.Series, leaf: pd.Series, bound: pd.Series) -> pd.Series:
        """The leaves, except the query's own, that pass the stopping test."""
        out = []
        for p, own, b in zip(point, leaf, bound):
            near = np.flatnonzero(tree.value.distances(p) <= limit * b * b)
            out.append(near[near != own].astype(np.int32))
        return pd.Series(out)

    located = stored(distinct.withColumn("at", locate("vector")).select("*", "at.*").drop("at"), "neighbour-leaves")
    # A leaf above MOST_ROWS, as of a very large table, is searched in parts.
    parts = (located.groupBy("leaf").count().select("leaf", F.ceil(F.col("count") / MOST_ROWS).cast("int").alias("parts")))
    spread = located.join(F.broadcast(parts), "leaf")  # one row per leaf
    bucket = F.col("leaf").cast("long") * (1 << 32)
    index = spread.withColumn("bucket", bucket + F.pmod(F.xxhash64("key"), F.col("parts")))

    def send(to: DataFrame) -> DataFrame:
        return (to.join(F.broadcast(parts), "leaf")
                .withColumn("bucket", F.explode(F.sequence(bucket, bucket + F.col("parts") - 1))))

    asking = located.where("asked").drop("ids", "asked")
    at_home = stored(_search(index, send(asking.withColumn("bound", F.lit(float("inf")))), k + 1, limit), "neighbour-first")
    best = _best(at_home, k + 1)
    bound = F.when(F.size("best") > k, F.element_at("best", -1)["score"]).otherwise(float("inf"))
    wider = (asking.join(best.select("key", bound.alias("bound")), "key", "left").fillna(float("inf"), ["bound"])
             .withColumn("leaf", F.explode(near_leaves("point", "leaf", "bound"))))
    results = _best(at_home.unionByName(_search(index, send(wider), k + 1, limit)), k + 1)
    by_vector = results.join(asking.select("key", "vector"), "key")
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return (rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct().join(by_vector, "vector")
            .select("query_id", F.posexplode(others).alias("pos", "hit"))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def _best(found: DataFrame, k: int) -> DataFrame:
    """Per query vector, the k nearest of what several leaves have found."""
    hits = found.select("key", F.explode(F.arrays_zip("distances", "ids")).alias("h")).select(
        "key", F.col("h.distances").alias("score"), F.col("h.ids").alias("vec_id"))
    rank = F.row_number().over(W.partitionBy("key").orderBy("score", "vec_id"))
    return (hits.withColumn("rank", rank).where(F.col("rank") <= k)
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("best")))
