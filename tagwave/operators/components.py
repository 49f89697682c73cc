"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them; edges lead from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node with an edge, the smallest node it is connected to: node, component.

    ``edges`` has the long columns a and b, in any direction; repeated edges
    and loops do no harm. Each round writes its edges to the work folder. Minima
    are aggregated before they are shuffled, so a node may have any degree.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    current = stored(edges.where("a != b").select(a.alias("a"), b.alias("b")).distinct(), "component-edges")
    mark = [F.count(F.lit(1)), F.coalesce(F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31))), F.lit(0))]
    before = current.agg(*mark).first()
    while before[0]:
        current = stored(_small_star(_large_star(current)), "component-edges")
        now = current.agg(*mark).first()
        if now == before:
            break
        before = now
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
