"""Tables written by micro-batches: retries, merges at any moment, and merges stopped halfway."""

import random
import tempfile
import time
from pathlib import Path

from pyspark.sql import functions as F

from tagwave.streaming import tables


def _rows(spark, path):
    return sorted(r.v for r in tables.read_table(spark, path).collect())


def test_merges_change_no_row(spark):
    path = tempfile.mkdtemp()
    rng = random.Random(5)
    expected = {}
    for batch in range(16):
        for _ in range(rng.choice([1, 1, 2])):  # some batches are written again
            expected[batch] = [rng.randint(0, 10 ** 6) for _ in range(rng.choice([0, 1, 5]))]
            tables.write_batch(spark.createDataFrame([(v,) for v in expected[batch]], "v int").coalesce(1), path, batch)
        if rng.random() < 0.3:
            tables.merge_batches(spark, path, grace_seconds=rng.choice([0, 1000]))
            assert _rows(spark, path) == sorted(v for values in expected.values() for v in values)
    assert len(tables.pieces(spark, path)) < 8
    expected[7] = [-1]  # even a batch merged long ago can be replaced, and merged again
    tables.write_batch(spark.createDataFrame([(-1,)], "v int"), path, 7)
    everything = sorted(v for values in expected.values() for v in values)
    assert _rows(spark, path) == everything
    tables.merge_batches(spark, path)
    assert _rows(spark, path) == everything


def test_unfinished_merge_is_not_read(spark):
    path = tempfile.mkdtemp()
    for batch in range(4):
        tables.write_batch(spark.range(batch, batch + 1).select(F.col("id").alias("v")), path, batch)
    # A merge that was stopped leaves files without the mark of a finished write.
    stopped = f"{path}/merged/from=0/to=2/attempt={time.time_ns()}"
    spark.range(0, 2).select(F.col("id").alias("v")).write.parquet(stopped)
    Path(stopped, "_SUCCESS").unlink()
    assert _rows(spark, path) == [0, 1, 2, 3]
    tables.merge_batches(spark, path)
    assert _rows(spark, path) == [0, 1, 2, 3]


def test_merged_files_are_deleted_only_if_written_here(spark):
    path = tempfile.mkdtemp()
    for batch in range(6):
        tables.write_batch(spark.range(1), path, batch)
    foreign = f"{path}/batch_id=6/attempt=1"
    spark.range(1).write.parquet(foreign)
    tables.write_batch(spark.range(1), path, 7)
    tables.merge_batches(spark, path, grace_seconds=0)
    left = sorted(p.parent.name for p in Path(path).glob("batch_id=*/*/_SUCCESS") for p in [p.parent])
    assert left == ["batch_id=6", "batch_id=7"] and tables.read_table(spark, path).count() == 8


def test_counts_are_added_up_when_merged(spark):
    path = tempfile.mkdtemp()
    for batch in range(5):
        tables.write_batch(spark.createDataFrame([("a", 1), ("b", batch)], "k string, n long"), path, batch)
        tables.merge_batches(spark, path, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert tables.read_table(spark, path).count() < 8
    totals = tables.read_table(spark, path).groupBy("k").agg(F.sum("n").alias("n"))
    assert {r.k: r.n for r in totals.collect()} == {"a": 5, "b": 10}


def test_snapshots_of_old_batches_are_forgotten(spark):
    path = tempfile.mkdtemp()
    for batch in range(5):
        tables.write_batch(spark.range(batch), path, batch)
    tables.forget_batches(spark, path, before=4, grace_seconds=0)
    assert [p.first for p in tables.pieces(spark, path)] == [4]
    assert tables.read_batch(spark, path, 4).count() == 4
