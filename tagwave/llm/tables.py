"""Readers and work tables shared by the training-data operators."""

from __future__ import annotations

import json
import os
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tagwave

from tagwave.session import stored
from tagwave.sources.tables import spread, table_path


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for the functions that run there."""
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    root = Path(tagwave.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="tagwave-package-"), "tagwave.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(root.rglob("*.py")):
            z.write(source, source.relative_to(root.parent))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few given rows, which Spark builds itself, without Python on the executors.

    ``schema`` lists names and simple types, as in 'node int, size long'.
    """
    fields = [field.split() for field in schema.split(",")]
    values = json.dumps([dict(zip([name for name, _ in fields], row)) for row in rows], ensure_ascii=False)
    struct = ",".join(f"{name}:{kind}" for name, kind in fields)
    return spark.range(1).select(F.inline(F.from_json(F.lit(values), f"array<struct<{struct}>>")))


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand rows to Python in batches of ``rows`` for the jobs run inside, so that long texts need little memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def release_memory() -> None:
    """Give back what Arrow keeps for reuse, at the end of a task: Spark keeps the worker process for later ones."""
    pa.default_memory_pool().release_unused()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores added as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a stored table, spread over the task slots."""
    ship_package(spark)
    return spread(spark.read.parquet(table_path(data_dir, name)).select(*columns))
