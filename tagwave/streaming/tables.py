"""Tables written by micro-batches: safe to retry, quick to read, and merged while they grow.

Each attempt at a micro-batch writes a folder ``batch_id=N/attempt=T`` of its own
(T increases with time). ``merge_batches`` writes the rows of many batches as one
piece ``merged/from=A/to=B/attempt=T``. A folder counts once it is finished, and
stops counting as soon as a newer finished one covers its batches. So readers see
every batch exactly once at any moment, whether a batch is written again or a merge
is under way or was stopped halfway.

Only folders written by this process are ever deleted, some time after they were
replaced, so that readers can finish. What earlier processes left is not read again.
"""

from __future__ import annotations

import math
import re
import time
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 128 << 20
GRACE_SECONDS = 600
_PIECE = re.compile(r"/(?:batch_id=(\d+)|merged/from=(\d+)/to=(\d+))/attempt=(\d+)/")

# Folders that this process wrote, and since when the replaced ones are.
_written: set[str] = set()
_replaced: dict[str, float] = {}


@dataclass(frozen=True)
class Piece:
    """A finished folder with the rows of batches ``first`` to ``last``."""

    folder: str
    first: int
    last: int
    attempt: int
    merged: bool
    size: int = 0


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _write(df: DataFrame, folder: str) -> None:
    df.write.mode("errorifexists").parquet(folder)
    _written.add(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as a new attempt of batch ``batch_id`` of the table at ``path``."""
    _write(df, f"{path.rstrip('/')}/batch_id={batch_id}/attempt={time.time_ns()}")


def pieces(spark: SparkSession, path: str, batch_id: int | None = None) -> list[Piece]:
    """The folders that make up the table, by their last batch; only those of ``batch_id`` if given."""
    root = path.rstrip("/")
    folder, files = _file_system(spark, root if batch_id is None else f"{root}/batch_id={batch_id}")
    if not files.exists(folder):
        return []
    sizes: dict[tuple, int] = {}
    finished = set()
    listing = files.listFiles(folder, True)
    while listing.hasNext():
        file = listing.next()
        name = file.getPath().toString()
        found = _PIECE.search(name)
        if found:
            if name.endswith("/_SUCCESS"):
                finished.add(found.groups())
            sizes[found.groups()] = sizes.get(found.groups(), 0) + file.getLen()
    candidates = []
    for key in finished:
        batch, first, last, attempt = key
        place = f"batch_id={batch}" if batch else f"merged/from={first}/to={last}"
        candidates.append(Piece(f"{root}/{place}/attempt={attempt}", int(batch or first), int(batch or last), int(attempt), not batch, sizes[key]))
    # The newest attempt wins. Merged pieces that count never overlap; a batch written again after a merge counts beside them.
    kept: list[Piece] = []
    merged: list[tuple[int, int]] = []
    single: set[int] = set()
    for piece in sorted(candidates, key=lambda p: -p.attempt):
        at = bisect_right(merged, (piece.first, math.inf))
        if at and merged[at - 1][1] >= piece.last or not piece.merged and piece.first in single:
            continue
        kept.append(piece)
        if piece.merged:
            merged.insert(at, (piece.first, piece.last))
        else:
            single.add(piece.first)
    return sorted(kept, key=lambda p: (p.last, p.attempt))


def _rows(spark: SparkSession, path: str, parts: list[Piece]) -> DataFrame:
    single = [p for p in parts if not p.merged]
    frames = []
    if single:
        rows = spark.read.option("basePath", path.rstrip("/")).parquet(*[p.folder for p in single])
        frames.append(rows.withColumn("batch_id", F.col("batch_id").cast("long")).drop("attempt"))
    for part in (p for p in parts if p.merged):
        rows = spark.read.parquet(part.folder)
        again = [p.first for p in single if part.first <= p.first <= part.last]
        frames.append(rows.where(~F.col("batch_id").isin(again)) if again else rows)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of every batch (only batches before ``before`` if given) with their ``batch_id``, or None if there are none."""
    parts = [p for p in pieces(spark, path) if before is None or p.first < before]
    if not parts:
        return None
    rows = _rows(spark, path, parts)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Rows of one batch that was not merged; only its own folder is listed and read."""
    return _rows(spark, path, pieces(spark, path, batch_id)).drop("batch_id")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The whole table as one result, without the ``batch_id`` column."""
    return read_batches(spark, path).drop("batch_id")


def merge_batches(spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame] | None = None,
                  grace_seconds: float = GRACE_SECONDS) -> None:
    """Merge small batches into few large files, while others write and read the table.

    The newest pieces are merged, and an older one with them if it isn't more than
    twice as large as all newer ones. So the number of pieces grows with the
    logarithm of the table's size, and rows are seldom rewritten. The newest batch
    stays as it is, because a stream that starts again writes it anew.

    ``combine`` may shrink the merged rows, for example by adding up counts; they
    then lose their batch_id. Merged folders of this process are deleted by a later
    merge, ``grace_seconds`` after they were replaced.
    """
    parts = pieces(spark, path)[:-1]
    single = [p for p in parts if not p.merged]
    rewritten = any(m.first <= s.first <= m.last for m in parts if m.merged for s in single)
    chosen, size = [], 0
    for part in reversed(parts):
        if chosen and part.size > 2 * size and not rewritten:
            break
        chosen.append(part)
        size += part.size
    if len(chosen) > 1:
        rows = _rows(spark, path, chosen)
        rows = combine(rows.drop("batch_id")) if combine else rows
        target = f"{path.rstrip('/')}/merged/from={min(p.first for p in chosen)}/to={max(p.last for p in chosen)}/attempt={time.time_ns()}"
        _write(rows.coalesce(math.ceil(size / FILE_BYTES) or 1), target)
        _replaced.update({p.folder: time.time() for p in chosen if p.folder in _written})
    _delete_replaced(spark, path, grace_seconds)


def rewrite_pieces(spark: SparkSession, path: str, stale: Callable[[DataFrame], bool], change: Callable[[DataFrame], DataFrame],
                   grace_seconds: float = GRACE_SECONDS) -> None:
    """Write ``change(rows)`` in place of each piece for whose rows ``stale`` is true; see ``merge_batches`` on deletion."""
    for part in pieces(spark, path):
        rows = _rows(spark, path, [part]).drop("batch_id")
        if stale(rows):
            place = f"merged/from={part.first}/to={part.last}" if part.merged else f"batch_id={part.first}"
            _write(change(rows), f"{path.rstrip('/')}/{place}/attempt={time.time_ns()}")
            _replaced.update({part.folder: time.time()} if part.folder in _written else {})
    _delete_replaced(spark, path, grace_seconds)


def forget_batches(spark: SparkSession, path: str, before: int, grace_seconds: float = GRACE_SECONDS) -> None:
    """Delete this process's batches before ``before``, of a table whose last batch says all."""
    start = f"{path.rstrip('/')}/batch_id="
    old = [f for f in _written if f.startswith(start) and int(f[len(start):].split("/")[0]) < before]
    _replaced.update({f: time.time() for f in old if f not in _replaced})
    _delete_replaced(spark, path, grace_seconds)


def _delete_replaced(spark: SparkSession, path: str, grace_seconds: float) -> None:
    due = [f for f, since in _replaced.items() if f.startswith(path.rstrip("/") + "/") and time.time() - since >= grace_seconds]
    for name in due:
        folder, files = _file_system(spark, name)
        files.delete(folder, True)
        _written.discard(name)
        del _replaced[name]
