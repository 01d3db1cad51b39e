"""Idempotent per-batch writes for ``foreachBatch`` sinks, without deleting anything.

Each micro-batch writes its rows to a new folder
``batch_id=<n>/attempt=<unique>``.  Spark marks the folder as complete after its
last file has been moved there, so an attempt that a crash cut short has no mark
and is never read, whatever files it left.  A batch replayed after a failure
writes a second attempt with the same rows (the offsets of a batch are fixed
before it runs); readers keep one complete attempt per batch, so every batch
counts exactly once.  The current state is a fold over the log: the newest row of
each key, or sums.

So that readers need not fold every batch ever written, ``compact_log`` stores the
fold of everything so far as a new version, named after its last batch.  A version
counts from the moment its mark appears, so readers see the old one or the new one,
and a compaction that was cut short leaves nothing that is read.  Readers take the
newest version and only the batches after it.  Older folders stay until whoever
runs the table removes what ``superseded_folders`` lists.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
#: Where versions stand in a log's folder, as ``last_batch=<n>/attempt=<unique>``.
VERSIONS, LAST_BATCH = "_versions", "last_batch"


def _write_attempt(df: DataFrame, folder: str) -> None:
    (df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
     .parquet(f"{folder}/{ATTEMPT_COLUMN}=a{uuid.uuid4().hex}"))


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows to a new attempt folder of ``batch_id``."""
    _write_attempt(df, f"{path}/{BATCH_COLUMN}={int(batch_id)}")


def _attempts(spark, path: str, name: str) -> dict[int, str]:
    """The folder of one complete attempt for every number that ``name`` has under ``path``."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{path}/{name}=*/{ATTEMPT_COLUMN}=*/_SUCCESS")
    store = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = sorted(str(found.getPath().getParent()) for found in store.globStatus(marks) or [])
    return {int(folder.rsplit("/", 2)[1].split("=")[1]): folder for folder in folders}


def _state(spark, path: str) -> tuple[dict[int, str], dict[int, str]]:
    """The newest version, if there is one, and the batches after it."""
    versions = _attempts(spark, f"{path}/{VERSIONS}", LAST_BATCH)
    last = max(versions, default=-1)
    batches = {n: folder for n, folder in _attempts(spark, path, BATCH_COLUMN).items() if n > last}
    return {n: folder for n, folder in versions.items() if n == last}, batches


def _read(spark, path: str, version: dict[int, str], batches: dict[int, str]) -> DataFrame:
    reader = spark.read.option("basePath", path)
    if not version and not batches:
        return reader.parquet(path).where("false").drop(ATTEMPT_COLUMN)
    parts = [spark.read.parquet(folder) for folder in version.values()]
    if batches:
        parts.append(reader.parquet(*batches.values()).drop(ATTEMPT_COLUMN))
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def read_log(spark, path: str) -> DataFrame:
    """The rows of a batch log with ``batch_id``: the newest version's and those of each batch after it."""
    return _read(spark, path, *_state(spark, path))


def read_folded(spark, path: str, fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The fold of the whole log.  With no batch since the last compaction, its version is that fold already."""
    version, batches = _state(spark, path)
    rows = _read(spark, path, version, batches)
    return rows if version and not batches else fold(rows)


def compact_log(spark, path: str, fold: Callable[[DataFrame], DataFrame]) -> bool:
    """Store the fold of the newest version and all batches after it as a new version.

    ``fold`` takes rows of the log and returns fewer rows with the same columns; folding
    a fold together with further rows must give the same as folding all rows at once.
    It may leave out ``batch_id``.  Returns whether there was anything new.
    """
    version, batches = _state(spark, path)
    if not batches:
        return False
    rows, last = fold(_read(spark, path, version, batches)), max(batches)
    if BATCH_COLUMN not in rows.columns:
        rows = rows.withColumn(BATCH_COLUMN, F.lit(last))
    _write_attempt(rows, f"{path}/{VERSIONS}/{LAST_BATCH}={last}")
    return True


def write_and_compact(df: DataFrame, batch_id: int, path: str, fold: Callable[[DataFrame], DataFrame],
                      every: int | None) -> None:
    """Write a micro-batch, and compact the log after every ``every``-th one; never if that is None."""
    write_batch(df, batch_id, path)
    if every and (batch_id + 1) % every == 0:
        compact_log(df.sparkSession, path, fold)


def superseded_folders(spark, path: str) -> list[str]:
    """Versions and batches that the newest version replaces; new readers open none of them."""
    version, batches = _state(spark, path)
    versions = _attempts(spark, f"{path}/{VERSIONS}", LAST_BATCH)
    return [folder for n, folder in versions.items() if n not in version] + [folder for n, folder in _attempts(spark, path, BATCH_COLUMN).items() if n not in batches]


def latest_by_batch(log: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """The newest row per key with its ``batch_id``: largest ``order`` columns, then the latest batch.

    One aggregate of ``max_by`` per key, combined map-side, so the fold costs
    a single shuffle of one small row per key and task.
    """
    payload = [c for c in log.columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in (order or [])], F.col(BATCH_COLUMN))
    newest = F.max_by(F.struct(*payload), rank)
    return (log.groupBy(*keys).agg(newest.alias("__row"))
            .select(*keys, *[F.col(f"__row.`{c}`").alias(c) for c in payload]))
