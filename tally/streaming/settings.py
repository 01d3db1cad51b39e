"""Settings a streaming query fixes when it first starts."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` shuffle partitions for the query started inside the block.

    A streaming query copies the session's settings when it starts and keeps
    its number of state partitions in its checkpoint for good, so this is set
    for the ``start()`` call only and the session's own value is restored
    afterwards.  ``None`` keeps the session's value.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, before)
