"""Exactly-once "new row" detection for streams, combined map-side.

A streaming aggregate keyed by the whole row keeps, per distinct row, the
first and the last micro-batch time in which it was seen
(``current_timestamp()`` is the batch time, and a replayed batch reuses its
recorded time).  In update mode every row touched by a batch is emitted with
its last time equal to that batch's time, so the rows seen for the first time
are exactly those whose first and last times are equal.

Unlike ``dropDuplicates``, a streaming aggregate is partially aggregated in
each task before its state shuffle, so a group of copies holding a large share
of a batch reaches the state store as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST, LAST = "__first_seen", "__last_seen"


def row_sightings(rows: DataFrame, key: list[str]) -> DataFrame:
    """Streaming aggregate per distinct ``key``: first and last batch time seen."""
    seen = F.current_timestamp()
    return (rows.select(*key, seen.alias("__seen"))
            .groupBy(*key).agg(F.min("__seen").alias(FIRST), F.max("__seen").alias(LAST)))


def first_sightings(updates: DataFrame) -> DataFrame:
    """From one batch of ``row_sightings`` updates, the rows seen for the first time."""
    return updates.where(F.col(FIRST) == F.col(LAST)).drop(FIRST, LAST)
