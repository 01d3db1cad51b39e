"""Per-committee, per-Games medal table maintained as result rows arrive.

Rows are read as a stream.  Copied header lines are dropped, and a row equal
in all 15 result columns to one seen before (a duplicate, or a re-send with a
later ``loaded_at``) counts once: a streaming aggregate keyed by the row
records when each distinct row was first seen (``first_seen``), and each
micro-batch adds the medal counts of its first-seen rows to a change log.
No watermark is set, so late rows are never discarded.  The table is the sum
of the increments per (Games, NOC), one committed attempt per batch.

The aggregate is combined in each task before its state shuffle, so a group
of copies holding a large share of the rows costs one row per task.  Its
state holds one entry per distinct medal row, the price of counting re-sent
rows once without a bound on how late they come, and one per (Games, NOC) for
all rows without a medal; the RocksDB state store keeps it on executor disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.medals import medal_counts
from tally.plans.athletes import medal_count_rows
from tally.sources.schemas import ATHLETE_COLUMNS, LANDED_ATHLETE_EVENT_SCHEMA
from tally.streaming.changelog import read_log, write_and_compact
from tally.streaming.first_seen import first_sightings, row_sightings
from tally.streaming import settings

TABLE_KEYS = ["Games", "NOC"]


def landed_athlete_stream(spark: SparkSession, landing_path: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed athlete rows, files taken in arrival (modification time) order."""
    reader = spark.readStream.schema(LANDED_ATHLETE_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(landing_path)


def result_row_sightings(rows: DataFrame) -> DataFrame:
    """Streaming aggregate over distinct medal rows, and one row per (Games, NOC) for all others."""
    return row_sightings(medal_count_rows(rows, TABLE_KEYS), ATHLETE_COLUMNS)


def medal_increments(first_seen_rows: DataFrame) -> DataFrame:
    """Medal counts of newly seen distinct rows per (Games, NOC), zeros included."""
    return first_seen_rows.groupBy(*TABLE_KEYS).agg(*medal_counts())


def start_medal_tally_stream(rows: DataFrame, table_path: str, checkpoint_path: str,
                             available_now: bool = True,
                             processing_time: str | None = None,
                             state_partitions: int | None = None,
                             compact_every: int | None = 50) -> StreamingQuery:
    """Start maintaining the medal table at ``table_path``.

    ``available_now`` processes everything that has landed and stops;
    otherwise the query runs continuously every ``processing_time``.
    Restarting with the same ``checkpoint_path`` resumes after the last
    committed batch.  The increments are summed up after every ``compact_every``-th
    batch, so that readers open few of them.
    """
    def add_batch(updates: DataFrame, batch_id: int) -> None:
        write_and_compact(medal_increments(first_sightings(updates)), batch_id, table_path, _summed, compact_every)

    writer = (result_row_sightings(rows).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(add_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with settings.state_partitions(rows.sparkSession, state_partitions):
        return writer.start()


def _summed(increments: DataFrame) -> DataFrame:
    return increments.groupBy(*TABLE_KEYS).agg(*[F.sum(c).alias(c) for c in
                                                 ("golds", "silvers", "bronzes", "total")])


def read_medal_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current medal table: the increments of every (Games, NOC) summed."""
    return _summed(read_log(spark, table_path))
