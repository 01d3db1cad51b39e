"""Distinct results with their arrival history, from an ever-growing log of landed rows.

Every micro-batch is appended as it is, each row standing for one copy.
Compaction merges what has gathered into a new version of the table, which readers take
together with the batches landed since.  The stream keeps no state: counting and earliest
and latest arrival give the same whichever way the rows are batched and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans.athletes import results
from tally.sources.schemas import ATHLETE_COLUMNS
from tally.streaming.changelog import compact_log, read_folded, write_and_compact

ARRIVAL_COLUMNS = ["copies", "first_loaded", "last_loaded"]


def _merged(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*ATHLETE_COLUMNS).agg(
        F.sum("copies").alias("copies"), F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"))


def _landed(events: DataFrame) -> DataFrame:
    return results(events).select(*ATHLETE_COLUMNS, F.lit(1).cast("long").alias("copies"),
                                  F.col("loaded_at").alias("first_loaded"), F.col("loaded_at").alias("last_loaded"))


def result_arrivals(events: DataFrame) -> DataFrame:
    """One row per distinct result with how many landed rows it stands for and when they arrived.

    Header lines are dropped; values are compared exactly and stay as they are, null equal to null.
    """
    return _merged(_landed(events))


COMPACT_RESULTS_LOG_SQL = f"""
SELECT {", ".join(ATHLETE_COLUMNS)}, count(*) AS copies, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM athlete_events WHERE ID IS DISTINCT FROM 'ID' GROUP BY ALL
"""


def start_results_log_stream(rows: DataFrame, table_path: str, checkpoint_path: str,
                             compact_every: int | None = 50, available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Start adding landed result rows to the table, compacting it after every ``compact_every``-th batch."""
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        write_and_compact(_landed(batch), batch_id, table_path, _merged, compact_every)

    writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def compact_results_log(spark: SparkSession, table_path: str) -> bool:
    """Merge everything landed so far into a new version; False if there is nothing new."""
    return compact_log(spark, table_path, _merged)


def read_results(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table; right after a compaction this reads only the compacted rows."""
    return read_folded(spark, table_path, _merged).select(*ATHLETE_COLUMNS, *ARRIVAL_COLUMNS)
