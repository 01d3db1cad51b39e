"""Incremental load of landed athlete rows into the cleaned results table.

Each arriving batch is cleaned as the batch cleaning job does (header lines
dropped, malformed names blanked, nulls filled) and a cleaned row is appended
only if an equal one is not already in the table.  The table itself says what was
loaded before: one aggregate over the batch and the rows of earlier batches leaves
the rows that only the batch has, so no copy of the table is held as
streaming state.  Each batch thus reads the table once; few large batches cost
less than many small ones.  New rows go to a batch log that never deletes, and
readers take one committed attempt per batch.  A batch that is repeated after a
failure is compared with earlier batches only, so a restart neither loses nor
repeats rows.  After all rows have arrived the table equals the batch cleaning job over
the whole input, for any batching and any number of restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans.athletes import clean_rows
from tally.sources.schemas import ATHLETE_COLUMNS, ATHLETE_EVENT_SCHEMA
from tally.streaming.changelog import BATCH_COLUMN, read_log, write_and_compact
from tally.streaming import settings


def new_rows(batch: DataFrame, batch_id: int, table_path: str) -> DataFrame:
    """The distinct cleaned rows of ``batch`` that no earlier batch has put into the table."""
    rows = clean_rows(batch).select(*ATHLETE_COLUMNS, F.lit(False).alias("__loaded"))
    if batch_id > 0:
        loaded = read_log(batch.sparkSession, table_path).where(F.col(BATCH_COLUMN) < batch_id)
        rows = rows.unionByName(loaded.select(*ATHLETE_COLUMNS, F.lit(True).alias("__loaded")))
    return rows.groupBy(*ATHLETE_COLUMNS).agg(F.max("__loaded").alias("__loaded")).where("NOT __loaded").drop("__loaded")


def start_incremental_athlete_load(rows: DataFrame, table_path: str, checkpoint_path: str,
                                   available_now: bool = True,
                                   processing_time: str | None = None,
                                   state_partitions: int | None = None,
                                   compact_every: int | None = 50) -> StreamingQuery:
    """Start appending newly landed, cleaned, unseen rows to ``table_path``.

    After every ``compact_every``-th batch the rows so far are put together in few files.
    """
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        write_and_compact(new_rows(batch, batch_id, table_path), batch_id, table_path, lambda rows: rows, compact_every)

    writer = (rows.writeStream
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(append_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with settings.state_partitions(rows.sparkSession, state_partitions):
        return writer.start()


def read_cleaned_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The cleaned results table: every committed batch's new rows."""
    return read_log(spark, table_path).select(*ATHLETE_EVENT_SCHEMA.fieldNames())
