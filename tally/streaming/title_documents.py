"""Catalogue export rows converted to documents as they arrive, newest version kept.

Each micro-batch is split in one pass into rows that convert and rows whose
``show_id`` or ``release_year`` is not an integer.  The rejects go to a
quarantine log; the converted rows are reduced to the newest version per
``show_id`` within the batch and appended to a document log.  Both logs are
written per batch id, and readers take one committed attempt per batch, so a
replayed batch counts once.  The
document table is the newest version per ``show_id`` over the whole log,
which equals a batch upsert of all exports for any batching or restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tally.plans.catalogue import latest_per_show_id, raw_titles_quarantine, titles_to_documents
from tally.sources.schemas import RAW_TITLE_EXPORT_SCHEMA, TITLE_DOCUMENT_COLUMNS
from tally.streaming.changelog import BATCH_COLUMN, latest_by_batch, read_log, write_and_compact, write_batch
from tally.streaming import settings


def export_stream(spark: SparkSession, landing_path: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of catalogue export rows (text fields plus ``exported_at``)."""
    reader = spark.readStream.schema(RAW_TITLE_EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(landing_path)


def _newest(log: DataFrame) -> DataFrame:
    return latest_by_batch(log, ["show_id"], order=["exported_at"])


def _process_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str,
                   compact_every: int | None) -> None:
    batch.persist()
    try:
        write_batch(raw_titles_quarantine(batch), batch_id, quarantine_path)
        newest = latest_per_show_id(titles_to_documents(batch, keep_exported_at=True))
        write_and_compact(newest, batch_id, table_path, _newest, compact_every)
    finally:
        batch.unpersist()


def start_title_documents_stream(exports: DataFrame, table_path: str, quarantine_path: str,
                                 checkpoint_path: str, available_now: bool = True,
                                 processing_time: str | None = None,
                                 state_partitions: int | None = None,
                                 compact_every: int | None = 50) -> StreamingQuery:
    """Start converting and upserting exports into the document table at ``table_path``.

    Batches are merged into one version of the table after every ``compact_every``-th.
    """
    writer = (exports.writeStream
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, batch_id: _process_batch(
                  df, batch_id, table_path, quarantine_path, compact_every)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with settings.state_partitions(exports.sparkSession, state_partitions):
        return writer.start()


def read_title_documents(spark: SparkSession, table_path: str) -> DataFrame:
    """The current documents: the version with the latest ``exported_at`` per show_id."""
    return _newest(read_log(spark, table_path)).select(*TITLE_DOCUMENT_COLUMNS, "exported_at")


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every rejected export row with its reason."""
    return read_log(spark, quarantine_path).drop(BATCH_COLUMN)
