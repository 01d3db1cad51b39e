"""Every version of each catalogue title, kept up to date as exports arrive.

Exports whose ``show_id`` is not a number go to a quarantine log.  Of the others, one row per title and
export is added to a log that compaction merges.  Versions and the spans in which they were valid
follow from the order of the exports, not from that of arrival: a later export closes
the version it replaces, and one that arrives late splits the span it falls into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans.catalogue import raw_titles_quarantine
from tally.plans.history import CONTENT, title_exports, title_versions
from tally.streaming.changelog import BATCH_COLUMN, compact_log, read_log, write_and_compact, write_batch


def _merged(exports: DataFrame) -> DataFrame:
    return (exports.groupBy("show_id", "exported_at").agg(F.min(F.struct(*CONTENT)).alias("content"))
            .select("show_id", "exported_at", "content.*"))


def start_title_history_stream(exports: DataFrame, table_path: str, quarantine_path: str, checkpoint_path: str,
                               compact_every: int | None = 50, available_now: bool = True,
                               processing_time: str | None = None) -> StreamingQuery:
    """Start adding exports to the history, compacting it after every ``compact_every``-th batch."""
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(raw_titles_quarantine(batch).where("reason = 'bad_show_id'"), batch_id, quarantine_path)
        write_and_compact(title_exports(batch), batch_id, table_path, _merged, compact_every)

    writer = exports.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def compact_title_history(spark: SparkSession, table_path: str) -> bool:
    """Merge all exports so far into a new version of the table; False if there is nothing new."""
    return compact_log(spark, table_path, _merged)


def read_title_history(spark: SparkSession, table_path: str) -> DataFrame:
    """All versions of all titles with ``valid_from``, ``valid_to`` and the columns that changed."""
    return title_versions(_merged(read_log(spark, table_path).drop(BATCH_COLUMN)))
