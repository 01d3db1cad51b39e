"""File-to-file forms of the jobs: read landed files, run the job, store the result.

Each function reads its input from paths, writes its output with the matching
writer and never replaces an existing output path unless ``mode`` says so.
They are what a scheduled pipeline step calls; ``python -m tally`` exposes
them on the command line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans import athletes, catalogue, quality
from tally.session import checkpoint_root
from tally.sources.readers import (read_csv_by_header, read_landed_athlete_csv,
                                   read_title_documents)
from tally.sources.schemas import RAW_TITLE_COLUMNS
from tally.sources.sinks import (write_csv_quoted, write_csv_with_header, write_delimited_text,
                                 write_json_lines)


def clean_athlete_files(spark: SparkSession, landing: str, out: str, mode: str = "errorifexists") -> None:
    """Landed athlete CSV (read by position) to the cleaned result set as quoted CSV part files."""
    events = read_landed_athlete_csv(spark, landing)
    write_csv_quoted(athletes.clean_athlete_events(events), out, mode=mode)


def golds_per_athlete_files(spark: SparkSession, landing: str, out: str, mode: str = "errorifexists") -> None:
    """Gold counts per athlete as quoted CSV part files."""
    write_csv_quoted(athletes.golds_per_athlete(read_landed_athlete_csv(spark, landing)), out, mode=mode)


def top_performances_files(spark: SparkSession, landing: str, out: str, mode: str = "errorifexists") -> None:
    """The ten best performances, rank first, as one quoted CSV file in rank order."""
    result = athletes.top_performances(read_landed_athlete_csv(spark, landing))
    ordered = result.orderBy("rank", F.col("Name").asc())
    write_csv_quoted(ordered, out, mode=mode, single_file=True)


def top_female_teams_files(spark: SparkSession, landing: str, noc_csv: str, out: str,
                           mode: str = "errorifexists") -> None:
    """The flagship report as comma-joined lines without quoting, in report order.

    ``noc_csv`` is the committee lookup as CSV with a header line.
    """
    noc = read_csv_by_header(spark, noc_csv, multi_line=False).select(
        "NOC", "region", F.when(F.col("notes") != "", F.col("notes")).alias("notes"))
    result = athletes.top_female_teams(read_landed_athlete_csv(spark, landing), noc)
    write_delimited_text(result, out, mode=mode)


def catalogue_export_to_documents(spark: SparkSession, export_csv: str, documents_out: str,
                                  quarantine_out: str, mode: str = "errorifexists",
                                  multi_line: bool = True) -> None:
    """A catalogue CSV export to JSON Lines documents, bad rows to a quarantine table.

    The export is read by header name (byte-order mark dropped, empty fields
    kept as ''); rows whose show_id or release_year is not an integer go to
    the quarantine with their reason.  The export is read once and
    checkpointed, so both outputs come from the same rows.  Where no field holds
    a line break, ``multi_line=False`` lets many tasks read one large file.
    """
    checkpoint_root(spark)
    raw = read_csv_by_header(spark, export_csv, multi_line).select(*RAW_TITLE_COLUMNS)
    raw = raw.withColumn("exported_at", F.lit(None).cast("timestamp_ntz")).checkpoint()
    write_json_lines(catalogue.titles_to_documents(raw), documents_out, mode=mode)
    (catalogue.raw_titles_quarantine(raw).drop("exported_at")
     .write.mode(mode).parquet(quarantine_out))


def report_csv(df: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """A bounded report (a top-k or a distribution) as one CSV file with a header."""
    write_csv_with_header(df, out, mode=mode, single_file=True)


def validate_athlete_files(spark: SparkSession, landing: str, noc_csv: str, valid_out: str,
                           quarantine_out: str, mode: str = "errorifexists") -> None:
    """Split landed athlete rows into passing rows and quarantined rows with a reason."""
    noc = read_csv_by_header(spark, noc_csv, multi_line=False)
    quality.write_validated(read_landed_athlete_csv(spark, landing), noc, valid_out,
                            quarantine_out, mode=mode)


def upsert_title_documents_table(spark: SparkSession, exports: DataFrame, existing_table: str | None,
                                 new_table: str, mode: str = "errorifexists") -> DataFrame:
    """Merge exports into a document table by show_id and write the result as a new version.

    The existing table (Parquet with ``exported_at``) is read, merged with the
    converted exports keeping the newest version of each title, and written to
    ``new_table``; the old version is left in place, so readers switch to the
    new path when it is complete.
    """
    existing = None
    if existing_table:
        existing = spark.read.parquet(existing_table)
    merged = catalogue.upsert_title_documents(exports, existing)
    merged.write.mode(mode).parquet(new_table)
    return spark.read.parquet(new_table)


def documents_report(spark: SparkSession, documents: str, report: str, out: str,
                     mode: str = "errorifexists") -> None:
    """Run one catalogue report over JSON Lines documents and export it as CSV with a header."""
    docs = read_title_documents(spark, documents)
    report_csv(getattr(catalogue, report)(docs), out, mode=mode)
