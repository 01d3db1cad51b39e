"""File writers: quoted CSV, unquoted delimited text, JSON Lines, CSV with header.

Writers produce one part file per partition, so large results are written in
parallel.  They refuse to replace an existing path unless ``mode`` says so.  Pass ``single_file=True`` only for results of bounded size, such
as a top-k report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.readers import TIMESTAMP_FORMAT


def _maybe_single(df: DataFrame, single_file: bool) -> DataFrame:
    return df.coalesce(1) if single_file else df


def write_csv_quoted(df: DataFrame, path: str, header: bool = False,
                     mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write CSV part files, quoting fields that hold the delimiter or a quote.

    Embedded quotes are doubled, ``''`` is written as an empty quoted field
    and null as an empty field, so both survive a round trip.
    """
    (_maybe_single(df, single_file).write.mode(mode)
     .option("header", str(header).lower())
     .option("quote", '"')
     .option("escape", '"')
     .option("escapeQuotes", "true")
     .option("emptyValue", '""')
     .option("nullValue", "")
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def write_csv_with_header(df: DataFrame, path: str, mode: str = "errorifexists",
                          single_file: bool = False) -> None:
    """Export a result as CSV with a header line."""
    write_csv_quoted(df, path, header=True, mode=mode, single_file=single_file)


def delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One text column joining every field with ``sep``, without quoting.

    Nulls become empty fields (``concat_ws`` alone would skip them and shift
    the columns that follow).
    """
    fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def write_delimited_text(df: DataFrame, path: str, sep: str = ",",
                         mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write delimiter-joined lines with no quoting, keeping the row order of ``df``."""
    _maybe_single(delimited_lines(df, sep), single_file).write.mode(mode).text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write documents as JSON Lines, keeping arrays, nulls, ``''`` and non-ASCII text."""
    (df.write.mode(mode)
     .option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .json(path))
