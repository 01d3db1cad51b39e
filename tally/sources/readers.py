"""File readers: positional CSV, CSV by header name, and JSON documents.

All readers take an explicit schema.  Splittable input (one record per line)
is the default; ``multi_line=True`` handles quoted newlines at the price of one
task per file, so convert such files once to Parquet or JSON Lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.sources.schemas import LANDED_ATHLETE_EVENT_SCHEMA, TITLE_DOCUMENT_SCHEMA

#: Timestamps in landed files carry microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

BYTE_ORDER_MARK = "﻿"

#: Null marker for reading: an unquoted empty field is read as this text and
#: then turned into null, while a quoted empty field ("") stays ''.
UNQUOTED_EMPTY_AS_NULL = "\u0000"


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   multi_line: bool = False, header: bool = False) -> DataFrame:
    """Read CSV by position into ``schema``, every line a data row.

    Any header line is read as a data row (its numeric fields become null),
    quoted commas stay inside their field, doubled quotes are unescaped, and a
    number that does not parse becomes null while the rest of the row is kept.
    An unquoted empty field is null and a quoted empty field ``""`` is ``''``;
    the text ``NA`` stays text in string columns.  With ``header=True`` the
    first line of each file is skipped.
    """
    return (spark.read
            .schema(schema)
            .option("header", str(header).lower())
            .option("nullValue", UNQUOTED_EMPTY_AS_NULL)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("multiLine", str(multi_line).lower())
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_landed_athlete_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed athlete result files: 15 result columns and ``loaded_at``."""
    return read_csv_typed(spark, path, LANDED_ATHLETE_EVENT_SCHEMA)


def read_csv_by_header(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read UTF-8 CSV whose first line names the columns, all as text.

    A byte-order mark before the first column name is dropped, and empty
    fields come back as ``''`` rather than null, as a plain CSV dictionary
    reader returns them.  A large file is read by many tasks; where fields hold
    line breaks, ``multi_line=True`` is needed and each file is one task.
    """
    df = (spark.read
          .option("header", "true")
          .option("encoding", "UTF-8")
          .option("quote", '"')
          .option("escape", '"')
          .option("multiLine", str(multi_line).lower())
          .option("inferSchema", "false")
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    renamed = [F.col(f"`{c}`").alias(c.lstrip(BYTE_ORDER_MARK)) for c in df.columns]
    df = df.select(*renamed)
    return df.fillna("", subset=df.columns)


def read_title_documents(spark: SparkSession, path: str, fmt: str = "json",
                         schema: T.StructType = TITLE_DOCUMENT_SCHEMA) -> DataFrame:
    """Title documents stored as JSON Lines (``fmt='json'``) or Parquet."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(schema).json(path)
