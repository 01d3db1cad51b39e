"""Typed result rows from the lines of landed files, each traceable to its file and line number.

Files differ in how they quote: some quote all text, some only where needed, some leave
quotes inside a field single.  One rule reads them all: a field that starts with a double quote
ends at the next undoubled one, and in any other field quotes are text.  Lines that cannot be
read go to a quarantine table with their text and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.session import scratch_folder
from tally.sources import tables
from tally.sources.schemas import ATHLETE_COLUMNS, ATHLETE_EVENT_SCHEMA

# Possessive repeats never step back, so time and stack stay small on lines of any length.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
ANY_FIELD = rf",({QUOTED}|[^,]*+)"
WELL_QUOTED = rf'\A(?:,(?:{QUOTED}(?=,|\z)|(?!")[^,]*+))*+\z'

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
#: Texts that stand for a missing number.
MISSING = ("", "NA")

TRACE_COLUMNS = ["line_id", "file_name", "line_number"]


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def _typed(text: Column, to: T.DataType) -> Column:
    """The number in a text, or the text itself in a string column."""
    if isinstance(to, T.StringType):
        return text
    pattern = WHOLE_NUMBER if isinstance(to, T.IntegerType) else DECIMAL_NUMBER
    return F.when(text.rlike(pattern), text.try_cast(to))


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reason`` (null if it was read), ``unparsed`` and the 15 typed result columns.

    A byte-order mark at the start and a carriage return at the end are ignored.  ``reason`` is
    ``bad_quotes``, ``field_count`` or ``header``, the first that applies; such lines have null
    columns.  ``unparsed`` names the number columns whose text is neither a number nor missing.
    An empty or null line has the reason ``field_count``.
    """
    text = F.concat(F.lit(","), F.regexp_replace(F.coalesce("line", F.lit("")), r"\A\x{FEFF}|\r\z", ""))
    split = lines.withColumn("text", text).withColumn(
        "fields", F.transform(F.regexp_extract_all("text", F.lit(ANY_FIELD), 1), _unquoted))
    reason = (F.when(~F.col("text").rlike(WELL_QUOTED), "bad_quotes")
              .when(F.size("fields") != len(ATHLETE_COLUMNS), "field_count")
              .when(F.get("fields", F.lit(0)) == "ID", "header"))
    read = split.withColumn("reason", reason)

    values, unparsed = [], []
    for place, column in enumerate(ATHLETE_EVENT_SCHEMA.fields):
        own = F.when(F.col("reason").isNull(), F.get("fields", F.lit(place)))
        values.append(_typed(own, column.dataType).alias(column.name))
        if not isinstance(column.dataType, T.StringType):
            unparsed.append(F.when(~own.isin(*MISSING) & _typed(own, column.dataType).isNull(), column.name))
    return read.select(*lines.columns, "reason", F.array_compact(F.array(*unparsed)).alias("unparsed"), *values)


def load_result_lines(lines: DataFrame, results_path: str, quarantine_path: str,
                      mode: str = "errorifexists") -> None:
    """Write the rows that could be read to one Parquet table and the other lines to another.

    Both keep line, file name and line number.  Each is one pass over the lines without a shuffle.
    """
    parsed = parse_result_lines(lines)
    (parsed.where("reason IS NULL").select(*TRACE_COLUMNS, "unparsed", *ATHLETE_COLUMNS)
     .write.mode(mode).parquet(results_path))
    (parsed.where("reason IS NOT NULL").select(*TRACE_COLUMNS, "landed_at", "line", "reason")
     .write.mode(mode).parquet(quarantine_path))


def loaded_lines(spark: SparkSession, results_path: str, quarantine_path: str) -> DataFrame:
    """What became of every line: both tables together, by line."""
    kept = spark.read.parquet(results_path).withColumn("reason", F.lit(None).cast("string"))
    rejected = (spark.read.parquet(quarantine_path).drop("landed_at", "line")
                .withColumn("unparsed", F.array().cast("array<string>")))
    return kept.unionByName(rejected, allowMissingColumns=True).select(
        *TRACE_COLUMNS, "reason", "unparsed", *ATHLETE_COLUMNS)


def traced_result_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    results, quarantine = scratch_folder(spark, "results"), scratch_folder(spark, "rejected-lines")
    load_result_lines(tables.result_lines(spark, data_dir), results, quarantine)
    return loaded_lines(spark, results, quarantine)
