"""A profile of every column: kinds of missing values, distinct values, weight of the most frequent one.

Each column is counted by value in its own scan.  Parquet stores columns apart, so all scans
together read each table once, and a value on a third of all rows is one row per task by the
time it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.sources import tables
from tally.sources.schemas import (LANDED_ATHLETE_EVENT_SCHEMA, NOC_SCHEMA, RAW_TITLE_EXPORT_SCHEMA,
                                   TITLE_DOCUMENT_SCHEMA)

#: The source tables and their columns.
SOURCES = {"athlete_events": LANDED_ATHLETE_EVENT_SCHEMA, "noc_regions": NOC_SCHEMA,
           "raw_titles": RAW_TITLE_EXPORT_SCHEMA, "title_docs": TITLE_DOCUMENT_SCHEMA}


def _profile_column(df: DataFrame, table_name: str, field: T.StructField) -> DataFrame:
    value, n = F.col("value"), F.col("n")
    never = F.lit(False)
    is_text, is_list = isinstance(field.dataType, T.StringType), isinstance(field.dataType, T.ArrayType)

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    quoted = field.name.replace("`", "``")
    counts = df.select(F.col(f"`{quoted}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"),
        rows_where(F.lit(True)).alias("rows"),
        rows_where(value.isNull()).alias("nulls"),
        rows_where(value == "" if is_text else never).alias("empty_texts"),
        rows_where(value == "NA" if is_text else never).alias("na_texts"),
        rows_where(F.size(value) == 0 if is_list else never).alias("empty_lists"),
        F.count(value).alias("distinct_values"),
        F.coalesce(F.max(F.when(value.isNotNull(), n)), F.lit(0)).alias("top_count"))


def source_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column; an empty table has a row for each column too."""
    return reduce(DataFrame.unionByName, [_profile_column(df, name, field)
                                          for name, df in sources.items() for field in df.schema.fields])


def _column_sql(table: str, field: T.StructField) -> str:
    name = f'"{field.name}"'
    text = isinstance(field.dataType, T.StringType)
    lists = isinstance(field.dataType, T.ArrayType)
    return f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, (SELECT count(*) FROM {table}) AS rows,
  (SELECT count(*) FROM {table} WHERE {name} IS NULL) AS nulls,
  {f"(SELECT count(*) FROM {table} WHERE {name} = '')" if text else 0} AS empty_texts,
  {f"(SELECT count(*) FROM {table} WHERE {name} = 'NA')" if text else 0} AS na_texts,
  {f"(SELECT count(*) FROM {table} WHERE len({name}) = 0)" if lists else 0} AS empty_lists,
  (SELECT count(DISTINCT {name}) FROM {table}) AS distinct_values,
  (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {name} IS NOT NULL
                                    GROUP BY {name})) AS top_count"""


SOURCE_PROFILE_SQL = "\nUNION ALL".join(
    _column_sql(table, field) for table, schema in SOURCES.items() for field in schema.fields)


def source_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_profile({name: tables.read_table(spark, data_dir, name) for name in SOURCES})
