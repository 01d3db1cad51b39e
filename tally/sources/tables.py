"""Loading the named Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table.  Reads are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def athlete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per athlete, event and Games, raw as landed (with ``loaded_at``)."""
    return read_table(spark, data_dir, "athlete_events")


def noc_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committee code to region lookup."""
    return read_table(spark, data_dir, "noc_regions")


def raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue export rows, every field as text, plus ``exported_at``."""
    return read_table(spark, data_dir, "raw_titles")


def title_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed title documents with list fields."""
    return read_table(spark, data_dir, "title_docs")


def result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of landed result files before parsing, with file name and line number."""
    return read_table(spark, data_dir, "result_lines")
