"""Aggregation operators.  Each is one or two grouped aggregates, never a bag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arg_max_per_group(df: DataFrame, keys: list[str], label: str, score: str,
                      label_alias: str | None = None, score_alias: str | None = None) -> DataFrame:
    """For each group of ``keys``, the row with the largest ``score``.

    Ties go to the ``label`` first in code-point order.  This is one aggregate
    of ``min`` over the struct ``(-score, label)``, which is combined map-side,
    so a group of any size costs one small row per task before the shuffle.
    ``score`` must be numeric.
    """
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col(label).alias("lab")))
    out = df.groupBy(*keys).agg(best.alias("__best"))
    return out.select(*keys,
                      F.col("__best.lab").alias(label_alias or label),
                      (-F.col("__best.neg")).alias(score_alias or score))


def value_counts(df: DataFrame, column: str | Column, name: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct value of one column (null and ``''`` are values of their own)."""
    c = F.col(column) if isinstance(column, str) else column
    return df.groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def exploded_value_counts(df: DataFrame, list_column: str, name: str,
                          count_name: str = "count") -> DataFrame:
    """Occurrences of each list element over all rows.

    A null or empty list gives nothing; a null element is a value; an element
    repeated inside one list counts each time.
    """
    return value_counts(df.select(F.explode(list_column).alias(name)), name, name, count_name)
