"""Row-level cleaning operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_header_rows(df: DataFrame, column: str = "ID", token: str | None = None) -> DataFrame:
    """Drop copied header lines: rows whose ``column`` is exactly ``token``.

    ``token`` defaults to the column's own name.  Rows with a null value are
    kept, since null is not the header text.
    """
    token = column if token is None else token
    return df.where(~F.col(column).eqNullSafe(token))


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls column by column; other values (``'NA'``, ``''``) are untouched, NaN too."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep one row per distinct value of ``columns`` (all columns by default).

    Nulls compare equal to nulls.  The plan is a partial hash aggregate per
    task followed by one shuffle on the row itself, so exact copies collapse
    before they travel.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()
