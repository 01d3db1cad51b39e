"""Join operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Equi-join facts to a lookup table.

    With ``how='inner'`` facts whose key is missing from the lookup are dropped;
    ``'left_anti'`` keeps exactly those.  Keys compare exactly (case and spaces
    matter).  The planner knows the lookup's size in bytes and broadcasts it
    while it is small; a lookup that has grown is joined with a shuffle.
    """
    return facts.join(dim, on=on, how=how)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the keys appear once."""
    r = right.select(*[F.col(f"`{c}`").alias(f"__r_{c}") if c in keys else F.col(f"`{c}`")
                       for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(f"`{k}`").eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
