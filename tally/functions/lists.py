"""Column expressions on list (array) fields, all built-in higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import col


def split_list_field(c: str | Column, sep: str = ", ") -> Column:
    """Split a delimited text field into a list.

    The split is on exactly ``sep`` with no trimming and repeats kept; when the
    first piece is ``''`` the result is ``[]`` (so ``''`` and ``', a'`` both
    give ``[]``, ``'a, b,'`` gives ``['a', 'b,']``).  Null text gives ``[]``.
    """
    pieces = F.split(col(c), _literal_pattern(sep))
    return F.when(F.get(pieces, 0) != "", pieces).otherwise(F.array().cast("array<string>"))


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)


def non_null_elements(c: str | Column) -> Column:
    return F.filter(col(c), lambda x: x.isNotNull())


def sorted_distinct(c: str | Column) -> Column:
    """Distinct non-null elements in ascending code-point order."""
    return F.array_sort(F.array_distinct(non_null_elements(c)))


def unordered_pairs(c: str | Column, first: str = "a", second: str = "b") -> Column:
    """Every unordered pair of two different elements of a list.

    Each pair is a struct ``(first, second)`` with ``first < second`` in
    code-point order.  The list is made distinct first, so a list of ``k``
    distinct elements gives ``k * (k - 1) / 2`` pairs; this is the pair set
    itself, not a join.
    """
    s = sorted_distinct(c)
    return F.flatten(F.transform(
        s,
        lambda x, i: F.transform(
            F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
            lambda y: F.struct(x.alias(first), y.alias(second)))))


def keep_if(c: str | Column, predicate) -> Column:
    """Map over a list, replacing elements that fail ``predicate`` by null.

    Unlike ``filter`` the list keeps its length; the nulls stay in place.
    """
    return F.transform(col(c), lambda x: F.when(predicate(x), x))


def list_size_or_null(c: str | Column) -> Column:
    """Number of elements; null for a null list (never -1)."""
    c = col(c)
    return F.when(c.isNotNull(), F.size(c))
