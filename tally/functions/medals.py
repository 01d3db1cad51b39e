"""Medal predicates.  Only the exact texts below are medals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Medal texts, best first.  "No medal" is the text ``NA`` (or null).
GOLD, SILVER, BRONZE = "Gold", "Silver", "Bronze"
MEDALS = (GOLD, SILVER, BRONZE)


def is_medal(c: str = "Medal") -> Column:
    return F.col(c).isin(*MEDALS)


def medal_counts(c: str = "Medal", names=("golds", "silvers", "bronzes"),
                 total: str | None = "total") -> list[Column]:
    """Aggregates counting each medal and, optionally, all three together.

    One pass of ``count_if`` expressions, planned as partial and final hash
    aggregation, so rows are combined before any shuffle.
    """
    m = F.col(c)
    aggs = [F.count_if(m == medal).alias(name) for medal, name in zip(MEDALS, names)]
    if total:
        aggs.append(F.count_if(m.isin(*MEDALS)).alias(total))
    return aggs
