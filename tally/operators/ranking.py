"""Ranking, top-k and top-n-with-ties operators.

Windows are only ever applied to aggregated rows whose partitions are small
(committees of one Games, ten rows of a top-k).  A rank over a whole large
relation is computed by ``dense_rank_top_values`` instead, which needs no
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import stored


def top_n_with_ties(df: DataFrame, partition: list[str], score: str, n: int,
                    rank_name: str | None = None) -> DataFrame:
    """Rows whose ``score`` is among the ``n`` largest distinct values of their partition.

    All ties are kept, so a partition may return more than ``n`` rows.  Spark
    plans ``dense_rank() <= n`` with a group limit on both sides of the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(score).desc())
    ranked = df.withColumn("__rank", F.dense_rank().over(w)).where(F.col("__rank") <= n)
    if rank_name:
        return ranked.withColumnRenamed("__rank", rank_name)
    return ranked.drop("__rank")


def competition_rank(df: DataFrame, partition: list[str], order: list[Column],
                     rank_name: str = "rank") -> DataFrame:
    """Standard competition ranking (1, 1, 3) within each partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.rank().over(w))


def top_k(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """Sort and keep ``k`` rows (all rows when ``k`` is None).

    With a limit Spark plans a distributed top-k (``TakeOrderedAndProject``):
    every task keeps its own best ``k`` and only those are merged.
    """
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def dense_rank_top_values(df: DataFrame, score: str, n: int, rank_name: str = "rank") -> DataFrame:
    """Keep rows whose ``score`` is among the ``n`` largest distinct values of ``df``.

    The distinct values are found with a distributed top-k, ranked on at most
    ``n`` rows, and joined back as a broadcast whose size is bounded by ``n``.
    Works for any input size without a single-partition window.
    """
    top = (df.select(score).where(F.col(score).isNotNull()).distinct()
           .orderBy(F.col(score).desc()).limit(n))
    ranked = top.withColumn(rank_name, F.dense_rank().over(Window.orderBy(F.col(score).desc())))
    return df.join(F.broadcast(ranked), on=score, how="inner")


def dense_rank_all(df: DataFrame, score: str, descending: bool = True,
                   rank_name: str = "rank") -> DataFrame:
    """Dense rank of every row of ``df`` by ``score``, without a single-partition window.

    The distinct scores are range-partitioned and sorted by ``orderBy``; each
    partition numbers its values in order, and the partition sizes (one row per
    partition) give each partition its offset.  The numbered values are stored
    so both uses see the same partitioning, then joined back on the score.  The
    planner knows their size and broadcasts them while they are small, so a score
    that many rows share does not meet in one task.  Rows with a null score get
    a null rank.
    """
    order = F.col(score).desc() if descending else F.col(score).asc()
    numbered = stored(df.select(score).where(F.col(score).isNotNull()).distinct().orderBy(order)
                      .select(score, F.spark_partition_id().alias("__part"),
                              F.monotonically_increasing_id().alias("__id")), "ranks")
    sizes = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"),
                                          F.min("__id").alias("__first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    ranks = (numbered.join(F.broadcast(offsets), "__part")
             .select(score, (F.col("__offset") + F.col("__id") - F.col("__first") + 1)
                     .cast("int").alias(rank_name)))
    return df.join(ranks, score, "left")
