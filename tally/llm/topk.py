"""Exact top-k inner products over a bit-sliced index.

Vectors are quantised to integers.  A block of candidates is stored as bitmaps:
for each component and each bit, one bit per candidate.  The scores of a query
are never computed candidate by candidate: the bitmaps are added, shifted by the
bits of the query's components, with carry-save adders made of bitmap operations,
for many queries at once.  The result is again a list of slices, and the best
rows are found by walking from its most significant slice downward.  Rows that
tie at the cut are settled by their id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.text import U64

#: Rows of a candidate block, queries that meet a block in one task, and queries added at a time.
CANDIDATES = 16_384
QUERIES = 4_096
TOGETHER = 64


def quantised(vector: Column, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null unless all of them are finite numbers."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, whole)


def _slices(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps ``[component, bit, word]`` of non-negative values, and the bits per value."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    padded[:len(values)] = values
    planes = (padded.T[:, None, :] >> np.arange(bits)[None, :, None] & 1).astype(np.uint8)
    return np.packbits(planes, axis=2, bitorder="little").view(U64), bits


def _add(columns: list[list[np.ndarray]], place: int, bitmap: np.ndarray) -> None:
    """Put a bitmap into a column of equal weight; three of them become a sum and a carry."""
    while True:
        while len(columns) <= place:
            columns.append([])
        held = columns[place]
        if len(held) < 2:
            held.append(bitmap)
            return
        a, b = held
        differ = a ^ b
        columns[place] = [differ ^ bitmap]
        bitmap = (a & b) | (differ & bitmap)
        place += 1


def _summed(slices: np.ndarray, bits: int, weights: np.ndarray) -> list[np.ndarray]:
    """Slices, least significant first, of the weighted sums for each query and candidate."""
    queries, words = len(weights), slices.shape[2]
    columns: list[list[np.ndarray]] = []
    size = np.abs(weights)
    for d in range(weights.shape[1]):
        flip = np.where(weights[:, d] < 0, ~U64(0), U64(0))[:, None]
        planes = [slices[d, b][None, :] ^ flip for b in range(bits)]
        for c in range(int(size[:, d].max()).bit_length()):
            chosen = np.where(size[:, d] >> c & 1, ~U64(0), U64(0))[:, None]
            for b in range(bits):
                _add(columns, b + c, planes[b] & chosen)
    zero = np.zeros((queries, words), U64)
    place = 0
    while place < len(columns):
        if len(columns[place]) == 2:
            _add(columns, place, zero)
        place += 1
    return [c[0] if c else zero for c in columns]


def _best(sums: list[np.ndarray], allowed: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the rows with the k largest sums; of equal ones those that come first."""
    sure, open_ = np.zeros_like(allowed), allowed.copy()
    for plane in reversed(sums):
        more = sure | (open_ & plane)
        many = np.bitwise_count(more).sum(axis=1, keepdims=True) > k
        sure = np.where(many, sure, more)
        open_ = open_ & np.where(many, plane, ~plane)
    found = []
    for row, rest in zip(sure, open_):
        inside = np.flatnonzero(np.unpackbits(row.view(np.uint8), bitorder="little"))
        tied = np.flatnonzero(np.unpackbits(rest.view(np.uint8), bitorder="little"))
        found.append(np.r_[inside, tied[:k - len(inside)]])
    return found


def best_of_block(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of a block for each query, as query ids, vector ids and scores."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    slices, bits = _slices(vectors - vectors.min(initial=0))
    out = []
    for i in range(0, len(queries), TOGETHER):
        part, names = queries[i:i + TOGETHER], query_ids[i:i + TOGETHER]
        other = np.zeros((len(part), slices.shape[2] * 64), np.uint8)
        other[:, :len(ids)] = ids[None, :] != names[:, None]
        allowed = np.packbits(other, axis=1, bitorder="little").view(U64)
        for name, query, rows in zip(names, part, _best(_summed(slices, bits, part), allowed, k)):
            out.append((np.full(len(rows), name), ids[rows], vectors[rows] @ query))
    return tuple(np.concatenate(c) if out else np.zeros(0, np.int64) for c in (zip(*out) if out else [()] * 3))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width)[None, :] < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def nearest_by_inner_product(vectors: DataFrame, id_column: str, vector_column: str, query: Column,
                             k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that satisfies ``query`` its k best others.

    Scores are exact inner products of the quantised vectors; ties go to the smaller
    id.  Vectors that are null or hold a null, NaN or infinite component take no
    part, nor do rows without id.  Equal rows count once, and no row with the query's
    id is among its results.  Shorter vectors are filled up with zeros.
    """
    rows = (vectors.select(F.col(id_column).alias("vec_id"), quantised(F.col(vector_column), scale).alias("v"),
                           F.coalesce(query, F.lit(False)).alias("asks"))
            .where("v is not null and vec_id is not null").distinct())
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = math.ceil(total / CANDIDATES) or 1, math.ceil(asking / QUERIES) or 1
    own = F.xxhash64("vec_id")
    as_candidate = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: F.struct(
        F.pmod(own, F.lit(blocks)).cast("int").alias("block"), g.alias("part"), F.lit(False).alias("query")))
    as_query = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.struct(
        b.alias("block"), F.pmod(own, F.lit(groups)).cast("int").alias("part"), F.lit(True).alias("query")))
    units = rows.withColumn("u", F.explode(
        F.when(F.col("asks"), F.concat(as_candidate, as_query)).otherwise(as_candidate))).select("vec_id", "v", "u.*")

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("query").to_numpy().astype(bool)
        ids = table.column("vec_id").to_numpy()
        sizes = np.diff(table.column("v").combine_chunks().offsets.to_numpy())
        v = _matrix(table.column("v"), int(sizes.max(initial=0)))
        found = best_of_block(ids[asks], v[asks], ids[~asks], v[~asks], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    best = units.groupBy("block", "part").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
