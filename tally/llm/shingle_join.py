"""Near-duplicate texts: an exact Jaccard join on word shingles by T-occurrence search.

Two texts link when the Jaccard similarity of their shingle sets reaches the
threshold.  The work has three steps, all partitioned by Spark:

1. *Routing.*  Each distinct set gets min-hash bands, as many as it takes for a
   pair at the threshold to share none with a probability below ``1e-9``.  Sets
   that share a band, directly or through others, form a family; links exist
   only inside families.  Copies share one set, so a group of copies of any size
   is one member.
2. *Search.*  The texts of a family meet in one task, or, beyond a bounded size,
   in one task for each pair of the family's blocks.  There every set searches
   the inverted lists of its shingles for sets that occur in at least ``T`` of
   them: the few longest lists are set aside, the others are merged and counted,
   and only sets that can still reach ``T`` are looked up in the long lists by
   binary search (DivideSkip).  The exact similarity decides.
3. *Components.*  Each task returns the links that join sets not yet connected
   there, never all pairs, and connected components make the final groups.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.text import U64, map_batches, mix, word_hashes
from tally.operators.graph import edge_components
from tally.session import stored

#: Shingles that meet in one search task at most, unless one text has more by itself.
UNIT_SHINGLES = 200_000
#: Cost of one step of a binary search, counted in merged list entries; sets how many lists are long.
PROBE_COST = 1.0
MISS = 1e-9


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and their bounds.

    A text with fewer than ``words`` words is one shingle; one without words has none.
    """
    w, bounds = word_hashes(column)
    counts = np.diff(bounds)
    runs = [mix(w + U64(1))]
    for k in range(1, words):
        runs.append(mix(runs[-1][:-1] * U64(0xC2B2AE3D27D4EB4F) + w[k:]) if len(w) > k else w[:0])
    sets = []
    for i, n in enumerate(counts.tolist()):
        a = bounds[i]
        sets.append(np.unique(runs[-1][a:a + n - words + 1]) if n >= words
                    else runs[n - 1][a:a + 1] if n else w[:0])
    ends = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=ends[1:])
    return (np.concatenate(sets) if sets else w), ends


def band_shape(similarity: float) -> tuple[int, int]:
    """Min-hashes per band and number of bands for a threshold."""
    rows = max(1, round(math.log(0.42) / math.log(similarity))) if similarity < 1 else 8
    hit = similarity ** rows
    return rows, (1 if hit == 1 else math.ceil(math.log(MISS) / math.log1p(-hit)))


def _bands(values: np.ndarray, factors: np.ndarray, rows: int) -> np.ndarray:
    low = (values >> U64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 4096):
        np.minimum(least, (factors[:, None] * low[None, i:i + 4096]).min(axis=1), out=least)
    parts = least.reshape(-1, rows).astype(U64)
    key = np.arange(1, len(parts) + 1, dtype=U64)
    for k in range(rows):
        key = mix(key * U64(0x9E3779B97F4A7C15) + parts[:, k])
    return key.view(np.int64)


def _features(words: int, similarity: float):
    rows, bands = band_shape(similarity)
    factors = np.random.default_rng(20).integers(0, 1 << 31, rows * bands, np.uint32) * np.uint32(2) + np.uint32(1)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, ends = shingle_sets(batch.column("text"), words)
        n = len(ends) - 1
        keys, found = np.zeros(n, np.int64), []
        for i in range(n):
            s = shingles[ends[i]:ends[i + 1]]
            keys[i] = mix(np.array([s.sum() + U64(len(s))], U64)).view(np.int64)[0]
            found.append(_bands(s, factors, rows) if len(s) else None)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(ends)), pa.array(keys),
             pa.array(found, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "set_key", "bands"])
    return work


def linking_pairs(shingles: np.ndarray, ends: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links between sets that connect all sets linked with each other; none is redundant."""
    t = Fraction(str(similarity))
    size = np.diff(ends)
    n = len(size)
    owner = np.repeat(np.arange(n), size)
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    opens = np.ones(len(order), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    start = np.flatnonzero(opens)
    length = np.diff(np.r_[start, len(order)])
    number = np.cumsum(opens) - 1
    list_of = np.empty(len(order), np.int64)
    list_of[order] = number
    entry = owner[order]
    place = number * n + entry
    group = np.arange(n)
    links = []
    for x in range(n):
        need = -(-t.numerator * int(size[x]) // t.denominator)
        lists = list_of[ends[x]:ends[x + 1]]
        lists = lists[length[lists] > 1]
        if need == 0 or len(lists) < need:
            continue
        lists = lists[np.argsort(length[lists])]
        n_long = min(need - 1, int(need / (PROBE_COST * math.log2(length[lists[-1]]) + 1)))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        many = length[short]
        at = np.repeat(start[short] - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())
        count = np.bincount(entry[at], minlength=n)
        near = np.flatnonzero((count >= need - n_long) & (group != group[x]))
        if not len(near):
            continue
        shared = count[near]
        if len(long):
            probe = long[:, None] * n + near[None, :]
            hit = np.minimum(np.searchsorted(place, probe), len(place) - 1)
            shared = shared + (place[hit] == probe).sum(axis=0)
        linked = near[t.denominator * shared >= t.numerator * (size[x] + size[near] - shared)]
        for g, first in zip(*np.unique(group[linked], return_index=True)):
            links.append((x, int(linked[first])))
            group[group == g] = group[x]
    return links


def _search(words: int, similarity: float):
    def work(table: pa.Table) -> pa.Table:
        keys, first = np.unique(table.column("set_key").to_numpy(), return_index=True)
        texts = table.column("text").take(pa.array(first)).combine_chunks()
        links = np.array(linking_pairs(*shingle_sets(texts, words), similarity), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[links[:, 0]], "b": keys[links[:, 1]]})
    return work


def _families(features: DataFrame) -> DataFrame:
    """``(set_key, family)`` of the sets that share a band with another one."""
    bands = features.select("set_key", F.explode("bands").alias("band"))
    shared = (bands.groupBy("band").agg(F.min("set_key").alias("least"), F.max("set_key").alias("most"))
              .where("least < most").select("band", "least"))
    found = edge_components(bands.join(shared, "band"), "set_key", "least")
    return stored(found.select(F.col("node").alias("set_key"), F.col("component").alias("family"))
                  .unionByName(found.select(F.col("component").alias("set_key"),
                                            F.col("component").alias("family")).distinct()), "families")


def near_duplicate_groups(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included.  Null texts and texts without words have no shingles and link with
    nothing; repeated rows stay and share their component.  A null ``doc_id`` is
    kept and never becomes a component's name unless no other is there.  Further
    columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    features = stored(map_batches(
        docs, lambda: _features(words, similarity),
        "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>"), "shingle-bands")
    families = _families(features)
    members = stored(features.join(families, "set_key").groupBy("set_key", "family").agg(
        F.min(F.struct("doc_id", "text_key")).alias("source"), F.max("n_shingles").alias("n")), "members")
    mass = members.groupBy("family").agg(F.ceil(F.sum("n") / UNIT_SHINGLES).cast("int").alias("blocks"))
    shares = max(1, math.ceil((members.agg(F.sum("n")).first()[0] or 0) / UNIT_SHINGLES))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    units = (members.join(mass, "family")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("set_key", F.col("source.doc_id").alias("doc_id"), F.col("source.text_key").alias("text_key"),
                     F.when(F.col("blocks") > 1, F.xxhash64("family", F.least(own, "other"), F.greatest(own, "other")))
                     .otherwise(F.pmod(F.xxhash64("family"), F.lit(shares))).alias("unit")))
    units = stored(units.withColumnRenamed("doc_id", "source_id"), "search-units")
    texts = docs.join(units.hint("merge"), (docs.doc_id.eqNullSafe(units.source_id)) & (docs.text_key == units.text_key))
    links = texts.select("unit", "set_key", "text").groupBy("unit").applyInArrow(
        _search(words, similarity), "a long, b long")
    groups = edge_components(links, "a", "b").select(F.col("node").alias("set_key"), "component")
    placed = (features.drop("bands", "text_key").join(groups, "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    names = placed.groupBy("component").agg(F.min("doc_id").alias("least"))
    return placed.join(names, "component").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without near duplicates: the smallest ``doc_id`` of each group stays.

    Columns and order of columns stay as they are.  Rows whose ``doc_id`` is null
    stay.  Where several rows carry a kept ``doc_id``, all of them stay.
    """
    groups = near_duplicate_groups(docs, words, similarity)
    gone = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
