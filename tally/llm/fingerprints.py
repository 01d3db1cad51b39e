"""Fingerprints of texts from prefix polynomial hashes.

The hash of every prefix of a text, modulo a Mersenne prime, is kept in an array.
The hash of any span is then one subtraction and one multiplication, so spans
compare in constant time, and the longest common extension of two places is
found by binary search over span lengths.

A fingerprint keeps a few of these hashes: those of prefixes whose lengths lie on
a fixed grid, to find how far two texts start alike, and the smallest span hashes
of a fixed length, a sample that equal passages share wherever they stand.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.text import U64, mix

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_657_234_897)
#: Code points of the sampled spans, and how many of their hashes are kept.
SPAN = 24
SAMPLE = 64
#: Prefix lengths that every fingerprint covers, as far as its text goes.
GRID = np.unique(np.floor(1.19 ** np.arange(1, 200)).astype(np.int64))
NULL_PLACE = -(1 << 63)
_tables: dict[int, list[np.ndarray]] = {}


def _reduced(x: np.ndarray) -> np.ndarray:
    p = U64(PRIME)
    x = (x & p) + (x >> U64(31))
    x = (x & p) + (x >> U64(31))
    return np.where(x >= p, x - p, x)


def _powers(base: int, n: int) -> list[np.ndarray]:
    """Powers of a base and of its inverse modulo the prime."""
    tables = _tables.setdefault(base, [np.ones(1, U64), np.ones(1, U64)])
    for k, b in enumerate((base, pow(base, -1, PRIME))):
        while len(tables[k]) <= n:
            table = tables[k]
            tables[k] = np.concatenate([table, _reduced(table * U64(pow(b, len(table), PRIME)))])
    return tables


class PrefixHashes:
    """Prefix hashes of one text; spans are given by their start and length in code points."""

    def __init__(self, text: str):
        self.points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.size = len(self.points)
        self.sums = []
        for base in BASES:
            terms = _reduced((self.points.astype(U64) + U64(1)) * _powers(base, self.size)[0][:self.size])
            self.sums.append(_reduced(np.cumsum(np.r_[U64(0), terms], dtype=U64)))

    def spans(self, start, length) -> np.ndarray:
        """62-bit hashes of spans; equal spans have equal hashes."""
        start = np.atleast_1d(np.asarray(start, np.int64))
        parts = [_reduced((sums[start + length] + U64(PRIME) - sums[start]) * _powers(base, self.size)[1][start])
                 for base, sums in zip(BASES, self.sums)]
        return parts[0] << U64(31) | parts[1]

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points from the two starts on are the same."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(start, middle) == other.spans(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> Fingerprint:
        width = min(SPAN, self.size)
        spans = mix(self.spans(np.arange(self.size - width + 1), width)) >> U64(32)
        few = spans[spans <= U64(min(0xFFFFFFFF, (4 * SAMPLE << 32) // len(spans)))]
        sample = np.unique(few)
        if len(sample) < SAMPLE:
            sample = np.unique(spans)
        ends = np.r_[GRID[GRID < self.size], self.size]
        return Fingerprint(self.size, (mix(self.spans(np.zeros_like(ends), ends)) >> U64(32)).astype("<u4"),
                           sample[:SAMPLE].astype("<u4"))


class Fingerprint:
    """Length, prefix hashes on the grid with that of the whole text last, and the span sample."""

    def __init__(self, size: int, prefixes: np.ndarray, sample: np.ndarray):
        self.size, self.prefixes, self.sample = size, prefixes, sample

    def __str__(self) -> str:
        return f"{self.size}." + ".".join(base64.b64encode(x.tobytes()).decode() for x in (self.prefixes, self.sample))

    def likeness(self, other: Fingerprint) -> float:
        """Estimated share of the longer text that the other shares, from 0 to 1.

        The larger of two estimates: the common start, found by binary search over
        the prefix hashes, and the spans that both samples hold.
        """
        if self.size == other.size and self.prefixes[-1] == other.prefixes[-1]:
            return 1.0
        longer = max(self.size, other.size)
        low, high = 0, min(len(self.prefixes), len(other.prefixes)) - 1
        while low < high:
            middle = (low + high + 1) // 2
            if self.prefixes[middle - 1] == other.prefixes[middle - 1]:
                low = middle
            else:
                high = middle - 1
        start = int(GRID[low - 1]) / longer if low else 0.0
        union = np.union1d(self.sample, other.sample)[:SAMPLE]
        both = np.isin(union, self.sample) & np.isin(union, other.sample)
        alike = both.mean() if len(union) else 0.0
        return float(min(1.0, max(start, 2 * alike / (1 + alike))))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of rows that come in order, each with its successor right behind it."""
    held = None
    for batch in batches:
        rows = []
        for part, borrowed, doc_id, text in zip(*(batch.column(c).to_pylist() for c in
                                                  ("part", "borrowed", "doc_id", "text"))):
            if held and held[0] == part:
                _, before_id, before, fingerprint = held
                print_next = PrefixHashes(text).fingerprint()
                half = len(before) // 2
                edited = before[:len(before) - half] + text[:half]
                changed = PrefixHashes(edited).fingerprint()
                rows.append((before_id, len(before), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                             str(fingerprint), str(changed), fingerprint.likeness(changed),
                             fingerprint.likeness(print_next)))
                held = None if borrowed else (part, doc_id, text, print_next)
            elif not borrowed:
                held = part, doc_id, text, PrefixHashes(text).fingerprint()
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names)


def _finder(starts: list[int]):
    """For an ordered place: its part, and the part before it if the place is that part's first."""
    at = np.array(starts, np.int64)

    @F.pandas_udf("part int, before int")
    def find(place):
        import pandas as pd
        place = place.to_numpy()
        part = np.maximum(np.searchsorted(at, place, "right") - 1, 0)
        return pd.DataFrame({"part": part, "before": np.where(at[part] == place, (part - 1) % len(at), -1)})
    return find


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs(doc_id, text)`` and of an edited form of it.

    The edited text has its last half replaced by the start of the next document in
    ascending ``doc_id``; after the last comes the first.  Null texts are empty;
    rows without ``doc_id`` come first; rows that share a ``doc_id`` are ordered by
    text.  Further columns are ignored.

    Rows are sorted in parts, and the first row of each part also goes to the part
    before it, so each text is shuffled once and every row meets its successor.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_PLACE)).alias("place"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = 4 * partitions
    cuts = rows.agg(F.percentile_approx("place", [i / parts for i in range(parts)], 20 * parts)).first()[0]
    bounds = sorted(set(cuts or [0]))
    firsts = rows.select("place", _finder(bounds)("place").part.alias("part")).groupBy("part").agg(F.min("place"))
    starts = sorted(r[1] for r in firsts.collect()) or [0]
    found = rows.withColumn("found", _finder(starts)("place"))
    own = F.struct(F.col("found.part").alias("part"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("found.before").alias("part"), F.lit(True).alias("borrowed"))
    dealt = (found.withColumn("to", F.explode(F.when(F.col("found.before") < 0, F.array(own))
                                              .otherwise(F.array(own, lent))))
             .select("to.part", "to.borrowed", "doc_id", "place", "text"))
    return (dealt.repartition(partitions, "part").sortWithinPartitions("part", "borrowed", "place", "text")
            .drop("place").mapInArrow(
                _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                "edited_fingerprint string, near_edited double, near_next double"))
