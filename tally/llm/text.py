"""Words of many texts at once, as 64-bit hashes.

Words are the runs of bytes other than space and the ASCII control spaces
(tab to carriage return), with A-Z in lower case.  A batch of texts is one byte
buffer, so splitting, lower-casing and hashing are a few numpy passes over it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes hashed at a time; a longer text is one block of its own.
BLOCK = 1 << 20
_powers: list[np.ndarray] = []


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
                schema: str, text_bytes: int | None = None) -> DataFrame:
    """Apply a function of one Arrow batch to every batch; ``make`` builds it once per task.

    With ``text_bytes``, batches come in portions whose column ``text`` has about that size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            i = 0
            starts = utf8(batch.column("text"))[1] if text_bytes else None
            while i < batch.num_rows:
                j = batch.num_rows
                if text_bytes:
                    j = max(i + 1, int(np.searchsorted(starts, starts[i] + text_bytes, "right")) - 1)
                yield work(batch.slice(i, j - i))
                i = j
    return df.mapInArrow(run, schema)


def keep_texts(df: DataFrame, make: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """The rows of ``df`` whose ``text`` a function accepts; only texts go to Python and only answers come back."""
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        accepts = make()
        for part in texts:
            yield pa.array(accepts(part), pa.bool_())
    return df.where(F.arrow_udf(judge, "boolean")("text"))


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path that Spark uses, and the path within it."""
    return pafs.FileSystem.from_uri(re.sub("^file:/(?!//)", "file:///", uri) if ":" in uri else f"file://{uri}")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each text starts (nulls are empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    starts = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), starts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK)
        _powers[:] = [np.cumprod(np.r_[U64(1), np.full(size - 1, b, U64)])
                      for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers


def _hash_block(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of one block and the number of words of each text in it."""
    n = len(data)
    edge = np.ones(n + 1, bool)
    space = _SPACE[data]
    edge[1:n] = space[:-1]
    edge[starts] = True
    first = np.flatnonzero(edge[:-1] & ~space)
    edge[:n] = space
    edge[starts] = True
    last = np.flatnonzero(edge[1:] & ~space) + 1
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, U64)
    np.cumsum((_LOWER[data].astype(U64) + U64(1)) * power[:n], out=sums[1:])
    return mix((sums[last] - sums[first]) * inverse[first]), np.diff(np.searchsorted(first, starts))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and bounds: text i has words ``bounds[i]:bounds[i + 1]``."""
    data, starts = utf8(column)
    hashes, counts, i, n = [], [], 0, len(starts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK, "right")) - 1)
        h, c = _hash_block(data[starts[i]:starts[j]], starts[i:j + 1] - starts[i])
        hashes.append(h)
        counts.append(c)
        i = j
    bounds = np.zeros(n + 1, np.int64)
    if n:
        np.cumsum(np.concatenate(counts), out=bounds[1:])
    return (np.concatenate(hashes) if hashes else np.zeros(0, U64)), bounds
