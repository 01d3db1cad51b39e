"""Packing documents into training sequences of a fixed length with few gaps.

Documents become token ids, longer ones are cut, and the pieces are packed by
their lengths alone:

1. Spark counts the pieces per length, a table of at most ``capacity`` rows.
2. *Patterns* of up to three lengths that fill a sequence are enumerated on a
   grid of length classes.  Non-negative least squares fits how often each
   pattern repeats to the histogram; the counts are rounded down.
3. What is left over is packed best-fit, longest first, also by counts: equal
   lengths move together, so the work depends on ``capacity``, not on the corpus.
4. The plan is a list of runs ("these lengths together, n times").  Every piece
   finds its place from its number among the pieces of its length.  The numbers
   come from counts per block of pieces, so no length, however common, has to
   pass through one task.
"""

from __future__ import annotations

import re
import zlib
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.bpe import byte_letters
from tally.llm.text import map_batches
from tally.session import stored

#: Length classes of the pattern grid.
CLASSES = 512
STEPS = 400
#: Words whose ids a worker keeps; at the limit it starts again.
KNOWN_WORDS = 300_000
#: A word of Latin letters, with or without marks behind it, such as ``end.``
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
BYTE_LETTERS = dict(enumerate(byte_letters()))
#: One kind of sequence: lengths with how often each occurs in it, and the number of such sequences.
Run = tuple[tuple[tuple[int, int], ...], int]
_loaded: dict[str, TokenIds] = {}


class TokenIds(dict):
    """Token ids of texts; as a dict, the ids of words met so far, as 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        apart = self.ids("ab") + self.ids("c,")
        self.by_word = apart == self.ids(" ab c,\n") == self.ids("ab\nc,")
        self.pieces_apart = self.by_word and all(
            self.ids(word + mark) == self.letter_ids(word) + (self.ids(mark) if mark else b"")
            for word in ("A", "Abc", "QXZJ", "straightforwardly", "Éßÿ")
            for mark in ("", *punctuation.replace("'", "")))

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def letter_ids(self, word: str) -> bytes:
        """Ids of a word of letters, straight from the merges of a lower-case byte-level vocabulary."""
        letters = word.lower().encode().decode("latin-1").translate(BYTE_LETTERS)
        return np.array([token.id for token in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        parts = PLAIN_WORD.fullmatch(word) if self.pieces_apart else None
        if not parts:
            found = self.ids(word)
        elif parts[2]:
            found = self[parts[1]] + self[parts[2]]
        else:
            found = self.letter_ids(word)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text; word by word where the tokenizer treats white space as a mere separator."""
        if not self.by_word:
            return self.ids(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, each ended by ``end_id``."""
    end = int(end_id).to_bytes(4, "little")

    def make():
        if vocabulary not in _loaded:
            _loaded[vocabulary] = TokenIds(vocabulary)
        tokens = _loaded[vocabulary]

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = tokens.encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
        return work
    return map_batches(docs.select("doc_id", "text"), make,
                       "doc_id long, piece int, start long, length long, ids_crc32 long")


def fit_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of one to three classes that sum to the last class, and how often each repeats.

    Least squares between the pieces that the patterns use and the histogram of
    classes, repeats not below zero, by accelerated projected gradient steps.
    """
    top = len(histogram) - 1
    a, b = np.meshgrid(np.arange(top + 1), np.arange(top + 1), indexing="ij")
    c = top - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    patterns = np.stack([a[keep], b[keep], c[keep]])
    wanted = histogram.astype(float)
    wanted[0] = 0

    def used(x):
        total = sum(np.bincount(p, x, top + 1) for p in patterns)
        total[0] = 0
        return total

    reach = np.ones(patterns.shape[1])
    for _ in range(30):
        reach = used(reach)[patterns].sum(axis=0)
        norm = np.linalg.norm(reach)
        reach /= norm
    x = ahead = np.zeros(patterns.shape[1])
    speed = 1.0
    for _ in range(STEPS):
        gap = wanted - used(ahead)
        new = np.maximum(0, ahead + gap[patterns].sum(axis=0) / (1.05 * norm))
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        ahead, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    order = np.argsort(-x, kind="stable")
    return [(tuple(int(v) for v in patterns[:, i] if v), int(x[i])) for i in order if x[i] >= 1]


def plan_sequences(histogram: np.ndarray) -> list[Run]:
    """Runs of sequences that hold exactly the pieces of a histogram ``counts[length]``."""
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    width = -(-capacity // CLASSES)
    grid = -(-np.arange(capacity + 1) // width)
    classes = np.bincount(grid, left, grid[-1] + 1).astype(np.int64)
    runs: list[Run] = []
    for pattern, repeats in fit_patterns(classes):
        share = [classes[c] // pattern.count(c) for c in pattern]
        repeats = min(repeats, *share) if share else 0
        while repeats > 0:
            lengths: list[int] = []
            for c in pattern:
                inside = np.arange(max(1, (c - 1) * width + 1), min(capacity, c * width) + 1)
                free = left[inside] - [lengths.count(v) for v in inside]
                lengths.append(int(inside[np.flatnonzero(free > 0)[-1]]))
            if sum(lengths) > capacity:
                break
            held = tuple((v, lengths.count(v)) for v in dict.fromkeys(lengths))
            n = int(min(repeats, *(left[v] // k for v, k in held)))
            runs.append((held, n))
            repeats -= n
            for v, k in held:
                left[v] -= n * k
                classes[grid[v]] -= n * k
    return runs + best_fit(left)


def best_fit(histogram: np.ndarray) -> list[Run]:
    """Best-fit packing, longest first, of a histogram: equal pieces go into equal gaps together."""
    capacity = len(histogram) - 1
    gaps: list[list[Run]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        count = int(histogram[length])
        room = length
        while count:
            while room <= capacity and not gaps[room]:
                room += 1
            if room > capacity:
                gaps[capacity].append(((), -(-count // (capacity // length))))
                room = capacity
            held, bins = gaps[room].pop()
            each = min(room // length, count)
            n = min(bins, count // each)
            if n < bins:
                gaps[room].append((held, bins - n))
            gaps[room - each * length].append(((*held, (length, each)), n))
            count -= n * each
    return [run for same in gaps for run in same if run[0]]


def _places(runs: list[Run]) -> tuple[np.ndarray, ...]:
    """For each stretch of equal pieces: its key (length, first number), and how its pieces are placed."""
    capacity_bits = 44
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for held, n in runs:
        offset = 0
        for length, each in held:
            first = taken.get(length, 0)
            rows.append((length << capacity_bits | first, first, each, sequence, offset))
            taken[length] = first + n * each
            offset += length * each
        sequence += n
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each of them lies.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns stay.
    Sequences have no gaps before their end.  Equal rows are packed one by one;
    an empty table gives an empty table.
    """
    columns = pieces.columns
    numbered = stored(pieces.withColumn("__row", F.monotonically_increasing_id()), "pieces")
    numbered = numbered.withColumn("__block", F.shiftright("__row", 33))
    counts = stored(numbered.groupBy("length", "__block").agg(F.count(F.lit(1)).alias("__n")), "piece-counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("__n")).collect():
        histogram[length] = n
    key, first, each, sequence, offset = _places(plan_sequences(histogram))
    before = counts.select("length", "__block", (F.sum("__n").over(
        Window.partitionBy("length").orderBy("__block")) - F.col("__n")).alias("__before"))
    in_block = F.row_number().over(Window.partitionBy("__block", "length").orderBy("__row")) - 1
    ranked = (numbered.withColumn("__rank", in_block).join(before, ["length", "__block"])
              .withColumn("__rank", F.col("__rank") + F.col("__before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd
        length, rank = length.to_numpy(), rank.to_numpy()
        i = np.searchsorted(key, length << 44 | rank, "right") - 1
        nth, copy = np.divmod(rank - first[i], each[i])
        return pd.DataFrame({"sequence_id": sequence[i] + nth, "offset": offset[i] + copy * length})
    return (ranked.withColumn("__place", place("length", "__rank"))
            .select(*columns, "__place.sequence_id", "__place.offset"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` as packed pieces.

    Null and empty texts are a piece of one token, the end mark.  Repeated rows
    are packed each by itself.  Further columns of ``docs`` are ignored.
    """
    return pack(token_pieces(docs, vocabulary, capacity, end_id), capacity)
