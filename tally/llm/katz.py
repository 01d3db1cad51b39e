"""Log probabilities of texts under a Katz backoff model of word sequences.

The corpus is stored once as blocks of word numbers.  Counts live in tables
partitioned by the hash of the whole sequence, so those that begin with a frequent
word spread over all partitions.  A block asks each partition for the sequences it
contains, each once, and gets their counts back.  One of the blocks with a sequence
adds it to the sums of its history, the words before the last; these partial sums, one for each history of
a block, are added up in a second step.  Only a block with a sequence that was never seen after
a history asks for that history's weight.  No table and no history has to fit into one task.

Counts up to ``CUT`` are discounted after Good and Turing.  What the sequences of a
history leave over goes to the words not seen after it, in proportion to their
probability after the history without its first word, and so on down to single words; the backoff weight makes the sum exactly one.  Words never seen
in training are one class of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.text import U64, mix, open_store, word_hashes
from tally.session import scratch_folder, stored

#: Largest count that is discounted.
CUT = 5
#: Tokens of a block, unless one text has more.
BLOCK_TOKENS = 2_000_000
END = U64(0x5851F42D4C957F2D)
TOTALS = pa.list_(pa.int64())


class Discounts:
    """Good-Turing discounts from how many items have each count from 1 to ``CUT + 1``."""

    def __init__(self, items: np.ndarray, total: int):
        n = np.r_[0.0, items]
        self.total = total
        self.factor = np.ones(CUT + 1)
        common = (CUT + 1) * n[CUT + 1] / n[1] if n[1] else 1.0
        for r in range(1, CUT + 1):
            d = ((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common) if n[r] and common < 1 else 0.0
            self.factor[r] = d if 0 < d < 1 else 1 - 0.5 / r
        self.freed = np.arange(1, CUT + 1) * (1 - self.factor[1:])

    def kept(self, count: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return count * self.factor[np.where(count <= CUT, count, 0)]


class WordModel(Discounts):
    """Probabilities of single words; ``count`` 0 stands for all unknown words together."""

    def probability(self, count: np.ndarray) -> np.ndarray:
        return np.where(count > 0, self.kept(count), self.unknown) / (self.total + 1)

    def __init__(self, items: np.ndarray, total: int):
        super().__init__(items, total)
        self.unknown = 1 + float(self.freed @ items[:CUT])


def corpus_blocks(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, held_out)`` as blocks: texts as places in the block's sorted word list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            words, bounds = word_hashes(batch.column("text"))
            tokens, sizes = np.insert(words, bounds[1:], END), np.diff(bounds) + 1
            ends, i = np.r_[0, np.cumsum(sizes)], 0
            while i < len(sizes):
                j = max(i + (not parts), int(np.searchsorted(ends, ends[i] + BLOCK_TOKENS - size, "right")) - 1)
                if j > i:
                    parts.append((batch.column("doc_id")[i:j], batch.column("held_out")[i:j], sizes[i:j],
                                  tokens[ends[i]:ends[j]]))
                    size += int(ends[j] - ends[i])
                if j < len(sizes):
                    yield row(parts)
                    parts, size = [], 0
                i = j
        if parts:
            yield row(parts)

    def row(parts) -> pa.RecordBatch:
        ids, held, sizes, tokens = zip(*parts)
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        whole = [pa.concat_arrays(ids), pa.concat_arrays(held), pa.array(np.concatenate(sizes)),
                 pa.array(words.view(np.int64)), pa.array(places.astype(np.int32))]
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().int >> 65]),
             *(pa.LargeListArray.from_arrays([0, len(a)], a).cast(pa.list_(a.type)) for a in whole)],
            ["block", "doc_id", "held_out", "size", "words", "places"])
    return docs.mapInArrow(run, "block long, doc_id array<long>, held_out array<boolean>, size array<long>, "
                                "words array<long>, places array<int>")


@dataclass
class Sequences:
    """The distinct word sequences of one length in a block, ordered by hash.

    ``of`` is each token's sequence, the one that ends with it, or -1 where its text has
    not so many words before it.  ``history`` and ``shorter`` are places among the
    sequences one word shorter: without the last and without the first word.
    """

    keys: np.ndarray
    of: np.ndarray
    n: np.ndarray
    history: np.ndarray | None = None
    shorter: np.ndarray | None = None


class Block:
    """One block with its tokens, and the word sequences in it, each once."""

    def __init__(self, row: dict):
        get = lambda name: row[name].values.to_numpy(zero_copy_only=False)
        self.name = row["block"].as_py()
        self.ids, self.held, self.size = row["doc_id"].values, get("held_out"), get("size")
        self.words, self.places = get("words").view(U64), get("places")
        self.train = np.repeat(~self.held.astype(bool), self.size)

    def sequences(self, longest: int) -> list[Sequences]:
        """Single words, pairs and so on; a text follows an end."""
        found = [Sequences(self.words, self.places, np.bincount(self.places, self.train, len(self.words)).astype(np.int32))]
        while len(found) < longest:
            last = found[-1]
            history = np.empty(len(self.places), np.int32)
            history[1:] = last.of[:-1]
            history[np.cumsum(self.size) - self.size] = np.searchsorted(self.words, END) if len(found) == 1 else -1
            at = np.flatnonzero(history >= 0)
            history = history[at]
            keys = mix(last.keys[history] * U64(0xC2B2AE3D27D4EB4F) + self.words[self.places[at]])
            order = np.argsort(keys)
            keys = keys[order]
            fresh = np.ones(len(keys), bool)
            fresh[1:] = keys[1:] != keys[:-1]
            of = np.full(len(self.places), -1, np.int32)
            of[at[order]] = np.cumsum(fresh, dtype=np.int32) - 1
            first = order[fresh]
            n = np.bincount(of[at], self.train[at], len(first)).astype(np.int32)
            found.append(Sequences(keys[fresh], of, n, history[first], last.of[at[first]]))
        return found


def partition_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where the sorted hashes of each partition begin: partitions are ranges of hashes."""
    bucket = (keys >> U64(32)) * U64(buckets) >> U64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=U64))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield Block({name: batch.column(name)[i] for name in batch.schema.names})


def _packed(values: np.ndarray) -> bytes:
    """Numbers in compressed form: first the lowest byte of each, then the next one of each."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unpacked(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """The numbers of each row."""
    size = np.dtype(dtype).itemsize
    planes = (np.frombuffer(zstandard.decompress(row.as_buffer()), np.uint8).reshape(size, -1) for row in column)
    return [p.T.copy().view(dtype).ravel() for p in planes]


def _requests(block: Block, buckets: int, keys: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """What a block asks each partition: sorted hashes, as steps from one to the next, and values of each."""
    cuts = partition_bounds(keys, buckets)
    parts = [(b, slice(i, j)) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
    return pa.RecordBatch.from_arrays(
        [pa.array([b for b, _ in parts], pa.int32()), pa.array([block.name] * len(parts), pa.int64()),
         pa.array([_packed(np.diff(keys[own], prepend=U64(0))) for _, own in parts], pa.binary()),
         *(pa.array([_packed(v[own].ravel()) for _, own in parts], pa.binary()) for v in values.values())],
        ["bucket", "block", "keys", *values])


def _asked(table: pa.Table) -> tuple[list[int], np.ndarray]:
    """How many hashes each block asks a partition for, and all of them."""
    keys = [np.cumsum(steps, dtype=U64) for steps in _unpacked(table.column("keys"), U64)]
    return [len(k) for k in keys], np.concatenate(keys)


def _replies(table: pa.Table, answers: dict[str, list[np.ndarray]], totals: list[int]) -> pa.Table:
    """A partition's answers to each block, and a last row with its totals."""
    rows = table.num_rows
    return pa.table({
        "block": pa.array([*table.column("block").to_pylist(), -1]),
        "bucket": pa.array([table.column("bucket")[0].as_py()] * (rows + 1), pa.int32()),
        **{name: pa.array([*map(_packed, parts), None], pa.binary()) for name, parts in answers.items()},
        "totals": pa.array([None] * rows + [totals], TOTALS)})


def _split(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.cumsum(sizes)[:-1])


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(counts[(counts > 0) & (counts <= CUT + 1)], minlength=CUT + 2)[1:]


def _answers(table: DataFrame, purpose: str) -> tuple[str, np.ndarray]:
    """Store answers as one folder for each block; returns the path and the summed totals."""
    path = scratch_folder(table.sparkSession, purpose)
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table.repartition(partitions, "block").write.partitionBy("block").parquet(path)
    totals = table.sparkSession.read.schema("block long, totals array<long>").parquet(path).where("block = -1").select(
        F.posexplode("totals").alias("i", "n")).groupBy("i").agg(F.sum("n").alias("n")).orderBy("i").collect()
    return path, np.array([r.n for r in totals], np.int64)


def _answer(path: str, block: int, columns: dict[str, type]) -> list[np.ndarray]:
    """The answers to one block in the order in which it asked."""
    store, folder = open_store(path)
    table = pq.read_table(f"{folder}/block={block}", filesystem=store, partitioning=None,
                          columns=["bucket", *columns]).sort_by("bucket")
    return [np.concatenate(_unpacked(table.column(c), t)) for c, t in columns.items()]


def count_sequences(blocks: DataFrame, buckets: int, length: int) -> tuple[str, np.ndarray]:
    """Counts of every block's sequences of one length in the training texts.

    Of the blocks with a sequence, one is told that it is the ``first``.  The totals are
    tokens, distinct sequences and how many have each small count.
    """
    def requests(batches):
        for block in _blocks(batches):
            own = block.sequences(length)[-1]
            yield _requests(block, buckets, own.keys, n=own.n)

    def count(table: pa.Table) -> pa.Table:
        sizes, keys = _asked(table)
        keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
        counts = np.bincount(place, np.concatenate(_unpacked(table.column("n"), np.int32)), len(keys)).astype(np.int64)
        is_first = np.zeros(len(place), np.uint8)
        is_first[first] = 1
        return _replies(table, {"counts": _split(counts[place], sizes), "first": _split(is_first, sizes)},
                        [int(counts.sum()), int((counts > 0).sum()), *_count_of_counts(counts).tolist()])
    path, totals = _answers(
        blocks.mapInArrow(requests, "bucket int, block long, keys binary, n binary").groupBy("bucket").applyInArrow(
            count, "block long, bucket int, counts binary, first binary, totals array<long>"), "sequence-counts")
    return path, totals if len(totals) else np.zeros(CUT + 3, np.int64)


def add_histories(table: pa.Table) -> pa.Table:
    """Add up what the blocks know of each history, and tell those that ask its weight."""
    sizes, keys = _asked(table)
    keys, place = np.unique(keys, return_inverse=True)
    freed, likely = (np.bincount(place, np.concatenate(_unpacked(table.column(c), np.float64)), len(keys))
                     for c in ("freed", "likely"))
    weight = ((1 + freed) / (1 - likely))[place]
    asks = (a.astype(bool) for a in _unpacked(table.column("asks"), np.uint8))
    return _replies(table, {"weight": [w[a] for w, a in zip(_split(weight, sizes), asks)]}, [])


@dataclass
class Model:
    """The single words, and for each greater length the paths of counts and history weights and the discounts."""

    words: WordModel
    word_counts: str
    longer: list[tuple[str, str, Discounts]]

    def look_up(self, block: Block, sequences: list[Sequences]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Counts and log10 P(last word | words before it) of every sequence, by length."""
        counts = _answer(self.word_counts, block.name, {"counts": np.int64})
        logs = [np.log10(self.words.probability(counts[0]))]
        for own, (path, weights, discounts) in zip(sequences[1:], self.longer):
            count, = _answer(path, block.name, {"counts": np.int64}) if len(own.keys) else [own.n]
            total, weight = counts[-1], np.ones(len(counts[-1]))
            asks = backing_off(own, count, total)
            if asks.any():
                weight[asks] = _answer(weights, block.name, {"weight": np.float64})[0] / (total[asks] + 1)
            found = np.empty(len(count))
            for i in range(0, len(count), 1 << 20):
                part = slice(i, i + (1 << 20))
                h = own.history[part]
                found[part] = log_probability(count[part], total[h], weight[h], 10 ** logs[-1][own.shorter[part]], discounts)
            counts.append(count)
            logs.append(found)
        return counts, logs


def backing_off(own: Sequences, count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Which histories were seen in training, but not before every word that follows them in this block."""
    asks = np.zeros(len(total), bool)
    asks[own.history[count == 0]] = True
    return asks & (total > 0)


def sum_histories(blocks: DataFrame, buckets: int, length: int, counts: str, discounts: Discounts, model: Model) -> str:
    """Weights of the histories after which a block has something unseen, for the sequences of one length."""
    def requests(batches):
        for block in _blocks(batches):
            sequences = block.sequences(length)
            own, histories = sequences[-1], sequences[-2].keys
            count, first = (_answer(counts, block.name, {"counts": np.int64, "first": np.uint8}) if len(own.keys)
                            else (own.n, own.n))
            mine = np.flatnonzero(first.astype(bool) & (count > 0))
            history, held = own.history[mine], count[mine]
            totals, logs = model.look_up(block, sequences[:-1])
            asks = backing_off(own, count, totals[-1])
            sent = np.flatnonzero(asks | (np.bincount(history, minlength=len(histories)) > 0))
            yield _requests(
                block, buckets, histories[sent], asks=asks[sent].astype(np.uint8),
                freed=np.bincount(history, held - discounts.kept(held), len(histories))[sent],
                likely=np.bincount(history, 10 ** logs[-1][own.shorter[mine]], len(histories))[sent])
    return _answers(blocks.mapInArrow(
        requests, "bucket int, block long, keys binary, asks binary, freed binary, likely binary")
        .groupBy("bucket").applyInArrow(add_histories, "block long, bucket int, weight binary, totals array<long>"),
        "histories")[0]


def log_probability(count, total, weight, shorter, discounts: Discounts) -> np.ndarray:
    """log10 P(word | history): the discounted sequence if it was seen, else the weighted shorter one.

    A text goes on after every history, so ``total``, the history's own count, is also that of the
    tokens after it.  ``shorter`` is the word's probability after the shorter history.
    """
    return np.log10(np.where(count > 0, discounts.kept(count) / (total + 1), weight * shorter))


def log_probabilities(docs: DataFrame, held_out: Column, longest: int = 3) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` by a model of the rows that are not ``held_out``.

    The model counts sequences of up to ``longest`` words, two at least.
    Null and empty texts are one token, the end.  Rows for which ``held_out`` is null
    are trained on.  Repeated rows count and are scored as often as they occur.
    Without training texts every word is unknown.  Further columns are ignored.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(corpus_blocks(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))),
                    "corpus-blocks", compression="zstd")
    word_counts, totals = count_sequences(blocks, buckets, 1)
    tokens, distinct = (int(n) for n in totals[:2])
    model = Model(WordModel(totals[2:], tokens), word_counts, [])
    for length in range(2, longest + 1):
        counts, totals = count_sequences(blocks, buckets, length)
        discounts = Discounts(totals[2:], int(totals[0]))
        weights = sum_histories(blocks, buckets, length, counts, discounts, model)
        model = Model(model.words, word_counts, [*model.longer, (counts, weights, discounts)])

    def score(batches):
        for block in _blocks(batches):
            sequences = block.sequences(longest)
            (word_count, *_), found = model.look_up(block, sequences)
            by_token = np.empty(len(block.places))
            for own, logs in zip(sequences, found):
                known = own.of >= 0
                by_token[known] = logs[own.of[known]]
            base = np.log10((word_count + 1) / (tokens + distinct + 1))
            start = np.cumsum(block.size) - block.size
            sums = [np.add.reduceat(x, start) for x in
                    ((word_count > 0)[block.places].astype(np.int64), base[block.places], by_token)]
            yield pa.RecordBatch.from_arrays(
                [block.ids, pa.array(block.held.astype(bool)), pa.array(block.size), pa.array(sums[0]),
                 pa.array(np.full(len(start), tokens, np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return blocks.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double")
