"""Toxicity of a text from its character n-grams, weighted by naive Bayes.

The features of a text are the n-grams of its lower-cased bytes that it contains,
however often.  Each is scaled by its log-count ratio: how much more often toxic
training texts contain it than others.  A logistic regression over the scaled
features gives the score.  A text can be long and toxic in one sentence, so
presence counts, not frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.text import U64, keep_texts, map_batches, utf8
from tally.session import stored

SIZES = (4, 5, 6, 7)
#: Labelled texts that the model is fitted on at most; a hash of the id picks them.
TRAINING_TEXTS = 10_000
#: N-grams that the model keeps at most, in how many toxic training texts each must be, and
#: how surely (as a likelihood-ratio statistic) toxic and other texts must differ in it.
FEATURES = 20_000
LEAST_TEXTS = 4
LEAST_DIFFERENCE = 16.0
#: Bytes whose n-grams are looked at together, however long the text.
SLICE = 1 << 19
STEPS = 300
PENALTY = 1e-4
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32


@dataclass
class ToxicityModel:
    """Sorted n-gram keys, a weight for each, and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float


def ngrams(data: np.ndarray) -> np.ndarray:
    """Keys of all n-grams of a text's bytes in order; a key holds the bytes and their number."""
    x = _LOWER[data].astype(U64)
    key, found = x, []
    for n in range(2, max(SIZES) + 1):
        key = key[:-1] | x[n - 1:] << U64(8 * (n - 1))
        if n in SIZES:
            found.append(key | U64(n << 56))
    return np.concatenate(found)


def _slices(data: np.ndarray) -> Iterator[np.ndarray]:
    """N-grams of a text, slice by slice; those at a border come twice, which does not change what is contained."""
    for i in range(0, max(1, len(data)), SLICE):
        yield ngrams(data[i:i + SLICE + max(SIZES) - 1])


class Finder:
    """Which of the given n-grams a text contains; a bitmap of hashes rules most places out."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._hash(keys)] = True

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        return keys * U64(0x9E3779B97F4A7C15) >> U64(42)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        grams = np.concatenate([part[self.maybe[self._hash(part)]] for part in _slices(data)])
        if not len(self.keys) or not len(grams):
            return np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        return np.unique(place[self.keys[place] == grams])


def _distinct(data: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate([np.unique(part) for part in _slices(data)]))


def _contained(batch: pa.RecordBatch) -> pa.RecordBatch:
    """In how many texts of a batch each n-gram is."""
    data, starts = utf8(batch.column("text"))
    keys, texts = np.unique(np.concatenate([_distinct(data[a:b]) for a, b in zip(starts[:-1], starts[1:])]),
                            return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(texts)], ["gram", "texts"])


def _found(texts: DataFrame, keys: np.ndarray) -> DataFrame:
    """For each text, the places of the given n-grams that it contains."""
    def make():
        find = Finder(keys)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            data, starts = utf8(batch.column("text"))
            return pa.RecordBatch.from_arrays(
                [pa.array([find(data[a:b]).astype(np.int32) for a, b in zip(starts[:-1], starts[1:])],
                          pa.list_(pa.int32())), batch.column("toxic")], ["features", "toxic"])
        return work
    return map_batches(texts, make, "features array<int>, toxic boolean", 1 << 20)


def fit(texts: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a logistic regression over present features scaled by their ratios."""
    place = np.concatenate(texts) if texts else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    scale = np.abs(ratios)
    weight, intercept = np.zeros(len(ratios)), 0.0
    moved = np.full(len(ratios) + 1, 1e-8)
    for _ in range(STEPS if len(texts) else 0):
        score = np.bincount(owner, (weight * scale)[place], len(texts)) + intercept
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - toxic) / len(texts)
        slope = np.r_[np.bincount(place, error[owner], len(ratios)) * scale + PENALTY * weight, error.sum()]
        moved += slope * slope
        step = 0.3 * slope / np.sqrt(moved)
        weight -= step[:-1]
        intercept -= step[-1]
    return weight * scale, float(intercept)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded choice of ``labels(doc_id, toxic)`` and the texts of ``docs(doc_id, text)``.

    Rows with a null label, id or text are left out.  Without any toxic or any other
    text there is nothing to tell apart, and the model scores every text alike.
    """
    chosen = F.broadcast(labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
                         .orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_TEXTS))
    examples = stored(docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
                      .select("text", (F.col("toxic") > 0).alias("toxic")), "labelled-texts")
    hot, every = examples.agg(F.count_if("toxic"), F.count(F.lit(1))).first()
    grams = (map_batches(examples.where("toxic"), lambda: _contained, "gram long, texts long", 1 << 20)
             .groupBy("gram").agg(F.sum("texts").alias("toxic")).where(F.col("toxic") >= LEAST_TEXTS)
             .orderBy("gram").toArrow())
    keys, toxic = grams["gram"].to_numpy().view(U64), grams["toxic"].to_numpy()
    order = np.argsort(keys)
    keys, toxic = keys[order], toxic[order]
    clean = np.zeros(len(keys), np.int64)
    counted = (_found(examples.where("not toxic"), keys).select(F.explode("features").alias("i"))
               .groupBy("i").agg(F.count(F.lit(1)).alias("n")).toArrow())
    clean[counted["i"].to_numpy()] = counted["n"].to_numpy()
    chosen = telling(toxic, clean, hot, every - hot)
    keys, ratios = keys[chosen], np.log((toxic + 1) / (hot + 2) / ((clean + 1) / (every - hot + 2)))[chosen]
    rows = _found(examples, keys).toArrow()
    weights, intercept = fit([np.asarray(f.values) for f in rows["features"]],
                             rows["toxic"].to_numpy().astype(float), ratios)
    return ToxicityModel(keys, weights, intercept)


def telling(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """The n-grams in which toxic and other texts differ most surely, in ascending order."""
    texts, share = toxic + clean, n_toxic / max(1, n_toxic + n_clean)
    surely = np.zeros(len(texts))
    for count, part in ((toxic, share), (clean, 1 - share)):
        some = count > 0
        surely[some] += 2 * count[some] * np.log(count[some] / (texts[some] * part))
    best = np.argsort(-surely, kind="stable")[:FEATURES]
    return np.sort(best[surely[best] >= LEAST_DIFFERENCE])


def _scorer(model: ToxicityModel) -> Callable[[pa.Array], np.ndarray]:
    find = Finder(model.keys)

    def scores(texts: pa.Array) -> np.ndarray:
        data, starts = utf8(texts)
        sums = np.array([model.weights[find(data[a:b])].sum() for a, b in zip(starts[:-1], starts[1:])])
        return 1 / (1 + np.exp(-np.clip(sums + model.intercept, -50, 50)))
    return scores


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``; a higher score is likelier toxic.

    Null and empty texts have the score of a text without any feature.  Repeated rows
    stay; further columns are ignored.
    """
    def make():
        scores = _scorer(model)
        return lambda batch: pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(scores(batch.column("text")))], ["doc_id", "score"])
    return map_batches(docs.select("doc_id", "text"), make, "doc_id long, score double", 8 << 20)


def keep_below(docs: DataFrame, model: ToxicityModel, limit: float) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, each by its own text, with all their columns."""
    def make():
        scores = _scorer(model)
        return lambda texts: scores(texts) < limit
    return keep_texts(docs, make)
