"""Language of a text from averaged embeddings of hashed subwords.

Byte n-grams of the words, word borders included, are hashed into buckets; each
bucket has an embedding, a text is the mean of its n-grams' embeddings, and a
linear softmax over the mean gives the languages.  Embeddings and softmax are
trained together by stochastic gradient descent.  As everything up to the softmax
is linear, a trained model is one table of bucket times language, and scoring a
text of any length is a lookup and a mean.

Held-back training texts set the softmax temperature, so that scores mean what
they say, and the score below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.text import keep_texts, map_batches, utf8
from tally.session import stored

BUCKET_BITS = 15
SIZES = (2, 3, 4)
DIMENSIONS = 12
EPOCHS = 6
#: Labelled texts that the model is fitted on, about as many of each language, and the least
#: number of a language where there are very many.  A hash of the document picks them.
TRAINING_TEXTS, LEAST_TEXTS = 3_000, 50
#: Letters whose n-grams are looked at together, however long the text.
SLICE = 1 << 19
#: Share of held-back texts whose score may lie below the rejection limit, and its highest value.
REJECTED_SHARE = 0.001
HIGHEST_LIMIT = 0.5
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Logits per bucket and language; texts below ``limit`` are rejected."""

    languages: list[str]
    table: np.ndarray
    limit: float


def subword_buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text's bytes that hold a letter, slice by slice."""
    text = np.r_[np.uint8(32), _LETTERS[data], np.uint8(32)]
    for i in range(0, len(text), SLICE):
        letters = text[i:i + SLICE + max(SIZES) - 1].astype(np.uint32)
        found, key = [], letters
        for n in range(2, max(SIZES) + 1):
            key = key[:-1] * np.uint32(0x01000193) + letters[n - 1:]
            if n in SIZES:
                useful = (letters[:len(key)] != 32) | (letters[1:len(key) + 1] != 32)
                useful[SLICE:] = False
                found.append(((key + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS))[useful])
        yield np.concatenate(found)


def _classify(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and whether it is accepted, for each text."""
    data, starts = utf8(texts)
    names, scores = [], []
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        part = data[a:b]
        letters = _LETTERS[part]
        known = bool(model.languages) and (((letters > 32) & (letters < 128)).any() or (
            (letters >= 128).any() and any(map(str.isalpha, texts[i].as_py()))))
        if not known:
            names.append("und")
            scores.append(0.0)
            continue
        sums = [(model.table[buckets].sum(axis=0, dtype=np.float64), len(buckets)) for buckets in subword_buckets(part)]
        share = _softmax(sum(s for s, _ in sums) / sum(n for _, n in sums))
        names.append(model.languages[int(share.argmax())])
        scores.append(float(share.max()))
    return names, np.array(scores), np.array(scores) >= max(model.limit, 1e-9)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str]) -> LanguageModel:
    """Train on texts given as buckets with their shares; every tenth text is held back."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels) if labels else np.zeros(0, int)
    rng = np.random.default_rng(6)
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    softmax = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
    held = np.arange(len(texts)) % 10 == 9
    rate = 2.0
    for _ in range(EPOCHS if len(languages) > 1 else 0):
        for i in rng.permutation(np.flatnonzero(~held)):
            buckets, share = texts[i]
            mean = share @ embedding[buckets]
            error = _softmax(mean @ softmax)
            error[target[i]] -= 1
            step = softmax @ error
            softmax -= 0.1 * rate * np.outer(mean, error)
            embedding[buckets] -= 10 * rate * share[:, None] * step
        rate *= 0.7
    table = embedding @ softmax
    tested = np.flatnonzero(held)
    limit = 0.0
    if len(tested) and len(languages) > 1:
        logits = np.stack([texts[i][1] @ table[texts[i][0]] for i in tested])
        right = np.arange(len(tested)), target[tested]
        loss = {t: -np.log(_softmax(logits * t)[right] + 1e-12).mean() for t in (0.25, 0.5, 1, 2, 4, 8)}
        best = min(loss, key=loss.get)
        table = table * best
        limit = min(HIGHEST_LIMIT, float(np.quantile(_softmax(logits * best).max(axis=1), REJECTED_SHARE)))
    return LanguageModel(languages, table.astype(np.float32), limit)


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on a bounded choice from ``labelled(doc_id, text, lang)``; rows with a null text or language are left out.

    The choice goes by document, so the copies of one text do not stand together in it, and
    takes a share of each language that its number of documents gives, so a rare one is not missed.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, starts = utf8(batch.column("text"))
        buckets, shares = [], []
        for a, b in zip(starts[:-1], starts[1:]):
            counts = sum(np.bincount(part, minlength=1 << BUCKET_BITS) for part in subword_buckets(data[a:b]))
            found = np.flatnonzero(counts)
            buckets.append(found.astype(np.int32))
            shares.append((counts[found] / max(1, counts.sum())).astype(np.float32))
        return pa.RecordBatch.from_arrays(
            [batch.column("draw"), batch.column("lang"), pa.array(buckets, pa.list_(pa.int32())),
             pa.array(shares, pa.list_(pa.float32()))], ["draw", "lang", "buckets", "shares"])
    usable = labelled.where("text is not null and lang is not null")
    counts = stored(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "language-counts")
    each = max(LEAST_TEXTS, TRAINING_TEXTS // max(1, counts.count()))
    drawn = usable.select("lang", "text", F.xxhash64("doc_id", "text").alias("draw")).join(counts, "lang").where(
        F.pmod("draw", F.lit(1 << 40)) * F.col("n") < F.lit(each * float(1 << 40)))
    rows = map_batches(drawn.select("draw", "lang", "text"), lambda: work,
                       "draw long, lang string, buckets array<int>, shares array<float>").toArrow()
    rows = rows.sort_by([("draw", "ascending"), ("lang", "ascending")])
    pairs = [(np.asarray(b.values), np.asarray(s.values)) for b, s in zip(rows["buckets"], rows["shares"])]
    return fit(pairs, rows["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs(doc_id, text)``.

    Texts that are null or have no letter are ``und`` with score 0 and not accepted,
    and so is every text if the model has learnt no language.  ``accepted`` is also
    false where the score is below the model's limit.  Further columns are ignored.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, _classify(batch.column("text"), model))],
                                          ["doc_id", "lang_pred", "score", "accepted"])
    return map_batches(docs.select("doc_id", "text"), lambda: work,
                       "doc_id long, lang_pred string, score double, accepted boolean")


def keep_recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language is accepted, each by its own text, with all their columns."""
    return keep_texts(docs, lambda: lambda texts: _classify(texts, model)[2])
