"""Stretches of texts that repeat with a period, counted in words, and texts without the repeats.

A run is a stretch of consecutive words with a smallest period, at least two periods
long, that no neighbouring word extends.  The words of many texts are searched at
once, with a mark of its own behind each text that nothing equals.

* Periods below ``DIRECT`` words are found by comparing every word with the one so far on.
* Greater ones are found by string synchronising sets, one for each scale ``t`` = 4, 8,
  16, ... and periods from ``3 t`` to below ``6 t``.  A position is selected if the least hash
  of ``t`` words from it to ``t`` further on stands at either end.  This depends on the next
  ``2 t`` words only, so equal contexts are selected alike, and two selected positions with equal
  contexts propose their distance as a period.
* Where ``t`` words have a period of ``t / 3`` or less, nothing is selected.  Those regions are runs
  found before.  Two of them that touch and repeat the same words propose the
  distances that bring the second in step with the first.

Every proposal is compared word by word in both directions, so all results are exact.
Hashes only propose: two different contexts with one 64-bit hash could at worst hide a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tally.llm.text import U64, map_batches, mix

#: Periods below this are compared directly; three times the first scale.
DIRECT = 12
#: Text searched at a time; a longer text is searched alone.
PORTION = 2 << 20
#: Words compared at once when proposals are checked.
CELLS = 1 << 21
NOWHERE = U64(2**64 - 1)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true flags."""
    edge = np.flatnonzero(flags[1:] != flags[:-1]) + 1
    edge = np.r_[np.zeros(int(flags[0]), np.int64), edge, np.full(int(flags[-1]), len(flags))]
    return edge[::2], edge[1::2]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """``(start, end, period)`` rows, one for each stretch: multiples of a period have the same ends."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[fresh]


def _agreement(words: np.ndarray, at: np.ndarray, period: np.ndarray, most: np.ndarray, way: int, step: int) -> np.ndarray:
    """How many words from ``at`` on, up to ``most``, equal those a period later; ``way`` is 1 or -1."""
    found, active, last = np.zeros(len(at), np.int64), np.flatnonzero(most > 0), len(words) - 1
    span = np.arange(step)
    while len(active):
        going = []
        for part in np.array_split(active, len(active) * step // CELLS + 1):
            place = (at[part] + way * found[part])[:, None] + way * span
            later = np.clip(place + period[part][:, None], 0, last)
            differ = words[np.clip(place, 0, last)] != words[later]
            whole = ~differ.any(1)
            found[part] += np.where(whole, step, differ.argmax(1))
            going.append(part[whole & (found[part] < most[part])])
        active = np.concatenate(going)
    return np.minimum(found, most)


def _check(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """The runs among proposals: a word and the one a period later, both within the run."""
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    gap = np.full(len(at), len(words))
    near = period[1:] == period[:-1]
    gap[:-1][near] = np.diff(at)[near]
    onward = _agreement(words, at, period, gap, 1, step)
    head = np.ones(len(at), bool)  # the agreement from the proposal before does not reach this one
    head[1:] = ~near | (onward[:-1] < gap[:-1])
    tail = np.r_[head[1:], np.ones(min(1, len(at)), bool)]
    end, at, period = (at + onward)[tail], at[head], period[head]
    start = at - _agreement(words, at - 1, period, np.full(len(at), len(words)), -1, step)
    runs = np.stack([start, end + period, period], 1)
    return runs[end - start >= period]


def _equal_contexts(ids: np.ndarray, contexts: np.ndarray, periodic: np.ndarray, t: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of selected positions with equal contexts, from ``3 t`` to below ``6 t`` words apart."""
    if len(ids) <= 2 * t:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids = np.where(periodic, NOWHERE, ids)
    least, width = ids.copy(), 1
    while width < t:
        np.minimum(least[:-width], least[width:], out=least[:-width])
        width *= 2
    ids, far = ids[:-t], ids[t:]
    least = np.minimum(least[:-t], far)
    at = np.flatnonzero(((least == ids) | (least == far)) & (least != NOWHERE))
    key = contexts[at]
    slot = (key >> U64(42)).astype(np.int64)
    often = (np.bincount(slot, minlength=1 << 22) > 1)[slot]  # most contexts occur once
    at, key = at[often], key[often]
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    found, first, k = [], np.arange(len(at)), 0
    while len(first):
        k += 1
        first = first[first + k < len(at)]
        first = first[(key[first] == key[first + k]) & (at[first + k] - at[first] < 6 * t)]
        found.append(first[at[first + k] - at[first] >= 3 * t])
        found[-1] = np.stack([at[found[-1]], at[found[-1] + k] - at[found[-1]]])
    pairs = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


def _touching_regions(words: np.ndarray, runs: np.ndarray, t: int) -> tuple[np.ndarray, np.ndarray]:
    """Proposals from runs of one small period that touch: distances that bring them in step."""
    runs = runs[(runs[:, 2] <= t // 3) & (runs[:, 1] - runs[:, 0] >= 3 * t)]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    near = np.flatnonzero((runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1]))
    found = [np.zeros((2, 0), np.int64)]
    for (start, end, p), (later, last, _) in zip(runs[near], runs[near + 1]):
        root, other = words[start:start + 2 * p].tobytes(), words[later:later + p].tobytes()
        shift = root.find(other)
        while shift % words.itemsize and shift > 0:
            shift = root.find(other, shift + 1)
        if shift >= 0:
            first = 3 * t + (later - start - shift // words.itemsize - 3 * t) % p
            periods = np.arange(first, min(6 * t - 1, end - start, last - later) + 1, p)
            found.append(np.stack([np.maximum(start, later - periods), periods]))
    at, period = np.concatenate(found, 1)
    return at, period


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs in texts of word numbers, as ``(start, end, smallest period)`` rows by start.

    Text i is ``words[bounds[i]:bounds[i + 1]]``; the last word of each must occur nowhere else.
    """
    mark = np.array([-1], words.dtype)
    words, place, size = np.r_[mark, words], np.arange(-1, len(words)), np.diff(bounds)
    runs = [np.zeros((0, 3), np.int64)]
    for p in range(1, min(DIRECT, len(words))):
        start, end = _stretches(words[p:] == words[:-p])
        long = end - start >= p
        runs.append(np.stack([start[long] - 1, end[long] + p - 1, np.full(long.sum(), p)], 1))
    runs = _smallest_periods(np.concatenate(runs))

    ids = mix(words.astype(U64) + U64(1))
    ids = _joined(_joined(ids, 1), 2)
    t = DIRECT // 3
    while (size > 6 * t).any():
        stay = np.r_[True, np.repeat(size > 6 * t, size)]
        size = size[size > 6 * t]
        words, place, ids = words[stay], place[stay], ids[stay]
        inner = runs[np.isin(runs[:, 0], place)]
        length = inner[:, 1] - inner[:, 0]
        inner = np.stack([np.searchsorted(place, inner[:, 0]), length, inner[:, 2]], 1)
        inner[:, 1] += inner[:, 0]
        flat = inner[(inner[:, 2] <= t // 3) & (length >= t)]
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, flat[:, 0], 1)
        np.add.at(depth, flat[:, 1] - t + 1, -1)
        contexts = _joined(ids, t)
        proposed = zip(_equal_contexts(ids, contexts, np.cumsum(depth[:-1]) > 0, t), _touching_regions(words, inner, t))
        found = _check(words, *map(np.concatenate, proposed), min(max(t, 16), 1024))
        found[:, 1] -= found[:, 0]
        found[:, 0] = place[found[:, 0]]
        found[:, 1] += found[:, 0]
        runs = _smallest_periods(np.concatenate([runs, found]))
        ids, t = contexts, 2 * t
    return runs


def _joined(ids: np.ndarray, width: int) -> np.ndarray:
    """Hashes of twice as many words, from those of ``width`` words."""
    both = ids * U64(0xC2B2AE3D27D4EB4F)
    both[:-width] += ids[width:]
    return mix(both)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and bounds: text i has words ``bounds[i]:bounds[i + 1]``."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    words = lists.flatten()
    real = pc.not_equal(words, "")
    ends = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))]
    return words.filter(real), ends[np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())]]


def _search(min_length: int):
    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, bounds = _words(batch.column("text"))
        n, texts = len(words), batch.num_rows
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        numbers = np.insert(numbers, bounds[1:], n + np.arange(texts))
        outer = bounds + np.arange(texts + 1)
        runs = find_runs(numbers, outer)
        runs = runs[runs[:, 1] - runs[:, 0] >= min_length]
        text = np.searchsorted(outer, runs[:, 0], "right") - 1

        repeats = np.zeros(n + 1, np.int64)
        np.add.at(repeats, runs[:, 0] + runs[:, 2] - text, 1)
        np.add.at(repeats, runs[:, 1] - text, -1)
        kept = np.cumsum(repeats[:-1]) == 0
        ends = np.r_[0, np.cumsum(kept)][bounds]
        once = pa.ListArray.from_arrays(ends.astype(np.int32), words.filter(pa.array(kept)))
        order = np.lexsort((runs[:, 2], runs[:, 0]))
        runs, text = runs[order], text[order]
        parts = [pa.array(x) for x in (runs[:, 0] - outer[text], runs[:, 1] - runs[:, 0], runs[:, 2])]
        found = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32),
                                         pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), found, pc.binary_join(once, " ")],
            ["doc_id", "n_words", "runs", "collapsed"])
    return search


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs(doc_id, text)``.

    Words are what stands between spaces and ASCII control spaces, compared exactly.
    ``runs`` holds ``start, length, period`` of every run of at least ``min_length`` words, by
    start and then period, counted from word 0.  ``collapsed`` is the text with one period of
    each run: words that a run contains after its first period are left out, the others are
    joined by one space.  A null or empty text has no runs and collapses to an empty one.
    Repeated rows are returned as often as they occur, an empty table gives an empty
    result, and further columns are ignored.
    """
    return map_batches(docs.select("doc_id", "text"), lambda: _search(min_length),
                       "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                       "collapsed string", PORTION)
