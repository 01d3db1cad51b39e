"""Runs of repeated words against comparing every word with every other, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tally.llm import periodic_runs

ODD_TEXTS = [None, "", " \t\n", "one", "a " * 20_000, "  A a b\tA a b\x1c " * 12, "é 漢 😀 " * 9, "a b " * 3]


def _brute_force(words):
    """``(start, end, smallest period)`` of every run of at least two periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j + period), period)
            i = max(i + 1, j)
    return sorted((*ends, period) for ends, period in found.items())


def _repetitive(rng):
    """A word list of one of several kinds that repeat in different ways."""
    n, kind = rng.randrange(1, 350), rng.randrange(5)
    if kind == 0:
        return rng.choices(range(2), k=n)
    if kind == 1:  # each word list is the two before it in a row
        a, b = [0], [0, 1]
        while len(b) < n:
            a, b = b, b + a
        return b[:n]
    if kind == 2:
        words = (rng.choices(range(3), k=rng.randrange(1, 60)) * 350)[:n]
        words[rng.randrange(n)] = 3
        return words
    if kind == 3:  # a long period that itself has a small one
        return (rng.choices(range(2), k=rng.randrange(1, 6)) * 40)[:rng.randrange(1, 150)] * 3
    words = []
    while len(words) < n:
        words += words[rng.randrange(len(words) + 1):][:200] + [rng.randrange(4)]
    return words[:n]


@pytest.mark.parametrize("seed", range(8))
def test_runs_match_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(8):
        texts = [_repetitive(rng) for _ in range(rng.randrange(1, 6))]
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        words = np.concatenate([t + [10 + i] for i, t in enumerate(texts)])
        expected = [(start + b, end + b, period) for t, b in zip(texts, bounds) for start, end, period in _brute_force(t)]
        assert [tuple(r) for r in periodic_runs.find_runs(words, bounds).tolist()] == sorted(expected)


def _expected(text, min_length):
    words = (text or "").encode().split()
    runs = [r for r in _brute_force(words) if r[1] - r[0] >= min_length] if len(set(words)) > 1 else (
        [(0, len(words), 1)] if len(words) >= min_length else [])
    dropped = {i for start, end, period in runs for i in range(start + period, end)}
    runs = sorted((start, period, end - start) for start, end, period in runs)
    return (len(words), [(start, length, period) for start, period, length in runs],
            b" ".join(w for i, w in enumerate(words) if i not in dropped).decode())


def test_texts_collapse_to_one_period(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(f"w{w}" for w in _repetitive(rng)) for _ in range(30)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    rows += rows[10:14]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int").repartition(3)
    found = periodic_runs.periodic_runs(docs, 6).collect()
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(
        (r[0], *_expected(r[1], 6)) for r in rows)


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
