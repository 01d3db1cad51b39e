"""Spelling variants against comparing every word with every other, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tally.llm import letter_tree, spelling


def _edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {
        a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


def _expected(texts, min_letters, min_count):
    lower = "".join(texts).translate({c: c + 32 for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", t.translate({c: c + 32 for c in range(65, 91)})))
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: sorted((_edits(w, set(lower)) - {w}) & counts.keys(), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] for w, v in near.items() if v and counts[v[0]] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


@pytest.fixture()
def texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeàÿ×", k=rng.randrange(3, 8))) for _ in range(300)]
    words += ["a" * n for n in (23, 24, 25, 26)] + ["ab" * 60, "ab" * 60 + "a", "ab" * 59 + "ba"]
    texts = [" ".join(w.upper() if rng.random() < 0.1 and w.isascii() else w
                      for w in rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=200)) for _ in range(40)]
    chain = " ".join(f"chain{'x' * i} " * 2 ** (8 - i) for i in range(6))
    return texts + [chain, "", " ".join(words[-7:] * 3), "Ünder-under_under;UNDER 1under2", "Àbcde àbcde àbcdE " * 3]


@pytest.mark.parametrize("cell,sample", [(20_000, 50_000), (30, 200), (5, 10)])
def test_variants_match_brute_force(spark, texts, monkeypatch, cell, sample):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "SAMPLE", sample)
    monkeypatch.setattr(letter_tree, "LEAF", 4)
    rows = [(t, "x", 1) for t in texts + texts[:2]] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "text string, word string, n int").repartition(4)
    found = spelling.spelling_variants(docs, 4, 2).collect()
    assert sorted(tuple(r) for r in found) == _expected(texts + texts[:2], 4, 2)
    assert any(r.root not in (r.form, r.word) for r in found)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
