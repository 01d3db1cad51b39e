"""Classifiers that filter rows by their own text, and long texts read in slices; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tally.llm import language_id, toxicity
from tests.llm.test_operators import _text


@pytest.mark.parametrize("size", [1, 3, 7, 50])
def test_slices_change_no_result(monkeypatch, size):
    data = np.frombuffer("Some text, with été and UPPER case. ".encode() * 5, np.uint8)
    buckets = np.sort(np.concatenate(list(language_id.subword_buckets(data))))
    grams = toxicity._distinct(data)
    found = toxicity.Finder(grams[::3])(data)
    monkeypatch.setattr(language_id, "SLICE", size)
    monkeypatch.setattr(toxicity, "SLICE", size)
    assert (np.sort(np.concatenate(list(language_id.subword_buckets(data)))) == buckets).all()
    assert (toxicity._distinct(data) == grams).all() and (toxicity.Finder(grams[::3])(data) == found).all()


def test_rows_are_judged_by_their_own_text(spark):
    rng = random.Random(4)
    insult = " you zonkhead "
    rows = [(i, _text(rng, 30) + (insult if i % 4 == 0 else " ") + _text(rng, 30), "aa", i) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    odd = [(None, _text(rng, 20) + insult, "aa", 500), (None, _text(rng, 20), "aa", 501), (4, _text(rng, 20), "aa", 502),
           (5, _text(rng, 20) + insult, None, 503), (7, None, None, 504), rows[1]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    kept = toxicity.keep_below(docs, toxicity.train(docs.where("score < 200"), labels), 0.3)
    assert kept.columns == docs.columns
    assert sorted(r.score for r in kept.collect()) == sorted([i for i in range(200) if i % 4] + [501, 502, 504, 1])


def test_unrecognised_rows_go_and_rare_languages_are_learnt(spark):
    rng = random.Random(5)
    parts = {"aa": ["bla", "kor", "tim"], "bb": ["été", "ouj", "ven"], "cc": ["xyx", "qwq", "zaz"]}
    langs = ["aa", "bb"] * 2000 + ["cc"] * 30
    rows = [(i % 50 or None, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(9)), lang, i)
            for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows + [(1, None, "aa", -1), (2, "12 !?", "bb", -2)],
                                 "doc_id long, text string, lang string, limit int")
    model = language_id.train(docs)
    assert model.languages == ["aa", "bb", "cc"]
    kept = [r.limit for r in language_id.keep_recognised(docs, model).collect()]
    assert min(kept) >= 0 and len(kept) > 0.99 * len(rows) and sum(i >= 4000 for i in kept) >= 25
