"""Exact duplicates against a dictionary of texts, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from tally.llm import hash_index

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(FOLD), []).append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(found, key=repr)


def _found(docs):
    return sorted((tuple(r) for r in hash_index.duplicate_groups(docs).collect()), key=repr)


@pytest.fixture()
def rows():
    rng = random.Random(3)
    texts = [None, "", " ", "É", "é", "É A", "É a", "x" * 100_000, "X" * 100_000, "Aİb", "aİB"]
    texts += [rng.choice(["Common text", "common TEXT"]) for _ in range(200)]
    texts += ["".join(rng.choices("abAB ", k=rng.randrange(1, 9))) for _ in range(300)]
    rows = list(enumerate(texts))
    return rows + rows[5:25] + [(None, "common text"), (None, "only here"), (None, "only here")]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                 "doc_id long, text string, hash int, owner string").repartition(5)


def test_groups_match_a_dictionary(spark, rows):
    assert _found(_docs(spark, rows)) == _expected(rows)


def test_frequent_texts_and_split_buckets_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(hash_index, "FEW", 20)
    monkeypatch.setattr(hash_index, "BUCKET_BYTES", 500)
    assert _found(_docs(spark, rows)) == _expected(rows)


@pytest.mark.parametrize("few", [100, 10_000])
def test_texts_that_share_a_hash_stay_apart(spark, rows, monkeypatch, few):
    monkeypatch.setattr(hash_index, "FEW", few)
    monkeypatch.setattr(hash_index, "text_hash", lambda text: F.lit(7).cast("long"))
    assert _found(_docs(spark, rows)) == _expected(rows)


def test_buckets_split_until_they_fit(spark):
    keys = spark.createDataFrame([(i << 60, b) for i, b in enumerate([6, 4, 1, 1, 1, 1, 1, 1])], "hash long, bytes long")
    found = {r.slot: (r.bucket, r.owner) for r in hash_index.bucket_directory(keys, 4, 4, 2).collect()}
    assert found == {0: (0, 0), 1: (1, 1), 2: (2, 1), 3: (2, 1), **{i: (4, 1) for i in range(4, 8)}}


def test_empty_table(spark):
    assert _found(spark.createDataFrame([], "doc_id long, text string")) == []
