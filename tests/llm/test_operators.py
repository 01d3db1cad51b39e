"""Training-data operators on small invented rows, against brute force, round trips and held-out rows.

All texts, pages, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import math
import os
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm import (bpe, fingerprints, html_templates, katz, language_id, packing, shingle_join, topk, toxicity,
                       warc)

WORDS = [a + b for a in ("ba", "do", "fi", "gu", "le") for b in ("ra", "ko", "ti", "mu", "ne", "so")]
ODD_TEXTS = [None, "", " \t\n", "one", "two words", "<|endoftext|> Don't", "É́ 漢字 😀 ½", "x " * 30_000]


def _text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def _docs(spark, texts):
    """Documents with ids from 0, repeated rows and columns whose names could clash."""
    rows = [(i, t, i % 3, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, component string")


def _empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words,similarity", [(3, 0.9), (5, 0.8), (1, 1.0)])
def test_near_duplicates_match_brute_force(spark, words, similarity):
    rng = random.Random(1)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = _text(rng, rng.randrange(5, 120)).split()
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randrange(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [_shingles(t, words) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b) - 1e-9 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = shingle_join.near_duplicate_groups(_docs(spark, texts), words, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = shingle_join.keep_one_per_group(_docs(spark, texts), words, similarity)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert kept.columns == ["doc_id", "text", "score", "component"]


def test_large_family_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "UNIT_SHINGLES", 300)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 60)]
    found = shingle_join.near_duplicate_groups(_docs(spark, texts), 3, 0.8)
    assert {r.component_id for r in found.collect()} == {0}


def test_bpe_equals_the_library_and_decodes(spark):
    path = bpe.vocabulary_file()
    library, own = Tokenizer.from_file(path), bpe.load(path)
    rng = random.Random(2)
    letters = list("abtheTHE' \n\t\x1c\x85Σςéİ1½漢😀.,!<>|") + ["'s", "<|startoftext|>"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(letters, k=25)) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)).decode() == library.decode(ids, skip_special_tokens=False)
    rows = {r.doc_id: r for r in bpe.encode_and_decode(_docs(spark, ODD_TEXTS), path).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[0].n_tokens == 0
    assert bpe.encode_and_decode(_empty(spark), path).count() == 0


def test_packing_places_every_token_once(spark):
    path = bpe.vocabulary_file()
    docs = _docs(spark, ODD_TEXTS + ["a b c"] * 40)
    rows = packing.pack_documents(docs, path, 64, 1).toPandas().sort_values(["sequence_id", "offset"])
    groups = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == groups.cumsum() - rows["length"]).all() and groups.sum().max() <= 64
    library = Tokenizer.from_file(path)
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = rows[rows.doc_id == doc_id].sort_values("piece")
        assert own["start"].tolist() == list(range(0, len(ids), 64))
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[i:i + 64].tobytes()) for i in range(0, len(ids), 64)]
    assert packing.pack_documents(_empty(spark), path, 64, 1).count() == 0


def test_token_ids_of_cached_words_equal_the_library():
    path = bpe.vocabulary_file()
    library, own = Tokenizer.from_file(path), packing.TokenIds(path)
    assert own.pieces_apart
    rng = random.Random(9)
    for _ in range(3000):
        text = "".join(rng.choices(list("abtheTHE' \n.,!<>|#$*-_éÉ\u0301½1") + ["'s", "n't", "<|endoftext|>"], k=20))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_plan_uses_the_histogram_with_few_gaps():
    lengths = np.minimum(4096, np.random.default_rng(3).lognormal(6.5, 1, 20_000).astype(int) + 1)
    histogram = np.bincount(lengths, minlength=4097)
    used, sequences = np.zeros(4097, int), 0
    for held, n in packing.plan_sequences(histogram):
        assert sum(length * k for length, k in held) <= 4096
        sequences += n
        for length, k in held:
            used[length] += k * n
    assert (used == histogram).all() and sequences <= 1.005 * lengths.sum() / 4096 + 1
    assert packing.fit_patterns(np.bincount([3, 3, 5, 5, 8, 8], minlength=9)[:9])


def test_fingerprints_and_edited_texts(spark):
    rng = random.Random(4)
    texts = [t or "" for t in ODD_TEXTS[:-1]] + [_text(rng, 200)] * 2 + [_text(rng, n) for n in range(1, 40)]
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text) and 0 <= rows[i].near_edited <= 1
        assert (rows[i].near_next == 1) == (text == texts[(i + 1) % len(texts)])
    a = fingerprints.PrefixHashes("the quick brown fox")
    assert a.common_extension(4, fingerprints.PrefixHashes("a quick brown dog"), 2) == len("quick brown ")
    assert fingerprints.edited_fingerprints(_empty(spark)).count() == 0


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    pages = [(7, "http://a.example/", "<p>é</p>"), (3, None, "<p>é</p>"), (5, "u", None), (9, "u", ""),
             (None, "u", "x"), (11, "u", "long " * 5000)]
    rows = warc.archived_records(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    expected = {}
    for page_id, _, page in pages:
        data = (page or "").encode()
        first = {7: 3, 9: 5}.get(page_id)
        expected[page_id] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                             "revisit" if first else "response", first)
    assert {r[0]: tuple(r)[1:] for r in rows} == expected


def test_main_text_without_template(spark):
    page = ("<html><body><div class='top'>Our site says hello</div><nav><a>Menu</a></nav>{0}"
            "<div id='comments'><p>First!</p></div><script>var a='</p>'</script></body></html>")
    rows = [(i, f"http://h.example/{i}", page.format(f"<p>Text  <b>n</b>o {i} &amp; more<p>Second {i}")) for i in range(9)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://h.example/a",
             page.format("<article><h1>T</h1><p>Body</p></article>"))]
    found = html_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {i: f"Text no {i} & more\nSecond {i}" for i in range(9)} | {20: "", 21: "", 22: "T\nBody"}


def test_template_on_a_small_share_of_a_large_host(spark):
    page = "<html><body><div>{0}</div><div><p>Own {1}</p>{2}<p>More {1}</p></div><p>{3}</p></body></html>"
    rows = [(i, f"http://h.example/{i}", page.format(*(("Our site", i, "<p>Quoted</p>", "All rights") if i < 6 else
                                                       (f"Top {i}", i, "", f"End {i}")))) for i in range(60)]
    found = html_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {i: f"Own {i}\nQuoted\nMore {i}" if i < 6 else f"Top {i}\nOwn {i}\nMore {i}\nEnd {i}"
                     for i in range(60)}


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.3, (300, 12)).round(1)
    vectors[50:90] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(400, None), (420, [float("nan")] * 12), (440, [None] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = {}
    for r in topk.nearest_by_inner_product(df, "vec_id", "v", F.col("vec_id") % 20 == 0, 7).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * vectors).astype(int)
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:7]
        assert found.pop(q) == [(i, scores[i]) for i in best]
    assert not found


def test_log_probabilities_are_normalised_and_beat_single_words(spark):
    rng = random.Random(6)
    texts = list(ODD_TEXTS[:-1])
    for _ in range(300):
        words = [rng.choice(WORDS)]
        while len(words) < 30:
            words.append(WORDS[(WORDS.index(words[-1]) * 7 + rng.randrange(3)) % len(WORDS)])
        texts.append(" ".join(words))
    held = F.col("doc_id") % 5 == 2
    rows = {r.doc_id: r for r in katz.log_probabilities(_docs(spark, texts), held).collect()}
    unseen = [r for r in rows.values() if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) > -math.inf
    assert rows[0].n_tokens == rows[1].n_tokens == 1 and len(rows) == len(texts)
    assert katz.log_probabilities(_empty(spark), held).count() == 0


def _expected_scores(texts, held, longest):
    """The backoff model by its definition, with counts in dictionaries."""
    tokens = [["", *(t or "").lower().split(), ""] for t in texts]
    counts = [Counter(tuple(t[i - k + 1:i + 1]) for t, h in zip(tokens, held) if not h
                      for i in range(max(1, k - 1), len(t))) for k in range(1, longest + 1)]
    levels = [(katz.WordModel if k == 0 else katz.Discounts)(
        np.array([sum(n == r for n in c.values()) for r in range(1, katz.CUT + 2)]), sum(c.values()))
        for k, c in enumerate(counts)]

    @functools.cache
    def probability(words):
        k = len(words) - 1
        if not k:
            return float(levels[0].probability(np.array([counts[0][words]]))[0])
        after = {w[-1]: n for w, n in counts[k].items() if w[:-1] == words[:-1]}
        total = sum(after.values())
        if words[-1] in after:
            return float(levels[k].kept(np.array([after[words[-1]]]))[0]) / (total + 1)
        left = 1 + sum(n - float(levels[k].kept(np.array([n]))[0]) for n in after.values())
        seen = sum(probability((*words[1:-1], w)) for w in after)
        return probability(words[1:]) * (left / (total + 1) / (1 - seen) if total else 1)
    return [sum(math.log10(probability(tuple(t[max(0, i - longest + 1):i + 1]))) for i in range(1, len(t)))
            for t in tokens]


@pytest.mark.parametrize("longest", [2, 3])
def test_log_probabilities_match_the_definition(spark, longest):
    rng = random.Random(16)
    texts = [None, "", "one", *(_text(rng, rng.randrange(1, 12)) for _ in range(60))]
    found = katz.log_probabilities(_docs(spark, texts).repartition(3), F.col("doc_id") % 5 == 2, longest).collect()
    expected = _expected_scores(texts, [i % 5 == 2 for i in range(len(texts))], longest)
    found = sorted(found)
    assert [r.score for r in found] == pytest.approx(expected, rel=1e-11)
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    known = Counter(w for i, t in enumerate(tokens) if i % 5 != 2 for w in t)
    total = sum(known.values())
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [
        (len(t), sum(w in known for w in t), total) for t in tokens]
    assert [r.base_score for r in found] == pytest.approx(
        [sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in t) for t in tokens], rel=1e-11)


def test_pairs_after_a_frequent_word_spread_over_partitions(spark):
    docs = _docs(spark, [" ".join(f"the w{i}" for i in range(400))]).withColumn("held_out", F.lit(False))
    batch = katz.corpus_blocks(docs.select("doc_id", "text", "held_out")).toArrow().to_batches()[0]
    block = katz.Block({name: batch.column(name)[0] for name in batch.schema.names})
    pairs = block.sequences(2)[1]
    the = np.bincount(pairs.history).argmax()
    partition = np.searchsorted(katz.partition_bounds(pairs.keys, 8), np.flatnonzero(pairs.history == the), "right")
    assert len(partition) == 400 and np.bincount(partition).max() < 100


def test_sums_of_a_frequent_history_are_exact():
    ask = [katz._requests(SimpleNamespace(name=name), 1, np.array([5, 9], np.uint64), freed=np.array([2e9, 0.5]),
                          likely=np.array([0.499999999, 0]), asks=np.array([name == 1, 0], np.uint8)) for name in (1, 2)]
    answers = katz._unpacked(katz.add_histories(pa.Table.from_batches(ask)).slice(0, 2).column("weight"), np.float64)
    assert [len(a) for a in answers] == [1, 0]
    assert answers[0][0] == pytest.approx((4e9 + 1) / (1 - 0.999999998), rel=1e-7)


def test_backoff_weights_make_the_sum_one():
    counts = np.array([0, 0, 1, 2, 9, 30])
    words = katz.WordModel(np.bincount(counts[counts > 0], minlength=7)[1:7], int(counts.sum()))
    single = np.r_[words.probability(counts[counts > 0]), words.probability(np.zeros(1, int))]
    assert single.sum() == pytest.approx(1)
    after = np.array([0, 3, 1, 0, 0])
    pairs = katz.Discounts(np.array([5, 3, 2, 1, 1, 1]), 40)
    weight = (1 + (after - pairs.kept(after)).sum()) / 5 / (1 - single[after > 0].sum())
    logs = katz.log_probability(after, np.full(5, 4), np.full(5, weight), single, pairs)
    assert (10 ** logs).sum() == pytest.approx(1)


def test_languages_held_out(spark):
    rng = random.Random(7)
    parts = {"aa": ["bla", "kor", "tim"], "bb": ["été", "ouj", "ven"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(9)), lang)
            for i, lang in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !?", "bb"), (902, "ouj", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.train(docs.where("doc_id < 200"))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und" and not found[901].accepted
    nothing = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_copies_of_a_text_do_not_fill_the_language_sample(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 40)
    rows = [(i, WORDS[i % 8] * 3, f"l{i % 8}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert len(language_id.train(docs).languages) > 5


def test_toxicity_held_out(spark):
    rng = random.Random(8)
    rows = [(i, _text(rng, 40) + (f" you {rng.choice(['zonkhead', 'zonkface'])} " if i % 4 == 0 else " ") + _text(rng, 40))
            for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(900, 1), (None, 1), (5, None)],
                                   "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((found[i] >= 0.3) == (i % 4 == 0) for i in range(400)) and found[900] == found[901] < 0.3
    nothing = toxicity.train(docs, labels.limit(0))
    assert len({r.score for r in toxicity.score(docs, nothing).collect()}) == 1


def test_pipeline_keeps_columns_and_survives_odd_rows(spark):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
