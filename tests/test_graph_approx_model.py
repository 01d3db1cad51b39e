"""Checks for jobs without an exact SQL statement.

Components are compared with a brute-force union-find, approximate counts and
quantiles with their exact values and error bounds, and the classifier with
held-out accuracy on rows with a planted signal.  Invented rows are made up
for the tests.
"""

from __future__ import annotations

import math
import random

import duckdb
from pyspark.sql import functions as F

from tally.operators import graph
from tally.plans import athletes, catalogue, model
from tally.session import stored
from tally.sources.schemas import LANDED_ATHLETE_EVENT_SCHEMA, TITLE_DOCUMENT_SCHEMA


def _union_find(cast_lists):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for names in cast_lists:
        names = [n for n in (names or []) if n is not None and n != ""]
        for n in names:
            parent.setdefault(n, n)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[a] = b
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _docs(spark, cast_lists):
    rows = [(i, "Movie", "t", [], c, [], "", 2000, "", "", [], "") for i, c in enumerate(cast_lists)]
    return spark.createDataFrame(rows, TITLE_DOCUMENT_SCHEMA)


def test_components_on_chains_and_singletons(spark):
    chain = [[f"n{i:03d}", f"n{i + 1:03d}"] for i in range(0, 40)]
    lists = chain[::-1] + [["solo"], ["", "x1", "x2"], ["x2", "x3"], None, [], ["y", "y"]]
    got = {r.name: (r.component, r.size) for r in catalogue.cast_collaboration_components(
        _docs(spark, lists)).collect()}
    assert got == _union_find(lists)


def test_an_ordered_chain_settles_in_few_steps(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "stored", lambda df, purpose: written.append(purpose) or stored(df, purpose))
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = graph.edge_components(chain, "a", "b").collect()
    assert len(found) == 1000 and {r.component for r in found} == {0}
    assert len(written) <= 14


def test_components_on_random_graph(spark):
    rng = random.Random(7)
    lists = [[f"a{rng.randrange(300)}" for _ in range(rng.randrange(1, 5))] for _ in range(200)]
    got = {r.name: (r.component, r.size) for r in catalogue.cast_collaboration_components(
        _docs(spark, lists)).collect()}
    assert got == _union_find(lists)


def test_components_on_sample_table(spark, sample_dirs):
    folder = sample_dirs["sf0.01"]
    lists = [r[0] for r in duckdb.sql(
        f"SELECT \"cast\" FROM read_parquet('{folder}/title_docs.parquet')").fetchall()]
    got = {r.name: (r.component, r.size)
           for r in catalogue.cast_collaboration_components_job(spark, folder).collect()}
    assert got == _union_find(lists)


def test_approx_distinct_within_bound(spark, sample_dirs):
    for folder in sample_dirs.values():
        events = athletes._events(spark, folder)
        est = athletes.approx_distinct_athletes_per_noc(events)
        exact = athletes.results(events).groupBy("NOC").agg(F.count_distinct("ID").alias("exact"))
        rows = est.join(exact, "NOC", "full").collect()
        assert rows
        for r in rows:
            assert r.athletes_est is not None and r.exact is not None
            assert abs(r.athletes_est - r.exact) <= 0.05 * r.exact


def test_approx_quantiles_within_rank_bound(spark, sample_dirs):
    folder = sample_dirs["sf0.01"]
    events = athletes._events(spark, folder)
    got = {r.Sport: r for r in athletes.approx_age_quantiles_per_sport(events).collect()}
    ages = duckdb.sql(f"""
        SELECT Sport, list(Age ORDER BY Age) FROM (
          SELECT DISTINCT ID, Games, Sport, Age FROM read_parquet('{folder}/athlete_events.parquet')
          WHERE ID IS DISTINCT FROM 'ID' AND Age IS NOT NULL) GROUP BY Sport""").fetchall()
    assert len(ages) == len(got)
    for sport, values in ages:
        n = len(values)
        r = got[sport]
        assert r.n == n
        for q, value in ((0.5, r.age_p50), (0.9, r.age_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_model_learns_planted_signal(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        sport = rng.choice(["Rowing", "Judo", "Luge"])
        height = rng.gauss(175, 10)
        wins = (sport == "Rowing" and height > 175) or rng.random() < 0.05
        rows.append((str(i), f"N{i}", rng.choice("MF"), 20 + i % 10, height, 70.0, "T", "AAA",
                     "2000 Summer", 2000, "Summer", "C", sport, f"{sport} event",
                     "Gold" if wins else "NA", None))
    events = spark.createDataFrame(rows, LANDED_ATHLETE_EVENT_SCHEMA)
    scored = model.medal_winner_model(events)
    assert scored.count() == 3000
    assert scored.groupBy("ID").agg(F.count_distinct("held_out").alias("sides")).where("sides > 1").isEmpty()
    test = scored.where("held_out").select("label", "medal_probability").collect()
    assert 400 < len(test) < 800
    pos = [r.medal_probability for r in test if r.label == 1.0]
    neg = [r.medal_probability for r in test if r.label == 0.0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) > 0.85


def test_model_scores_every_sample_entry(spark, sample_dirs):
    folder = sample_dirs["sf0.01"]
    scored = model.medal_winner_model_job(spark, folder)
    total = athletes.distinct_results(athletes._events(spark, folder)).count()
    stats = scored.agg(F.count("*"), F.min("medal_probability"), F.max("medal_probability")).first()
    assert stats[0] == total and 0.0 <= stats[1] <= stats[2] <= 1.0
