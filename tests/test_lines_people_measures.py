"""Result lines, people and body measures against plain Python versions of their definitions.

All lines, titles and athletes here are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.plans import measures, people, profile, result_lines
from tally.sources import tables
from tally.sources.schemas import ATHLETE_COLUMNS, LANDED_ATHLETE_EVENT_SCHEMA, TITLE_DOCUMENT_SCHEMA
from tests.conftest import as_bag

LINES = "line_id long, file_name string, line_number long, line string, landed_at timestamp_ntz"
NOW = datetime(2025, 1, 1)


# ---------------------------------------------------------------------- lines

def _read(line):
    """Fields of a line read one character after the other, or None where quotes are wrong."""
    line = (line or "").removeprefix("﻿").removesuffix("\r")
    fields, i = [], 0
    while True:
        text = ""
        if line[i:i + 1] == '"':
            i += 1
            while True:
                if i >= len(line):
                    return None
                if line[i] == '"' and line[i + 1:i + 2] == '"':
                    text, i = text + '"', i + 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    text, i = text + line[i], i + 1
            if i < len(line) and line[i] != ",":
                return None
        else:
            while i < len(line) and line[i] != ",":
                text, i = text + line[i], i + 1
        fields.append(text)
        if i >= len(line):
            return fields
        i += 1


def _reason(line):
    fields = _read(line)
    if fields is None:
        return "bad_quotes"
    return "field_count" if len(fields) != 15 else "header" if fields[0] == "ID" else None


def _parse(spark, lines):
    rows = [(i, "f.csv", i + 1, line, NOW) for i, line in enumerate(lines)]
    return result_lines.parse_result_lines(spark.createDataFrame(rows, LINES)).orderBy("line_id").collect()


def test_lines_are_split_as_by_a_reader_of_single_characters(spark):
    rng = random.Random(4)
    pieces = ["", "a", "ID", '"a"', '"a,b"', '"a""b"', 'a"b', '""', '"a', '"a"b', ' "a"', '""""', '"""', "é﻿", "\r", "NA"]
    lines = [",".join(rng.choices(pieces[:9] if rng.random() < 0.6 else pieces, k=rng.choice([15, 15, 15, 14, 1])))
             for _ in range(1500)]
    lines += [None, "", "﻿", "﻿ID" + "," * 14, "﻿﻿ID" + "," * 14, "," * 14 + "\r", "," * 14 + "\r\r",
              '"' + 'x""' * 200_000 + '"' + "," * 14, '"' + 'x""' * 200_000 + "," * 14, "," * 300_000]
    texts = [ATHLETE_COLUMNS.index(c) for c in ("ID", "Name", "Sex", "Team", "Event", "Medal")]
    for line, row in zip(lines, _parse(spark, lines), strict=True):
        assert row.reason == _reason(line)
        own = None if row.reason else _read(line)
        assert [row[ATHLETE_COLUMNS[i]] for i in texts] == [own and own[i] for i in texts]


def test_numbers_of_lines(spark):
    def line(age, height, weight="70.5", year="2000"):
        return f"1,A,F,{age},{height},{weight},T,AAA,2000 Summer,{year},Summer,C,S,E,NA"

    rows = _parse(spark, [line("20", "180"), line("+20", "-1.5"), line("NA", ""), line("20.0", '"180,0"'), line("2147483648", "180 ?"),
                          line(" 20", "1e3", "NaN", "-"), line("٣", ".5", "5.", "")])
    assert [(r.Age, r.Height, r.Weight, r.Year, r.unparsed) for r in rows] == [
        (20, 180.0, 70.5, 2000, []), (20, -1.5, 70.5, 2000, []), (None, None, 70.5, 2000, []),
        (None, None, 70.5, 2000, ["Age", "Height"]), (None, None, 70.5, 2000, ["Age", "Height"]),
        (None, None, None, None, ["Age", "Height", "Weight", "Year"]), (None, None, None, None, ["Age", "Height", "Weight"])]


def test_every_line_is_loaded_or_quarantined(spark, sample_dirs, tmp_path):
    lines = tables.result_lines(spark, sample_dirs["sf0.01"])
    results, rejected = str(tmp_path / "results"), str(tmp_path / "rejected")
    result_lines.load_result_lines(lines, results, rejected)
    trace = result_lines.TRACE_COLUMNS
    found = spark.read.parquet(results).select(*trace).unionByName(spark.read.parquet(rejected).select(*trace))
    assert as_bag(found.collect()) == as_bag(lines.select(*trace).collect())
    kept = spark.read.parquet(rejected)
    assert as_bag(kept.select("line_id", "line").collect()) == as_bag(
        lines.join(kept.select("line_id"), "line_id").select("line_id", "line").collect())
    assert {r.reason for r in kept.select("reason").distinct().collect()} >= {"header", "field_count"}
    together = result_lines.loaded_lines(spark, results, rejected)
    assert together.where("reason IS NOT NULL AND (ID IS NOT NULL OR unparsed <> array())").isEmpty()


# --------------------------------------------------------------------- people

def _titles(spark, casts):
    """Titles of (director, cast) lists; the first is stored twice."""
    rows = [(i, "Movie", f"T{i}", director, cast, [], "", 2000, "", "", [], "") for i, (director, cast) in enumerate(casts)]
    return spark.createDataFrame(rows + rows[:1], TITLE_DOCUMENT_SCHEMA)


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    wrong = [i for i in range(len(a)) if len(a) == len(b) and a[i] != b[i]]
    return len(a) == len(b) and (len(wrong) < 2 or len(wrong) == 2 and wrong[1] == wrong[0] + 1
                                 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])


def test_name_variants_against_all_pairs(spark):
    rng = random.Random(7)
    names = ["".join(rng.choices("aAbé \U0001F600", k=rng.randint(1, 5))) for _ in range(260)] + ["", None, "  ", "a b"]
    casts = [(rng.choices(names, k=2), rng.choices(names, k=rng.randint(0, 6))) for _ in range(200)] + [(None, None), ([], None)]
    titles = [{n for n in (d or []) + (c or []) if n and n.strip()} for d, c in casts]
    count = {n: sum(n in t for t in titles) for n in set().union(*titles)}
    form = {n: " ".join(n.lower().split()) for n in count}
    expected = [(a, b, count[a], count[b], sum(a in t and b in t for t in titles))
                for a in count for b in count if a < b and _one_edit(form[a], form[b])]
    assert len(expected) > 500
    assert as_bag(people.credit_name_variants(_titles(spark, casts)).collect()) == as_bag(expected)


def _influence(titles, follow=0.85):
    """The shares of an endless walk, from the matrix of all pairs."""
    names = sorted(set().union(*titles))
    credit = np.array([[n in t for n in names] for t in titles], float)
    weight = credit.T @ credit
    np.fill_diagonal(weight, 0)
    links, n = weight.sum(1), len(names)
    jump = np.full((n, n), 1 / n)
    walk = np.where(links[:, None] > 0, follow * weight / np.maximum(links, 1)[:, None] + (1 - follow) * jump, jump)
    share = np.full(n, 1 / n)
    for _ in range(400):
        share = share @ walk
    return dict(zip(names, share))


def test_influence_against_the_walk_over_all_pairs(spark):
    rng = random.Random(3)
    names = [f"P{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    casts = [(rng.choices(names, weights, k=1), rng.choices(names, weights, k=rng.randint(0, 5)) + ["", None]) for _ in range(90)]
    casts += [(["hub"], ["hub", f"leaf{i}"]) for i in range(40)] + [(None, ["alone"]), (["alone too"], None), (None, None)]
    titles = [{n for n in (d or []) + (c or []) if n} for d, c in casts]
    expected = _influence([t for t in titles if t])
    rows = people.people_influence(_titles(spark, casts)).collect()
    assert {r.name: r.influence for r in rows} == {n: pytest.approx(s, rel=1e-3) for n, s in expected.items()}
    assert {r.name: r.titles for r in rows} == {n: sum(n in t for t in titles) for n in expected}
    assert sum(r.influence for r in rows) == pytest.approx(1)


def test_rounds_of_influence_leave_the_credits_in_place(spark, monkeypatch):
    plans, stored = [], people.stored

    def watched(df, purpose):
        if purpose == "influence":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, purpose)

    monkeypatch.setattr(people, "stored", watched)
    assert people.people_influence(_titles(spark, [(["A"], ["B", "C"]), (["B"], ["D"])] * 1000)).count() == 4
    rounds = plans[1:-1]
    assert rounds and all("hashpartitioning(show_id" not in p.split("InMemoryRelation")[0] for p in rounds)


def test_people_of_no_titles_and_of_titles_with_one_name(spark):
    none = _titles(spark, [(None, None)])
    assert people.people_influence(none).isEmpty() and people.credit_name_variants(none).isEmpty()
    alone = people.people_influence(_titles(spark, [(["A"], ["A"]), (["B"], [])])).collect()
    assert as_bag(alone) == [("A", 1, 0.5), ("B", 1, 0.5)]


# ------------------------------------------------------------------- measures

def _athletes(spark, n, change=None):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        sex = rng.choice("MF")
        weight = rng.gauss(75 if sex == "M" else 60, 8)
        height = 100 + weight + rng.gauss(0, 4)
        row = [str(i), "A", sex, 20, height if rng.random() < 0.8 else None, weight if rng.random() < 0.8 else None,
               "T", "AAA", "2000 Summer", 2000, "Summer", "C", rng.choice(["Rowing", "Judo"]), "E", "NA", NOW]
        rows += [tuple(row), tuple(row[:4] + [rng.choice([0.0, -1.0, float("nan"), float("inf"), None])] + row[5:])]
    rows = [r if r[0] != change else (*r[:4], 500.0, *r[5:]) for r in rows]
    return spark.createDataFrame(rows + [("ID", *rows[0][1:])], LANDED_ATHLETE_EVENT_SCHEMA)


def test_estimates_beat_the_average_and_ignore_the_own_value(spark):
    events = _athletes(spark, 3000)
    found = {r.ID: r for r in measures.body_measure_estimates(events).collect()}
    assert len(found) == 3000
    assert all(0 < r.height_estimate < 400 and 0 < r.weight_estimate < 400 for r in found.values())
    for r in measures.estimate_errors(spark.createDataFrame(list(found.values()))).collect():
        assert r.athletes > 2000 and r.estimate_error < 0.7 * r.average_error
    changed = {r.ID: r for r in measures.body_measure_estimates(_athletes(spark, 3000, change="17")).collect()}
    assert changed["17"].height_known == 500 and changed["17"].height_estimate == found["17"].height_estimate


def test_filled_rows_are_marked(spark):
    events = _athletes(spark, 400)
    filled = measures.fill_body_measures(events, measures.body_measure_estimates(events))
    assert filled.count() == 800
    assert filled.where("Height IS NULL OR NOT Height > 0 OR isnan(Height) OR Height = double('inf')").isEmpty()
    unknown = measures.known_measures(events).where("height_known IS NULL").count()
    assert filled.where("height_estimated").count() == 2 * unknown > 0


def test_measures_of_few_or_no_athletes(spark):
    events = _athletes(spark, 3).withColumn("Height", F.lit(None).cast("double"))
    assert all(r.height_estimate is None for r in measures.body_measure_estimates(events).collect())
    assert measures.body_measure_estimates(events.limit(0)).isEmpty()


# -------------------------------------------------------------------- profile

def test_profile_of_odd_values_and_of_an_empty_table(spark):
    df = spark.createDataFrame([(0.0, [None], ""), (-0.0, [None], "NA"), (float("nan"), [], "NA"), (float("nan"), None, None),
                                (None, [""], "na")], "`a.b` double, l array<string>, s string")
    assert as_bag(profile.source_profile({"t": df, "none": df.select("s").limit(0)}).collect()) == as_bag([
        ("t", "a.b", 5, 1, 0, 0, 0, 2, 2), ("t", "l", 5, 1, 0, 0, 1, 3, 2), ("t", "s", 5, 1, 1, 2, 0, 3, 2),
        ("none", "s", 0, 0, 0, 0, 0, 0, 0)])
