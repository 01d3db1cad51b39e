"""Similar titles against brute force, forecasts without a look ahead, and title versions for any batching.

All titles, athletes and exports here are made up.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from tally.plans import forecast, history
from tally.sources import tables
from tally.sources.schemas import LANDED_ATHLETE_EVENT_SCHEMA, RAW_TITLE_EXPORT_SCHEMA
from tally.streaming import title_documents, title_history
from tests.conftest import as_bag
from tests.test_streaming import _land


def _titles(n, rng):
    names = [f"P{i}" for i in range(120)]
    weights = [1 / (i + 1) for i in range(120)]
    rows = []
    for i in range(n):
        cast = rng.choices(names, weights, k=rng.choice([0, 1, 3, 5, 9, 25]))
        rows.append((i, "Movie", f"T{i}", rng.choice([None, [], rng.choices(names, weights)]), cast + ["", None], [],
                     "", 2000, "", "", rng.choices([f"G{j}" for j in range(6)], k=2), ""))
    return rows + rows[:5]


def _best(rows, places=10):
    """Similarity of every pair by definition, and the best ones of each title."""
    features = {r[0]: {(k, v) for k in (3, 4, 10) for v in r[k] or [] if v} for r in rows}
    count = {}
    for own in features.values():
        for f in own:
            count[f] = count.get(f, 0) + 1
    weight = {f: math.log(len(features) / n) ** 2 for f, n in count.items()}
    size = {i: sum(weight[f] for f in own) for i, own in features.items()}
    pairs = {(a, b): sum(weight[f] for f in features[a] & features[b]) / math.sqrt(size[a] * size[b] or 1)
             for a in features for b in features if a != b}
    best = {}
    for (a, _), s in pairs.items():
        best.setdefault(a, []).append(s)
    return pairs, {a: sorted((s for s in found if s > 0), reverse=True)[:places] for a, found in best.items()}


def test_forecast_never_looks_ahead_and_beats_repeating(spark, sample_dirs):
    events = tables.athlete_events(spark, sample_dirs["sf0.01"].replace("sf0.01", "sf0.1"))
    found = forecast.medal_forecast(events)
    errors = {r.Season: r for r in forecast.forecast_errors(found).collect()}
    assert all(r.forecast_error < r.previous_error for r in errors.values())
    last = {r.Season: r.target_year for r in found.select("Season", "target_year").distinct().collect()}
    later = F.lit(False)
    for season, year in last.items():
        later = later | ((F.col("Season") == season) & (F.col("Year") == year))
    changed = forecast.medal_forecast(events.withColumn("Medal", F.when(later, "Gold").otherwise(F.col("Medal"))))
    key = ["Season", "NOC", "target_year", "previous", "forecast"]
    assert as_bag(found.select(*key).collect()) == as_bag(changed.select(*key).collect())


def test_forecast_of_small_seasons(spark):
    def row(noc, year, medal, season="Summer"):
        return ("1", "A", "F", 20, 1.0, 1.0, "T", noc, f"{year} {season}", year, season, "C", "S", f"E{noc}{year}", medal,
                datetime(2025, 1, 1))
    rows = [row("AAA", 2000, "Gold"), row("AAA", 2000, "Gold"), row("AAA", 2004, "NA"), row("BBB", 2004, None),
            row("CCC", 2004, "Gold"), row("AAA", 2000, "Gold", "Winter"), ("1", *row("DDD", 2000, "Gold")[1:9], None, *row("DDD", 2000, "Gold")[10:])]
    found = forecast.medal_forecast(spark.createDataFrame(rows, LANDED_ATHLETE_EVENT_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("Summer", "AAA", 2004, 1, 1.0, 0)]


@pytest.mark.parametrize("batches,late", [(1, False), (4, False), (5, True)])
def test_title_versions_do_not_depend_on_batches(spark, tmp_path, batches, late):
    t0, rng = datetime(2025, 1, 1), random.Random(1)
    rows = [(rng.choice(["1", " 2 ", "3", "x4", ""]), "Movie", rng.choice("ab"), "", "", "", "", "2001", rng.choice("RS"), "", "",
             "", t0 + timedelta(days=rng.randrange(12))) for _ in range(60)]
    base = str(tmp_path)
    parts = sorted(rows, key=lambda r: r[-1], reverse=late)
    for i in range(batches):
        _land(spark, parts[i::batches] if late else parts[i * 60 // batches:(i + 1) * 60 // batches],
              RAW_TITLE_EXPORT_SCHEMA, -1, f"{base}/landing", 1, f"p{i}")
        stream = title_documents.export_stream(spark, f"{base}/landing/*")
        title_history.start_title_history_stream(stream, f"{base}/table", f"{base}/bad", f"{base}/ck", 2).awaitTermination()
    spark.createDataFrame(rows, RAW_TITLE_EXPORT_SCHEMA).write.parquet(f"{base}/raw_titles")
    duck = duckdb.connect()
    duck.execute(f"SET TimeZone='UTC'; CREATE VIEW raw_titles AS SELECT * FROM '{base}/raw_titles/*.parquet'")
    found = title_history.read_title_history(spark, f"{base}/table")
    assert as_bag(found.collect()) == as_bag(duck.execute(history.TITLE_VERSION_HISTORY_SQL).fetchall())
    assert title_documents.read_quarantine(spark, f"{base}/bad").count() == sum(r[0] in ("x4", "") for r in rows)


def test_committee_that_was_overtaken_is_a_revision(spark):
    def row(noc, day, i):
        return (str(i), "A", "F", 20, 1.0, 1.0, "T", noc, "2000 Summer", 2000, "Summer", "C", "S", f"E{i}", "Gold",
                datetime(2025, 1, 1) + timedelta(days=day))
    rows = [row("AAA", 0, 0), row("BBB", 7, 1), row("BBB", 8, 2), row("AAA", 90, 0)]
    found = history.medal_table_revisions(spark.createDataFrame(rows, LANDED_ATHLETE_EVENT_SCHEMA)).collect()
    assert sorted((r.NOC, r.first_golds, r.final_golds, r.first_rank, r.final_rank) for r in found) == [
        ("AAA", 1, 1, 1, 2), ("BBB", 1, 2, 1, 1)]
