"""Streams give the batch answer for any batching, with a restart in the middle.

Rows land as small Parquet files, one per arrival window; each stream runs
over the first files, stops, and resumes from its checkpoint after the rest
have landed.  The made-up rows include repeats, re-sends with a later arrival
time, late rows and header lines.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

import pytest

from tally.plans import athletes, catalogue
from tally.sources.schemas import LANDED_ATHLETE_EVENT_SCHEMA, RAW_TITLE_EXPORT_SCHEMA
from tally.streaming import incremental_load, medal_tally, title_documents
from tests.conftest import as_bag

T0 = datetime(2025, 1, 1)


def _athlete_rows():
    rows = [("ID", "Name", "Sex", None, None, None, "Team", "NOC", "Games", None, "Season", "City",
             "Sport", "Event", "Medal", T0)]
    medals = ["Gold", "Silver", "Bronze", "NA", None]
    for i in range(60):
        rows.append((str(i % 17), f"P{i % 17}", "F" if i % 2 else "M", None if i % 7 == 0 else 20 + i % 5,
                     None, 60.0, "T", f"N{i % 4}", f"{2000 + 4 * (i % 3)} Summer", 2000 + 4 * (i % 3),
                     "Summer", "C", "S", f"E{i % 6}", medals[i % 5], T0 + timedelta(days=i)))
    rows += [r[:-1] + (r[-1] + timedelta(days=300),) for r in rows[5:15]]
    rows += rows[20:25]
    return rows


def _land(spark, rows, schema, time_index, landing, windows, prefix="arrival"):
    ordered = sorted(rows, key=lambda r: r[time_index])
    size = -(-len(ordered) // windows)
    paths = []
    for w in range(windows):
        part = ordered[w * size:(w + 1) * size]
        if part:
            path = f"{landing}/{prefix}-{w:04d}"
            spark.createDataFrame(part, schema).coalesce(1).write.parquet(path)
            paths.append(path)
    return paths


@pytest.fixture()
def base(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


@pytest.mark.parametrize("windows", [3, 7])
def test_medal_tally_stream_equals_batch(spark, base, windows):
    rows = _athlete_rows()
    half = sorted(rows, key=lambda r: r[-1])
    cut = len(half) // 2

    def run():
        stream = medal_tally.landed_athlete_stream(spark, f"{base}/landing/*", max_files_per_trigger=1)
        medal_tally.start_medal_tally_stream(stream, f"{base}/table", f"{base}/ck").awaitTermination()

    _land(spark, half[:cut], LANDED_ATHLETE_EVENT_SCHEMA, -1, f"{base}/landing", windows, "a")
    run()
    _land(spark, half[cut:], LANDED_ATHLETE_EVENT_SCHEMA, -1, f"{base}/landing", windows, "b")
    run()
    got = medal_tally.read_medal_table(spark, f"{base}/table")
    want = athletes.medal_table_per_noc_games(spark.createDataFrame(rows, LANDED_ATHLETE_EVENT_SCHEMA))
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_incremental_load_equals_batch_cleaning(spark, base):
    rows = _athlete_rows()
    ordered = sorted(rows, key=lambda r: r[-1])
    for i, chunk in enumerate([ordered[:10], ordered[10:50], ordered[50:]]):
        _land(spark, chunk, LANDED_ATHLETE_EVENT_SCHEMA, -1, f"{base}/landing", 2, f"c{i}")
        stream = medal_tally.landed_athlete_stream(spark, f"{base}/landing/*", max_files_per_trigger=1)
        incremental_load.start_incremental_athlete_load(
            stream, f"{base}/table", f"{base}/ck").awaitTermination()
    got = incremental_load.read_cleaned_table(spark, f"{base}/table")
    want = athletes.clean_athlete_events(spark.createDataFrame(rows, LANDED_ATHLETE_EVENT_SCHEMA))
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_incremental_load_keeps_no_copy_of_the_table_as_state(spark, base):
    rows = _athlete_rows()
    _land(spark, rows, LANDED_ATHLETE_EVENT_SCHEMA, -1, f"{base}/landing", 2)
    stream = medal_tally.landed_athlete_stream(spark, f"{base}/landing/*", max_files_per_trigger=1)
    query = incremental_load.start_incremental_athlete_load(stream, f"{base}/table", f"{base}/ck")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    # a batch repeated after a failure finds its own rows in the table and still gives them all
    last = spark.createDataFrame(sorted(rows, key=lambda r: r[-1])[-(len(rows) // 2):], LANDED_ATHLETE_EVENT_SCHEMA)
    before = incremental_load.read_log(spark, f"{base}/table").where("batch_id = 1").drop("batch_id")
    assert before.count() and as_bag(incremental_load.new_rows(last, 1, f"{base}/table").collect()) == as_bag(before.collect())


def test_title_documents_stream_equals_upsert(spark, base):
    rows = []
    for i in range(30):
        show = str(i % 9) if i % 11 else f"x{i}"
        rows.append((show, "Movie", f"title {i}", "", "A, B", "", "", "2001" if i % 13 else "unknown",
                     f"R{i}", "90 min", "g", "", T0 + timedelta(days=i)))
    rows += rows[:4]
    ordered = sorted(rows, key=lambda r: r[-1])

    def run():
        stream = title_documents.export_stream(spark, f"{base}/landing/*", max_files_per_trigger=1)
        title_documents.start_title_documents_stream(
            stream, f"{base}/table", f"{base}/quarantine", f"{base}/ck").awaitTermination()

    _land(spark, ordered[:15], RAW_TITLE_EXPORT_SCHEMA, -1, f"{base}/landing", 3, "a")
    run()
    _land(spark, ordered[15:], RAW_TITLE_EXPORT_SCHEMA, -1, f"{base}/landing", 4, "b")
    run()
    exports = spark.createDataFrame(rows, RAW_TITLE_EXPORT_SCHEMA)
    got = title_documents.read_title_documents(spark, f"{base}/table")
    assert as_bag(got.collect()) == as_bag(catalogue.upsert_title_documents(exports).collect())
    quarantined = title_documents.read_quarantine(spark, f"{base}/quarantine")
    assert as_bag(quarantined.collect()) == as_bag(catalogue.raw_titles_quarantine(exports).collect())
