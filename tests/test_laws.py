"""Laws the jobs promise, checked on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.plans import athletes, catalogue, quality
from tally.sources import tables
from tally.sources.sinks import write_csv_quoted


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sample_dirs):
    return sample_dirs[request.param]


def test_gold_counts_sum_to_gold_rows(spark, folder):
    golds = athletes.golds_per_athlete_job(spark, folder).agg(F.sum("Golds")).first()[0]
    rows = athletes.results(tables.athlete_events(spark, folder)).where(F.col("Medal") == "Gold").count()
    assert golds == rows


@pytest.mark.parametrize("job,parts,total", [
    (athletes.medal_tally_per_games_job, ["Golds", "Silvers", "Bronzes"], "Total"),
    (athletes.medal_table_per_noc_games_job, ["golds", "silvers", "bronzes"], "total"),
    (athletes.medal_table_per_region_job, ["golds", "silvers", "bronzes"], "total"),
    (athletes.team_event_medals_job, ["golds", "silvers", "bronzes"], "total"),
])
def test_totals_are_the_sum_of_their_parts(spark, folder, job, parts, total):
    df = job(spark, folder)
    assert df.where(F.col(parts[0]) + F.col(parts[1]) + F.col(parts[2]) != F.col(total)).count() == 0


def test_unlimited_rating_counts_sum_to_documents(spark, folder):
    docs = tables.title_docs(spark, folder)
    counted = catalogue.rating_distribution(docs, limit=None).agg(F.sum("count")).first()[0]
    assert counted == docs.count()


def test_release_year_type_titles_sum_to_distinct_titles(spark, folder):
    docs = tables.title_docs(spark, folder)
    counted = catalogue.titles_per_release_year_type(docs).agg(F.sum("titles")).first()[0]
    assert counted == docs.select("show_id").distinct().count()


def test_conversion_and_quarantine_account_for_every_export_row(spark, folder):
    raw = tables.raw_titles(spark, folder)
    converted = catalogue.titles_to_documents(raw).count()
    rejected = catalogue.raw_titles_quarantine(raw).count()
    assert converted + rejected == raw.count()


def test_unmatched_codes_are_what_the_lookup_join_drops(spark, folder):
    events = athletes.results(tables.athlete_events(spark, folder))
    noc = tables.noc_regions(spark, folder)
    dropped = events.count() - events.join(noc.select("NOC"), "NOC").count()
    entries = quality.unmatched_noc_codes(events, noc).agg(F.sum("entries")).first()[0] or 0
    assert entries == dropped


def test_ingest_keeps_every_non_header_row(spark, folder, tmp_path):
    raw = tables.athlete_events(spark, folder)
    write_csv_quoted(raw, str(tmp_path / "landing"))
    table = quality.ingest_athlete_csv(spark, str(tmp_path / "landing"), str(tmp_path / "table"))
    headers = raw.where(F.col("ID") == "ID").count()
    assert table.count() == raw.count() - headers
    assert table.where(F.col("ID") == "ID").count() == 0


def test_upsert_is_idempotent(spark, folder):
    raw = tables.raw_titles(spark, folder)
    once = catalogue.upsert_title_documents(raw)
    twice = catalogue.upsert_title_documents(raw, existing=once)
    key = ["show_id", "exported_at"]
    assert sorted(map(tuple, once.select(*key).collect())) == sorted(map(tuple, twice.select(*key).collect()))
