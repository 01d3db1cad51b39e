"""File-to-file jobs and the command line give the same rows as the DataFrame jobs."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from tally.__main__ import available_jobs, main
from tally.plans import athletes, catalogue, exports, quality
from tally.sources import tables
from tally.sources.readers import read_csv_by_header, read_csv_typed, read_title_documents
from tally.sources.schemas import ATHLETE_EVENT_SCHEMA, RAW_TITLE_COLUMNS
from tally.sources.sinks import write_csv_quoted, write_csv_with_header
from tally.streaming import medal_tally, title_documents
from tests.conftest import as_bag


def _land_athletes(spark, folder, tmp_path):
    landing = str(tmp_path / "landing")
    write_csv_quoted(tables.athlete_events(spark, folder), landing)
    noc_csv = str(tmp_path / "noc")
    write_csv_with_header(tables.noc_regions(spark, folder), noc_csv, single_file=True)
    return landing, noc_csv


def test_clean_and_flagship_files(spark, sample_dirs, tmp_path):
    folder = sample_dirs["odd"]
    landing, noc_csv = _land_athletes(spark, folder, tmp_path)
    exports.clean_athlete_files(spark, landing, str(tmp_path / "clean"))
    back = read_csv_typed(spark, str(tmp_path / "clean"), ATHLETE_EVENT_SCHEMA)
    assert as_bag(back.collect()) == as_bag(athletes.clean_athlete_events_job(spark, folder).collect())

    exports.top_female_teams_files(spark, landing, noc_csv, str(tmp_path / "flagship"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "flagship")).collect()]
    expected = [",".join("" if v is None else str(v) for v in r)
                for r in athletes.top_female_teams_job(spark, folder).collect()]
    assert lines == expected


def test_top_performances_file_is_ranked(spark, sample_dirs, tmp_path):
    folder = sample_dirs["sf0.01"]
    landing, _ = _land_athletes(spark, folder, tmp_path)
    exports.top_performances_files(spark, landing, str(tmp_path / "top"))
    rows = read_csv_typed(spark, str(tmp_path / "top"),
                          athletes.top_performances_job(spark, folder).schema).collect()
    assert len(rows) == 10
    assert [r["rank"] for r in rows] == sorted(r["rank"] for r in rows)


def test_validation_split_accounts_for_every_row(spark, sample_dirs, tmp_path):
    folder = sample_dirs["odd"]
    landing, noc_csv = _land_athletes(spark, folder, tmp_path)
    exports.validate_athlete_files(spark, landing, noc_csv, str(tmp_path / "valid"), str(tmp_path / "bad"))
    valid = spark.read.parquet(str(tmp_path / "valid"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    total = tables.athlete_events(spark, folder).count()
    assert valid.count() + bad.count() == total
    expected_bad = quality.athlete_event_quarantine_job(spark, folder)
    assert as_bag(bad.collect()) == as_bag(expected_bad.collect())


def test_catalogue_export_to_documents(spark, sample_dirs, tmp_path):
    folder = sample_dirs["odd"]
    export_csv = str(tmp_path / "export")
    write_csv_with_header(tables.raw_titles(spark, folder).select(*RAW_TITLE_COLUMNS), export_csv)
    exports.catalogue_export_to_documents(spark, export_csv, str(tmp_path / "docs"), str(tmp_path / "bad"))
    docs = read_title_documents(spark, str(tmp_path / "docs"))
    assert as_bag(docs.collect()) == as_bag(catalogue.titles_to_documents_job(spark, folder).collect())
    bad = spark.read.parquet(str(tmp_path / "bad"))
    expected = catalogue.raw_titles_quarantine_job(spark, folder).drop("exported_at")
    assert as_bag(bad.collect()) == as_bag(expected.collect())


def test_upsert_in_two_steps_equals_one(spark, sample_dirs, tmp_path):
    folder = sample_dirs["sf0.01"]
    raw = tables.raw_titles(spark, folder)
    cut = raw.agg(F.percentile_approx(F.col("exported_at").cast("timestamp").cast("double"), 0.5)).first()[0]
    early = raw.where(F.col("exported_at").cast("timestamp").cast("double") <= cut)
    late = raw.where(F.col("exported_at").cast("timestamp").cast("double") > cut)
    v1 = str(tmp_path / "v1")
    exports.upsert_title_documents_table(spark, early, None, v1)
    v2 = exports.upsert_title_documents_table(spark, late, v1, str(tmp_path / "v2"))
    assert as_bag(v2.collect()) == as_bag(catalogue.upsert_title_documents_job(spark, folder).collect())


def test_command_line_runs_a_job(spark, sample_dirs, tmp_path, capsys):
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert "top_female_teams" in listed and set(listed) == set(available_jobs())
    out = str(tmp_path / "cast")
    main(["run", "top_cast", "--data", sample_dirs["sf0.01"], "--out", out, "--format", "csv"])
    back = read_csv_by_header(spark, out)
    assert back.columns == ["count", "name"] and back.count() == 20


def test_command_line_takes_in_landed_files(spark, sample_dirs, tmp_path):
    athletes_in, titles_in = (str(tmp_path / name) for name in ("athlete_events", "raw_titles"))
    for folder in (athletes_in, titles_in):
        shutil.copytree(sample_dirs["odd"], folder, ignore=lambda _, names: set(names) - {folder.rsplit("/", 1)[-1] + ".parquet"})
    medals, titles, rejected = (str(tmp_path / name) for name in ("medals", "titles", "rejected"))
    for _ in range(2):  # the second run finds nothing new
        main(["stream", "medals", "--landing", athletes_in, "--table", medals, "--progress", medals + "-progress"])
        main(["stream", "titles", "--landing", titles_in, "--table", titles, "--rejected", rejected,
              "--progress", titles + "-progress"])
    assert as_bag(medal_tally.read_medal_table(spark, medals).collect()) == as_bag(
        athletes.medal_table_per_noc_games_job(spark, sample_dirs["odd"]).collect())
    found = title_documents.read_title_documents(spark, titles)
    assert as_bag(found.select("show_id").collect()) == as_bag(
        catalogue.upsert_title_documents(spark.read.parquet(titles_in)).select("show_id").collect())
    with pytest.raises(SystemExit):
        main(["stream", "titles", "--landing", titles_in, "--table", titles, "--progress", titles])
