"""Readers and writers round-trip quotes, commas, empty text, nulls and non-ASCII text.

The names and titles are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tally.plans import athletes, catalogue, quality
from tally.sources.readers import read_csv_by_header, read_landed_athlete_csv, read_title_documents
from tally.sources.schemas import LANDED_ATHLETE_EVENT_SCHEMA
from tally.sources.sinks import (delimited_lines, write_csv_quoted, write_csv_with_header,
                                 write_delimited_text, write_json_lines)

T0 = datetime(2025, 3, 4, 5, 6, 7, 123456)


def test_positional_csv_reads_quotes_and_header(spark, tmp_path):
    text = ("ID,Name,Sex,Age,Height,Weight,Team,NOC,Games,Year,Season,City,Sport,Event,Medal,loaded_at\n"
            '1,"A, II",M,NA,180,80,Alpha,AAA,2000 Summer,2000,Summer,Town,Judo,"Judo Men\'s 60 kg, open",NA,'
            "2025-03-04 05:06:07.123456\n"
            '2,"B ""b"" C",F,21,,,Beta-2,BBB,2000 Summer,2000,Summer,Town,Judo,Judo,Gold,'
            "2025-03-04 05:06:07.123456\n"
            '3,D "d" E,F,x,,,Beta,BBB,2000 Summer,2000,Summer,Town,Judo,Judo,,2025-03-04 05:06:07.123456\n')
    path = tmp_path / "landed.csv"
    path.write_text(text, encoding="utf-8")
    rows = read_landed_athlete_csv(spark, str(path)).collect()
    assert rows[0].ID == "ID" and rows[0].Age is None
    assert rows[1].Name == "A, II" and rows[1].Age is None and rows[1].Medal == "NA"
    assert rows[1].Event == "Judo Men's 60 kg, open" and rows[1].loaded_at == T0
    assert rows[2].Name == 'B "b" C' and rows[2].Height is None
    assert rows[3].Name == 'D "d" E' and rows[3].Age is None and rows[3].Medal is None


def test_quoted_csv_round_trip(spark, tmp_path):
    rows = [("1", 'Ana "Tik" Vel', "M", None, 170.5, None, "Alpha-1", "AAA", "2000 Summer", 2000,
             "Summer", "Town", "Judo", "Judo, open", "NA", T0),
            ("2", "Ünal, Jr.  ", "F", 30, None, 55.0, "", "BBB", "2000 Summer", 2000,
             "Summer", "Town", "Judo", "Judo", None, T0)]
    df = spark.createDataFrame(rows, LANDED_ATHLETE_EVENT_SCHEMA)
    out = str(tmp_path / "out")
    write_csv_quoted(df, out)
    back = read_landed_athlete_csv(spark, out)
    assert sorted(back.collect()) == sorted(df.collect())


def test_ingest_round_trip_partitions_by_games(spark, tmp_path):
    rows = [("ID", "Name", "Sex", None, None, None, "Team", "NOC", "Games", None, "Season", "City",
             "Sport", "Event", "Medal", None),
            ("1", "A, B", "M", 20, 1.0, 2.0, "T", "N", "1996 Summer", 1996, "Summer", "C", "S", "E", "NA", T0),
            ("1", "A, B", "M", 20, 1.0, 2.0, "T", "N", "1996 Summer", 1996, "Summer", "C", "S", "E", "NA", T0),
            ("2", "", "f", None, None, None, "T", "N", "2000 Winter", 2000, "Winter", "C", "S", "E", None, T0)]
    df = spark.createDataFrame(rows, LANDED_ATHLETE_EVENT_SCHEMA)
    landing = str(tmp_path / "landing")
    write_csv_quoted(df, landing)
    table = quality.ingest_athlete_csv(spark, landing, str(tmp_path / "table"))
    assert sorted(table.collect()) == sorted(df.where("ID <> 'ID'").collect())
    assert sorted(p.name for p in (tmp_path / "table").iterdir() if p.name.startswith("Games=")) == [
        "Games=1996 Summer", "Games=2000 Winter"]


def test_header_csv_with_bom_newline_and_empty_fields(spark, tmp_path):
    text = ("﻿show_id,type,title,director,cast,country,date_added,release_year,rating,duration,"
            "listed_in,description\n"
            '7,Movie,"Line one\nline two",,"Ann, Bo",Norway,"March 2, 2020",2019,"",90 min,Dramas,"Sí, ""ok"""\n')
    path = tmp_path / "export.csv"
    path.write_text(text, encoding="utf-8")
    raw = read_csv_by_header(spark, str(path), multi_line=True)
    assert raw.columns[0] == "show_id"
    row = raw.collect()[0]
    assert row.title == "Line one\nline two" and row.rating == "" and row.director == ""
    assert row.description == 'Sí, "ok"'
    docs = catalogue.titles_to_documents(raw.withColumn("exported_at", F.lit(T0))).collect()
    assert docs[0].cast == ["Ann", "Bo"] and docs[0].director == []


def test_one_large_header_csv_is_read_by_several_tasks(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text("\ufeffa,b\n" + "".join(f'{i},"x, ""{i}"""\n' for i in range(50_000)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        df = read_csv_by_header(spark, str(path))
        assert df.columns == ["a", "b"] and df.rdd.getNumPartitions() > 3
        assert {(r.a, r.b) for r in df.collect()} == {(str(i), f'x, "{i}"') for i in range(50_000)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_json_lines_round_trip_keeps_arrays_nulls_and_empty_text(spark, tmp_path):
    rows = [(1, "Movie", "Þór", [], ["a", ""], None, "", 2001, "", None, ["x"], "d")]
    from tally.sources.schemas import TITLE_DOCUMENT_SCHEMA
    df = spark.createDataFrame(rows, TITLE_DOCUMENT_SCHEMA)
    out = str(tmp_path / "docs")
    write_json_lines(df, out)
    assert sorted(read_title_documents(spark, out).collect()) == sorted(df.collect())
    assert '"country":null' in "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "docs").glob("*.json"))


def test_delimited_text_keeps_empty_fields_and_order(spark, tmp_path):
    df = spark.createDataFrame([("a", None, "b"), ("c", "d", None)], "x string, y string, z string")
    assert [r.value for r in delimited_lines(df).collect()] == ["a,,b", "c,d,"]
    out = str(tmp_path / "lines")
    write_delimited_text(df.orderBy("x"), out, single_file=True)
    text = "".join(p.read_text() for p in sorted((tmp_path / "lines").glob("part-*")))
    assert text == "a,,b\nc,d,\n"


def test_header_csv_export_writes_empty_rating_as_quoted_field(spark, tmp_path):
    df = spark.createDataFrame([(2, ""), (1, None)], "count long, rating string")
    out = str(tmp_path / "ratings")
    write_csv_with_header(df, out, single_file=True)
    text = "".join(p.read_text() for p in (tmp_path / "ratings").glob("part-*"))
    assert text == 'count,rating\n2,""\n1,\n'


def test_flagship_written_as_ordered_lines(spark, sample_dirs, tmp_path):
    result = athletes.top_female_teams_job(spark, sample_dirs["sf0.01"])
    out = str(tmp_path / "flagship")
    write_delimited_text(result, out)
    lines = [line for p in sorted((tmp_path / "flagship").glob("part-*"))
             for line in p.read_text(encoding="utf-8").splitlines()]
    expected = [",".join("" if v is None else str(v) for v in r) for r in result.collect()]
    assert lines == expected
