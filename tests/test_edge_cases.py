"""Semantics that are easy to get wrong, on small rows built here.

All names, teams and titles below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tally.functions.lists import split_list_field, unordered_pairs
from tally.functions.text import (blank_on_full_match, contains_word, cut_before_hyphen,
                                  integer_text_or_null, last_four_digit_year)
from tally.operators.ranking import dense_rank_all, top_n_with_ties
from tally.plans import athletes, catalogue
from tally.sources.schemas import LANDED_ATHLETE_EVENT_SCHEMA, RAW_TITLE_EXPORT_SCHEMA, TITLE_DOCUMENT_SCHEMA

T0 = datetime(2025, 1, 1)


def event(ID="1", Name="Ann Lee", Sex="F", Age=20, Height=170.0, Weight=60.0, Team="Alpha",
          NOC="AAA", Games="2000 Summer", Year=2000, Season="Summer", City="Town",
          Sport="Swimming", Event="Swimming Women's 100 m", Medal="NA", loaded_at=T0):
    return (ID, Name, Sex, Age, Height, Weight, Team, NOC, Games, Year, Season, City, Sport,
            Event, Medal, loaded_at)


HEADER = event(ID="ID", Name="Name", Sex="Sex", Age=None, Height=None, Weight=None, Team="Team",
               NOC="NOC", Games="Games", Year=None, Season="Season", City="City", Sport="Sport",
               Event="Event", Medal="Medal")


def events_df(spark, rows):
    return spark.createDataFrame(rows, LANDED_ATHLETE_EVENT_SCHEMA)


def noc_df(spark, rows):
    return spark.createDataFrame(rows, "NOC string, region string, notes string")


def doc(show_id, type="Movie", title="T", director=(), cast=(), country=(), date_added="",
        release_year=2000, rating="", duration="90 min", listed_in=(), description=""):
    as_list = (lambda v: None if v is None else list(v))
    return (show_id, type, title, as_list(director), as_list(cast), as_list(country), date_added,
            release_year, rating, duration, as_list(listed_in), description)


def docs_df(spark, rows):
    return spark.createDataFrame(rows, TITLE_DOCUMENT_SCHEMA)


# ------------------------------------------------------------------ expressions

def test_blank_on_full_match_needs_spaced_quote(spark):
    df = spark.createDataFrame([('A " C',), ('A "b" C',), (None,)], "n string")
    out = [r[0] for r in df.select(blank_on_full_match("n", '.* " .*')).collect()]
    assert out == ["", 'A "b" C', None]


def test_cut_before_hyphen(spark):
    df = spark.createDataFrame([("Alpha-1",), ("Alpha-Beta-2",), ("Alpha/Beta",), ("",),
                                ("-x",), ("-x-y",), (None,)], "t string")
    out = [r[0] for r in df.select(cut_before_hyphen("t")).collect()]
    assert out == ["Alpha", "Alpha", "Alpha/Beta", None, "-x", "-x", None]


def test_split_list_field(spark):
    df = spark.createDataFrame([("",), (", a",), ("a, b,",), ("a,b",), ("a, a",), ("a, ",)], "s string")
    out = [r[0] for r in df.select(split_list_field("s")).collect()]
    assert out == [[], [], ["a", "b,"], ["a,b"], ["a", "a"], ["a", ""]]


def test_integer_text(spark):
    df = spark.createDataFrame([(" 12 ",), ("+7",), ("-3",), ("s12",), ("",), ("1.0",),
                                ("99999999999",), ("\t5\n",)], "s string")
    out = [r[0] for r in df.select(integer_text_or_null("s", "int")).collect()]
    assert out == [12, 7, -3, None, None, None, None, 5]


def test_last_four_digit_year(spark):
    df = spark.createDataFrame([("March 2, 2020",), (" 2019",), ("",), (None,), ("1999 and 2001",),
                                ("123",)], "s string")
    out = [r[0] for r in df.select(last_four_digit_year("s")).collect()]
    assert out == [2020, 2019, None, None, 2001, None]


def test_contains_word(spark):
    df = spark.createDataFrame([("The Harbor, at night",), ("harbors",), ("HARBOR",),
                                ("öharbor",), ("x-harbor-y",), (None,)], "s string")
    out = [r[0] for r in df.select(contains_word("s", "Harbor")).collect()]
    assert out == [True, False, True, False, True, False]


def test_unordered_pairs(spark):
    df = spark.createDataFrame([(["b", "a", "c", "a"],), (["x"],), ([],)], "l array<string>")
    out = [[tuple(p) for p in r[0]] for r in df.select(unordered_pairs("l")).collect()]
    assert out == [[("a", "b"), ("a", "c"), ("b", "c")], [], []]


def test_top_n_with_ties_keeps_all_ties(spark):
    df = spark.createDataFrame([("g", 9), ("g", 9), ("g", 7), ("g", 5), ("g", 5), ("g", 2),
                                ("h", 4)], "k string, v int")
    out = top_n_with_ties(df, ["k"], "v", 3).groupBy("k").agg(F.count("*"), F.min("v")).collect()
    assert sorted(map(tuple, out)) == [("g", 5, 5), ("h", 1, 4)]


# ------------------------------------------------------------------ athlete jobs

def test_clean_merges_null_and_zero_age_and_keeps_na(spark):
    rows = [HEADER, event(Age=None), event(Age=0), event(ID="2", Name='Bo " x', Medal=None)]
    out = athletes.clean_athlete_events(events_df(spark, rows)).collect()
    assert len(out) == 2
    by_id = {r.ID: r for r in out}
    assert by_id["1"].Age == 0 and by_id["1"].Medal == "NA"
    assert by_id["2"].Name == "" and by_id["2"].Medal == "Not Avail"


def test_clean_is_idempotent(spark):
    rows = [HEADER, event(Age=None, Height=None), event(ID="2", Name='Bo " x', Medal=None)]
    once = athletes.clean_athlete_events(events_df(spark, rows))
    twice = athletes.clean_athlete_events(once.withColumn("loaded_at", F.lit(T0)))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_golds_keep_athletes_without_gold(spark):
    rows = [HEADER, event(Medal="NA"), event(Medal=None), event(ID="2", Medal="Gold"),
            event(ID="2", Medal="Gold")]
    out = {r.ID: r.Golds for r in athletes.golds_per_athlete(events_df(spark, rows)).collect()}
    assert out == {"1": 0, "2": 2}


def test_top_performances_cut_and_null_age(spark):
    rows = [event(ID=str(i), Name=n, Medal="Gold") for i, n in enumerate("ABCDEFGHIJK")]
    rows.append(event(ID="99", Name="Z", Age=None, Medal="Gold"))
    rows.append(event(ID="99", Name="Z", Age=None, Medal="Gold", Event="other"))
    out = athletes.top_performances(events_df(spark, rows)).collect()
    assert len(out) == 10
    names = {r.Name: r for r in out}
    assert "A" not in names and "B" not in names
    assert names["Z"].rank == 1 and names["Z"].Age is None and names["Z"].Golds == 2
    assert {r.rank for r in out if r.Name != "Z"} == {2}


def test_top_female_teams_region_sport_and_unmatched(spark):
    rows = [event(ID="1", NOC="X", Sport="Swimming"), event(ID="1", NOC="X", Sport="Swimming", Event="b"),
            event(ID="1", NOC="X", Sport="Swimming", Event="c"),
            event(ID="2", NOC="Y", Sport="Rowing"), event(ID="3", NOC="Y", Sport="Rowing"),
            event(ID="4", NOC="ZZ", Sport="Judo"), event(ID="5", NOC="X", Sex="f")]
    noc = noc_df(spark, [("X", "Isle", None), ("Y", "Isle", None)])
    out = athletes.top_female_teams(events_df(spark, rows), noc).collect()
    assert [(r.NOC, r.Team, r.FemaleParticipations, r.Sport) for r in out] == [
        ("Y", "Isle", 2, "Swimming"), ("X", "Isle", 1, "Swimming")]


def test_female_participation_null_team_is_a_group(spark):
    rows = [event(ID="1", Team=""), event(ID="2", Team="Alpha-2"), event(ID="3", Team="Alpha")]
    out = {r.Team: r.FemaleParticipations
           for r in athletes.female_participation_by_team(events_df(spark, rows)).collect()}
    assert out == {None: 1, "Alpha": 2}


def test_medal_rank_is_competition_rank(spark):
    rows = [event(NOC="A", Medal="Gold"), event(NOC="B", Medal="Gold"), event(NOC="C", Medal="Silver"),
            event(NOC="D", Medal="NA")]
    out = {r.NOC: r.rank for r in athletes.medal_rank_per_games(events_df(spark, rows)).collect()}
    assert out == {"A": 1, "B": 1, "C": 3}


def test_repeated_rows_count_once_in_medal_table(spark):
    rows = [event(Medal="Gold"), event(Medal="Gold", loaded_at=datetime(2025, 6, 1)),
            event(ID="2", Medal="Gold")]
    out = athletes.medal_table_per_noc_games(events_df(spark, rows)).collect()
    assert [(r.golds, r.total) for r in out] == [(2, 2)]


# ------------------------------------------------------------------ catalogue jobs

def test_top_genre_per_actor_ties_to_first_genre(spark):
    rows = [doc(1, cast=["Ann"], listed_in=["b", "a"]), doc(2, cast=["Ann"], listed_in=["b", "a"])]
    out = catalogue.top_genre_per_actor(docs_df(spark, rows)).collect()
    assert [(r["count"], r.name, r.genre) for r in out] == [(2, "Ann", "a")]


def test_top_genre_per_actor_limit_skips_actors_without_genres(spark):
    rows = [doc(1, cast=["A0"], listed_in=[])] + [
        doc(i, cast=[f"A{i:02d}"], listed_in=["g"]) for i in range(1, 25)]
    out = catalogue.top_genre_per_actor(docs_df(spark, rows)).collect()
    assert [r.name for r in out] == [f"A{i:02d}" for i in range(1, 21)]


def test_titles_added_in_year_uses_date_added(spark):
    rows = [doc(1, release_year=2019, date_added="January 1, 2020"), doc(2, date_added="May 5, 2019")]
    out = [r.show_id for r in catalogue.titles_added_in_year(docs_df(spark, rows)).collect()]
    assert out == [2]


def test_titles_per_genre_orders_by_all_types(spark):
    rows = [doc(i, type="Special", listed_in=["g"]) for i in range(3)] + [doc(9, listed_in=["h"])]
    out = [tuple(r) for r in catalogue.titles_per_genre(docs_df(spark, rows)).collect()]
    assert out == [("g", 0), ("h", 1)]


def test_avg_duration_pools_non_minutes_under_null(spark):
    rows = [doc(1, duration="90 min", listed_in=["a", "b"]), doc(2, duration="2 Seasons", listed_in=["c", "d"]),
            doc(3, duration="5 Seasons", listed_in=["c"]), doc(4, duration="10 min", listed_in=[])]
    out = {r.listed_in: r.avgDuration for r in catalogue.avg_duration_per_genre_all(docs_df(spark, rows)).collect()}
    assert out == {"a": 90.0, "b": 90.0, None: 3.0}


def test_rating_distribution_keeps_empty_and_null(spark):
    rows = [doc(1, rating=""), doc(2, rating=""), doc(3, rating=None), doc(4, rating="TV-MA")]
    out = {r.rating: r["count"] for r in catalogue.rating_distribution(docs_df(spark, rows)).collect()}
    assert out == {"": 2, None: 1, "TV-MA": 1}


def test_titles_to_documents_and_quarantine_cover_every_row(spark):
    raw = [(" 7 ", "Movie", "A, \"q\"", "", ", x", "a, b,", "", "2001", "", "", "a,b", "", T0),
           ("s1", "Movie", "", "", "", "", "", "2001", "", "", "", "", T0),
           ("8", "Movie", "", "", "", "", "", "unknown", "", "", "", "", T0)]
    df = spark.createDataFrame(raw, RAW_TITLE_EXPORT_SCHEMA)
    docs = catalogue.titles_to_documents(df).collect()
    assert len(docs) == 1
    d = docs[0]
    assert (d.show_id, d.director, d.cast, d.country, d.listed_in, d.rating) == (
        7, [], [], ["a", "b,"], ["a,b"], "")
    bad = {r.show_id: r.reason for r in catalogue.raw_titles_quarantine(df).collect()}
    assert bad == {"s1": "bad_show_id", "8": "bad_release_year"}


def test_upsert_keeps_newest_and_is_order_free(spark):
    raw = [("1", "Movie", "old", "", "", "", "", "2001", "R", "", "", "", datetime(2025, 1, 1)),
           ("1", "Movie", "new", "", "", "", "", "2001", "PG", "", "", "", datetime(2025, 2, 1)),
           ("2", "Movie", "only", "", "", "", "", "2001", "", "", "", "", datetime(2025, 1, 1))]
    df = spark.createDataFrame(raw, RAW_TITLE_EXPORT_SCHEMA)
    first = catalogue.upsert_title_documents(df.limit(0).union(df.where("title = 'new'")))
    merged = catalogue.upsert_title_documents(df.where("title <> 'new'"), existing=first)
    out = {r.show_id: r.title for r in merged.collect()}
    assert out == {1: "new", 2: "only"}


@pytest.mark.parametrize("field", ["country", "listed_in"])
def test_pairs_count_titles_once(spark, field):
    rows = [doc(1, **{field: ["b", "a", "a"]}), doc(1, **{field: ["b", "a", "a"]}),
            doc(2, **{field: ["a", "b", "c"]})]
    job = catalogue.country_coproduction_pairs if field == "country" else catalogue.genre_pairs
    out = sorted(tuple(r) for r in job(docs_df(spark, rows)).collect())
    assert out == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]


def test_list_field_anomalies(spark):
    rows = [doc(1, director=None, cast=[" a", "a", "a"], country=[""], listed_in=[]),
            doc(1, director=None, cast=[" a", "a", "a"], country=[""], listed_in=[])]
    out = {r.field: tuple(r)[1:] for r in catalogue.list_field_anomalies(docs_df(spark, rows)).collect()}
    assert out == {"director": (1, 0, 0, 0, 0), "cast": (0, 0, 1, 1, 0),
                   "country": (0, 0, 0, 0, 1), "listed_in": (0, 1, 0, 0, 0)}


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_dense_rank_all_matches_a_window(spark, partitions):
    import random
    rng = random.Random(partitions)
    rows = [(i, rng.choice([None, 1, 2, 2, 5, 7, 7, 7, 9])) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(partitions)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r.k: r["rank"] for r in dense_rank_all(df, "v").collect()}
        asc = {r.k: r["rank"] for r in dense_rank_all(df, "v", descending=False).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    values = sorted({v for _, v in rows if v is not None})
    want_desc = {k: (None if v is None else len(values) - values.index(v)) for k, v in rows}
    want_asc = {k: (None if v is None else values.index(v) + 1) for k, v in rows}
    assert got == want_desc and asc == want_asc
