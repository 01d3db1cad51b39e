"""Jobs over a film and TV catalogue: conversion, counts, rankings and pairs.

``raw_titles`` holds catalogue export rows as text; ``titles_to_documents``
turns them into typed documents with list fields.  The other jobs read title
documents (``title_docs``).  Each job has a DuckDB statement of the same
result beside it (``*_SQL``), used by the tests.

Documents that share a ``show_id`` are identical copies.  Jobs that count
titles rather than documents therefore project the columns they need and
take ``distinct`` first; after that each row is one title, so plain row
counts replace distinct counts and the shuffle carries only those columns.

List elements are compared exactly: case, surrounding spaces and ``''``
matter.  Exploding a list gives one row per element; a null or empty list
gives none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.lists import list_size_or_null, split_list_field, unordered_pairs
from tally.functions.text import contains_word, integer_text_or_null, last_four_digit_year
from tally.operators.aggregates import arg_max_per_group, exploded_value_counts, value_counts
from tally.operators.graph import component_sizes, connected_components
from tally.operators.joins import join_null_safe
from tally.operators.ranking import top_k
from tally.sources import tables
from tally.sources.schemas import LIST_FIELDS, RAW_TITLE_COLUMNS, TITLE_DOCUMENT_COLUMNS

MOVIE, TV_SHOW = "Movie", "TV Show"

#: A duration measured in minutes: digits, one space, ``min``.
MINUTES_PATTERN = r"\A([0-9]+) min\z"
#: A TV duration: digits, one space, ``Season`` or ``Seasons``.
SEASONS_PATTERN = r"\A([0-9]+) Seasons?\z"


def distinct_titles(docs: DataFrame, *columns: str) -> DataFrame:
    """One row per title, keeping ``show_id`` and ``columns``."""
    return docs.select("show_id", *columns).distinct()


# ------------------------------------------------------------------- conversion

def _valid_numbers(raw: DataFrame) -> DataFrame:
    return (raw.withColumn("__show_id", integer_text_or_null("show_id", "bigint"))
            .withColumn("__release_year", integer_text_or_null("release_year", "int")))


def titles_to_documents(raw: DataFrame, keep_exported_at: bool = False) -> DataFrame:
    """Convert export rows to typed documents; rows with a bad number are left out.

    ``show_id`` becomes a long and ``release_year`` an int after trimming
    white space (an optional sign and ASCII digits, within range).  The four
    list fields are split on exactly ``', '``; a first piece of ``''`` gives
    ``[]``.  Other text is copied unchanged, ``''`` included.  Repeats are kept.
    One narrow stage: no shuffle.
    """
    checked = _valid_numbers(raw).where(
        F.col("__show_id").isNotNull() & F.col("__release_year").isNotNull())
    cols = []
    for c in TITLE_DOCUMENT_COLUMNS:
        if c == "show_id":
            cols.append(F.col("__show_id").alias("show_id"))
        elif c == "release_year":
            cols.append(F.col("__release_year").alias("release_year"))
        elif c in LIST_FIELDS:
            cols.append(split_list_field(c).alias(c))
        else:
            cols.append(F.col(c))
    if keep_exported_at:
        cols.append(F.col("exported_at"))
    return checked.select(*cols)


def raw_titles_quarantine(raw: DataFrame) -> DataFrame:
    """Export rows that cannot be converted, with the reason.

    ``bad_show_id`` when show_id is not an integer, else ``bad_release_year``.
    Together with ``titles_to_documents`` every input row appears exactly once.
    """
    checked = _valid_numbers(raw)
    reason = (F.when(F.col("__show_id").isNull(), F.lit("bad_show_id"))
              .when(F.col("__release_year").isNull(), F.lit("bad_release_year")))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("show_id", "release_year", "exported_at", "reason"))


def upsert_title_documents(exports: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge exports into a document table by show_id, the newest export winning.

    ``existing`` is a document table with ``exported_at`` (or None).  The merge
    is one aggregate of ``max_by`` per show_id, combined map-side, so it is
    idempotent and independent of the order or batching of the exports.
    """
    docs = titles_to_documents(exports, keep_exported_at=True)
    if existing is not None:
        docs = existing.select(*TITLE_DOCUMENT_COLUMNS, "exported_at").unionByName(docs)
    return latest_per_show_id(docs)


def latest_per_show_id(docs: DataFrame) -> DataFrame:
    """The row with the latest ``exported_at`` for each show_id."""
    payload = [c for c in TITLE_DOCUMENT_COLUMNS if c != "show_id"]
    newest = F.max_by(F.struct(*payload), F.col("exported_at"))
    return (docs.groupBy("show_id")
            .agg(newest.alias("__doc"), F.max("exported_at").alias("exported_at"))
            .select("show_id", *[F.col(f"__doc.{c}").alias(c) for c in payload], "exported_at"))


_VALID_INT_SQL = "regexp_full_match(trim({c}, ' \t\n\r'), '[+-]?[0-9]+') AND TRY_CAST(trim({c}, ' \t\n\r') AS {t}) IS NOT NULL"
_SPLIT_SQL = "CASE WHEN string_split({c}, ', ')[1] <> '' THEN string_split({c}, ', ') ELSE []::VARCHAR[] END"


def _split_sql(c):
    return _SPLIT_SQL.format(c=f'"{c}"') + f' AS "{c}"'


TITLES_TO_DOCUMENTS_SQL = f"""
SELECT CAST(trim(show_id, ' \t\n\r') AS BIGINT) AS show_id, type, title,
  {_split_sql('director')}, {_split_sql('cast')}, {_split_sql('country')},
  date_added, CAST(trim(release_year, ' \t\n\r') AS INTEGER) AS release_year, rating, duration,
  {_split_sql('listed_in')}, description
FROM raw_titles
WHERE {_VALID_INT_SQL.format(c='show_id', t='BIGINT')}
  AND {_VALID_INT_SQL.format(c='release_year', t='INTEGER')}
"""

UPSERT_TITLE_DOCUMENTS_SQL = f"""
WITH d AS (
  SELECT CAST(trim(show_id, ' \t\n\r') AS BIGINT) AS show_id, type, title,
    {_split_sql('director')}, {_split_sql('cast')}, {_split_sql('country')},
    date_added, CAST(trim(release_year, ' \t\n\r') AS INTEGER) AS release_year, rating, duration,
    {_split_sql('listed_in')}, description, exported_at
  FROM raw_titles
  WHERE {_VALID_INT_SQL.format(c='show_id', t='BIGINT')}
    AND {_VALID_INT_SQL.format(c='release_year', t='INTEGER')}),
m AS (SELECT show_id, max(exported_at) AS newest FROM d GROUP BY show_id)
SELECT DISTINCT d.* FROM d JOIN m ON d.show_id = m.show_id AND d.exported_at = m.newest
"""

RAW_TITLES_QUARANTINE_SQL = f"""
SELECT show_id, release_year, exported_at,
  CASE WHEN NOT coalesce({_VALID_INT_SQL.format(c='show_id', t='BIGINT')}, false) THEN 'bad_show_id'
       ELSE 'bad_release_year' END AS reason
FROM raw_titles
WHERE NOT coalesce({_VALID_INT_SQL.format(c='show_id', t='BIGINT')}, false)
   OR NOT coalesce({_VALID_INT_SQL.format(c='release_year', t='INTEGER')}, false)
"""


# ------------------------------------------------------------ top-k reports

def titles_added_in_year(docs: DataFrame, year: int | str = 2019, limit: int | None = 20) -> DataFrame:
    """Documents whose date-added text contains the year, first ``limit`` by show_id.

    A substring test on text (``release_year`` plays no part); repeats kept.
    """
    hits = docs.where(F.col("date_added").contains(str(year))).select("show_id", "type", "title")
    return top_k(hits, [F.col("show_id").asc_nulls_first()], limit)


TITLES_ADDED_IN_YEAR_SQL = """
SELECT show_id, type, title FROM title_docs WHERE contains(date_added, '2019')
ORDER BY show_id LIMIT 20
"""


def tv_shows_per_country(docs: DataFrame, show_type: str = TV_SHOW, limit: int | None = 20) -> DataFrame:
    """TV shows per listed country, a co-production counting for each country."""
    counts = exploded_value_counts(docs.where(F.col("type") == show_type), "country", "country")
    return top_k(counts, [F.col("count").desc(), F.col("country").asc_nulls_first()],
                 limit).select("count", "country")


def tv_shows_per_country_all(docs: DataFrame) -> DataFrame:
    return tv_shows_per_country(docs, limit=None)


_TV_PER_COUNTRY = """
SELECT count(*) AS count, country
FROM (SELECT unnest(country) AS country FROM title_docs WHERE type = 'TV Show')
GROUP BY country ORDER BY count DESC, country ASC NULLS FIRST
"""
TV_SHOWS_PER_COUNTRY_SQL = _TV_PER_COUNTRY + "LIMIT 20\n"
TV_SHOWS_PER_COUNTRY_ALL_SQL = _TV_PER_COUNTRY


def titles_per_genre(docs: DataFrame, limit: int | None = 20) -> DataFrame:
    """Movies plus TV shows per genre, ordered by the count of all titles.

    The order uses the count of every type while the output is movies plus TV
    shows; the two differ when a third type exists, so both are kept until
    the final projection.
    """
    entries = docs.select(F.explode("listed_in").alias("genre"), "type")
    counts = entries.groupBy("genre").agg(
        F.count(F.lit(1)).alias("all_count"),
        F.count_if(F.col("type").isin(MOVIE, TV_SHOW)).alias("totalSum"))
    return top_k(counts, [F.col("all_count").desc(), F.col("genre").asc_nulls_first()],
                 limit).select("genre", "totalSum")


def titles_per_genre_all(docs: DataFrame) -> DataFrame:
    return titles_per_genre(docs, limit=None)


_PER_GENRE = """
SELECT genre, totalSum FROM (
  SELECT genre, count(*) AS all_count,
    count(*) FILTER (WHERE type IN ('Movie', 'TV Show')) AS totalSum
  FROM (SELECT unnest(listed_in) AS genre, type FROM title_docs) GROUP BY genre)
ORDER BY all_count DESC, genre ASC NULLS FIRST
"""
TITLES_PER_GENRE_SQL = _PER_GENRE + "LIMIT 20\n"
TITLES_PER_GENRE_ALL_SQL = _PER_GENRE


def top_cast(docs: DataFrame, limit: int | None = 20) -> DataFrame:
    """Credits per cast member, most credited first (name breaks ties)."""
    counts = exploded_value_counts(docs, "cast", "name")
    return top_k(counts, [F.col("count").desc(), F.col("name").asc_nulls_first()],
                 limit).select("count", "name")


TOP_CAST_SQL = """
SELECT count(*) AS count, name FROM (SELECT unnest("cast") AS name FROM title_docs)
GROUP BY name ORDER BY count DESC, name ASC NULLS FIRST LIMIT 20
"""


def top_directors(docs: DataFrame, limit: int | None = 20) -> DataFrame:
    """Credits per director, most credited first (name breaks ties)."""
    counts = exploded_value_counts(docs, "director", "director")
    return top_k(counts, [F.col("count").desc(), F.col("director").asc_nulls_first()],
                 limit).select("count", "director")


TOP_DIRECTORS_SQL = """
SELECT count(*) AS count, director FROM (SELECT unnest(director) AS director FROM title_docs)
GROUP BY director ORDER BY count DESC, director ASC NULLS FIRST LIMIT 20
"""


def rating_distribution(docs: DataFrame, limit: int | None = 20) -> DataFrame:
    """Documents per rating; ``''`` and null are separate ratings."""
    counts = value_counts(docs, "rating", "rating")
    return top_k(counts, [F.col("count").desc(), F.col("rating").asc_nulls_first()],
                 limit).select("count", "rating")


RATING_DISTRIBUTION_SQL = """
SELECT count(*) AS count, rating FROM title_docs GROUP BY rating
ORDER BY count DESC, rating ASC NULLS FIRST LIMIT 20
"""


def top_genre_per_actor(docs: DataFrame, limit: int | None = 20) -> DataFrame:
    """Each actor's most frequent genre and its count, first ``limit`` actors by name.

    Every document gives one entry per (cast element, genre element) pair.
    With a limit, the actors that can be reported are found first (the
    ``limit`` smallest names among documents that have genres), and pairs are
    built only for them through a broadcast of at most ``limit`` names; this
    avoids expanding and shuffling the whole cast-by-genre product.
    """
    with_genres = docs.where(F.size("listed_in") > 0).select("cast", "listed_in")
    if limit is not None:
        names = (with_genres.select(F.explode("cast").alias("name")).distinct()
                 .orderBy(F.col("name").asc_nulls_first()).limit(limit))
        actors = join_null_safe(
            with_genres.select(F.explode("cast").alias("name"), "listed_in"),
            F.broadcast(names), ["name"], "left_semi")
    else:
        actors = with_genres.select(F.explode("cast").alias("name"), "listed_in")
    pairs = actors.select("name", F.explode("listed_in").alias("genre"))
    counts = pairs.groupBy("name", "genre").agg(F.count(F.lit(1)).alias("count"))
    best = arg_max_per_group(counts, ["name"], "genre", "count")
    return top_k(best, [F.col("name").asc_nulls_first()], limit).select("count", "name", "genre")


TOP_GENRE_PER_ACTOR_SQL = """
WITH p AS (SELECT name, unnest(listed_in) AS genre
           FROM (SELECT unnest("cast") AS name, listed_in FROM title_docs)),
c AS (SELECT name, genre, count(*) AS n FROM p GROUP BY name, genre)
SELECT max(n) AS count, name, arg_min(genre, (-n, genre)) AS genre
FROM c GROUP BY name ORDER BY name ASC NULLS FIRST LIMIT 20
"""


def avg_duration_per_genre(docs: DataFrame, limit: int | None = 20) -> DataFrame:
    """Mean running minutes per genre; titles not in minutes pool under a null genre.

    The value of a document is the number before the first space of its
    duration.  Each genre element gives one entry: its genre when the
    duration is in minutes, otherwise a null genre, so a non-minute title
    weighs once per listed genre in the null group.
    """
    duration = F.col("duration")
    in_minutes = F.coalesce(duration.rlike(MINUTES_PATTERN), F.lit(False))
    value = F.get(F.split(duration, " "), 0).try_cast("double")
    entries = docs.select(
        F.explode(F.transform("listed_in", lambda g: F.when(in_minutes, g))).alias("listed_in"),
        value.alias("value"))
    means = entries.groupBy("listed_in").agg(F.avg("value").alias("avgDuration"))
    return top_k(means, [F.col("avgDuration").desc_nulls_last(),
                         F.col("listed_in").asc_nulls_first()], limit).select("avgDuration", "listed_in")


def avg_duration_per_genre_all(docs: DataFrame) -> DataFrame:
    return avg_duration_per_genre(docs, limit=None)


_AVG_DURATION = """
WITH e AS (
  SELECT CASE WHEN regexp_full_match(duration, '[0-9]+ min') THEN g END AS listed_in,
    TRY_CAST(string_split(duration, ' ')[1] AS DOUBLE) AS value
  FROM (SELECT unnest(listed_in) AS g, duration FROM title_docs))
SELECT avg(value) AS avgDuration, listed_in FROM e GROUP BY listed_in
ORDER BY avgDuration DESC NULLS LAST, listed_in ASC NULLS FIRST
"""
AVG_DURATION_PER_GENRE_SQL = _AVG_DURATION + "LIMIT 20\n"
AVG_DURATION_PER_GENRE_ALL_SQL = _AVG_DURATION


def top_director_cast_pairs(docs: DataFrame, limit: int | None = 20) -> DataFrame:
    """Director and actor pairs with the most titles together."""
    titles = distinct_titles(docs, "director", "cast")
    pairs = titles.select(F.explode(F.array_distinct("director")).alias("director"),
                          F.array_distinct("cast").alias("cast"))
    pairs = pairs.select("director", F.explode("cast").alias("actor"))
    counts = pairs.groupBy("director", "actor").agg(F.count(F.lit(1)).alias("titles"))
    return top_k(counts, [F.col("titles").desc(), F.col("director").asc_nulls_first(),
                          F.col("actor").asc_nulls_first()], limit)


TOP_DIRECTOR_CAST_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT show_id, director, "cast" FROM title_docs),
p AS (SELECT DISTINCT show_id, d AS director, unnest("cast") AS actor
      FROM (SELECT show_id, unnest(director) AS d, "cast" FROM t))
SELECT director, actor, count(*) AS titles FROM p GROUP BY director, actor
ORDER BY titles DESC, director ASC NULLS FIRST, actor ASC NULLS FIRST LIMIT 20
"""


# ------------------------------------------------------------ distributions

def tv_seasons_distribution(docs: DataFrame) -> DataFrame:
    """TV shows by number of seasons, each title once."""
    titles = distinct_titles(docs, "type", "duration").where(F.col("type") == TV_SHOW)
    seasons = F.regexp_extract("duration", SEASONS_PATTERN, 1).try_cast("int")
    return (titles.where(F.col("duration").rlike(SEASONS_PATTERN))
            .groupBy(seasons.alias("seasons")).agg(F.count_distinct("show_id").alias("shows")))


TV_SEASONS_DISTRIBUTION_SQL = """
SELECT CAST(regexp_extract(duration, '^([0-9]+) Seasons?$', 1) AS INTEGER) AS seasons,
  count(DISTINCT show_id) AS shows
FROM title_docs WHERE type = 'TV Show' AND regexp_full_match(duration, '[0-9]+ Seasons?')
GROUP BY 1
"""


def titles_added_per_year(docs: DataFrame) -> DataFrame:
    """Distinct titles per added year (last four-digit run of date_added) and type."""
    titles = distinct_titles(docs, "type", "date_added")
    return (titles.groupBy(last_four_digit_year("date_added").alias("year_added"), "type")
            .agg(F.count(F.lit(1)).alias("titles")))


_ADDED_YEAR_SQL = "CAST(NULLIF(regexp_extract(date_added, '(?s)^.*([0-9]{4})', 1), '') AS INTEGER)"

TITLES_ADDED_PER_YEAR_SQL = f"""
SELECT {_ADDED_YEAR_SQL} AS year_added, type, count(DISTINCT show_id) AS titles
FROM title_docs GROUP BY 1, 2
"""


def duplicate_title_documents(docs: DataFrame) -> DataFrame:
    """show_id values stored in more than one document, with the number of copies."""
    return (docs.groupBy("show_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


DUPLICATE_TITLE_DOCUMENTS_SQL = """
SELECT show_id, count(*) AS copies FROM title_docs GROUP BY show_id HAVING count(*) >= 2
"""


def rating_by_type(docs: DataFrame) -> DataFrame:
    """Distinct titles per (type, rating); null and ``''`` are separate groups."""
    return (distinct_titles(docs, "type", "rating").groupBy("type", "rating")
            .agg(F.count(F.lit(1)).alias("titles")))


RATING_BY_TYPE_SQL = """
SELECT type, rating, count(DISTINCT show_id) AS titles FROM title_docs GROUP BY type, rating
"""


def titles_per_release_year_type(docs: DataFrame) -> DataFrame:
    """Distinct titles per release year and type."""
    return (distinct_titles(docs, "release_year", "type").groupBy("release_year", "type")
            .agg(F.count(F.lit(1)).alias("titles")))


TITLES_PER_RELEASE_YEAR_TYPE_SQL = """
SELECT release_year, type, count(DISTINCT show_id) AS titles FROM title_docs
GROUP BY release_year, type
"""


def cast_size_distribution(docs: DataFrame) -> DataFrame:
    """Titles by cast list length; a null list is a group of its own."""
    sizes = docs.select("show_id", list_size_or_null("cast").alias("cast_size")).distinct()
    return sizes.groupBy("cast_size").agg(F.count(F.lit(1)).alias("titles"))


CAST_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(len("cast") AS INTEGER) AS cast_size, count(DISTINCT show_id) AS titles
FROM title_docs GROUP BY 1
"""


def release_to_added_gap(docs: DataFrame) -> DataFrame:
    """Years from release to addition per type, over titles having both years."""
    gap = last_four_digit_year("date_added") - F.col("release_year")
    titles = docs.select("show_id", "type", gap.alias("gap")).where(F.col("gap").isNotNull()).distinct()
    return (titles
            .groupBy("type").agg(F.count(F.lit(1)).alias("titles"), F.avg("gap").alias("avg_gap"),
                                 F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap")))


RELEASE_TO_ADDED_GAP_SQL = f"""
WITH t AS (SELECT DISTINCT show_id, type, {_ADDED_YEAR_SQL} - release_year AS gap FROM title_docs)
SELECT type, count(*) AS titles, avg(gap) AS avg_gap, CAST(min(gap) AS INTEGER) AS min_gap,
  CAST(max(gap) AS INTEGER) AS max_gap
FROM t WHERE gap IS NOT NULL GROUP BY type
"""


# ------------------------------------------------------------ per-element counts

def titles_per_country(docs: DataFrame) -> DataFrame:
    """Distinct titles, movies and TV shows per listed country."""
    titles = distinct_titles(docs, "type", "country")
    per = titles.select(F.explode(F.array_distinct("country")).alias("country"), "type")
    return per.groupBy("country").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if(F.col("type") == MOVIE).alias("movies"),
        F.count_if(F.col("type") == TV_SHOW).alias("tv_shows"))


TITLES_PER_COUNTRY_SQL = """
WITH p AS (SELECT DISTINCT show_id, type, unnest(country) AS country FROM title_docs)
SELECT country, count(DISTINCT show_id) AS titles,
  count(DISTINCT show_id) FILTER (WHERE type = 'Movie') AS movies,
  count(DISTINCT show_id) FILTER (WHERE type = 'TV Show') AS tv_shows
FROM p GROUP BY country
"""


def top_genre_per_country(docs: DataFrame) -> DataFrame:
    """Each country's genre with the most titles, ties to the first genre."""
    titles = distinct_titles(docs, "country", "listed_in")
    pairs = titles.select(F.explode(F.array_distinct("country")).alias("country"),
                          F.array_distinct("listed_in").alias("listed_in"))
    pairs = pairs.select("country", F.explode("listed_in").alias("genre"))
    counts = pairs.groupBy("country", "genre").agg(F.count(F.lit(1)).alias("titles"))
    return arg_max_per_group(counts, ["country"], "genre", "titles")


TOP_GENRE_PER_COUNTRY_SQL = """
WITH p AS (SELECT DISTINCT show_id, c AS country, unnest(listed_in) AS genre
           FROM (SELECT show_id, unnest(country) AS c, listed_in FROM title_docs)),
n AS (SELECT country, genre, count(*) AS titles FROM p GROUP BY country, genre)
SELECT country, arg_min(genre, (-titles, genre)) AS genre, max(titles) AS titles
FROM n GROUP BY country
"""


def avg_movie_minutes_per_country(docs: DataFrame) -> DataFrame:
    """Mean minutes per listed country over titles measured in minutes."""
    titles = distinct_titles(docs, "duration", "country").where(
        F.col("duration").rlike(MINUTES_PATTERN))
    minutes = F.regexp_extract("duration", MINUTES_PATTERN, 1).cast("double")
    per = titles.select(F.explode(F.array_distinct("country")).alias("country"),
                        minutes.alias("minutes"))
    return per.groupBy("country").agg(F.count(F.lit(1)).alias("titles"),
                                      F.avg("minutes").alias("avg_minutes"))


AVG_MOVIE_MINUTES_PER_COUNTRY_SQL = """
WITH t AS (SELECT DISTINCT show_id, CAST(regexp_extract(duration, '^([0-9]+) min$', 1) AS DOUBLE) AS minutes,
             country FROM title_docs WHERE regexp_full_match(duration, '[0-9]+ min')),
p AS (SELECT DISTINCT show_id, minutes, unnest(country) AS country FROM t)
SELECT country, count(*) AS titles, avg(minutes) AS avg_minutes FROM p GROUP BY country
"""


#: Month names as they start date_added, in calendar order.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]


def titles_added_per_month(docs: DataFrame) -> DataFrame:
    """Distinct titles added per year and calendar month of date_added.

    The month is the month name that starts the trimmed text; titles with no
    recognised month or no year are left out.
    """
    month_names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    first_word = F.regexp_extract(F.trim(F.col("date_added")), r"^([A-Za-z]+)", 1)
    month = F.array_position(month_names, first_word).cast("int")
    titles = docs.select("show_id", last_four_digit_year("date_added").alias("year_added"),
                         month.alias("month_added"))
    titles = titles.where(F.col("year_added").isNotNull() & (F.col("month_added") > 0)).distinct()
    return titles.groupBy("year_added", "month_added").agg(F.count(F.lit(1)).alias("titles"))


TITLES_ADDED_PER_MONTH_SQL = f"""
WITH t AS (
  SELECT DISTINCT show_id, {_ADDED_YEAR_SQL} AS year_added,
    CAST(list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
      'September', 'October', 'November', 'December'],
      regexp_extract(trim(date_added), '^([A-Za-z]+)', 1)) AS INTEGER) AS month_added
  FROM title_docs)
SELECT year_added, month_added, count(*) AS titles FROM t
WHERE year_added IS NOT NULL AND month_added > 0 GROUP BY year_added, month_added
"""


def director_genre_profile(docs: DataFrame) -> DataFrame:
    """Each director's titles, most frequent genre (ties to the first) and its share.

    Directors whose titles name no genre stay, with a null genre.
    """
    titles = distinct_titles(docs, "director", "listed_in")
    per_director = titles.select("show_id", F.explode(F.array_distinct("director")).alias("director"),
                                 "listed_in")
    totals = per_director.groupBy("director").agg(F.count(F.lit(1)).alias("titles"))
    genres = (per_director.select("director", F.explode(F.array_distinct("listed_in")).alias("genre"))
              .groupBy("director", "genre").agg(F.count(F.lit(1)).alias("genre_titles")))
    best = arg_max_per_group(genres, ["director"], "genre", "genre_titles")
    return (join_null_safe(totals, best, ["director"], "left")
            .withColumn("share", F.col("genre_titles") / F.col("titles"))
            .select("director", "titles", "genre", "genre_titles", "share"))


DIRECTOR_GENRE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT show_id, unnest(director) AS director, listed_in FROM title_docs),
t AS (SELECT director, count(*) AS titles FROM d GROUP BY director),
g AS (SELECT director, genre, count(*) AS n FROM (
        SELECT DISTINCT show_id, director, unnest(listed_in) AS genre FROM d) GROUP BY director, genre),
b AS (SELECT director, arg_min(genre, (-n, genre)) AS genre, max(n) AS genre_titles FROM g GROUP BY director)
SELECT t.director, t.titles, b.genre, b.genre_titles, CAST(b.genre_titles AS DOUBLE) / t.titles AS share
FROM t LEFT JOIN b ON t.director IS NOT DISTINCT FROM b.director
"""


def cast_debut_year(docs: DataFrame) -> DataFrame:
    """Each actor's first release year and number of distinct titles.

    Titles are reduced to distinct (show_id, release_year, cast) first and each
    name counts once per title; '' and null names are left out.
    """
    titles = distinct_titles(docs, "release_year", "cast")
    credits = (titles.select("show_id", "release_year", F.explode(F.array_distinct("cast")).alias("name"))
               .where(F.col("name").isNotNull() & (F.col("name") != "")))
    return credits.groupBy("name").agg(F.min("release_year").alias("debut_year"),
                                       F.count(F.lit(1)).alias("titles"))


CAST_DEBUT_YEAR_SQL = """
WITH c AS (SELECT DISTINCT show_id, release_year, unnest("cast") AS name FROM title_docs)
SELECT name, min(release_year) AS debut_year, count(*) AS titles FROM c
WHERE name IS NOT NULL AND name <> '' GROUP BY name
"""


# ------------------------------------------------------------------------ pairs

def genre_trends(docs: DataFrame) -> DataFrame:
    """Each genre's share of the titles added per year, and its change from the year before.

    The change is null where no title at all was added in the year before, and counts from 0
    where only this genre had none.
    """
    titles = distinct_titles(docs, "date_added", "listed_in").select(
        last_four_digit_year("date_added").alias("year_added"), "listed_in").where("year_added IS NOT NULL")
    years = titles.groupBy("year_added").agg(F.count(F.lit(1)).alias("all_titles"))
    genres = (titles.select("year_added", F.explode(F.array_distinct("listed_in")).alias("genre"))
              .where("genre <> ''").groupBy("year_added", "genre").agg(F.count(F.lit(1)).alias("titles")))
    shares = genres.join(years, "year_added").withColumn("share", F.col("titles") / F.col("all_titles"))
    next_year = (F.col("year_added") + 1).alias("year_added")
    before = shares.select(next_year, "genre", F.col("share").alias("share_before"))
    held = years.select(next_year, F.lit(0.0).alias("none_before"))
    return (shares.join(before, ["year_added", "genre"], "left").join(held, "year_added", "left")
            .select("year_added", "genre", "titles", "share",
                    (F.col("share") - F.coalesce("share_before", "none_before")).alias("share_change")))


GENRE_TRENDS_SQL = f"""
WITH t AS (SELECT {_ADDED_YEAR_SQL} AS year_added, any_value(listed_in) AS listed_in
           FROM title_docs GROUP BY show_id, date_added),
y AS (SELECT year_added, count(*) AS n FROM t WHERE year_added IS NOT NULL GROUP BY year_added),
g AS (SELECT year_added, genre, count(*) AS titles
      FROM (SELECT year_added, unnest(list_distinct(listed_in)) AS genre FROM t)
      WHERE genre <> '' AND year_added IS NOT NULL GROUP BY ALL),
s AS (SELECT year_added, genre, titles, titles / n AS share FROM g JOIN y USING (year_added))
SELECT s.*, CASE WHEN y.year_added IS NOT NULL THEN s.share - coalesce(b.share, 0) END AS share_change
FROM s LEFT JOIN y ON y.year_added = s.year_added - 1
  LEFT JOIN s b ON b.year_added = s.year_added - 1 AND b.genre = s.genre
"""


def _pair_counts(docs: DataFrame, field: str, first: str, second: str) -> DataFrame:
    titles = distinct_titles(docs, field)
    pairs = titles.select(F.explode(unordered_pairs(field, first, second)).alias("p"))
    return (pairs.select(f"p.{first}", f"p.{second}").groupBy(first, second)
            .agg(F.count(F.lit(1)).alias("titles")))


def country_coproduction_pairs(docs: DataFrame) -> DataFrame:
    """Titles per unordered pair of different listed countries."""
    return _pair_counts(docs, "country", "country_a", "country_b")


def genre_pairs(docs: DataFrame) -> DataFrame:
    """Titles per unordered pair of different listed genres."""
    return _pair_counts(docs, "listed_in", "genre_a", "genre_b")


def _pairs_sql(field: str, first: str, second: str) -> str:
    return f"""
WITH e AS (SELECT DISTINCT show_id, unnest({field}) AS x FROM title_docs)
SELECT a.x AS {first}, b.x AS {second}, count(DISTINCT a.show_id) AS titles
FROM e a JOIN e b ON a.show_id = b.show_id AND a.x < b.x
GROUP BY a.x, b.x
"""


COUNTRY_COPRODUCTION_PAIRS_SQL = _pairs_sql("country", "country_a", "country_b")
GENRE_PAIRS_SQL = _pairs_sql("listed_in", "genre_a", "genre_b")


# ------------------------------------------------------------ quality and search

def list_field_anomalies(docs: DataFrame) -> DataFrame:
    """Per list field: titles whose list is null, empty, repeats, untrimmed or blank.

    The five tests are evaluated per document and list in one narrow stage;
    only the resulting flags (not the lists) are de-duplicated per title and
    shuffled.
    """
    flags = []
    for f in LIST_FIELDS:
        items = F.col(f"`{f}`")
        untrimmed = F.exists(items, lambda x: x.rlike(r"\A\s|\s\z"))
        flags.append(F.struct(
            F.lit(f).alias("field"),
            items.isNull().alias("is_null"),
            F.coalesce(F.size(items) == 0, F.lit(False)).alias("is_empty"),
            F.coalesce(F.size(F.array_distinct(items)) < F.size(items), F.lit(False)).alias("repeats"),
            F.coalesce(untrimmed, F.lit(False)).alias("untrimmed"),
            F.coalesce(F.array_contains(items, ""), F.lit(False)).alias("blank")))
    per_title = (docs.select("show_id", F.explode(F.array(*flags)).alias("s"))
                 .select("show_id", "s.*").distinct())
    return per_title.groupBy("field").agg(
        F.count_if("is_null").alias("null_lists"), F.count_if("is_empty").alias("empty_lists"),
        F.count_if("repeats").alias("repeated"), F.count_if("untrimmed").alias("untrimmed"),
        F.count_if("blank").alias("blank"))


def _anomaly_sql(field: str) -> str:
    f = f'"{field}"'
    return f"""SELECT '{field}' AS field,
  count(*) FILTER (WHERE {f} IS NULL) AS null_lists,
  count(*) FILTER (WHERE len({f}) = 0) AS empty_lists,
  count(*) FILTER (WHERE len(list_distinct({f})) < len({f})) AS repeated,
  count(*) FILTER (WHERE len(list_filter({f}, lambda x: regexp_matches(x, '^\\s|\\s$'))) > 0) AS untrimmed,
  count(*) FILTER (WHERE list_contains({f}, '')) AS blank
FROM t"""


LIST_FIELD_ANOMALIES_SQL = (
    'WITH t AS (SELECT DISTINCT show_id, director, "cast", country, listed_in FROM title_docs)\n'
    + "\nUNION ALL\n".join(_anomaly_sql(f) for f in LIST_FIELDS) + "\n")


def titles_by_word(docs: DataFrame, word: str = "harbor") -> DataFrame:
    """Titles whose title or description holds ``word`` as a whole word, case ignored.

    Documents are filtered first and only the matching (show_id, type, title)
    rows are de-duplicated, so descriptions never travel through a shuffle.
    """
    hit = contains_word("title", word) | contains_word("description", word)
    return docs.where(hit).select("show_id", "type", "title").distinct()


TITLES_BY_WORD_SQL = """
SELECT DISTINCT show_id, type, title FROM title_docs
WHERE list_contains(regexp_split_to_array(lower(title), '[^\\p{L}]+'), 'harbor')
   OR list_contains(regexp_split_to_array(lower(description), '[^\\p{L}]+'), 'harbor')
"""


# ------------------------------------------------------------------------ graph

def cast_collaboration_components(docs: DataFrame) -> DataFrame:
    """Actors grouped into connected groups of collaborators.

    Two actors are linked when they share a cast list.  Each actor gets its
    group's name first in code-point order and the group's size; an actor
    only ever listed alone is a group of one.  Null, ``''`` and empty lists
    add nothing.
    """
    members = (distinct_titles(docs, "cast")
               .select("show_id", F.explode("cast").alias("name"))
               .where(F.col("name").isNotNull() & (F.col("name") != "")))
    components = connected_components(members, "show_id", "name")
    return (component_sizes(components)
            .select(F.col("node").alias("name"), "component", "size"))


# ------------------------------------------------------------------ folder jobs

def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.title_docs(spark, data_dir)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.raw_titles(spark, data_dir).select(*RAW_TITLE_COLUMNS, "exported_at")


def titles_to_documents_job(spark, data_dir):
    return titles_to_documents(_raw(spark, data_dir))


def raw_titles_quarantine_job(spark, data_dir):
    return raw_titles_quarantine(_raw(spark, data_dir))


def upsert_title_documents_job(spark, data_dir):
    return upsert_title_documents(_raw(spark, data_dir))


def titles_added_in_year_job(spark, data_dir):
    return titles_added_in_year(_docs(spark, data_dir))


def tv_shows_per_country_job(spark, data_dir):
    return tv_shows_per_country(_docs(spark, data_dir))


def tv_shows_per_country_all_job(spark, data_dir):
    return tv_shows_per_country_all(_docs(spark, data_dir))


def titles_per_genre_job(spark, data_dir):
    return titles_per_genre(_docs(spark, data_dir))


def titles_per_genre_all_job(spark, data_dir):
    return titles_per_genre_all(_docs(spark, data_dir))


def top_cast_job(spark, data_dir):
    return top_cast(_docs(spark, data_dir))


def top_directors_job(spark, data_dir):
    return top_directors(_docs(spark, data_dir))


def rating_distribution_job(spark, data_dir):
    return rating_distribution(_docs(spark, data_dir))


def top_genre_per_actor_job(spark, data_dir):
    return top_genre_per_actor(_docs(spark, data_dir))


def avg_duration_per_genre_job(spark, data_dir):
    return avg_duration_per_genre(_docs(spark, data_dir))


def avg_duration_per_genre_all_job(spark, data_dir):
    return avg_duration_per_genre_all(_docs(spark, data_dir))


def top_director_cast_pairs_job(spark, data_dir):
    return top_director_cast_pairs(_docs(spark, data_dir))


def tv_seasons_distribution_job(spark, data_dir):
    return tv_seasons_distribution(_docs(spark, data_dir))


def titles_added_per_year_job(spark, data_dir):
    return titles_added_per_year(_docs(spark, data_dir))


def duplicate_title_documents_job(spark, data_dir):
    return duplicate_title_documents(_docs(spark, data_dir))


def rating_by_type_job(spark, data_dir):
    return rating_by_type(_docs(spark, data_dir))


def titles_per_release_year_type_job(spark, data_dir):
    return titles_per_release_year_type(_docs(spark, data_dir))


def cast_size_distribution_job(spark, data_dir):
    return cast_size_distribution(_docs(spark, data_dir))


def release_to_added_gap_job(spark, data_dir):
    return release_to_added_gap(_docs(spark, data_dir))


def titles_per_country_job(spark, data_dir):
    return titles_per_country(_docs(spark, data_dir))


def top_genre_per_country_job(spark, data_dir):
    return top_genre_per_country(_docs(spark, data_dir))


def avg_movie_minutes_per_country_job(spark, data_dir):
    return avg_movie_minutes_per_country(_docs(spark, data_dir))


def country_coproduction_pairs_job(spark, data_dir):
    return country_coproduction_pairs(_docs(spark, data_dir))


def genre_pairs_job(spark, data_dir):
    return genre_pairs(_docs(spark, data_dir))


def list_field_anomalies_job(spark, data_dir):
    return list_field_anomalies(_docs(spark, data_dir))


def titles_added_per_month_job(spark, data_dir):
    return titles_added_per_month(_docs(spark, data_dir))


def director_genre_profile_job(spark, data_dir):
    return director_genre_profile(_docs(spark, data_dir))


def cast_debut_year_job(spark, data_dir):
    return cast_debut_year(_docs(spark, data_dir))


def cast_collaboration_components_job(spark, data_dir):
    return cast_collaboration_components(_docs(spark, data_dir))


def titles_by_word_job(spark, data_dir):
    return titles_by_word(_docs(spark, data_dir))


def genre_trends_job(spark, data_dir):
    return genre_trends(_docs(spark, data_dir))
