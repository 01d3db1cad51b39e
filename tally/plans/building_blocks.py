"""Each building block of the jobs, applied on its own to the tables.

The jobs in ``athletes`` and ``catalogue`` compose these operators; here each
one runs alone over the athlete and catalogue tables so it can be timed,
inspected with ``explain()`` and checked against its DuckDB statement
(``*_SQL``).  Where an operator is a single Spark call, that call is used
directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.lists import keep_if, split_list_field
from tally.functions.medals import BRONZE, GOLD, MEDALS, SILVER, is_medal, medal_counts
from tally.functions.text import blank_on_full_match, regex_extract_or_null, regex_test
from tally.operators.aggregates import arg_max_per_group, value_counts
from tally.operators.cleaning import drop_header_rows
from tally.operators.joins import lookup_join
from tally.operators.ranking import dense_rank_all, top_k
from tally.plans import athletes, catalogue
from tally.sources import tables

_NO_HEADER = "WHERE ID IS DISTINCT FROM 'ID'"
_MEDAL = "Medal IN ('Gold', 'Silver', 'Bronze')"

#: Team suffix pattern: text before the first hyphen after the first character.
TEAM_PATTERN = r"^(.+?)(?:-.*)?$"
#: A name is malformed when it holds a space, a double quote and a space.
MALFORMED_NAME_PATTERN = '.* " .*'
MINUTES_PATTERN = catalogue.MINUTES_PATTERN


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return athletes.results(tables.athlete_events(spark, data_dir))


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.title_docs(spark, data_dir)


# ------------------------------------------------------------ projections, filters

def project_rename_job(spark, data_dir):
    """Keep, rename and compute columns: athlete, Games and birth year."""
    return _events(spark, data_dir).select(
        F.col("ID").alias("athlete_id"), F.col("Name").alias("athlete"), "Games",
        (F.col("Year") - F.col("Age")).alias("birth_year"))


PROJECT_RENAME_SQL = f"""
SELECT ID AS athlete_id, Name AS athlete, Games, Year - Age AS birth_year
FROM athlete_events {_NO_HEADER}
"""


def project_positional_job(spark, data_dir):
    """Pick columns by position (first, seventh and ninth) and rename them."""
    events = _events(spark, data_dir)
    cols = events.columns
    return events.select(F.col(cols[0]).alias("athlete_id"), F.col(cols[6]).alias("team"),
                         F.col(cols[8]).alias("games"))


PROJECT_POSITIONAL_SQL = f"SELECT ID AS athlete_id, Team AS team, Games AS games FROM athlete_events {_NO_HEADER}"


def flatten_struct_job(spark, data_dir):
    """Group on a composite struct key, then lift its fields to columns."""
    grouped = _events(spark, data_dir).groupBy(F.struct("Games", "NOC").alias("key")).agg(
        F.count(F.lit(1)).alias("entries"))
    return grouped.select("key.*", "entries")


FLATTEN_STRUCT_SQL = f"SELECT Games, NOC, count(*) AS entries FROM athlete_events {_NO_HEADER} GROUP BY Games, NOC"


def drop_header_rows_job(spark, data_dir):
    """Raw rows without the copied header lines."""
    return drop_header_rows(tables.athlete_events(spark, data_dir), "ID")


DROP_HEADER_ROWS_SQL = f"SELECT * FROM athlete_events {_NO_HEADER}"


def filter_equals_job(spark, data_dir):
    """Rows equal to a constant: gold medal entries."""
    return _events(spark, data_dir).where(F.col("Medal") == GOLD)


FILTER_EQUALS_SQL = f"SELECT * FROM athlete_events {_NO_HEADER} AND Medal = 'Gold'"


def filter_any_of_job(spark, data_dir):
    """A disjunction of equalities: rows with any medal."""
    return _events(spark, data_dir).where(F.col("Medal").isin(*MEDALS))


FILTER_ANY_OF_SQL = f"SELECT * FROM athlete_events {_NO_HEADER} AND {_MEDAL}"


def filter_compare_columns_job(spark, data_dir):
    """Compare two columns of one row: athletes lighter than height minus 100 cm."""
    return (_events(spark, data_dir).where(F.col("Weight") < F.col("Height") - 100)
            .select("ID", "Name", "Games", "Height", "Weight"))


FILTER_COMPARE_COLUMNS_SQL = f"""
SELECT ID, Name, Games, Height, Weight FROM athlete_events {_NO_HEADER} AND Weight < Height - 100
"""


def filter_regex_job(spark, data_dir):
    """Documents whose title has a word ending in "ing" (a regular expression filter)."""
    return _docs(spark, data_dir).where(F.col("title").rlike(r"[A-Za-z]ing( |$)")).select("show_id", "title")


FILTER_REGEX_SQL = "SELECT show_id, title FROM title_docs WHERE regexp_matches(title, '[A-Za-z]ing( |$)')"


def fill_nulls_job(spark, data_dir):
    """Per-column null defaults of the cleaning job, rows otherwise unchanged."""
    return _events(spark, data_dir).fillna(athletes.CLEANING_DEFAULTS)


FILL_NULLS_SQL = f"""
SELECT ID, Name, Sex, coalesce(Age, 0) AS Age, coalesce(Height, 0.0) AS Height,
  coalesce(Weight, 0.0) AS Weight, Team, NOC, Games, Year, Season, City, Sport, Event,
  coalesce(Medal, 'Not Avail') AS Medal, loaded_at
FROM athlete_events {_NO_HEADER}
"""


# ------------------------------------------------------------------------ joins

def lookup_join_job(spark, data_dir):
    """Rows joined to the committee lookup; unmatched codes are dropped."""
    return lookup_join(_events(spark, data_dir).select("ID", "NOC", "Games", "Medal"),
                       tables.noc_regions(spark, data_dir).select("NOC", "region"), "NOC")


LOOKUP_JOIN_SQL = f"""
SELECT e.NOC, e.ID, e.Games, e.Medal, r.region
FROM athlete_events e JOIN noc_regions r ON e.NOC = r.NOC WHERE e.ID IS DISTINCT FROM 'ID'
"""


def composite_key_join_job(spark, data_dir):
    """Two aggregates joined on (Games, NOC): distinct athletes and medal rows."""
    events = _events(spark, data_dir)
    a = events.groupBy("Games", "NOC").agg(F.count_distinct("ID").alias("athletes"))
    m = events.groupBy("Games", "NOC").agg(F.count_if(is_medal()).alias("medals"))
    return a.join(m, ["Games", "NOC"], "inner")


COMPOSITE_KEY_JOIN_SQL = f"""
SELECT Games, NOC, count(DISTINCT ID) AS athletes, count(*) FILTER (WHERE {_MEDAL}) AS medals
FROM athlete_events {_NO_HEADER} AND Games IS NOT NULL AND NOC IS NOT NULL GROUP BY Games, NOC
"""


def attach_group_aggregate_job(spark, data_dir):
    """Each row with its sport's oldest age attached (an aggregate joined back).

    There is one aggregate row per sport, and the set of sports does not grow
    with the rows, so it is broadcast and the rows stay where they are.
    """
    events = _events(spark, data_dir).where(F.col("Sport").isNotNull())
    oldest = events.groupBy("Sport").agg(F.max("Age").alias("sport_max_age"))
    return events.select("ID", "Sport", "Age").join(F.broadcast(oldest), "Sport")


ATTACH_GROUP_AGGREGATE_SQL = f"""
SELECT e.Sport, e.ID, e.Age, m.sport_max_age
FROM athlete_events e JOIN (SELECT Sport, max(Age) AS sport_max_age FROM athlete_events
                            {_NO_HEADER} GROUP BY Sport) m ON e.Sport = m.Sport
WHERE e.ID IS DISTINCT FROM 'ID'
"""


# ------------------------------------------------------------------ aggregations

def distinct_rows_job(spark, data_dir):
    """Result rows equal in all 15 columns kept once."""
    return athletes.distinct_results(tables.athlete_events(spark, data_dir))


DISTINCT_ROWS_SQL = athletes.DISTINCT_ROWS_SQL.strip("()")


def group_count_job(spark, data_dir):
    """Documents per rating; '' and null are groups of their own."""
    return value_counts(_docs(spark, data_dir), "rating", "rating")


GROUP_COUNT_SQL = "SELECT rating, count(*) AS count FROM title_docs GROUP BY rating"


def group_count_composite_job(spark, data_dir):
    """Non-null ages per (Games, Sport, Sex)."""
    return _events(spark, data_dir).groupBy("Games", "Sport", "Sex").agg(F.count("Age").alias("ages"))


GROUP_COUNT_COMPOSITE_SQL = f"""
SELECT Games, Sport, Sex, count(Age) AS ages FROM athlete_events {_NO_HEADER} GROUP BY Games, Sport, Sex
"""


def conditional_count_job(spark, data_dir):
    """Gold rows per (Games, NOC), committees without gold kept with 0."""
    return _events(spark, data_dir).groupBy("Games", "NOC").agg(
        F.count_if(F.col("Medal") == GOLD).alias("golds"))


CONDITIONAL_COUNT_SQL = f"""
SELECT Games, NOC, count(*) FILTER (WHERE Medal = 'Gold') AS golds
FROM athlete_events {_NO_HEADER} GROUP BY Games, NOC
"""


def category_tally_job(spark, data_dir):
    """One count per medal and their total per (Games, Sport), in one pass."""
    return _events(spark, data_dir).groupBy("Games", "Sport").agg(*medal_counts())


CATEGORY_TALLY_SQL = f"""
SELECT Games, Sport, count(*) FILTER (WHERE Medal = 'Gold') AS golds,
  count(*) FILTER (WHERE Medal = 'Silver') AS silvers,
  count(*) FILTER (WHERE Medal = 'Bronze') AS bronzes,
  count(*) FILTER (WHERE {_MEDAL}) AS total
FROM athlete_events {_NO_HEADER} GROUP BY Games, Sport
"""


def conditional_sum_job(spark, data_dir):
    """Movies and TV shows per genre as sums of 1/0 conditions."""
    entries = _docs(spark, data_dir).select(F.explode("listed_in").alias("genre"), "type")
    return entries.groupBy("genre").agg(
        F.sum(F.when(F.col("type") == catalogue.MOVIE, 1).otherwise(0)).cast("long").alias("movies"),
        F.sum(F.when(F.col("type") == catalogue.TV_SHOW, 1).otherwise(0)).cast("long").alias("tv_shows"))


CONDITIONAL_SUM_SQL = """
SELECT genre, CAST(sum(CASE WHEN type = 'Movie' THEN 1 ELSE 0 END) AS BIGINT) AS movies,
  CAST(sum(CASE WHEN type = 'TV Show' THEN 1 ELSE 0 END) AS BIGINT) AS tv_shows
FROM (SELECT unnest(listed_in) AS genre, type FROM title_docs) GROUP BY genre
"""


def count_distinct_job(spark, data_dir):
    """Exact distinct athletes per Games."""
    return _events(spark, data_dir).groupBy("Games").agg(F.count_distinct("ID").alias("athletes"))


COUNT_DISTINCT_SQL = f"SELECT Games, count(DISTINCT ID) AS athletes FROM athlete_events {_NO_HEADER} GROUP BY Games"


def group_max_job(spark, data_dir):
    """Oldest age per sport."""
    return _events(spark, data_dir).groupBy("Sport").agg(F.max("Age").alias("max_age"))


GROUP_MAX_SQL = f"SELECT Sport, max(Age) AS max_age FROM athlete_events {_NO_HEADER} GROUP BY Sport"


def nth_largest_distinct(df: DataFrame, keys: list[str], value: str, n: int, name: str) -> DataFrame:
    """The ``n``-th largest distinct ``value`` per group, or the smallest if there are fewer.

    Distinct (key, value) pairs are ranked per group with a group limit on
    both sides of the shuffle, so each group carries at most ``n`` rows.
    """
    distinct = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    kept = distinct.withColumn("__r", F.dense_rank().over(w)).where(F.col("__r") <= n)
    return kept.groupBy(*keys).agg(F.min(value).alias(name))


def nth_largest_distinct_job(spark, data_dir):
    """The third largest distinct age per sport (the smallest when fewer than three)."""
    return nth_largest_distinct(_events(spark, data_dir), ["Sport"], "Age", 3, "third_age")


NTH_LARGEST_DISTINCT_SQL = f"""
SELECT Sport, min(Age) AS third_age FROM (
  SELECT Sport, Age, dense_rank() OVER (PARTITION BY Sport ORDER BY Age DESC) AS r
  FROM (SELECT DISTINCT Sport, Age FROM athlete_events {_NO_HEADER} AND Age IS NOT NULL))
WHERE r <= 3 GROUP BY Sport
"""


def group_avg_job(spark, data_dir):
    """Mean weight per sport and sex over non-null weights."""
    return _events(spark, data_dir).groupBy("Sport", "Sex").agg(F.avg("Weight").alias("avg_weight"))


GROUP_AVG_SQL = f"SELECT Sport, Sex, avg(Weight) AS avg_weight FROM athlete_events {_NO_HEADER} GROUP BY Sport, Sex"


def ordered_first_job(spark, data_dir):
    """Each committee's sport with most rows, ties to the first sport (an arg-max)."""
    rows = _events(spark, data_dir).groupBy("NOC", "Sport").agg(F.count(F.lit(1)).alias("entries"))
    return arg_max_per_group(rows, ["NOC"], "Sport", "entries")


ORDERED_FIRST_SQL = f"""
SELECT NOC, arg_min(Sport, (-n, Sport)) AS Sport, max(n) AS entries FROM (
  SELECT NOC, Sport, count(*) AS n FROM athlete_events {_NO_HEADER} GROUP BY NOC, Sport)
GROUP BY NOC
"""


def group_concat_job(spark, data_dir):
    """Per Games, its distinct host cities joined by commas in code-point order."""
    cities = _events(spark, data_dir).select("Games", "City").where(F.col("City").isNotNull()).distinct()
    return cities.groupBy("Games").agg(
        F.array_join(F.array_sort(F.collect_list("City")), ",").alias("cities"))


GROUP_CONCAT_SQL = f"""
SELECT Games, array_to_string(list_sort(list_distinct(list(City))), ',') AS cities
FROM athlete_events {_NO_HEADER} AND City IS NOT NULL GROUP BY Games
"""


# -------------------------------------------------------------- ranking and order

def _medals_per_athlete(spark, data_dir):
    return _events(spark, data_dir).groupBy("ID").agg(F.count_if(is_medal()).alias("medals"))


def dense_rank_global_job(spark, data_dir):
    """Every athlete dense-ranked by medal rows over the whole table (ties share a rank)."""
    return dense_rank_all(_medals_per_athlete(spark, data_dir), "medals").select("ID", "medals", "rank")


DENSE_RANK_GLOBAL_SQL = f"""
SELECT ID, medals, CAST(dense_rank() OVER (ORDER BY medals DESC) AS INTEGER) AS rank FROM (
  SELECT ID, count(*) FILTER (WHERE {_MEDAL}) AS medals FROM athlete_events {_NO_HEADER} GROUP BY ID)
"""


def top_n_per_group_job(spark, data_dir, n: int = 3):
    """Per Games, the three athletes with most medal rows (ties by ID)."""
    per = _events(spark, data_dir).groupBy("Games", "ID").agg(F.count_if(is_medal()).alias("medals"))
    w = Window.partitionBy("Games").orderBy(F.col("medals").desc(), F.col("ID").asc_nulls_first())
    return per.withColumn("place", F.row_number().over(w)).where(F.col("place") <= n)


TOP_N_PER_GROUP_SQL = f"""
SELECT * FROM (
  SELECT Games, ID, medals,
    CAST(row_number() OVER (PARTITION BY Games ORDER BY medals DESC, ID ASC NULLS FIRST) AS INTEGER) AS place
  FROM (SELECT Games, ID, count(*) FILTER (WHERE {_MEDAL}) AS medals
        FROM athlete_events {_NO_HEADER} GROUP BY Games, ID))
WHERE place <= 3
"""


def sort_multi_key_job(spark, data_dir):
    """All documents sorted by release year descending, then title and show_id ascending."""
    return _docs(spark, data_dir).select("show_id", "title", "release_year").orderBy(
        F.col("release_year").desc(), F.col("title").asc(), F.col("show_id").asc())


SORT_MULTI_KEY_SQL = "SELECT show_id, title, release_year FROM title_docs"


def limit_rows_job(spark, data_dir, n: int = 20):
    """Any ``n`` documents, with no order asked for."""
    return _docs(spark, data_dir).select("show_id", "type", "title").limit(n)


def top_k_job(spark, data_dir, k: int = 10):
    """The ten athletes with most medal rows (ties by ID)."""
    return top_k(_medals_per_athlete(spark, data_dir),
                 [F.col("medals").desc(), F.col("ID").asc_nulls_first()], k)


TOP_K_SQL = f"""
SELECT ID, count(*) FILTER (WHERE {_MEDAL}) AS medals FROM athlete_events {_NO_HEADER}
GROUP BY ID ORDER BY medals DESC, ID ASC NULLS FIRST LIMIT 10
"""


def sort_within_group_job(spark, data_dir):
    """Medal table rows ordered by Games, then total descending and code within each Games."""
    table = athletes.medal_table_per_noc_games(tables.athlete_events(spark, data_dir))
    return (table.repartition("Games")
            .sortWithinPartitions("Games", F.col("total").desc(), "NOC"))


SORT_WITHIN_GROUP_SQL = athletes.MEDAL_TABLE_PER_NOC_GAMES_SQL


# ------------------------------------------------------- scalar and list functions

def conditional_value_job(spark, data_dir):
    """Medal points per entry: 3, 2, 1 or 0; null when the medal is null."""
    m = F.col("Medal")
    points = (F.when(m == GOLD, 3).when(m == SILVER, 2).when(m == BRONZE, 1)
              .when(m.isNotNull(), 0))
    return _events(spark, data_dir).select("ID", "Games", "Event", points.alias("points"))


CONDITIONAL_VALUE_SQL = f"""
SELECT ID, Games, Event, CASE WHEN Medal = 'Gold' THEN 3 WHEN Medal = 'Silver' THEN 2
  WHEN Medal = 'Bronze' THEN 1 WHEN Medal IS NOT NULL THEN 0 END AS points
FROM athlete_events {_NO_HEADER}
"""


def coalesce_columns_job(spark, data_dir):
    """Display name of each committee: its notes when present, else its region."""
    noc = tables.noc_regions(spark, data_dir)
    return noc.select("NOC", F.coalesce(F.col("notes"), F.col("region")).alias("display_name"))


COALESCE_COLUMNS_SQL = "SELECT NOC, coalesce(notes, region) AS display_name FROM noc_regions"


def blank_on_full_match_job(spark, data_dir):
    """Names blanked when the whole name matches the malformed-name pattern."""
    return _events(spark, data_dir).select(
        "ID", blank_on_full_match("Name", MALFORMED_NAME_PATTERN).alias("Name"))


BLANK_ON_FULL_MATCH_SQL = f"""
SELECT ID, CASE WHEN regexp_full_match(Name, '.* " .*') THEN '' ELSE Name END AS Name
FROM athlete_events {_NO_HEADER}
"""


def regex_extract_job(spark, data_dir):
    """Team labels with their suffix cut by a regular expression capture."""
    return _events(spark, data_dir).select(
        "Team", regex_extract_or_null("Team", TEAM_PATTERN).alias("team_stem")).distinct()


REGEX_EXTRACT_SQL = f"""
SELECT DISTINCT Team, CASE WHEN regexp_matches(Team, '^(.+?)(?:-.*)?$')
  THEN regexp_extract(Team, '^(.+?)(?:-.*)?$', 1) END AS team_stem
FROM athlete_events {_NO_HEADER}
"""


def regex_test_job(spark, data_dir):
    """Whether each document's duration is measured in minutes."""
    return _docs(spark, data_dir).select("show_id", "duration",
                                         regex_test("duration", MINUTES_PATTERN).alias("in_minutes"))


REGEX_TEST_SQL = """
SELECT show_id, duration, coalesce(regexp_full_match(duration, '[0-9]+ min'), false) AS in_minutes
FROM title_docs
"""


def split_string_job(spark, data_dir):
    """Durations split on a space."""
    return _docs(spark, data_dir).select("show_id", F.split("duration", " ").alias("pieces"))


SPLIT_STRING_SQL = "SELECT show_id, string_split(duration, ' ') AS pieces FROM title_docs"


def split_multivalue_job(spark, data_dir):
    """Export country text turned into lists: split on ', ', [] when the first piece is ''."""
    raw = tables.raw_titles(spark, data_dir)
    return raw.select("show_id", "country", split_list_field("country").alias("countries"))


SPLIT_MULTIVALUE_SQL = """
SELECT show_id, country, CASE WHEN string_split(country, ', ')[1] <> '' THEN string_split(country, ', ')
  ELSE []::VARCHAR[] END AS countries
FROM raw_titles
"""


def array_element_job(spark, data_dir):
    """The first piece of each duration (null when out of range)."""
    return _docs(spark, data_dir).select("show_id", F.get(F.split("duration", " "), 0).alias("amount"))


ARRAY_ELEMENT_SQL = "SELECT show_id, string_split(duration, ' ')[1] AS amount FROM title_docs"


def cast_numeric_job(spark, data_dir):
    """Export release years cast leniently to int (null when not a number)."""
    raw = tables.raw_titles(spark, data_dir)
    return raw.select("show_id", "release_year", F.col("release_year").try_cast("int").alias("year"))


CAST_NUMERIC_SQL = """
SELECT show_id, release_year, TRY_CAST(trim(release_year) AS INTEGER) AS year FROM raw_titles
"""


def add_columns_job(spark, data_dir):
    """Movies plus TV shows per genre, as the sum of two count columns."""
    counts = conditional_sum_job(spark, data_dir)
    return counts.select("genre", (F.col("movies") + F.col("tv_shows")).alias("total"))


ADD_COLUMNS_SQL = """
SELECT genre, count(*) FILTER (WHERE type = 'Movie') + count(*) FILTER (WHERE type = 'TV Show') AS total
FROM (SELECT unnest(listed_in) AS genre, type FROM title_docs) GROUP BY genre
"""


def array_map_conditional_job(spark, data_dir):
    """Genre lists where genres of titles not in minutes become null in place."""
    in_minutes = regex_test("duration", MINUTES_PATTERN)
    return _docs(spark, data_dir).select(
        "show_id", keep_if("listed_in", lambda g: in_minutes).alias("minute_genres"))


ARRAY_MAP_CONDITIONAL_SQL = """
SELECT show_id, list_transform(listed_in, lambda g:
  CASE WHEN coalesce(regexp_full_match(duration, '[0-9]+ min'), false) THEN g END) AS minute_genres
FROM title_docs
"""


def explode_array_job(spark, data_dir):
    """One row per cast credit."""
    return _docs(spark, data_dir).select("show_id", F.explode("cast").alias("name"))


EXPLODE_ARRAY_SQL = 'SELECT show_id, unnest("cast") AS name FROM title_docs'


def explode_pairs_job(spark, data_dir):
    """One row per (cast element, genre element) of each document."""
    docs = _docs(spark, data_dir)
    return (docs.select("show_id", F.explode("cast").alias("name"), "listed_in")
            .select("show_id", "name", F.explode("listed_in").alias("genre")))


EXPLODE_PAIRS_SQL = """
SELECT show_id, name, unnest(listed_in) AS genre
FROM (SELECT show_id, unnest("cast") AS name, listed_in FROM title_docs)
"""

