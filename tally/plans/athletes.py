"""Jobs over athlete results: cleaning, medal counts, rankings and participation.

Every job takes the raw ``athlete_events`` DataFrame (and the ``noc_regions``
lookup where needed) and returns a lazy DataFrame.  The ``*_job`` functions
load the tables from a data folder and run the job.  Each job has a DuckDB
statement of the same result beside it (``*_SQL``), used by the tests.

Conventions shared by the jobs:

* copied header lines (``ID`` equal to ``'ID'``) are dropped;
* "rows equal in all 15 source columns count once" is a ``distinct`` over the
  15 result columns, ignoring ``loaded_at``;
* a medal is exactly ``Gold``, ``Silver`` or ``Bronze``; ``NA`` and null are none.

Scale notes: every grouping is a map-side-combined hash aggregate, lookups are
plain joins that the planner broadcasts while they are small, and windows run only over aggregated rows (at most one
row per committee and Games), so a hot committee code never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.medals import GOLD, is_medal, medal_counts
from tally.functions.text import blank_when_contains, cut_before_hyphen
from tally.operators.aggregates import arg_max_per_group
from tally.operators.cleaning import distinct_rows, drop_header_rows, fill_defaults
from tally.operators.joins import join_null_safe, lookup_join
from tally.operators.ranking import (competition_rank, dense_rank_top_values,
                                     top_k, top_n_with_ties)
from tally.sources import tables
from tally.sources.schemas import ATHLETE_COLUMNS

#: Null replacements of the cleaning job; the text 'NA' is not null and stays.
CLEANING_DEFAULTS = {"Age": 0, "Height": 0.0, "Weight": 0.0, "Medal": "Not Avail"}

#: A name holding a space, a double quote and a space in that order is malformed.
MALFORMED_NAME_FRAGMENT = ' " '

_NO_HEADER = "WHERE ID IS DISTINCT FROM 'ID'"
_COLS = ", ".join(ATHLETE_COLUMNS)
#: DuckDB: raw rows without header lines, and their distinct 15-column rows.
RAW_ROWS_SQL = f"(SELECT * FROM athlete_events {_NO_HEADER})"
DISTINCT_ROWS_SQL = f"(SELECT DISTINCT {_COLS} FROM athlete_events {_NO_HEADER})"
_MEDAL = "Medal IN ('Gold', 'Silver', 'Bronze')"


def results(events: DataFrame) -> DataFrame:
    """Raw result rows without copied header lines."""
    return drop_header_rows(events, "ID")


def distinct_results(events: DataFrame) -> DataFrame:
    """Result rows equal in all 15 source columns counted once."""
    return distinct_rows(results(events), ATHLETE_COLUMNS)


def medal_count_rows(events: DataFrame, keep: list[str]) -> DataFrame:
    """Result rows for medal counts: rows without a medal keep only the columns ``keep``."""
    return results(events).select(*[F.col(c) if c in keep else F.when(is_medal(), F.col(c)).alias(c)
                                    for c in ATHLETE_COLUMNS])


def distinct_medal_rows(events: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct ``medal_count_rows``.

    About one row in ten carries a medal.  The others only show that a group
    exists, so they collapse to one row per group and task before the shuffle.
    """
    return medal_count_rows(events, keep).distinct()


# --------------------------------------------------------------------- cleaning

def clean_rows(events: DataFrame) -> DataFrame:
    """Header dropped, malformed names blanked and nulls filled; duplicates kept."""
    cleaned = results(events).select(
        *[blank_when_contains("Name", MALFORMED_NAME_FRAGMENT).alias("Name") if c == "Name"
          else F.col(c) for c in ATHLETE_COLUMNS])
    return fill_defaults(cleaned, CLEANING_DEFAULTS)


def clean_athlete_events(events: DataFrame) -> DataFrame:
    """The cleaned result set: cleaned rows, each distinct row once.

    Filling happens before duplicate removal, so a null Age and an Age of 0
    merge.  Running the job on its own output changes nothing.
    """
    return clean_rows(events).distinct()


CLEAN_ATHLETE_EVENTS_SQL = f"""
SELECT DISTINCT ID,
  CASE WHEN contains(Name, ' " ') THEN '' ELSE Name END AS Name,
  Sex, coalesce(Age, 0) AS Age, coalesce(Height, 0.0) AS Height,
  coalesce(Weight, 0.0) AS Weight, Team, NOC, Games, Year, Season, City, Sport, Event,
  coalesce(Medal, 'Not Avail') AS Medal
FROM athlete_events {_NO_HEADER}
"""


# ------------------------------------------------------------------ gold counts

def golds_per_athlete(events: DataFrame, keys=("ID", "Name", "Sex")) -> DataFrame:
    """Gold medals per athlete key, athletes without gold included with 0.

    The gold test sits inside the aggregate (``count_if``) rather than in a
    filter before it, which is what keeps the zero rows.  Repeated rows count.
    """
    return (results(events).groupBy(*keys)
            .agg(F.count_if(F.col("Medal") == GOLD).alias("Golds")))


def golds_per_id_name(events: DataFrame) -> DataFrame:
    """Gold medals per (ID, Name), without sex in the key."""
    return golds_per_athlete(events, keys=("ID", "Name"))


GOLDS_PER_ATHLETE_SQL = f"""
SELECT ID, Name, Sex, count(*) FILTER (WHERE Medal = 'Gold') AS Golds
FROM athlete_events {_NO_HEADER} GROUP BY ID, Name, Sex
"""

GOLDS_PER_ID_NAME_SQL = f"""
SELECT ID, Name, count(*) FILTER (WHERE Medal = 'Gold') AS Golds
FROM athlete_events {_NO_HEADER} GROUP BY ID, Name
"""


# ------------------------------------------------------------------ medal tally

_TALLY_NAMES = ("Golds", "Silvers", "Bronzes")


def medal_tally_per_games(events: DataFrame) -> DataFrame:
    """Golds, silvers, bronzes and their total per athlete name and Games, unranked."""
    return (results(events).groupBy("Name", "Games")
            .agg(*medal_counts(names=_TALLY_NAMES, total="Total")))


_TALLY_SQL = """count(*) FILTER (WHERE Medal = 'Gold') AS Golds,
  count(*) FILTER (WHERE Medal = 'Silver') AS Silvers,
  count(*) FILTER (WHERE Medal = 'Bronze') AS Bronzes,
  count(*) FILTER (WHERE Medal IN ('Gold', 'Silver', 'Bronze')) AS Total"""

MEDAL_TALLY_PER_GAMES_SQL = f"""
SELECT Name, Games, {_TALLY_SQL}
FROM athlete_events {_NO_HEADER} GROUP BY Name, Games
"""

PERFORMANCE_KEYS = ["Name", "Sex", "Age", "Team", "Sport", "Games"]


def top_performances(events: DataFrame, limit: int = 10) -> DataFrame:
    """The best single-Games performances, dense-ranked by golds and total.

    Groups on six keys (a null Age is a key of its own), keeps the first
    ``limit`` groups by Golds, Total and Name descending (remaining keys
    ascending break ties), then ranks those rows by (Golds, Total).  The limit
    comes before the rank, so the window sees ``limit`` rows only.
    """
    tally = (results(events).groupBy(*PERFORMANCE_KEYS)
             .agg(*medal_counts(names=_TALLY_NAMES, total="Total")))
    order = [F.col("Golds").desc(), F.col("Total").desc(), F.col("Name").desc_nulls_last()] + \
            [F.col(c).asc_nulls_first() for c in PERFORMANCE_KEYS[1:]]
    best = top_k(tally, order, limit)
    ranked = best.withColumn("rank", F.dense_rank().over(
        Window.orderBy(F.col("Golds").desc(), F.col("Total").desc())))
    return ranked.select("rank", *PERFORMANCE_KEYS, "Golds", "Silvers", "Bronzes", "Total")


TOP_PERFORMANCES_SQL = f"""
WITH tally AS (
  SELECT Name, Sex, Age, Team, Sport, Games, {_TALLY_SQL}
  FROM athlete_events {_NO_HEADER} GROUP BY Name, Sex, Age, Team, Sport, Games),
best AS (
  SELECT * FROM tally ORDER BY Golds DESC, Total DESC, Name DESC NULLS LAST,
    Sex ASC NULLS FIRST, Age ASC NULLS FIRST, Team ASC NULLS FIRST,
    Sport ASC NULLS FIRST, Games ASC NULLS FIRST LIMIT 10)
SELECT CAST(dense_rank() OVER (ORDER BY Golds DESC, Total DESC) AS INTEGER) AS rank,
  Name, Sex, Age, Team, Sport, Games, Golds, Silvers, Bronzes, Total
FROM best
"""


# ------------------------------------------------------------ female participation

def female_participation_by_team(events: DataFrame, sex: str = "F") -> DataFrame:
    """Per Games and suffix-stripped team: distinct female athletes and their top sport.

    Team is cut before its first hyphen after the first character.  The top
    sport is the one with most female rows in the group, ties to the sport
    first in code-point order.  A null Team is a group of its own, so the two
    aggregates are joined null-safely.
    """
    rows = (results(events).where(F.col("Sex") == sex)
            .select("ID", "Games", cut_before_hyphen("Team").alias("Team"), "Sport"))
    athletes = rows.groupBy("Games", "Team").agg(
        F.count_distinct("ID").alias("FemaleParticipations"))
    sport_rows = rows.groupBy("Games", "Team", "Sport").agg(F.count(F.lit(1)).alias("n"))
    top_sport = arg_max_per_group(sport_rows, ["Games", "Team"], "Sport", "n")
    joined = join_null_safe(athletes, top_sport.drop("n"), ["Games", "Team"])
    return joined.select("Games", "Team", "FemaleParticipations", "Sport")


_STRIPPED_TEAM_SQL = """CASE WHEN Team IS NULL OR Team = '' THEN NULL
       WHEN strpos(substr(Team, 2), '-') > 0 THEN substr(Team, 1, strpos(substr(Team, 2), '-'))
       ELSE Team END"""

FEMALE_PARTICIPATION_BY_TEAM_SQL = f"""
WITH f AS (
  SELECT ID, Games, {_STRIPPED_TEAM_SQL} AS Team, Sport
  FROM athlete_events {_NO_HEADER} AND Sex = 'F'),
a AS (SELECT Games, Team, count(DISTINCT ID) AS FemaleParticipations FROM f GROUP BY Games, Team),
s AS (SELECT Games, Team, Sport, count(*) AS n FROM f GROUP BY Games, Team, Sport),
t AS (SELECT Games, Team, arg_min(Sport, (-n, Sport)) AS Sport FROM s GROUP BY Games, Team)
SELECT a.Games, a.Team, a.FemaleParticipations, t.Sport
FROM a JOIN t ON a.Games = t.Games AND a.Team IS NOT DISTINCT FROM t.Team
"""


def top_female_teams(events: DataFrame, noc: DataFrame, sex: str = "F", n: int = 3) -> DataFrame:
    """Per Games, the committees with the ``n`` largest distinct female counts, ties kept.

    Rows are joined to the lookup (unmatched codes dropped) and Team becomes
    the region.  FemaleParticipations counts distinct athletes per
    (Games, region, code); the sport is the region's most-entered female sport
    per Games, summed over all codes sharing the region.  The result is ordered
    by Games, count descending, then Sport, Team and NOC.
    """
    rows = lookup_join(
        results(events).where(F.col("Sex") == sex).select("ID", "NOC", "Games", "Sport"),
        noc.select("NOC", F.col("region").alias("Team")), "NOC")
    counts = rows.groupBy("Games", "Team", "NOC").agg(
        F.count_distinct("ID").cast("int").alias("FemaleParticipations"))
    sport_rows = rows.groupBy("Games", "Team", "Sport").agg(F.count(F.lit(1)).alias("n"))
    top_sport = arg_max_per_group(sport_rows, ["Games", "Team"], "Sport", "n").drop("n")
    kept = top_n_with_ties(counts, ["Games"], "FemaleParticipations", n)
    out = kept.join(top_sport, ["Games", "Team"], "inner")
    return (out.select("Games", "Team", "NOC", "FemaleParticipations", "Sport")
            .orderBy(F.col("Games").asc_nulls_first(), F.col("FemaleParticipations").desc(),
                     F.col("Sport").asc_nulls_first(), F.col("Team").asc_nulls_first(),
                     F.col("NOC").asc_nulls_first()))


TOP_FEMALE_TEAMS_SQL = f"""
WITH f AS (
  SELECT e.ID, e.NOC, e.Games, e.Sport, r.region AS Team
  FROM athlete_events e JOIN noc_regions r ON e.NOC = r.NOC
  WHERE e.ID IS DISTINCT FROM 'ID' AND e.Sex = 'F'),
c AS (SELECT Games, Team, NOC, CAST(count(DISTINCT ID) AS INTEGER) AS FemaleParticipations
      FROM f GROUP BY Games, Team, NOC),
s AS (SELECT Games, Team, Sport, count(*) AS n FROM f GROUP BY Games, Team, Sport),
t AS (SELECT Games, Team, arg_min(Sport, (-n, Sport)) AS Sport FROM s GROUP BY Games, Team),
r AS (SELECT *, dense_rank() OVER (PARTITION BY Games ORDER BY FemaleParticipations DESC) AS k FROM c)
SELECT r.Games, r.Team, r.NOC, r.FemaleParticipations, t.Sport
FROM r JOIN t ON r.Games = t.Games AND r.Team = t.Team
WHERE r.k <= 3
ORDER BY r.Games, r.FemaleParticipations DESC, t.Sport, r.Team, r.NOC
"""


# ---------------------------------------------------------------- careers, codes

def athlete_career_span(events: DataFrame) -> DataFrame:
    """Per athlete: first and last Games year, Games attended, entries and medals."""
    return (distinct_results(events).groupBy("ID").agg(
        F.min("Year").alias("first_year"), F.max("Year").alias("last_year"),
        F.count_distinct("Games").alias("games"), F.count(F.lit(1)).alias("entries"),
        F.count_if(is_medal()).alias("medals")))


ATHLETE_CAREER_SPAN_SQL = f"""
SELECT ID, min(Year) AS first_year, max(Year) AS last_year, count(DISTINCT Games) AS games,
  count(*) AS entries, count(*) FILTER (WHERE {_MEDAL}) AS medals
FROM {DISTINCT_ROWS_SQL} GROUP BY ID
"""


def first_games_per_noc(events: DataFrame) -> DataFrame:
    """Each committee's first Games year and text, and how many Games it attended.

    Rows are first reduced to one per (NOC, Games) with a hash aggregate, so
    the struct minimum that picks the first Games (ties to the text first in
    code-point order) sorts only those few rows, not the raw rows.
    """
    per_games = (results(events).where(F.col("Year").isNotNull())
                 .groupBy("NOC", "Games").agg(F.min("Year").alias("Year")))
    first = F.min(F.struct("Year", "Games"))
    return (per_games.groupBy("NOC")
            .agg(first.alias("__first"), F.count("Games").alias("games"))
            .select("NOC", F.col("__first.Year").alias("first_year"),
                    F.col("__first.Games").alias("first_games"), "games"))


FIRST_GAMES_PER_NOC_SQL = f"""
SELECT NOC, min(Year) AS first_year, arg_min(Games, (Year, Games)) AS first_games,
  count(DISTINCT Games) AS games
FROM athlete_events {_NO_HEADER} AND Year IS NOT NULL GROUP BY NOC
"""


def top_sport_per_noc(events: DataFrame) -> DataFrame:
    """Each committee's sport with the most distinct athletes, ties to the first sport."""
    per_sport = results(events).groupBy("NOC", "Sport").agg(
        F.count_distinct("ID").alias("athletes"))
    return arg_max_per_group(per_sport, ["NOC"], "Sport", "athletes")


TOP_SPORT_PER_NOC_SQL = f"""
WITH s AS (SELECT NOC, Sport, count(DISTINCT ID) AS athletes
           FROM athlete_events {_NO_HEADER} GROUP BY NOC, Sport)
SELECT NOC, arg_min(Sport, (-athletes, Sport)) AS Sport, max(athletes) AS athletes
FROM s GROUP BY NOC
"""


def team_label_variants(events: DataFrame) -> DataFrame:
    """Per committee, distinct team labels before and after cutting suffixes."""
    team = F.col("Team")
    raw = F.when(team != "", team)
    return (results(events).groupBy("NOC").agg(
        F.count_distinct(raw).alias("raw_labels"),
        F.count_distinct(cut_before_hyphen(raw)).alias("stripped_labels")))


TEAM_LABEL_VARIANTS_SQL = f"""
SELECT NOC, count(DISTINCT NULLIF(Team, '')) AS raw_labels,
  count(DISTINCT {_STRIPPED_TEAM_SQL}) AS stripped_labels
FROM athlete_events {_NO_HEADER} GROUP BY NOC
"""


# ------------------------------------------------------------------ medal tables

def medal_table_per_noc_games(events: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total medal rows per committee and Games.

    Every athlete's row counts, so a team medal counts once per member;
    committees without medals appear with zeros.
    """
    return distinct_medal_rows(events, ["Games", "NOC"]).groupBy("Games", "NOC").agg(*medal_counts())


MEDAL_TABLE_PER_NOC_GAMES_SQL = f"""
SELECT Games, NOC, count(*) FILTER (WHERE Medal = 'Gold') AS golds,
  count(*) FILTER (WHERE Medal = 'Silver') AS silvers,
  count(*) FILTER (WHERE Medal = 'Bronze') AS bronzes,
  count(*) FILTER (WHERE {_MEDAL}) AS total
FROM {DISTINCT_ROWS_SQL} GROUP BY Games, NOC
"""


def medal_table_per_region(events: DataFrame, noc: DataFrame) -> DataFrame:
    """All-time medal table per region; codes mapped through the lookup, unmatched dropped."""
    rows = lookup_join(distinct_medal_rows(events, ["NOC"]).select("NOC", "Medal"),
                       noc.select("NOC", "region"), "NOC")
    return rows.groupBy("region").agg(F.count_distinct("NOC").alias("committees"),
                                      *medal_counts())


MEDAL_TABLE_PER_REGION_SQL = f"""
SELECT r.region, count(DISTINCT e.NOC) AS committees,
  count(*) FILTER (WHERE Medal = 'Gold') AS golds,
  count(*) FILTER (WHERE Medal = 'Silver') AS silvers,
  count(*) FILTER (WHERE Medal = 'Bronze') AS bronzes,
  count(*) FILTER (WHERE {_MEDAL}) AS total
FROM {DISTINCT_ROWS_SQL} e JOIN noc_regions r ON e.NOC = r.NOC GROUP BY r.region
"""


def top_noc_per_games_by_medals(events: DataFrame, n: int = 3) -> DataFrame:
    """Per Games, committees whose medal count is among the ``n`` largest, ties kept."""
    medals = (distinct_results(events.where(is_medal())).groupBy("Games", "NOC")
              .agg(F.count_if(is_medal()).alias("medals")).where(F.col("medals") > 0))
    return top_n_with_ties(medals, ["Games"], "medals", n, rank_name="rank")


TOP_NOC_PER_GAMES_BY_MEDALS_SQL = f"""
WITH m AS (SELECT Games, NOC, count(*) FILTER (WHERE {_MEDAL}) AS medals
           FROM {DISTINCT_ROWS_SQL} GROUP BY Games, NOC),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY Games ORDER BY medals DESC) AS INTEGER) AS rank
      FROM m WHERE medals > 0)
SELECT Games, NOC, medals, rank FROM r WHERE rank <= 3
"""


def medal_rank_per_games(events: DataFrame) -> DataFrame:
    """Committees ranked within each Games by golds, silvers, bronzes (1, 1, 3 on ties)."""
    table = (distinct_results(events.where(is_medal())).groupBy("Games", "NOC")
             .agg(*medal_counts(total="__total")).where(F.col("__total") > 0).drop("__total"))
    return competition_rank(table, ["Games"], [F.col("golds").desc(), F.col("silvers").desc(),
                                               F.col("bronzes").desc()])


MEDAL_RANK_PER_GAMES_SQL = f"""
WITH m AS (SELECT Games, NOC, count(*) FILTER (WHERE Medal = 'Gold') AS golds,
             count(*) FILTER (WHERE Medal = 'Silver') AS silvers,
             count(*) FILTER (WHERE Medal = 'Bronze') AS bronzes
           FROM {DISTINCT_ROWS_SQL} GROUP BY Games, NOC)
SELECT Games, NOC, golds, silvers, bronzes,
  CAST(rank() OVER (PARTITION BY Games ORDER BY golds DESC, silvers DESC, bronzes DESC) AS INTEGER) AS rank
FROM m WHERE golds + silvers + bronzes > 0
"""


def event_medal_counts(events: DataFrame) -> DataFrame:
    """Per Games and event: distinct entrants and rows with each medal."""
    return (distinct_results(events).groupBy("Games", "Event").agg(
        F.count_distinct("ID").alias("entrants"), *medal_counts(total=None)))


EVENT_MEDAL_COUNTS_SQL = f"""
SELECT Games, Event, count(DISTINCT ID) AS entrants,
  count(*) FILTER (WHERE Medal = 'Gold') AS golds,
  count(*) FILTER (WHERE Medal = 'Silver') AS silvers,
  count(*) FILTER (WHERE Medal = 'Bronze') AS bronzes
FROM {DISTINCT_ROWS_SQL} GROUP BY Games, Event
"""


def top_gold_athletes(events: DataFrame, n: int = 10) -> DataFrame:
    """Athletes whose gold count is among the ``n`` largest distinct gold counts.

    Ties share a dense rank, so more than ``n`` rows may appear.  Counts are
    summed per (ID, Name) with a hash aggregate first, so choosing the name
    first in code-point order touches one row per name variant; the ``n``
    best values are found with a distributed top-k and broadcast back.
    """
    per_name = (distinct_medal_rows(events, ["ID", "Name"]).groupBy("ID", "Name").agg(
        F.count_if(F.col("Medal") == GOLD).alias("golds"), F.count_if(is_medal()).alias("medals")))
    per_id = (per_name.groupBy("ID").agg(
        F.min("Name").alias("Name"), F.sum("golds").alias("golds"), F.sum("medals").alias("medals"))
        .where(F.col("golds") > 0))
    return dense_rank_top_values(per_id, "golds", n).select("rank", "ID", "Name", "golds", "medals")


TOP_GOLD_ATHLETES_SQL = f"""
WITH a AS (SELECT ID, min(Name) AS Name, count(*) FILTER (WHERE Medal = 'Gold') AS golds,
             count(*) FILTER (WHERE {_MEDAL}) AS medals
           FROM {DISTINCT_ROWS_SQL} GROUP BY ID),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY golds DESC) AS INTEGER) AS rank FROM a WHERE golds > 0)
SELECT rank, ID, Name, golds, medals FROM r WHERE rank <= 10
"""


# ------------------------------------------------------------ Games-level counts

def athletes_per_games(events: DataFrame) -> DataFrame:
    """Distinct athletes and entries per Games and sex (sex as stored)."""
    return (distinct_results(events).groupBy("Games", "Sex").agg(
        F.count_distinct("ID").alias("athletes"), F.count(F.lit(1)).alias("entries")))


ATHLETES_PER_GAMES_SQL = f"""
SELECT Games, Sex, count(DISTINCT ID) AS athletes, count(*) AS entries
FROM {DISTINCT_ROWS_SQL} GROUP BY Games, Sex
"""


def female_share_per_games(events: DataFrame) -> DataFrame:
    """Share of distinct female athletes among all distinct athletes per Games."""
    per_athlete = (results(events).groupBy("Games", "ID")
                   .agg(F.max(F.col("Sex") == "F").alias("female")))
    return (per_athlete.groupBy("Games").agg(
        F.count("ID").alias("athletes"),
        F.count_if(F.col("female") & F.col("ID").isNotNull()).alias("female"))
        .withColumn("share", F.col("female") / F.col("athletes")))


FEMALE_SHARE_PER_GAMES_SQL = f"""
SELECT Games, count(DISTINCT ID) AS athletes,
  count(DISTINCT ID) FILTER (WHERE Sex = 'F') AS female,
  CAST(count(DISTINCT ID) FILTER (WHERE Sex = 'F') AS DOUBLE) / count(DISTINCT ID) AS share
FROM {DISTINCT_ROWS_SQL} GROUP BY Games
"""


def late_arrivals_per_games(events: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per Games: rows, rows arriving more than ``lateness_days`` after the first, arrival span.

    Two passes: a per-Games aggregate of first arrival (one row per Games),
    joined back to count late rows.  The set of Games does not grow with the
    rows, so the aggregate is broadcast and a large Games stays spread over many
    tasks.
    """
    rows = results(events).select("Games", "loaded_at")
    span = rows.groupBy("Games").agg(
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"),
        F.count(F.lit(1)).alias("rows"))
    late = (join_null_safe(rows, F.broadcast(span.select("Games", "first_loaded")), ["Games"])
            .groupBy("Games").agg(F.count_if(
                F.col("loaded_at") > F.col("first_loaded") + F.expr(
                    f"INTERVAL {int(lateness_days)} DAYS")).alias("late_rows")))
    return (join_null_safe(span, late, ["Games"])
            .select("Games", "rows", "late_rows", "first_loaded", "last_loaded"))


LATE_ARRIVALS_PER_GAMES_SQL = f"""
WITH r AS {RAW_ROWS_SQL},
f AS (SELECT Games, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, count(*) AS rows
      FROM r GROUP BY Games)
SELECT f.Games, f.rows,
  count(*) FILTER (WHERE r.loaded_at > f.first_loaded + INTERVAL 7 DAY) AS late_rows,
  f.first_loaded, f.last_loaded
FROM r JOIN f ON r.Games IS NOT DISTINCT FROM f.Games
GROUP BY f.Games, f.rows, f.first_loaded, f.last_loaded
"""


def sport_entries_per_games(events: DataFrame) -> DataFrame:
    """Per Games and sport: entries and distinct athletes, committees and events."""
    return (distinct_results(events).groupBy("Games", "Sport").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("ID").alias("athletes"),
        F.count_distinct("NOC").alias("committees"), F.count_distinct("Event").alias("events")))


SPORT_ENTRIES_PER_GAMES_SQL = f"""
SELECT Games, Sport, count(*) AS entries, count(DISTINCT ID) AS athletes,
  count(DISTINCT NOC) AS committees, count(DISTINCT Event) AS events
FROM {DISTINCT_ROWS_SQL} GROUP BY Games, Sport
"""


def nations_per_games(events: DataFrame) -> DataFrame:
    """Participating and medal-winning committees per Games.

    First reduced to one row per (Games, code) with a medal flag, so the
    second aggregate counts plain rows instead of two distinct sets.
    """
    per_code = (results(events).groupBy("Games", "NOC")
                .agg(F.max(is_medal()).alias("medalled")))
    return per_code.groupBy("Games").agg(
        F.count("NOC").alias("committees"),
        F.count_if(F.col("medalled") & F.col("NOC").isNotNull()).alias("medalling"))


NATIONS_PER_GAMES_SQL = f"""
SELECT Games, count(DISTINCT NOC) AS committees,
  count(DISTINCT NOC) FILTER (WHERE {_MEDAL}) AS medalling
FROM {DISTINCT_ROWS_SQL} GROUP BY Games
"""


def host_city_conflicts(events: DataFrame) -> DataFrame:
    """Games whose rows name more than one host city, with the sorted cities.

    Cities are first reduced to (Games, City) counts, so the list collected per
    Games holds distinct cities only.
    """
    per_city = results(events).groupBy("Games", "City").agg(F.count(F.lit(1)).alias("n"))
    return (per_city.groupBy("Games")
            .agg(F.array_sort(F.collect_list("City")).alias("cities"),
                 F.sum("n").alias("rows"))
            .where(F.size("cities") >= 2))


HOST_CITY_CONFLICTS_SQL = f"""
SELECT Games, list_sort(list_distinct(list(City))) AS cities, count(*) AS rows
FROM athlete_events {_NO_HEADER} GROUP BY Games HAVING count(DISTINCT City) >= 2
"""


def duplicate_athlete_entries(events: DataFrame) -> DataFrame:
    """Groups of raw rows equal in all 15 columns that occur more than once."""
    return (results(events).groupBy(*ATHLETE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"))
        .where(F.col("copies") > 1)
        .select("ID", "Games", "Event", "copies", "first_loaded", "last_loaded"))


DUPLICATE_ATHLETE_ENTRIES_SQL = f"""
SELECT ID, Games, Event, count(*) AS copies, min(loaded_at) AS first_loaded,
  max(loaded_at) AS last_loaded
FROM athlete_events {_NO_HEADER} GROUP BY {_COLS} HAVING count(*) > 1
"""


# --------------------------------------------------------------- athlete profile

def body_profile_per_sport(events: DataFrame) -> DataFrame:
    """Mean age, height and weight per sport and sex over non-null values.

    Rows are reduced to distinct (ID, Games, Sport, Sex, Age, Height, Weight),
    so several events of one athlete in one sport and Games count once.
    """
    rows = distinct_rows(results(events),
                         ["ID", "Games", "Sport", "Sex", "Age", "Height", "Weight"])
    return rows.groupBy("Sport", "Sex").agg(
        F.count_distinct("ID").alias("athletes"), F.avg("Age").alias("avg_age"),
        F.avg("Height").alias("avg_height"), F.avg("Weight").alias("avg_weight"))


BODY_PROFILE_PER_SPORT_SQL = f"""
WITH d AS (SELECT DISTINCT ID, Games, Sport, Sex, Age, Height, Weight
           FROM athlete_events {_NO_HEADER})
SELECT Sport, Sex, count(DISTINCT ID) AS athletes, avg(Age) AS avg_age,
  avg(Height) AS avg_height, avg(Weight) AS avg_weight
FROM d GROUP BY Sport, Sex
"""


def youngest_medallist_per_sport(events: DataFrame) -> DataFrame:
    """Per sport, every athlete with a medal row at the sport's lowest medal age."""
    medal_rows = results(events).where(is_medal() & F.col("Age").isNotNull())
    names = medal_rows.select("Sport", "Age", "ID", "Name").distinct()
    per_athlete = names.groupBy("Sport", "Age", "ID").agg(F.min("Name").alias("Name"))
    youngest = medal_rows.groupBy("Sport").agg(F.min("Age").alias("Age"))
    return (join_null_safe(per_athlete, youngest, ["Sport", "Age"])
            .select("Sport", "ID", "Name", "Age"))


YOUNGEST_MEDALLIST_PER_SPORT_SQL = f"""
WITH m AS (SELECT * FROM {DISTINCT_ROWS_SQL} WHERE {_MEDAL} AND Age IS NOT NULL),
y AS (SELECT Sport, min(Age) AS Age FROM m GROUP BY Sport)
SELECT m.Sport, m.ID, min(m.Name) AS Name, m.Age
FROM m JOIN y ON m.Sport IS NOT DISTINCT FROM y.Sport AND m.Age = y.Age
GROUP BY m.Sport, m.ID, m.Age
"""


def multi_sport_athletes(events: DataFrame) -> DataFrame:
    """Athletes who competed in at least two sports, with their sorted sports."""
    per_sport = results(events).select("ID", "Sport").where(F.col("Sport").isNotNull()).distinct()
    return (per_sport.groupBy("ID")
            .agg(F.count(F.lit(1)).alias("sport_count"),
                 F.array_sort(F.collect_list("Sport")).alias("sports"))
            .where(F.col("sport_count") >= 2))


MULTI_SPORT_ATHLETES_SQL = f"""
SELECT ID, count(DISTINCT Sport) AS sport_count, list_sort(list_distinct(list(Sport))) AS sports
FROM {DISTINCT_ROWS_SQL} GROUP BY ID HAVING count(DISTINCT Sport) >= 2
"""


# ------------------------------------------------------------ further reports

def team_event_medals(events: DataFrame) -> DataFrame:
    """Medal table counting a team medal once: per (Games, NOC), distinct medalled events.

    A medal is one distinct (Games, Event, NOC, Medal) with a medal, so the
    members of a team sharing a medal count once together.
    """
    medals = (results(events).where(is_medal())
              .select("Games", "Event", "NOC", "Medal").distinct())
    return medals.groupBy("Games", "NOC").agg(*medal_counts())


TEAM_EVENT_MEDALS_SQL = f"""
SELECT Games, NOC, count(*) FILTER (WHERE Medal = 'Gold') AS golds,
  count(*) FILTER (WHERE Medal = 'Silver') AS silvers,
  count(*) FILTER (WHERE Medal = 'Bronze') AS bronzes, count(*) AS total
FROM (SELECT DISTINCT Games, Event, NOC, Medal FROM athlete_events {_NO_HEADER} AND {_MEDAL})
GROUP BY Games, NOC
"""


def medal_table_per_region_games(events: DataFrame, noc: DataFrame) -> DataFrame:
    """Medal rows per region and Games, committees merged through the lookup."""
    rows = lookup_join(distinct_medal_rows(events, ["Games", "NOC"]).select("Games", "NOC", "Medal"),
                       noc.select("NOC", "region"), "NOC")
    return rows.groupBy("Games", "region").agg(F.count_distinct("NOC").alias("committees"),
                                               *medal_counts())


MEDAL_TABLE_PER_REGION_GAMES_SQL = f"""
SELECT e.Games, r.region, count(DISTINCT e.NOC) AS committees,
  count(*) FILTER (WHERE Medal = 'Gold') AS golds,
  count(*) FILTER (WHERE Medal = 'Silver') AS silvers,
  count(*) FILTER (WHERE Medal = 'Bronze') AS bronzes,
  count(*) FILTER (WHERE {_MEDAL}) AS total
FROM {DISTINCT_ROWS_SQL} e JOIN noc_regions r ON e.NOC = r.NOC GROUP BY e.Games, r.region
"""


def athlete_name_variants(events: DataFrame) -> DataFrame:
    """Athlete IDs recorded under more than one name or sex, with the variants.

    Variants are first reduced to distinct (ID, Name, Sex), so the lists
    collected per ID hold distinct texts only.
    """
    variants = results(events).select("ID", "Name", "Sex").distinct()
    per_id = variants.groupBy("ID").agg(
        F.array_sort(F.collect_set("Name")).alias("names"),
        F.array_sort(F.collect_set("Sex")).alias("sexes"))
    return per_id.where((F.size("names") > 1) | (F.size("sexes") > 1))


ATHLETE_NAME_VARIANTS_SQL = f"""
SELECT ID, list_sort(list_distinct(list(Name))) AS names, list_sort(list_distinct(list(Sex))) AS sexes
FROM athlete_events {_NO_HEADER} GROUP BY ID
HAVING count(DISTINCT Name) > 1 OR count(DISTINCT Sex) > 1
"""


def debut_medallists(events: DataFrame) -> DataFrame:
    """Athletes who won a medal at their first Games, with the medal rows there.

    The first Games is the smallest (Year, Games) of the athlete's rows with a
    year.  Everything is aggregated per (ID, Games) first, so the arg-min and
    the join run on one row per athlete and Games.
    """
    per_games = (distinct_results(events).where(F.col("Year").isNotNull())
                 .groupBy("ID", "Games").agg(F.min("Year").alias("Year"), F.min("Name").alias("Name"),
                                             F.count_if(is_medal()).alias("medals")))
    first = (per_games.groupBy("ID").agg(F.min(F.struct("Year", "Games")).alias("__first"))
             .select("ID", F.col("__first.Games").alias("Games")))
    return (per_games.join(first, ["ID", "Games"]).where(F.col("medals") > 0)
            .select("Games", "ID", "Name", "medals"))


DEBUT_MEDALLISTS_SQL = f"""
WITH p AS (SELECT ID, Games, min(Year) AS Year, min(Name) AS Name,
             count(*) FILTER (WHERE {_MEDAL}) AS medals
           FROM {DISTINCT_ROWS_SQL} WHERE Year IS NOT NULL GROUP BY ID, Games),
f AS (SELECT ID, arg_min(Games, (Year, Games)) AS Games FROM p GROUP BY ID)
SELECT p.Games, p.ID, p.Name, p.medals FROM p JOIN f ON p.ID = f.ID AND p.Games = f.Games
WHERE p.medals > 0
"""


def medal_share_per_sport(events: DataFrame) -> DataFrame:
    """Each committee's medal rows in a sport over all Games, and its share of the sport's medals."""
    per_code = (distinct_results(events).where(is_medal())
                .groupBy("Sport", "NOC").agg(F.count(F.lit(1)).alias("medals")))
    per_sport = per_code.groupBy("Sport").agg(F.sum("medals").alias("__sport_medals"))
    return (join_null_safe(per_code, per_sport, ["Sport"])
            .select("Sport", "NOC", "medals", (F.col("medals") / F.col("__sport_medals")).alias("share")))


MEDAL_SHARE_PER_SPORT_SQL = f"""
WITH m AS (SELECT Sport, NOC, count(*) AS medals FROM {DISTINCT_ROWS_SQL} WHERE {_MEDAL} GROUP BY Sport, NOC)
SELECT Sport, NOC, medals, CAST(medals AS DOUBLE) / sum(medals) OVER (PARTITION BY Sport) AS share FROM m
"""


# ------------------------------------------------------------ approximate summaries

def approx_distinct_athletes_per_noc(events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct athletes per committee, one pass of mergeable sketches.

    Uses the DataSketches HyperLogLog aggregate: small groups are held as an
    exact list of hashes and large ones as ``2**lg_config_k`` registers, with
    a relative standard error of about ``1.04 / sqrt(2**lg_config_k)`` (0.4% at
    the default), far inside a 5% bound.  Sketches merge map-side, so a hot
    code costs one small sketch per task rather than a shuffle of its rows.
    """
    sketch = F.hll_sketch_agg("ID", lg_config_k)
    return (results(events).groupBy("NOC")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("athletes_est")))


def approx_age_quantiles_per_sport(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile age per sport over distinct entries.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most ``n / accuracy``.  ``n`` is exact.
    """
    rows = distinct_rows(results(events).where(F.col("Age").isNotNull()),
                         ["ID", "Games", "Sport", "Age"])
    q = F.percentile_approx("Age", [0.5, 0.9], accuracy)
    return (rows.groupBy("Sport").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("Sport", "n", F.col("__q")[0].cast("int").alias("age_p50"),
                    F.col("__q")[1].cast("int").alias("age_p90")))


# ------------------------------------------------------------------ folder jobs

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.athlete_events(spark, data_dir)


def _noc(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.noc_regions(spark, data_dir)


def clean_athlete_events_job(spark, data_dir):
    return clean_athlete_events(_events(spark, data_dir))


def golds_per_athlete_job(spark, data_dir):
    return golds_per_athlete(_events(spark, data_dir))


def golds_per_id_name_job(spark, data_dir):
    return golds_per_id_name(_events(spark, data_dir))


def medal_tally_per_games_job(spark, data_dir):
    return medal_tally_per_games(_events(spark, data_dir))


def top_performances_job(spark, data_dir):
    return top_performances(_events(spark, data_dir))


def female_participation_by_team_job(spark, data_dir):
    return female_participation_by_team(_events(spark, data_dir))


def top_female_teams_job(spark, data_dir):
    return top_female_teams(_events(spark, data_dir), _noc(spark, data_dir))


def athlete_career_span_job(spark, data_dir):
    return athlete_career_span(_events(spark, data_dir))


def first_games_per_noc_job(spark, data_dir):
    return first_games_per_noc(_events(spark, data_dir))


def top_sport_per_noc_job(spark, data_dir):
    return top_sport_per_noc(_events(spark, data_dir))


def team_label_variants_job(spark, data_dir):
    return team_label_variants(_events(spark, data_dir))


def medal_table_per_noc_games_job(spark, data_dir):
    return medal_table_per_noc_games(_events(spark, data_dir))


def medal_table_per_region_job(spark, data_dir):
    return medal_table_per_region(_events(spark, data_dir), _noc(spark, data_dir))


def top_noc_per_games_by_medals_job(spark, data_dir):
    return top_noc_per_games_by_medals(_events(spark, data_dir))


def medal_rank_per_games_job(spark, data_dir):
    return medal_rank_per_games(_events(spark, data_dir))


def event_medal_counts_job(spark, data_dir):
    return event_medal_counts(_events(spark, data_dir))


def top_gold_athletes_job(spark, data_dir):
    return top_gold_athletes(_events(spark, data_dir))


def athletes_per_games_job(spark, data_dir):
    return athletes_per_games(_events(spark, data_dir))


def female_share_per_games_job(spark, data_dir):
    return female_share_per_games(_events(spark, data_dir))


def late_arrivals_per_games_job(spark, data_dir):
    return late_arrivals_per_games(_events(spark, data_dir))


def sport_entries_per_games_job(spark, data_dir):
    return sport_entries_per_games(_events(spark, data_dir))


def nations_per_games_job(spark, data_dir):
    return nations_per_games(_events(spark, data_dir))


def host_city_conflicts_job(spark, data_dir):
    return host_city_conflicts(_events(spark, data_dir))


def duplicate_athlete_entries_job(spark, data_dir):
    return duplicate_athlete_entries(_events(spark, data_dir))


def body_profile_per_sport_job(spark, data_dir):
    return body_profile_per_sport(_events(spark, data_dir))


def youngest_medallist_per_sport_job(spark, data_dir):
    return youngest_medallist_per_sport(_events(spark, data_dir))


def multi_sport_athletes_job(spark, data_dir):
    return multi_sport_athletes(_events(spark, data_dir))


def team_event_medals_job(spark, data_dir):
    return team_event_medals(_events(spark, data_dir))


def medal_table_per_region_games_job(spark, data_dir):
    return medal_table_per_region_games(_events(spark, data_dir), _noc(spark, data_dir))


def athlete_name_variants_job(spark, data_dir):
    return athlete_name_variants(_events(spark, data_dir))


def debut_medallists_job(spark, data_dir):
    return debut_medallists(_events(spark, data_dir))


def medal_share_per_sport_job(spark, data_dir):
    return medal_share_per_sport(_events(spark, data_dir))


def approx_distinct_athletes_per_noc_job(spark, data_dir):
    return approx_distinct_athletes_per_noc(_events(spark, data_dir))


def approx_age_quantiles_per_sport_job(spark, data_dir):
    return approx_age_quantiles_per_sport(_events(spark, data_dir))
