"""Jobs that follow athletes, committees and titles over time.

They rank successive Games, settle conflicting rows and compare states of one table.  Each has a
DuckDB statement of the same result beside it (``*_SQL``), used by the tests.  Windows
run over rows already reduced to one per Games or export, so a hot key costs no more than
the number of Games or exports it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.medals import GOLD, is_medal
from tally.functions.text import integer_text_or_null
from tally.operators.cleaning import drop_header_rows
from tally.operators.joins import lookup_join
from tally.plans.athletes import MALFORMED_NAME_FRAGMENT, distinct_results, results
from tally.session import stored
from tally.sources import tables
from tally.sources.schemas import ATHLETE_COLUMNS, RAW_TITLE_COLUMNS

MEDAL_COLUMNS = {"Gold": "golds", "Silver": "silvers", "Bronze": "bronzes"}


# ---------------------------------------------------------------- revised tables

def medal_table_revisions(events: DataFrame, days: int = 7) -> DataFrame:
    """Committees whose medals or rank differ between a Games' first medal table and the final one.

    The first table counts the results that arrived within ``days`` days of the Games' first
    row; a result sent again keeps its first arrival.  Ranks are standard
    competition ranks, null without a medal.
    """
    opened = results(events).groupBy("Games").agg(F.min("loaded_at").alias("opened"))
    medals = results(events).where(is_medal()).groupBy(*ATHLETE_COLUMNS).agg(F.min("loaded_at").alias("arrived"))
    early = F.col("arrived") <= F.col("opened") + F.make_dt_interval(F.lit(days))
    states = {"first": early, "final": F.lit(True)}
    counted = medals.join(opened, "Games").groupBy("Games", "NOC").agg(
        *[F.count_if((F.col("Medal") == medal) & seen).alias(f"{state}_{name}")
          for medal, name in MEDAL_COLUMNS.items() for state, seen in states.items()])
    for state in states:
        names = [f"{state}_{name}" for name in MEDAL_COLUMNS.values()]
        rank = F.rank().over(Window.partitionBy("Games").orderBy(*[F.desc(n) for n in names]))
        counted = counted.withColumn(f"{state}_rank", F.when(F.greatest(*names) > 0, rank))
    columns = [f"{state}_{name}" for name in (*MEDAL_COLUMNS.values(), "rank") for state in states]
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(columns[::2], columns[1::2])]
    return counted.where(~(same[0] & same[1] & same[2] & same[3])).select("Games", "NOC", *columns)


MEDAL_TABLE_REVISIONS_SQL = f"""
WITH r AS (SELECT {", ".join(ATHLETE_COLUMNS)}, min(loaded_at) AS arrived
           FROM athlete_events WHERE ID IS DISTINCT FROM 'ID' GROUP BY ALL),
o AS (SELECT Games, min(arrived) AS opened FROM r GROUP BY Games),
c AS (SELECT Games, NOC,
        count(*) FILTER (Medal = 'Gold' AND arrived <= opened + INTERVAL 7 DAY) AS first_golds,
        count(*) FILTER (Medal = 'Gold') AS final_golds,
        count(*) FILTER (Medal = 'Silver' AND arrived <= opened + INTERVAL 7 DAY) AS first_silvers,
        count(*) FILTER (Medal = 'Silver') AS final_silvers,
        count(*) FILTER (Medal = 'Bronze' AND arrived <= opened + INTERVAL 7 DAY) AS first_bronzes,
        count(*) FILTER (Medal = 'Bronze') AS final_bronzes
      FROM r JOIN o USING (Games) GROUP BY Games, NOC),
k AS (SELECT c.*,
        CASE WHEN first_golds + first_silvers + first_bronzes > 0 THEN (SELECT 1 + count(*) FROM c d
          WHERE d.Games = c.Games AND (d.first_golds, d.first_silvers, d.first_bronzes)
                                    > (c.first_golds, c.first_silvers, c.first_bronzes)) END AS first_rank,
        CASE WHEN final_golds + final_silvers + final_bronzes > 0 THEN (SELECT 1 + count(*) FROM c d
          WHERE d.Games = c.Games AND (d.final_golds, d.final_silvers, d.final_bronzes)
                                    > (c.final_golds, c.final_silvers, c.final_bronzes)) END AS final_rank
      FROM c)
SELECT * FROM k WHERE first_golds <> final_golds OR first_silvers <> final_silvers
  OR first_bronzes <> final_bronzes OR first_rank IS DISTINCT FROM final_rank
"""


# -------------------------------------------------------------------- title runs

def defended_golds(events: DataFrame) -> DataFrame:
    """Athletes with gold at two or more successive Games that held the event, one row per streak.

    Games without the event do not break a streak; Games with it but without the athlete's gold do.
    """
    held = results(events).select("Event", "Games").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("Event").orderBy("Games")))
    golds = results(events).where(F.col("Medal") == GOLD).select("ID", "Event", "Games").distinct()
    nth = F.row_number().over(Window.partitionBy("ID", "Event").orderBy("place"))
    return (golds.join(held, ["Event", "Games"]).withColumn("streak", F.col("place") - nth)
            .groupBy("ID", "Event", "streak")
            .agg(F.min("Games").alias("first_games"), F.max("Games").alias("last_games"),
                 F.count(F.lit(1)).alias("golds"))
            .where("golds >= 2").drop("streak"))


DEFENDED_GOLDS_SQL = """
WITH r AS (SELECT * FROM athlete_events WHERE ID IS DISTINCT FROM 'ID'),
h AS (SELECT Event, Games, row_number() OVER (PARTITION BY Event ORDER BY Games) AS place
      FROM (SELECT DISTINCT Event, Games FROM r)),
g AS (SELECT ID, Event, Games, place, lag(place) OVER (PARTITION BY ID, Event ORDER BY place) AS before
      FROM (SELECT DISTINCT ID, Event, Games FROM r WHERE Medal = 'Gold') JOIN h USING (Event, Games)),
s AS (SELECT *, sum(CASE WHEN place = before + 1 THEN 0 ELSE 1 END)
        OVER (PARTITION BY ID, Event ORDER BY place) AS streak FROM g)
SELECT ID, Event, min(Games) AS first_games, max(Games) AS last_games, count(*) AS golds
FROM s GROUP BY ID, Event, streak HAVING count(*) >= 2
"""


# ----------------------------------------------------------------- master records

def athlete_master_records(events: DataFrame, noc: DataFrame) -> DataFrame:
    """One record per athlete, each column settled on its own from conflicting and incomplete rows.

    A column takes its value from the athlete's latest year in which it is not missing, the
    smallest one if there are several.  Null, NaN, blank names and names that hold a
    quotation mark between spaces are missing.
    """
    def number(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    name = F.trim("Name")
    values = {"name": F.when((name != "") & ~F.contains("Name", F.lit(MALFORMED_NAME_FRAGMENT)), name),
              "sex": F.upper("Sex"), "noc": F.col("NOC"), "height": number("Height"), "weight": number("Weight"),
              "birth_year": F.col("Year") - F.col("Age")}
    age = F.coalesce(-F.col("Year").cast("long"), F.lit(2**62))  # of the row: later years first, unknown ones last
    rows = results(events).select("ID", age.alias("age"), *[v.alias(n) for n, v in values.items()]).distinct()
    settled = rows.groupBy("ID").agg(*[
        F.min(F.when(F.col(n).isNotNull(), F.struct("age", n))).alias(n) for n in values])
    master = settled.select("ID", *[F.col(f"{n}.{n}").alias(n) for n in values])
    regions = noc.select(F.col("NOC").alias("noc"), "region")
    return lookup_join(master, regions, "noc", "left").select("ID", "name", "sex", "noc", "region", "height", "weight", "birth_year")



ATHLETE_MASTER_RECORDS_SQL = f"""
WITH r AS (SELECT * FROM athlete_events WHERE ID IS DISTINCT FROM 'ID'),
v AS (SELECT ID, coalesce(Year, -100000) AS y,
        CASE WHEN trim(Name, ' ') <> '' AND NOT contains(Name, ' " ') THEN trim(Name, ' ') END AS name,
        upper(Sex) AS sex, NOC AS noc, CASE WHEN NOT isnan(Height) THEN Height END AS height,
        CASE WHEN NOT isnan(Weight) THEN Weight END AS weight, Year - Age AS birth_year FROM r),
m AS (SELECT ID, {", ".join(
    f"min({{'y': -y, 'v': {c}}}) FILTER ({c} IS NOT NULL).v AS {c}"
    for c in ("name", "sex", "noc", "height", "weight", "birth_year"))} FROM v GROUP BY ID)
SELECT ID, name, sex, m.noc, region, height, weight, birth_year FROM m LEFT JOIN noc_regions n ON m.noc = n.NOC
"""


# ---------------------------------------------------------------- medals by age

def medals_per_athlete_age(events: DataFrame) -> DataFrame:
    """Entries, medals and medal rate per sport and five-year age band; rows without an age are left out."""
    band = (F.floor(F.col("Age") / 5) * 5).cast("int")
    counted = (distinct_results(events).where("Age IS NOT NULL").groupBy("Sport", band.alias("age_band"))
               .agg(F.count(F.lit(1)).alias("entries"), F.count_if(is_medal()).alias("medals")))
    return counted.withColumn("medal_rate", F.col("medals") / F.col("entries"))


MEDALS_PER_ATHLETE_AGE_SQL = f"""
SELECT Sport, CAST(floor(Age / 5) * 5 AS INTEGER) AS age_band, count(*) AS entries,
  count(*) FILTER (Medal IN ('Gold', 'Silver', 'Bronze')) AS medals,
  count(*) FILTER (Medal IN ('Gold', 'Silver', 'Bronze')) / count(*) AS medal_rate
FROM (SELECT DISTINCT {", ".join(ATHLETE_COLUMNS)} FROM athlete_events WHERE ID IS DISTINCT FROM 'ID')
WHERE Age IS NOT NULL GROUP BY ALL
"""


# ------------------------------------------------------------------- return rates

def athlete_return_rates(events: DataFrame) -> DataFrame:
    """How many of each debut year's athletes took part in each later Games of the same season.

    The raw rows collapse to one per athlete and Games before they are grouped by athlete; what
    remains after that is one count for each pair of Games.
    """
    years = drop_header_rows(events, "ID").where("Year IS NOT NULL").select("Season", "ID", "Year").distinct()
    careers = years.groupBy("Season", "ID").agg(F.collect_list("Year").alias("years"))
    counts = (careers.select("Season", F.array_min("years").alias("debut_year"), F.explode("years").alias("year"))
              .groupBy("Season", "debut_year", "year").agg(F.count(F.lit(1)).alias("n")))
    pair = F.struct("debut_year", "year")
    seasons = counts.groupBy("Season").agg(
        F.map_from_entries(F.collect_list(F.struct(pair, "n"))).alias("returned"),
        F.array_sort(F.collect_set("year")).alias("games"), F.collect_set("debut_year").alias("debuts"))
    later = F.filter("games", lambda y: y >= F.col("debut_year"))
    rows = (seasons.select("Season", "returned", "games", F.explode("debuts").alias("debut_year"))
            .select("Season", "returned", "debut_year", F.posexplode(later).alias("games_later", "year")))
    debutants = F.try_element_at("returned", F.struct("debut_year", F.col("debut_year").alias("year")))
    returned = F.coalesce(F.try_element_at("returned", pair), F.lit(0))
    return rows.select("Season", "debut_year", "games_later", debutants.alias("debutants"), returned.alias("returned"),
                       (returned / debutants).alias("return_rate"))


ATHLETE_RETURN_RATES_SQL = """
WITH y AS (SELECT DISTINCT Season, ID, Year FROM athlete_events WHERE ID IS DISTINCT FROM 'ID' AND Year IS NOT NULL),
g AS (SELECT Season, Year, row_number() OVER (PARTITION BY Season ORDER BY Year) AS nth FROM (SELECT DISTINCT Season, Year FROM y)),
d AS (SELECT Season, ID, min(Year) AS debut_year FROM y GROUP BY Season, ID),
n AS (SELECT Season, debut_year, count(*) AS debutants FROM d GROUP BY Season, debut_year),
r AS (SELECT Season, debut_year, Year, count(*) AS returned FROM d JOIN y USING (Season, ID) GROUP BY ALL)
SELECT n.Season, n.debut_year, CAST(b.nth - a.nth AS INTEGER) AS games_later, debutants,
  coalesce(returned, 0) AS returned, coalesce(returned, 0) / debutants AS return_rate
FROM n JOIN g a ON a.Season = n.Season AND a.Year = n.debut_year JOIN g b ON b.Season = n.Season AND b.Year >= n.debut_year
LEFT JOIN r ON r.Season = n.Season AND r.debut_year = n.debut_year AND r.Year = b.Year
"""


# ----------------------------------------------------------------- title versions

CONTENT = RAW_TITLE_COLUMNS[1:]


def title_exports(raw: DataFrame) -> DataFrame:
    """One row per title and export: the smallest where rows of one export differ.

    ``show_id`` becomes a number; rows in which it is none are left out.
    """
    valid = raw.withColumn("show_id", integer_text_or_null("show_id", "bigint")).where("show_id IS NOT NULL")
    return (valid.groupBy("show_id", "exported_at").agg(F.min(F.struct(*CONTENT)).alias("content"))
            .select("show_id", "exported_at", "content.*"))


def title_versions(exports: DataFrame) -> DataFrame:
    """Versions of each title from ``title_exports`` rows, with the span in which each was valid.

    An export that repeats the one before adds no version; ``changed`` names the columns that
    differ from the version before.
    """
    by_time = Window.partitionBy("show_id").orderBy("exported_at")
    before = F.lag(F.struct(*CONTENT)).over(by_time)
    differs = [F.when(~F.col(f"before.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in CONTENT]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    versions = (exports.withColumn("before", before).withColumn("changed", changed)
                .where(F.col("before").isNull() | (F.size("changed") > 0)))
    return versions.select("show_id", F.row_number().over(by_time).alias("version"), F.col("exported_at").alias("valid_from"),
                           F.lead("exported_at").over(by_time).alias("valid_to"), "changed", *CONTENT)


_CONTENT_SQL = ", ".join(f'"{c}"' for c in CONTENT)
TITLE_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT CAST(trim(show_id, ' \t\n\r') AS BIGINT) AS show_id, exported_at, {_CONTENT_SQL} FROM raw_titles
           WHERE regexp_full_match(trim(show_id, ' \t\n\r'), '[+-]?[0-9]+')
             AND TRY_CAST(trim(show_id, ' \t\n\r') AS BIGINT) IS NOT NULL),
e AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY show_id, exported_at ORDER BY {_CONTENT_SQL}) = 1),
p AS (SELECT *, row_number() OVER w AS nth, {", ".join(f'lag("{c}") OVER w AS "before_{c}"' for c in CONTENT)}
      FROM e WINDOW w AS (PARTITION BY show_id ORDER BY exported_at)),
c AS (SELECT *, CASE WHEN nth = 1 THEN [] ELSE list_filter([{", ".join(
    f'''CASE WHEN "{c}" IS DISTINCT FROM "before_{c}" THEN '{c}' END''' for c in CONTENT)}], lambda x: x IS NOT NULL) END AS changed FROM p)
SELECT show_id, CAST(row_number() OVER w AS INTEGER) AS version, exported_at AS valid_from,
  lead(exported_at) OVER w AS valid_to, changed, {_CONTENT_SQL}
FROM c WHERE nth = 1 OR len(changed) > 0 WINDOW w AS (PARTITION BY show_id ORDER BY exported_at)
"""


def medal_table_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return medal_table_revisions(tables.athlete_events(spark, data_dir))


def defended_golds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return defended_golds(tables.athlete_events(spark, data_dir))


def athlete_master_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table, written once so that other reports read it rather than the raw rows."""
    return stored(athlete_master_records(tables.athlete_events(spark, data_dir), tables.noc_regions(spark, data_dir)),
                  "athlete-master")


def medals_per_athlete_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals_per_athlete_age(tables.athlete_events(spark, data_dir))


def athlete_return_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return athlete_return_rates(tables.athlete_events(spark, data_dir))
