"""Validation, quarantine and ingest of landed athlete result files.

``athlete_event_checks`` tags every raw row with the first check it fails (or
null); the quarantine and the valid rows are two filters of that one tagged
DataFrame.  Ingest reads landed CSV by position and writes a typed table
partitioned by Games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.medals import MEDALS
from tally.functions.text import is_ascii_digits
from tally.operators.cleaning import drop_header_rows
from tally.operators.joins import lookup_join
from tally.sources import tables
from tally.sources.readers import read_landed_athlete_csv
from tally.session import checkpoint_root
from tally.sources.schemas import LANDED_ATHLETE_EVENT_SCHEMA

#: Medal texts accepted by validation: the three medals and the text 'NA'.
VALID_MEDAL_TEXTS = MEDALS + ("NA",)

#: Checks in the order they are applied; a row gets the first one it fails.
CHECK_ORDER = ("header", "bad_id", "bad_sex", "bad_games", "bad_medal", "unknown_noc")

QUARANTINE_COLUMNS = ["ID", "Name", "Games", "Event", "NOC", "loaded_at", "reason"]


def athlete_event_checks(events: DataFrame, noc: DataFrame) -> DataFrame:
    """Every raw row plus ``reason``: the first failed check, or null if it passes."""
    known = noc.select("NOC").distinct().withColumn("__known", F.lit(True))
    tagged = events.join(known, "NOC", "left")
    games_text = F.concat_ws(" ", F.col("Year").cast("string"), F.col("Season"))
    reason = (
        F.when(F.col("ID").eqNullSafe("ID"), "header")
        .when(~is_ascii_digits("ID"), "bad_id")
        .when(~F.coalesce(F.col("Sex").isin("M", "F"), F.lit(False)), "bad_sex")
        .when(F.col("Year").isNull() | F.col("Season").isNull()
              | ~F.col("Games").eqNullSafe(games_text), "bad_games")
        .when(F.col("Medal").isNotNull() & ~F.col("Medal").isin(*VALID_MEDAL_TEXTS), "bad_medal")
        .when(F.col("__known").isNull(), "unknown_noc"))
    return tagged.withColumn("reason", reason).drop("__known").select(*events.columns, "reason")


def athlete_event_quarantine(events: DataFrame, noc: DataFrame) -> DataFrame:
    """Raw rows failing a check, repeats included, with the first failed check."""
    return (athlete_event_checks(events, noc).where(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS))


def valid_athlete_events(events: DataFrame, noc: DataFrame) -> DataFrame:
    """Raw rows passing every check, unchanged."""
    checked = athlete_event_checks(events, noc)
    return checked.where(F.col("reason").isNull()).drop("reason")


def write_validated(events: DataFrame, noc: DataFrame, valid_path: str,
                    quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write passing rows and quarantined rows to two Parquet tables.

    The tagged rows are checkpointed once, so both outputs come from one
    evaluation of the checks and the lookup join.
    """
    checkpoint_root(events.sparkSession)
    checked = athlete_event_checks(events, noc).checkpoint()
    checked.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(valid_path)
    (checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
     .write.mode(mode).parquet(quarantine_path))


ATHLETE_EVENT_QUARANTINE_SQL = """
WITH c AS (
  SELECT e.*, CASE
    WHEN e.ID IS NOT DISTINCT FROM 'ID' THEN 'header'
    WHEN NOT coalesce(regexp_full_match(e.ID, '[0-9]+'), false) THEN 'bad_id'
    WHEN NOT coalesce(e.Sex IN ('M', 'F'), false) THEN 'bad_sex'
    WHEN e.Year IS NULL OR e.Season IS NULL
      OR e.Games IS DISTINCT FROM CAST(e.Year AS VARCHAR) || ' ' || e.Season THEN 'bad_games'
    WHEN e.Medal IS NOT NULL AND e.Medal NOT IN ('Gold', 'Silver', 'Bronze', 'NA') THEN 'bad_medal'
    WHEN NOT EXISTS (SELECT 1 FROM noc_regions r WHERE r.NOC = e.NOC) THEN 'unknown_noc'
  END AS reason
  FROM athlete_events e)
SELECT ID, Name, Games, Event, NOC, loaded_at, reason FROM c WHERE reason IS NOT NULL
"""


def unmatched_noc_codes(events: DataFrame, noc: DataFrame) -> DataFrame:
    """Codes used in results but missing from the lookup, with rows and athletes.

    These are exactly the rows an inner lookup join drops.
    """
    rows = lookup_join(drop_header_rows(events, "ID").select("NOC", "ID"),
                       noc.select("NOC"), "NOC", how="left_anti")
    return rows.groupBy("NOC").agg(F.count(F.lit(1)).alias("entries"),
                                   F.count_distinct("ID").alias("athletes"))


UNMATCHED_NOC_CODES_SQL = """
SELECT NOC, count(*) AS entries, count(DISTINCT ID) AS athletes
FROM athlete_events e
WHERE ID IS DISTINCT FROM 'ID' AND NOT EXISTS (SELECT 1 FROM noc_regions r WHERE r.NOC = e.NOC)
GROUP BY NOC
"""


def ingest_athlete_csv(spark: SparkSession, landing_path: str, table_path: str,
                       mode: str = "errorifexists") -> DataFrame:
    """Ingest landed athlete CSV files into a Parquet table partitioned by Games.

    Files are read by position with the declared 16-column schema (quoted
    commas stay in their field, numbers that do not parse become null), header
    lines are dropped, and nothing else changes.  Rows are brought together by
    Games first, so that a Games gets few files.  Returns the written table.
    """
    rows = drop_header_rows(read_landed_athlete_csv(spark, landing_path), "ID")
    rows.hint("rebalance", "Games").write.mode(mode).partitionBy("Games").parquet(table_path)
    return read_ingested(spark, table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """An ingested table with its columns in source order."""
    return (spark.read.schema(LANDED_ATHLETE_EVENT_SCHEMA).parquet(table_path)
            .select(*LANDED_ATHLETE_EVENT_SCHEMA.fieldNames()))


ATHLETE_EVENTS_INGEST_SQL = "SELECT * FROM athlete_events WHERE ID IS DISTINCT FROM 'ID'"


def athlete_event_quarantine_job(spark, data_dir):
    return athlete_event_quarantine(tables.athlete_events(spark, data_dir),
                                    tables.noc_regions(spark, data_dir))


def unmatched_noc_codes_job(spark, data_dir):
    return unmatched_noc_codes(tables.athlete_events(spark, data_dir),
                               tables.noc_regions(spark, data_dir))
