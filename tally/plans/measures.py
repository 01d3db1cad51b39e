"""Heights and weights of athletes for whom none was recorded, estimated from other athletes.

An estimate is the median of comparable athletes: those of the same sex and sport who agree in
the other measure, or a wider group where these are few.  Athletes are dealt into folds, and an
estimate uses the other folds only, so an athlete's own value never enters it and the error on known
values tells how good the estimates of missing ones are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.cleaning import drop_header_rows
from tally.session import stored
from tally.sources import tables

FOLDS = 10
#: A group is used from this number of known values on; the group of all athletes always is.
ENOUGH = 100
#: Width of the steps, in centimetres or kilograms, in which the other measure is compared.
STEP = 5

MEASURES = {"height": "weight", "weight": "height"}


def _is_measure(c: Column) -> Column:
    return (c > 0) & ~F.isnan(c) & (c != float("inf"))


def known_measures(events: DataFrame) -> DataFrame:
    """One row per ID with the largest valid height and weight, a sex and a sport."""
    def largest(name: str) -> Column:
        return F.max(F.when(_is_measure(F.col(name)), F.col(name)))

    return drop_header_rows(events, "ID").groupBy("ID").agg(
        F.min(F.upper("Sex")).alias("sex"), F.min("Sport").alias("sport"),
        largest("Height").alias("height_known"), largest("Weight").alias("weight_known"))


def _groups(other: str) -> Column:
    """The groups an athlete belongs to, the most alike first; null where the other measure is unknown."""
    sex, sport = F.coalesce("sex", F.lit("")), F.coalesce("sport", F.lit(""))
    near = F.round(F.col(f"{other}_known") / STEP).cast("string")
    tab = F.lit("\t")
    return F.array(F.concat(sex, tab, near, tab, sport), F.concat(sex, tab, near),
                   F.concat(sex, tab, tab, sport), sex, F.lit("all"))


def _estimates(athletes: DataFrame, measure: str) -> DataFrame:
    """``ID`` and its estimate of one measure."""
    member = athletes.select("ID", "fold", F.col(f"{measure}_known").alias("value"),
                             F.posexplode(_groups(MEASURES[measure])).alias("level", "group")).where("group IS NOT NULL")
    # One row per group, fold and value: its size follows the kinds of athletes, not their number.
    counts = member.where("value IS NOT NULL").groupBy("level", "group", "fold", "value").agg(F.count(F.lit(1)).alias("n"))
    every = F.array(*map(F.lit, range(FOLDS)))
    others = counts.withColumn("fold", F.explode(F.array_remove(every, F.col("fold"))))
    medians = stored(others.groupBy("level", "group", "fold").agg(
        F.sum("n").alias("n"), F.percentile("value", 0.5, F.col("n")).alias("median"))
        .where((F.col("n") >= ENOUGH) | (F.col("group") == "all")).drop("n"), f"{measure}-medians")
    return (member.join(medians, ["level", "group", "fold"]).groupBy("ID")
            .agg(F.min(F.struct("level", "median")).median.alias(f"{measure}_estimate")))


def body_measure_estimates(events: DataFrame) -> DataFrame:
    """Known and estimated height and weight of every athlete.

    Known values get an estimate too, so that both can be compared.  An estimate is null only where
    no athlete of another fold has a known value.
    """
    athletes = stored(known_measures(events).withColumn("fold", (F.crc32("ID") % FOLDS).cast("int")), "athletes")
    found = athletes
    for measure in MEASURES:
        found = found.join(_estimates(athletes, measure), "ID", "left")
    return found.select("ID", "height_known", "height_estimate", "weight_known", "weight_estimate")


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Per measure, the mean error of the estimates beside that of the average known value."""
    rows = None
    for measure in MEASURES:
        known, guess = F.col(f"{measure}_known"), F.col(f"{measure}_estimate")
        mean = estimates.agg(F.avg(known).alias("mean"))
        row = estimates.join(F.broadcast(mean)).where(known.isNotNull() & guess.isNotNull()).agg(
            F.lit(measure).alias("measure"), F.count(F.lit(1)).alias("athletes"),
            F.avg(F.abs(guess - known)).alias("estimate_error"), F.avg(F.abs(F.col("mean") - known)).alias("average_error"))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def fill_body_measures(events: DataFrame, estimates: DataFrame) -> DataFrame:
    """Result rows without missing heights and weights, and whether each was estimated.

    A missing or impossible value becomes the one known from the athlete's other rows, else the estimate.
    """
    filled = drop_header_rows(events, "ID").join(estimates, "ID", "left")
    for column, measure in (("Height", "height"), ("Weight", "weight")):
        own = F.when(_is_measure(F.col(column)), F.col(column))
        known = F.coalesce(own, f"{measure}_known")
        filled = filled.withColumns({column: F.coalesce(known, f"{measure}_estimate"),
                                     f"{measure}_estimated": known.isNull() & F.col(f"{measure}_estimate").isNotNull()})
    return filled.select(*events.columns, "height_estimated", "weight_estimated")


def body_measure_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return body_measure_estimates(tables.athlete_events(spark, data_dir))
