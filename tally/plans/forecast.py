"""Medals expected at the next Games, learnt from earlier ones only.

The forecast is an exponentially smoothed medal count: recent Games weigh more than old ones.
How much more is chosen for each season by forecasting its earlier Games one after the other
and keeping the rate with the smallest total error.  The working rows are one count per
committee and Games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.medals import is_medal
from tally.plans.athletes import distinct_medal_rows
from tally.sources import tables

#: Weights that the latest result can have in the forecast; 1 repeats it.
RATES = [i / 20 for i in range(1, 21)]


def medal_forecast(events: DataFrame) -> DataFrame:
    """Medals of each committee at the latest Games of each season: forecast, actual and those before.

    One row for every committee that took part before; only rows before the latest year
    enter the forecast.
    """
    counts = (distinct_medal_rows(events, ["Season", "NOC", "Year"]).where("Year IS NOT NULL")
              .groupBy("Season", "NOC", "Year").agg(F.count_if(is_medal()).alias("n")))
    years = counts.groupBy("Season").agg(F.array_sort(F.collect_set("Year")).alias("years"))
    by_noc = counts.groupBy("Season", "NOC").agg(
        F.map_from_entries(F.collect_list(F.struct("Year", "n"))).alias("won"), F.min("Year").alias("first"))
    series = by_noc.join(years, "Season").where(F.col("first") < F.element_at("years", -1)).select(
        "Season", "NOC", F.element_at("years", -1).alias("target_year"),
        F.transform("years", lambda y: F.coalesce(F.try_element_at("won", y), F.lit(0))).alias("medals"))
    past = F.slice("medals", 1, F.size("medals") - 1)

    start = F.struct(F.element_at("medals", 1).cast("double").alias("level"), F.lit(0.0).alias("error"))
    smoothed = F.aggregate(past, start, lambda s, x: F.struct(
        (F.col("rate") * x + (1 - F.col("rate")) * s.level).alias("level"),
        (s.error + F.abs(s.level - x)).alias("error")))
    tried = (series.withColumn("past", past).withColumn("rate", F.explode(F.array(*map(F.lit, RATES))))
             .withColumn("smoothed", smoothed))
    best = (tried.groupBy("Season", "rate").agg(F.round(F.sum("smoothed.error"), 6).alias("error"))
            .groupBy("Season").agg(F.min(F.struct("error", "rate")).rate.alias("rate")))
    return tried.join(best, ["Season", "rate"]).select(
        "Season", "NOC", "target_year", F.element_at("past", -1).alias("previous"),
        F.col("smoothed.level").alias("forecast"), F.element_at("medals", -1).alias("actual"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per season, how far the forecasts are off in total, beside repeating the previous result."""
    return forecasts.groupBy("Season").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.sum(F.abs(F.col("previous") - F.col("actual"))).alias("previous_error"))


def medal_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return medal_forecast(tables.athlete_events(spark, data_dir))
