"""Operator behaviour: lookup joins, null-safe joins, replay-safe batch logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.operators.cleaning import fill_defaults
from tally.operators.joins import join_null_safe, lookup_join
from tally.plans.athletes import distinct_medal_rows, distinct_results
from tally.streaming.changelog import latest_by_batch, read_log, write_batch
from tally.streaming.settings import state_partitions


def test_small_lookup_is_broadcast(spark, sample_dirs):
    folder = sample_dirs["sf0.01"]
    facts = spark.read.parquet(f"{folder}/athlete_events.parquet").select("NOC", "ID")
    lookup = spark.read.parquet(f"{folder}/noc_regions.parquet")
    plan = lookup_join(facts, lookup, "NOC")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_join_null_safe_matches_null_keys(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, x int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, y int")
    out = {r.x: tuple(r) for r in join_null_safe(left, right, ["k"]).collect()}
    assert out == {1: ("a", 1, 10), 2: (None, 2, 20)}
    assert join_null_safe(left, right, ["k"]).columns == ["k", "x", "y"]


def test_replayed_batch_counts_once(spark, tmp_path):
    path = str(tmp_path / "log")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "key string, n int")
    write_batch(first, 0, path)
    write_batch(first, 0, path)
    write_batch(spark.createDataFrame([("a", 5)], "key string, n int"), 1, path)
    log = read_log(spark, path)
    assert log.count() == 3
    assert sorted(tuple(r) for r in latest_by_batch(log, ["key"]).drop("batch_id").collect()) == [("a", 5), ("b", 2)]
    assert len(list((tmp_path / "log" / "batch_id=0").iterdir())) == 2


def test_incomplete_attempt_is_not_read(spark, tmp_path):
    path = str(tmp_path / "log")
    write_batch(spark.range(100), 0, path)
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/batch_id=0/attempt=a0")
    assert read_log(spark, path).count() == 100


def test_fill_defaults_leaves_nan(spark):
    rows = spark.createDataFrame([(1, float("nan")), (2, None)], "k int, x double")
    out = {r.k: r.x for r in fill_defaults(rows, {"x": 0}).collect()}
    assert out[1] != out[1] and out[2] == 0.0


def test_medal_counts_shuffle_few_rows_without_medal(spark, sample_dirs):
    events = spark.read.parquet(f"{sample_dirs['sf0.01']}/athlete_events.parquet")
    rows = distinct_medal_rows(events, ["Games", "NOC"])
    without = rows.where("Medal is null")
    assert without.count() == without.select("Games", "NOC").distinct().count()
    assert rows.count() < distinct_results(events).count() / 2


def test_state_partitions_setting_is_restored(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with state_partitions(spark, 3):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
    with state_partitions(spark, None):
        assert spark.conf.get(key) == before
