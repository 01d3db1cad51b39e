"""Physical plan checks: the jobs stay in the JVM and scale with their input.

* no Python UDF and no Cartesian product anywhere;
* no window over a single partition except over a bounded top-k;
* the committee lookup is broadcast and filters reach the Parquet scan;
* results do not depend on the number of shuffle partitions.
"""

from __future__ import annotations

import pytest

from tally.plans import athletes, building_blocks, catalogue, quality
from tests.conftest import as_bag


#: Jobs that checkpoint while they are built; their plans are checked in their own tests.
CHECKPOINTING = {"cast_collaboration_components_job", "dense_rank_global_job"}


def _jobs():
    out = []
    for module in (athletes, catalogue, quality, building_blocks):
        for name in sorted(dir(module)):
            if name.endswith("_job") and name not in CHECKPOINTING:
                out.append(pytest.param(getattr(module, name), id=name[:-4]))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", _jobs())
def test_no_python_and_no_cartesian_product(spark, sample_dirs, job):
    plan = _plan(job(spark, sample_dirs["sf0.01"]))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


BOUNDED_GLOBAL_WINDOWS = {"top_performances", "top_gold_athletes"}


@pytest.mark.parametrize("job", _jobs())
def test_single_partition_windows_only_after_a_limit(spark, sample_dirs, job):
    df = job(spark, sample_dirs["sf0.01"])
    phys = df._jdf.queryExecution().executedPlan().toString()
    if "SinglePartition" in phys and "Window" in phys:
        assert job.__name__[:-4] in BOUNDED_GLOBAL_WINDOWS


def test_lookup_is_broadcast_and_filters_are_pushed(spark, sample_dirs):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = athletes.top_female_teams_job(spark, sample_dirs["sf0.01"])
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(Sex), EqualTo(Sex,F)" in plan or "EqualTo(Sex,F)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "athlete_events" in line]
    assert scan and all("Height" not in line and "Weight" not in line for line in scan)


@pytest.mark.parametrize("job", [athletes.late_arrivals_per_games_job, building_blocks.attach_group_aggregate_job])
def test_rows_are_not_shuffled_to_meet_their_group(spark, sample_dirs, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
        plan = _plan(job(spark, sample_dirs["sf0.01"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [athletes.top_female_teams_job, athletes.medal_rank_per_games_job,
                                 catalogue.top_genre_per_actor_job, catalogue.genre_pairs_job,
                                 athletes.late_arrivals_per_games_job])
def test_results_do_not_depend_on_partitioning(spark, sample_dirs, job):
    folder = sample_dirs["odd"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = as_bag(job(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = as_bag(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
