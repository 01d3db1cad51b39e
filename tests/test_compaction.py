"""Compacted logs: exact for any batching, safe when cut short, and opened without the batches they cover.

The result rows are made up.
"""

from __future__ import annotations

from datetime import timedelta

import pytest

from tally.sources.schemas import LANDED_ATHLETE_EVENT_SCHEMA
from tally.streaming import changelog, incremental_load, medal_tally, results_log
from tests.conftest import as_bag
from tests.test_streaming import _athlete_rows, _land


def _expected(rows):
    found = {}
    for row in rows:
        if row[0] != "ID":
            found.setdefault(row[:-1], []).append(row[-1])
    return [(*key, len(times), min(times), max(times)) for key, times in found.items()]


def _batch(spark, rows):
    return results_log.result_arrivals(spark.createDataFrame(rows, LANDED_ATHLETE_EVENT_SCHEMA))


@pytest.mark.parametrize("every", [None, 1, 2])
def test_stream_gives_each_result_once(spark, tmp_path, every):
    rows, base = _athlete_rows(), str(tmp_path)
    for part, name in ((rows[:30], "a"), (rows[30:], "b")):
        _land(spark, part, LANDED_ATHLETE_EVENT_SCHEMA, -1, f"{base}/landing", 3, name)
        stream = medal_tally.landed_athlete_stream(spark, f"{base}/landing/*", max_files_per_trigger=1)
        results_log.start_results_log_stream(stream, f"{base}/table", f"{base}/ck", every).awaitTermination()
    assert as_bag(results_log.read_results(spark, f"{base}/table").collect()) == as_bag(_expected(rows))
    assert results_log.compact_results_log(spark, f"{base}/table") == (every != 1 and every != 2)
    assert not results_log.compact_results_log(spark, f"{base}/table")
    assert as_bag(results_log.read_results(spark, f"{base}/table").collect()) == as_bag(_expected(rows))


def test_interrupted_compaction_loses_and_repeats_nothing(spark, tmp_path):
    rows, path = _athlete_rows(), str(tmp_path / "table")
    changelog.write_batch(_batch(spark, rows[:20]), 0, path)
    changelog.write_batch(_batch(spark, rows[20:40]), 1, path)

    def broken(log):
        return results_log._merged(log).selectExpr(
            "*", "if(ID = '3', raise_error('cut short'), 1) as n").where("n = 1").drop("n")
    with pytest.raises(Exception, match="cut short"):
        changelog.compact_log(spark, path, broken)
    # files of a compaction that ended before its mark was set
    _batch(spark, rows[:40]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/_versions/last_batch=1/attempt=a0")
    assert as_bag(results_log.read_results(spark, path).collect()) == as_bag(_expected(rows[:40]))
    assert results_log.compact_results_log(spark, path)
    changelog.write_batch(_batch(spark, rows[20:40]), 1, path)  # the batch is replayed after a restart
    changelog.write_batch(_batch(spark, rows[40:]), 2, path)
    assert as_bag(results_log.read_results(spark, path).collect()) == as_bag(_expected(rows))


def test_readers_open_only_the_version_and_newer_batches(spark, tmp_path):
    rows, path = _athlete_rows(), str(tmp_path / "table")
    for i in range(3):
        changelog.write_batch(_batch(spark, rows[i::4]), i, path)
        before = results_log.read_results(spark, path)
        results_log.compact_results_log(spark, path)
        assert as_bag(before.collect()) == as_bag(results_log.read_results(spark, path).collect())
    changelog.write_batch(_batch(spark, rows[3::4]), 3, path)
    opened = changelog.read_log(spark, path).inputFiles()
    assert {f.split("/table/")[1].split("/attempt")[0] for f in opened} == {"_versions/last_batch=2", "batch_id=3"}
    old = changelog.superseded_folders(spark, path)
    assert sorted(f.split("/table/")[1].split("/attempt")[0] for f in old) == [
        "_versions/last_batch=0", "_versions/last_batch=1", "batch_id=0", "batch_id=1", "batch_id=2"]


def test_other_streams_read_the_same_after_compaction(spark, tmp_path):
    rows = _athlete_rows() + [(*r[:-1], r[-1] + timedelta(days=1)) for r in _athlete_rows()[:9]]
    found = []
    for every in (None, 2):
        base = str(tmp_path / f"every-{every}")
        _land(spark, rows, LANDED_ATHLETE_EVENT_SCHEMA, -1, f"{base}/landing", 5)
        stream = medal_tally.landed_athlete_stream(spark, f"{base}/landing/*", max_files_per_trigger=1)
        medal_tally.start_medal_tally_stream(stream, f"{base}/medals", f"{base}/ck1",
                                             compact_every=every).awaitTermination()
        incremental_load.start_incremental_athlete_load(stream, f"{base}/rows", f"{base}/ck2",
                                                        compact_every=every).awaitTermination()
        found.append([as_bag(medal_tally.read_medal_table(spark, f"{base}/medals").collect()),
                      as_bag(incremental_load.read_cleaned_table(spark, f"{base}/rows").collect())])
    assert found[0] == found[1] and all(found[0])


def test_compacted_results_are_read_without_merging_them_again(spark, tmp_path):
    rows, path = _athlete_rows(), str(tmp_path / "table")
    changelog.write_batch(_batch(spark, rows[:40]), 0, path)
    results_log.compact_results_log(spark, path)
    plan = results_log.read_results(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    changelog.write_batch(_batch(spark, rows[40:]), 1, path)
    assert as_bag(results_log.read_results(spark, path).collect()) == as_bag(_expected(rows))
