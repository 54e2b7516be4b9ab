"""Physical plans have the shape the jobs rely on at scale."""

import os

from pitchlake.plans import jobs
from pitchlake.session import work_dir
from pitchlake.sources import sinks
from pitchlake.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_stats_broadcasts_the_dimension_and_combines_map_side(spark, small_dir):
    text = plan(jobs.daily_league_stats(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "WindowGroupLimit" in text and "Partial" in text   # latest-per-key reduced before its shuffle
    assert "partial_count" in text        # statistics reduced before their shuffle
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_raw_scan_reads_only_declared_fields(spark, small_dir):
    text = plan(jobs.raw_envelopes(spark, small_dir))
    assert "matchday" not in text and "lastUpdated" not in text


def test_serving_scan_is_pruned_to_one_day(spark, small_dir):
    path = work_dir(spark, "test-serving")
    sinks.compact_write(read_table(spark, small_dir, "match_state"), path, "match_day")
    from pitchlake.operators import serving
    df = serving.scoreboard(sinks.read_back(spark, path), "2024-03-15", "Brasileirão Série A")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(match_day" in text and "= 2024-03-15" in text
    read = serving.serve_day(sinks.read_back(spark, path), "2024-03-15").select("_metadata.file_path")
    files = {r[0] for r in read.distinct().collect()}
    assert files and all("match_day=2024-03-15" in f for f in files)


def test_no_python_in_the_feed_jobs(spark, small_dir):
    for job in (jobs.flatten_match_job, jobs.latest_per_key_job, jobs.team_standings,
                jobs.snapshot_change_log, jobs.file_quality_report, jobs.late_result_audit):
        text = plan(job(spark, small_dir))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text, job.__name__


def test_test_data_folder_comes_from_the_environment():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
