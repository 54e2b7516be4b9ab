"""Repairs and column growth of stored tables, on small tables made by the test."""

import datetime

from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.plans import medallion, repairs
from pitchlake.plans.medallion import Lakehouse
from pitchlake.session import work_dir
from pitchlake.sources import sinks
from tests.test_feed_jobs import DAY, envelope, match, rows

RUN = "2024-03-16T00:00:00Z"


def envelopes(spark, *found):
    return spark.createDataFrame(list(found), schemas.RAW_TABLE)


def leagues(spark):
    return spark.createDataFrame([("BSA", "Brasileirão Série A")], "code string, league_name string")


def test_silver_gains_and_keeps_columns_across_daily_runs(spark):
    lake = Lakehouse(work_dir(spark, "columns"))

    def run(*found, **options):
        medallion.medallion_run(spark, envelopes(spark, *found), leagues(spark), lake, DAY, RUN, **options)
        return sinks.read_back(spark, lake.silver)

    run(envelope("20240315_050000", match(1), match(2)))
    wider = run(envelope("20240315_080000", match(2, 1, 0), match(3)), extra={"announced": "utcDate"})
    text = "2024-03-15T18:00:00Z"
    assert rows(wider.select("match_id", "score_home", "announced")) == [(1, None, None), (2, 1, text), (3, None, text)]
    later = run(envelope("20240315_200000", match(2, 2, 0), match(4)))
    assert rows(later.select("match_id", "score_home", "announced")) == [
        (1, None, None), (2, 2, text), (3, None, text), (4, None, None)]


def test_bronze_repair_keeps_the_first_append_of_every_file(spark):
    path = Lakehouse(work_dir(spark, "bronze")).bronze
    twice, once = envelope("20240315_050000", match(1)), envelope("20240315_200000")
    for time, found in (("05", [twice, twice]), ("21", [twice, twice, once])):
        sinks.append(medallion.bronze_rows(envelopes(spark, *found), f"2024-03-15T{time}:00:00Z"), path, ["business_day"])
    report = repairs.repair_bronze(spark, path)
    assert rows(report.select("runs", "rows_before", "rows_after")) == [(1, 1, 1), (2, 4, 2)]
    repaired = sinks.read_back(spark, path)
    assert rows(repaired.select(F.hour("ingestion_ts"), F.size("matches"))) == [(21, 0), (5, 1), (5, 1)]
    files = set(repaired.inputFiles())
    again = repairs.repair_bronze(spark, path)
    assert again.where("runs > 1 or rows_before <> rows_after").isEmpty()
    assert set(sinks.read_back(spark, path).inputFiles()) == files


def test_late_results_correct_both_days_of_a_moved_match(spark):
    lake = Lakehouse(work_dir(spark, "late"))
    medallion.medallion_run(spark, envelopes(spark, envelope("20240315_050000", match(1), match(2))), leagues(spark), lake, DAY, RUN)
    moved = match(1, 3, 0, kickoff="2024-03-16T18:00:00Z")
    feed = envelopes(spark, envelope("20240318_050000", moved), envelope("20240315_200000", match(2, 9, 9)))
    gold = repairs.repair_late_results(spark, feed, leagues(spark), lake, RUN)
    assert rows(gold.drop("league_name", "avg_goals_match")) == [
        (DAY, 1, 0), (DAY + datetime.timedelta(days=1), 1, 3)]
    assert repairs.repair_late_results(spark, feed, leagues(spark), lake, RUN).isEmpty()


def test_a_day_that_lost_its_only_match_has_no_statistics(spark):
    lake = Lakehouse(work_dir(spark, "late-empty"))
    medallion.medallion_run(spark, envelopes(spark, envelope("20240315_050000", match(1))), leagues(spark), lake, DAY, RUN)
    feed = envelopes(spark, envelope("20240318_050000", match(1, 1, 1, kickoff="2024-03-16T18:00:00Z")))
    repairs.repair_late_results(spark, feed, leagues(spark), lake, RUN)
    assert rows(sinks.read_back(spark, lake.gold).select("match_day")) == [(DAY + datetime.timedelta(days=1),)]


def test_bronze_repair_shuffles_the_matches_once(spark, monkeypatch):
    path = Lakehouse(work_dir(spark, "repair-plan")).bronze
    for hour in ("12", "23"):
        run = medallion.bronze_rows(envelopes(spark, envelope("20240315_050000", match(1))), f"2024-03-15T{hour}:00:00Z")
        sinks.append(run, path, ["business_day"])
    plans, write = [], sinks.overwrite_staged

    def seen(session, df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(session, df, *args, **options)

    monkeypatch.setattr(sinks, "overwrite_staged", seen)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table of many files
    try:
        repairs.repair_bronze(spark, path)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]
    assert sinks.read_back(spark, path).count() == 1
