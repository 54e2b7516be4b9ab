"""The daily run on a golden day of three small raw files written by the test.

All teams, ids and scores below are made up for the test.
"""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from pitchlake.plans import medallion
from pitchlake.plans.medallion import Lakehouse
from pitchlake.session import work_dir
from pitchlake.sources import sinks
from pitchlake.sources.raw_files import read_raw_json
from tests.conftest import spark_rows

DAY = "2024-05-10"


def match(mid, utc, status, home=None, away=None, crest="crest/x.svg"):
    return {"id": mid, "utcDate": utc, "status": status, "undeclared": "dropped on read",
            "homeTeam": {"name": f"Home {mid}", "crest": crest},
            "awayTeam": {"name": f"Away {mid}", "crest": None},
            "score": {"fullTime": {"home": home, "away": away}},
            "referees": [{"id": 7, "name": "A. Lima", "nationality": "Brazil", "type": "REFEREE"}]}


def envelope(code, season, matches):
    return {"competition_code": code, "extraction_date": DAY, "season": season, "matches": matches}


FILES = {
    "20240509_200000": [envelope("BSA", 2024, [match(10, "2024-05-10T18:00:00Z", "TIMED")])],
    "20240510_050000": [
        envelope("BSA", 2024, [match(1, "2024-05-10T19:00:00Z", "TIMED"),
                               match(2, "2024-05-11T00:30:00Z", "TIMED"),
                               match(3, "2024-05-10T02:59:59Z", "FINISHED", 4, 0)]),
        envelope("CL", 2023, [match(6, "2024-05-10T19:00:00Z", "TIMED")]),
    ],
    "20240510_200000": [
        envelope("BSA", 2024, [match(1, "2024-05-10T19:00:00Z", "FINISHED", 2, 1),
                               match(2, "2024-05-11T00:30:00Z", "TIMED"),
                               match(4, "2024-05-10T03:00:00Z", "FINISHED", 1, 0),
                               match(5, "2024-05-11T03:00:00Z", "TIMED"),
                               match(9, "not-a-date", "TIMED")]),
        envelope("CL", 2023, []),
        envelope("2152", 2024, [match(7, "2024-05-10T22:00:00Z", "IN_PLAY", 1, None)]),
        envelope("XX", 2024, [match(8, "2024-05-10T15:00:00Z", "FINISHED", 3, 3)]),
    ],
}

SILVER = {  # match_id: (league_name, match_time, status, score_home, score_away)
    1: ("Brasileirão Série A", "16:00", "FINISHED", 2, 1),
    2: ("Brasileirão Série A", "21:30", "TIMED", None, None),
    4: ("Brasileirão Série A", "00:00", "FINISHED", 1, 0),
    6: ("Champions League", "16:00", "TIMED", None, None),
    7: ("Copa Libertadores", "19:00", "IN_PLAY", 1, None),
    8: (None, "12:00", "FINISHED", 3, 3),
}

GOLD = [
    ("Brasileirão Série A", datetime.datetime(2024, 5, 10), 3, 4, 1.33),
    ("Champions League", datetime.datetime(2024, 5, 10), 1, 0, 0),
    ("Copa Libertadores", datetime.datetime(2024, 5, 10), 1, 1, 1),
    (None, datetime.datetime(2024, 5, 10), 1, 6, 6),
]


def write_files(folder, stamps):
    os.makedirs(folder, exist_ok=True)
    for stamp in stamps:
        with open(os.path.join(folder, f"matches_data_{stamp}.json"), "w", encoding="utf-8") as fh:
            json.dump(FILES[stamp], fh, ensure_ascii=False, indent=4)


@pytest.fixture()
def lake(spark):
    return Lakehouse(work_dir(spark, "test-lake"))


@pytest.fixture()
def leagues(spark):
    return spark.createDataFrame([("CL", "Champions League"), ("BSA", "Brasileirão Série A"),
                                  ("2152", "Copa Libertadores")], "code string, league_name string")


def raw_dir(lake):
    return lake.root.replace("file:", "") + "/raw"


def run(spark, lake, leagues, stamps, run_ts="2024-05-10T23:10:00Z"):
    write_files(raw_dir(lake), stamps)
    envelopes = read_raw_json(spark, raw_dir(lake))
    return medallion.medallion_run(spark, envelopes, leagues, lake, DAY, run_ts)


def silver_state(spark, lake):
    rows = sinks.read_back(spark, lake.silver).select(
        "match_id", "league_name", "match_time", "status", "score_home", "score_away").collect()
    return {r.match_id: tuple(r)[1:] for r in rows}


def test_golden_day_morning_then_evening(spark, lake, leagues):
    run(spark, lake, leagues, ["20240509_200000", "20240510_050000"])
    morning = silver_state(spark, lake)
    assert set(morning) == {1, 2, 6}
    gold, report = run(spark, lake, leagues, ["20240510_200000"], "2024-05-11T00:10:00Z")
    assert silver_state(spark, lake) == SILVER
    assert spark_rows(gold) == sorted(GOLD, key=repr)
    bronze = sinks.read_back(spark, lake.bronze)
    assert bronze.count() == 6
    assert bronze.select("source_file").distinct().count() == 2
    assert report.files_appended == 1


def test_rerun_changes_nothing(spark, lake, leagues):
    run(spark, lake, leagues, ["20240510_050000", "20240510_200000"])
    before = (spark_rows(sinks.read_back(spark, lake.silver)),
              spark_rows(sinks.read_back(spark, lake.gold)),
              sinks.read_back(spark, lake.bronze).count())
    run(spark, lake, leagues, [], "2024-05-12T00:00:00Z")
    after = (spark_rows(sinks.read_back(spark, lake.silver)),
             spark_rows(sinks.read_back(spark, lake.gold)),
             sinks.read_back(spark, lake.bronze).count())
    assert before == after


def test_evening_file_first_gives_the_same_tables(spark, lake, leagues):
    run(spark, lake, leagues, ["20240510_200000"])
    run(spark, lake, leagues, ["20240510_050000"])
    assert silver_state(spark, lake) == SILVER


def test_day_without_files_changes_nothing(spark, lake, leagues):
    write_files(raw_dir(lake), ["20240510_050000"])
    envelopes = read_raw_json(spark, raw_dir(lake))
    gold, report = medallion.medallion_run(spark, envelopes, leagues, lake, "2024-05-12", "2024-05-12T23:00:00Z")
    assert gold.count() == 0 and not report.has_files
    assert sinks.read_if_exists(spark, lake.silver) is None


def test_oversized_and_null_ids_are_counted_not_stored(spark, lake, leagues):
    FILES["20240510_230000"] = [envelope("BSA", 2024, [
        match(4294967297, "2024-05-10T20:00:00Z", "TIMED"), match(None, "2024-05-10T20:00:00Z", "TIMED"),
        match(11, "2024-05-10T20:00:00Z", "TIMED")])]
    try:
        _, report = run(spark, lake, leagues, ["20240510_230000"])
    finally:
        del FILES["20240510_230000"]
    assert (report.null_ids, report.oversized_ids) == (1, 1)
    assert set(silver_state(spark, lake)) == {11}


def test_truncated_file_is_one_null_bronze_row(spark, lake, leagues):
    folder = raw_dir(lake)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "matches_data_20240510_210000.json"), "w") as fh:
        fh.write('[{"competition_code": "BSA", "matches": [{"id": 1, "utc')   # deliberately cut short
    envelopes = read_raw_json(spark, folder)
    rows = envelopes.collect()
    assert len(rows) == 1 and rows[0].competition_code is None and rows[0].matches is None
    medallion.medallion_run(spark, envelopes, leagues, lake, DAY, "2024-05-11T00:00:00Z")
    assert sinks.read_back(spark, lake.bronze).count() == 1
    assert sinks.read_back(spark, lake.gold).filter(F.col("match_day") == DAY).count() == 0


def test_backfill_equals_runs_in_order(spark, leagues):
    first = Lakehouse(work_dir(spark, "test-backfill-a"))
    second = Lakehouse(work_dir(spark, "test-backfill-b"))
    folder = first.root.replace("file:", "") + "/raw"
    write_files(folder, list(FILES))
    envelopes = read_raw_json(spark, folder)
    medallion.backfill_days(spark, envelopes, leagues, first, "2024-05-09", "2024-05-11", "2024-06-01T00:00:00Z")
    medallion.backfill_days_in_order(spark, envelopes, leagues, second, "2024-05-09", "2024-05-11",
                                     "2024-06-01T00:00:00Z")
    for table in ("silver", "gold", "bronze"):
        a = sinks.read_back(spark, getattr(first, table)).drop("ingestion_ts")
        b = sinks.read_back(spark, getattr(second, table)).drop("ingestion_ts")
        assert spark_rows(a) == spark_rows(b), table


def test_day_reader_reads_only_the_days_files(spark, lake):
    from pitchlake.sources.raw_files import read_raw_day
    write_files(raw_dir(lake), list(FILES))
    day = read_raw_day(spark, raw_dir(lake), DAY)
    assert {r.source_file for r in day.select("source_file").distinct().collect()} == {
        "raw/matches_data_20240510_050000.json", "raw/matches_data_20240510_200000.json"}
    assert read_raw_day(spark, raw_dir(lake), "2024-05-12").count() == 0
