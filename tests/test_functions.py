"""Column functions on small hand-made rows, odd values included."""

import datetime

import pytest
from pyspark.sql import functions as F

from pitchlake import functions as PF

UTC = datetime.timezone.utc


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("2024-03-15T18:00:00Z", datetime.datetime(2024, 3, 15, 18, tzinfo=UTC)),
    ("2018-01-15T02:30:00Z", datetime.datetime(2018, 1, 15, 2, 30, tzinfo=UTC)),
    ("2024-02-30T18:00:00Z", None),
    ("2024-13-01T00:00:00Z", None),
    ("not-a-date", None), ("TBD", None), ("", None), (None, None),
    (" 2024-03-15T18:00:00Z", None), ("2024-03-15T18:00:00Z ", None),
    ("2024-03-15T18:00:00+01:00", None), ("2024-03-15 18:00:00", None),
])
def test_parse_kickoff(spark, text, expected):
    got = one(spark, F.unix_seconds(PF.parse_kickoff("v")), text)
    assert got == (None if expected is None else int(expected.timestamp()))


def test_local_time_follows_historical_daylight_saving(spark):
    k = PF.parse_kickoff("v")
    row = spark.createDataFrame([("2018-01-15T02:30:00Z",)], "v string").select(
        PF.to_local_time(k).cast("string").alias("local"), PF.kickoff_label(k).alias("label"),
        PF.match_day(k).alias("day"), PF.business_day(k).alias("bday")).first()
    assert row.local == "2018-01-15 00:30:00"
    assert row.label == "00:30"
    assert row.day == datetime.date(2018, 1, 15)
    assert row.bday == datetime.date(2018, 1, 14)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        k = PF.parse_kickoff("v")
        row = spark.createDataFrame([("2024-03-16T02:59:59Z",)], "v string").select(
            PF.match_day(k).alias("d"), PF.kickoff_label(k).alias("l"),
            PF.snapshot_stamp(k).alias("s"), PF.utc_date(k).alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == datetime.date(2024, 3, 15)
    assert row.l == "23:59"
    assert row.s == "20240315_235959"
    assert row.u == datetime.date(2024, 3, 16)


@pytest.mark.parametrize("value, expected", [
    (1, 1), (2147483647, 2147483647), (-2147483648, -2147483648),
    (2147483648, None), (4294967297, None), (-2147483649, None), (None, None),
])
def test_cast_match_id_never_wraps(spark, value, expected):
    assert one(spark, PF.cast_match_id("v"), value, "v bigint") == expected


@pytest.mark.parametrize("num, den, expected", [
    (23, 40, 0.58), (1, 8, 0.13), (4, 3, 1.33), (6, 1, 6.0), (0, 5, 0.0), (5, 0, None),
    (199, 72, 2.76), (-23, 40, -0.58), (1, 200, 0.01), (1, 201, 0.0),
])
def test_round_half_up_on_the_exact_ratio(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    assert df.select(PF.round_half_up_ratio("n", "d").alias("r")).first().r == expected


def test_goals_count_missing_scores_as_zero(spark):
    rows = spark.createDataFrame([(2, 1), (None, None), (1, None), (None, 3)], "h bigint, a bigint")
    got = [r.g for r in rows.select(PF.match_goals("h", "a").alias("g")).collect()]
    assert got == [3, 0, 1, 3]


@pytest.mark.parametrize("crest, team, expected", [
    ("crest/1.svg", "A", "crest/1.svg"), (None, "A", "A"), ("", "A", "A"), ("  ", "A", "  "),
    (None, None, None),
])
def test_crest_or_name(spark, crest, team, expected):
    df = spark.createDataFrame([(crest, team)], "c string, t string")
    assert df.select(PF.crest_or_name("c", "t").alias("r")).first().r == expected


@pytest.mark.parametrize("body, expected", [
    ('{"matches": [{"id": 1}, {"id": 2}]}', 2),
    ('{"matches": []}', 0), ("{}", 0), (None, 0),
    ('{"matches": [{"id": 1}', 0),          # truncated
    ("<html><body>busy</body></html>", 0),
    ('{"matches": 5}', 0), ('[{"matches": [1]}]', 0),
])
def test_json_match_count(spark, body, expected):
    assert one(spark, PF.json_match_count("v"), body) == expected


def test_json_encode_keeps_nulls_and_accents(spark):
    df = spark.createDataFrame([([("Grêmio", None)],)], "m array<struct<name:string,crest:string>>")
    text = df.select(PF.json_encode("m").alias("j")).first().j
    assert text == '[{"name":"Grêmio","crest":null}]'


def test_snapshot_name_round_trip(spark):
    ts = datetime.datetime(2024, 3, 15, 8, 0, 12, 345678, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(PF.snapshot_name("t").alias("n"),
                    PF.name_to_instant(PF.snapshot_name("t")).alias("back")).first()
    assert row.n == "matches_data_20240315_050012.json"
    assert row.back == datetime.datetime(2024, 3, 15, 8, 0, 12)


def test_stamp_reads_as_utc_minus_three(spark):
    df = spark.createDataFrame([("raw/matches_data_20240315_050012.json",), ("raw/_$folder$",)], "f string")
    got = df.select(F.unix_seconds(PF.snapshot_ts("f")).alias("s"), PF.stamp_day("f").alias("d")).collect()
    assert got[0].s == int(datetime.datetime(2024, 3, 15, 8, 0, 12, tzinfo=UTC).timestamp())
    assert got[0].d == datetime.date(2024, 3, 15)
    assert got[1].s is None and got[1].d is None


def test_season_rule(spark):
    df = spark.createDataFrame([("CL",), ("BSA",), ("cl",), (" CL",)], "c string")
    got = [r.s for r in df.select(PF.season_for_competition("c", F.lit("2024-10-01").cast("date")).alias("s")).collect()]
    assert got == [2023, 2024, 2024, 2024]


def test_window_bounds_cross_the_year(spark):
    ts = datetime.datetime(2024, 12, 31, 23, 0, tzinfo=UTC)
    lo, hi = PF.window_bounds("t")
    row = spark.createDataFrame([(ts,)], "t timestamp").select(lo.alias("a"), hi.alias("b")).first()
    assert (row.a, row.b) == ("2024-12-31", "2025-01-01")
