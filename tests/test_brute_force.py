"""Queries without a reference statement, checked against brute-force forms or invariants."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake.plans import jobs
from tests.conftest import data_root


def test_out_of_order_flag_equals_a_pairwise_check(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        lag = jobs.file_arrival_lag(spark, folder).select("object_key", "snapshot_ts", "first_arrival", "out_of_order")
        a, b = lag.alias("a"), lag.alias("b")
        pairs = a.join(b, (F.col("b.snapshot_ts") > F.col("a.snapshot_ts"))
                       & (F.col("b.first_arrival") < F.col("a.first_arrival")), "left_semi")
        flagged = {r.object_key for r in pairs.select("object_key").collect()}
        assert flagged == {r.object_key for r in lag.filter("out_of_order").collect()}


def test_lag_is_whole_seconds_after_the_snapshot(spark, small_dir):
    rows = jobs.file_arrival_lag(spark, small_dir).collect()
    for r in rows:
        assert r.lag_seconds == int((r.first_arrival - r.snapshot_ts).total_seconds() // 1)


def test_elo_ratings_are_zero_sum_per_league_season(spark, small_dir):
    ratings = jobs.team_ratings(spark, small_dir)
    sums = ratings.groupBy("competition_code", "season").agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    assert sums and all(abs(r.s - 1500.0 * r.n) < 1e-6 for r in sums)
    played = ratings.groupBy().sum("matches").first()[0]
    assert played == 2 * jobs._finished(spark, small_dir).count()


def test_weekly_ratings_equal_match_by_match_updates(spark):
    """A made-up season in which every team plays once a week; the league has no code."""
    from pitchlake.operators import teams
    season = [(1, "A", "B", 2, 0), (1, "C", "D", 1, 1), (2, "B", "C", 0, 3), (2, "D", "A", 1, 0), (3, "A", "C", 2, 2)]
    start = datetime.datetime(2024, 3, 1)
    games = spark.createDataFrame(
        [(None, 2024, start + datetime.timedelta(weeks=w), h, a, x, y) for w, h, a, x, y in season],
        "competition_code string, season long, match_timestamp_utc timestamp, home_team string, away_team string, "
        "score_home long, score_away long")
    want = dict.fromkeys("ABCD", 1500.0)
    for _, h, a, x, y in season:
        expected = 1 / (1 + 10 ** ((want[a] - want[h] - 60) / 400))
        gain = 20 * ((x > y) + 0.5 * (x == y) - expected)
        want[h], want[a] = want[h] + gain, want[a] - gain
    got = {r.team: r for r in teams.team_ratings(games).collect()}
    assert {t: round(r.rating, 6) for t, r in got.items()} == {t: round(v, 6) for t, v in want.items()}
    assert {t: r.matches for t, r in got.items()} == {"A": 3, "B": 2, "C": 3, "D": 2}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_keeps_to_the_league_average_where_teams_hardly_differ(spark, folder):
    from pitchlake.operators import teams
    fin = jobs._finished(spark, os.path.join(data_root(), folder)).withColumn("_h", F.abs(F.hash("match_id")) % 5)
    train, test = fin.filter("_h <> 0").drop("_h"), fin.filter("_h = 0").drop("_h")
    pred = teams.final_score_forecast(train, test).join(
        test.select("match_id", "score_home", "score_away"), "match_id")
    league = train.groupBy("competition_code").agg(F.avg("score_home").alias("bh"), F.avg("score_away").alias("ba"))
    scored = pred.join(league, "competition_code").agg(
        F.avg((F.col("expected_home_goals") - F.col("score_home")) ** 2
              + (F.col("expected_away_goals") - F.col("score_away")) ** 2).alias("model"),
        F.avg((F.col("bh") - F.col("score_home")) ** 2 + (F.col("ba") - F.col("score_away")) ** 2).alias("base")).first()
    assert scored.model is not None and scored.model <= scored.base * 1.02


def test_forecast_beats_the_league_average_where_teams_differ(spark):
    from pitchlake.operators import teams
    # Results made up for the test: every team has a strength that its goals follow.
    rng = np.random.default_rng(8)
    strength = {f"T{i}": 0.4 + 0.15 * i for i in range(12)}
    pairs = [(h, a) for h in strength for a in strength if h != a] * 3
    rows = [(i, "X", datetime.datetime(2024, 1, 1), h, a, int(rng.poisson(1.4 * strength[h])), int(rng.poisson(strength[a])))
            for i, (h, a) in enumerate(pairs)]
    games = spark.createDataFrame(rows, "match_id long, competition_code string, match_timestamp_utc timestamp, "
                                        "home_team string, away_team string, score_home long, score_away long")
    train, test = games.where("match_id % 4 <> 0"), games.where("match_id % 4 = 0")
    average = train.agg(F.avg("score_home"), F.avg("score_away")).first()
    found = teams.final_score_forecast(train, test).join(test.select("match_id", "score_home", "score_away"), "match_id").collect()
    model = np.mean([(r.expected_home_goals - r.score_home) ** 2 + (r.expected_away_goals - r.score_away) ** 2 for r in found])
    base = np.mean([(average[0] - r.score_home) ** 2 + (average[1] - r.score_away) ** 2 for r in found])
    assert len(found) == len(pairs) / 4 and model < 0.9 * base


def test_partition_scoped_upsert_equals_the_whole_table_merge(spark, small_dir):
    from pitchlake.operators.merge import upsert
    from pitchlake.sources.tables import read_table
    got = jobs.merge_upsert(spark, small_dir).drop("ingestion_ts")
    target = read_table(spark, small_dir, "match_state")
    want = upsert(target, jobs._day_batch(spark, small_dir, jobs.DEFAULT_DAY), "match_id").drop("ingestion_ts")
    assert got.count() == want.count() == got.select("match_id").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_title_race_equals_replaying_the_season_in_python(spark, odd_dir):
    import collections
    from pitchlake.operators import teams
    results = teams.team_results(jobs._finished(spark, odd_dir)).withColumn(
        "day", jobs.local_match_day(F.col("match_timestamp_utc"))).collect()
    pts = {"W": 3, "D": 1, "L": 0}
    day_points = collections.defaultdict(int)
    for r in results:
        day_points[(r.competition_code, r.season, r.team, r.day)] += pts[r.result]
    cumulative = {}
    for key in sorted(day_points, key=lambda k: (repr(k[:3]), k[3])):
        prev = [v for (k2, v) in cumulative.items() if k2[:3] == key[:3]]
        cumulative[key] = (max(prev) if prev else 0) + day_points[key]
    want = {}
    for key, p in cumulative.items():
        leader = max(v for k2, v in cumulative.items() if k2[:2] == key[:2] and k2[3] <= key[3])
        want[key] = (p, leader, leader - p)
    got = {(r.competition_code, r.season, r.team, r.match_day): (r.points, r.leader_points, r.gap)
           for r in jobs.league_title_race(spark, odd_dir).collect()}
    assert got == want


def test_estimates_are_close_to_exact_counts(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        m = jobs.explode_matches(jobs.raw_envelopes(spark, tables_dir))
        names = m.select("competition_code", F.explode(F.array("match.homeTeam.name", "match.awayTeam.name")).alias("team"))
        teams = {r[0]: r[1] for r in names.groupBy("competition_code").agg(F.countDistinct("team")).collect() if r[0] is not None}
        got = {r.competition_code: r.approx_teams for r in jobs.approx_distinct_teams(spark, tables_dir).collect()}
        assert got.keys() == teams.keys() and all(abs(got[c] - n) <= 0.05 * n for c, n in teams.items())

        day = F.to_date(F.regexp_extract("source_file", r"(\d{8})_", 1), "yyyyMMdd")
        days = {r[0]: r[1:] for r in m.groupBy(day).agg(F.countDistinct("match.id"), F.count("*")).collect()}
        got = {r.business_day: r for r in jobs.approx_distinct_matches_per_day(spark, tables_dir).collect()}
        assert got.keys() == days.keys()
        assert all(abs(got[d].approx_matches - n) <= 0.05 * n and got[d].snapshots == rows for d, (n, rows) in days.items())


def test_goal_quantiles_split_each_league_where_they_say(spark, small_dir):
    finished = jobs.league_enrich(jobs._finished(spark, small_dir), jobs._leagues(spark, small_dir))
    goals = {}
    for r in finished.select("league_name", (F.col("score_home") + F.col("score_away")).alias("n")).collect():
        goals.setdefault(r.league_name, []).append(r.n)
    got = {r.league_name: r for r in jobs.approx_goal_quantiles(spark, small_dir).collect()}
    assert got.keys() == goals.keys()
    for league, found in goals.items():
        assert got[league].matches == len(found)
        for q, value in ((0.5, got[league].p50), (0.9, got[league].p90)):
            assert value in found
            assert sum(n < value for n in found) <= (q + 0.01) * len(found)
            assert sum(n <= value for n in found) >= (q - 0.01) * len(found)
