"""Analyses of the feed whose results a SQL statement cannot give, and cases that the given tables may lack."""

import datetime

import pytest
from pyspark.sql import functions as F

from pitchlake.operators import clubs, sketches, stats, teams
from pitchlake.plans import jobs
from pitchlake.session import work_dir
from tests.test_feed_jobs import envelope, feed, match, rows


def _exact_scores(results):
    """Scores of ``(winner, loser)`` results, by many rounds of the plain rule."""
    names = sorted({t for r in results for t in r})
    lost = {t: sum(t == r[1] for r in results) for t in names}
    scores = dict.fromkeys(names, 1 / len(names))
    for _ in range(400):
        spare = sum(scores[t] for t in names if not lost[t])
        scores = {t: (0.15 + 0.85 * spare) / len(names) + 0.85 * sum(scores[b] / lost[b] for a, b in results if a == t) for t in names}
    return scores


def test_teams_are_ranked_by_whom_they_beat(spark):
    results = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "f"), ("c", "b")]
    found = teams.win_graph_rank(spark.createDataFrame(results, "winner string, loser string")).collect()
    want = _exact_scores(results)
    assert {r.team: r.score for r in found} == pytest.approx(want, rel=1e-3)
    assert sum(r.score for r in found) == pytest.approx(1)
    assert {r.team: (r.wins, r.losses) for r in found}["a"] == (2, 2)
    assert teams.win_graph_rank(spark.createDataFrame([], "winner string, loser string")).count() == 0


def test_estimates_for_every_week_range_are_close_to_the_exact_counts(spark, small_dir):
    found = jobs.match_count_any_range(spark, small_dir).collect()
    ids = jobs.raw_envelopes(spark, small_dir).select(F.col("source_file").substr(18, 8).alias("d"), F.explode("matches.id").alias("id")).distinct().collect()
    seen = [(datetime.datetime.strptime(r.d, "%Y%m%d").date(), r.id) for r in ids if r.id is not None]
    weeks = 1 + (max(r.first_day for r in found) - min(r.first_day for r in found)).days // 7
    assert len(found) == weeks * (weeks + 1) // 2
    for r in found:
        assert r.first_day.weekday() == 0 and r.last_day.weekday() == 6
        assert r.approx_matches == pytest.approx(len({i for d, i in seen if r.first_day <= d <= r.last_day}), rel=0.05)


def test_a_new_day_leaves_the_summaries_of_other_days(spark, tmp_path):
    path = work_dir(spark, "test-summaries") + "/days"
    tables = [jobs.raw_envelopes(spark, feed(spark, tmp_path / day, [envelope(f"{day}_050000", match(i), match(2**40))]))
              for i, day in enumerate(["20240105", "20240116"])]
    sketches.store_day_summaries(spark, tables[0], path)
    first = {f for f in spark.read.parquet(path).inputFiles()}
    sketches.store_day_summaries(spark, tables[1], path)
    assert first < {f for f in spark.read.parquet(path).inputFiles()}
    found = sketches.matches_per_week_range(spark.read.parquet(path), "2024-01-05", "2024-01-16")
    assert [r[2] for r in sorted(found.collect())] == [2, 2, 3, 0, 2, 2]


def test_names_are_linked_by_one_slip_or_as_short_forms(spark):
    names = ["fc porto", "fc proto", "fc porto b", "porto", "são paulo", "sao paulo", "ab", "b", "xyz", "fc  porto", "real madrid cf", "real madrid"]
    found = rows(clubs.similar_name_groups(spark.createDataFrame([(n,) for n in names], "name string")))
    assert found == [
        ("ab", "ab", 2), ("b", "ab", 2), ("fc  porto", "fc  porto", 4), ("fc porto b", "fc  porto", 4), ("fc porto", "fc  porto", 4), ("fc proto", "fc  porto", 4),
        ("real madrid cf", "real madrid", 2), ("real madrid", "real madrid", 2), ("sao paulo", "sao paulo", 2), ("são paulo", "sao paulo", 2)]


def test_a_long_chain_of_names_is_one_group(spark):
    names = ["x" * n for n in range(1, 40)]
    found = clubs.similar_name_groups(spark.createDataFrame([(n,) for n in names], "name string"))
    assert {(r.group_name, r.group_size) for r in found.collect()} == {("x", 39)}


def test_an_equal_drift_goes_to_the_earlier_day_and_even_scoring_has_no_shift(spark):
    def day(n):
        return datetime.date(2024, 1, n)

    gold = [("even", day(1), 3, 6), ("even", day(2), 1, 2), ("none", day(1), 0, 0), (None, day(1), 3, 2), (None, day(2), 3, 1), (None, day(4), 3, 0), (None, day(5), 3, 1)]
    found = stats.scoring_shifts(spark.createDataFrame(gold, "league_name string, match_day date, total_matches long, total_goals long")).collect()
    assert [(r.league_name, r.shift_day, r.avg_before, r.avg_after, r.significant) for r in found] == [(None, day(2), 2 / 3, 2 / 9, False)]


def test_the_board_follows_what_was_known_when_asked(spark, tmp_path):
    moved = match(10, kickoff="2024-03-16T18:00:00Z")
    folder = feed(spark, tmp_path, [
        envelope("20240315_050000", match(10, status="TIMED"), match(11, status="TIMED")), envelope("20240315_120000", moved, match(11, 1, 0, status="IN_PLAY"))])
    asked = [(i, code, datetime.datetime(2024, 3, 15, hour)) for i, (code, hour) in enumerate([("BSA", 7), ("BSA", 8), ("BSA", 9), ("BSA", 15), ("CL", 15)])]
    spark.createDataFrame(asked, "response_id long, competition_code string, fetched_at timestamp").write.mode("overwrite").parquet(f"{folder}/api_responses.parquet")
    found = rows(jobs.scoreboard_as_of(spark, folder).select("response_id", "match_id", "status"))
    assert found == [(1, 10, "TIMED"), (1, 11, "TIMED"), (2, 10, "TIMED"), (2, 11, "TIMED"), (3, 11, "IN_PLAY")]
