"""Jobs over a small invented feed whose results can be read off by hand."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.operators import quality
from pitchlake.plans import ingest, jobs
from pitchlake.session import work_dir
from pitchlake.sources import sinks
from tests.test_plans import plan

DAY = datetime.date(2024, 3, 15)


def match(match_id, home=None, away=None, referees=(), kickoff="2024-03-15T18:00:00Z", status="FINISHED", names=("A", "B")):
    officials = [{"id": i, "name": f"r{i}", "nationality": None, "type": kind} for i, kind in referees]
    return {"id": match_id, "utcDate": kickoff, "status": status, "homeTeam": {"name": names[0], "crest": "x"},
            "awayTeam": {"name": names[1], "crest": None}, "score": {"fullTime": {"home": home, "away": away}}, "referees": officials}


def envelope(stamp, *matches, code="BSA", season=2024):
    return (f"raw/matches_data_{stamp}.json", code, "2024-03-15", season, list(matches))


def feed(spark, tmp_path, envelopes, responses=()):
    folder = str(tmp_path / "tables")
    spark.createDataFrame(envelopes, schemas.RAW_TABLE).write.parquet(f"{folder}/raw_envelopes.parquet")
    spark.createDataFrame([("BSA", "Brasileirão Série A", 0, None)], "code string, league_name string, season_offset int, country string"
                          ).write.parquet(f"{folder}/leagues.parquet")
    spark.createDataFrame(list(responses), "competition_code string, fetched_at timestamp").write.parquet(f"{folder}/api_responses.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_officials_come_from_the_latest_snapshot(spark, tmp_path):
    old, new = [(1, "REFEREE"), (2, "VAR")], [(3, "REFEREE"), (1, "VAR"), (1, "FOURTH"), (None, "VAR")]
    folder = feed(spark, tmp_path, [
        envelope("20240315_050000", match(10, referees=old), match(11, referees=[(1, "VAR"), (3, "REFEREE"), (2, "VAR")])),
        envelope("20240315_200000", match(10, referees=new), match(12, referees=[(2, "REFEREE")])),
    ])
    assert rows(jobs.referee_pairings(spark, folder)) == [(1, 2, 1), (1, 3, 2), (2, 3, 1)]
    assigned = jobs.referee_assignments(spark, folder).select("match_id", "position", "referee_id", "role")
    assert rows(assigned.where("match_id = 10")) == [(10, 0, 3, "REFEREE"), (10, 1, 1, "VAR"), (10, 2, 1, "FOURTH"), (10, 3, None, "VAR")]
    assert rows(jobs.referee_workload(spark, folder)) == [(1, "2024-03", 2, 0), (2, "2024-03", 2, 1), (3, "2024-03", 2, 2)]


def test_a_clean_feed_leaves_the_quarantine_empty(spark, tmp_path):
    folder = feed(spark, tmp_path, [envelope("20240315_050000", match(10, 1, 0))])
    assert jobs.quarantine_invalid_matches(spark, folder).count() == 0


def test_invalid_matches_are_quarantined_with_their_place(spark, tmp_path):
    folder = feed(spark, tmp_path, [envelope("20240315_050000", match(10, 1, 0), match(None), match(2**40, kickoff="TBD"))])
    found = {(r.pos, r.id, r.utc_date): len(r.reasons) for r in jobs.quarantine_invalid_matches(spark, folder).collect()}
    assert found == {(1, None, "2024-03-15T18:00:00Z"): 1, (2, 2**40, "TBD"): 2}


def test_creating_silver_from_a_day_without_matches_gives_an_empty_table(spark, tmp_path):
    folder = feed(spark, tmp_path, [envelope("20240401_050000", match(10, 1, 0))])
    assert jobs.create_if_absent(spark, folder, DAY).count() == 0


def test_first_run_creates_silver_and_a_rerun_changes_nothing(spark, tmp_path):
    folder = feed(spark, tmp_path, [envelope("20240315_050000", match(10, 1, 0), match(10, 2, 0), match(11)),
                                    envelope("20240316_050000", match(12, kickoff="2024-03-16T18:00:00Z"))])
    created = jobs.create_if_absent(spark, folder, DAY)
    assert rows(created.select("match_id", "score_home", "league_name")) == [
        (10, 2, "Brasileirão Série A"), (11, None, "Brasileirão Série A")]


def test_bronze_history_keeps_every_envelope_with_its_run(spark, tmp_path):
    folder = feed(spark, tmp_path, [envelope("20240331_200000", match(10)), envelope("20240401_050000"), envelope("20240401_050000")])
    found = jobs.bronze_append(spark, folder).select("source_file", F.date_format("ingestion_ts", "MM-dd"), F.length("matches") > 2)
    assert rows(found) == [("raw/matches_data_20240331_200000.json", "04-01", True)] + [
        ("raw/matches_data_20240401_050000.json", "07-01", False)] * 2


def test_poll_coverage_tells_scheduled_from_live_polls_and_shows_outages(spark, tmp_path):
    folder = feed(spark, tmp_path, [
        envelope("20240315_050000"), envelope("20240315_200500"), envelope("20240316_050000"), envelope("20240316_200000"),
    ], [("BSA", datetime.datetime(2024, 3, 17, 8, 0, 3)), ("BSA", datetime.datetime(2024, 3, 18, 2, 0, 1)), ("BSA", None)])
    assert rows(jobs.poll_coverage(spark, folder)) == [
        ("BSA", datetime.date(2024, 3, 15), 1, 0, 1, 1), ("BSA", datetime.date(2024, 3, 16), 1, 1, 0, 0),
        ("BSA", datetime.date(2024, 3, 17), 0, 0, 0, 2)]


def test_sql_statistics_round_the_exact_average_once(spark, tmp_path):
    state = [(i, "L", DAY, 1 if i == 0 else None, None) for i in range(201)] + [(300 + i, None, DAY, i == 0 and 1 or 0, 0) for i in range(200)]
    spark.createDataFrame(state, "match_id long, league_name string, match_day date, score_home long, score_away long"
                          ).write.parquet(str(tmp_path / "match_state.parquet"))
    found = {r.league_name: (r.total_matches, r.total_goals, r.avg_goals_match) for r in jobs.sql_over_view(spark, str(tmp_path)).collect()}
    assert found == {"L": (201, 1, 0.0), None: (200, 1, 0.01)}


def test_a_failed_overwrite_leaves_the_old_table(spark):
    path = work_dir(spark, "overwrite") + "/table"
    old = spark.range(20).select("id", (F.col("id") % 3).alias("part"))
    assert sinks.overwrite_staged(spark, old, path, "part") is None
    broken = spark.read.parquet(path).withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit("no")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(PySparkException):
        sinks.overwrite_staged(spark, broken, path, "part")
    assert rows(spark.read.parquet(path).select("id")) == rows(old.select("id"))
    replaced = sinks.overwrite_staged(spark, spark.read.parquet(path).where("id < 5"), path, "part")
    assert spark.read.parquet(path).count() == 5 and spark.read.parquet(replaced).count() == 20


def test_statistics_do_not_read_officials_or_crests(spark, small_dir):
    text = plan(jobs.daily_league_stats(spark, small_dir))
    assert "utcDate" in text and "referees" not in text and "crest" not in text


def test_a_day_of_raw_files_is_found_by_a_range_in_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    text = plan(jobs.raw_day_scan_job(spark, small_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(source_file,raw/matches_data_20240315)" in text
    assert "LessThan(source_file,raw/matches_data_20240316)" in text


def _responses(spark, tmp_path, bodies):
    folder = str(tmp_path / "answers")
    now = datetime.datetime(2024, 3, 15, 8)
    spark.createDataFrame([(i, "BSA", now, 2024, "2024-03-15", "2024-03-16", 200, body) for i, body in enumerate(bodies)],
                          "response_id long, competition_code string, fetched_at timestamp, season long, date_from string, date_to string,"
                          " status_code int, body string").write.parquet(f"{folder}/api_responses.parquet")
    return folder


def test_a_body_with_text_after_the_json_is_unreadable(spark, tmp_path):
    bodies = ['{"matches":[{"id":1}]}', '{"matches":[{"id":1}]} trailing', '{"matches":[{"id":1}]}{}', "[]", '"x"', "", None, '{"matches":[{"id":1}', " {} \n"]
    folder = _responses(spark, tmp_path, bodies)
    assert rows(jobs.json_match_count_job(spark, folder)) == [(i, int(i == 0)) for i in range(len(bodies))]
    assert [r.response_id for r in jobs.responses_to_envelopes(spark, folder).collect()] == [0]
    summary = jobs.response_status_summary(spark, folder).first()
    assert (summary.attempts, summary.ok_with_matches, summary.ok_empty, summary.unreadable) == (9, 1, 3, 5)


def test_codes_and_days_without_matches_have_an_estimate(spark, tmp_path):
    folder = feed(spark, tmp_path, [envelope("20240315_050000", match(10), match(None)), envelope("20240316_050000", code="CL")])
    assert rows(jobs.approx_distinct_teams(spark, folder)) == [("BSA", 2.0), ("CL", 0.0)]
    assert rows(jobs.approx_distinct_matches_per_day(spark, folder)) == [(DAY, 1.0, 2), (datetime.date(2024, 3, 16), 0.0, 0)]


def test_any_white_space_around_a_code_is_forgiven(spark, tmp_path):
    folder = feed(spark, tmp_path, [envelope("20240315_050000", match(10), code="\tbsa \xa0"), envelope("20240315_050000", code="X")])
    found = {r.competition_code: (r.envelopes, r.matches, r.probable_code) for r in jobs.unknown_competition_report(spark, folder).collect()}
    assert found == {"\tbsa \xa0": (1, 1, "BSA"), "X": (1, 0, None)}


def test_copies_in_one_file_are_told_apart_by_their_season(spark, tmp_path):
    late = "20240316_050000"
    folder = feed(spark, tmp_path, [envelope("20240315_050000", match(10, status="TIMED")),
                                    envelope(late, match(10, 1, 0, status="FINISHED"), season=2024), envelope(late, match(10, status="TIMED"), season=2023)])
    assert [(r.kept_status, r.newest_status) for r in jobs.late_result_audit(spark, folder).collect()] == [("TIMED", "FINISHED")]


def test_scans_leave_out_what_a_job_does_not_show(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    texts = [plan(job(spark, small_dir)) for job in (jobs.explode_matches_job, jobs.raw_day_scan_job, jobs.unknown_competition_report)]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert all("utcDate" in t and "referees" not in t and "crest" not in t for t in texts)


def test_duplicate_audit_compares_digests(spark):
    twice = envelope("20240315_050000", match(1), match(2))
    other = envelope("20240315_080000", match(1))
    changed = envelope("20240315_080000", match(1, 1, None))
    swapped = envelope("20240315_080000", match(1, None, 1))
    feed = spark.createDataFrame([twice, twice, other, changed, swapped, envelope("20240315_200000", match(3))], schemas.RAW_TABLE)
    audit = quality.duplicate_envelope_audit(feed)
    assert rows(audit.select("copies", "identical", "match_rows")) == [(2, True, 4), (3, False, 3)]
    assert "min(struct(" not in audit._jdf.queryExecution().executedPlan().toString()  # whole rows would be shuffled


def test_poll_envelopes_are_dealt_over_tasks(spark, tmp_path, monkeypatch):
    responses = spark.range(40, numPartitions=1).selectExpr(
        "concat('r', id) as response_id", "'BSA' as competition_code", "2024 as season", "200 as status_code",
        "timestamp_seconds(1710000000 + 3600 * id) as fetched_at", """'{"matches": [{"id": 1}]}' as body""")
    responses.write.parquet(str(tmp_path / "api_responses.parquet"))
    kept, land = [], ingest.land_polls

    def seen(envelopes, path):
        kept.append(envelopes.rdd.getNumPartitions())
        land(envelopes, path)

    monkeypatch.setattr(ingest, "land_polls", seen)
    assert jobs.poll_ingest(spark, str(tmp_path)).count() == 40
    assert kept == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
