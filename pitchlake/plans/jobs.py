"""Runnable jobs: each takes ``(spark, tables_dir, **params)`` and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``: ``raw_envelopes``
(landed envelopes with ``source_file``), ``leagues``, ``match_state`` (stored
silver), ``league_day_stats`` (stored gold), ``api_responses`` and
``file_events``. Jobs that write create their tables in a fresh folder under
the cluster's shared ``spark.checkpoint.dir`` and return what they read back.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import config, schemas
from pitchlake.functions import (
    business_day, cast_match_id, crest_or_name, json_encode, json_match_count, kickoff_label,
    match_day as local_match_day, match_goals, name_to_instant, parse_kickoff,
    round_half_up_ratio, season_for_competition, snapshot_name, snapshot_ts, stamp_day,
    time_or_placeholder, to_local_time, utc_date, window_bounds,
)
from pitchlake.operators import clubs, history, quality, referees, serving, sketches, stats, teams
from pitchlake.operators.enrich import fixed_leagues, league_enrich
from pitchlake.operators.latest import latest_per_key
from pitchlake.operators.matches import (
    FLAT_COLUMNS, explode_matches, flat_matches, flatten_match, local_day_filter, with_stamp,
)
from pitchlake.operators.merge import upsert_evolving
from pitchlake.plans import ingest, medallion, repairs
from pitchlake.plans.medallion import Lakehouse
from pitchlake.session import work_dir
from pitchlake.sources import sinks
from pitchlake.sources.raw_files import land_raw_json, match_count, raw_day_scan, read_raw_json
from pitchlake.sources.tables import read_if_exists, read_table, spread

DEFAULT_DAY = "2024-03-15"
DEFAULT_LEAGUE = "Brasileirão Série A"
DEFAULT_RUN_TS = "2024-07-01T00:00:00Z"
SILVER_SQL_VIEW = "stored_matches"

# Daily league statistics over the stored match table, as a SQL statement. The average is rounded once,
# half up, from whole numbers of goals and matches.
DAILY_STATS_SQL = f"""
WITH daily AS (
  SELECT league_name, match_day, count(match_id) AS total_matches,
         sum(coalesce(score_home, 0) + coalesce(score_away, 0)) AS total_goals
  FROM {SILVER_SQL_VIEW}
  GROUP BY league_name, match_day
)
SELECT league_name, match_day, total_matches, total_goals,
       (200 * total_goals + total_matches) div (2 * total_matches) / 100D AS avg_goals_match
FROM daily
ORDER BY match_day DESC
"""


# inputs

def raw_envelopes(spark: SparkSession, tables_dir: str, referees: bool = False, crests: bool = False) -> DataFrame:
    """The landed envelopes, read with the declared schema; referee lists and crests only where asked for."""
    return spread(read_table(spark, tables_dir, "raw_envelopes", schemas.raw_table(referees, crests)))


def _flat(spark, tables_dir, crests=False):
    return flat_matches(raw_envelopes(spark, tables_dir, crests=crests))


def _leagues(spark, tables_dir):
    return read_table(spark, tables_dir, "leagues")


def _latest(flat: DataFrame) -> DataFrame:
    """Latest row per 32-bit match_id over every file (ties broken by file, position)."""
    return latest_per_key(flat.filter(F.col("match_id").isNotNull()), "match_id",
                          ["snapshot_ts", "source_file", "pos"])


def _latest_with_referees(spark, tables_dir):
    rows = explode_matches(raw_envelopes(spark, tables_dir, referees=True, crests=True))
    return _latest(flat_with(rows, "referees"))


def flat_with(match_rows: DataFrame, *match_fields: str) -> DataFrame:
    """Flattened rows carrying extra fields of the match struct."""
    extra = match_rows.select("*", *[F.col("match").getField(f).alias(f) for f in match_fields])
    return flatten_match(extra)


# scalar functions over the tables

def match_goals_job(spark, tables_dir):
    f = _flat(spark, tables_dir)
    return f.select("id", "score_home", "score_away",
                    match_goals("score_home", "score_away").cast("bigint").alias("goals"))


def round_average(spark, tables_dir):
    g = read_table(spark, tables_dir, "league_day_stats")
    return g.select("match_day", "league_name", "total_goals", "total_matches",
                    round_half_up_ratio("total_goals", "total_matches").alias("avg_rounded"))


def json_encode_job(spark, tables_dir):
    raw = read_table(spark, tables_dir, "raw_envelopes")
    return raw.select("source_file", json_encode("matches").alias("matches_json"))


def json_match_count_job(spark, tables_dir):
    r = read_table(spark, tables_dir, "api_responses")
    return r.select("response_id", json_match_count("body").alias("match_count"))


def crest_or_name_job(spark, tables_dir):
    s = read_table(spark, tables_dir, "match_state")
    return s.select("match_id", crest_or_name("logo_home", "home_team").alias("home_badge"),
                    crest_or_name("logo_away", "away_team").alias("away_badge"))


def time_or_placeholder_job(spark, tables_dir):
    s = read_table(spark, tables_dir, "match_state")
    return s.select("match_id", time_or_placeholder("match_time").alias("kickoff_label"))


def format_metrics(spark, tables_dir):
    return serving.format_metrics(read_table(spark, tables_dir, "league_day_stats"))


def cast_match_id_job(spark, tables_dir):
    m = explode_matches(raw_envelopes(spark, tables_dir))
    return m.select(F.col("match.id").alias("id"), cast_match_id(F.col("match.id")).alias("match_id"))


def parse_kickoff_job(spark, tables_dir):
    m = explode_matches(raw_envelopes(spark, tables_dir))
    return m.select(F.col("match.utcDate").alias("utc_date"),
                    parse_kickoff(F.col("match.utcDate")).alias("kickoff"))


def _kickoffs(spark, tables_dir):
    m = explode_matches(raw_envelopes(spark, tables_dir))
    return (m.select(parse_kickoff(F.col("match.utcDate")).alias("kickoff"))
            .filter(F.col("kickoff").isNotNull()))


def to_local_time_job(spark, tables_dir):
    return _kickoffs(spark, tables_dir).select("kickoff", to_local_time("kickoff").alias("kickoff_local"))


def kickoff_label_job(spark, tables_dir):
    return _kickoffs(spark, tables_dir).select("kickoff", kickoff_label("kickoff").alias("match_time"))


def match_day_job(spark, tables_dir):
    return _kickoffs(spark, tables_dir).select("kickoff", local_match_day("kickoff").alias("match_day"))


def business_day_job(spark, tables_dir):
    e = read_table(spark, tables_dir, "file_events")
    return e.select("event_id", "event_time", business_day("event_time").alias("business_day"))


def window_bounds_job(spark, tables_dir):
    r = read_table(spark, tables_dir, "api_responses")
    lo, hi = window_bounds("fetched_at")
    return r.select("response_id", lo.alias("window_from"), hi.alias("window_to"))


def season_for_competition_job(spark, tables_dir):
    r = read_table(spark, tables_dir, "api_responses")
    return r.select("response_id", "competition_code",
                    season_for_competition("competition_code", utc_date("fetched_at")).alias("season_calc"))


def snapshot_name_job(spark, tables_dir):
    r = read_table(spark, tables_dir, "api_responses")
    named = r.select("response_id", snapshot_name("fetched_at").alias("file_name"))
    return named.select("response_id", "file_name", name_to_instant("file_name").alias("stamp_back"))


# projections of the feed

def explode_matches_job(spark, tables_dir):
    m = explode_matches(raw_envelopes(spark, tables_dir))
    return m.select("source_file", "competition_code", "season", F.col("pos").cast("int").alias("pos"),
                    F.col("match.id").alias("id"), F.col("match.utcDate").alias("utcDate"),
                    F.col("match.status").alias("status"))


def flatten_match_job(spark, tables_dir):
    return _flat(spark, tables_dir, crests=True).select(*FLAT_COLUMNS)


def local_day_filter_job(spark, tables_dir, day=DEFAULT_DAY):
    f = local_day_filter(_flat(spark, tables_dir), day)
    return f.select("source_file", "match_id", "match_timestamp_utc", "match_timestamp_br")


def league_enrich_job(spark, tables_dir):
    m = explode_matches(raw_envelopes(spark, tables_dir)).select(
        "source_file", "competition_code", F.col("match.id").alias("id"))
    return league_enrich(m, _leagues(spark, tables_dir)).select(
        "source_file", "competition_code", "id", "league_name")


def inline_dimension(spark, tables_dir):
    codes = read_table(spark, tables_dir, "raw_envelopes").select(
        F.col("competition_code").alias("code")).distinct()
    dim = F.broadcast(fixed_leagues(spark))
    return codes.join(dim, "code", "left").select("code", "league_name")


def lineage_columns(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    raw = read_table(spark, tables_dir, "raw_envelopes")
    return raw.select("source_file", "competition_code", "extraction_date", "season",
                      medallion.instant(run_ts).alias("ingestion_ts"),
                      snapshot_ts("source_file").alias("snapshot_ts"))


def raw_day_scan_job(spark, tables_dir, day=DEFAULT_DAY):
    raw = read_table(spark, tables_dir, "raw_envelopes", schemas.raw_table(referees=False, crests=False))
    return raw_day_scan(raw, day).select("source_file", "competition_code", "extraction_date",
                                         "season", match_count("matches").alias("match_count"))


def json_schema_scan(spark, tables_dir):
    env = raw_envelopes(spark, tables_dir, True, True)
    return env.select("source_file", "competition_code", "extraction_date", "season",
                      json_encode("matches").alias("matches"))


def empty_input_guard(spark, tables_dir, day="2023-12-31"):
    """Envelope count of one business day; a missing raw location counts as no file."""
    path = f"{tables_dir.rstrip('/')}/raw_envelopes.parquet"
    raw = read_if_exists(spark, path)
    d = F.lit(day).cast("date")
    if raw is None:
        return spark.range(1).select(d.alias("day"), F.lit(0).cast("bigint").alias("envelope_rows"))
    return raw_day_scan(raw.select("source_file"), day).agg(
        F.count(F.lit(1)).alias("envelope_rows")).select(d.alias("day"), "envelope_rows")


# latest state and statistics

def latest_per_key_job(spark, tables_dir):
    return _latest(_flat(spark, tables_dir)).select(
        "match_id", "snapshot_ts", "status", "score_home", "score_away", "match_timestamp_utc")


def _latest_valid_enriched(spark, tables_dir):
    f = _flat(spark, tables_dir).filter(F.col("match_timestamp_utc").isNotNull())
    return league_enrich(_latest(f), _leagues(spark, tables_dir))


def daily_league_stats(spark, tables_dir):
    """Matches and goals per league and local day, from every match's latest snapshot."""
    return stats.daily_league_stats(_latest_valid_enriched(spark, tables_dir))


def goals_by_kickoff_hour(spark, tables_dir):
    latest = _latest(_flat(spark, tables_dir)).filter(F.col("match_timestamp_utc").isNotNull())
    return stats.goals_by_kickoff_hour(league_enrich(latest, _leagues(spark, tables_dir)))


def goal_subtotals(spark, tables_dir):
    """Matches and goals by league, season and month, with all subtotals."""
    return stats.goal_subtotals(_latest_valid_enriched(spark, tables_dir))


def scoring_shifts(spark, tables_dir):
    """The day on which each league's scoring level changed most."""
    return stats.scoring_shifts(read_table(spark, tables_dir, "league_day_stats"))


def rolling_league_goals(spark, tables_dir):
    return stats.rolling_league_goals(read_table(spark, tables_dir, "league_day_stats"))


def _finished(spark, tables_dir):
    return teams.finished_matches(_latest(_flat(spark, tables_dir)))


def team_standings(spark, tables_dir):
    return teams.team_standings(teams.team_results(_finished(spark, tables_dir)))


def league_title_race(spark, tables_dir):
    """Each team's points and gap to the leader after every local day it played."""
    return teams.league_title_race(teams.team_results(_finished(spark, tables_dir)))


def team_form(spark, tables_dir):
    return teams.team_form(teams.team_results(_finished(spark, tables_dir)))


def top_scoring_matches(spark, tables_dir):
    return teams.top_scoring_matches(_finished(spark, tables_dir))


def match_preview(spark, tables_dir):
    """Both teams' season record and their past meetings, as known before each match."""
    return teams.match_preview(_latest(_flat(spark, tables_dir)))


def team_dimension(spark, tables_dir):
    """One row per club, whatever way the feed spells its name."""
    return clubs.team_dimension(explode_matches(with_stamp(raw_envelopes(spark, tables_dir, crests=True))))


def team_ratings(spark, tables_dir):
    return teams.team_ratings(_finished(spark, tables_dir))


def win_graph_rank(spark, tables_dir):
    """Teams of all leagues ranked by whom they beat."""
    return teams.win_graph_rank(teams.decided_results(_finished(spark, tables_dir)))


def club_name_matching(spark, tables_dir):
    """Names under which the feed may list one club, because of typing errors or short forms."""
    return clubs.similar_name_groups(clubs.team_names(explode_matches(raw_envelopes(spark, tables_dir))))


def final_score_forecast(spark, tables_dir):
    """Expected goals for every match whose latest snapshot is not yet played."""
    latest = _latest(_flat(spark, tables_dir))
    scheduled = latest.filter(F.col("status").isin("SCHEDULED", "TIMED")
                              & F.col("match_timestamp_utc").isNotNull())
    return teams.final_score_forecast(teams.finished_matches(latest), scheduled)


def approx_goal_quantiles(spark, tables_dir):
    fin = league_enrich(_finished(spark, tables_dir), _leagues(spark, tables_dir))
    goals = match_goals("score_home", "score_away")
    q = F.percentile_approx(goals, [0.5, 0.9], 10000)
    return (fin.groupBy("league_name")
            .agg(F.count(F.lit(1)).alias("matches"), q.alias("_q"))
            .select("league_name", "matches", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def approx_distinct_teams(spark, tables_dir):
    names = raw_envelopes(spark, tables_dir).select("competition_code", F.explode_outer(F.concat(
        "matches.homeTeam.name", "matches.awayTeam.name")).alias("team"))
    return (names.filter(F.col("competition_code").isNotNull())
            .groupBy("competition_code")
            .agg(F.approx_count_distinct("team", 0.01).cast("double").alias("approx_teams")))


def approx_distinct_matches_per_day(spark, tables_dir):
    m = raw_envelopes(spark, tables_dir).select(stamp_day("source_file").alias("business_day"), F.posexplode_outer("matches.id").alias("pos", "id"))
    return (m.groupBy("business_day")
            .agg(F.approx_count_distinct("id", 0.01).cast("double").alias("approx_matches"),
                 F.count("pos").alias("snapshots")))


def match_count_any_range(spark, tables_dir):
    """Distinct matches that the feed mentions in any range of weeks, from stored summaries of single days."""
    envelopes, path = raw_envelopes(spark, tables_dir), work_dir(spark, "summaries") + "/days"
    sketches.store_day_summaries(spark, envelopes, path)
    first, last = envelopes.select(stamp_day("source_file").alias("d")).agg(F.min("d"), F.max("d")).first()
    return sketches.matches_per_week_range(sinks.read_back(spark, path), first, last)


# history

def _snapshots(spark, tables_dir):
    return history.snapshots(_flat(spark, tables_dir))


def snapshot_change_log(spark, tables_dir):
    return history.snapshot_change_log(_snapshots(spark, tables_dir))


def match_state_history(spark, tables_dir):
    return history.match_state_history(_snapshots(spark, tables_dir))


def status_transition_counts(spark, tables_dir):
    return history.status_transition_counts(_snapshots(spark, tables_dir))


def rescheduled_matches(spark, tables_dir):
    return history.rescheduled_matches(_snapshots(spark, tables_dir), local_match_day)


def lead_changes(spark, tables_dir):
    """Matches in which a lead was lost or changed hands, as far as the snapshots show it."""
    return history.lead_changes(history.match_versions(_flat(spark, tables_dir)))


def scoreboard_as_of(spark, tables_dir):
    """The scoreboard of each request's competition as it was known when the request was sent."""
    return serving.scoreboard_as_of(history.match_versions(_flat(spark, tables_dir)), read_table(spark, tables_dir, "api_responses"))


def late_result_audit(spark, tables_dir):
    """Matches whose newest information came in a file of a later business day."""
    f = _flat(spark, tables_dir, crests=True).filter(F.col("match_timestamp_utc").isNotNull())
    kept = _latest(f.filter(F.col("match_day") == F.col("file_day")))
    newest = _latest(f)
    n = newest.alias("n")
    k = kept.alias("k")
    j = n.join(k, "match_id", "left")
    same = (F.col("k.status").eqNullSafe(F.col("n.status"))
            & F.col("k.score_home").eqNullSafe(F.col("n.score_home"))
            & F.col("k.score_away").eqNullSafe(F.col("n.score_away")))
    return j.filter((F.col("n.file_day") > F.col("n.match_day")) & ~same).select(
        "match_id",
        F.col("k.status").alias("kept_status"), F.col("k.score_home").alias("kept_score_home"),
        F.col("k.score_away").alias("kept_score_away"),
        F.col("n.status").alias("newest_status"), F.col("n.score_home").alias("newest_score_home"),
        F.col("n.score_away").alias("newest_score_away"),
        F.col("n.snapshot_ts").alias("newest_snapshot_ts"),
        F.datediff(F.col("n.file_day"), F.col("n.match_day")).alias("lag_days"))


# referees

def referee_assignments(spark, tables_dir):
    latest = _latest_with_referees(spark, tables_dir)
    return referees.referee_assignments(latest).drop("match_timestamp_br")


def referee_workload(spark, tables_dir):
    latest = _latest_with_referees(spark, tables_dir)
    return referees.referee_workload(referees.referee_assignments(latest))


# audits

def quarantine_invalid_matches(spark, tables_dir):
    """Match rows that cannot enter silver, with reasons; also written to a side table."""
    env = raw_envelopes(spark, tables_dir)
    rows = quality.quarantine_reasons(explode_matches(env))
    bad = rows.filter(F.size("reasons") > 0).select(
        "source_file", F.col("pos").cast("int").alias("pos"), F.col("match.id").alias("id"),
        F.col("match.utcDate").alias("utc_date"), "reasons")
    lake = Lakehouse(work_dir(spark, "quarantine"))
    rows = bad.withColumn("business_day", stamp_day("source_file"))
    sinks.append(rows, lake.quarantine, ["business_day"])
    return sinks.read_back(spark, lake.quarantine, rows.schema).select(
        "source_file", "pos", "id", "utc_date", "reasons")


def file_quality_report(spark, tables_dir):
    return quality.file_quality_report(raw_envelopes(spark, tables_dir), _leagues(spark, tables_dir))


def duplicate_envelope_audit(spark, tables_dir):
    return quality.duplicate_envelope_audit(read_table(spark, tables_dir, "raw_envelopes"))


def unknown_competition_report(spark, tables_dir):
    return quality.unknown_competition_report(raw_envelopes(spark, tables_dir),
                                              _leagues(spark, tables_dir))


def response_status_summary(spark, tables_dir):
    return quality.response_status_summary(read_table(spark, tables_dir, "api_responses"))


def season_mismatch_report(spark, tables_dir):
    return quality.season_mismatch_report(read_table(spark, tables_dir, "raw_envelopes"),
                                          _leagues(spark, tables_dir))


def poll_coverage(spark, tables_dir):
    """Which scheduled polls brought each competition's envelopes, per business day."""
    return quality.poll_coverage(read_table(spark, tables_dir, "raw_envelopes"),
                                 read_table(spark, tables_dir, "api_responses"))


def refetch_plan(spark, tables_dir):
    """Requests to send again, merged into as few date windows as possible."""
    return quality.refetch_plan(read_table(spark, tables_dir, "api_responses"))


def layer_reconciliation(spark, tables_dir):
    """How many matches of each day the feed, silver and gold hold, and where they disagree."""
    return quality.layer_reconciliation(
        _latest(_flat(spark, tables_dir)), read_table(spark, tables_dir, "match_state"),
        read_table(spark, tables_dir, "league_day_stats"))


def _latest_with_referee_ids(spark, tables_dir):
    rows = explode_matches(raw_envelopes(spark, tables_dir, referees=True, crests=True))
    return _latest(flatten_match(rows.withColumn("referee_ids", F.col("match.referees.id"))))


def referee_pairings(spark, tables_dir):
    """How often two officials were assigned to the same match, from each match's latest snapshot."""
    return referees.referee_pairings(_latest_with_referee_ids(spark, tables_dir))


def referee_double_bookings(spark, tables_dir, minutes=120):
    """Officials assigned to matches that overlap in time."""
    return referees.double_bookings(_latest_with_referee_ids(spark, tables_dir), minutes)


def live_poll_phases(spark, tables_dir, gap_minutes=45):
    """Unbroken phases of live polling per competition, with the running matches each one caught."""
    return quality.live_poll_phases(raw_envelopes(spark, tables_dir), gap_minutes)


def arrival_event_dedup(spark, tables_dir):
    e = read_table(spark, tables_dir, "file_events")
    return quality.data_file_events(e).select(
        "event_id", "event_time", "bucket", "object_key", "object_size", "etag")


def file_arrival_lag(spark, tables_dir):
    return quality.file_arrival_lag(read_table(spark, tables_dir, "file_events"))


def raw_file_reconciliation(spark, tables_dir):
    return quality.raw_file_reconciliation(read_table(spark, tables_dir, "file_events"),
                                           read_table(spark, tables_dir, "raw_envelopes"))


def gold_drift_check(spark, tables_dir):
    stored = read_table(spark, tables_dir, "league_day_stats")
    recomputed = stats.daily_league_stats(read_table(spark, tables_dir, "match_state"))
    return quality.gold_drift_check(stored, recomputed)


# serving

def table_scan(spark, tables_dir):
    return read_table(spark, tables_dir, "match_state")


def serve_day(spark, tables_dir, day=DEFAULT_DAY):
    return serving.serve_day(read_table(spark, tables_dir, "match_state"), day).select(
        "match_id", "league_name", "match_day")


def serve_league(spark, tables_dir, day=DEFAULT_DAY, league=DEFAULT_LEAGUE):
    rows = serving.serve_day(read_table(spark, tables_dir, "match_state"), day)
    return serving.serve_league(rows, league).select("match_id", "league_name")


def fill_nulls(spark, tables_dir):
    s = read_table(spark, tables_dir, "match_state").select("match_id", "score_home", "score_away")
    return serving.fill_nulls(s)


def distinct_leagues(spark, tables_dir, day=DEFAULT_DAY):
    return serving.distinct_leagues(read_table(spark, tables_dir, "match_state"), day)


def scoreboard(spark, tables_dir, day=DEFAULT_DAY, league=DEFAULT_LEAGUE):
    return serving.scoreboard(read_table(spark, tables_dir, "match_state"), day, league)


def first_stats_row(spark, tables_dir, day=DEFAULT_DAY, league=DEFAULT_LEAGUE):
    g = read_table(spark, tables_dir, "league_day_stats")
    return serving.first_stats_row(g, day, league).select(
        "match_day", "league_name", "total_matches", "total_goals", "avg_goals_match")


def league_summary(spark, tables_dir, day=DEFAULT_DAY, league=DEFAULT_LEAGUE):
    return serving.league_summary(read_table(spark, tables_dir, "league_day_stats"), day, league)


def order_by_day_desc(spark, tables_dir):
    g = read_table(spark, tables_dir, "league_day_stats").select(
        "match_day", "league_name", "total_matches", "total_goals", "avg_goals_match")
    return serving.order_by_day_desc(g)


def extract_window(spark, tables_dir, competitions=config.DEFAULT_COMPETITIONS, today=DEFAULT_DAY):
    s = read_table(spark, tables_dir, "match_state")
    return serving.extract_window(s, competitions, today).select(
        "match_id", "competition_code", "season", "match_timestamp_utc")


def sql_over_view(spark, tables_dir):
    read_table(spark, tables_dir, "match_state").createOrReplaceTempView(SILVER_SQL_VIEW)
    return spark.sql(DAILY_STATS_SQL)


# writes

def _seeded_lake(spark, tables_dir, name, silver=True, gold=False) -> Lakehouse:
    """A fresh lakehouse whose silver (and gold) start as the stored tables."""
    lake = Lakehouse(work_dir(spark, name))
    if silver:
        sinks.partitioned_write(read_table(spark, tables_dir, "match_state"), lake.silver, "match_day")
    if gold:
        g = read_table(spark, tables_dir, "league_day_stats").select(*schemas.GOLD_COLUMNS)
        sinks.compact_write(g, lake.gold, "match_day")
    return lake


def _day_batch(spark, tables_dir, day, run_ts=DEFAULT_RUN_TS):
    """Deduplicated silver rows of one business day (as the daily run computes them)."""
    env = raw_day_scan(raw_envelopes(spark, tables_dir, crests=True), day)
    flat = flat_matches(env).filter(F.col("match_day") == F.lit(day).cast("date"))
    return medallion.silver_rows(flat, _leagues(spark, tables_dir), run_ts)


def bronze_append(spark, tables_dir):
    """Two append runs into an empty bronze table, split at 2024-04-01."""
    lake = Lakehouse(work_dir(spark, "bronze"))
    env = raw_envelopes(spark, tables_dir, referees=True, crests=True)
    cut = F.lit("2024-04-01").cast("date")
    first = env.filter(stamp_day("source_file") < cut)
    second = env.filter(~(stamp_day("source_file") < cut) | stamp_day("source_file").isNull())
    for part, ts in ((first, "2024-04-01T00:00:00Z"), (second, "2024-07-01T00:00:00Z")):
        sinks.append(medallion.bronze_rows(part, ts), lake.bronze, ["business_day"])
    b = sinks.read_back(spark, lake.bronze)
    return b.select("competition_code", "extraction_date", "season",
                    json_encode("matches").alias("matches"), "ingestion_ts", "source_file")


def create_if_absent(spark, tables_dir, day=DEFAULT_DAY):
    lake = Lakehouse(work_dir(spark, "create"))
    batch = _day_batch(spark, tables_dir, day).checkpoint()
    medallion.create_or_merge_silver(spark, lake.silver, batch)
    medallion.create_or_merge_silver(spark, lake.silver, batch)
    cols = [c for c in schemas.SILVER_COLUMNS if c != "ingestion_ts"]
    return sinks.read_back(spark, lake.silver, batch.schema).select(*cols)


def merge_upsert(spark, tables_dir, day=DEFAULT_DAY):
    """Upsert one day's batch into the stored match table (source wins, nothing deleted).

    Only the day partitions that the batch's keys leave or enter are rewritten,
    through a staging copy.
    """
    lake = _seeded_lake(spark, tables_dir, "merge")
    batch = _day_batch(spark, tables_dir, day).checkpoint()
    medallion.upsert_silver(spark, lake.silver, batch, guard=False)
    return sinks.read_back(spark, lake.silver).select(*schemas.SILVER_COLUMNS)


def merge_schema_evolution(spark, tables_dir, day=DEFAULT_DAY):
    lake = _seeded_lake(spark, tables_dir, "evolve")
    env = raw_day_scan(read_table(spark, tables_dir, "raw_envelopes"), day)
    flat = (flat_with(explode_matches(env), "matchday")
            .filter(F.col("match_day") == F.lit(day).cast("date"))
            .withColumn("matchday", F.col("matchday").cast("bigint")))
    batch = medallion.silver_rows(flat, _leagues(spark, tables_dir), DEFAULT_RUN_TS, extra=["matchday"])
    source = batch.drop("logo_away")
    target = sinks.read_back(spark, lake.silver)
    merged = upsert_evolving(target, source, "match_id")
    sinks.overwrite_staged(spark, merged, lake.silver, "match_day")
    out = sinks.read_back(spark, lake.silver)
    return out.select(*schemas.SILVER_COLUMNS, "matchday")


def replace_where(spark, tables_dir, day=DEFAULT_DAY):
    lake = _seeded_lake(spark, tables_dir, "replace", silver=False, gold=True)
    gold = stats.daily_league_stats(_day_batch(spark, tables_dir, day)).select(*schemas.GOLD_COLUMNS)
    sinks.replace_day(spark, gold, lake.gold, day, staged=False)
    return sinks.read_back(spark, lake.gold).select(
        "match_day", "league_name", "total_matches", "total_goals", "avg_goals_match")


def compact_write(spark, tables_dir):
    lake = Lakehouse(work_dir(spark, "compact"))
    gold = stats.daily_league_stats(read_table(spark, tables_dir, "match_state"))
    sinks.compact_write(gold.select(*schemas.GOLD_COLUMNS), lake.gold, "match_day", mode="errorifexists")
    return sinks.read_back(spark, lake.gold).select(*schemas.GOLD_COLUMNS)


def gold_rebuild_from_silver(spark, tables_dir):
    lake = _seeded_lake(spark, tables_dir, "gold-rebuild", silver=False, gold=True)
    medallion.rebuild_gold(spark, read_table(spark, tables_dir, "match_state"), lake.gold)
    return sinks.read_back(spark, lake.gold).select(*schemas.GOLD_COLUMNS)


def silver_rebuild_from_bronze(spark, tables_dir):
    lake = Lakehouse(work_dir(spark, "silver-rebuild"))
    medallion.rebuild_silver(spark, raw_envelopes(spark, tables_dir, crests=True), _leagues(spark, tables_dir),
                             lake.silver, DEFAULT_RUN_TS)
    cols = [c for c in schemas.SILVER_COLUMNS if c != "ingestion_ts"]
    return sinks.read_back(spark, lake.silver).select(*cols)


def medallion_run(spark, tables_dir, day=DEFAULT_DAY, run_ts=DEFAULT_RUN_TS):
    """One business day's refresh on top of the stored silver and gold."""
    lake = _seeded_lake(spark, tables_dir, "medallion", silver=True, gold=True)
    gold, _ = medallion.medallion_run(spark, raw_envelopes(spark, tables_dir, True, True),
                                      _leagues(spark, tables_dir), lake, day, run_ts)
    return gold


def backfill_days(spark, tables_dir, first="2024-01-01", last="2024-06-30", run_ts=DEFAULT_RUN_TS):
    lake = _seeded_lake(spark, tables_dir, "backfill", silver=True, gold=True)
    medallion.backfill_days(spark, raw_envelopes(spark, tables_dir, True, True), _leagues(spark, tables_dir),
                            lake, first, last, run_ts)
    out = sinks.read_back(spark, lake.silver)
    return out.select(*[F.col(c).cast("int").alias(c) if c == "match_id" else F.col(c)
                        for c in schemas.SILVER_COLUMNS])


def schema_rollout_run(spark, tables_dir, first="2024-03-01", release="2024-03-15", last="2024-03-31",
                       run_ts=DEFAULT_RUN_TS):
    """Daily refreshes across a release that adds two match fields; returns silver with both columns."""
    lake = _seeded_lake(spark, tables_dir, "rollout", silver=True, gold=True)
    env, leagues = spread(read_table(spark, tables_dir, "raw_envelopes")), _leagues(spark, tables_dir)
    before = medallion.as_date(release) - datetime.timedelta(days=1)
    medallion.backfill_days(spark, env, leagues, lake, first, before, run_ts)
    medallion.backfill_days(spark, env, leagues, lake, release, last, run_ts,
                            extra={"matchday": "matchday", "last_updated": "lastUpdated"})
    return sinks.read_back(spark, lake.silver).select(*schemas.SILVER_COLUMNS, "matchday", "last_updated")


def late_result_repair(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Store results that arrived after their match day; returns the daily statistics they changed."""
    lake = _seeded_lake(spark, tables_dir, "late-results", silver=True, gold=True)
    return repairs.repair_late_results(spark, raw_envelopes(spark, tables_dir, crests=True),
                                       _leagues(spark, tables_dir), lake, run_ts)


def raw_json_landing(spark, tables_dir):
    """Land every envelope as raw poll files and read them back with the declared schema."""
    raw_path = work_dir(spark, "raw") + "/raw"
    land_raw_json(read_table(spark, tables_dir, "raw_envelopes"), raw_path)
    back = read_raw_json(spark, raw_path)
    return back.select("source_file", "competition_code", "extraction_date", "season",
                       json_encode("matches").alias("matches"))


def responses_to_envelopes(spark, tables_dir):
    env = ingest.responses_to_envelopes(read_table(spark, tables_dir, "api_responses"))
    return env.select("response_id", "competition_code", "extraction_date", "season", "match_ids")


def poll_ingest(spark, tables_dir):
    """Land one raw file per poll from the API responses; return the envelopes written.

    Parsed bodies take many times their size in Parquet, so the envelopes are dealt over more tasks before they are kept.
    """
    raw_path = work_dir(spark, "poll") + "/raw"
    env = ingest.poll_envelopes(read_table(spark, tables_dir, "api_responses"))
    env = env.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).persist()
    try:
        ingest.land_polls(env, raw_path)
        return env.select("poll_hour", "competition_code", "extraction_date", "season",
                          F.size("matches_json").cast("int").alias("match_count")).checkpoint()
    finally:
        env.unpersist()

