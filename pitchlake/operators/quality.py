"""Data-quality audits of the raw feed, the arrival notifications and the stored tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake import config
from pitchlake.functions import (
    business_day, fits_int32, is_json, is_json_object, is_valid_iso_date, json_encode, json_matches, parse_kickoff,
    snapshot_ts, utc_date,
)
from pitchlake.functions import stamp_day as stamp_day_of
from pitchlake.operators.enrich import broadcast_if_small, league_names
from pitchlake.sources.raw_files import match_count

def null_envelope():
    """True for a row read from an unreadable file: every envelope field NULL."""
    return (F.col("competition_code").isNull() & F.col("extraction_date").isNull()
            & F.col("season").isNull() & F.col("matches").isNull())

# Reason codes of a raw match row that cannot enter silver, in reporting order.
REASONS = ("id_missing", "id_out_of_range", "kickoff_invalid", "status_missing", "team_missing")


def quarantine_reasons(match_rows: DataFrame) -> DataFrame:
    """Exploded match rows with ``reasons``, the list of failed checks (empty when clean)."""
    m = F.col("match")
    checks = [
        ("id_missing", m.getField("id").isNull()),
        ("id_out_of_range", m.getField("id").isNotNull() & ~fits_int32(m.getField("id"))),
        ("kickoff_invalid", parse_kickoff(m.getField("utcDate")).isNull()),
        ("status_missing", m.getField("status").isNull()),
        ("team_missing", m.getField("homeTeam").isNull() | m.getField("awayTeam").isNull()
         | m.getField("homeTeam").getField("name").isNull()
         | m.getField("awayTeam").getField("name").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return match_rows.withColumn("reasons", reasons)


def file_quality_report(envelopes: DataFrame, leagues: DataFrame) -> DataFrame:
    """Per raw file: envelopes, unreadable rows, matches, bad ids and kick-offs, unknown codes."""
    known = broadcast_if_small(league_names(leagues).select(
        "competition_code", F.lit(True).alias("_known")))
    env = envelopes.join(known, "competition_code", "left")
    per_env = env.select(
        "source_file",
        F.when(null_envelope(), 1).otherwise(0).alias("_null"),
        match_count("matches").alias("_matches"),
        F.size(F.filter(F.coalesce("matches", F.array()), lambda x: x.getField("id").isNull())).alias("_null_ids"),
        F.size(F.filter(F.coalesce("matches", F.array()), lambda x: x.getField("id").isNotNull()
                        & ~fits_int32(x.getField("id")))).alias("_big_ids"),
        F.size(F.filter(F.coalesce("matches", F.array()),
                        lambda x: parse_kickoff(x.getField("utcDate")).isNull())).alias("_bad_kickoffs"),
        F.when(F.col("competition_code").isNotNull() & F.col("_known").isNull(), 1).otherwise(0).alias("_unknown"),
    )
    return per_env.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.sum("_null").cast("bigint").alias("null_envelopes"),
        F.sum("_matches").cast("bigint").alias("matches"),
        F.sum("_null_ids").cast("bigint").alias("null_ids"),
        F.sum("_big_ids").cast("bigint").alias("oversized_ids"),
        F.sum("_bad_kickoffs").cast("bigint").alias("invalid_kickoffs"),
        F.sum("_unknown").cast("bigint").alias("unknown_code_envelopes"),
    )


def duplicate_envelope_audit(envelopes: DataFrame) -> DataFrame:
    """Competitions that occur more than once in one file, and whether the copies are identical.

    Whole rows (nested values included) are equal if the SHA-256 digests of their JSON texts are, so that a
    digest per row is shuffled and not its matches. Only rows of repeated competitions get one, unless
    these are too many to broadcast.
    """
    keys = ["source_file", "competition_code"]
    known = envelopes.filter(F.col("competition_code").isNotNull())
    repeated = known.groupBy(*keys).count().filter("count > 1").toDF("_file", "_code", "_copies")
    if repeated.limit(config.BROADCAST_MAX_ROWS + 1).count() <= config.BROADCAST_MAX_ROWS:
        same_group = F.col("source_file").eqNullSafe(F.col("_file")) & (F.col("competition_code") == F.col("_code"))
        known = known.join(F.broadcast(repeated), same_group, "left_semi")
    row = F.sha2(json_encode(F.struct(*envelopes.columns)), 256)
    return (known.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                 F.sum(match_count("matches")).cast("bigint").alias("match_rows"))
            .filter(F.col("copies") > 1)
            .select("source_file", "competition_code", "copies",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"), "match_rows"))


def unknown_competition_report(envelopes: DataFrame, leagues: DataFrame) -> DataFrame:
    """Feed codes missing from the dimension, with volume and the code they probably meant."""
    dim = league_names(leagues)
    counts = (envelopes.filter(F.col("competition_code").isNotNull())
              .groupBy("competition_code")
              .agg(F.count(F.lit(1)).alias("envelopes"),
                   F.sum(match_count("matches")).cast("bigint").alias("matches")))
    unknown = counts.join(broadcast_if_small(dim.select("competition_code")), "competition_code", "left_anti")
    probable = broadcast_if_small(dim.select(F.col("competition_code").alias("probable_code")))
    trimmed = F.regexp_replace("competition_code", r"(?U)^\s+|\s+$", "")
    return (unknown.join(probable, F.upper(trimmed) == F.col("probable_code"), "left")
            .select("competition_code", "envelopes", "matches", "probable_code"))


def season_mismatch_report(envelopes: DataFrame, leagues: DataFrame) -> DataFrame:
    """Envelopes of known competitions whose season disagrees with year + season offset."""
    dim = broadcast_if_small(leagues.select(F.col("code").alias("competition_code"), "season_offset")
                             .dropDuplicates(["competition_code"]))
    rows = envelopes.filter(is_valid_iso_date("extraction_date")).join(dim, "competition_code")
    expected = (F.year(F.to_date("extraction_date")) + F.col("season_offset")).cast("bigint")
    return (rows.withColumn("expected_season", expected)
            .filter(F.col("season").isNull() | (F.col("season") != F.col("expected_season")))
            .select("source_file", "competition_code", "extraction_date", "season", "expected_season"))


def response_outcome(status_code="status_code", body="body"):
    """Class of one API fetch: ok_with_matches, ok_empty, unreadable, rate_limited, other_error
    or connection_error."""
    s, b = F.col(status_code), F.col(body)
    n = F.size(json_matches(b))
    return (F.when(s.isNull(), "connection_error")
            .when(s == 429, "rate_limited")
            .when(s != 200, "other_error")
            .when(~is_json(b), "unreadable")
            .when(F.coalesce(n, F.lit(0)) > 0, "ok_with_matches")
            .otherwise("ok_empty"))


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Fetch outcomes per competition and UTC day."""
    classes = ["ok_with_matches", "ok_empty", "unreadable", "rate_limited", "other_error", "connection_error"]
    r = responses.select("competition_code", utc_date("fetched_at").alias("fetch_date"),
                         response_outcome().alias("_class"))
    return r.groupBy("competition_code", "fetch_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        *[F.count(F.when(F.col("_class") == c, 1)).alias(c) for c in classes])


def data_file_events(events: DataFrame) -> DataFrame:
    """Notifications of raw data files only, one per event id (deliveries repeat exactly)."""
    return (events.filter(F.col("object_key").rlike(config.RAW_FILE_PATTERN))
            .dropDuplicates(["event_id"]))


def file_arrival_lag(events: DataFrame) -> DataFrame:
    """Per raw file: snapshot time, first arrival, lag, deliveries and out-of-order flag.

    A file is out of order when a file with a later snapshot arrived before
    it. The test runs in two levels so no window spans the whole feed: within
    a business day (a window per day), and across days through a per-day
    minimum (one row per day) carried by a suffix minimum.
    """
    files = (events.filter(F.col("object_key").rlike(config.RAW_FILE_PATTERN))
             .groupBy("object_key")
             .agg(F.min("event_time").alias("first_arrival"), F.count(F.lit(1)).alias("deliveries"))
             .withColumn("snapshot_ts", snapshot_ts("object_key"))
             .withColumn("_day", business_day("snapshot_ts"))
             .withColumn("_s", F.unix_micros("snapshot_ts")))
    in_day = (Window.partitionBy("_day").orderBy(F.col("_s").desc())
              .rangeBetween(Window.unboundedPreceding, -1))
    files = files.withColumn("_later_in_day", F.min("first_arrival").over(in_day))
    per_day = files.groupBy("_day").agg(F.min("first_arrival").alias("_day_min"))
    later_days = Window.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select("_day", F.min("_day_min").over(later_days).alias("_later_days"))
    out = files.join(broadcast_if_small(per_day), "_day", "left")
    earliest_later = F.least("_later_in_day", "_later_days")
    return out.select(
        "object_key", "snapshot_ts", "first_arrival",
        F.floor((F.unix_micros("first_arrival") - F.col("_s")) / 1_000_000).cast("bigint").alias("lag_seconds"),
        "deliveries",
        F.coalesce(earliest_later < F.col("first_arrival"), F.lit(False)).alias("out_of_order"))


def raw_file_reconciliation(events: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Raw files announced but absent from the raw table, and present but never announced."""
    announced = (events.filter(F.col("object_key").rlike(config.RAW_FILE_PATTERN))
                 .select(F.col("object_key").alias("file_key")).distinct()
                 .withColumn("has_event", F.lit(True)))
    present = (envelopes.select(F.col("source_file").alias("file_key")).distinct()
               .withColumn("has_rows", F.lit(True)))
    both = announced.join(present, "file_key", "full_outer")
    return (both.filter(F.col("has_event").isNull() | F.col("has_rows").isNull())
            .select("file_key", F.coalesce("has_event", F.lit(False)).alias("has_event"),
                    F.coalesce("has_rows", F.lit(False)).alias("has_rows")))


def gold_drift_check(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys whose stored and recomputed daily statistics differ, or exist on one side only."""
    s = stored.select(F.col("league_name").alias("_sl"), F.col("match_day").alias("_sd"),
                      F.col("total_matches").alias("stored_matches"),
                      F.col("total_goals").alias("stored_goals"),
                      F.col("avg_goals_match").alias("stored_avg"), F.lit(True).alias("_s"))
    r = recomputed.select(F.col("league_name").alias("_rl"), F.col("match_day").alias("_rd"),
                          F.col("total_matches").alias("recomputed_matches"),
                          F.col("total_goals").alias("recomputed_goals"),
                          F.col("avg_goals_match").alias("recomputed_avg"), F.lit(True).alias("_r"))
    cond = F.col("_sl").eqNullSafe(F.col("_rl")) & (F.col("_sd") == F.col("_rd"))
    j = s.join(r, cond, "full_outer")
    differs = (F.col("_s").isNull() | F.col("_r").isNull()
               | ~F.col("stored_matches").eqNullSafe(F.col("recomputed_matches"))
               | ~F.col("stored_goals").eqNullSafe(F.col("recomputed_goals"))
               | ~F.col("stored_avg").eqNullSafe(F.col("recomputed_avg")))
    return j.filter(differs).select(
        F.when(F.col("_s").isNotNull(), F.col("_sl")).otherwise(F.col("_rl")).alias("league_name"),
        F.coalesce("_sd", "_rd").alias("match_day"),
        "stored_matches", "recomputed_matches", "stored_goals", "recomputed_goals",
        "stored_avg", "recomputed_avg")


def poll_coverage(envelopes: DataFrame, responses: DataFrame) -> DataFrame:
    """Per competition and business day: envelopes of the morning and evening scheduled
    polls and of extra polls, and how many scheduled polls brought none.

    A scheduled poll's file is stamped on the full hour; others of that hour are extra
    polls. Days come from the requests as well as from the files, so that a day on
    which every fetch of a competition failed has a row too.
    """
    stamp = F.regexp_extract("source_file", config.RAW_FILE_PATTERN, 1)
    slots = {name: f"{hour:02d}00" for name, hour in config.SCHEDULED_POLL_HOURS.items()}
    landed = envelopes.select("competition_code", stamp_day_of("source_file").alias("business_day"),
                              F.substring(stamp, 10, 4).alias("_at"))
    asked = responses.select("competition_code", business_day("fetched_at").alias("business_day"),
                             F.lit(None).cast("string").alias("_at"))
    agg = (landed.union(asked).filter(F.col("competition_code").isNotNull() & F.col("business_day").isNotNull())
           .groupBy("competition_code", "business_day").agg(
               *[F.count_if(F.col("_at") == at).alias(f"{name}_envelopes") for name, at in slots.items()],
               F.count_if(~F.col("_at").isin(*slots.values())).alias("extra_envelopes")))
    missing = sum((F.col(f"{name}_envelopes") == 0).cast("int") for name in slots)
    return agg.withColumn("missing_scheduled", missing)


def refetch_plan(responses: DataFrame) -> DataFrame:
    """Date windows to request again, because the newest answer for their days failed.

    A response answers for every day of its request window; one with invalid or reversed dates for none.
    It succeeded if it brought a JSON object with status 200, even one without matches. Of answers fetched
    at the same time, one success is enough. Adjoining days of a competition and season form one window.
    """
    first, last = F.try_to_date("date_from", "yyyy-MM-dd"), F.try_to_date("date_to", "yyyy-MM-dd")
    ok = F.coalesce((F.col("status_code") == 200) & is_json_object("body"), F.lit(False))
    answers = (responses.where(is_valid_iso_date("date_from") & is_valid_iso_date("date_to") & (first <= last))
               .select("competition_code", "season", "fetched_at", ok.alias("ok"),
                       F.explode(F.sequence(first, last)).alias("day")))
    keys = ["competition_code", "season"]
    failed = (answers.groupBy(*keys, "day")
              .agg(F.max("fetched_at").alias("failed_at"),
                   F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("succeeded_at"))
              .where(F.col("succeeded_at").isNull() | (F.col("succeeded_at") < F.col("failed_at"))))
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    return (failed.withColumn("run", F.date_sub("day", nth))      # constant over days in a row
            .groupBy(*keys, "run")
            .agg(F.min("day").cast("string").alias("date_from"), F.max("day").cast("string").alias("date_to"),
                 F.count(F.lit(1)).alias("days"), F.max("failed_at").alias("last_failed_at"))
            .drop("run"))


def layer_reconciliation(feed: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Matches per day in the feed, the stored match table and the daily statistics, and their differences.

    ``feed`` holds each match's latest row. Feed and silver are joined once by match; each pair then
    counts for the day it has in the feed and for the day it is stored under.
    """
    fed = feed.where(F.col("match_day").isNotNull()).select(
        F.col("match_id").cast("bigint").alias("match_id"), F.col("match_day").alias("fed_day"), F.col("snapshot_ts").alias("fed_ts"))
    stored = silver.select("match_id", F.col("match_day").alias("stored_day"), F.col("snapshot_ts").alias("stored_ts"))
    counts = ["feed_matches", "stored_matches", "gold_matches", "missing_in_silver", "on_other_day", "stale",
              "only_in_silver"]

    def row(day, **found):
        return F.struct(F.col(day).alias("match_day"), *[
            F.coalesce(F.lit(found.get(c, 0)).cast("bigint"), F.lit(0)).alias(c) for c in counts])

    same_day = F.col("fed_day") == F.col("stored_day")
    by_match = fed.join(stored, "match_id", "full_outer").select(F.inline(F.array(
        row("fed_day", feed_matches=1, missing_in_silver=F.col("stored_day").isNull(), on_other_day=~same_day,
            stale=same_day & (F.col("stored_ts") < F.col("fed_ts"))),
        row("stored_day", stored_matches=1, only_in_silver=F.col("fed_day").isNull()))))
    by_league = gold.select(F.inline(F.array(row("match_day", gold_matches=F.col("total_matches")))))
    return (by_match.union(by_league).where(F.col("match_day").isNotNull())
            .groupBy("match_day").agg(*[F.sum(c).alias(c) for c in counts]))


def live_poll_phases(envelopes: DataFrame, gap_minutes: int = 45) -> DataFrame:
    """Unbroken phases in which a competition was polled, with the polls and the running matches of each.

    A phase has at least two polls, and each follows the one before after at most ``gap_minutes``. Codes count as given;
    rows without a code or a readable file stamp are left out.
    """
    live = F.transform(F.filter("matches", lambda m: m["status"].isin("IN_PLAY", "PAUSED")), lambda m: m["id"])
    polls = (envelopes.select("competition_code", snapshot_ts("source_file").alias("at"), F.explode_outer(live).alias("id"))
             .where("competition_code is not null and at is not null").distinct())
    in_time = Window.partitionBy("competition_code").orderBy("at")
    pause = F.unix_micros("at") - F.unix_micros(F.lag("at").over(in_time))
    begun = polls.withColumn("begins", F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)))
    phases = begun.withColumn("phase", F.count_if("begins").over(in_time))    # polls of one file share a place in the order
    return (phases.groupBy("competition_code", "phase")
            .agg(F.min("at").alias("phase_start"), F.max("at").alias("phase_end"), F.countDistinct("at").alias("polls"),
                 F.countDistinct("id").alias("live_matches"))
            .where("polls > 1").drop("phase"))
