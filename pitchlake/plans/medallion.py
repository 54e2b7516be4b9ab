"""The medallion refresh: raw -> bronze (history) -> silver (current state) -> gold (daily stats).

Tables live under one root and are Parquet:

* ``bronze``  envelopes as read, plus ``ingestion_ts`` and ``source_file``;
  append-only, partitioned by ``business_day`` (the file stamp's date), so
  checking which files are already present reads one partition.
* ``silver``  one row per ``match_id``; partitioned by ``match_day``. An
  upsert rewrites only the partitions that hold the batch's keys now or
  will hold them afterwards (a rescheduled match changes partition).
* ``gold``    one row per ``(league_name, match_day)``; partitioned by
  ``match_day``, one file per day.

The writes of one run commit separately; a failed run is repaired by running
the same day again, which is idempotent.
"""

import datetime
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import config, schemas
from pitchlake.functions import stamp_day
from pitchlake.operators.enrich import league_enrich
from pitchlake.operators.latest import latest_per_key
from pitchlake.operators.matches import flat_matches, id_drop_counts, silver_candidates
from pitchlake.operators.stats import daily_league_stats
from pitchlake.sources import sinks
from pitchlake.sources.raw_files import raw_day_scan
from pitchlake.sources.tables import read_if_exists


@dataclass(frozen=True)
class Lakehouse:
    """Locations of the tables of one deployment."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root.rstrip('/')}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root.rstrip('/')}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root.rstrip('/')}/gold"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"


@dataclass
class RunReport:
    """What one daily run did."""

    day: datetime.date
    has_files: bool = False
    files_appended: int = 0
    null_ids: int = 0
    oversized_ids: int = 0
    notes: list = field(default_factory=list)


def as_date(day) -> datetime.date:
    return day if isinstance(day, datetime.date) else datetime.date.fromisoformat(str(day))


def instant(value) -> Column:
    """An instant literal from an aware ``datetime`` or ISO-8601 text with an offset."""
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            raise ValueError("run times must carry a time zone")
        return F.lit(value)
    return F.try_to_timestamp(F.lit(str(value).replace("Z", "+00:00")),
                              F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


# bronze

def bronze_rows(envelopes: DataFrame, run_ts) -> DataFrame:
    """Envelopes with lineage: one ingestion time for the run, the file, its business day."""
    return envelopes.select(
        *schemas.ENVELOPE_FIELDS,
        instant(run_ts).alias("ingestion_ts"),
        "source_file",
        stamp_day("source_file").alias("business_day"),
    )


def rows_of_new_files(spark: SparkSession, bronze_path: str, envelopes: DataFrame, run_ts, days: list) -> DataFrame:
    """Bronze rows of the envelopes, which lie on ``days``, whose files bronze does not hold yet."""
    rows = bronze_rows(envelopes, run_ts)
    held = sinks.read_partitions(spark, bronze_path, "business_day", days)
    return rows if held is None else rows.join(held.select("source_file").distinct(), "source_file", "left_anti").select(*rows.columns)


def append_new_files(spark: SparkSession, bronze_path: str, envelopes: DataFrame, run_ts,
                     days: list | None = None) -> int:
    """Append the envelopes of files not yet in bronze; returns how many files were new.

    Only the partitions of the batch's business days (``days``, computed when
    not given) are consulted, and only their ``source_file`` column is read.
    """
    rows = bronze_rows(envelopes, run_ts)
    files = rows.select("source_file", "business_day").distinct()
    if days is None:
        days = [r[0] for r in files.select("business_day").distinct().collect()]
    existing = sinks.read_partitions(spark, bronze_path, "business_day", days)
    if existing is not None:
        files = files.join(existing.select("source_file").distinct(), "source_file", "left_anti")
    new_files = files.select("source_file").persist()
    try:
        n = new_files.count()
        if n:
            small = n <= config.BROADCAST_MAX_ROWS
            sinks.append(rows.join(F.broadcast(new_files) if small else new_files, "source_file", "left_semi"),
                         bronze_path, ["business_day"])
    finally:
        new_files.unpersist()
    return n


# silver

def silver_rows(flat: DataFrame, leagues: DataFrame, run_ts, extra=(), per_day: bool = False) -> DataFrame:
    """Latest candidate row per match_id, enriched, in silver column order (then ``extra``).

    With ``per_day``, one row per (match_day, match_id): each day's own batch.
    """
    latest = latest_per_key(
        silver_candidates(flat).select(
            "match_id", "snapshot_ts", "source_file", "pos", "competition_code", "season",
            "match_timestamp_utc", "match_timestamp_br", "match_time", "status", "home_team",
            "away_team", "score_home", "score_away", "logo_home", "logo_away", "match_day",
            *extra),
        ["match_day", "match_id"] if per_day else "match_id", ["snapshot_ts", "source_file", "pos"])
    enriched = league_enrich(latest, leagues)
    return enriched.select(*[
        instant(run_ts).alias(c) if c == "ingestion_ts" else F.col(c)
        for c in schemas.SILVER_COLUMNS], *extra)


def upsert_silver(spark: SparkSession, path: str, batch: DataFrame, guard: bool = True) -> list:
    """Upsert ``batch`` (unique match_id) into the silver table at ``path``.

    With ``guard``, a stored row is only replaced by a row at least as new by
    ``snapshot_ts``. Rows identical to the stored ones (ignoring
    ``ingestion_ts``) are skipped, so a rerun leaves the table as it was.
    Creates the table when it does not exist. Returns the rewritten days.

    The table gains columns that only the batch has, NULL in the rows stored so far. In columns
    that the batch lacks, matched rows keep their stored values and new rows get NULL.
    """
    target = read_if_exists(spark, path)
    if target is None:
        days = [r[0] for r in batch.select("match_day").distinct().collect()]
        if days:
            sinks.partitioned_write(batch, path, "match_day")
        return days
    target = sinks.add_columns(spark, target, path, batch.schema, "match_day")
    cols = target.columns
    lacking = [c for c in cols if c not in batch.columns]
    src = batch.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in cols if c not in lacking])
    # The batch side is small; adaptive execution broadcasts it once its real size is known.
    keys = src.select("match_id")
    stored = (target.select("match_id", F.col("match_day").alias("_old_day"),
                            F.col("snapshot_ts").alias("_old_ts"), *lacking)
              .join(keys, "match_id", "left_semi"))
    applied = src.join(stored, "match_id", "left")
    if guard:
        applied = applied.filter(F.col("_old_ts").isNull() | (F.col("snapshot_ts") >= F.col("_old_ts")))
    applied = applied.persist()
    try:
        days = _days_of(applied)
        part = target.filter(F.col("match_day").isin(*days))
        content = F.struct(*[c for c in cols if c != "ingestion_ts"])
        held = part.select("match_id", content.alias("_held"))
        changed = applied.join(held, "match_id", "left").filter(~content.eqNullSafe(F.col("_held"))).drop("_held").persist()
        try:
            days = _days_of(changed)
            applied.unpersist()
            if not days:
                return []
            rewritten = (part.filter(F.col("match_day").isin(*days))
                         .join(changed.select("match_id"), "match_id", "left_anti")
                         .unionByName(changed.select(*cols)))
            sinks.replace_partitions(spark, rewritten, path, "match_day", days, one_file=False, cached=(changed,))
            return days
        finally:
            changed.unpersist()
    finally:
        applied.unpersist()


def _days_of(applied: DataFrame) -> list:
    """Partitions an upsert touches: the rows' new days and the days they leave."""
    both = applied.select(F.explode(F.array("match_day", "_old_day")).alias("d")).filter(F.col("d").isNotNull()).distinct()
    return sorted(r[0] for r in both.collect())


def create_or_merge_silver(spark: SparkSession, path: str, batch: DataFrame) -> str:
    """First run creates silver from the batch; later runs merge into it."""
    if read_if_exists(spark, path, batch.schema) is None:
        sinks.partitioned_write(batch, path, "match_day", mode="errorifexists")
        return "created"
    upsert_silver(spark, path, batch, guard=False)
    return "merged"


# the daily run

def medallion_run(spark: SparkSession, envelopes: DataFrame, leagues: DataFrame,
                  lake: Lakehouse, day, run_ts, extra: dict[str, str] | None = None) -> tuple[DataFrame, RunReport]:
    """Refresh one business day and return (gold rows of the day, report).

    ``envelopes`` are raw envelope rows with ``source_file`` (as read by
    :func:`pitchlake.sources.raw_files.read_raw_json`, or any table of them).
    Steps: append the day's files not yet in bronze; take the match rows whose
    local kick-off date is the day and whose id fits 32 bits (the rest are
    counted, not stored); keep the latest snapshot per match; upsert silver
    without ever replacing a newer snapshot; replace the gold day, clearing it
    when nothing is left. A day without files changes nothing. ``extra`` names further
    silver columns and the match fields they come from; silver gains those it does not have yet.
    """
    day = as_date(day)
    report = RunReport(day=day)
    day_envelopes = raw_day_scan(envelopes, day).persist()    # read once, used by every step
    try:
        if day_envelopes.limit(1).count() == 0:
            report.notes.append("no raw file for the day; nothing changed")
            return spark.createDataFrame([], schemas.GOLD), report
        report.has_files = True
        report.files_appended = append_new_files(spark, lake.bronze, day_envelopes, run_ts, [day])

        flat = flat_matches(day_envelopes, extra).filter(F.col("match_day") == F.lit(day))
        counts = id_drop_counts(flat).first()
        report.null_ids, report.oversized_ids = counts["null_ids"], counts["oversized_ids"]

        batch = silver_rows(flat, leagues, run_ts, extra or ()).checkpoint()
        upsert_silver(spark, lake.silver, batch, guard=True)
        gold = daily_league_stats(batch).select(*schemas.GOLD_COLUMNS)
        sinks.replace_day(spark, gold, lake.gold, day, staged=False)    # computed from the batch only
    finally:
        day_envelopes.unpersist()
    stored = sinks.read_back(spark, lake.gold)
    return stored.filter(F.col("match_day") == F.lit(day)).select(*schemas.GOLD_COLUMNS), report


def backfill_days(spark: SparkSession, envelopes: DataFrame, leagues: DataFrame,
                  lake: Lakehouse, first, last, run_ts, extra: dict[str, str] | None = None) -> RunReport:
    """Reprocess the business days ``first`` to ``last`` as daily runs in date order would.

    The daily runs compose into one pass, so the range is processed at once:

    * each day's gold is the aggregate of that day's own batch (its files'
      latest rows per match whose local kick-off is that day), independent of
      silver, so all days are computed together (latest per (day, match)) and
      every day that has a file is replaced, cleared when its batch is empty;
    * a guarded upsert keeps, per match, the newest snapshot among the stored
      row and all applied rows, with ties going to the newer run; candidates
      of different days never tie (their stamps lie on different days), so the
      result of the ordered runs is one guarded upsert of each match's newest
      candidate in the range;
    * bronze receives each file of the range once.

    ``extra`` is as in :func:`medallion_run`. :func:`backfill_days_in_order` runs the days one by one and gives the same tables.
    """
    first, last = as_date(first), as_date(last)
    report = RunReport(day=last)
    in_range = envelopes.filter(stamp_day("source_file").between(F.lit(first), F.lit(last)))
    days = sorted(r[0] for r in in_range.select(stamp_day("source_file").alias("d"))
                  .distinct().collect())
    if not days:
        report.notes.append("no raw file in the range; nothing changed")
        return report
    report.has_files = True
    report.files_appended = append_new_files(spark, lake.bronze, in_range, run_ts, days)
    flat = flat_matches(in_range, extra)
    counts = id_drop_counts(flat.filter(F.col("match_day") == F.col("file_day"))).first()
    report.null_ids, report.oversized_ids = counts["null_ids"], counts["oversized_ids"]
    per_day = silver_rows(flat, leagues, run_ts, extra or (), per_day=True).checkpoint()
    newest = latest_per_key(per_day, "match_id", ["snapshot_ts"]).persist()    # the upsert reads it twice
    try:
        upsert_silver(spark, lake.silver, newest, guard=True)
    finally:
        newest.unpersist()
    gold = daily_league_stats(per_day).select(*schemas.GOLD_COLUMNS)
    sinks.replace_partitions(spark, gold, lake.gold, "match_day", days, staged=False)
    return report


def backfill_days_in_order(spark: SparkSession, envelopes: DataFrame, leagues: DataFrame,
                           lake: Lakehouse, first, last, run_ts) -> list[RunReport]:
    """Run :func:`medallion_run` for every day from ``first`` to ``last``, one after the other."""
    day, last = as_date(first), as_date(last)
    reports = []
    while day <= last:
        reports.append(medallion_run(spark, envelopes, leagues, lake, day, run_ts)[1])
        day += datetime.timedelta(days=1)
    return reports


def rebuild_silver(spark: SparkSession, envelopes: DataFrame, leagues: DataFrame,
                   path: str, run_ts) -> None:
    """Replace silver with the result of running every business day once, in order.

    Equivalent to the daily runs from an empty table: each match keeps its
    latest row among those whose local kick-off date is their file's day.
    Written to a staging copy first and then swapped in, partitioned by day.
    """
    rows = silver_rows(flat_matches(envelopes), leagues, run_ts)
    sinks.overwrite_staged(spark, rows, path, "match_day")


def rebuild_gold(spark: SparkSession, silver: DataFrame, path: str) -> None:
    """Replace all of gold with statistics recomputed from ``silver``."""
    gold = daily_league_stats(silver).select(*schemas.GOLD_COLUMNS)
    sinks.overwrite_staged(spark, gold, path, "match_day", one_file=True)


__all__ = [
    "Lakehouse", "RunReport", "append_new_files", "backfill_days", "bronze_rows",
    "create_or_merge_silver", "medallion_run", "rebuild_gold", "rebuild_silver",
    "silver_rows", "upsert_silver",
]
