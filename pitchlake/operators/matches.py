"""From envelopes to flat match rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions import (
    cast_match_id, fits_int32, hh_mm, parse_kickoff, snapshot_ts, stamp_day, to_local_time,
)

# Columns of a flattened match row, in silver order (before enrichment).
FLAT_COLUMNS = [
    "source_file", "competition_code", "season", "match_id", "match_timestamp_utc",
    "match_timestamp_br", "match_time", "status", "home_team", "away_team",
    "score_home", "score_away", "logo_home", "logo_away",
]


def explode_matches(envelopes: DataFrame) -> DataFrame:
    """One row per element of ``matches`` with its 0-based ``pos``; NULL or empty lists vanish.

    Envelope columns other than ``matches`` are carried along; the element is
    in the struct column ``match``.
    """
    carry = [c for c in envelopes.columns if c != "matches"]
    return envelopes.select(*carry, F.posexplode("matches").alias("pos", "match"))


def flatten_match(match_rows: DataFrame) -> DataFrame:
    """Project exploded match structs onto the flat silver columns.

    Adds, besides :data:`FLAT_COLUMNS`: ``id`` (the raw 64-bit id), ``pos``,
    ``snapshot_ts`` (poll instant from the file name), ``file_day`` (the
    file's business day) and ``match_day`` (local kick-off date). A NULL parent
    struct gives NULL leaves. The badge columns are left out when the envelopes were read without crests.
    """
    m = F.col("match")
    kickoff = parse_kickoff(m.getField("utcDate"))
    local = to_local_time(kickoff)
    have = match_rows.columns
    stamp_cols = [
        (F.col("snapshot_ts") if "snapshot_ts" in have else snapshot_ts("source_file")).alias("snapshot_ts"),
        (F.col("file_day") if "file_day" in have else stamp_day("source_file")).alias("file_day"),
    ]
    badges = [m.getField(side).getField("crest").alias(name)
              for side, name in (("homeTeam", "logo_home"), ("awayTeam", "logo_away"))
              if "crest" in match_rows.schema["match"].dataType[side].dataType.names]
    carry = [c for c in have if c not in ("match", "pos", "source_file", "competition_code",
                                          "season", "snapshot_ts", "file_day")]
    return match_rows.select(
        "source_file", "competition_code", "season",
        cast_match_id(m.getField("id")).alias("match_id"),
        kickoff.alias("match_timestamp_utc"),
        local.alias("match_timestamp_br"),
        hh_mm(local).alias("match_time"),
        m.getField("status").alias("status"),
        m.getField("homeTeam").getField("name").alias("home_team"),
        m.getField("awayTeam").getField("name").alias("away_team"),
        m.getField("score").getField("fullTime").getField("home").alias("score_home"),
        m.getField("score").getField("fullTime").getField("away").alias("score_away"),
        *badges,
        m.getField("id").alias("id"),
        "pos",
        *stamp_cols,
        F.to_date(local).alias("match_day"),
        *carry,
    )


def with_stamp(envelopes: DataFrame) -> DataFrame:
    """Envelopes with their file's ``snapshot_ts`` and ``file_day``, computed once per envelope."""
    return envelopes.withColumn("snapshot_ts", snapshot_ts("source_file")) \
        .withColumn("file_day", stamp_day("source_file"))


def flat_matches(envelopes: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """:func:`explode_matches` followed by :func:`flatten_match` (file stamp read per envelope).

    ``extra`` names further columns and the match fields they come from.
    """
    rows = explode_matches(with_stamp(envelopes))
    return flatten_match(rows.withColumns(
        {column: F.col("match").getField(name) for column, name in (extra or {}).items()}))


def local_day_filter(flat: DataFrame, day) -> DataFrame:
    """Rows whose local kick-off date is ``day``; rows without a valid kick-off drop out."""
    return flat.filter(F.to_date("match_timestamp_br") == F.lit(day).cast("date"))


def silver_candidates(flat: DataFrame) -> DataFrame:
    """Rows a daily run may store: kick-off on the local day of the file's stamp, 32-bit id.

    A file of business day ``d`` only updates matches played on ``d``; later
    corrections in files of later days never reach silver.
    """
    return flat.filter((F.col("match_day") == F.col("file_day")) & F.col("match_id").isNotNull())


def id_drop_counts(flat: DataFrame) -> DataFrame:
    """One row: how many match rows have a NULL id and how many an oversized one."""
    return flat.agg(
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(F.col("id").isNotNull() & ~fits_int32("id"), 1)).alias("oversized_ids"),
    )
