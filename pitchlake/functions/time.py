"""Kick-off, stamp and calendar expressions.

Every expression here gives the same result under any session time zone:
instants are parsed with an explicit offset, and wall-clock values are built
from epoch microseconds as ``TIMESTAMP_NTZ``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake import config

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_kickoff(utc_date) -> Column:
    """UTC instant named by an exact ``yyyy-MM-ddTHH:mm:ssZ`` string, else NULL.

    Anything else (NULL, '', 'TBD', spaces around, an offset other than Z,
    February 30, month 13) gives NULL without failing the query.
    """
    s = _col(utc_date)
    return F.when(
        s.rlike(config.KICKOFF_PATTERN),
        F.try_to_timestamp(s, F.lit(config.KICKOFF_FORMAT)),
    )


def wall_clock(instant, zone: str = config.LOCAL_ZONE) -> Column:
    """Wall-clock time of ``instant`` in ``zone`` as TIMESTAMP_NTZ (zone rules applied)."""
    local_micros = F.unix_micros(F.from_utc_timestamp(_col(instant), zone))
    return F.timestamp_add("MICROSECOND", local_micros, F.expr(_EPOCH_NTZ))


def to_local_time(instant) -> Column:
    """São Paulo wall clock of a UTC instant, historical daylight saving included."""
    return wall_clock(instant, config.LOCAL_ZONE)


def shifted_wall_clock(instant, offset_seconds: int) -> Column:
    """Wall clock at a fixed offset from UTC (no daylight saving), as TIMESTAMP_NTZ."""
    micros = F.unix_micros(_col(instant)) + F.lit(offset_seconds * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def hh_mm(wall) -> Column:
    """``HH:mm`` label of a TIMESTAMP_NTZ; seconds are dropped, never rounded."""
    return F.substring(_col(wall).cast("string"), 12, 5)


def kickoff_label(instant) -> Column:
    """Local kick-off time as ``HH:mm``."""
    return hh_mm(to_local_time(instant))


def match_day(instant) -> Column:
    """Local (São Paulo) calendar date of a kick-off."""
    return F.to_date(to_local_time(instant))


def business_day(instant) -> Column:
    """Date of ``instant`` minus a fixed three hours, read in UTC."""
    return F.to_date(shifted_wall_clock(instant, -config.BUSINESS_OFFSET_SECONDS))


def utc_date(instant) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(instant)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def window_bounds(fetched_at):
    """Extraction window of a request: (today, tomorrow) in UTC as ``yyyy-MM-dd``."""
    d = utc_date(fetched_at)
    return d.cast("string"), F.date_add(d, 1).cast("string")


def season_for_competition(code, day, offsets=None) -> Column:
    """Season a request asks for: the year of ``day`` plus the competition's offset.

    Without ``offsets`` (a column of season offsets), the fixed rule applies:
    the Champions League code takes last year, every other code this year.
    """
    year = F.year(_col(day)).cast("bigint")
    if offsets is not None:
        return year + _col(offsets).cast("bigint")
    return F.when(_col(code).isin(*config.SEASON_STARTED_LAST_YEAR), year - 1).otherwise(year)


def file_stamp(source_file) -> Column:
    """The ``yyyyMMdd_HHmmss`` stamp of a raw file name, or NULL when it has none."""
    stamp = F.regexp_extract(_col(source_file), config.RAW_FILE_PATTERN, 1)
    return F.when(stamp != "", stamp)


def stamp_to_instant(stamp) -> Column:
    """Instant named by a ``yyyyMMdd_HHmmss`` stamp read as UTC-3 wall clock."""
    return F.try_to_timestamp(
        F.concat(_col(stamp), F.lit(config.BUSINESS_OFFSET)),
        F.lit(config.STAMP_FORMAT + "XXX"),
    )


def snapshot_ts(source_file) -> Column:
    """Poll instant of a raw file, read from its name (NULL for other names)."""
    return stamp_to_instant(file_stamp(source_file))


def stamp_day(source_file) -> Column:
    """Business day of a raw file: the date part of its stamp."""
    return F.try_to_date(F.substring(file_stamp(source_file), 1, 8), "yyyyMMdd")


def snapshot_stamp(instant) -> Column:
    """``yyyyMMdd_HHmmss`` stamp of a poll instant (UTC-3, seconds truncated)."""
    text = shifted_wall_clock(instant, -config.BUSINESS_OFFSET_SECONDS).cast("string")
    return F.concat(
        F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2), F.lit("_"),
        F.substring(text, 12, 2), F.substring(text, 15, 2), F.substring(text, 18, 2),
    )


def snapshot_name(instant) -> Column:
    """Raw file name of a poll: ``matches_data_<stamp>.json``."""
    return F.concat(F.lit("matches_data_"), snapshot_stamp(instant), F.lit(config.RAW_FILE_SUFFIX))


def name_to_instant(file_name) -> Column:
    """Inverse of :func:`snapshot_name`: the poll instant a file name encodes."""
    stamp = F.regexp_extract(_col(file_name), r"matches_data_(\d{8}_\d{6})\.json$", 1)
    return stamp_to_instant(F.when(stamp != "", stamp))


def is_valid_iso_date(text) -> Column:
    """True when ``text`` is an exact, real ``yyyy-MM-dd`` date."""
    s = _col(text)
    return s.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(s, "yyyy-MM-dd").isNotNull()


def month_label(wall) -> Column:
    """``yyyy-MM`` of a TIMESTAMP_NTZ wall clock."""
    return F.substring(_col(wall).cast("string"), 1, 7)
