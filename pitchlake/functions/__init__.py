"""Column expressions used across the pipeline; all are built-in Spark functions."""

from pitchlake.functions.time import (
    business_day, file_stamp, hh_mm, is_valid_iso_date, kickoff_label, match_day,
    month_label, name_to_instant, parse_kickoff, season_for_competition, shifted_wall_clock,
    snapshot_name, snapshot_stamp, snapshot_ts, stamp_day, stamp_to_instant, to_local_time,
    utc_date, wall_clock, window_bounds,
)
from pitchlake.functions.values import (
    cast_match_id, crest_or_name, fits_int32, is_json, is_json_object, json_encode, json_match_count,
    json_matches, match_goals, round_half_up_ratio, time_or_placeholder, two_decimals,
)

__all__ = [
    "business_day", "cast_match_id", "crest_or_name", "file_stamp", "fits_int32", "hh_mm",
    "is_json", "is_json_object", "is_valid_iso_date", "json_encode", "json_match_count", "json_matches",
    "kickoff_label", "match_day", "match_goals", "month_label", "name_to_instant",
    "parse_kickoff", "round_half_up_ratio", "season_for_competition", "shifted_wall_clock",
    "snapshot_name", "snapshot_stamp", "snapshot_ts", "stamp_day", "stamp_to_instant",
    "time_or_placeholder", "to_local_time", "two_decimals", "utc_date", "wall_clock",
    "window_bounds",
]
