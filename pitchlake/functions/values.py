"""Id, score, JSON and display expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ids

def fits_int32(value) -> Column:
    v = _col(value)
    return v.between(config.INT32_MIN, config.INT32_MAX)


def cast_match_id(value) -> Column:
    """Narrow a 64-bit id to INT; out-of-range and NULL ids give NULL, never a wrapped value."""
    v = _col(value)
    return F.when(fits_int32(v), v.cast("int"))


# goals and averages

def match_goals(home, away) -> Column:
    """Home plus away goals, each NULL counted as 0 (an unplayed match has 0 goals)."""
    return F.coalesce(_col(home), F.lit(0)) + F.coalesce(_col(away), F.lit(0))


def round_half_up_ratio(numerator, denominator, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, on the exact ratio.

    Integer arithmetic avoids the binary-double error that would turn 0.125
    or 0.575 into a rounding-down case. NULL when the denominator is 0 or NULL.
    """
    n, d = _col(numerator).cast("bigint"), _col(denominator).cast("bigint")
    scale = 10 ** places
    x = F.abs(n) * (2 * scale) + d          # floor(x / 2d) is |n|/d * scale, rounded half up
    m = d * 2
    q = ((x - x % m) / m).cast("bigint")    # exact: x - x % m is a multiple of m
    rounded = q * F.signum(n).cast("bigint")
    return F.when(d > 0, rounded / F.lit(float(scale)))


def two_decimals(value) -> Column:
    """Number as text with exactly two decimals, a leading digit and no grouping."""
    return F.format_string("%.2f", _col(value).cast("double"))


# display

def crest_or_name(crest, team) -> Column:
    """The crest URL, or the team name when the crest is NULL or empty ('' only)."""
    c = _col(crest)
    return F.when(c.isNull() | (c == ""), _col(team)).otherwise(c)


def time_or_placeholder(label) -> Column:
    return F.coalesce(_col(label), F.lit(config.TIME_PLACEHOLDER))


# JSON

def json_encode(value) -> Column:
    """Nested value as JSON text, NULL fields written as null, non-ASCII kept literally."""
    return F.to_json(_col(value), {"ignoreNullFields": "false"})


def is_json(text) -> Column:
    """True when the text is one whole JSON value, with nothing after it.

    Spark's JSON functions stop reading at the end of the first value. As the only element of an array, the
    text must be valid up to its end.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), _col(text), F.lit("]"))) == 1, F.lit(False))


def is_json_object(text) -> Column:
    """True when the text is one whole JSON object (truncated text, HTML, arrays and objects with text after them are not)."""
    return is_json(text) & F.json_object_keys(_col(text)).isNotNull()


def json_matches(text) -> Column:
    """Elements of the top-level ``matches`` array of a JSON body, as raw JSON texts.

    NULL when the body is not a JSON object or ``matches`` is absent or not an array.
    """
    parsed = F.from_json(_col(text), "STRUCT<matches: ARRAY<STRING>>")
    return F.when(is_json_object(text), parsed.getField("matches"))


def json_match_count(text) -> Column:
    """Number of elements of a body's ``matches`` array; 0 when missing or unreadable."""
    return F.coalesce(F.size(json_matches(text)), F.lit(0)).cast("int")
