"""Properties over generated values, checked in one Spark job per example."""

import datetime
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchlake import functions as PF
from pitchlake.plans import jobs


def half_up(num: int, den: int, places: int = 2) -> float:
    q = Fraction(abs(num), den) * 10 ** places
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return (whole if num >= 0 else -whole) / 10 ** places


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**7, 10**7), st.integers(1, 10**5)), min_size=1, max_size=300))
def test_rounding_is_half_up_on_the_exact_ratio(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r.r for r in df.select(PF.round_half_up_ratio("n", "d").alias("r")).collect()]
    assert got == [half_up(n, d) for n, d in pairs]


stamps = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}Z",
    st.integers(1990, 2035), st.integers(0, 13), st.integers(0, 32),
    st.integers(0, 24), st.integers(0, 60), st.integers(0, 60))


def python_parse(text: str):
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=datetime.timezone.utc)
    except ValueError:
        return None


@settings(max_examples=8, deadline=None)
@given(st.lists(stamps, min_size=1, max_size=300))
def test_kickoff_parsing_accepts_exactly_the_real_calendar_times(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.s for r in df.select(F.unix_seconds(PF.parse_kickoff("v")).alias("s")).collect()]
    want = [None if python_parse(t) is None else int(python_parse(t).timestamp()) for t in texts]
    assert got == want


def test_silver_keys_are_unique_after_a_rebuild(spark, odd_dir):
    silver = jobs.silver_rebuild_from_bronze(spark, odd_dir)
    assert silver.count() == silver.select("match_id").distinct().count()
    assert silver.filter(F.col("match_id").isNull()).count() == 0
