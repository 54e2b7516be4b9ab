"""Distinct matches over any range of days, from one stored summary per day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions import stamp_day
from pitchlake.sources import sinks

#: Base-2 logarithm of a sketch's size. At 14, estimates are within 2.5 % of the exact count in 99.7 % of cases.
SKETCH_SIZE = 14


def day_summaries(envelopes: DataFrame) -> DataFrame:
    """``business_day, matches``: a mergeable sketch of the match ids that each day's files mention."""
    ids = envelopes.select(stamp_day("source_file").alias("business_day"), F.explode("matches.id").alias("id"))
    return (ids.where("business_day is not null and id is not null").groupBy("business_day")
            .agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("matches")))


def store_day_summaries(spark: SparkSession, envelopes: DataFrame, path: str) -> None:
    """Write the summaries of the days in ``envelopes``, which must hold all files of these days; other days stay as they are."""
    days = envelopes.select(stamp_day("source_file").alias("d")).where("d is not null").distinct()
    sinks.replace_partitions(spark, day_summaries(envelopes), path, "business_day", [r[0] for r in days.collect()], staged=False)


def matches_per_week_range(summaries: DataFrame, first_day, last_day) -> DataFrame:
    """Estimated distinct matches for every range of whole weeks (Monday to Sunday) from ``first_day`` to ``last_day``.

    The days of a week are merged once. A range then grows week by week, so each one costs a single merge.
    """
    monday = F.date_trunc("week", "business_day").cast("date")
    bounds = [F.date_trunc("week", F.lit(d).cast("date")).cast("date") for d in (first_day, last_day)]
    calendar = summaries.sparkSession.range(1).select(F.explode(F.sequence(*bounds, F.expr("interval 7 days"))).alias("week"))
    weeks = calendar.join(summaries.groupBy(monday.alias("week")).agg(F.hll_union_agg("matches").alias("matches")), "week", "left")
    ranges = weeks.select(F.explode(F.sequence(bounds[0], "week", F.expr("interval 7 days"))).alias("first_day"), "week", "matches")
    growing = Window.partitionBy("first_day").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.select(
        "first_day", F.date_add("week", 6).alias("last_day"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("matches").over(growing)), F.lit(0)).cast("double").alias("approx_matches"))
