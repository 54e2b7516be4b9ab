"""Repairs of the stored tables: repeated bronze appends and results that came too late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.operators.enrich import broadcast_if_small, league_enrich
from pitchlake.operators.latest import latest_per_key
from pitchlake.operators.matches import flat_matches
from pitchlake.operators.merge import newer_rows
from pitchlake.operators.stats import daily_league_stats
from pitchlake.plans import medallion
from pitchlake.plans.medallion import Lakehouse
from pitchlake.sources import sinks


def repair_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Keep, of every raw file in the bronze table, only the rows of the run that appended it first.

    Envelopes that repeat within one file and run are the feed's own and stay. The new table is written
    beside the old one and swapped in when complete; a clean table is not touched. Returns a row per
    file: how many runs had appended it, its rows before and after, and the ingestion time kept.
    """
    per_run = (sinks.read_back(spark, path).groupBy("source_file", "ingestion_ts")
               .agg(F.count(F.lit(1)).alias("rows")))
    report = per_run.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("rows").alias("rows_before"),
        F.min(F.struct("ingestion_ts", "rows")).alias("first")).select(
        "source_file", "runs", "rows_before", F.col("first.rows").alias("rows_after"), "first.ingestion_ts").checkpoint()
    repeated = report.where("runs > 1").select("source_file", F.col("ingestion_ts").alias("first_ts"))
    if not repeated.isEmpty():
        bronze = sinks.read_back(spark, path)
        later = ~F.col("ingestion_ts").eqNullSafe(F.col("first_ts"))
        kept = bronze.join(broadcast_if_small(repeated), (bronze.source_file == repeated.source_file) & later, "left_anti")
        sinks.overwrite_staged(spark, kept, path, "business_day")
    return report


def late_results(envelopes: DataFrame, leagues: DataFrame, run_ts) -> DataFrame:
    """Silver rows of the matches whose newest information came in a file of a later day than their own."""
    known = flat_matches(envelopes).where(F.col("match_id").isNotNull() & F.col("match_day").isNotNull())
    newest = latest_per_key(known, "match_id", ["snapshot_ts", "source_file", "pos"])
    late = league_enrich(newest.where(F.col("file_day") > F.col("match_day")), leagues)
    return late.withColumn("ingestion_ts", medallion.instant(run_ts)).select(*schemas.SILVER_COLUMNS)


def repair_late_results(spark: SparkSession, envelopes: DataFrame, leagues: DataFrame, lake: Lakehouse,
                        run_ts) -> DataFrame:
    """Store late results that are newer than silver's rows and recompute the gold days they touch.

    A match that moved to another day touches both. Returns the gold rows of the touched days; a second
    run finds nothing newer and changes no table. If a run stops after silver was written,
    :func:`pitchlake.plans.medallion.rebuild_gold` brings gold up to date.
    """
    late = late_results(envelopes, leagues, run_ts)
    newer = newer_rows(late, sinks.read_back(spark, lake.silver), "match_id", "snapshot_ts", or_equal=False).checkpoint()
    days = medallion.upsert_silver(spark, lake.silver, newer)
    if not days:
        return spark.createDataFrame([], schemas.GOLD)
    touched = sinks.read_back(spark, lake.silver).where(F.col("match_day").isin(*days))
    sinks.replace_partitions(spark, daily_league_stats(touched).select(*schemas.GOLD_COLUMNS), lake.gold,
                             "match_day", days, staged=False)
    return sinks.read_back(spark, lake.gold).where(F.col("match_day").isin(*days)).select(*schemas.GOLD_COLUMNS)


def apply_league_table(spark: SparkSession, leagues: DataFrame, lake: Lakehouse) -> DataFrame:
    """Store the names of a changed league table in silver, and recompute the gold days on which a name changes.

    Every match takes the name of its exact competition code, or NULL without one. Returns the gold rows of
    the days it touched. Gold is written first: if a run stops in between, silver still shows what is left to do, and
    the next run repeats it. A run without changes writes nothing.
    """
    silver = sinks.read_back(spark, lake.silver)
    renamed = league_enrich(silver.withColumnRenamed("league_name", "old_name"), leagues)
    changed = renamed.where(~F.col("league_name").eqNullSafe(F.col("old_name")))
    days = [r[0] for r in changed.select("match_day").distinct().collect()]
    if not days:
        return spark.createDataFrame([], schemas.GOLD)
    rows = renamed.where(F.col("match_day").isin(*days)).select(*silver.columns)
    sinks.replace_partitions(spark, daily_league_stats(rows).select(*schemas.GOLD_COLUMNS), lake.gold, "match_day", days, staged=False)
    sinks.replace_partitions(spark, rows, lake.silver, "match_day", days, one_file=False)
    return sinks.read_back(spark, lake.gold).where(F.col("match_day").isin(*days)).select(*schemas.GOLD_COLUMNS)
