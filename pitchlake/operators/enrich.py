"""League dimension and the enrichment join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake import config

LEAGUE_DIM = T.StructType([
    T.StructField("code", T.StringType(), False),
    T.StructField("league_name", T.StringType(), False),
])


def fixed_leagues(spark: SparkSession) -> DataFrame:
    """The built-in three-row code -> league name table."""
    return spark.createDataFrame(list(config.FIXED_LEAGUES), LEAGUE_DIM)


def broadcast_if_small(dim: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the side is proven small (at most ``max_rows`` rows).

    The check reads at most ``max_rows + 1`` rows; a larger side is left to
    the planner, which then shuffles both sides (or lets AQE convert the join
    at run time from real statistics).
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def league_names(leagues: DataFrame) -> DataFrame:
    """``(competition_code, league_name)`` with one row per exact code."""
    return (leagues.filter(F.col("code").isNotNull())
            .groupBy(F.col("code").alias("competition_code"))
            .agg(F.min("league_name").alias("league_name")))


def league_enrich(df: DataFrame, leagues: DataFrame) -> DataFrame:
    """Left join on the exact competition code; unknown and NULL codes get a NULL name.

    The dimension has one row per code, so the join never adds or drops rows.
    Its size is bounded on the input table, which the per-code dimension can
    only shrink.
    """
    dim = league_names(leagues)
    small = leagues.limit(config.BROADCAST_MAX_ROWS + 1).count() <= config.BROADCAST_MAX_ROWS
    return df.join(F.broadcast(dim) if small else dim, on="competition_code", how="left")
