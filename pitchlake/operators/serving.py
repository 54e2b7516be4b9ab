"""Serving queries over stored silver and gold: the scoreboard and its summary.

All filters are on the partition column ``match_day`` first, so a scan of the
stored tables reads one day's partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions import (
    business_day, crest_or_name, season_for_competition, time_or_placeholder, two_decimals,
    utc_date,
)


def serve_day(table: DataFrame, day) -> DataFrame:
    return table.filter(F.col("match_day") == F.lit(day).cast("date"))


def serve_league(rows: DataFrame, league: str) -> DataFrame:
    """Exact league-name match; a NULL name never matches."""
    return rows.filter(F.col("league_name") == F.lit(league))


def fill_nulls(rows: DataFrame, cols=("score_home", "score_away"), dtype: str = "int") -> DataFrame:
    """Missing scores shown as 0, as whole numbers."""
    return rows.select(*[
        F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c) if c in cols else F.col(c)
        for c in rows.columns])


def distinct_leagues(silver: DataFrame, day) -> DataFrame:
    """Leagues playing on ``day``, for the league selector, ordered by name (NULL first)."""
    return (serve_day(silver, day).select("league_name").distinct()
            .orderBy(F.col("league_name").asc_nulls_first()))


def scoreboard(silver: DataFrame, day, league: str) -> DataFrame:
    """The day's matches of one league as displayed, ordered by kick-off then id."""
    rows = serve_league(serve_day(silver, day), league)
    return (rows.select(
        "match_id",
        crest_or_name("logo_home", "home_team").alias("home_badge"),
        F.coalesce("score_home", F.lit(0)).cast("bigint").alias("score_home"),
        F.coalesce("score_away", F.lit(0)).cast("bigint").alias("score_away"),
        crest_or_name("logo_away", "away_team").alias("away_badge"),
        time_or_placeholder("match_time").alias("kickoff_label"),
        "match_timestamp_br")
        .orderBy("match_timestamp_br", "match_id")
        .drop("match_timestamp_br"))


def scoreboard_as_of(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """What was known of a competition's matches of the day at the moment each request was sent.

    ``versions`` holds the row that each match had from every ``snapshot_ts`` on. A match is shown if its row at that
    moment has the request's competition and a local kick-off date on the request's business day, whatever earlier or
    later rows say.

    The matches that were ever on a competition's board of a day are paired with that day's requests. These pairs and
    the versions are then sorted together by match and time, and each pair takes the last version before it: no join
    compares times.
    """
    board = ["competition_code", "match_day"]
    asked = requests.select("response_id", "competition_code", F.col("fetched_at").alias("at"), business_day("fetched_at").alias("match_day"))
    shown = ["match_timestamp_utc", "status", "home_team", "away_team", "score_home", "score_away"]
    known = versions.select("match_id", F.col("snapshot_ts").alias("at"), F.struct("snapshot_ts", *board, *shown).alias("known"))
    pairs = asked.join(versions.select("match_id", *board).distinct(), board).select("match_id", "at", F.struct("response_id", *board).alias("asked"))
    in_time = Window.partitionBy("match_id").orderBy("at", F.col("asked").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = known.unionByName(pairs, allowMissingColumns=True).withColumn("known", F.last("known", ignorenulls=True).over(in_time))
    return (both.where(" and ".join(f"asked.{c} = known.{c}" for c in board))
            .select("asked.response_id", "match_id", "known.snapshot_ts", *[f"known.{c}" for c in shown]))


def first_stats_row(gold: DataFrame, day, league: str) -> DataFrame:
    """The statistics row of one league and day, or no row."""
    return serve_league(serve_day(gold, day), league).limit(1)


def league_summary(gold: DataFrame, day, league: str) -> DataFrame:
    """Total goals and the average as 2-decimal text for one league and day (0 or 1 row)."""
    return first_stats_row(gold, day, league).select(
        F.coalesce("total_goals", F.lit(0)).cast("bigint").alias("total_goals"),
        two_decimals(F.coalesce("avg_goals_match", F.lit(0.0))).alias("avg_goals_text"))


def format_metrics(gold: DataFrame) -> DataFrame:
    return gold.select(
        "match_day", "league_name",
        F.coalesce("total_goals", F.lit(0)).cast("bigint").alias("total_goals_shown"),
        two_decimals(F.coalesce("avg_goals_match", F.lit(0.0))).alias("avg_text"))


def order_by_day_desc(gold: DataFrame) -> DataFrame:
    return gold.orderBy(F.col("match_day").desc(), F.col("league_name").asc_nulls_first())


def extract_window(silver: DataFrame, competitions, today) -> DataFrame:
    """Matches the ingestion request asks for: listed competitions, current season,
    UTC kick-off date today or tomorrow."""
    day = F.lit(today).cast("date")
    season = season_for_competition(F.col("competition_code"), day)
    kick_day = utc_date("match_timestamp_utc")
    return silver.filter(
        F.col("competition_code").isin(*competitions)
        & (F.col("season") == season)
        & kick_day.between(day, F.date_add(day, 1)))


__all__ = [
    "distinct_leagues", "extract_window", "fill_nulls", "first_stats_row", "format_metrics",
    "league_summary", "order_by_day_desc", "scoreboard", "scoreboard_as_of", "serve_day",
    "serve_league",
]
