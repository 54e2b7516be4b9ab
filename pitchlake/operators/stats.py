"""Daily league statistics (gold) and other aggregates over match rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions import match_goals, round_half_up_ratio


def local_hour(wall) -> "F.Column":
    """Hour (0-23) of a TIMESTAMP_NTZ wall clock, independent of the session zone."""
    return F.substring(F.col(wall).cast("string"), 12, 2).cast("int")


def daily_league_stats(rows: DataFrame) -> DataFrame:
    """Per (league_name, match_day): matches, goals and average goals to 2 places.

    ``total_matches`` counts non-NULL ``match_id``; goals count NULL scores as
    0, so unplayed matches are 0-0; the average divides by all rows and rounds
    half up on the exact ratio (23/40 gives 0.58). A NULL league is a group.
    """
    goals = match_goals("score_home", "score_away")
    agg = (rows.groupBy("league_name", "match_day")
           .agg(F.count("match_id").alias("total_matches"),
                F.sum(goals).cast("bigint").alias("total_goals"),
                F.count(F.lit(1)).alias("_rows")))
    return agg.select(
        "league_name", "match_day", "total_matches", "total_goals",
        round_half_up_ratio("total_goals", "_rows").alias("avg_goals_match"),
    )


def rolling_league_goals(gold: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day goals, matches and average per league, from daily stats.

    The frame is a range over the day number, so missing days add nothing.
    Windows are per league: the number of leagues bounds the parallelism, and
    each league holds one row per day, so no window grows with the data volume.
    """
    day_no = F.unix_date("match_day")
    w = (Window.partitionBy("league_name").orderBy(day_no)
         .rangeBetween(-(days - 1), 0))
    goals = F.sum("total_goals").over(w).cast("bigint")
    matches = F.sum("total_matches").over(w).cast("bigint")
    out = gold.select("league_name", "match_day", goals.alias("goals_7d"), matches.alias("matches_7d"))
    return out.withColumn(
        "avg_7d", F.when(F.col("matches_7d") != 0, F.col("goals_7d") / F.col("matches_7d")))


def goals_by_kickoff_hour(rows: DataFrame) -> DataFrame:
    """Matches and goals per league and local kick-off hour (0-23), average unrounded."""
    goals = match_goals("score_home", "score_away")
    return (rows.filter(F.col("match_timestamp_br").isNotNull())
            .groupBy("league_name", local_hour("match_timestamp_br").alias("hour"))
            .agg(F.count(F.lit(1)).alias("matches"), F.sum(goals).cast("bigint").alias("total_goals"))
            .withColumn("avg_goals", F.col("total_goals") / F.col("matches")))


def scoring_shifts(gold: DataFrame, critical: float = 1.36) -> DataFrame:
    """The day on which each league's goals per match changed most, and whether that exceeds chance.

    The drift of a day is how far the goals so far are from what the league's overall average gives for the
    matches so far. It is compared in whole numbers (times all matches), so that equal drifts tie. ``strength`` is the
    greatest drift over the square root of all goals; random goals exceed 1.36 in one case of twenty.
    Leagues without matches or without any drift have no row.
    """
    whole = Window.partitionBy("league_name")
    so_far = whole.orderBy("match_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact = "decimal(18,0)"
    days = gold.select(
        "league_name", "match_day", F.lead("match_day").over(whole.orderBy("match_day")).alias("shift_day"),
        *[F.sum(c).over(w).alias(name) for c, names in (("total_goals", ("goals", "all_goals")), ("total_matches", ("matches", "all_matches")))
          for name, w in zip(names, (so_far, whole))])
    drift = F.abs(F.col("goals").cast(exact) * F.col("all_matches").cast(exact) - F.col("matches").cast(exact) * F.col("all_goals").cast(exact))
    turn = F.max_by(F.struct("*"), F.struct("drift", -F.unix_date("match_day"))).alias("turn")
    found = days.where("all_matches > 0").withColumn("drift", drift).groupBy("league_name").agg(turn).select("turn.*").where("drift > 0")

    def per_match(goals, matches):
        return F.when(matches != 0, goals / matches)

    c = F.col
    strength = c("drift").cast("double") / c("all_matches") / F.sqrt("all_goals")
    return found.select(
        "league_name", "shift_day", per_match(c("goals"), c("matches")).alias("avg_before"),
        per_match(c("all_goals") - c("goals"), c("all_matches") - c("matches")).alias("avg_after"),
        strength.alias("strength"), (strength > critical).alias("significant"))


def goal_subtotals(rows: DataFrame) -> DataFrame:
    """Matches and goals by league, season and month of kick-off, with all subtotals and the grand total.

    What a row adds up over is NULL and flagged by ``all_leagues``, ``all_seasons`` or ``all_months``; a league or season that is
    NULL in the data has no flag. Matches are summed per league, season and month first, and only these sums are
    added up on the eight levels.
    """
    keys = {"league_name": "all_leagues", "season": "all_seasons", "month": "all_months"}
    month = F.trunc("match_day", "month").alias("month")
    sums = rows.groupBy("league_name", "season", month).agg(
        F.count("match_id").alias("n"), F.sum(match_goals("score_home", "score_away")).alias("goals"))
    levels = sums.cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()],
        F.sum("n").alias("total_matches"), F.sum("goals").cast("bigint").alias("total_goals"))
    return levels.withColumn("avg_goals_match", round_half_up_ratio("total_goals", "total_matches"))
