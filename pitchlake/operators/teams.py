"""League tables, form guides, top matches, ratings and a goals forecast."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake import config
from pitchlake.functions import match_day, match_goals, month_label
from pitchlake.session import work_dir


def finished_matches(latest: DataFrame) -> DataFrame:
    """Latest rows with a valid kick-off, status FINISHED and complete scores and names."""
    return latest.filter(
        F.col("match_timestamp_utc").isNotNull() & (F.col("status") == "FINISHED")
        & F.col("score_home").isNotNull() & F.col("score_away").isNotNull()
        & F.col("home_team").isNotNull() & F.col("away_team").isNotNull())


def team_results(finished: DataFrame) -> DataFrame:
    """Two rows per finished match: the home team's and the away team's result."""
    home = finished.select(
        "competition_code", "season", "match_id", "match_timestamp_utc",
        F.col("home_team").alias("team"), F.col("score_home").alias("goals_for"),
        F.col("score_away").alias("goals_against"))
    away = finished.select(
        "competition_code", "season", "match_id", "match_timestamp_utc",
        F.col("away_team").alias("team"), F.col("score_away").alias("goals_for"),
        F.col("score_home").alias("goals_against"))
    both = home.unionByName(away)
    result = (F.when(F.col("goals_for") > F.col("goals_against"), "W")
              .when(F.col("goals_for") == F.col("goals_against"), "D").otherwise("L"))
    return both.withColumn("result", result)


def team_standings(results: DataFrame) -> DataFrame:
    """League table per (competition_code, season, team): 3 points a win, 1 a draw."""
    r = F.col("result")
    points = (F.when(r == "W", config.POINTS_WIN).when(r == "D", config.POINTS_DRAW)
              .otherwise(config.POINTS_LOSS))
    return (results.groupBy("competition_code", "season", "team")
            .agg(F.count(F.lit(1)).alias("played"),
                 F.count(F.when(r == "W", 1)).alias("won"),
                 F.count(F.when(r == "D", 1)).alias("drawn"),
                 F.count(F.when(r == "L", 1)).alias("lost"),
                 F.sum("goals_for").cast("bigint").alias("goals_for"),
                 F.sum("goals_against").cast("bigint").alias("goals_against"),
                 F.sum(points).cast("bigint").alias("points")))


def league_title_race(results: DataFrame) -> DataFrame:
    """Cumulative points and the gap to the leader, per team and local day it played.

    Points only grow, so the leader's total as of a day is the running maximum
    of every team's cumulative points up to that day: no team x day grid is
    built. The league-wide window holds one league season, bounded by its
    fixture list rather than by the volume of the feed.
    """
    r = F.col("result")
    points = (F.when(r == "W", config.POINTS_WIN).when(r == "D", config.POINTS_DRAW)
              .otherwise(config.POINTS_LOSS))
    daily = (results.withColumn("match_day", match_day(F.col("match_timestamp_utc")))
             .groupBy("competition_code", "season", "team", "match_day")
             .agg(F.sum(points).cast("bigint").alias("_day_points")))
    team_w = (Window.partitionBy("competition_code", "season", "team").orderBy("match_day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = daily.withColumn("points", F.sum("_day_points").over(team_w).cast("bigint"))
    league_w = (Window.partitionBy("competition_code", "season").orderBy(F.unix_date("match_day"))
                .rangeBetween(Window.unboundedPreceding, 0))
    return (cum.withColumn("leader_points", F.max("points").over(league_w))
            .select("competition_code", "season", "match_day", "team", "points", "leader_points",
                    (F.col("leader_points") - F.col("points")).alias("gap")))


def team_form(results: DataFrame, last: int = 5) -> DataFrame:
    """Last ``last`` results per (competition_code, team), most recent first, as W/D/L letters.

    ``row_number() <= last`` lets Spark keep only ``last`` rows per team in each
    input task before the shuffle (a partial window group limit).
    """
    w = Window.partitionBy("competition_code", "team").orderBy(
        F.col("match_timestamp_utc").desc(), F.col("match_id").desc())
    recent = results.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= last)
    return (recent.groupBy("competition_code", "team")
            .agg(F.array_sort(F.collect_list(F.struct("_n", "result", "match_timestamp_utc")))
                 .alias("_r"))
            .select("competition_code", "team",
                    F.array_join(F.transform("_r", lambda x: x.getField("result")), "").alias("form"),
                    F.col("_r").getItem(0).getField("match_timestamp_utc").alias("last_kickoff")))


def match_preview(latest: DataFrame) -> DataFrame:
    """Every match with both teams' season record and their past meetings before its kick-off.

    Only finished matches of the same competition with a strictly earlier kick-off count. The records are
    running totals over each team's season and over each pair of teams, so matches are never joined
    with each other.
    """
    home, away = F.col("home_team"), F.col("away_team")
    goals = F.when((F.col("status") == "FINISHED") & F.col("score_away").isNotNull(),
                   F.col("score_home") - F.col("score_away"))      # NULL unless played
    matches = latest.where(F.col("match_timestamp_utc").isNotNull() & (home != away)).select(
        "match_id", F.col("match_timestamp_utc").alias("kickoff"), "competition_code", "season",
        "home_team", "away_team", goals.alias("diff"), F.unix_micros("match_timestamp_utc").alias("at"))

    def before(*keys):
        return Window.partitionBy("competition_code", *keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    pair = before(F.least(home, away), F.greatest(home, away))
    first_won = F.when(home < away, F.col("diff") > 0).otherwise(F.col("diff") < 0)
    second_won = F.when(home < away, F.col("diff") < 0).otherwise(F.col("diff") > 0)
    met = (matches.withColumn("meetings", F.count("diff").over(pair))
           .withColumn("first_wins", F.count_if(first_won).over(pair))
           .withColumn("second_wins", F.count_if(second_won).over(pair)))

    sides = F.explode(F.array(
        F.struct(F.lit("home").alias("side"), home.alias("team"), F.col("diff").alias("margin")),
        F.struct(F.lit("away").alias("side"), away.alias("team"), (-F.col("diff")).alias("margin"))))
    season = before("season", "team")
    points = (F.when(F.col("margin") > 0, config.POINTS_WIN).when(F.col("margin") == 0, config.POINTS_DRAW)
              .otherwise(config.POINTS_LOSS))
    records = met.select("*", sides.alias("s")).select("*", "s.*").select(
        *met.columns, "side", F.count("margin").over(season).alias("played"),
        F.sum(points).over(season).alias("points"), F.sum("margin").over(season).alias("goal_diff"))
    keys = ["match_id", "kickoff", "competition_code", "season", "home_team", "away_team",
            "meetings", "first_wins", "second_wins"]
    totals = [F.coalesce(F.max(F.when(F.col("side") == side, F.col(c))), F.lit(0)).cast("bigint").alias(f"{side}_{c}")
              for side in ("home", "away") for c in ("played", "points", "goal_diff")]
    first_is_home = home < away
    return records.groupBy(*keys).agg(*totals).select(
        *keys[:6], "home_played", "home_points", "home_goal_diff", "away_played", "away_points", "away_goal_diff",
        "meetings", F.when(first_is_home, F.col("first_wins")).otherwise(F.col("second_wins")).alias("home_team_wins"),
        F.when(first_is_home, F.col("second_wins")).otherwise(F.col("first_wins")).alias("away_team_wins"))


def top_scoring_matches(finished: DataFrame, top: int = 3) -> DataFrame:
    """Highest-scoring finished matches per competition and local month, ties included."""
    scored = finished.select(
        "competition_code", month_label("match_timestamp_br").alias("month"), "match_id",
        match_goals("score_home", "score_away").cast("bigint").alias("goals"))
    w = Window.partitionBy("competition_code", "month").orderBy(F.col("goals").desc())
    return (scored.withColumn("rank", F.rank().over(w).cast("int"))
            .filter(F.col("rank") <= top))


def goal_rates(finished: DataFrame) -> DataFrame:
    """Per (competition_code, team): scoring and conceding rates at home and away."""
    home = finished.groupBy("competition_code", F.col("home_team").alias("team")).agg(
        F.avg("score_home").alias("home_for"), F.avg("score_away").alias("home_against"),
        F.count(F.lit(1)).alias("home_played"))
    away = finished.groupBy("competition_code", F.col("away_team").alias("team")).agg(
        F.avg("score_away").alias("away_for"), F.avg("score_home").alias("away_against"),
        F.count(F.lit(1)).alias("away_played"))
    return home.join(away, ["competition_code", "team"], "full_outer")


def final_score_forecast(finished: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Expected goals of scheduled matches from attack and defence strengths.

    A multiplicative (Poisson-mean) model: expected home goals are the
    competition's home average times the home side's attack at home times the
    away side's defence away; likewise for the away side. Strengths are shrunk towards 1 by as much
    as the competition's results call for: where teams differ no more than chance explains, all are
    1 and the forecast is the average. All inputs are aggregates joined on
    (competition, team), so the model is built with shuffles of small tables only.
    """
    league = finished.groupBy("competition_code").agg(
        F.avg("score_home").alias("lg_home"), F.avg("score_away").alias("lg_away"))
    measures = {"att_home": ("home_for", "lg_home", "home_played"), "def_home": ("home_against", "lg_away", "home_played"),
                "att_away": ("away_for", "lg_away", "away_played"), "def_away": ("away_against", "lg_home", "away_played")}
    goals = goal_rates(finished).join(league, "competition_code").select("competition_code", "team", *[
        c for name, (rate, base, played) in measures.items() for c in (
            F.coalesce(F.col(rate) * F.col(played), F.lit(0.0)).alias(f"{name}_goals"),
            F.coalesce(F.col(base) * F.col(played), F.lit(0.0)).alias(f"{name}_expected"))])

    def true_variance(name):
        """Variance of the strengths: what is left of the goals' variance after a Poisson count's own.

        One standard error is taken off, so that chance in a few matches does not pass for strength.
        """
        got, expected = F.col(f"{name}_goals"), F.col(f"{name}_expected")
        error = F.sqrt(F.sum(2 * expected**2 + expected))
        return F.try_divide(F.sum((got - expected) ** 2 - expected) - error, F.sum(expected**2))

    def shrunk(name):
        variance = F.col(f"{name}_variance")
        return (F.when(variance > 0, (F.col(f"{name}_goals") + 1 / variance) / (F.col(f"{name}_expected") + 1 / variance))
                .otherwise(1.0).alias(name))

    variances = goals.groupBy("competition_code").agg(*[true_variance(m).alias(f"{m}_variance") for m in measures])
    strengths = goals.join(variances, "competition_code").select("competition_code", "team", *map(shrunk, measures))
    h = strengths.select("competition_code", F.col("team").alias("home_team"),
                   F.col("att_home").alias("_ah"), F.col("def_home").alias("_dh"))
    a = strengths.select("competition_code", F.col("team").alias("away_team"),
                   F.col("att_away").alias("_aa"), F.col("def_away").alias("_da"))
    out = (scheduled.join(league, "competition_code", "left")
           .join(h, ["competition_code", "home_team"], "left")
           .join(a, ["competition_code", "away_team"], "left"))
    one = F.lit(1.0)
    exp_home = F.col("lg_home") * F.coalesce("_ah", one) * F.coalesce("_da", one)
    exp_away = F.col("lg_away") * F.coalesce("_aa", one) * F.coalesce("_dh", one)
    return out.select("match_id", "competition_code", "match_timestamp_utc", "home_team",
                      "away_team", exp_home.alias("expected_home_goals"),
                      exp_away.alias("expected_away_goals"))


def team_ratings(finished: DataFrame, k_factor: float = 20.0, home_advantage: float = 60.0,
                 base: float = 1500.0, period_days: int = 7, full_weight: int = 20) -> DataFrame:
    """Elo ratings per (competition_code, season, team), updated once per rating period in time order.

    All matches of a period are judged by the ratings at its start, so teams that play once a period get
    the ratings of a match-by-match update. The number of steps follows the calendar; within a step,
    repeated pairings are already summed, and every league is updated by the same joins. Where a
    league's busiest team has more than ``full_weight`` matches in a period, the league's matches count
    proportionally less, which keeps ratings from overshooting.
    """
    league = ["competition_code", "season"]
    period = F.floor(F.unix_micros("match_timestamp_utc") / (period_days * 86_400_000_000))
    home, away = F.col("score_home"), F.col("score_away")
    result = F.when(home > away, 1.0).when(home == away, 0.5).otherwise(0.0)
    pairings = (finished.groupBy(*league, period.alias("period"), "home_team", "away_team")
                .agg(F.sum(result).alias("won"), F.count(F.lit(1)).alias("n")).checkpoint())

    def both_teams(games, for_home, for_away):
        return games.select(*league, "period", F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), for_home.alias("x")),
            F.struct(F.col("away_team").alias("team"), for_away.alias("x")))))

    played = (both_teams(pairings, F.col("n"), F.col("n")).groupBy(*league, "team", "period")
              .agg(F.sum("x").alias("n")).checkpoint())
    busiest = played.groupBy(*league, "period").agg(F.max("n").alias("most"))
    ratings = played.select(*league, "team", F.lit(base).alias("rating")).distinct()

    def with_rating(games, side):
        r = ratings.select(*[F.col(c).alias(f"_{c}") for c in league], F.col("team").alias(f"{side}_team"),
                           F.col("rating").alias(side))
        same_league = [games[c].eqNullSafe(r[f"_{c}"]) for c in league]
        return games.join(r, [games[f"{side}_team"] == r[f"{side}_team"], *same_league]).select(games["*"], side)

    spark, folder = finished.sparkSession, work_dir(finished.sparkSession, "ratings")
    for row in pairings.select("period").distinct().orderBy("period").collect():
        now = pairings.where(F.col("period") == row.period)
        most = busiest.where(F.col("period") == row.period).select(*[F.col(c).alias(f"_{c}") for c in league], "most")
        now = now.join(most, [now[c].eqNullSafe(most[f"_{c}"]) for c in league]).select(now["*"], "most")
        now = with_rating(with_rating(now, "home"), "away")
        expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("away") - F.col("home") - home_advantage) / 400))
        weight = k_factor * F.least(F.lit(1.0), full_weight / F.col("most"))
        gain = weight * (F.col("won") - F.col("n") * expected)
        changes = both_teams(now, gain, -gain).select(*league, "team", "x")
        path = f"{folder}/{row.period}"      # a stored table, so that size estimates don't multiply from step to step
        ratings.union(changes).groupBy(*league, "team").agg(F.sum("rating").alias("rating")).write.parquet(path)
        ratings = spark.read.schema(ratings.schema).parquet(path)
    matches = played.select(*league, "team", F.lit(0.0).alias("rating"), "n")
    return (ratings.withColumn("n", F.lit(0)).union(matches).groupBy(*league, "team")
            .agg(F.sum("rating").alias("rating"), F.sum("n").alias("matches")))


def decided_results(finished: DataFrame) -> DataFrame:
    """``winner, loser`` of every finished match that was not drawn, by lower-case name without outer spaces."""
    team = [F.lower(F.trim(c)) for c in ("home_team", "away_team")]
    home_won = F.col("score_home") > F.col("score_away")
    return (finished.where("score_home <> score_away")
            .select(F.when(home_won, team[0]).otherwise(team[1]).alias("winner"), F.when(home_won, team[1]).otherwise(team[0]).alias("loser"))
            .where("winner <> '' and loser <> '' and winner <> loser"))


def win_graph_rank(results: DataFrame, accuracy: float = 3e-4, steps_per_write: int = 10) -> DataFrame:
    """Teams of ``results`` (``winner, loser``) scored by whom they beat; all scores are positive and add up to 1.

    Each loser hands 85 % of its score to the teams that beat it, in equal parts per loss. Teams that never lost hand
    theirs to all teams, and 15 % of all scores is shared out evenly. What is shared out is the same for every
    team, so it counts as 1 until the end, when all scores are divided by their sum. Some steps are planned together,
    then written as a table; they end once no score can be off by more than ``accuracy``, relative.
    """
    spark, kept = results.sparkSession, 0.85

    def written(df):
        path = work_dir(spark, "win-graph")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    beaten = results.groupBy("winner", "loser").agg(F.count("*").alias("n"))
    record = F.explode(F.array(F.struct(F.col("winner").alias("team"), F.col("n").alias("won"), F.lit(0).alias("lost")),
                               F.struct(F.col("loser").alias("team"), F.lit(0).alias("won"), F.col("n").alias("lost")))).alias("r")
    teams = written(beaten.select(record).groupBy("r.team").agg(F.sum("r.won").alias("wins"), F.sum("r.lost").alias("losses")))
    share = kept * F.col("n") / F.col("losses")
    beaten_by = written(beaten.join(teams.select(F.col("team").alias("loser"), "losses"), "loser")
                        .groupBy(F.col("loser").alias("team")).agg(F.collect_list(F.struct("winner", share.alias("share"))).alias("winners")))
    scores = teams.select("team", F.lit(1.0).alias("gain"), F.lit(1.0).alias("score"))
    none = F.array().cast(beaten_by.schema["winners"].dataType)

    def step(scores):
        """Every team passes on what it gained in the last step. The plan reads ``scores`` once, so steps can be chained."""
        own = F.struct("team", F.lit(0.0).alias("gain"), "score")
        passed = F.transform(F.coalesce("winners", none), lambda w: F.struct(
            w["winner"].alias("team"), (w["share"] * F.col("gain")).alias("gain"), F.lit(0.0).alias("score")))
        return (scores.join(beaten_by, "team", "left").select(F.inline(F.concat(F.array(own), passed)))
                .groupBy("team").agg(F.sum("gain").alias("gain"), (F.sum("score") + F.sum("gain")).alias("score")))

    while True:
        for _ in range(steps_per_write):
            scores = step(scores)
        scores = written(scores)
        # All later gains together are at most the last one times the greatest score.
        total, left = scores.agg(F.sum("score"), F.max(F.col("gain") / F.col("score")) * F.max("score")).first()
        if total is None or left <= accuracy:
            return teams.join(scores, "team").select("team", "wins", "losses", (F.col("score") / F.lit(total)).alias("score"))
