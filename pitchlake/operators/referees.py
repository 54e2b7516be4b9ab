"""Match officials, which silver drops but bronze keeps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions import month_label


def referee_assignments(latest: DataFrame) -> DataFrame:
    """One row per official listed in each match's latest snapshot, with 0-based position.

    ``latest`` needs ``match_id`` and ``referees`` (the array of referee structs).
    """
    return latest.select(
        "match_id", "match_timestamp_br", F.posexplode("referees").alias("position", "r"),
    ).select(
        "match_id", "position", F.col("r.id").alias("referee_id"),
        F.col("r.name").alias("referee_name"), F.col("r.nationality").alias("nationality"),
        F.col("r.type").alias("role"), "match_timestamp_br")


def referee_workload(assignments: DataFrame) -> DataFrame:
    """Per official and local kick-off month: matches assigned, and as main referee."""
    rows = assignments.filter(F.col("referee_id").isNotNull() & F.col("match_timestamp_br").isNotNull())
    return (rows.groupBy("referee_id", month_label("match_timestamp_br").alias("month"))
            .agg(F.countDistinct("match_id").alias("matches"),
                 F.countDistinct(F.when(F.col("role") == "REFEREE", F.col("match_id"))).alias("as_referee")))


def referee_pairings(latest: DataFrame) -> DataFrame:
    """Matches that two officials share, one row per pair (``referee_a < referee_b``).

    ``latest`` has one row per match with ``referee_ids``; NULL and repeated ids count for nothing.
    Pairs are built inside each match's short list and counted before they are shuffled.
    """
    ids = F.array_distinct(F.array_compact("referee_ids"))
    pairs = F.flatten(F.transform(ids, lambda a: F.transform(
        F.filter(ids, lambda b: b > a), lambda b: F.struct(a.alias("referee_a"), b.alias("referee_b")))))
    return (latest.select(F.explode(pairs).alias("pair")).groupBy("pair.referee_a", "pair.referee_b")
            .agg(F.count("*").alias("matches")))


def double_bookings(latest: DataFrame, minutes: int = 120) -> DataFrame:
    """Officials assigned to two matches that overlap, if each lasts ``minutes`` from its kick-off.

    ``latest`` has one row per match with ``referee_ids``; cancelled matches and those without a valid kick-off are left out.
    Time is cut into slots as long as a match. Two matches can only overlap if they start in the same
    slot or in neighbouring ones, so an official's matches are joined by slot and not all with each other.
    """
    length = minutes * 60_000_000
    start = F.unix_micros("kickoff")
    booked = (latest.where(F.col("match_timestamp_utc").isNotNull() & ~F.col("status").eqNullSafe("CANCELLED"))
              .select("match_id", F.col("match_timestamp_utc").alias("kickoff"),
                      F.explode(F.array_distinct(F.array_compact("referee_ids"))).alias("referee_id"))
              .withColumn("slot", F.floor(start / length)))
    one = booked.select("referee_id", "slot", F.struct("match_id", "kickoff").alias("a"))
    other = booked.select("referee_id", F.explode(F.array("slot", F.col("slot") - 1)).alias("slot"), F.col("slot").alias("own"),
                          F.struct("match_id", "kickoff").alias("b"))
    a, b = F.least("a", "b"), F.greatest("a", "b")    # by match_id, which comes first
    apart = F.abs(F.unix_micros("a.kickoff") - F.unix_micros("b.kickoff"))
    once = (F.col("own") > F.col("slot")) | (F.col("a.match_id") < F.col("b.match_id"))
    return (one.join(other, ["referee_id", "slot"]).where(once & (apart < length))
            .select("referee_id", a["match_id"].alias("match_a"), b["match_id"].alias("match_b"), a["kickoff"].alias("kickoff_a"),
                    b["kickoff"].alias("kickoff_b"), F.floor((length - apart) / 60_000_000).alias("overlap_minutes")))
