"""One row per club from the team names of the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.groups import linked_groups


def team_dimension(match_rows: DataFrame) -> DataFrame:
    """Clubs with their spellings, competitions, newest crest and number of mentions.

    ``match_rows`` are exploded matches with ``competition_code`` and ``snapshot_ts``. Names that differ
    only in letter case or outer spaces are one club, shown under its most frequent spelling. Mentions
    without a name are left out. Repeated mentions are counted before the first shuffle, so only the
    distinct combinations of name, competition and crest travel.
    """
    sides = F.explode(F.array("match.homeTeam", "match.awayTeam")).alias("side")
    mentions = (match_rows.select("competition_code", "snapshot_ts", sides)
                .where(F.trim("side.name") != "")
                .groupBy(F.col("side.name").alias("name"), F.col("side.crest").alias("crest"), "competition_code")
                .agg(F.count(F.lit(1)).alias("n"), F.max("snapshot_ts").alias("seen")))
    team = F.trim("name")
    crest = F.max(F.when(F.col("crest") != "", F.struct("seen", "crest")))
    names = (mentions.groupBy(F.lower(team).alias("club"), team.alias("team"))
             .agg(F.sum("n").alias("n"), F.collect_set("name").alias("spellings"),
                  F.collect_set(F.upper(F.trim("competition_code"))).alias("competitions"), crest.alias("crest")))

    def merged(lists):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(lists))))

    return (names.groupBy("club")
            .agg(F.min(F.struct((-F.col("n")).alias("rank"), "team"))["team"].alias("team"),
                 merged("spellings").alias("spellings"), merged("competitions").alias("competitions"),
                 F.max("crest")["crest"].alias("crest"), F.sum("n").alias("entries"))
            .drop("club"))


def team_names(match_rows: DataFrame) -> DataFrame:
    """Distinct team names (``name``) of exploded matches, without outer spaces and in lower case."""
    sides = F.explode(F.array("match.homeTeam.name", "match.awayTeam.name")).alias("name")
    return match_rows.select(sides).select(F.lower(F.trim("name")).alias("name")).where("name <> ''").distinct()


def name_links(names: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all names one typing error apart, and names with their short forms.

    No name is compared with all others. A dropped character or two swapped ones lead from one name to the other, so
    the changed name is looked up. Names that differ in one character are equal once it is blanked out; all
    of them are linked to the first of them. A short form is the words with which a longer name begins, two at least.
    """
    size, places = F.char_length("name"), F.sequence(F.lit(1), F.char_length("name"))

    def part(first, length=None):
        return F.substring("name", first, size if length is None else length)

    changed = F.concat(
        F.transform(places, lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1))),
        F.transform(places, lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2))))
    found = names.select(F.col("name").alias("b"))
    slips = names.select(F.col("name").alias("a"), F.explode(F.array_distinct(changed)).alias("b")).join(found, "b").select("a", "b")

    blanked = names.select("name", F.explode(F.transform(places, lambda i: F.struct(i, part(F.lit(1), i - 1), part(i + 1)))).alias("rest"))
    first = blanked.groupBy("rest").agg(F.min("name").alias("a"), F.count("*").alias("n")).where("n > 1")
    replaced = blanked.join(first, "rest").select("a", F.col("name").alias("b"))

    words = F.array_remove(F.split("name", " "), "")
    worded = names.select("name", words.alias("words"))
    shorter = F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda n: F.slice("words", 1, n))
    short = (worded.where(F.size("words") > 2).select(F.col("name").alias("a"), F.explode(shorter).alias("words"))
             .join(worded.withColumnRenamed("name", "b"), "words").select("a", "b"))
    return slips.union(replaced).union(short).where("a <> b").distinct()


def similar_name_groups(names: DataFrame) -> DataFrame:
    """Names linked by :func:`name_links`, directly or through others, with the group's lowest name and its size."""
    groups = linked_groups(name_links(names))
    sizes = groups.groupBy("first").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "first").select(F.col("member").alias("name"), F.col("first").alias("group_name"), "group_size")
