"""Mix sources, languages and topics to target weights by iterative proportional fitting.

Tokens are summed once per combination of levels. The sums are then raked: scaled so that each
dimension in turn meets its target shares, until all do. What remains of every combination after
scaling, relative to what is there, decides how likely its documents are to be kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored

OTHER = "*"  # stands for NULL and for every level without a target of its own
SWEEPS = 60
TOLERANCE = 1e-3

Targets = Mapping[str, DataFrame]  # per dimension: level, share


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text, taken as one per four bytes and one for its end."""
    return 1 + F.coalesce(F.octet_length(text), F.lit(0)) / 4


def topic(text: Column) -> Column:
    """A coarse topic for documents that carry none: legal notices, contact data, listings or prose."""
    return (F.when(text.rlike("(?i)licen[sc]e|rights reserved"), "notice").when(text.contains("@"), "contact")
            .when(text.contains(" | "), "listing").otherwise("prose"))


def _levels(dims: Mapping[str, Column]) -> list[Column]:
    return [F.coalesce(c.cast("string"), F.lit(OTHER)).alias(d) for d, c in dims.items()]


def token_sums(docs: DataFrame, dims: Mapping[str, Column], tokens: Column) -> DataFrame:
    """Tokens per combination of levels, as a stored table with one column per dimension and ``tokens``."""
    named = docs.select(*_levels(dims), tokens.alias("tokens"))
    return stored(named.groupBy(*dims).agg(F.sum("tokens").alias("tokens")), "mixing-sums")


def tempered_targets(sums: DataFrame, exponent: float = 0.7) -> dict[str, DataFrame]:
    """Shares in proportion to a power of each level's tokens: 1 keeps the mix, 0 makes all levels equal."""
    return {dim: stored(sums.where(F.col(dim) != OTHER).groupBy(F.col(dim).alias("level")).agg(F.sum("tokens").alias("tokens"))
                        .where("tokens > 0").select("level", F.pow("tokens", F.lit(exponent)).alias("share")), "mixing-targets")
            for dim in sums.columns if dim != "tokens"}


def _with_wanted(cells: DataFrame, dim: str, shares: DataFrame, group: str, wanted: str) -> DataFrame:
    """Add the level whose target a combination counts towards, and the share of all tokens that this level should get."""
    cells = (cells.join(shares.select(F.col("level").alias(dim), F.col("level").alias(group)), dim, "left")
             .withColumn(group, F.coalesce(group, F.lit(OTHER))))
    groups = (cells.groupBy(group).agg(F.sum("tokens").alias("held")).where("held > 0")
              .join(shares.select(F.col("level").alias(group), "share"), group, "left"))
    total, rest, named = groups.agg(F.sum("held"), F.sum(F.when(F.col("share").isNull(), F.col("held"))), F.sum("share")).first()
    rest = (rest or 0) / (total or 1)
    share = F.when(F.col("share").isNull(), rest).otherwise(F.col("share") * ((1 - rest) / (named or 1)))
    return cells.join(groups.select(group, share.alias(wanted)), group, "left")


def rake(sums: DataFrame, targets: Targets) -> DataFrame:
    """``sums`` with a ``factor``: the weight of a combination is its tokens times its factor.

    Levels that hold no tokens lose their target to the others. ``*`` keeps its share unless it has a target.
    Levels and factors stay in tables, so a dimension may have any number of levels.
    """
    total = float(sums.agg(F.sum("tokens")).first()[0] or 0)
    cells = sums.withColumn("factor", F.lit(1.0))
    for i, (dim, shares) in enumerate(targets.items()):
        cells = _with_wanted(cells, dim, shares, f"group{i}", f"wanted{i}")
    cells = stored(cells, "mixing-cells")
    steps = [f"step{i}" for i in range(len(targets))]
    for _ in range(SWEEPS):
        cells = cells.drop(*steps)
        for i, step in enumerate(steps):
            now = cells.groupBy(f"group{i}").agg(F.sum(F.col("tokens") * F.col("factor")).alias("now"))
            cells = (cells.join(now, f"group{i}")
                     .withColumn(step, F.when(F.col("now") > 0, F.col(f"wanted{i}") * total / F.col("now"))).drop("now")
                     .withColumn("factor", F.col("factor") * F.coalesce(step, F.lit(1.0))))
        cells = stored(cells, "mixing-factors")
        spread = cells.agg(*[F.max(s) / F.min(F.when(F.col(s) > 0, F.col(s))) for s in steps]).first()
        if all(s is None or s < 1 + TOLERANCE for s in spread):
            break
    return cells.select(*sums.columns, "factor")


def sampling_probability(sums: DataFrame, targets: Targets, share: float = 0.5) -> DataFrame:
    """Per combination of levels, the ``probability`` with which to keep a document so that the kept tokens meet the targets.

    Probabilities are calibrated so that ``share`` of all tokens stays in expectation. A combination
    that has too few tokens for its target stays whole, and the others make up for it.
    """
    cells = rake(sums, targets)
    scale = share
    for _ in range(SWEEPS):
        whole = F.col("factor") * scale >= 1
        total, fixed, free = cells.agg(F.sum("tokens"), F.sum(F.when(whole, F.col("tokens"))),
                                       F.sum(F.when(~whole, F.col("tokens") * F.col("factor")))).first()
        wanted = share * (total or 0) - (fixed or 0)
        if not free or wanted <= scale * free * (1 + TOLERANCE):
            break
        scale = wanted / free
    return cells.select(*targets, F.least(F.lit(1.0), F.col("factor") * scale).alias("probability"))


def with_probability(docs: DataFrame, dims: Mapping[str, Column], probabilities: DataFrame) -> DataFrame:
    """``doc, probability``: every row of ``docs`` as a struct, with the probability of its combination of levels."""
    return (docs.select(F.struct("*").alias("doc"), *_levels(dims)).join(probabilities, list(dims), "left")
            .select("doc", "probability"))


def drawn(key: Column, probability: Column, seed: int = 0) -> Column:
    """Whether a document is in the sample: a uniform number made from its key, the same in every run, decides."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) * F.lit(2.0**-53) < probability
