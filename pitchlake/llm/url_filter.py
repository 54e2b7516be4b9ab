"""Judge URLs by a table of host and path rules.

Every URL is expanded into its host suffixes (``a.example.com``, ``example.com``, ``com``) times its
path prefixes (``/``, ``/en/``, ``/en/7``). Expressions and rules meet on the first 32 bits of their
SHA-256 digests; the full digests confirm a match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hexadecimal digits of a digest that are joined on
BROADCAST_RULES = 100_000  # rules up to this number (about 20 MB) are sent to every task
SALTS = 16  # copies of a larger rule table, so that the URLs of one hot host spread over many tasks


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(name: Column, most: int) -> Column:
    """The last 1 to ``most`` labels of a host."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
                       lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))


def _prefixes(name: Column, most: int) -> Column:
    """A path up to each of its first ``most`` slashes, and the whole path."""
    parts = F.split(name, "/")
    cut = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(most + 1))),
                      lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.when(n < F.size(parts), "/").otherwise("")))
    return F.array_distinct(F.array_append(cut, name))


def _digest(name: Column, where: Column) -> Column:
    return F.sha2(F.concat(name, F.lit("\n"), where), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row of ``urls``: its id, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` has ``host, path, verdict`` (``allow`` or ``block``). A rule fits its host and all
    subdomains; its path ends in ``/`` and fits what lies below, or names one page. Among rules that
    fit, the longest wins; where two rules are the same but for the verdict, ``block`` wins. A URL no
    rule fits is allowed and has a NULL rule. Rules with a NULL or no host are ignored; repeated rows
    of ``urls`` each get their row.
    """
    rules = (rules.where("host <> '' and path is not null and verdict is not null")
             .groupBy(F.lower("host").alias("host"), "path").agg(F.max("verdict").alias("verdict"))
             .select(F.concat("host", "path").alias("rule"), "verdict",
                     _digest(F.col("host"), F.col("path")).alias("rule_digest"),
                     F.size(F.split("host", r"\.")).alias("labels"), F.size(F.split("path", "/")).alias("slashes")))
    bounds = rules.agg(F.count("*"), F.max("labels"), F.max("slashes")).first()
    n_rules, labels, slashes = bounds[0], bounds[1] or 1, bounds[2] or 1
    salts = 1 if n_rules <= BROADCAST_RULES else SALTS
    rules = rules.select("rule", "verdict", "rule_digest", F.left("rule_digest", F.lit(PREFIX_DIGITS)).alias("short"),
                         F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))

    urls = urls.select(F.col(id_col).alias("page_id"), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    expressions = F.flatten(F.transform(_suffixes(F.col("host"), labels), lambda h: F.transform(
        _prefixes(F.col("path"), slashes), lambda p: _digest(h, p))))
    asked = (urls.select("*", F.posexplode(expressions).alias("at", "digest"))
             .withColumn("short", F.left("digest", F.lit(PREFIX_DIGITS)))
             .withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(salts)).cast("int")))
    found = asked.join(F.broadcast(rules) if salts == 1 else rules,
                       (asked.short == rules.short) & (asked.salt == rules.salt) & (asked.digest == rules.rule_digest), "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("size"), "rule", "verdict")))
    judged = found.groupBy("page_id", "host", "path").agg(best.alias("best"), F.count_if(F.col("at") == 0).alias("copies"))
    return (judged.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
