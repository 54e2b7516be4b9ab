"""Keep one row per key: the latest by a version column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    ``row_number() = 1`` over the key lets Spark keep only the best row per key
    in every input task before the shuffle (a partial window group limit), so
    a key holding a large share of the rows is reduced map-side instead of
    being shipped to and sorted in one task. Ties on ``order`` are broken by
    the remaining columns (greatest first, NULL lowest), so the result is
    deterministic. Rows with a NULL key form one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranking = [F.col(c).desc_nulls_last() for c in order + rest]
    w = Window.partitionBy(*keys).orderBy(*ranking)
    return (df.withColumn("_latest_rank", F.row_number().over(w))
            .filter(F.col("_latest_rank") == 1).drop("_latest_rank"))
