"""Keyed upserts expressed as joins (no MERGE is needed on the table format)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.enrich import broadcast_if_small


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Matched keys take every source column, NULLs included; new keys are inserted.

    Nothing is deleted. ``source`` must have unique keys and the target's
    columns (cast to the target's types). Only the key column of the source is
    joined against the target, so the batch side stays small and can be
    broadcast when its size is proven.
    """
    cols = target.columns
    src = source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in cols])
    keep = target.join(broadcast_if_small(src.select(key)), on=key, how="left_anti")
    return keep.unionByName(src)


def newer_rows(source: DataFrame, target: DataFrame, key: str, version: str, or_equal: bool = True) -> DataFrame:
    """Source rows of new keys, and those whose ``version`` is above (or equal to) the target's."""
    stored = target.select(key, F.col(version).alias("_stored_version"))
    joined = source.join(stored, on=key, how="left")
    newer = F.col(version) >= F.col("_stored_version") if or_equal else F.col(version) > F.col("_stored_version")
    return joined.filter(F.col("_stored_version").isNull() | newer).drop("_stored_version")


def guarded_upsert(target: DataFrame, source: DataFrame, key: str, version: str) -> DataFrame:
    """:func:`upsert` that never replaces a row with an older ``version``."""
    return upsert(target, newer_rows(source, target, key, version), key)


def upsert_evolving(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert a source whose columns differ from the target's (schema evolution).

    The result has the target's columns followed by the source-only ones.
    Matched rows take every source column (NULLs included) and keep the
    target's value in target-only columns; target-only rows get NULL in the
    new columns; new keys get NULL in the target-only columns. Columns are
    chosen on a row-presence flag, never with ``coalesce``, so a NULL in the
    source still overwrites.
    """
    t = target.select(*target.columns, F.lit(True).alias("_in_target"))
    s = source.select(*source.columns, F.lit(True).alias("_in_source"))
    joined = t.alias("t").join(s.alias("s"), on=key, how="full_outer")
    from_source = F.col("_in_source").isNotNull()
    out = [F.col(key)]
    for c in target.columns:
        if c == key:
            continue
        if c in source.columns:
            dtype = target.schema[c].dataType
            out.append(F.when(from_source, F.col(f"s.{c}").cast(dtype))
                       .otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    for c in source.columns:
        if c not in target.columns:
            out.append(F.col(f"s.{c}").alias(c))
    return joined.select(*out)
