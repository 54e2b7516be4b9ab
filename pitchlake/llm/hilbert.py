"""Shards along a Hilbert curve, so that each file covers a small range of every metadata column.

Each column is quantised into 16 bins of about equal rows. The bins form a grid; the curve visits
neighbouring grid cells one after another, and the sorted rows are cut into runs of equal length.
A filter on any of the columns then rules out most files by their minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored

BITS = 4  # per column
ROWS_PER_GROUP = 200_000  # rows of one grid cell that one task sorts; larger cells are split


def curve_index(point: Sequence[int], bits: int) -> int:
    """Position of a grid point on the Hilbert curve.

    Works down from the highest bit: the octant a point lies in fixes the next digits of the index, and
    the rest of the point is reflected and rotated into that octant's own frame (a Gray code walk).
    """
    n, x = len(point), list(point)
    frame = 1 << bits - 1
    while frame > 1:
        for i in range(n):
            if x[i] & frame:
                x[0] ^= frame - 1
            else:
                swap = (x[0] ^ x[i]) & frame - 1
                x[0] ^= swap
                x[i] ^= swap
        frame >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = 0
    for bit in range(bits - 1, 0, -1):
        if x[-1] >> bit & 1:
            flip ^= (1 << bit) - 1
    index = 0
    for bit in range(bits - 1, -1, -1):
        for value in x:
            index = index << 1 | (value ^ flip) >> bit & 1
    return index


def shard_and_slot(position: Column, total: int, n_shards: int) -> tuple[Column, Column]:
    """The shard of a row by its place among ``total`` rows, and its place in that shard. Shards differ by one row at most."""
    total = F.lit(max(total, 1)).cast("long")
    shard = F.call_function("div", position * n_shards, total)
    return shard.cast("int"), position - F.call_function("div", shard * total + (n_shards - 1), F.lit(n_shards).cast("long"))


def sortable(value: Column, kind: str) -> Column:
    """A column as a long in the same order: numbers and times as they are, texts by their first seven bytes, NULL first."""
    if kind == "date":
        value = F.unix_date(value)
    elif kind.startswith("timestamp"):
        value = F.unix_micros(value.cast("timestamp"))
    if kind == "string":
        start = F.hex(F.substring(F.encode(value, "UTF-8"), 1, 7))
        value = F.conv(F.rpad(start, 14, "0"), 16, 10)
    return F.coalesce(value.cast("long"), F.lit(-1))


def assign_shards(docs: DataFrame, dims: Sequence[str], n_shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, size, text_crc32, shard, slot, position``.

    Rows lie in curve order; ``position`` counts them from 0 over all shards and ``slot`` within the
    shard. Shards differ by one row at most. ``size`` is the text's UTF-8 bytes plus 8. Only these narrow
    columns are sorted and shuffled. Ties are ordered by a hash of the id, the id and the text's checksum.
    """
    kinds = dict(docs.dtypes)
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode(text_col, "UTF-8"), F.lit(b""))).alias("text_crc32"),
        *[sortable(F.col(d), kinds[d]).alias(f"at{i}") for i, d in enumerate(dims)]), "hilbert-rows")
    parts = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    total, *edges = rows.agg(F.count("*"), *[F.percentile_approx(f"at{i}", parts) for i in range(len(dims))]).first()
    cell = F.lit(0)
    for i, cuts in enumerate(edges):
        above = sum(((F.col(f"at{i}") > cut).cast("int") for cut in sorted(set(cuts or []))), F.lit(0))
        cell = cell * (1 << BITS) + above
    curve = docs.sparkSession.createDataFrame(
        [(at, curve_index(point, BITS)) for at, point in enumerate(product(range(1 << BITS), repeat=len(dims)))],
        "cell int, curve int")
    rows = rows.withColumn("cell", cell).join(F.broadcast(curve), "cell")

    groups = rows.groupBy("curve").agg(F.ceil(F.count("*") / ROWS_PER_GROUP).alias("pieces"))
    rows = (rows.join(F.broadcast(groups), "curve")  # at most one row per grid cell
            .withColumn("piece", F.pmod(F.xxhash64("doc_id", "text_crc32"), "pieces")))
    counts = rows.groupBy("curve", "piece").agg(F.count("*").alias("n"))
    before = counts.select("curve", "piece", (F.sum("n").over(Window.orderBy("curve", "piece")) - F.col("n")).alias("before"))
    order = Window.partitionBy("curve", "piece").orderBy("doc_id", "text_crc32", "size")
    placed = (rows.withColumn("rank", F.row_number().over(order)).join(before, ["curve", "piece"])
              .withColumn("position", F.col("before") + F.col("rank") - 1))
    shard, slot = shard_and_slot(F.col("position"), total, n_shards)
    return placed.select("doc_id", "size", "text_crc32", shard.alias("shard"), slot.alias("slot"), "position")


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write whole rows of ``docs`` (one per id) as Parquet, a folder per shard, in curve order."""
    place = shards.select(F.col("doc_id").alias(id_col), "shard", "position")
    (docs.join(place, id_col).repartitionByRange("position").sortWithinPartitions("position").drop("position")
     .write.partitionBy("shard").parquet(path))
