"""Near-duplicate embeddings by binary codes: iterative quantisation, multi-index tables, exact rerank.

A rotation learned on a sample turns vectors into balanced 64-bit codes whose Hamming distance
follows the angle. Codes are cut into eight pieces; each table is keyed by two of them, so that all
pairs within six bits, and nearly all within ten, meet in some table. Their cosine is then computed
from the original vectors.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.components import connected_components
from pitchlake.llm.tables import stored

TRAINING_ROWS = 10_000  # vectors the rotation is learned from
ROUNDS = 30
PIECES_PER_KEY = 2
_BITS = 64


def learn_projection(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean and a (dimensions x 64) projection whose signs are the code.

    The principal directions are rotated so that the projected vectors lie close to the corners of a cube.
    Vectors of under 64 dimensions get several such rotations, each from another start.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    directions = directions[:, ::-1][:, :_BITS]
    flat, blocks, random = centred @ directions, [], np.random.default_rng(0)
    while sum(b.shape[1] for b in blocks) < _BITS:
        turn, _ = np.linalg.qr(random.normal(size=(flat.shape[1],) * 2))
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
            turn = left @ right
        blocks.append(directions @ turn)
    return mean, np.hstack(blocks)[:, :_BITS]


def _training_sample(distinct: DataFrame) -> list:
    """The ``TRAINING_ROWS`` rows whose ids have the smallest hashes, or all rows if there are fewer.

    Each task hands its own smallest rows to the driver. Hashes beyond a bound are dropped before that, so
    that the driver gets little more than the sample however many tasks there are.
    """
    order, n = F.xxhash64("node"), distinct.count()
    few = distinct
    if n > 2 * TRAINING_ROWS:
        few = distinct.where(order < int(2**64 * 1.2 * TRAINING_ROWS / n) - 2**63)

    def smallest(rows: DataFrame) -> list:
        return rows.orderBy(order, "node").limit(TRAINING_ROWS).select("vector").collect()

    return smallest(few) or distinct.select("vector").limit(TRAINING_ROWS).collect()


def _units(vectors: list, dimensions: int) -> np.ndarray:
    """Unit vectors of one length; others are cut or filled with zeros, for their code only."""
    rows = np.zeros((len(vectors), dimensions))
    for i, v in enumerate(vectors):
        v = np.asarray(v[:dimensions], float)
        rows[i, : len(v)] = v / (np.abs(v).max() or 1) if len(v) else 0
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def code(vector: Column, projection: tuple[np.ndarray, np.ndarray]) -> Column:
    """The 64-bit code of a vector, as a long."""
    mean, matrix = projection

    @F.arrow_udf("long")
    def binary_code(vectors: pa.Array) -> pa.Array:
        bits = (_units(vectors.to_pylist(), len(mean)) - mean) @ matrix > 0
        return pa.array(np.packbits(bits, axis=1).view(">i8").ravel().astype(np.int64))

    return binary_code(vector)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two float arrays in double precision; NULL where their lengths differ."""
    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, v: s + v)

    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def near_codes(codes: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of ``node, label, code`` rows of one label whose codes agree in two of their eight pieces or more.

    Every code is listed in 28 tables. Spark's size estimate does not see that growth, so the join is told
    to shuffle both sides: it would broadcast lists of several gigabytes through the driver.
    """
    masks = [sum(0xFF << 8 * k for k in kept) for kept in combinations(range(8), PIECES_PER_KEY)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(t).alias("table"), F.col("code").bitwiseAND(F.lit(m)).alias("part"))
                     for t, m in enumerate(masks)])
    index = codes.select("node", "label", "code", F.explode(keys).alias("key"))
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.code").bitwiseXOR(F.col("b.code"))
    first_table = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, t) for t, m in enumerate(masks)])
    return (a.join(b.hint("merge"), (F.col("a.label") == F.col("b.label")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.node") < F.col("b.node")))
            .where(first_table == F.col("a.key.table"))  # a pair that meets in several tables counts in the first
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def similar_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Per row: ``vec_id, n_links, component_id, kept``.

    Rows of one label are linked when their cosine is at least ``threshold``; ``n_links`` counts a row's
    links, ``component_id`` is the smallest id that links lead to, and the row with that id is kept. Rows
    without a label, and vectors that are NULL, empty, zero or not finite, link with nothing.
    Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = stored(sound.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                      "itq-vectors")
    sample = _training_sample(distinct)
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    size = max(len(r.vector) for r in sample)
    projection = learn_projection(_units([r.vector for r in sample], size))

    codes = stored(distinct.select("node", "label", code(F.col("vector"), projection).alias("code")), "itq-codes")
    pairs = near_codes(codes)
    side = [distinct.select(F.col("node").alias(s), F.col("vector").alias(f"vector_{s}"), F.col("copies").alias(f"copies_{s}"))
            for s in "ab"]
    links = stored(pairs.join(side[0], "a").join(side[1], "b")
                   .where(cosine(F.col("vector_a"), F.col("vector_b")) >= threshold)
                   .select("a", "b", "copies_a", "copies_b"), "itq-links")

    partners = (links.select(F.col("a").alias("node"), F.col("copies_b").alias("n"))
                .union(links.select("b", "copies_a")).groupBy("node").agg(F.sum("n").alias("n")))
    roots = connected_components(links.select("a", "b"), "itq-components")
    known = (distinct.join(partners, "node", "left").join(roots, "node", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("root", "node").alias("component_id")))
    return (rows.join(known, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
