"""Connected components of a link table, by repeated star contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored


def connected_components(links: DataFrame, name: str = "links") -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, both long): root is the component's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    neighbour. Long chains halve per round, so the number of rounds grows with the logarithm of the
    longest one. All sides are aggregated before they are shuffled; nothing is collected but a count and a checksum.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), name)
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        hung = (both.where("other > node").join(least, "node")
                .select(F.col("other").alias("node"), F.least("node", "least").alias("root")).distinct())
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        moved = hung.join(least, "node").where("root <> least").select(F.col("root").alias("node"), "least")
        edges = stored(moved.union(least).distinct().toDF("node", "root"), name)
