"""Groups of things that are linked directly or through others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.session import work_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``member, first`` for every value in ``links`` (``a, b``): the least value of its group.

    Each step gives every value the least one that it or a neighbour knows, and then what that one knows in turn, so the
    distance covered doubles. Steps are written as tables, so a lost executor costs one step. Only the number
    of changes comes back to the driver.
    """
    spark = links.sparkSession

    def written(df):
        path = work_dir(spark, "groups")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    both = written(links.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
                   .select("l.*").distinct())
    known = written(both.groupBy(F.col("a").alias("member")).agg(F.least("a", F.min("b")).alias("first")))
    while True:
        heard = (both.join(known, both.b == known.member).groupBy("a").agg(F.min("first").alias("heard")))
        nearer = known.join(heard, known.member == heard.a).select("member", "first", F.least("first", "heard").alias("nearer"))
        jump = known.select(F.col("member").alias("nearer"), F.col("first").alias("further"))
        step = written(nearer.join(jump, "nearer").select("member", F.least("nearer", "further").alias("first"), (F.least("nearer", "further") < F.col("first")).alias("moved")))
        known = step.drop("moved")
        if step.where("moved").isEmpty():
            return known
