"""Working tables: results that several later steps read, written once to the cluster's shared folder."""

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pitchlake.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    The copy cuts lineage: a lost executor costs a read of this table, not the
    work that made it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Queries that are built and run in this block leave no shuffle files: Spark removes them when a query ends."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
