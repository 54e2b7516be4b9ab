"""Readers for the stored tables (Parquet) and the given input tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``, optionally with a read schema.

    A read schema may leave out nested fields: Parquet then skips them.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def is_missing_path(error: AnalysisException) -> bool:
    """A missing location, or one that holds no data file yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or ``None`` when the location does not exist (or has no file).

    Only a missing location is tolerated; any other read failure is raised.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    return read_if_exists(spark, path) is not None


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a scan over ``pitchlake.scanTasks`` tasks, if the session sets that option.

    Parquet splits only at row-group boundaries, so a table written as one row
    group is read, and its matches are parsed, by one task. Set the option for
    such tables; leave it unset for tables of many row groups, where it would only add a shuffle.
    """
    tasks = df.sparkSession.conf.get("pitchlake.scanTasks", None)
    return df.repartition(int(tasks)) if tasks else df
