"""Table writers for Parquet tables without a transaction log.

Parquet offers no MERGE and no atomic replace, so new table contents are
computed with DataFrame operations and written with the stock writers:

* a plan never overwrites a path it reads: merged rows go to a staging copy
  first, and the table (or its affected partitions) is overwritten from there;
* replacing one partition uses a static overwrite of that partition's folder,
  which also clears it when the batch is empty (a dynamic partition overwrite
  would silently keep the old rows);
* partitions are written in parallel. Large tables let adaptive execution split
  a partition value with many rows over several tasks; small tables that are
  read whole (daily statistics, poll files) get exactly one file per value.

These writers assume a single writer per table.
"""

import datetime
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.sources.tables import read_if_exists


def _staging_path(path: str) -> str:
    return f"{path.rstrip('/')}__staging/{uuid.uuid4().hex}"


def _drop_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def partition_literal(value) -> str:
    return str(value)


def as_partition_value(value):
    """Dates given as ``yyyy-MM-dd`` text compare equal to the dates Spark reads back."""
    if isinstance(value, str):
        try:
            return datetime.date.fromisoformat(value)
        except ValueError:
            return value
    return value


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows, in few files per partition value; earlier files are never rewritten or removed."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def by_partition_value(df: DataFrame, partition_col: str, least_tasks: int = 1) -> DataFrame:
    """Route every value of ``partition_col`` to exactly one of the cluster's tasks, or of ``least_tasks`` if that is more.

    The explicit task count keeps adaptive execution from merging the (often
    tiny) shuffle into one task, so many partitions are still written in parallel.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, least_tasks), partition_col)


def _routed(df: DataFrame, partition_col: str, one_file: bool) -> DataFrame:
    """Rows of one partition value together: in one task, or in as many as their volume needs."""
    return by_partition_value(df, partition_col) if one_file else df.hint("rebalance", partition_col)


def partitioned_write(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite",
                      one_file: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_col``; values with many rows are split over tasks and files."""
    _routed(df, partition_col, one_file).write.mode(mode).partitionBy(partition_col).parquet(path)


def compact_write(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``partition_col`` with exactly one file per partition.

    Hash-repartitioning on the partition column sends each value to one task,
    so no global funnel (``coalesce(1)``) is needed.
    """
    partitioned_write(df, path, partition_col, mode, one_file=True)


def overwrite_staged(spark: SparkSession, df: DataFrame, path: str,
                     partition_col: str | None = None, one_file: bool = False) -> str | None:
    """Replace the whole table at ``path`` with ``df``, which may read ``path`` itself.

    The new table is written beside the old one, and the two folders are swapped once it is complete, so
    a failed write leaves the old table as it was. The replaced table stays under the returned
    path (``None`` if there was none) until its owner deletes it.
    """
    staging = _staging_path(path)
    try:
        if partition_col:
            partitioned_write(df, staging, partition_col, "errorifexists", one_file)
        else:
            df.write.mode("errorifexists").parquet(staging)
        return _swap_in(spark, staging, path)
    except Exception:
        _drop_own_dir(spark, staging)
        raise


def add_columns(spark: SparkSession, table: DataFrame, path: str, schema: T.StructType,
                partition_col: str | None = None) -> DataFrame:
    """The table at ``path`` with every column of ``schema``, new ones NULL in all stored rows.

    Parquet keeps a schema per file, and a reader sees that of one of them. So a table that gains a
    column is rewritten once, which only happens when a release adds fields.
    """
    new = [f for f in schema.fields if f.name not in table.columns]
    if not new:
        return table
    wider = table.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in new])
    overwrite_staged(spark, wider, path, partition_col)
    return read_back(spark, path)


def _swap_in(spark: SparkSession, staging: str, path: str) -> str | None:
    """Move ``staging`` to ``path``; what was there moves aside first, and back if the second move fails."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    new, table, aside = to_path(staging), to_path(path.rstrip("/")), to_path(f"{staging}-replaced")
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    had_table = fs.exists(table)
    if had_table and not fs.rename(table, aside):
        raise OSError(f"cannot move {path} aside")
    try:
        moved = fs.rename(new, table)
    except Exception:
        moved = False
    if not moved:
        if had_table:
            fs.rename(aside, table)
        raise OSError(f"cannot move the new table to {path}")
    spark.catalog.refreshByPath(path)
    return aside.toString() if had_table else None


def _file_system(spark: SparkSession, path: str):
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return to_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def is_new_mounted(spark: SparkSession, path: str) -> bool:
    """Whether nothing is at ``path`` yet, and it lies on a mounted file system rather than in a store that only Spark reaches."""
    fs, to_path = _file_system(spark, path)
    return fs.getUri().getScheme() == "file" and not fs.exists(to_path)


@contextmanager
def new_folder(spark: SparkSession, path: str):
    """A mounted folder to fill with files; it becomes ``path`` when the block ends, and is dropped if the block fails."""
    staging = _staging_path(path)
    fs, to_path = _file_system(spark, staging)
    fs.mkdirs(to_path)
    try:
        yield fs.makeQualified(to_path).toUri().getPath()
        _swap_in(spark, staging, path)
    except Exception:
        _drop_own_dir(spark, staging)
        raise


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_col: str,
                       values: list, staged: bool = True, one_file: bool = True, cached: tuple = ()) -> None:
    """Replace the partitions ``values`` of the table at ``path`` with the rows of ``df``.

    Rows must fall in ``values`` (otherwise nothing is written and an error is
    raised); partitions in ``values`` with no row in ``df`` are cleared; other
    partitions are untouched. With ``staged`` (needed whenever ``df`` reads the
    table itself) the rows go to a staging copy first; ``staged=False`` writes
    them directly and is only for rows computed from other tables. ``one_file``
    is as in :func:`partitioned_write`. ``cached`` frames that read the table are released once the staging copy
    is complete; else Spark lists the whole table again for each of them when it changes.
    """
    values = [as_partition_value(v) for v in values]
    if not values:
        return
    allowed = [F.lit(v) for v in values]
    checked = df.withColumn(
        "_outside", ~F.coalesce(F.col(partition_col).isin(*allowed), F.lit(False)))
    staging = _staging_path(path) if staged else None
    try:
        if staged:
            partitioned_write(checked, staging, partition_col, "errorifexists", one_file)
            rows = spark.read.schema(checked.schema).parquet(staging)
            for frame in cached:
                frame.unpersist()
        else:
            rows = checked.persist()
        summary = rows.groupBy(partition_col).agg(F.max("_outside").alias("_outside")).collect()
        if any(r["_outside"] for r in summary):
            raise ValueError(f"rows outside the replaced {partition_col} values")
        rows = rows.drop("_outside").select(*df.columns)
        present = {r[0] for r in summary}
        if present:
            # A staged copy that may have several files per value is copied file by file, without another shuffle.
            routed = rows if staged and not one_file else _routed(rows, partition_col, one_file)
            (routed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition_col).parquet(path))
        data_cols = [c for c in df.columns if c != partition_col]
        for value in _filled(spark, path, partition_col, [v for v in values if v not in present]):
            clear_partition(spark, rows.select(*data_cols), path, partition_col, value)
    finally:
        if staged:
            _drop_own_dir(spark, staging)
        else:
            checked.unpersist()


def _filled(spark: SparkSession, path: str, partition_col: str, values: list) -> list:
    """Those of ``values`` that hold rows; the first one where there is no table yet, so that an empty one is made."""
    table = read_partitions(spark, path, partition_col, values) if values else None
    if table is None:
        return values[:1]
    return [r[0] for r in table.select(partition_col).distinct().collect()]


def clear_partition(spark: SparkSession, like: DataFrame, path: str, partition_col: str, value) -> None:
    """Leave partition ``value`` of the table at ``path`` present but empty."""
    empty = spark.createDataFrame([], like.schema)
    empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={partition_literal(value)}")


def replace_day(spark: SparkSession, batch: DataFrame, path: str, day, day_col: str = "match_day",
                staged: bool = True) -> None:
    """Replace one day of a day-partitioned table with ``batch`` (``INSERT OVERWRITE PARTITION``).

    The day is cleared even when ``batch`` is empty; a row of another day is an
    error and nothing is written. Every other day is left untouched.
    """
    replace_partitions(spark, batch, path, day_col, [day], staged=staged)


def read_partitions(spark: SparkSession, path: str, partition_col: str, values: list) -> DataFrame | None:
    """The rows of the partitions ``values`` of the table at ``path``; ``None`` if there is no table.

    For days, only the folders of these partitions are listed, however many the table has.
    """
    if all(isinstance(v, datetime.date) for v in values):
        fs, _ = _file_system(spark, path)
        to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folders = [f"{path.rstrip('/')}/{partition_col}={partition_literal(v)}" for v in values]
        folders = [f for f in folders if fs.exists(to_path(f))]
        if folders:
            return spark.read.option("basePath", path).parquet(*folders)
    table = read_if_exists(spark, path)
    return None if table is None else table.filter(F.col(partition_col).isin(*values))


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    df = read_if_exists(spark, path, schema)
    if df is None:
        raise FileNotFoundError(path)
    return df
