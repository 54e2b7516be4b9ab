"""The raw layer: poll files of JSON envelopes.

A raw poll file holds one JSON array of envelopes. Files are read with the
declared :data:`pitchlake.schemas.ENVELOPE` schema (multi-line JSON, so each
root-array element becomes a row) and carry their origin in ``source_file``,
normalised to ``raw/matches_data_<stamp>.json``.

Landing writes each snapshot as one array document. Spark cannot choose a
file's name, so the stamp is kept in the folder: ``snapshot=<stamp>/part-*``.
Reading recovers ``source_file`` from that folder, or from the file name when
files were landed by another writer under their natural names.
"""

import datetime
import os
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake import config, schemas
from pitchlake.functions import json_encode, stamp_day
from pitchlake.sources.sinks import by_partition_value, is_new_mounted, new_folder
from pitchlake.sources.tables import is_missing_path

_STAMP_IN_PATH = r"(?:snapshot=|matches_data_)(\d{8}_\d{6})"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a partition value


def source_file_from_path(path) -> Column:
    """``raw/matches_data_<stamp>.json`` for a landed file path (NULL without a stamp)."""
    stamp = F.regexp_extract(path, _STAMP_IN_PATH, 1)
    return F.when(stamp != "", F.concat(F.lit(config.RAW_FILE_PREFIX), stamp, F.lit(config.RAW_FILE_SUFFIX)))


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """Read raw poll files under ``path`` with the declared envelope schema.

    Undeclared fields are dropped and missing ones are NULL; a truncated file
    gives one row whose envelope fields are all NULL. The JSON source cannot
    split multi-line files, so parallelism comes from having many files.
    """
    df = (spark.read.schema(schemas.ENVELOPE).option("multiLine", True)
          .option("mode", "PERMISSIVE").json(path))
    return df.select(source_file_from_path(F.col("_metadata.file_path")).alias("source_file"),
                     *schemas.ENVELOPE_FIELDS)


def read_raw_day(spark: SparkSession, path: str, day) -> DataFrame:
    """Read only the raw files stamped on business day ``day`` (a path glob, no full listing).

    Both layouts are matched: ``snapshot=<yyyyMMdd>_*`` folders written by
    :func:`land_raw_json`, and ``matches_data_<yyyyMMdd>_*.json`` files. A day
    without files gives an empty DataFrame; any other read failure is raised.
    """
    stamp = str(day).replace("-", "")[:8]
    base = path.rstrip("/")
    found = []
    for pattern in (f"{base}/snapshot={stamp}_*", f"{base}/matches_data_{stamp}_*.json"):
        try:
            found.append(read_raw_json(spark, pattern))
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
    if not found:
        return spark.createDataFrame([], schemas.RAW_TABLE)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def raw_day_scan(envelopes: DataFrame, day) -> DataFrame:
    """Envelopes of the files stamped on business day ``day``, processed before or not.

    The plain range on the file name reaches the Parquet scan, which skips row groups of other days.
    """
    first = datetime.date.fromisoformat(str(day)[:10])
    start, end = (f"{config.RAW_FILE_PREFIX}{d:%Y%m%d}" for d in (first, first + datetime.timedelta(days=1)))
    return envelopes.filter((F.col("source_file") >= start) & (F.col("source_file") < end)
                            & (stamp_day("source_file") == F.lit(first)))


def match_count(matches="matches") -> Column:
    """Length of an envelope's match list, 0 when NULL or empty."""
    m = F.col(matches) if isinstance(matches, str) else matches
    return F.when(m.isNull(), F.lit(0)).otherwise(F.size(m)).cast("int")


def land_raw_json(envelopes: DataFrame, path: str, mode: str = "errorifexists",
                  encoded: str | None = None) -> None:
    """Write envelopes as raw poll files: one JSON array document per snapshot stamp.

    ``envelopes`` needs ``source_file`` (or ``snapshot``, the stamp) and may
    carry any envelope fields; every field is kept, NULLs and non-ASCII text
    included. Each stamp goes to exactly one task and one file, named
    ``<path>/snapshot=<stamp>/part-*``, one envelope a line, so no task ever holds a whole poll
    in memory. The stamps are dealt over ``spark.sql.shuffle.partitions`` tasks at least, so that a task's share
    does not depend on the number of cores. An empty input writes no file. With ``encoded``, that column already holds each
    envelope's JSON text.

    A new folder on a file system that is mounted on every machine is written with plain file operations: there, Spark's writers
    start a process for every folder and file that they make.
    """
    cols = envelopes.columns
    stamp = (F.col("snapshot") if "snapshot" in cols
             else F.regexp_extract("source_file", config.RAW_FILE_PATTERN, 1))
    if encoded:
        text = F.col(encoded)
    else:
        body = [c for c in cols if c not in ("source_file", "snapshot")]
        text = json_encode(F.struct(*body))
    spark = envelopes.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    polls = by_partition_value(envelopes.select(stamp.alias("snapshot"), text.alias("envelope")), "snapshot", tasks)
    if mode == "errorifexists" and is_new_mounted(spark, path):
        with new_folder(spark, path) as folder:
            _write_polls(polls.sortWithinPartitions("snapshot", "envelope"), folder)
        return
    in_file = Window.partitionBy("snapshot").orderBy("envelope")
    lines = polls.select("*", F.row_number().over(in_file).alias("line"), F.lead("snapshot").over(in_file).isNull().alias("last"))
    value = F.concat(F.when(F.col("line") == 1, "[").otherwise(","), "envelope", F.when(F.col("last"), "]").otherwise(""))
    (lines.sortWithinPartitions("snapshot", "line").select("snapshot", value.alias("value"))
     .write.mode(mode).partitionBy("snapshot").option("compression", "none").text(path))


def _write_polls(polls: DataFrame, folder: str) -> None:
    """Write each snapshot's ``envelope`` texts, which lie together, as one file under the mounted ``folder``.

    A file gets its name once it is complete, so a task that is run again replaces it.
    """

    def write(batches):
        attempt = TaskContext.get().taskAttemptId()
        snapshot = out = None

        def finish():
            out.write(b"]\n")
            out.close()
            os.replace(out.name, os.path.join(os.path.dirname(out.name), "part-00000.json"))

        for batch in batches:
            for stamp, envelope in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None or stamp != snapshot:
                    if out:
                        finish()
                    snapshot = stamp
                    target = os.path.join(folder, f"snapshot={quote(stamp or NO_VALUE, safe='')}")
                    os.makedirs(target, exist_ok=True)
                    out = open(os.path.join(target, f".part-{attempt}"), "wb")
                    out.write(b"[")
                else:
                    out.write(b",")
                out.write(envelope.as_buffer())
                out.write(b"\n")
        if out:
            finish()
        yield from ()

    polls.select("snapshot", F.col("envelope").cast("binary")).mapInArrow(write, "written int").count()
