"""Session-level helpers: where jobs may write their own working tables."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Working tables (staging copies, streaming checkpoints, tables a job
    materialises to cut lineage) live under it, so they survive the loss of an
    executor. On a local master with no setting, a private folder is created
    and registered; on a cluster the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="pitchlake-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/pitchlake/{name}-{uuid.uuid4().hex[:12]}"
