"""Session settings and output locations shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions, splits skewed join partitions and picks
# broadcast joins from measured sizes. Micro-batches are persisted once and
# written several times; letting adaptive execution coalesce persisted plans
# keeps a small batch from being written as one file per shuffle partition.
# Rows go to Python in batches limited by bytes, since a batch of long texts
# stands in memory several times, in the JVM and in every Python worker.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``). There is no fallback: a folder on
    one machine's local disk would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return found.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/changeflow/{job}/{uuid.uuid4().hex}"
