"""Session settings the jobs are designed for, and the shared work folder.

The jobs rely on adaptive query execution: it sizes shuffle partitions at run time,
turns a join into a broadcast only when the measured size of a side is under the
threshold, and splits skewed join partitions. Work folders live under the cluster's
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
TASK_BYTES = "spark.sql.files.maxPartitionBytes"
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.parquet.filterPushdown": "true",
    # The JVM never compiles methods above this size; beyond it Spark splits the cleaning projection into smaller ones.
    METHOD_LIMIT: "8000",
}
#: Bytes of packed export files that a task reads where it sorts whole rows, which take over ten times as much memory.
SORTED_BYTES = 32 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings (all are session-level and safe to repeat)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def compile_in_pieces(spark: SparkSession) -> None:
    """Lower Spark's limit for generated methods to what the JVM compiles. A lower limit set by the user stays."""
    if int(spark.conf.get(METHOD_LIMIT)) > int(RECOMMENDED_CONF[METHOD_LIMIT]):
        spark.conf.set(METHOD_LIMIT, RECOMMENDED_CONF[METHOD_LIMIT])


def read_in_pieces(spark: SparkSession) -> None:
    """Lower the bytes that a task reads to what it can sort without spilling. A lower limit set by the user stays."""
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > SORTED_BYTES:
        spark.conf.set(TASK_BYTES, str(SORTED_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a private folder is created and registered, so
    that tests and single-machine runs work; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tidybill-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
