"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per file split.
PARTITION_BYTES = 256 * 1024 * 1024

CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, minimum: int = 8) -> int:
    """Initial shuffle partitions for an input of ``input_bytes`` (adaptive execution coalesces them)."""
    return max(minimum, -(-int(input_bytes) // PARTITION_BYTES))


def build_session(master: str | None = None, app_name: str = "trafficlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and a UTC session time zone.

    On a cluster pass ``shuffle_partitions=shuffle_partitions_for(bytes of
    traffic_events)``: adaptive execution coalesces small partitions and
    splits skewed ones, but never raises the initial count.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in CLUSTER_DEFAULTS.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set by the configuration (a folder every
    executor can reach, such as HDFS or object storage); jobs that cut
    lineage or keep streaming state write below it. In local mode, where
    the local disk is shared by definition, a fresh folder is created when
    the setting is unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        import tempfile

        root = tempfile.mkdtemp(prefix="trafficlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where a job reads the same derived table several times (session
    facts in attribution and cohort jobs): later reads scan the checkpoint
    files instead of recomputing the table, and a lost executor never
    forces recomputation from the raw events.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
