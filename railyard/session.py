"""Spark session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written for: AQE re-plans joins and
# coalesces shuffle partitions at run time, skew handling splits hot keys
# (the hub station holds a large share of all rows), and timestamps are read
# as zone-less values so results never depend on the session zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are sized at run time from this target, so one
    # setting of spark.sql.shuffle.partitions (high, e.g. 4x the cores) serves
    # small and very large inputs alike.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Small filtered sides (e.g. one station's plans) are broadcast only when
    # their measured size at run time is under the threshold.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Selective plan-side filters can prune the stop-record scan at run time.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "railyard", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Streaming checkpoints, serving tables written by jobs and lineage cuts go
    below this folder, so that lost executors or a restarted driver find them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor and the driver can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/railyard/{name}-{uuid.uuid4().hex[:12]}"
