"""Spark session settings suited to the jobs in this package.

The jobs never need a special session, but these settings matter at scale:
adaptive execution (runtime broadcast decisions from measured sizes, skewed
partition splitting, partition coalescing) and a UTC session zone so that
zoned timestamps print the same everywhere.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "viewsmith", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep their stores, checkpoints and written tables:
    ``spark.checkpoint.dir``, or what ``SparkContext.setCheckpointDir`` was given.
    There is no default, since a folder on one machine is not visible to the others."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return root.rstrip("/")


def default_partitions(spark: SparkSession) -> int:
    """Number of partitions to use for explicit range repartitioning."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except Exception:
        return max(1, os.cpu_count() or 1)
