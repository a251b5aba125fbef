"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on.

    All times are UTC instants, so the session time zone must be UTC for
    timestamps to print and compare as UTC.  Adaptive execution re-plans joins
    and coalesces shuffle partitions from runtime sizes, and its skew-join
    handling splits partitions of a hot merchant or customer.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store tables (raw store, published marts, streaming checkpoints)
    write below it, so every executor sees the same files.  It must be set by
    the cluster (or by a test); there is no machine-local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that store tables"
        )
    return str(path).rstrip("/")


def with_checkpoints(spark: SparkSession) -> SparkSession:
    """The session with a checkpoint folder: the one already set, or else the shared one."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
