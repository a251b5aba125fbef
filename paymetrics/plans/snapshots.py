"""A stored history of customers that grows by one snapshot at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymetrics.operators.history import TRACKED, customer_versions, snapshot_changes
from paymetrics.operators.staging import stage_customers
from paymetrics.sources.storage import path_exists

CHANGES = ", ".join(["customer_id string", "present boolean", *(f"{name} string" for name in TRACKED), "snapshot_date date"])


def read_customer_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every customer stored at ``path``; none before the first snapshot."""
    changes = spark.read.schema(CHANGES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], CHANGES)
    return customer_versions(changes)


def add_customer_snapshot(customers: DataFrame, day: dt.date, path: str) -> DataFrame:
    """Add the raw customer snapshot of ``day`` to the history at ``path`` and return the history.

    Snapshots are added in date order.  Only customers that changed are written, to the folder of their
    day.  They follow from the snapshot and earlier days alone, so adding it again, also after a
    failed run, leaves the same history.  After a corrected snapshot, add the later ones again.
    """
    spark = customers.sparkSession
    known = spark.read.schema(CHANGES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], CHANGES)
    changes = snapshot_changes(known.where(F.col("snapshot_date") < F.lit(day)), stage_customers(customers))
    changes.write.mode("overwrite").parquet(f"{path}/snapshot_date={day}")
    return read_customer_history(spark, path)
