"""Writes that fail leave the old table, and feeds without rows load nothing instead of failing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paymetrics.plans import jobs
from paymetrics.sources import storage
from paymetrics.sources.schemas import RAW_SCHEMAS
from rows import ns, table

DAYS = [dt.datetime(2025, 9, day, 10) for day in (1, 2, 3)]


def _failing(df, column):
    """The same rows, but reading them stops with an error after some were written."""
    return df.withColumn(column, F.when(F.rand() >= 0, F.raise_error(F.lit("cut off"))).otherwise(F.col(column)))


@pytest.mark.parametrize("partition_by", [None, ["day"]])
def test_failed_publish_keeps_the_old_mart(spark, scratch, partition_by):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "value long, day string")
    storage.publish(old, scratch, partition_by)
    with pytest.raises(Exception, match="cut off"):
        storage.publish(_failing(old, "value"), scratch, partition_by)
    assert sorted(storage.read_published(spark, scratch, old).collect()) == sorted(old.collect())
    new = spark.createDataFrame([(7, "b"), (8, "c")], "value long, day string")
    storage.publish(new, scratch, partition_by)
    assert sorted(storage.read_published(spark, scratch, old).collect()) == sorted(new.collect())
    storage.publish(new.limit(0), scratch, partition_by)
    assert storage.read_published(spark, scratch, old).count() == 0


def test_plain_files_are_replaced(spark, scratch):
    old = spark.createDataFrame([(1,), (2,)], "value long")
    old.write.parquet(scratch)
    storage.publish(old.limit(1), scratch)
    assert storage.read_published(spark, scratch, old).count() == 1


def test_empty_mart_can_be_read_without_a_schema(spark, scratch):
    storage.publish(spark.createDataFrame([], "value long"), scratch)
    assert spark.read.parquet(scratch).count() == 0


def test_failed_load_keeps_the_old_raw_table(spark, scratch):
    payments = table(spark, "transactions", *({"transaction_id": str(day.day), "transaction_created_at": ns(day)} for day in DAYS))
    customers = table(spark, "customers", {}, {"customer_id": "second"})
    for name, df, column in (("transactions", payments, "status"), ("customers", customers, "risk_level")):
        storage.load_full(df, scratch, name)
        with pytest.raises(Exception, match="cut off"):
            storage.load_full(_failing(df, column), scratch, name)
        assert sorted(storage.read_stored(spark, scratch, name).collect(), key=str) == sorted(df.collect(), key=str)
    storage.load_full(payments.where("transaction_id = '2'"), scratch, "transactions")
    assert [row.transaction_id for row in storage.read_stored(spark, scratch, "transactions").collect()] == ["2"]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", ["backfill_days", "daily_increment_load", "incremental_mart_refresh", "history_continuation_load", "streaming_daily_load", "daily_load_retry", "event_stream_ingest"])
def test_feeds_without_rows(spark, empty_tables, job):
    found = getattr(jobs, job)(spark, empty_tables)
    assert found.where("row_count > 0").count() == 0 if "row_count" in found.columns else found.count() == 0
