"""Refund volume per payment day from two live feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymetrics.operators.marts import MONEY_SUM
from paymetrics.operators.staging import stage_refunds, stage_transactions
from paymetrics.sources.storage import path_exists

from .ingest import FILES_PER_TRIGGER, read_feed_stream

TOTALS = f"metric_date date, currency string, matched_refunds bigint, refund_volume {MONEY_SUM}"


def _on_time(rows: DataFrame, created: str, delay: dt.timedelta) -> DataFrame:
    arrived = F.col("record_created_at")
    return rows.where(arrived.isNull() | (arrived <= F.col(created) + F.lit(delay))).withWatermark(created, f"{delay.total_seconds():.0f} seconds")


def stream_refund_volume(
    spark: SparkSession,
    payments: str,
    refunds: str,
    totals: str,
    checkpoint: str,
    window: dt.timedelta = dt.timedelta(days=30),
    delay: dt.timedelta = dt.timedelta(days=45),
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Drain both feeds and return the refunds matched so far, per day and currency of their payment.

    A refund matches a payment made at most ``window`` before it, whichever row came first; every
    delivered pair counts.  Rows recorded more than ``delay`` after their creation are ignored.  Spark
    forgets a row once the watermark says that no partner can follow, so the state holds ``window`` plus
    ``delay`` at most.  Very busy feeds keep it on disk with Spark's RocksDB state store.

    Each micro-batch writes its own totals to ``totals/batch_id=N``; a repeated batch replaces them.
    """
    paid = _on_time(stage_transactions(read_feed_stream(spark, payments, "transactions", max_files_per_trigger)), "transaction_created_at", delay)
    returned = _on_time(stage_refunds(read_feed_stream(spark, refunds, "refunds", max_files_per_trigger)), "refund_created_at", delay)
    paid = paid.select("transaction_id", "transaction_created_at", F.col("transaction_date").alias("metric_date"), "currency")
    returned = returned.select(F.col("transaction_id").alias("refunded_id"), "refund_created_at", "refund_amount")
    in_time = F.col("refund_created_at").between(F.col("transaction_created_at"), F.col("transaction_created_at") + F.lit(window))
    matched = paid.join(returned, (F.col("transaction_id") == F.col("refunded_id")) & in_time)

    def add(batch: DataFrame, batch_id: int) -> None:
        daily = batch.groupBy("metric_date", "currency").agg(
            F.count(F.lit(1)).alias("matched_refunds"), F.sum("refund_amount").cast(MONEY_SUM).alias("refund_volume")
        )
        daily.repartition(1).write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")

    query = matched.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if not path_exists(spark, totals):  # neither feed has a file yet
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(totals).groupBy("metric_date", "currency").agg(
        F.sum("matched_refunds").alias("matched_refunds"), F.sum("refund_volume").cast(MONEY_SUM).alias("refund_volume")
    )
