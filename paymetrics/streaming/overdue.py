"""Alerts for payments that stay without a final outcome, from the live event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymetrics.functions.time import NS_PER_SECOND
from paymetrics.sources.storage import path_exists

from .ingest import FILES_PER_TRIGGER, read_feed_stream

CREATED = "payment_intent.created"
FINAL = ("payment_intent.succeeded", "payment_intent.payment_failed", "payment_intent.canceled")

ALERTS = "transaction_id string, created_at bigint, deadline_at bigint, last_event_type string"
OPEN = "transaction_id string, event_type string, at bigint"


def _with_creation(events: DataFrame) -> DataFrame:
    created = events.where(F.col("event_type") == CREATED).groupBy("transaction_id").agg(F.min("at").alias("created_at"))
    return events.join(created, "transaction_id", "left")


def overdue(events: DataFrame, latest: int, allowed: int, delay: int) -> DataFrame:
    """The payments in ``events`` (transaction_id, event_type, at) that had no final event ``allowed`` after creation.

    A payment is judged once ``latest`` is ``delay`` past its deadline.  All times are nanoseconds.
    """
    deadline = F.col("created_at") + allowed
    judged = _with_creation(events).where((F.col("at") <= deadline) & (deadline + delay <= latest))
    return (
        judged.groupBy("transaction_id", "created_at")
        .agg(F.max(F.struct("at", "event_type")).alias("last"), F.max(F.col("event_type").isin(*FINAL)).alias("settled"))
        .where(~F.col("settled"))
        .select("transaction_id", "created_at", deadline.alias("deadline_at"), F.col("last.event_type").alias("last_event_type"))
    )


def watch_overdue_payments(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    allowed: dt.timedelta = dt.timedelta(hours=24),
    delay: dt.timedelta = dt.timedelta(hours=48),
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Drain the event feed and return every alert given so far, one per overdue payment.

    Events recorded more than ``delay`` after they happened are ignored.  Each micro-batch gives its alerts
    under ``store/alerts/batch_id=N`` and keeps the events of payments that aren't judged yet in one of two
    folders in turn, so a batch that is repeated after a failure finds what it found before and replaces its
    own output.  Judged payments are forgotten: the kept events span ``allowed`` plus ``delay``.  The feed
    may be out of order within a batch, and by ``delay`` between batches.
    """
    allowed_ns, delay_ns = (int(span.total_seconds()) * NS_PER_SECOND for span in (allowed, delay))

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = lambda number: session.read.schema(OPEN).parquet(f"{store}/open/{number % 2}")
        happened = F.col("event_created_at").alias("at")
        late = F.coalesce(F.col("record_created_at") - F.col("event_created_at") > delay_ns, F.lit(False))
        counted = batch.where(~late)
        events = counted.where(F.col("event_type").startswith("payment_intent.")).select(
            F.col("object_id").alias("transaction_id"), "event_type", happened
        )
        # Any event moves the clock; its row has no payment.
        clock = counted.agg(F.max("event_created_at").alias("at")).where("at is not null").select(
            F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("string").alias("event_type"), "at"
        )
        if batch_id:
            before = stored(batch_id - 1)
            since = before.agg(F.max("at")).first()[0]
            if since is not None:
                undecided = F.coalesce("created_at", "at") + allowed_ns + delay_ns > since
                before = _with_creation(before).where(undecided).select("transaction_id", "event_type", "at")
                events = events.where(F.col("at") + allowed_ns + delay_ns > since)  # else a repeat of a judged payment's
            events = events.unionByName(before)
        events.unionByName(clock).distinct().write.mode("overwrite").parquet(f"{store}/open/{batch_id % 2}")

        kept = stored(batch_id)
        latest = kept.agg(F.max("at")).first()[0]
        alerts = overdue(kept, latest if latest is not None else 0, allowed_ns, delay_ns)
        if batch_id:
            given = session.read.schema(f"{ALERTS}, batch_id bigint").parquet(f"{store}/alerts").where(F.col("batch_id") < batch_id)
            alerts = alerts.join(given, "transaction_id", "left_anti")
        alerts.write.mode("overwrite").parquet(f"{store}/alerts/batch_id={batch_id}")

    stream = read_feed_stream(spark, source, "payment_events", max_files_per_trigger)
    query = stream.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if not path_exists(spark, f"{store}/alerts"):  # the feed has no file yet
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{store}/alerts").select("transaction_id", "created_at", "deadline_at", "last_event_type")
