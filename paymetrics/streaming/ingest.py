"""Structured Streaming ingestion with exactly-once, restartable sinks.

* :func:`ingest_events` streams the lifecycle-event feed into event-date
  partitions through Spark's file sink, whose commit log makes every
  micro-batch land exactly once across restarts.
* :func:`stream_daily_load` streams payments into transaction-date
  partitions and keeps the daily monetization mart current: each micro-batch
  replaces only its own ``batch_id`` partitions (a replayed batch rewrites the
  same files), then the mart is recomputed for the dates the batch touched.

Both run until the available input is drained (``availableNow``), so a
scheduled run processes what arrived since the last checkpointed offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from paymetrics.functions.time import ns_to_date
from paymetrics.operators.marts import monetization_daily
from paymetrics.operators.staging import stage_refunds, stage_transactions
from paymetrics.sources.schemas import RAW_SCHEMAS
from paymetrics.sources.storage import path_exists

STREAMED_MONETIZATION_COLUMNS = [
    "metric_date",
    "currency",
    "total_transactions",
    "successful_transactions",
    "transaction_success_rate",
    "transaction_volume",
    "successful_payment_volume",
    "refund_volume",
]


#: Files in a micro-batch unless the caller says otherwise.
FILES_PER_TRIGGER = 256


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def read_feed_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """A raw feed as a stream with its declared schema.

    ``path`` is a folder of Parquet files, whatever its name, or a single file:
    the file source watches folders, so a file is read as its folder filtered
    to that file name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_folder(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def ingest_events(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Drain the event feed at ``source`` into ``output`` partitioned by event_date.

    Every delivered row is kept as delivered (repeats included) with
    ``event_date`` the UTC date of ``event_created_at``.  Restarting with the
    same checkpoint resumes after the last committed batch.  Returns the
    stored table (read through the sink's commit log).
    """
    stream = read_feed_stream(spark, source, "payment_events", max_files_per_trigger)
    dated = stream.withColumn("event_date", ns_to_date("event_created_at"))
    query = (
        dated.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = dated.schema
    return spark.read.schema(schema).parquet(output).select(*schema.fieldNames())


def _store_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    dated = batch.withColumn("transaction_date", ns_to_date("transaction_created_at")).withColumn(
        "batch_id", F.lit(batch_id).cast("long")
    )
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("transaction_date", "batch_id")
        .parquet(store)
    )


def _write_days(daily: DataFrame, mart: str) -> None:
    (
        daily.repartition("metric_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("metric_date")
        .parquet(mart)
    )


def read_streamed_payments(spark: SparkSession, store: str) -> DataFrame:
    """Payments stored by :func:`stream_daily_load`, with their partition columns."""
    schema = StructType(
        [
            *RAW_SCHEMAS["transactions"].fields,
            StructField("transaction_date", DateType(), True),
            StructField("batch_id", LongType(), True),
        ]
    )
    return spark.read.schema(schema).parquet(store)


def stream_daily_load(
    spark: SparkSession,
    source: str,
    refunds: DataFrame,
    store: str,
    mart: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream payments from ``source`` into daily partitions and refresh the mart.

    ``refunds`` are the raw refunds.  Each micro-batch is written under
    ``store/transaction_date=D/batch_id=N`` (replacing exactly that batch's
    partitions, so a replay after a failure never duplicates rows).  The
    monetization mart at ``mart`` is then recomputed from all stored
    payments for the dates in the batch only, replacing those date
    partitions.  After the stream drains, dates whose refunds have changed
    since they were computed are refreshed too.  Returns the mart's listed
    columns.
    """
    staged_refunds = stage_refunds(refunds)

    if not path_exists(spark, mart):  # so that both can be read before the first payment arrives
        nothing = spark.createDataFrame([], RAW_SCHEMAS["transactions"])
        _store_batch(nothing, 0, store)
        _write_days(monetization_daily(stage_transactions(nothing), staged_refunds), mart)

    def store_and_refresh(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch, batch_id, store)
        stored = read_streamed_payments(spark, store).filter(F.col("batch_id") == batch_id)
        refresh([r[0] for r in stored.select("transaction_date").distinct().collect()])

    def refresh(dates: list) -> None:
        if not dates:
            return
        stored = read_streamed_payments(spark, store).filter(F.col("transaction_date").isin(dates))
        payments = stage_transactions(stored.drop("transaction_date", "batch_id"))
        _write_days(monetization_daily(payments, staged_refunds), mart)

    stream = read_feed_stream(spark, source, "transactions", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(store_and_refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    refresh(_restated_dates(read_streamed_payments(spark, store), staged_refunds, read_monetization_mart(spark, mart)))
    return read_monetization_mart(spark, mart)


def _restated_dates(stored: DataFrame, refunds: DataFrame, mart: DataFrame) -> list:
    """Dates whose refund volume in the mart differs from that of the given refunds.

    Only payments with a refund are looked at; the result has one entry a day at most.
    """
    refunded = stage_transactions(stored.drop("transaction_date", "batch_id")).join(refunds, "transaction_id", "left_semi")
    now = monetization_daily(refunded, refunds).select(
        F.col("metric_date").alias("day"), F.col("currency").alias("money"), F.col("refund_volume").alias("volume")
    )
    same = F.col("metric_date").eqNullSafe(F.col("day")) & F.col("currency").eqNullSafe(F.col("money"))
    changed = mart.join(now, same, "left").filter(F.col("refund_volume") != F.coalesce("volume", F.lit(0)))
    return [r[0] for r in changed.select("metric_date").distinct().collect()]


def read_monetization_mart(spark: SparkSession, mart: str) -> DataFrame:
    """The streamed monetization mart's listed columns."""
    return (
        spark.read.schema(
            "currency string, total_transactions bigint, successful_transactions bigint, "
            "requires_payment_method_transactions bigint, requires_action_transactions bigint, "
            "canceled_transactions bigint, processing_transactions bigint, "
            "transaction_success_rate double, transaction_volume decimal(31,2), "
            "successful_payment_volume decimal(31,2), requires_payment_method_volume decimal(31,2), "
            "requires_action_volume decimal(31,2), canceled_payment_volume decimal(31,2), "
            "processing_payment_volume decimal(31,2), refund_volume decimal(31,2), metric_date date"
        )
        .parquet(mart)
        .select(*STREAMED_MONETIZATION_COLUMNS)
    )
