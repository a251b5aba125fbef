"""What payments brought in and gave back: refunds, disputes and fees per payment and per merchant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymetrics.functions.money import to_major_units
from paymetrics.functions.text import clean_lower
from paymetrics.operators.audits import latest_rows
from paymetrics.operators.intermediate import SUCCEEDED

MONEY_SUM = "decimal(31,2)"
OPEN_DISPUTES = ("needs_response", "under_review")


def latest_payments(txn: DataFrame) -> DataFrame:
    """One row per payment at its highest version, with the columns that the reports here use."""
    return latest_rows(txn.select("transaction_id", "data_version", "record_last_updated", "merchant_id", "transaction_date", "currency", "status", "amount"), "transaction_id")


def _sum_where(amount: Column, condition: Column) -> Column:
    return F.sum(F.when(condition, amount)).cast(MONEY_SUM)


def with_returns(payments: DataFrame, refunds: DataFrame, disputes: DataFrame) -> DataFrame:
    """Payments with the amounts refunded, about to be refunded, lost in disputes and still disputed (0 if none).

    Copies of a refund or dispute carry its payment's id too, so grouping by both needs no other
    layout than the join by payment.
    """
    refund = refunds.select("transaction_id", "refund_id", "refund_amount", clean_lower("refund_status").alias("state"))
    dispute = disputes.select("transaction_id", "dispute_id", to_major_units("amount_minor", "currency").alias("amount"), clean_lower("dispute_status").alias("state"))
    refunded = refund.dropDuplicates(["transaction_id", "refund_id"]).groupBy("transaction_id").agg(
        _sum_where(F.col("refund_amount"), F.col("state") == "succeeded").alias("refunded_amount"),
        _sum_where(F.col("refund_amount"), F.col("state") == "pending").alias("pending_refund_amount"),
    )
    disputed = dispute.dropDuplicates(["transaction_id", "dispute_id"]).groupBy("transaction_id").agg(
        _sum_where(F.col("amount"), F.col("state") == "lost").alias("lost_amount"),
        _sum_where(F.col("amount"), F.col("state").isin(*OPEN_DISPUTES)).alias("open_dispute_amount"),
    )
    sums = ["refunded_amount", "pending_refund_amount", "lost_amount", "open_dispute_amount"]
    joined = payments.join(refunded, "transaction_id", "left").join(disputed, "transaction_id", "left")
    return joined.withColumns({name: F.coalesce(name, F.lit(0).cast(MONEY_SUM)) for name in sums})


def payment_exposure(payments: DataFrame, refunds: DataFrame, disputes: DataFrame) -> DataFrame:
    """What each payment kept, may still lose, and whether it gave back more than it brought in.

    ``payments`` holds one row per payment.  Only a successful payment brought anything in.
    """
    paid = F.when(F.col("status") == SUCCEEDED, F.col("amount")).otherwise(F.lit(0)).cast("decimal(21,2)")
    back = F.col("refunded_amount") + F.col("lost_amount")
    return with_returns(payments, refunds, disputes).withColumn("paid_amount", paid).select(
        "transaction_id", "merchant_id", "currency", "paid_amount", "refunded_amount", "pending_refund_amount", "lost_amount", "open_dispute_amount",
        (F.col("paid_amount") - back).cast(MONEY_SUM).alias("retained_amount"), (back > F.col("paid_amount")).alias("gave_back_too_much"),
    )


def merchant_net_proceeds(payments: DataFrame, refunds: DataFrame, disputes: DataFrame, merchants: DataFrame) -> DataFrame:
    """What merchants keep of each month's successful payments after refunds, lost disputes and fees.

    Refunds and disputes count in their payment's month and currency.  The fee is charged on the
    month's volume; it and the proceeds are null where the merchant or its fee is unknown.
    """
    keys = ["merchant_id", "month", "currency"]
    monthly = with_returns(payments.filter(F.col("status") == SUCCEEDED), refunds, disputes).withColumn("month", F.trunc("transaction_date", "month").cast("date")).groupBy(*keys).agg(
        F.sum("amount").cast(MONEY_SUM).alias("successful_volume"),
        F.sum("refunded_amount").cast(MONEY_SUM).alias("refunded_volume"),
        F.sum("lost_amount").cast(MONEY_SUM).alias("lost_dispute_volume"),
    )
    # Narrow enough for the product to keep all its decimals before it is rounded.
    fee = F.round(F.col("successful_volume").cast("decimal(27,2)") * F.col("processing_fee_pct").cast("decimal(10,9)"), 2).cast(MONEY_SUM)
    return monthly.join(merchants.select("merchant_id", "processing_fee_pct"), "merchant_id", "left").withColumn("processing_fee", fee).select(
        *keys, "successful_volume", "refunded_volume", "lost_dispute_volume", "processing_fee",
        (F.col("successful_volume") - F.col("refunded_volume") - F.col("lost_dispute_volume") - F.col("processing_fee")).cast(MONEY_SUM).alias("net_proceeds"),
    )
