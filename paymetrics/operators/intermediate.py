"""Intermediate models between staging and the marts.

Children (refunds, disputes) are reduced to one row per payment before any
mart joins them, so a payment with several refunds is never multiplied.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUCCEEDED = "succeeded"
DECLINED = "requires_payment_method"
CANCELED = "canceled"
REQUIRES_ACTION = "requires_action"
PROCESSING = "processing"



def zero_money() -> F.Column:
    """0.00 as a money decimal, for conditional sums that must not be null."""
    return F.lit(Decimal("0.00")).cast("decimal(21,2)")


def risk_bucket(risk_score) -> F.Column:
    """'low' < 0.2 <= 'medium' < 0.5 <= 'high' < 0.8 <= 'very_high' (also null)."""
    r = F.col(risk_score) if isinstance(risk_score, str) else risk_score
    return (
        F.when(r < 0.2, "low")
        .when(r < 0.5, "medium")
        .when(r < 0.8, "high")
        .otherwise("very_high")
    )


AUTHORIZATION_COLUMNS = [
    "transaction_id",
    "customer_id",
    "merchant_id",
    "payment_method_id",
    "transaction_created_at",
    "amount",
    "currency",
    "payment_method_type",
    "card_brand",
    "card_funding",
    "cardholder_present",
    "authorization_method",
    "mcc",
    "merchant_country",
    "issuer_country",
    "is_cross_border",
    "capture_method",
    "status",
    "failure_code",
    "risk_score",
    "processing_time_ms",
    "transaction_date",
]


def authorization_attempts(txn: DataFrame) -> DataFrame:
    """Attempts eligible for authorization analysis.

    Keeps rows with a status other than 'processing' (null status drops out);
    ``is_successful`` is 1 for 'succeeded' and ``is_failed`` its complement, so
    declines, cancellations, requires_action and unknown statuses all fail.
    """
    ok = (F.col("status") == SUCCEEDED).cast("long")
    return txn.filter(F.col("status") != PROCESSING).select(
        *AUTHORIZATION_COLUMNS,
        ok.alias("is_successful"),
        (F.lit(1).cast("long") - ok).alias("is_failed"),
        risk_bucket("risk_score").alias("risk_bucket"),
    )


def classified_failures(txn: DataFrame, reasons: DataFrame) -> DataFrame:
    """Declines joined to the decline-code lookup (unknown or null codes keep nulls).

    The lookup is a fixed handful of rows, so it is broadcast and the declines
    are never shuffled for this join.
    """
    declines = txn.filter(F.col("status") == DECLINED)
    return declines.join(F.broadcast(reasons), "failure_code", "left").select(
        "transaction_id",
        "merchant_id",
        "customer_id",
        "transaction_date",
        "transaction_created_at",
        "amount",
        "currency",
        "merchant_country",
        "issuer_country",
        "is_cross_border",
        "payment_method_type",
        "card_brand",
        "card_funding",
        "failure_code",
        "failure_category",
        "failure_recoverability",
        "recovery_action",
    )


def customer_daily(txn: DataFrame) -> DataFrame:
    """Per customer and UTC day: decisive attempts, successes and declines."""
    return (
        txn.filter(F.col("status").isin(SUCCEEDED, DECLINED))
        .groupBy("customer_id", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("daily_attempt_count"),
            F.count_if(F.col("status") == SUCCEEDED).alias("daily_success_count"),
            F.count_if(F.col("status") == DECLINED).alias("daily_failure_count"),
        )
    )


def refunds_by_transaction(refunds: DataFrame) -> DataFrame:
    """Per payment: refund rows of any status and their amount, to 2 places."""
    return refunds.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("refund_count"),
        F.round(F.sum("refund_amount"), 2).cast("decimal(31,2)").alias("refunded_amount"),
    )


def disputes_by_transaction(disputes: DataFrame) -> DataFrame:
    """Per payment: dispute count, first and latest time, lost count and flag.

    'lost' is compared exactly as delivered, so 'LOST' does not count.
    """
    lost = F.count_if(F.col("dispute_status") == "lost")
    return disputes.groupBy("transaction_id").agg(
        F.lit(1).cast("long").alias("has_dispute"),
        F.count(F.lit(1)).alias("dispute_count"),
        F.min("dispute_created_at").alias("first_dispute_at"),
        F.max("dispute_created_at").alias("latest_dispute_at"),
        lost.alias("lost_dispute_count"),
        (lost > 0).cast("long").alias("has_lost_dispute"),
    )
