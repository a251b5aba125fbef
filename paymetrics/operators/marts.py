"""The five KPI marts.

Each mart is one grouped aggregation over staged or intermediate rows.
Partial (map-side) aggregation runs before every shuffle, so a merchant or
customer holding a large share of payments costs no more than its own rows
in the scan; joins to children use pre-aggregated, one-row-per-payment
tables, and merchant attributes are joined only after grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymetrics.functions import pct_divide_first, pct_times_first
from paymetrics.functions.money import with_money_share_pct
from paymetrics.operators.intermediate import (
    CANCELED,
    DECLINED,
    PROCESSING,
    REQUIRES_ACTION,
    SUCCEEDED,
    refunds_by_transaction,
    zero_money,
)
from paymetrics.sources.lookup import RECOVERABLE

MONEY_SUM = "decimal(31,2)"


def _sum_if(cond, value="amount"):
    return F.sum(F.when(cond, F.col(value)).otherwise(zero_money()))


# --------------------------------------------------------------------------- MA1

CARD_AUTH_GRAIN = ["transaction_date", "merchant_country", "payment_method_type", "card_brand", "currency"]


def card_auth_rates_daily(attempts: DataFrame) -> DataFrame:
    """Card authorization attempts, successes, failures, rate and volume per day.

    Grain: date, merchant country (the payment's snapshot), method type, brand
    and currency.  The rate multiplies first: 23 of 160 is 14.38.
    """
    successful = F.sum("is_successful")
    eligible = F.count(F.lit(1))
    return (
        attempts.filter(F.col("payment_method_type") == "card")
        .groupBy(*CARD_AUTH_GRAIN)
        .agg(
            eligible.alias("eligible_transactions"),
            successful.alias("successful_transactions"),
            F.sum("is_failed").alias("failed_transactions"),
            F.sum("amount").cast(MONEY_SUM).alias("total_payment_volume"),
            _sum_if(F.col("is_successful") == 1).cast(MONEY_SUM).alias("successful_payment_volume"),
        )
        .select(
            *CARD_AUTH_GRAIN,
            "eligible_transactions",
            "successful_transactions",
            "failed_transactions",
            pct_times_first("successful_transactions", "eligible_transactions").alias(
                "authorization_rate"
            ),
            "total_payment_volume",
            "successful_payment_volume",
        )
    )


# --------------------------------------------------------------------------- MA2

FAILURE_GRAIN = [
    "transaction_date",
    "merchant_country",
    "payment_method_type",
    "card_brand",
    "card_funding",
    "currency",
    "failure_code",
    "failure_category",
    "failure_recoverability",
]


def failure_opportunity(failures: DataFrame, per_currency: bool = False) -> DataFrame:
    """Failed and recoverable value per daily decline segment, with Pareto shares.

    Shares divide by the total failed value of the day (all currencies
    together, the default) or, with ``per_currency``, of the day and
    currency.  The running sum orders by failed value descending, ties broken
    by the remaining grain columns ascending with nulls first, so the result
    is repeatable.  Both windows share one partitioning (one exchange); a
    partition holds one day's segments, already aggregated.
    """
    recoverable = F.col("failure_recoverability").isin(*RECOVERABLE)
    segments = failures.groupBy(*FAILURE_GRAIN).agg(
        F.count(F.lit(1)).alias("failed_transaction_count"),
        F.sum("amount").cast(MONEY_SUM).alias("failed_payment_value"),
        F.count_if(recoverable).alias("recoverable_transaction_count"),
        _sum_if(recoverable).cast(MONEY_SUM).alias("recoverable_payment_value"),
    )
    part = ["transaction_date", "currency"] if per_currency else ["transaction_date"]
    ties = [c for c in FAILURE_GRAIN if c not in part]
    day = Window.partitionBy(*part)
    running = day.orderBy(
        F.col("failed_payment_value").desc(), *[F.col(c).asc_nulls_first() for c in ties]
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    framed = segments.select(
        *FAILURE_GRAIN,
        "failed_transaction_count",
        "failed_payment_value",
        "recoverable_transaction_count",
        "recoverable_payment_value",
        F.sum("failed_payment_value").over(day).alias("__day_total"),
        F.sum("failed_payment_value").over(running).alias("__running"),
    )
    framed = with_money_share_pct(framed, "recoverable_failure_pct", "recoverable_payment_value", "failed_payment_value")
    framed = with_money_share_pct(framed, "failed_value_share_of_day", "failed_payment_value", "__day_total")
    framed = with_money_share_pct(framed, "cumulative_failed_value_share_of_day", "__running", "__day_total")
    return framed.drop("__day_total", "__running")


# --------------------------------------------------------------------------- MA3


def customer_payment_health(
    daily: DataFrame, window_days: int = 30, repeat_threshold: int = 2
) -> DataFrame:
    """Trailing calendar-day counts per customer and active day, with flags.

    The frame is a range of calendar days (``unix_date``), not of rows, and
    only days with an attempt get a row.  Input is one row per customer-day,
    so a window partition holds at most one row per calendar day.
    """
    frame = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-(window_days - 1), 0)
    )
    attempts = F.sum("daily_attempt_count").over(frame)
    successes = F.sum("daily_success_count").over(frame)
    failures = F.sum("daily_failure_count").over(frame)
    return daily.select(
        "customer_id",
        "transaction_date",
        F.col("daily_failure_count").alias("failure_count"),
        F.col("daily_success_count").alias("successful_payment_count"),
        attempts.alias("rolling_30d_attempt_count"),
        successes.alias("rolling_30d_success_count"),
        failures.alias("rolling_30d_failure_count"),
    ).select(
        "*",
        (F.col("rolling_30d_failure_count") >= repeat_threshold).alias("is_repeat_failure_customer"),
        (
            (F.col("rolling_30d_attempt_count") > 0) & (F.col("rolling_30d_success_count") == 0)
        ).alias("no_recent_success_flag"),
    )


# --------------------------------------------------------------------------- MA4

MERCHANT_ATTRIBUTES = [
    "merchant_name_token",
    "mcc",
    "merchant_category",
    "merchant_country",
    "merchant_tier",
    "risk_category",
    "settlement_currency",
    "account_status",
    "onboarding_date",
]

MERCHANT_HEALTH_COLUMNS = [
    "metric_date",
    "merchant_id",
    *MERCHANT_ATTRIBUTES,
    "currency",
    "total_transactions",
    "eligible_payment_attempts",
    "successful_transactions",
    "failed_transactions",
    "canceled_transactions",
    "requires_action_transactions",
    "processing_transactions",
    "attempted_payment_value",
    "successful_payment_value",
    "failed_payment_value",
    "refunded_transactions",
    "disputed_transactions",
    "lost_dispute_transactions",
    "merchant_authorization_rate_pct",
    "merchant_refund_rate_pct",
    "merchant_dispute_rate_pct",
    "merchant_lost_dispute_rate_pct",
]


def payment_exposure(refunds: DataFrame, disputes: DataFrame) -> DataFrame:
    """One row per payment with any refund or dispute: has_refund, has_dispute, has_lost_dispute.

    Refund rows of any status count; a dispute is lost only when its status is
    exactly 'lost'.  Both children are unioned and reduced in one aggregation.
    """
    r = refunds.select(
        "transaction_id",
        F.lit(True).alias("has_refund"),
        F.lit(False).alias("has_dispute"),
        F.lit(False).alias("has_lost_dispute"),
    )
    d = disputes.select(
        "transaction_id",
        F.lit(False).alias("has_refund"),
        F.lit(True).alias("has_dispute"),
        F.coalesce(F.col("dispute_status") == "lost", F.lit(False)).alias("has_lost_dispute"),
    )
    return (
        r.unionByName(d)
        .groupBy("transaction_id")
        .agg(
            F.bool_or("has_refund").alias("has_refund"),
            F.bool_or("has_dispute").alias("has_dispute"),
            F.bool_or("has_lost_dispute").alias("has_lost_dispute"),
        )
    )


def merchant_health_counts(txn: DataFrame, exposure: DataFrame) -> DataFrame:
    """Merchant health counts and values per (metric_date, merchant_id, currency)."""
    status = F.col("status")
    ok = status == SUCCEEDED
    declined = status == DECLINED
    flagged = txn.join(exposure, "transaction_id", "left")
    return flagged.groupBy(
        F.col("transaction_date").alias("metric_date"), "merchant_id", "currency"
    ).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(ok).alias("successful_transactions"),
        F.count_if(declined).alias("failed_transactions"),
        F.count_if(status == CANCELED).alias("canceled_transactions"),
        F.count_if(status == REQUIRES_ACTION).alias("requires_action_transactions"),
        F.count_if(status == PROCESSING).alias("processing_transactions"),
        _sum_if(ok | declined).cast(MONEY_SUM).alias("attempted_payment_value"),
        _sum_if(ok).cast(MONEY_SUM).alias("successful_payment_value"),
        _sum_if(declined).cast(MONEY_SUM).alias("failed_payment_value"),
        F.count_if(ok & F.col("has_refund")).alias("refunded_transactions"),
        F.count_if(ok & F.col("has_dispute")).alias("disputed_transactions"),
        F.count_if(ok & F.col("has_lost_dispute")).alias("lost_dispute_transactions"),
    )


def merchant_health(
    txn: DataFrame, refunds: DataFrame, disputes: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Daily merchant health per currency with current merchant attributes.

    Every staged row counts (null status and repeats included).  Refund and
    dispute exposure counts successful payments with at least one such record.
    Rates divide first (23 of 160 is 14.37) and are null on a zero denominator.
    Attributes are the merchant's current ones, null for unknown merchants;
    they are joined after grouping, so the join sees one row per
    merchant-day-currency and the hot merchant no longer dominates a partition.
    """
    counts = merchant_health_counts(txn, payment_exposure(refunds, disputes))
    attrs = merchants.select("merchant_id", *MERCHANT_ATTRIBUTES)
    successful = F.col("successful_transactions")
    return (
        counts.withColumn(
            "eligible_payment_attempts", successful + F.col("failed_transactions")
        )
        .join(attrs, "merchant_id", "left")
        .select(
            *[c for c in MERCHANT_HEALTH_COLUMNS if not c.endswith("_rate_pct")],
            pct_divide_first("successful_transactions", "eligible_payment_attempts").alias(
                "merchant_authorization_rate_pct"
            ),
            pct_divide_first("refunded_transactions", successful).alias("merchant_refund_rate_pct"),
            pct_divide_first("disputed_transactions", successful).alias("merchant_dispute_rate_pct"),
            pct_divide_first("lost_dispute_transactions", successful).alias(
                "merchant_lost_dispute_rate_pct"
            ),
        )
    )


# --------------------------------------------------------------------------- MA5

STATUS_COLUMNS = [
    (SUCCEEDED, "successful_transactions", "successful_payment_volume"),
    (DECLINED, "requires_payment_method_transactions", "requires_payment_method_volume"),
    (REQUIRES_ACTION, "requires_action_transactions", "requires_action_volume"),
    (CANCELED, "canceled_transactions", "canceled_payment_volume"),
    (PROCESSING, "processing_transactions", "processing_payment_volume"),
]


def monetization_daily(txn: DataFrame, refunds: DataFrame) -> DataFrame:
    """Counts and volumes per status, success rate and refund volume per day and currency.

    Refunds are reduced to one row per payment and land on the *payment's*
    date and currency, so a late refund restates an old day.  The success
    rate divides by all rows (null status included) and is unrounded.
    """
    per_payment = refunds_by_transaction(refunds).select("transaction_id", "refunded_amount")
    enriched = txn.join(per_payment, "transaction_id", "left")
    status = F.col("status")
    counts = [F.count_if(status == s).alias(c) for s, c, _ in STATUS_COLUMNS]
    volumes = [F.round(_sum_if(status == s), 2).cast(MONEY_SUM).alias(v) for s, _, v in STATUS_COLUMNS]
    daily = enriched.groupBy(F.col("transaction_date").alias("metric_date"), "currency").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        *counts,
        F.round(F.sum("amount"), 2).cast(MONEY_SUM).alias("transaction_volume"),
        *volumes,
        F.sum(F.coalesce(F.col("refunded_amount"), zero_money())).cast(MONEY_SUM).alias("refund_volume"),
    )
    return daily.select(
        "metric_date",
        "currency",
        "total_transactions",
        *[c for _, c, _ in STATUS_COLUMNS],
        F.try_divide(
            F.col("successful_transactions").cast("double"), F.col("total_transactions").cast("double")
        ).alias("transaction_success_rate"),
        "transaction_volume",
        *[v for _, _, v in STATUS_COLUMNS],
        "refund_volume",
    )
