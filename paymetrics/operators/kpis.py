"""Dashboard queries over the marts.

Rates are recomputed from summed counts, never averaged; each rate shows its
denominator; money is never added across currencies; null rates stay null.
Every report accepts an inclusive date range and a currency filter, applied
to the mart rows first (they reach the scan when the mart is stored).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymetrics.functions import exact_pct, pct_divide_first, pct_times_first


def restrict(
    df: DataFrame,
    date_column: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    currencies: Iterable[str] | None = None,
    **equals: Iterable[str] | None,
) -> DataFrame:
    """Keep rows with ``start <= date <= end`` and, when given, listed values.

    ``currencies`` filters the ``currency`` column; keyword filters such as
    ``merchant_tier=["growth"]`` filter their own column.
    """
    if start is not None:
        df = df.filter(F.col(date_column) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(date_column) <= F.lit(end))
    if currencies is not None:
        df = df.filter(F.col("currency").isin(list(currencies)))
    for column, values in equals.items():
        if values is not None:
            df = df.filter(F.col(column).isin(list(values)))
    return df


def _share(a: str, b: str) -> Column:
    return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


# --------------------------------------------------------------------------- monetization


STATUS_COUNTS = [
    "successful_transactions",
    "requires_payment_method_transactions",
    "requires_action_transactions",
    "canceled_transactions",
    "processing_transactions",
]


def payment_overview(monetization: DataFrame) -> DataFrame:
    """Per currency: attempts, status mix, success rate, successful and refund volume."""
    return monetization.groupBy("currency").agg(
        F.sum("total_transactions").alias("total_transactions"),
        *[F.sum(c).alias(c) for c in STATUS_COUNTS],
        F.sum("successful_payment_volume").alias("successful_payment_volume"),
        F.sum("refund_volume").alias("refund_volume"),
    ).select(
        "currency",
        "total_transactions",
        "successful_transactions",
        "requires_payment_method_transactions",
        "requires_action_transactions",
        "canceled_transactions",
        "processing_transactions",
        _share("successful_transactions", "total_transactions").alias("transaction_success_rate"),
        F.col("successful_payment_volume").cast("decimal(38,2)").alias("successful_payment_volume"),
        F.col("refund_volume").cast("decimal(38,2)").alias("refund_volume"),
    )


def payment_trend_daily(monetization: DataFrame) -> DataFrame:
    """Per day across currencies: attempts, successes and success rate (no money)."""
    return (
        monetization.groupBy("metric_date")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("successful_transactions").alias("successful_transactions"),
        )
        .withColumn(
            "transaction_success_rate", _share("successful_transactions", "total_transactions")
        )
    )


# --------------------------------------------------------------------------- authorization


def authorization_by(df: DataFrame, dimension: str, from_fact: bool = False) -> DataFrame:
    """Authorization rate by one dimension, with its denominator.

    From the card mart (``from_fact=False``) eligible and successful counts
    are summed; from the fact table each row is one eligible attempt.
    """
    if from_fact:
        grouped = df.groupBy(dimension).agg(
            F.count(F.lit(1)).alias("eligible_transactions"),
            F.sum("is_successful").alias("successful_transactions"),
        )
    else:
        grouped = df.groupBy(dimension).agg(
            F.sum("eligible_transactions").alias("eligible_transactions"),
            F.sum("successful_transactions").alias("successful_transactions"),
        )
    return grouped.select(
        dimension,
        "eligible_transactions",
        "successful_transactions",
        pct_times_first("successful_transactions", "eligible_transactions").alias("authorization_rate"),
    )


# --------------------------------------------------------------------------- failures


def failure_code_ranking(failure_opportunity: DataFrame, k: int, reasons: DataFrame) -> DataFrame:
    """Top ``k`` decline codes by failed value per currency, with Pareto share.

    Codes are ranked within their currency by failed value descending, ties
    by code ascending with nulls first; the cumulative share runs over ranks
    and divides by the currency's total over all codes.  A currency holds
    one row per code, so its window is small; the rank filter lets Spark
    keep only the top rows per partition before the window's shuffle.
    """
    per_code = failure_opportunity.groupBy("currency", "failure_code").agg(
        F.sum("failed_transaction_count").alias("failed_transaction_count"),
        F.sum("failed_payment_value").cast("decimal(38,2)").alias("failed_payment_value"),
        F.sum("recoverable_payment_value").cast("decimal(38,2)").alias("recoverable_payment_value"),
    )
    recover = F.broadcast(reasons.select("failure_code", "failure_recoverability"))
    by_value = Window.partitionBy("currency").orderBy(
        F.col("failed_payment_value").desc(), F.col("failure_code").asc_nulls_first()
    )
    running = by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("failed_payment_value").over(Window.partitionBy("currency"))
    ranked = per_code.select(
        "*",
        F.row_number().over(by_value).alias("rank"),
        exact_pct(F.sum("failed_payment_value").over(running), total).alias("cumulative_share_pct"),
    )
    return (
        ranked.filter(F.col("rank") <= k)
        .join(recover, "failure_code", "left")
        .select(
            "currency",
            "failure_code",
            "rank",
            "failed_transaction_count",
            "failed_payment_value",
            "recoverable_payment_value",
            "failure_recoverability",
            "cumulative_share_pct",
        )
    )


# --------------------------------------------------------------------------- merchants


def merchant_failed_value_top(merchant_health: DataFrame, k: int) -> DataFrame:
    """Top ``k`` merchants by failed payment value per currency (ties by merchant id).

    The filter on the rank lets Spark keep only the top ``k`` rows per
    currency in each task before the window's shuffle.
    """
    per_merchant = merchant_health.groupBy("currency", "merchant_id").agg(
        F.max("merchant_tier").alias("merchant_tier"),
        F.sum("failed_payment_value").cast("decimal(38,2)").alias("failed_payment_value"),
        F.sum("failed_transactions").alias("failed_transactions"),
    )
    order = Window.partitionBy("currency").orderBy(
        F.col("failed_payment_value").desc(), F.col("merchant_id").asc_nulls_first()
    )
    return (
        per_merchant.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("currency", "rank", "merchant_id", "merchant_tier", "failed_payment_value", "failed_transactions")
    )


def merchant_auth_rate_histogram(merchant_health: DataFrame) -> DataFrame:
    """Merchants per ten-point authorization-rate bucket (100 falls in bucket 90).

    Each merchant's rate pools all its rows and currencies; merchants with no
    eligible attempt are left out.
    """
    per_merchant = merchant_health.groupBy("merchant_id").agg(
        F.sum("successful_transactions").alias("s"), F.sum("eligible_payment_attempts").alias("e")
    ).filter(F.col("e") > 0)
    rate = F.col("s").cast("double") * F.lit(100.0) / F.col("e").cast("double")
    bucket = F.least(F.floor(rate / F.lit(10.0)) * 10, F.lit(90)).cast("int")
    return per_merchant.groupBy(bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("merchant_count")
    )


def refund_rate_by_category(merchant_health: DataFrame) -> DataFrame:
    """Refunded share of successful payments by merchant category."""
    return (
        merchant_health.groupBy("merchant_category")
        .agg(
            F.sum("successful_transactions").alias("successful_transactions"),
            F.sum("refunded_transactions").alias("refunded_transactions"),
        )
        .withColumn(
            "refund_rate_pct", pct_times_first("refunded_transactions", "successful_transactions")
        )
    )


def dispute_rate_by_tier(merchant_health: DataFrame) -> DataFrame:
    """Disputed and lost-dispute shares of successful payments by merchant tier."""
    return (
        merchant_health.groupBy("merchant_tier")
        .agg(
            F.sum("successful_transactions").alias("successful_transactions"),
            F.sum("disputed_transactions").alias("disputed_transactions"),
            F.sum("lost_dispute_transactions").alias("lost_dispute_transactions"),
        )
        .select(
            "*",
            pct_times_first("disputed_transactions", "successful_transactions").alias("dispute_rate_pct"),
            pct_times_first("lost_dispute_transactions", "successful_transactions").alias(
                "lost_dispute_rate_pct"
            ),
        )
    )


# --------------------------------------------------------------------------- customers


def customer_friction_daily(customer_health: DataFrame) -> DataFrame:
    """Per day: active customers, repeat failers, customers without recent success, shares."""
    return (
        customer_health.groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if("is_repeat_failure_customer").alias("repeat_failure_customers"),
            F.count_if("no_recent_success_flag").alias("no_recent_success_customers"),
        )
        .select(
            "*",
            _share("repeat_failure_customers", "customers").alias("repeat_failure_share"),
            _share("no_recent_success_customers", "customers").alias("no_recent_success_share"),
        )
    )


def customer_friction_by_segment(customer_health: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer-days flagged as repeat failers or without recent success, by segment.

    Customer-days are first reduced per customer (counts of days and flags),
    so the join to the customer dimension sees one row per customer.
    """
    per_customer = customer_health.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("is_repeat_failure_customer").alias("repeat"),
        F.count_if("no_recent_success_flag").alias("no_success"),
    )
    return (
        per_customer.join(customers.select("customer_id", "customer_segment"), "customer_id", "left")
        .groupBy("customer_segment")
        .agg(
            F.sum("days").alias("customer_days"),
            F.sum("repeat").alias("repeat_failure_days"),
            F.sum("no_success").alias("no_recent_success_days"),
        )
        .select(
            "*",
            _share("repeat_failure_days", "customer_days").alias("repeat_failure_share"),
            _share("no_recent_success_days", "customer_days").alias("no_recent_success_share"),
        )
    )


def rolling_failure_distribution(customer_health: DataFrame) -> DataFrame:
    """Customer-days per trailing 30-day failure count."""
    return customer_health.groupBy("rolling_30d_failure_count").agg(
        F.count(F.lit(1)).alias("customer_days")
    )


def rolling_success_trend(customer_health: DataFrame) -> DataFrame:
    """Per day: summed trailing attempts and successes of active customers, and their ratio."""
    return (
        customer_health.groupBy("transaction_date")
        .agg(
            F.sum("rolling_30d_attempt_count").alias("rolling_attempts"),
            F.sum("rolling_30d_success_count").alias("rolling_successes"),
        )
        .withColumn("rolling_success_rate", _share("rolling_successes", "rolling_attempts"))
    )


__all__ = [
    "authorization_by",
    "failure_recoverability_mix",
    "merchant_scorecard",
    "payment_method_mix_daily",
    "payment_status_mix_daily",
    "customer_friction_by_segment",
    "customer_friction_daily",
    "dispute_rate_by_tier",
    "failure_code_ranking",
    "merchant_auth_rate_histogram",
    "merchant_failed_value_top",
    "payment_overview",
    "payment_trend_daily",
    "refund_rate_by_category",
    "restrict",
    "rolling_failure_distribution",
    "rolling_success_trend",
]


# --------------------------------------------------------------------------- dashboard extras

STATUS_SHARES = [
    ("successful_transactions", "successful_share"),
    ("requires_payment_method_transactions", "requires_payment_method_share"),
    ("requires_action_transactions", "requires_action_share"),
    ("canceled_transactions", "canceled_share"),
    ("processing_transactions", "processing_share"),
]


def payment_status_mix_daily(monetization: DataFrame) -> DataFrame:
    """Per day across currencies: attempts per status and each status's share of all attempts.

    Only counts are added across currencies.  Rows with a null or unknown
    status count in the total but in no status, so shares may sum below 1.
    """
    grouped = monetization.groupBy("metric_date").agg(
        F.sum("total_transactions").alias("total_transactions"),
        *[F.sum(c).alias(c) for c, _ in STATUS_SHARES],
    )
    return grouped.select(
        "metric_date",
        "total_transactions",
        *[c for c, _ in STATUS_SHARES],
        *[_share(c, "total_transactions").alias(s) for c, s in STATUS_SHARES],
    )


def failure_recoverability_mix(failure_opportunity: DataFrame) -> DataFrame:
    """Declines per currency and recoverability class with their share of the currency's failed value.

    Unmapped codes form their own (null) class.  The share is an exact money
    percentage within the currency, so currencies are never mixed.
    """
    per_class = failure_opportunity.groupBy("currency", "failure_recoverability").agg(
        F.sum("failed_transaction_count").alias("failed_transaction_count"),
        F.sum("failed_payment_value").cast("decimal(38,2)").alias("failed_payment_value"),
        F.sum("recoverable_payment_value").cast("decimal(38,2)").alias("recoverable_payment_value"),
    )
    total = F.sum("failed_payment_value").over(Window.partitionBy("currency"))
    return per_class.select(
        "currency",
        "failure_recoverability",
        "failed_transaction_count",
        "failed_payment_value",
        "recoverable_payment_value",
        exact_pct(F.col("failed_payment_value"), total).alias("share_of_failed_value_pct"),
    )


def merchant_scorecard(merchant_health: DataFrame) -> DataFrame:
    """One row per merchant and currency over the period: volumes, counts and rates.

    Rates are recomputed from the summed counts with the merchant-health
    formula ((a / b) x 100, rounded to 2 places, null on a zero denominator);
    attributes are the merchant's current ones (null for unknown merchants).
    """
    counts = [
        "total_transactions",
        "eligible_payment_attempts",
        "successful_transactions",
        "failed_transactions",
        "refunded_transactions",
        "disputed_transactions",
        "lost_dispute_transactions",
    ]
    values = ["attempted_payment_value", "successful_payment_value", "failed_payment_value"]
    grouped = merchant_health.groupBy("merchant_id", "currency").agg(
        F.max("merchant_tier").alias("merchant_tier"),
        F.max("merchant_category").alias("merchant_category"),
        F.max("risk_category").alias("risk_category"),
        F.count(F.lit(1)).alias("active_days"),
        *[F.sum(c).alias(c) for c in counts],
        *[F.sum(v).cast("decimal(38,2)").alias(v) for v in values],
    )
    return grouped.select(
        "merchant_id",
        "currency",
        "merchant_tier",
        "merchant_category",
        "risk_category",
        "active_days",
        *counts,
        *values,
        pct_divide_first("successful_transactions", "eligible_payment_attempts").alias("authorization_rate_pct"),
        pct_divide_first("refunded_transactions", "successful_transactions").alias("refund_rate_pct"),
        pct_divide_first("disputed_transactions", "successful_transactions").alias("dispute_rate_pct"),
        pct_divide_first("lost_dispute_transactions", "successful_transactions").alias("lost_dispute_rate_pct"),
    )


METHOD_MIX_GRAIN = ["transaction_date", "payment_method_type", "card_funding", "currency"]


def payment_method_mix_daily(fact: DataFrame) -> DataFrame:
    """Per day, method type, card funding and currency: attempts, successes, rate and volumes.

    Reads the authorization fact (every eligible attempt, cards or not); the
    rate multiplies first like the card mart's, and money stays per currency.
    """
    return (
        fact.groupBy(*METHOD_MIX_GRAIN)
        .agg(
            F.count(F.lit(1)).alias("eligible_transactions"),
            F.sum("is_successful").alias("successful_transactions"),
            F.sum("amount").cast("decimal(31,2)").alias("total_payment_volume"),
            F.sum(F.when(F.col("is_successful") == 1, F.col("amount")).otherwise(F.lit(0).cast("decimal(21,2)")))
            .cast("decimal(31,2)")
            .alias("successful_payment_volume"),
        )
        .select(
            *METHOD_MIX_GRAIN,
            "eligible_transactions",
            "successful_transactions",
            pct_times_first("successful_transactions", "eligible_transactions").alias("authorization_rate"),
            "total_payment_volume",
            "successful_payment_volume",
        )
    )


# Each rate's name with its count and base in the merchant health mart.
HEALTH_RATES = {
    "authorization": ("successful_transactions", "eligible_payment_attempts"),
    "refund": ("refunded_transactions", "successful_transactions"),
    "dispute": ("disputed_transactions", "successful_transactions"),
    "lost_dispute": ("lost_dispute_transactions", "successful_transactions"),
}


def merchant_health_change(health: DataFrame, last_day: dt.date, days: int = 30) -> DataFrame:
    """Each merchant's rates in the ``days`` days ending on ``last_day`` next to those of as many days before.

    Counts are added over days and currencies before dividing.  A rate without a base is null.
    """
    first, middle = last_day - dt.timedelta(days=2 * days - 1), last_day - dt.timedelta(days=days - 1)
    recent = F.col("metric_date") >= F.lit(middle)
    counted = sorted({column for pair in HEALTH_RATES.values() for column in pair})
    total = lambda column, kept: F.coalesce(F.sum(F.when(kept, F.col(column))), F.lit(0))
    sums = restrict(health, "metric_date", first, last_day).groupBy("merchant_id").agg(
        *[total(c, recent).alias(f"recent_{c}") for c in counted],
        *[total(c, ~recent).alias(f"prior_{c}") for c in counted],
    )

    def figures(metric: str) -> Column:
        count, base = HEALTH_RATES[metric]
        columns = [F.lit(metric).alias("metric")]
        for period in ("recent", "prior"):
            below = F.col(f"{period}_{base}").cast("long")
            columns += [below.alias(f"{period}_base"), F.try_divide(100 * F.col(f"{period}_{count}"), below).cast("double").alias(f"{period}_pct")]
        return F.struct(*columns)

    return sums.select("merchant_id", F.inline(F.array(*map(figures, HEALTH_RATES)))).withColumn("change_points", F.col("recent_pct") - F.col("prior_pct"))


def decline_recovery_outcomes(payments: DataFrame, reasons: DataFrame, days: int = 7) -> DataFrame:
    """How often declines were followed by a success within ``days`` times 24 hours, per currency and decline code.

    ``payments`` has one staged row per payment.  A success counts if it has the decline's customer,
    merchant and currency and was created later.  Rows that lack one of these recover nothing and
    are kept apart, so they never gather in one task.
    """
    parties = ["customer_id", "merchant_id", "currency"]
    incomplete = F.greatest(*[F.col(c).isNull() for c in parties])
    time = F.unix_micros("transaction_created_at")
    rows = payments.filter(F.col("status").isin("succeeded", "requires_payment_method")).select(
        *parties, "status", "failure_code", "amount", time.alias("at"), F.when(incomplete, F.col("transaction_id")).alias("apart")
    )
    later = Window.partitionBy(*parties, "apart").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    next_success = F.min(F.when(F.col("status") == "succeeded", F.col("at"))).over(later)
    within = F.col("next") - F.col("at") <= days * 86_400_000_000
    declines = rows.withColumn("next", next_success).filter(F.col("status") == "requires_payment_method")
    recovered = F.coalesce(within & F.col("apart").isNull(), F.lit(False))
    money = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(31,2)")
    return (
        declines.withColumn("recovered", recovered)
        .groupBy("currency", "failure_code")
        .agg(
            F.count(F.lit(1)).alias("declined_payments"),
            F.count_if("recovered").alias("recovered_payments"),
            money(F.col("amount")).alias("declined_value"),
            money(F.when(F.col("recovered"), F.col("amount"))).alias("recovered_value"),
        )
        .join(F.broadcast(reasons.select("failure_code", "failure_recoverability")), "failure_code", "left")
        .select(
            "currency", "failure_code", "failure_recoverability", "declined_payments", "recovered_payments", "declined_value", "recovered_value",
            (100 * F.col("recovered_payments") / F.col("declined_payments")).alias("recovery_rate_pct"),
        )
    )
