"""Star schema: customer, merchant and calendar dimensions and the transaction fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymetrics.functions import pct_times_first
from paymetrics.operators.marts import MONEY_SUM, _sum_if

CALENDAR_START = dt.date(2025, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customer dimension: cleaned attributes and ``is_active`` (false for null status)."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_name_token",
        "home_country",
        "preferred_currency",
        "customer_segment",
        "customer_value_segment",
        "risk_level",
        "account_status",
        "customer_since_date",
        F.coalesce(F.col("account_status") == "active", F.lit(False)).alias("is_active"),
    )


def processing_fee_band(fee) -> F.Column:
    """'high' at 0.03 and above, 'medium' at 0.02 and above, else 'low' (null too)."""
    fee = F.col(fee) if isinstance(fee, str) else fee
    return (
        F.when(fee >= F.lit(0.03).cast("decimal(18,9)"), "high")
        .when(fee >= F.lit(0.02).cast("decimal(18,9)"), "medium")
        .otherwise("low")
    )


def dim_merchant(merchants: DataFrame) -> DataFrame:
    """Merchant dimension: cleaned attributes, ``is_active`` and the fee band."""
    return merchants.select(
        "merchant_id",
        "merchant_name_token",
        "mcc",
        "merchant_category",
        "merchant_country",
        "merchant_tier",
        "risk_category",
        "settlement_currency",
        "processing_fee_pct",
        "account_status",
        "onboarding_date",
        F.coalesce(F.col("account_status") == "active", F.lit(False)).alias("is_active"),
        processing_fee_band("processing_fee_pct").alias("processing_fee_band"),
    )


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Calendar from ``start`` to ``end`` inclusive, one row per day.

    ``day_of_week`` runs Monday = 1 to Sunday = 7; ``week_number`` counts
    Sunday-started weeks from 0 (the first Sunday of the year opens week 1);
    ``quarter_number`` is a string; ``days_in_month`` counts the calendar's own
    rows, so a month cut by the range is short.  The row count is fixed by
    the range (2,191 by default), so the table is safe to broadcast.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(
            "calendar_date"
        )
    )
    d = F.col("calendar_date")
    iso_dow = F.weekday(d) + 1  # weekday(): Monday = 0
    return days.select(
        "calendar_date",
        iso_dow.alias("day_of_week"),
        F.year(d).alias("year"),
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week_number"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).cast("string").alias("quarter_number"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        (iso_dow <= 5).alias("is_weekday"),
        F.count(F.lit(1)).over(Window.partitionBy(F.year(d), F.month(d))).alias("days_in_month"),
    )


FACT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "merchant_id",
    "payment_method_id",
    "transaction_date",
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
    "risk_bucket",
    "processing_time_ms",
    "is_successful",
    "is_failed",
]


def fact_transactions(attempts: DataFrame) -> DataFrame:
    """The authorization attempts, reordered as the star's fact table."""
    return attempts.select(*FACT_COLUMNS)


ROLLUP_GRAIN = ["year", "month", "customer_segment", "merchant_tier", "currency"]


def _measures() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("eligible_transactions"),
        F.sum("is_successful").alias("successful_transactions"),
        F.sum("amount").alias("total_payment_volume"),
        _sum_if(F.col("is_successful") == 1).alias("successful_payment_volume"),
    ]


def _with_rate(grouped: DataFrame, keys: list[str]) -> DataFrame:
    return grouped.select(
        *keys,
        "eligible_transactions",
        "successful_transactions",
        pct_times_first("successful_transactions", "eligible_transactions").alias("authorization_rate_pct"),
        F.col("total_payment_volume").cast(MONEY_SUM).alias("total_payment_volume"),
        F.col("successful_payment_volume").cast(MONEY_SUM).alias("successful_payment_volume"),
    )


def star_rollup(
    fact: DataFrame, customers: DataFrame, merchants: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Fact drilled down by calendar month, customer segment, merchant tier and currency.

    The customer segment is attached first, as grouping by customer would
    leave nearly as many rows as the fact has.  Then the rows shrink to one
    per (month, segment, merchant, currency) before the tier is attached, so a
    hot merchant is a few rows in that join.  Unknown customers or merchants
    keep null attributes; the calendar is a fixed-size table and is broadcast.
    """
    months = F.broadcast(calendar.select("calendar_date", "year", "month"))
    dated = fact.join(months, fact["transaction_date"] == months["calendar_date"], "left")
    by_segment = (
        dated.join(customers.select("customer_id", "customer_segment"), "customer_id", "left")
        .groupBy("year", "month", "customer_segment", "merchant_id", "currency")
        .agg(*_measures())
    )
    measures = ["eligible_transactions", "successful_transactions", "total_payment_volume", "successful_payment_volume"]
    sums = [F.sum(m).alias(m) for m in measures]
    with_tier = by_segment.join(merchants.select("merchant_id", "merchant_tier"), "merchant_id", "left")
    return _with_rate(with_tier.groupBy(*ROLLUP_GRAIN).agg(*sums), ROLLUP_GRAIN)


#: Each level of the subtotals also groups by the next attribute.
SUBTOTAL_LEVELS = ["currency", "year", "month", "customer_segment", "merchant_tier"]


def star_subtotals(rollup: DataFrame) -> DataFrame:
    """Subtotals of :func:`star_rollup` at every level: per currency, then by year, month, segment and tier.

    ``level`` counts the attributes a row is grouped by; the others are null.  It tells a subtotal
    from a group whose attribute is unknown.  Only the few rows of the rollup are added up again.
    """
    measures = ["eligible_transactions", "successful_transactions", "total_payment_volume", "successful_payment_volume"]
    level = (F.lit(len(SUBTOTAL_LEVELS)) - F.bit_count(F.grouping_id())).cast("int")
    added = rollup.rollup(*SUBTOTAL_LEVELS).agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
    return _with_rate(added.filter("level > 0"), ["level", *SUBTOTAL_LEVELS])


DRILLDOWN_ATTRIBUTES = [
    "quarter_number",
    "day_of_week_name",
    "is_weekday",
    "customer_segment",
    "customer_value_segment",
    "risk_level",
    "merchant_category",
    "merchant_tier",
    "risk_category",
    "processing_fee_band",
    "payment_method_type",
    "risk_bucket",
]


def with_attributes(fact: DataFrame, customers: DataFrame, merchants: DataFrame, calendar: DataFrame) -> DataFrame:
    """The fact table with every attribute of its dimensions; unknown parties have nulls.

    The fact keeps its column names.  A dimension's column whose name the fact or the other
    dimension has too carries the dimension's name in front (``merchant_mcc``, ``customer_is_active``).
    """
    taken = {*fact.columns, *(set(customers.columns) & set(merchants.columns))}

    def named(dimension: DataFrame, prefix: str, key: str) -> DataFrame:
        return dimension.withColumnsRenamed({c: f"{prefix}_{c}" for c in dimension.columns if c in taken and c != key})

    days = F.broadcast(calendar.withColumnRenamed("calendar_date", "transaction_date"))
    return (
        fact.join(days, "transaction_date", "left")
        .join(named(customers, "customer", "customer_id"), "customer_id", "left")
        .join(named(merchants, "merchant", "merchant_id"), "merchant_id", "left")
    )


def star_drilldown(
    joined: DataFrame, attributes: list[str] | None = None, where: dict | None = None, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Counts, rate and volumes per currency for each value of each attribute.

    ``joined`` comes from :func:`with_attributes`.  ``where`` keeps rows whose attributes equal the
    given values, ``start`` and ``end`` limit the payment date, both included.  All attributes are
    broken down in one pass: every payment counts once for each, summed before the shuffle.
    """
    attributes = DRILLDOWN_ATTRIBUTES if attributes is None else attributes
    for name, value in (where or {}).items():
        joined = joined.filter(F.col(name).eqNullSafe(F.lit(value)))
    if start is not None:
        joined = joined.filter(F.col("transaction_date") >= F.lit(start))
    if end is not None:
        joined = joined.filter(F.col("transaction_date") <= F.lit(end))
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])
    keys = ["attribute", "value", "currency"]
    long = joined.select(F.inline(pairs), "currency", "amount", "is_successful")
    return _with_rate(long.groupBy(*keys).agg(*_measures()), keys)
