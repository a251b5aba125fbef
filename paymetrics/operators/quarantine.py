"""Records that would fail a check of a build, with the reasons.

Each function takes the models over the records kept so far (see ``paymetrics.plans.models``) and
returns the key and the ``quarantine_reason`` of every record of its table that can't be kept.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymetrics.operators.intermediate import DECLINED, PROCESSING
from paymetrics.operators.quality import ROW_RULES, STAGING_RULES, breaks
from paymetrics.operators.star import CALENDAR_END, CALENDAR_START


def _faults(staged: DataFrame, table: str, key: str, also: dict[str, Column]) -> DataFrame:
    """Rows that break a staging rule of ``table`` or meet one of the named conditions."""
    rules = [rule for rule in STAGING_RULES if rule.table == table and rule.rule_type in ROW_RULES]
    conditions = {f"{rule.column} breaks its {rule.rule_type} rule": breaks(rule) for rule in rules} | also
    reasons = F.array_compact(F.array(*(F.when(met, F.lit(reason)) for reason, met in conditions.items())))
    return staged.select(key, reasons.alias("reasons")).where(F.size("reasons") > 0).select(key, F.array_join("reasons", "; ").alias("quarantine_reason"))


def _with_match(rows: DataFrame, column: str, others: DataFrame) -> DataFrame:
    """Add ``has_<column>``: whether ``others`` holds the row's value of ``column``."""
    known = others.select(F.col(column).alias("_key"), F.lit(True).alias(f"has_{column}")).distinct()
    return rows.join(known, F.col(column) == F.col("_key"), "left").drop("_key")


def merchant_faults(models) -> DataFrame:
    """Merchants that break a staging rule."""
    return _faults(models.stage_merchants, "stage_merchants", "merchant_id", {})


def payment_faults(models) -> DataFrame:
    """Payments that break a staging rule or would leave a gap in a mart or the star schema."""
    payments = _with_match(models.stage_transactions, "customer_id", models.stage_customers)
    payments = _with_match(payments, "merchant_id", models.stage_merchants)
    payments = _with_match(payments, "failure_code", F.broadcast(models.failure_reasons))  # a handful of codes
    declined = F.col("status") == DECLINED
    card_attempt = (F.col("status") != PROCESSING) & (F.col("payment_method_type") == "card")
    return _faults(payments, "stage_transactions", "transaction_id", {
        "no such customer": F.col("has_customer_id").isNull(),
        "no such merchant": F.col("has_merchant_id").isNull(),
        "date outside the calendar": ~F.col("transaction_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)),
        "decline without a known failure_code": declined & F.col("has_failure_code").isNull(),
        "decline without payment_method_type": declined & F.col("payment_method_type").isNull(),
        "decline or card payment without merchant_country": (declined | card_attempt) & F.col("merchant_country").isNull(),
        "card payment without card_brand": card_attempt & F.col("card_brand").isNull(),
    })


def _adjustment_faults(models, table: str, key: str) -> DataFrame:
    """Refunds or disputes that break a staging rule or whose payment isn't kept."""
    rows = _with_match(getattr(models, table), "transaction_id", models.stage_transactions)
    return _faults(rows, table, key, {"no such payment": F.col("has_transaction_id").isNull()})


#: The tables with rules, parents first: each one's key and the function that finds its faults.
FAULTS = {
    "merchants": ("merchant_id", merchant_faults),
    "transactions": ("transaction_id", payment_faults),
    "refunds": ("refund_id", partial(_adjustment_faults, table="stage_refunds", key="refund_id")),
    "disputes": ("dispute_id", partial(_adjustment_faults, table="stage_disputes", key="dispute_id")),
}
