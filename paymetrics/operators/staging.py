"""Staging: type and clean each raw table with one projection.

Nothing is filtered or deduplicated here; repeated deliveries stay, so the
layers above decide what to count.  Each function is a single ``select`` so
every cleaned column is computed from the raw input (the JPY test reads the
raw currency, not the cleaned one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymetrics.functions import clean_lower, clean_upper, strip_unicode, to_major_units
from paymetrics.functions.time import instant_to_date, to_instant


def _ts(df: DataFrame, name: str) -> Column:
    return to_instant(F.col(name), df.schema[name].dataType).alias(name)


def _date(df: DataFrame, name: str, alias: str) -> Column:
    return instant_to_date(F.col(name), df.schema[name].dataType).alias(alias)


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Typed, cleaned payment attempts (one row per raw row).

    Times become UTC timestamps floored to microseconds and
    ``transaction_date`` their UTC date; ``amount`` is in major units;
    countries and currency are stripped and upper-cased, codes and categories
    stripped and lower-cased.
    """
    return raw.select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        "payment_method_id",
        "amount_minor",
        "cardholder_present",
        "mcc",
        "is_cross_border",
        "risk_score",
        "processing_time_ms",
        "data_version",
        _ts(raw, "transaction_created_at"),
        _date(raw, "transaction_created_at", "transaction_date"),
        to_major_units("amount_minor", "currency").alias("amount"),
        clean_upper("currency").alias("currency"),
        clean_lower("payment_method_type").alias("payment_method_type"),
        clean_lower("card_brand").alias("card_brand"),
        clean_lower("card_funding").alias("card_funding"),
        clean_lower("authorization_method").alias("authorization_method"),
        clean_upper("merchant_country").alias("merchant_country"),
        clean_upper("issuer_country").alias("issuer_country"),
        clean_lower("capture_method").alias("capture_method"),
        clean_lower("status").alias("status"),
        clean_lower("failure_code").alias("failure_code"),
        _ts(raw, "record_created_at"),
        _ts(raw, "record_last_updated"),
        clean_lower("source_system").alias("source_system"),
    )


def stage_customers(raw: DataFrame) -> DataFrame:
    """Typed, cleaned customer snapshot (one row per raw row)."""
    return raw.select(
        "customer_id",
        "customer_unique_id",
        "data_version",
        strip_unicode("customer_name_token").alias("customer_name_token"),
        clean_upper("home_country").alias("home_country"),
        clean_upper("preferred_currency").alias("preferred_currency"),
        clean_lower("customer_segment").alias("customer_segment"),
        clean_lower("customer_value_segment").alias("customer_value_segment"),
        clean_lower("risk_level").alias("risk_level"),
        clean_lower("account_status").alias("account_status"),
        _date(raw, "customer_since_date", "customer_since_date"),
        _ts(raw, "record_created_at"),
        _ts(raw, "record_last_updated"),
        clean_lower("source_system").alias("source_system"),
    )


def stage_merchants(raw: DataFrame) -> DataFrame:
    """Typed, cleaned merchant snapshot: decimal fee, string MCC, onboarding date."""
    return raw.select(
        "merchant_id",
        F.col("mcc").cast("string").alias("mcc"),
        F.col("processing_fee_pct").try_cast("decimal(18,9)").alias("processing_fee_pct"),
        "data_version",
        strip_unicode("merchant_name_token").alias("merchant_name_token"),
        clean_lower("merchant_category").alias("merchant_category"),
        clean_upper("merchant_country").alias("merchant_country"),
        clean_lower("merchant_tier").alias("merchant_tier"),
        clean_lower("risk_category").alias("risk_category"),
        clean_upper("settlement_currency").alias("settlement_currency"),
        clean_lower("account_status").alias("account_status"),
        _date(raw, "onboarding_date", "onboarding_date"),
        _ts(raw, "record_created_at"),
        _ts(raw, "record_last_updated"),
        clean_lower("source_system").alias("source_system"),
    )


def stage_refunds(raw: DataFrame) -> DataFrame:
    """Typed refunds: times, refund date and major-unit amount.

    Strings are kept exactly as delivered (``'Succeeded '`` stays as is), and
    ``amount_minor`` and ``initiated_by`` are dropped.
    """
    return raw.select(
        "refund_id",
        "transaction_id",
        "currency",
        "refund_reason",
        "refund_status",
        "data_version",
        "source_system",
        _ts(raw, "refund_created_at"),
        _date(raw, "refund_created_at", "refund_date"),
        to_major_units("amount_minor", "currency").alias("refund_amount"),
        _ts(raw, "record_created_at"),
        _ts(raw, "record_last_updated"),
    )


def stage_disputes(raw: DataFrame) -> DataFrame:
    """Typed disputes: all times as timestamps, amount kept in minor units.

    Strings are kept as delivered, so ``'LOST'`` is not a lost dispute.
    """
    return raw.select(
        "dispute_id",
        "transaction_id",
        "amount_minor",
        "currency",
        "dispute_reason",
        "dispute_status",
        "data_version",
        "source_system",
        _ts(raw, "dispute_created_at"),
        _ts(raw, "evidence_due_at"),
        _ts(raw, "closed_at"),
        _ts(raw, "record_created_at"),
        _ts(raw, "record_last_updated"),
    )


def stage_payment_methods(raw: DataFrame) -> DataFrame:
    """Payment methods with cleaned type, brand, funding and issuer country."""
    return raw.select(
        "payment_method_id",
        "customer_id",
        clean_lower("payment_method_type").alias("payment_method_type"),
        clean_lower("card_brand").alias("card_brand"),
        clean_lower("card_funding").alias("card_funding"),
        clean_upper("issuer_country").alias("issuer_country"),
        "card_fingerprint_token",
        "wallet_type",
        "bank_network",
        clean_lower("method_status").alias("method_status"),
        "created_at",
        "record_last_updated",
        "source_system",
    )
