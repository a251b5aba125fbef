"""Declared schemas of the seven raw tables.

Schemas are declared, never inferred: times called ``ns`` are epoch
nanoseconds kept as ``long``; the payment-method times are true UTC
timestamps.  Column order is the files' order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, D, B, TS = StringType(), LongType(), DoubleType(), BooleanType(), TimestampType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


_AUDIT = (
    ("record_created_at", L),
    ("record_last_updated", L),
    ("data_version", L),
    ("source_system", S),
)

CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_name_token", S),
    ("home_country", S),
    ("preferred_currency", S),
    ("customer_segment", S),
    ("customer_value_segment", S),
    ("risk_level", S),
    ("account_status", S),
    ("customer_since_date", L),
    *_AUDIT,
)

MERCHANTS = _schema(
    ("merchant_id", S),
    ("merchant_name_token", S),
    ("mcc", L),
    ("merchant_category", S),
    ("merchant_country", S),
    ("merchant_tier", S),
    ("risk_category", S),
    ("settlement_currency", S),
    ("processing_fee_pct", D),
    ("account_status", S),
    ("onboarding_date", L),
    *_AUDIT,
)

PAYMENT_METHODS = _schema(
    ("payment_method_id", S),
    ("customer_id", S),
    ("payment_method_type", S),
    ("card_brand", S),
    ("card_funding", S),
    ("issuer_country", S),
    ("card_fingerprint_token", S),
    ("wallet_type", S),
    ("bank_network", S),
    ("method_status", S),
    ("created_at", TS),
    ("record_last_updated", TS),
    ("source_system", S),
)

TRANSACTIONS = _schema(
    ("transaction_id", S),
    ("customer_id", S),
    ("merchant_id", S),
    ("payment_method_id", S),
    ("transaction_created_at", L),
    ("amount_minor", L),
    ("currency", S),
    ("payment_method_type", S),
    ("card_brand", S),
    ("card_funding", S),
    ("cardholder_present", B),
    ("authorization_method", S),
    ("mcc", S),
    ("merchant_country", S),
    ("issuer_country", S),
    ("is_cross_border", B),
    ("capture_method", S),
    ("status", S),
    ("failure_code", S),
    ("risk_score", D),
    ("processing_time_ms", L),
    *_AUDIT,
)

REFUNDS = _schema(
    ("refund_id", S),
    ("transaction_id", S),
    ("refund_created_at", L),
    ("amount_minor", L),
    ("currency", S),
    ("refund_reason", S),
    ("refund_status", S),
    ("initiated_by", S),
    *_AUDIT,
)

DISPUTES = _schema(
    ("dispute_id", S),
    ("transaction_id", S),
    ("dispute_created_at", L),
    ("amount_minor", L),
    ("currency", S),
    ("dispute_reason", S),
    ("dispute_status", S),
    ("evidence_due_at", L),
    ("closed_at", L),
    *_AUDIT,
)

PAYMENT_EVENTS = _schema(
    ("event_id", S),
    ("event_type", S),
    ("object_type", S),
    ("object_id", S),
    ("transaction_id", S),
    ("customer_id", S),
    ("merchant_id", S),
    ("event_created_at", L),
    ("api_version", S),
    ("livemode", B),
    ("source_system", S),
    ("payload_json", S),
    ("record_created_at", L),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "merchants": MERCHANTS,
    "payment_methods": PAYMENT_METHODS,
    "transactions": TRANSACTIONS,
    "refunds": REFUNDS,
    "disputes": DISPUTES,
    "payment_events": PAYMENT_EVENTS,
}

ENTITY_TABLES = ("customers", "merchants", "payment_methods")
FACT_TABLES = ("transactions", "refunds", "disputes", "payment_events")

# Creation-time column of each daily fact feed: its UTC date is the load date.
CREATED_AT = {
    "transactions": "transaction_created_at",
    "refunds": "refund_created_at",
    "disputes": "dispute_created_at",
    "payment_events": "event_created_at",
}

# First column of each fact feed: the delivered record's key.
FACT_KEYS = {
    "transactions": "transaction_id",
    "refunds": "refund_id",
    "disputes": "dispute_id",
    "payment_events": "event_id",
}
