"""Builders of small raw tables for hand-computed test cases.

All ids, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paymetrics.sources.schemas import RAW_SCHEMAS

EPOCH = dt.datetime(1970, 1, 1)


def ns(ts: dt.datetime | dt.date) -> int:
    """UTC instant (naive = UTC) or date -> epoch nanoseconds."""
    if not isinstance(ts, dt.datetime):
        ts = dt.datetime(ts.year, ts.month, ts.day)
    delta = ts - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000_000 + delta.microseconds * 1_000


TXN_DEFAULTS = dict(
    transaction_id="pi_1",
    customer_id="cus_1",
    merchant_id="mer_1",
    payment_method_id="pm_1",
    transaction_created_at=ns(dt.datetime(2025, 9, 1, 12)),
    amount_minor=1500,
    currency="USD",
    payment_method_type="card",
    card_brand="visa",
    card_funding="credit",
    cardholder_present=True,
    authorization_method="chip",
    mcc="5411",
    merchant_country="US",
    issuer_country="US",
    is_cross_border=False,
    capture_method="automatic",
    status="succeeded",
    failure_code=None,
    risk_score=0.1,
    processing_time_ms=1000,
    record_created_at=None,
    record_last_updated=None,
    data_version=1,
    source_system="test",
)

REFUND_DEFAULTS = dict(
    refund_id="re_1",
    transaction_id="pi_1",
    refund_created_at=ns(dt.datetime(2025, 9, 2)),
    amount_minor=100,
    currency="USD",
    refund_reason="customer_request",
    refund_status="succeeded",
    initiated_by="customer",
    record_created_at=None,
    record_last_updated=None,
    data_version=1,
    source_system="test",
)

DISPUTE_DEFAULTS = dict(
    dispute_id="dp_1",
    transaction_id="pi_1",
    dispute_created_at=ns(dt.datetime(2025, 9, 3)),
    amount_minor=1500,
    currency="USD",
    dispute_reason="fraudulent",
    dispute_status="needs_response",
    evidence_due_at=ns(dt.datetime(2025, 9, 17)),
    closed_at=None,
    record_created_at=None,
    record_last_updated=None,
    data_version=1,
    source_system="test",
)

MERCHANT_DEFAULTS = dict(
    merchant_id="mer_1",
    merchant_name_token="mtok_1",
    mcc=5411,
    merchant_category="grocery",
    merchant_country="US",
    merchant_tier="growth",
    risk_category="low",
    settlement_currency="USD",
    processing_fee_pct=0.025,
    account_status="active",
    onboarding_date=ns(dt.date(2024, 1, 1)),
    record_created_at=None,
    record_last_updated=None,
    data_version=1,
    source_system="test",
)

CUSTOMER_DEFAULTS = dict(
    customer_id="cus_1",
    customer_unique_id="person_1",
    customer_name_token="ctok_1",
    home_country="US",
    preferred_currency="USD",
    customer_segment="individual",
    customer_value_segment="low_value",
    risk_level="low",
    account_status="active",
    customer_since_date=ns(dt.date(2024, 1, 1)),
    record_created_at=None,
    record_last_updated=None,
    data_version=1,
    source_system="test",
)

METHOD_DEFAULTS = dict(
    payment_method_id="pm_1",
    customer_id="cus_1",
    payment_method_type="card",
    card_brand="visa",
    card_funding="credit",
    issuer_country="US",
    card_fingerprint_token="fp_1",
    wallet_type=None,
    bank_network=None,
    method_status="active",
    created_at=None,
    record_last_updated=None,
    source_system="test",
)

EVENT_DEFAULTS = dict(
    event_id="evt_1",
    event_type="payment_intent.created",
    object_type="payment_intent",
    object_id="pi_1",
    transaction_id="pi_1",
    customer_id="cus_1",
    merchant_id="mer_1",
    event_created_at=ns(dt.datetime(2025, 9, 1, 12)),
    api_version="1",
    livemode=True,
    source_system="test",
    payload_json='{"amount_minor":1500,"currency":"USD"}',
    record_created_at=None,
)

DEFAULTS = {
    "payment_events": EVENT_DEFAULTS,
    "transactions": TXN_DEFAULTS,
    "refunds": REFUND_DEFAULTS,
    "disputes": DISPUTE_DEFAULTS,
    "merchants": MERCHANT_DEFAULTS,
    "customers": CUSTOMER_DEFAULTS,
    "payment_methods": METHOD_DEFAULTS,
}


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """A raw table with the declared schema; each row overrides the defaults."""
    schema = RAW_SCHEMAS[name]
    data = [tuple({**DEFAULTS[name], **r}[f.name] for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
