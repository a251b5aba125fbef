"""Every check passes on clean rows and finds each planted fault."""

from __future__ import annotations

from paymetrics.plans.models import Models
from rows import table


def _suite(spark, txn_rows, refund_rows=(), dispute_rows=(), merchant_rows=({},)):
    raw = {
        "transactions": table(spark, "transactions", *txn_rows),
        "refunds": table(spark, "refunds", *refund_rows) if refund_rows else table(spark, "refunds", {}).limit(0),
        "disputes": table(spark, "disputes", *dispute_rows) if dispute_rows else table(spark, "disputes", {}).limit(0),
        "merchants": table(spark, "merchants", *merchant_rows),
        "customers": table(spark, "customers", {}),
    }
    return {r.rule_id: r.failures for r in Models(spark, raw).staging_checks().collect()}


def test_clean_rows_pass_every_staging_rule(spark):
    got = _suite(spark, [{}], [{}], [{}])
    assert len(got) == 33
    assert {k: v for k, v in got.items() if v} == {}


def test_planted_faults_are_found(spark):
    # Made-up faulty deliveries: a repeated key, an unknown status, a bad currency,
    # a negative amount, risk above 1, a null status and an orphan refund.
    got = _suite(
        spark,
        [
            {"transaction_id": "x"},
            {"transaction_id": "x", "status": "Settled"},
            {"transaction_id": "y", "currency": "EURO", "amount_minor": -5, "risk_score": 1.5},
            {"transaction_id": "z", "status": None},
        ],
        refund_rows=[{"transaction_id": "nope"}],
        dispute_rows=[{"transaction_id": "x", "dispute_status": "LOST"}],
    )
    failing = {k: v for k, v in got.items() if v}
    assert failing == {
        "stage_transactions.unique.transaction_id": 1,
        "stage_transactions.accepted_values.status": 1,
        "stage_transactions.length.currency": 1,
        "stage_transactions.range.amount_minor": 1,
        "stage_transactions.range.risk_score": 1,
        "stage_transactions.not_null.status": 1,
        "stage_refunds.relationships.transaction_id": 1,
        "stage_disputes.accepted_values.dispute_status": 1,
    }
