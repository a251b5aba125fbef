"""Refund and dispute events equal a row-by-row construction in plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from compare import diff
from paymetrics.operators import events
from paymetrics.plans import jobs
from rows import table


def _payload(amount, currency, status, reason) -> str:
    return json.dumps(
        {"amount_minor": amount, "currency": currency, "status": status, "reason": reason},
        separators=(",", ":"),
        ensure_ascii=False,
    )


def test_adjustment_events_match_brute_force(spark, data_dir):
    folder = data_dir / "sf0.001"
    txn = pq.read_table(folder / "transactions.parquet").to_pylist()
    parents: dict[str, tuple[str, str]] = {}
    for t in txn:
        cur = parents.get(t["transaction_id"])
        cand = (t["customer_id"], t["merchant_id"])
        parents[t["transaction_id"]] = cand if cur is None else (min(cur[0], cand[0]), min(cur[1], cand[1]))
    expected = []
    for kind, object_type, table, key, created, status, reason in [
        ("refund.created", "refund", "refunds", "refund_id", "refund_created_at", "refund_status", "refund_reason"),
        ("charge.dispute.created", "dispute", "disputes", "dispute_id", "dispute_created_at", "dispute_status",
         "dispute_reason"),
    ]:
        for r in pq.read_table(folder / f"{table}.parquet").to_pylist():
            customer, merchant = parents[r["transaction_id"]]
            expected.append((
                kind, object_type, r[key], r["transaction_id"],
                customer, merchant, r[created], "synthetic-v1", False, "synthetic",
                _payload(r["amount_minor"], r["currency"], r[status], r[reason]), r[created],
            ))
    df = jobs.adjustment_events(spark, str(folder))
    cols = ["event_type", "object_type", "object_id", "transaction_id", "customer_id", "merchant_id",
            "event_created_at", "api_version", "livemode", "source_system", "payload_json", "record_created_at"]
    assert diff(df.columns, df.collect(), cols, expected) is None


def _stored_with_unknown_parents(spark, scratch) -> str:
    """Raw tables with one known payment, and a refund and a dispute of unknown ones."""
    table(spark, "transactions", {}).write.parquet(f"{scratch}/transactions.parquet")
    refunds = table(spark, "refunds", {}, {"refund_id": "re_2", "transaction_id": "pi_missing"})
    refunds.write.parquet(f"{scratch}/refunds.parquet")
    table(spark, "disputes", {"transaction_id": "pi_gone"}).write.parquet(f"{scratch}/disputes.parquet")
    return scratch


def test_events_of_unknown_parents_stay_without_parties(spark, scratch):
    folder = _stored_with_unknown_parents(spark, scratch)
    got = {(r.object_type, r.transaction_id, r.customer_id, r.merchant_id)
           for r in jobs.adjustment_events(spark, folder).collect()}
    assert got == {
        ("refund", "pi_1", "cus_1", "mer_1"),
        ("refund", "pi_missing", None, None),
        ("dispute", "pi_gone", None, None),
    }
    log = jobs.event_log_daily(spark, folder, dt.date(2025, 9, 2))
    assert "pi_missing" in {r.transaction_id for r in log.collect()}
    with pytest.raises(Exception, match="unknown parent payment"):
        jobs.adjustment_events(spark, folder, strict=True).count()


def test_strict_run_fails_whatever_part_is_read(spark):
    refunds = table(spark, "refunds", {}, {"refund_id": "re_2", "transaction_id": "pi_missing"})
    adjusted = events.adjustment_events(refunds, table(spark, "disputes", {}), table(spark, "transactions", {}))
    known = adjusted.filter("transaction_id = 'pi_1'")
    disputes = adjusted.filter("object_type = 'dispute'")
    for read in (known.count, disputes.collect, adjusted.limit(1).collect, adjusted.isEmpty):
        with pytest.raises(Exception, match="unknown parent payment"):
            read()


def test_parties_are_those_of_the_latest_payment_version(spark):
    txn = table(
        spark, "transactions",
        {"customer_id": "cus_a", "merchant_id": "mer_z", "data_version": None},
        {"customer_id": "cus_c", "merchant_id": "mer_b", "data_version": 2},
        {"customer_id": "cus_b", "merchant_id": "mer_c", "data_version": 1},
    )
    got = events.adjustment_events(table(spark, "refunds", {}), table(spark, "disputes", {}), txn).collect()
    assert [(r.customer_id, r.merchant_id) for r in got] == [("cus_c", "mer_b")] * 2
