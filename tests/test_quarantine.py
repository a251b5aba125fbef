"""Builds whose checks block: each gate stops the next layer, and a quarantine lets the rest pass."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from paymetrics.operators.quality import QualityGateError
from paymetrics.plans import build, jobs
from paymetrics.plans.reference_sql import QUARANTINED_RECORDS_SQL
from rows import ns, table

LAYERS = ["raw", "staging", "intermediate", "marts", "star"]


def _raw(spark, transactions=({},), refunds=({},), disputes=({},), merchants=({},)):
    rows = {"transactions": transactions, "refunds": refunds, "disputes": disputes, "merchants": merchants, "customers": ({},)}
    return {name: table(spark, name, *given) for name, given in rows.items()}


@pytest.mark.parametrize(("layer", "fault"), [
    ("staging", {"risk_score": 2.0}),
    ("intermediate", {"status": "requires_payment_method", "failure_code": "made_up_code"}),
    ("marts", {"card_brand": None}),
    ("star", {"customer_id": "nobody"}),
])
def test_a_failing_layer_stops_the_next(spark, scratch, layer, fault):
    with pytest.raises(QualityGateError) as stopped:
        build.build_warehouse(spark, _raw(spark, [fault]), scratch, enforce=True)
    assert stopped.value.layer == layer
    checked = sorted(os.listdir(f"{scratch.removeprefix('file:')}/checks"))
    assert checked == sorted(LAYERS[: LAYERS.index(layer) + 1])
    assert os.path.exists(f"{scratch.removeprefix('file:')}/marts") == (layer in ("marts", "star"))


def test_quarantined_records_and_what_hangs_on_them(spark, scratch):
    # Made-up faulty deliveries beside a good payment that came in two versions.
    raw = _raw(
        spark,
        [
            {"status": "processing"}, {"data_version": 2}, {"data_version": 2}, {"data_version": None, "currency": "EURO"},
            {"transaction_id": "closed", "merchant_id": "mer_2"},
            {"transaction_id": "old", "transaction_created_at": ns(dt.datetime(2024, 12, 31, 23))},
            {"transaction_id": "code", "status": "requires_payment_method"},
            {"transaction_id": "wallet", "payment_method_type": "wallet", "card_brand": None, "merchant_country": None},
            {"transaction_id": "pending", "status": "processing", "card_brand": None},
        ],
        [{}, {}, {"refund_id": "re_2", "transaction_id": "old"}, {"refund_id": "re_3", "transaction_id": "nowhere"}],
        [{}, {"dispute_id": "dp_2", "dispute_status": "LOST"}],
        [{}, {"merchant_id": "mer_2", "account_status": None}],
    )
    found = build.gated_full_build(spark, raw, scratch).collect()
    assert {(row.table_name, row.record_id) for row in found} == {
        ("merchants", "mer_2"), ("transactions", "closed"), ("transactions", "old"), ("transactions", "code"),
        ("refunds", "re_2"), ("refunds", "re_3"), ("disputes", "dp_2"),
    }
    assert len(found) == 7 and all(row.reason for row in found)
    assert spark.read.parquet(f"{scratch}/checks/star").where("not passed").isEmpty()
    facts = {row.transaction_id: row.status for row in spark.read.parquet(f"{scratch}/marts/fact_transactions").collect()}
    assert facts == {"pi_1": "succeeded", "wallet": "succeeded"}
    assert spark.read.parquet(f"{scratch}/quarantine/refunds").where("quarantine_reason is null").isEmpty()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_quarantine_equals_its_sql(spark, data_dir, sample):
    folder = data_dir / sample
    if not folder.exists():
        pytest.skip(f"no {sample} tables")
    con = duckdb.connect()
    for name in ("customers", "merchants", "payment_methods", "transactions", "refunds", "disputes", "payment_events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    found = jobs.gated_full_build(spark, str(folder)).select("table_name", "record_id").collect()
    assert sorted(map(tuple, found)) == sorted(con.sql(QUARANTINED_RECORDS_SQL).fetchall())
