"""The raw store: daily loads are idempotent, empty days clear, backfill equals
day-by-day loads, and the incremental refresh equals a full rebuild."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from paymetrics.operators import quality as dq
from paymetrics.operators.events import payment_events
from paymetrics.plans import build
from paymetrics.plans.models import Models
from paymetrics.sources import storage
from rows import ns, table

D = dt.date(2025, 9, 1)
D1 = dt.date(2025, 9, 2)


def _facts(spark):
    txn = table(
        spark,
        "transactions",
        {"transaction_id": "a", "transaction_created_at": ns(dt.datetime(2025, 9, 1, 10))},
        {"transaction_id": "a", "transaction_created_at": ns(dt.datetime(2025, 9, 1, 10))},  # a repeated delivery
        {"transaction_id": "b", "transaction_created_at": ns(dt.datetime(2025, 9, 1, 23, 59, 59)),
         "processing_time_ms": 5000},
        {"transaction_id": "c", "transaction_created_at": ns(dt.datetime(2025, 9, 2, 8))},
    )
    refunds = table(spark, "refunds", {"refund_id": "r1", "transaction_id": "a", "refund_created_at": ns(dt.datetime(2025, 9, 2, 9))})
    disputes = table(spark, "disputes", {"dispute_id": "d1", "transaction_id": "b", "dispute_created_at": ns(dt.datetime(2025, 9, 2, 9))})
    evts = payment_events(txn).withColumn("event_id", F.concat(F.lit("evt_"), F.col("event_type"), F.col("object_id")))
    evts = evts.select(*storage.RAW_SCHEMAS["payment_events"].fieldNames())
    return {"transactions": txn, "refunds": refunds, "disputes": disputes, "payment_events": evts}


def _stored(spark, root, table_name):
    return storage.read_stored(spark, root, table_name, with_load_date=True)


def test_retry_replaces_rather_than_appends(spark, scratch):
    facts = _facts(spark)
    for day in (D, D, D1, D):
        storage.land_and_load_day(spark, facts, scratch, day)
    counts = {(r.table_name, r.load_date): r.row_count
              for r in storage.stored_day_counts(spark, scratch, list(facts), D, D1).collect()}
    assert counts[("transactions", D)] == 3 and counts[("transactions", D1)] == 1
    assert counts[("refunds", D1)] == 1 and counts[("refunds", D)] == 0
    # b's success event (23:59:59 + 5 s) falls after midnight: stored once, under D+1.
    events = _stored(spark, scratch, "payment_events").filter("object_id = 'b'").collect()
    late = [e for e in events if e.event_type == "payment_intent.succeeded"]
    assert len(late) == 1 and late[0].load_date == D1
    clean = f"{scratch}-clean"
    for day in (D, D1):
        storage.land_and_load_day(spark, facts, clean, day)
    for t in facts:
        a, b = _stored(spark, scratch, t), _stored(spark, clean, t)
        assert diff(a.columns, a.collect(), b.columns, b.collect()) is None


def test_empty_batch_clears_the_day(spark, scratch):
    facts = _facts(spark)
    storage.land_and_load_day(spark, facts, scratch, D)
    empty = {t: df.limit(0) for t, df in facts.items()}
    storage.land_and_load_day(spark, empty, scratch, D)
    assert _stored(spark, scratch, "transactions").count() == 0


def test_backfill_equals_day_by_day_and_clears_stale_days(spark, scratch):
    facts = _facts(spark)
    one_by_one = f"{scratch}-days"
    for day in (D1, D):
        storage.land_and_load_day(spark, facts, one_by_one, day)
    # A stale day inside the range must be emptied by the backfill.
    stale = table(spark, "transactions", {"transaction_id": "old", "transaction_created_at": ns(dt.datetime(2025, 9, 3, 1))})
    storage.backfill(spark, stale, scratch, "transactions", dt.date(2025, 9, 3), dt.date(2025, 9, 3))
    got = build.backfill_days(spark, facts, scratch, D, dt.date(2025, 9, 3))
    counts = {(r.table_name, r.load_date): r.row_count for r in got.collect()}
    assert counts[("transactions", dt.date(2025, 9, 3))] == 0
    for t in facts:
        a, b = _stored(spark, scratch, t), _stored(spark, one_by_one, t)
        assert diff(a.columns, a.collect(), b.columns, b.collect()) is None


def test_incremental_refresh_equals_full_rebuild(spark, scratch):
    facts = {t: df for t, df in _facts(spark).items() if t != "payment_events"}
    storage.load_full(table(spark, "merchants", {}), scratch, "merchants")
    build.backfill_days(spark, facts, scratch, D, D)
    mart = f"{scratch}/marts/merchant_health_daily"
    build.publish_merchant_health(Models(spark, storage.stored_raw(spark, scratch)).merchant_health_daily, mart)
    storage.land_and_load_day(spark, facts, scratch, D1)
    refreshed = build.refresh_merchant_health(spark, scratch, mart, D1)
    full = Models(spark, storage.stored_raw(spark, scratch)).merchant_health_daily
    assert diff(refreshed.columns, refreshed.collect(), full.columns, full.collect()) is None
    # The late refund and dispute restated day D: a and b were refunded/disputed.
    day_d = [r for r in refreshed.collect() if r.metric_date == D][0]
    assert (day_d.refunded_transactions, day_d.disputed_transactions) == (2, 1)


def test_publish_partitions_and_clusters(spark, scratch):
    m = Models(spark, {t: df for t, df in _facts(spark).items()} | {"merchants": table(spark, "merchants", {})})
    path = f"{scratch}/mh"
    stored = build.publish_merchant_health(m.merchant_health_daily, path)
    assert diff(stored.columns, stored.collect(), m.merchant_health_daily.columns,
                m.merchant_health_daily.collect()) is None
    local = path.removeprefix("file:")
    assert sorted(p for p in os.listdir(local) if p.startswith("metric_date=")) == [
        "metric_date=2025-09-01", "metric_date=2025-09-02"]


def test_quality_gate_stops_the_build(spark, scratch):
    facts = _facts(spark)
    raw = facts | {"merchants": table(spark, "merchants", {}), "customers": table(spark, "customers", {})}
    with pytest.raises(dq.QualityGateError, match="transactions.unique.transaction_id"):
        build.build_warehouse(spark, raw, scratch, enforce=True)


def test_event_date_accepts_time_types_and_rejects_others(spark):
    df = spark.createDataFrame(
        [(ns(dt.datetime(2025, 9, 1, 23, 59)), dt.datetime(2025, 9, 1, 23, 59), dt.date(2025, 9, 1), "x")],
        "n long, t timestamp, d date, s string",
    )
    for column in ("n", "t", "d"):
        assert storage.with_event_date(df, column).first()["load_date"] == D
    for column in ("s", "missing"):
        with pytest.raises(ValueError):
            storage.with_event_date(df, column)


def test_missing_landing_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        storage.replace_day(spark, scratch, "transactions", D)


def test_daily_load_continues_a_baseline(spark, scratch):
    facts = _facts(spark)
    raw = facts | {"merchants": table(spark, "merchants", {}), "customers": table(spark, "customers", {})}
    build.baseline_full_build(spark, raw, scratch, enforce=False)
    before = [r for r in spark.read.parquet(f"{scratch}/marts/monetization_daily").collect() if r.metric_date == D]
    later = dt.date(2025, 9, 3)
    new = table(spark, "transactions", {"transaction_id": "n", "transaction_created_at": ns(dt.datetime(2025, 9, 3, 1))})
    build.daily_increment_load(spark, facts | {"transactions": facts["transactions"].unionByName(new)}, scratch, later, enforce=False)
    assert _stored(spark, scratch, "transactions").count() == 5
    after = spark.read.parquet(f"{scratch}/marts/monetization_daily").collect()
    assert [r for r in after if r.metric_date == D] == before
    assert later in {r.metric_date for r in after}


def test_files_beside_the_days_are_an_error(spark, scratch):
    table(spark, "transactions", {}).write.parquet(storage.table_root(scratch, "transactions"))
    with pytest.raises(ValueError, match="beside the day folders"):
        storage.read_stored(spark, scratch, "transactions")


def test_failed_reload_keeps_the_day(spark, scratch):
    facts = _facts(spark)
    storage.land_and_load_day(spark, facts, scratch, D)
    landed = storage.landing_path(scratch, "transactions", D).removeprefix("file:")
    for name in os.listdir(landed):
        if name.endswith(".parquet"):  # a file cut off in transfer
            with open(f"{landed}/{name}", "r+b") as file:
                file.truncate(200)
        elif name.endswith(".crc"):
            with open(f"{landed}/{name}", "r+b") as file:
                file.truncate(8)
    with pytest.raises(Exception):
        storage.replace_day(spark, scratch, "transactions", D)
    assert _stored(spark, scratch, "transactions").count() == 3


def test_refresh_after_a_corrected_reload(spark, scratch):
    facts = {t: df for t, df in _facts(spark).items() if t != "payment_events"}
    storage.load_full(table(spark, "merchants", {}), scratch, "merchants")
    build.backfill_days(spark, facts, scratch, D, D1)
    mart = f"{scratch}/marts/merchant_health_daily"
    build.publish_merchant_health(Models(spark, storage.stored_raw(spark, scratch)).merchant_health_daily, mart)
    corrected = facts | {"refunds": facts["refunds"].limit(0)}
    refreshed = build.reload_and_refresh(spark, corrected, scratch, mart, D1)
    full = Models(spark, storage.stored_raw(spark, scratch)).merchant_health_daily
    assert diff(refreshed.columns, refreshed.collect(), full.columns, full.collect()) is None
    assert sum(r.refunded_transactions for r in refreshed.collect()) == 0
