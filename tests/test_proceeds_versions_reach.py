"""Merchant versions at payment time, customer reach, health refreshes and tables stored by payment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff
from paymetrics.operators import exposure, reach
from paymetrics.operators.history import payments_with_merchant_version
from paymetrics.operators.staging import stage_disputes, stage_refunds, stage_transactions
from paymetrics.plans import build, jobs
from paymetrics.plans.models import Models
from paymetrics.sources import storage
from rows import ns, table


def test_a_merchant_that_moved_has_both_countries(spark):
    day = lambda number: dt.datetime(2025, 9, number)
    versions = spark.createDataFrame(
        [("m", 1, "5411", "US", day(2), day(5), False), ("m", 2, "5411", "CA", day(5), None, True), ("new", 1, "1", "DE", None, None, True)],
        "merchant_id string, version int, mcc string, merchant_country string, valid_from timestamp, valid_to timestamp, is_current boolean",
    )
    paid = [("before", "m", day(1)), ("at", "m", day(2)), ("old", "m", day(4)), ("moved", "m", day(5)), ("late", "m", day(9)), ("open", "new", day(3)), ("lost", "gone", day(3)), ("undated", "m", None)]
    fact = spark.createDataFrame([(*row, "0", "XX", 1.0, "USD", 1) for row in paid], "transaction_id string, merchant_id string, transaction_created_at timestamp, mcc string, merchant_country string, amount double, currency string, is_successful long")
    found = {row.transaction_id: (row.merchant_version, row.merchant_country, row.is_current) for row in payments_with_merchant_version(fact, versions).collect()}
    us, ca = (1, "US", False), (2, "CA", True)
    assert found == {"before": us, "at": us, "old": us, "moved": ca, "late": ca, "undated": us, "open": (1, "DE", True), "lost": (None, None, None)}


def test_versions_keep_every_payment(spark, data_dir):
    folder = str(data_dir / "odd")
    facts, found = jobs.fact_transactions(spark, folder), jobs.payments_with_merchant_version(spark, folder)
    assert found.count() == facts.count()


def test_reach_is_close_to_exact_counts(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    active: dict = {}
    for row in jobs.customer_daily_activity(spark, folder).select("customer_id", F.trunc("transaction_date", "month").cast("date").alias("month")).distinct().collect():
        active.setdefault(row.month, set()).add(row.customer_id)
    before: set = set()
    for row in sorted(jobs.customer_reach_by_period(spark, folder).collect()):
        now = active.pop(row.period_start)
        assert abs(row.active_customers - len(now)) <= 0.05 * len(now)
        for value, exact in ((row.new_customers, now - before), (row.lost_customers, before - now)):
            assert abs(value - len(exact)) <= 0.05 * len(now | before)
        before = now
    assert not active


def test_periods_without_activity(spark):
    daily = spark.createDataFrame([(dt.date(2025, 1, 31), "a"), (dt.date(2025, 1, 31), "a"), (dt.date(2025, 3, 1), "b")], "transaction_date date, customer_id string")
    months = reach.calendar_months(dt.date(2025, 1, 31), dt.date(2025, 3, 1))
    found = sorted(tuple(row)[2:] for row in reach.customer_reach(reach.daily_customers(daily), months).collect())
    assert months[1] == (dt.date(2025, 2, 1), dt.date(2025, 2, 28)) and found == [(0, 0, 1), (1, 1, 0), (1, 1, 0)]


@pytest.mark.parametrize("reloaded", ["more", "none"])
def test_health_refresh_after_a_reload(spark, scratch, reloaded):
    day = dt.date(2025, 9, 10)
    pay = lambda name, customer, days: {"transaction_id": name, "customer_id": customer, "transaction_created_at": ns(dt.datetime(2025, 9, 10) + dt.timedelta(days=days))}
    payments = table(spark, "transactions", pay("a", "x", 0), pay("b", "x", -5), pay("c", "x", 29), pay("d", "x", 30), pay("e", "y", 3), pay("f", "y", 0), pay("g", "z", 1))
    storage.load_full(payments, scratch, "transactions")
    mart = f"{scratch}/marts/health"
    storage.publish(Models(spark, storage.stored_raw(spark, scratch)).customer_payment_health, mart, ["transaction_date"])
    untouched = {file for file in spark.read.parquet(mart).inputFiles() if "09-11" in file or "10-10" in file}
    again = table(spark, "transactions", pay("h", "w", 0), pay("a", "x", 0)) if reloaded == "more" else payments.limit(0)
    storage.land_and_load_day(spark, {"transactions": again}, scratch, day)
    found = build.refresh_customer_health(spark, scratch, mart, day)
    whole = Models(spark, storage.stored_raw(spark, scratch)).customer_payment_health
    assert diff(found.columns, found.collect(), whole.columns, whole.collect()) is None
    assert len(untouched) == 2 and untouched <= set(spark.read.parquet(mart).inputFiles())


def test_tables_stored_by_payment_join_without_a_shuffle(spark, scratch):
    payments = table(spark, "transactions", {"transaction_id": "a", "amount_minor": 1000}, {"transaction_id": "b", "status": "canceled"})
    refunds = table(spark, "refunds", *[{"refund_id": "r", "transaction_id": "a", "amount_minor": 700}] * 2, {"refund_id": "s", "transaction_id": "a", "amount_minor": 500, "refund_status": " Succeeded "})
    disputes = table(spark, "disputes", {"dispute_id": "d", "transaction_id": "b", "amount_minor": 100, "dispute_status": "lost"})
    tables = {"p": exposure.latest_payments(stage_transactions(payments)), "r": stage_refunds(refunds), "d": stage_disputes(disputes)}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exposure.payment_exposure(*(storage.store_bucketed(df, f"{scratch}/{name}", "transaction_id") for name, df in tables.items()))
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
        rows = {row.transaction_id: (float(row.refunded_amount), float(row.retained_amount), row.gave_back_too_much) for row in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == {"a": (12.0, -2.0, True), "b": (0.0, -1.0, True)}
