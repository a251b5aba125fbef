"""Hand-computed cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymetrics.functions import money_share_pct, ns_to_date, ns_to_timestamp, strip_unicode
from paymetrics.operators import events, marts, star
from paymetrics.plans.models import Models
from rows import ns, table


def models(spark, **tables):
    raw = {name: table(spark, name, *rows) for name, rows in tables.items()}
    for name in ("transactions", "refunds", "disputes", "merchants", "customers", "payment_methods"):
        raw.setdefault(name, table(spark, name, {}).limit(0))
    return Models(spark, raw)


def test_jpy_is_tested_on_the_raw_currency(spark):
    m = models(spark, transactions=[
        {"transaction_id": "a", "currency": "USD"},
        {"transaction_id": "b", "currency": "JPY"},
        {"transaction_id": "c", "currency": " jpy "},
    ])
    got = {r.transaction_id: (r.amount, r.currency) for r in m.stage_transactions.collect()}
    assert got == {
        "a": (Decimal("15.00"), "USD"),
        "b": (Decimal("1500.00"), "JPY"),
        "c": (Decimal("15.00"), "JPY"),
    }


def test_three_success_rates(spark):
    statuses = ["succeeded", "requires_payment_method", "canceled", "requires_action", "processing"]
    m = models(
        spark,
        transactions=[{"transaction_id": f"t{i}", "status": s} for i, s in enumerate(statuses)],
        merchants=[{}],
    )
    card = m.card_auth_rates_daily.collect()[0]
    assert (card.eligible_transactions, card.failed_transactions, card.authorization_rate) == (4, 3, 25.0)
    mh = m.merchant_health_daily.collect()[0]
    assert (mh.total_transactions, mh.eligible_payment_attempts, mh.merchant_authorization_rate_pct) == (5, 2, 50.0)
    assert m.monetization_daily.collect()[0].transaction_success_rate == pytest.approx(0.2)


def test_canceled_only_day_has_null_rates(spark):
    m = models(spark, transactions=[{"status": "canceled"}], merchants=[{}])
    mh = m.merchant_health_daily.collect()[0]
    assert [mh.merchant_authorization_rate_pct, mh.merchant_refund_rate_pct,
            mh.merchant_dispute_rate_pct, mh.merchant_lost_dispute_rate_pct] == [None] * 4


def test_refunds_of_any_status_and_lost_disputes(spark):
    m = models(
        spark,
        transactions=[{}],
        refunds=[{"refund_id": "r1", "amount_minor": 300}, {"refund_id": "r2", "amount_minor": 200, "refund_status": "failed"}],
        disputes=[{"dispute_id": "d1", "dispute_status": "won"}, {"dispute_id": "d2", "dispute_status": "lost"},
                  {"dispute_id": "d3", "dispute_status": "LOST"}],
        merchants=[{}],
    )
    r = m.refunds_by_transaction.collect()[0]
    assert (r.refund_count, r.refunded_amount) == (2, Decimal("5.00"))
    d = m.disputes_by_transaction.collect()[0]
    assert (d.dispute_count, d.lost_dispute_count, d.has_lost_dispute) == (3, 1, 1)
    mh = m.merchant_health_daily.collect()[0]
    assert (mh.total_transactions, mh.refunded_transactions, mh.disputed_transactions,
            mh.lost_dispute_transactions) == (1, 1, 1, 1)


def test_late_refund_lands_on_the_payment_day(spark):
    m = models(
        spark,
        transactions=[{"transaction_created_at": ns(dt.datetime(2025, 9, 1, 10))}],
        refunds=[{"refund_created_at": ns(dt.datetime(2025, 10, 15)), "amount_minor": 250}],
    )
    row = m.monetization_daily.collect()[0]
    assert (row.metric_date, row.refund_volume) == (dt.date(2025, 9, 1), Decimal("2.50"))


def test_risk_buckets_and_fee_bands(spark):
    risks = [0.1999, 0.2, 0.5, 0.8, None]
    m = models(spark, transactions=[{"transaction_id": f"t{i}", "risk_score": r} for i, r in enumerate(risks)],
               merchants=[{"merchant_id": f"m{i}", "processing_fee_pct": f}
                          for i, f in enumerate([0.0199, 0.02, 0.03, None])])
    got = {r.transaction_id: r.risk_bucket for r in m.authorization_attempts.collect()}
    assert [got[f"t{i}"] for i in range(5)] == ["low", "medium", "high", "very_high", "very_high"]
    bands = {r.merchant_id: r.processing_fee_band for r in m.dim_merchant.collect()}
    assert [bands[f"m{i}"] for i in range(4)] == ["low", "medium", "high", "low"]


def test_unmapped_decline_keeps_null_classes(spark):
    m = models(spark, transactions=[{"status": "requires_payment_method", "failure_code": "lost_card"}])
    f = m.classified_failures.collect()[0]
    assert (f.failure_category, f.failure_recoverability, f.recovery_action) == (None, None, None)
    seg = m.failure_opportunity_daily.collect()[0]
    assert (seg.recoverable_transaction_count, seg.recoverable_failure_pct) == (0, Decimal("0.00"))


def test_pareto_shares(spark):
    values = [5000, 2500, 2500]
    codes = ["card_declined", "do_not_honor", "expired_card"]
    m = models(spark, transactions=[
        {"transaction_id": f"t{i}", "status": "requires_payment_method", "failure_code": c, "amount_minor": v}
        for i, (c, v) in enumerate(zip(codes, values))
    ])
    rows = sorted(m.failure_opportunity_daily.collect(), key=lambda r: r.cumulative_failed_value_share_of_day)
    assert [r.failed_value_share_of_day for r in rows] == [Decimal("50.00"), Decimal("25.00"), Decimal("25.00")]
    assert [r.cumulative_failed_value_share_of_day for r in rows] == [Decimal("50.00"), Decimal("75.00"), Decimal("100.00")]
    # Ties on value are broken by the grain columns ascending: do_not_honor before expired_card.
    assert [r.failure_code for r in rows] == ["card_declined", "do_not_honor", "expired_card"]


def test_rolling_window_counts_calendar_days(spark):
    days = [dt.datetime(2025, 9, 1, 9), dt.datetime(2025, 9, 30, 9), dt.datetime(2025, 10, 1, 9)]
    m = models(spark, transactions=[
        {"transaction_id": f"t{i}", "status": "requires_payment_method", "transaction_created_at": ns(d)}
        for i, d in enumerate(days)
    ])
    rows = sorted(m.customer_payment_health.collect(), key=lambda r: r.transaction_date)
    assert [r.rolling_30d_failure_count for r in rows] == [1, 2, 2]
    assert [r.is_repeat_failure_customer for r in rows] == [False, True, True]
    assert all(r.no_recent_success_flag for r in rows)


def test_calendar_weeks_and_month_lengths(spark):
    cal = {r.calendar_date: r for r in star.dim_date(spark).collect()}
    assert len(cal) == 2191
    assert (cal[dt.date(2025, 1, 4)].week_number, cal[dt.date(2025, 1, 4)].day_of_week) == (0, 6)
    assert (cal[dt.date(2025, 1, 5)].week_number, cal[dt.date(2025, 1, 5)].day_of_week) == (1, 7)
    assert cal[dt.date(2028, 2, 1)].days_in_month == 29
    assert cal[dt.date(2025, 1, 5)].quarter_number == "1"


def test_last_nanosecond_stays_in_its_day(spark):
    df = spark.createDataFrame([(1756684799999999999,)], "x long")
    row = df.select(ns_to_timestamp("x").alias("t"), ns_to_date("x").alias("d")).collect()[0]
    assert row.t == dt.datetime(2025, 8, 31, 23, 59, 59, 999999)
    assert row.d == dt.date(2025, 8, 31)


def test_unicode_strip_and_case(spark):
    # Made-up status values with tab, no-break and ideographic spaces.
    df = spark.createDataFrame([("Succeeded\t",), (" EUR　",), (None,)], "s string")
    got = [r[0] for r in df.select(F.lower(strip_unicode("s"))).collect()]
    assert got == ["succeeded", "eur", None]


def test_rounding_of_counts_and_money(spark):
    m = models(
        spark,
        transactions=[{"transaction_id": f"s{i}"} for i in range(23)]
        + [{"transaction_id": f"d{i}", "status": "requires_payment_method"} for i in range(137)],
        merchants=[{}],
    )
    assert m.card_auth_rates_daily.collect()[0].authorization_rate == 14.38
    assert m.merchant_health_daily.collect()[0].merchant_authorization_rate_pct == 14.37
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("3.00")), (Decimal("-1.00"), Decimal("8.00"))],
                               "a decimal(31,2), b decimal(31,2)")
    got = [r[0] for r in df.select(money_share_pct("a", "b")).collect()]
    assert got == [Decimal("33.33"), Decimal("-12.50")]


def test_unknown_merchant_keeps_its_row(spark):
    m = models(spark, transactions=[{"merchant_id": "mer_unknown"}], merchants=[{}], customers=[{}])
    mh = m.merchant_health_daily.collect()[0]
    assert (mh.merchant_id, mh.merchant_tier, mh.total_transactions) == ("mer_unknown", None, 1)
    failed = {r.rule_id: r.failures for r in m.star_checks().collect()}
    assert failed["fact_transactions.relationships.merchant_id"] == 1


def test_lifecycle_event_times_and_repeatable_ids(spark):
    t0 = ns(dt.datetime(2025, 9, 1, 23, 59, 59, 500000))
    raw = table(spark, "transactions", {"transaction_created_at": t0, "processing_time_ms": 1000})
    evs = sorted(events.payment_events(raw).collect(), key=lambda r: r.event_created_at)
    assert [e.event_created_at - t0 for e in evs] == [0, 550_000_000, 1_000_000_000]
    assert [e.payload_json for e in evs] == [
        '{"amount_minor":1500,"currency":"USD","status":"requires_confirmation"}',
        '{"status":"processing"}',
        '{"status":"succeeded"}',
    ]
    empty = table(spark, "refunds", {}).limit(0)
    day = dt.date(2025, 9, 1)
    once = events.event_log_daily(raw, empty, table(spark, "disputes", {}).limit(0), day).collect()
    again = events.event_log_daily(raw.repartition(3), empty, table(spark, "disputes", {}).limit(0), day).collect()
    assert [e.event_id for e in once] == [e.event_id for e in again]
    assert len({e.event_id for e in once}) == 3
    # The success event falls after midnight and still belongs to the payment's day.
    assert max(e.event_created_at for e in once) >= ns(dt.date(2025, 9, 2))


def test_unknown_parent_fails_adjustment_events(spark):
    txn = table(spark, "transactions", {})
    refunds = table(spark, "refunds", {"transaction_id": "pi_missing"})
    disputes = table(spark, "disputes", {}).limit(0)
    adjusted = events.adjustment_events(refunds, disputes, txn)
    for read in (adjusted.collect, adjusted.count, adjusted.select("event_type").collect):
        with pytest.raises(Exception, match="unknown parent payment"):
            read()


def test_snapshot_cross_border(spark):
    m = models(spark, transactions=[{}, {"transaction_id": "pi_2", "payment_method_id": "pm_2"}],
               merchants=[{}])
    methods = table(spark, "payment_methods", {}, {"payment_method_id": "pm_2", "issuer_country": None,
                                                   "payment_method_type": "bank_transfer"})
    got = {r.transaction_id: (r.issuer_country, r.is_cross_border)
           for r in events.snapshot_attributes(m.stage_transactions, m.stage_merchants, methods).collect()}
    assert got == {"pi_1": ("US", False), "pi_2": ("UNKNOWN", True)}


def test_merchant_health_uses_current_attributes(spark):
    m = models(spark, transactions=[{"merchant_country": "FR", "mcc": "5812"}],
               merchants=[{"merchant_country": "DE", "mcc": 5411}])
    mh = m.merchant_health_daily.collect()[0]
    card = m.card_auth_rates_daily.collect()[0]
    assert (mh.merchant_country, mh.mcc) == ("DE", "5411")
    assert card.merchant_country == "FR"


def test_per_currency_shares_never_mix_currencies(spark):
    m = models(spark, transactions=[
        {"transaction_id": "e", "status": "requires_payment_method", "failure_code": "card_declined", "currency": "EUR"},
        {"transaction_id": "u", "status": "requires_payment_method", "failure_code": "card_declined", "currency": "USD",
         "amount_minor": 4500},
    ])
    per_currency = {r.currency: r.failed_value_share_of_day
                    for r in marts.failure_opportunity(m.classified_failures, per_currency=True).collect()}
    mixed = {r.currency: r.failed_value_share_of_day for r in m.failure_opportunity_daily.collect()}
    assert per_currency == {"EUR": Decimal("100.00"), "USD": Decimal("100.00")}
    assert mixed == {"EUR": Decimal("25.00"), "USD": Decimal("75.00")}


def test_snapshot_of_a_hot_merchant_without_broadcast(spark):
    # One merchant holds most payments, and one payment is delivered fifty times.
    payments = [{"transaction_id": f"p{i}", "merchant_id": "hot" if i % 4 else f"m{i % 7}"} for i in range(400)]
    m = models(spark, transactions=payments + [{"transaction_id": "copy", "merchant_id": "hot"}] * 50,
               merchants=[{"merchant_id": "hot", "merchant_country": "FR"}, *({"merchant_id": f"m{i}"} for i in range(7))])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = events.snapshot_attributes(m.stage_transactions, m.stage_merchants, table(spark, "payment_methods", {})).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(got) == 450
    assert sum(r.merchant_country == "FR" for r in got) == 350


def test_latest_versions_keep_one_row_per_payment(spark):
    from paymetrics.operators.audits import latest_payment_versions

    m = models(spark, transactions=[
        {"transaction_id": "a", "status": "processing", "data_version": 1},
        {"transaction_id": "a", "status": "succeeded", "data_version": 2},
        {"transaction_id": "a", "status": "succeeded", "data_version": 2},  # a repeated delivery
        {"transaction_id": "b", "status": "canceled", "data_version": None},
    ])
    got = {r.transaction_id: (r.status, r.data_version) for r in latest_payment_versions(m.stage_transactions).collect()}
    assert got == {"a": ("succeeded", 2), "b": ("canceled", None)}


def test_status_of_a_payment_without_version(spark):
    from paymetrics.operators.audits import event_status_reconciliation

    m = models(spark, transactions=[{"data_version": None, "status": "succeeded"}])
    raw_events = events.payment_events(table(spark, "transactions", {"data_version": None}))
    assert event_status_reconciliation(m.stage_transactions, raw_events).count() == 0


def test_plain_cutoff_is_utc(spark):
    from paymetrics.operators.audits import late_refund_restatement

    m = models(spark, transactions=[{}], refunds=[{"refund_created_at": ns(dt.datetime(2026, 1, 1, 2))}])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for hour, late in ((0, 1), (3, 0)):
            cutoff = dt.datetime(2026, 1, 1, hour)
            assert late_refund_restatement(m.stage_transactions, m.stage_refunds, cutoff).count() == late
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
