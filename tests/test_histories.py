"""Hand-computed cases for identities, histories, the decline lookup and period comparisons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paymetrics.operators import audits, history, identity, kpis, star
from paymetrics.plans import build
from paymetrics.plans.models import Models
from paymetrics.sources import storage
from paymetrics.sources.lookup import checked_failure_reasons
from paymetrics.sources.schemas import RAW_SCHEMAS
from rows import ns, table


def at(day: int, hour: int = 12, month: int = 9) -> int:
    return ns(dt.datetime(2025, month, day, hour))


def models(spark, lookup=None, **tables):
    return Models(spark, {name: table(spark, name, *tables.get(name, ())) for name in RAW_SCHEMAS}, lookup)


def test_accounts_link_through_persons_and_cards(spark):
    m = models(
        spark,
        customers=[{"customer_id": c, "customer_unique_id": p} for c, p in [("a", "p1"), ("b", "p1"), ("c", "p2"), ("d", " "), ("e", " "), ("f", "p3")]],
        payment_methods=[
            {"payment_method_id": str(n), "customer_id": c, "card_fingerprint_token": t}
            for n, (c, t) in enumerate([("b", "x"), ("c", "x"), ("d", None), ("e", None), ("f", "y"), ("f", "y"), ("unknown", "y")])
        ],
    )
    linked = identity.linked_customer_accounts(m.raw["customers"], m.raw["payment_methods"])
    assert sorted(map(tuple, linked.collect())) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]


def test_identity_groups_count_statuses(spark):
    rows = [("b", "p", " Active "), ("a", "p", None), ("c", "p", "closed"), ("d", "P", "active")]
    m = models(spark, customers=[{"customer_id": c, "customer_unique_id": p, "account_status": s} for c, p, s in rows])
    assert [tuple(r) for r in identity.customer_identity_groups(m.stage_customers).collect()] == [("p", 3, 1, 0, 1, 1, ["a", "b", "c"])]


def test_merchant_pair_that_returns_is_a_new_version(spark):
    pairs = [(1, 10, "1"), (1, 10, "1"), (1, 11, "1"), (2, 9, "2"), (2, 10, None), (3, 9, "1")]
    m = models(
        spark,
        transactions=[{"transaction_id": str(n), "transaction_created_at": at(d, h), "mcc": c} for n, (d, h, c) in enumerate(pairs)],
        merchants=[{"mcc": 3}, {"merchant_id": "mer_2", "mcc": 7}],
    )
    got = history.merchant_attribute_history(m.stage_transactions, m.stage_merchants).orderBy("merchant_id", "version").collect()
    day = lambda moment: moment and moment.day
    current = [r.mcc for r in m.stage_merchants.orderBy("merchant_id").collect()]
    assert [(r.merchant_id, r.version, r.mcc, day(r.valid_from), day(r.valid_to), r.is_current) for r in got] == [
        ("mer_1", 1, "1", 1, 2, False), ("mer_1", 2, "2", 2, 3, False), ("mer_1", 3, "1", 3, None, False),
        ("mer_1", 4, current[0], None, None, True), ("mer_2", 1, current[1], None, None, True),
    ]


def test_payment_state_from_events(spark):
    # Payloads cut off or missing are made up to stand for damaged deliveries.
    refund = {"event_type": "refund.created", "object_type": "refund", "object_id": "re_1"}
    events = [
        {}, {},
        {"event_id": "evt_2", "event_type": "payment_intent.processing", "event_created_at": at(2), "payload_json": None},
        {"event_id": "evt_3", "event_type": "payment_intent.succeeded", "event_created_at": at(2)},
        {"event_id": "evt_0", "event_type": "payment_intent.payment_failed", "event_created_at": at(1)},
        {"event_id": "evt_4", **refund, "payload_json": '{"amount_minor":200}'},
        {"event_id": "evt_4", **refund, "payload_json": '{"amount_minor":200}'},
        {"event_id": "evt_5", **refund, "payload_json": '{"amount_minor":300,"curr'},
        {"event_id": "evt_6", **refund, "transaction_id": None},
    ]
    raw = table(spark, "payment_events", *events)
    assert [tuple(r) for r in history.payment_state_replay(raw).collect()] == [
        ("pi_1", at(1), 1500, "USD", "processing", at(2), 2, 200, 0, 2)
    ]
    assert sorted(r.event_id for r in history.unreadable_events(raw).collect()) == ["evt_2", "evt_5"]


def test_declines_recovered_within_the_days(spark):
    declined = {"status": "requires_payment_method", "failure_code": "card_declined"}
    m = models(spark, transactions=[
        {"transaction_id": "a", "transaction_created_at": at(1), **declined},
        {"transaction_id": "b", "transaction_created_at": at(2), **declined},
        {"transaction_id": "c", "transaction_created_at": at(9)},
        {"transaction_id": "d", "transaction_created_at": at(9), **declined},
        {"transaction_id": "e", "transaction_created_at": at(8), "merchant_id": "mer_2", **declined},
    ])
    got = kpis.decline_recovery_outcomes(m.stage_transactions, m.failure_reasons).collect()
    assert [tuple(r) for r in got] == [("USD", "card_declined", "low", 4, 1, Decimal("60.00"), Decimal("15.00"), 25.0)]


def test_health_change_adds_counts_before_dividing(spark):
    m = models(spark, merchants=[{}], transactions=[
        {"transaction_id": "a", "transaction_created_at": at(1)},
        {"transaction_id": "b", "transaction_created_at": at(3)},
        {"transaction_id": "c", "transaction_created_at": at(4), "status": "requires_payment_method"},
        {"transaction_id": "d", "transaction_created_at": at(4), "currency": "EUR"},
        {"transaction_id": "e", "transaction_created_at": at(5)},
    ], refunds=[{"transaction_id": "b"}])
    got = {r.metric: tuple(r)[2:] for r in kpis.merchant_health_change(m.merchant_health_daily, dt.date(2025, 9, 4), 2).collect()}
    assert got["authorization"] == (3, pytest.approx(200 / 3), 1, 100.0, pytest.approx(-100 / 3))
    assert got["refund"] == (2, 50.0, 1, 0.0, 50.0)


def test_drilldown_filters_then_counts_each_attribute(spark):
    m = models(spark, customers=[{}], merchants=[{}], transactions=[
        {"transaction_id": "a", "transaction_created_at": at(6)},  # a Saturday
        {"transaction_id": "b", "transaction_created_at": at(8), "status": "canceled"},
        {"transaction_id": "c", "transaction_created_at": at(8), "customer_id": "unknown", "card_brand": "amex"},
    ])
    joined = star.with_attributes(m.fact_transactions, m.dim_customer, m.dim_merchant, m.dim_date)
    of = lambda df: {(r.attribute, r.value): (r.eligible_transactions, r.successful_transactions) for r in df.collect()}
    assert of(star.star_drilldown(joined, ["is_weekday", "customer_segment", "merchant_is_active"])) == {
        ("is_weekday", "false"): (1, 1), ("is_weekday", "true"): (2, 1), ("customer_segment", "individual"): (2, 1),
        ("customer_segment", None): (1, 1), ("merchant_is_active", "true"): (3, 2),
    }
    assert of(star.star_drilldown(joined, ["quarter_number"], {"card_brand": "visa"}, dt.date(2025, 9, 7))) == {("quarter_number", "3"): (1, 0)}


HEADER = "failure_code,failure_category,failure_recoverability,recovery_action,notes\n"


def test_lookup_file_is_checked_and_used(spark, tmp_path):
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text(HEADER + "lost_card,hard_decline,low,stop,made up\n")
    bad.write_text(HEADER + "lost_card,hard_decline,low,stop,\nlost_card,hard,low,stop,\n")
    declines = [{"transaction_id": str(n), "status": "requires_payment_method", "failure_code": c} for n, c in enumerate(["lost_card", "lost_card", None])]
    m = models(spark, str(good), transactions=declines)
    assert {tuple(r) for r in audits.decline_lookup_audit(m.stage_transactions, m.failure_reasons).collect()} == {("lost_card", True, 2), (None, False, 1)}
    assert m.classified_failures.filter("failure_category = 'hard_decline'").count() == 2
    with pytest.raises(ValueError, match="repeated failure_code.*unknown failure_category"):
        checked_failure_reasons(spark, str(bad))


def test_later_days_continue_the_baseline(spark, tmp_path):
    m = models(
        spark, customers=[{}], merchants=[{}], payment_methods=[{}], payment_events=[{}], disputes=[{}],
        transactions=[{"transaction_id": "a", "transaction_created_at": at(1)}, {"transaction_id": "b", "transaction_created_at": at(4)}],
        refunds=[{"transaction_id": "a", "refund_created_at": at(5)}],
    )
    got = build.continue_history(spark, m.raw, str(tmp_path), dt.date(2025, 9, 3), enforce=False)
    assert {(r.load_date.day, r.loaded_by, r.row_count) for r in got.filter("table_name = 'transactions'").collect()} == {(1, "baseline", 1), (4, "daily", 1)}
    stored = Models(spark, storage.stored_raw(spark, str(tmp_path))).merchant_health_daily
    assert sorted(map(str, stored.collect())) == sorted(map(str, m.merchant_health_daily.collect()))


def test_rows_without_a_creation_time_belong_to_the_baseline(spark, tmp_path):
    m = models(
        spark, customers=[{}], merchants=[{}], payment_methods=[{}], payment_events=[{}], disputes=[{}],
        transactions=[{"transaction_id": "a", "transaction_created_at": at(1)}, {"transaction_id": "b", "transaction_created_at": at(4)}, {"transaction_id": "c", "transaction_created_at": None}],
        refunds=[{"transaction_id": "a", "refund_created_at": None}],
    )
    got = build.continue_history(spark, m.raw, str(tmp_path), dt.date(2025, 9, 3), enforce=False).collect()
    assert {(r.table_name, r.row_count) for r in got if r.load_date is None and r.loaded_by == "baseline"} >= {("transactions", 1), ("refunds", 1)}
    assert sum(r.row_count for r in got if r.table_name == "transactions") == 3
