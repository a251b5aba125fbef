"""Customer versions against hand-written ones as snapshots arrive."""

from __future__ import annotations

import datetime as dt

from paymetrics.plans.snapshots import add_customer_snapshot, read_customer_history
from rows import table

JULY, AUGUST, SEPTEMBER = (dt.date(2026, month, 1) for month in (7, 8, 9))


def test_versions_follow_the_snapshots(spark, scratch):
    path = f"{scratch}/history"
    snapshot = lambda **risks: table(spark, "customers", *({"customer_id": name, "risk_level": risk} for name, risk in risks.items()))
    versions = lambda history: sorted((r.customer_id, r.version, r.risk_level, r.valid_from, r.valid_to, r.is_current) for r in history.collect())

    assert versions(read_customer_history(spark, path)) == []
    add_customer_snapshot(snapshot(same="low", moved="low", gone="high", back=None), JULY, path)
    add_customer_snapshot(snapshot(same=" LOW", moved="high", new="low"), AUGUST, path)
    expected = [
        ("back", 1, None, JULY, AUGUST, False),
        ("back", 2, None, SEPTEMBER, None, True),  # the old values again
        ("gone", 1, "high", JULY, AUGUST, False),
        ("moved", 1, "low", JULY, AUGUST, False),
        ("moved", 2, "high", AUGUST, None, True),
        ("new", 1, "low", AUGUST, SEPTEMBER, False),
        ("same", 1, "low", JULY, None, True),
    ]
    last = snapshot(same="low", moved="high", back=None)
    assert versions(add_customer_snapshot(last, SEPTEMBER, path)) == expected
    assert versions(add_customer_snapshot(last, SEPTEMBER, path)) == expected
    assert versions(add_customer_snapshot(snapshot(same="low", moved="low", gone="high", back=None), JULY, path)) == expected


def test_empty_snapshot_ends_every_version(spark, scratch):
    customers = table(spark, "customers", {"customer_id": "a"}, {"customer_id": "a"})
    assert add_customer_snapshot(customers, JULY, f"{scratch}/history").count() == 1
    assert [row.valid_to for row in add_customer_snapshot(customers.limit(0), AUGUST, f"{scratch}/history").collect()] == [AUGUST]
