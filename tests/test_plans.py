"""Physical plans stay JVM-side, windows are partitioned, and scans are pruned."""

from __future__ import annotations

import re

import pytest

from paymetrics.plans import jobs

LAZY_REPORTS = [
    "stage_transactions", "authorization_attempts", "classified_failures", "customer_daily_activity",
    "card_auth_rates_daily", "failure_opportunity_daily", "failure_opportunity_per_currency",
    "customer_payment_health", "merchant_health_daily", "monetization_daily", "star_rollup",
    "failure_code_ranking", "merchant_failed_value_top", "staging_check_suite", "mart_check_suite",
    "payment_lifecycle_events", "adjustment_events", "event_status_reconciliation", "duplicate_delivery_report",
    "late_refund_restatement", "snapshot_attributes", "eligible_entities", "customer_friction_by_segment",
    "merchant_scorecard", "failure_recoverability_mix", "payment_status_mix_daily", "payment_method_mix_daily",
    "latest_payment_versions",
]


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_no_python_in_plan_and_windows_partitioned(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    for line in plan.splitlines():
        if line.startswith("Arguments: [") and "windowspecdefinition" in line:
            assert not re.search(r"\], \[\], \[", line), f"unpartitioned window: {line}"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    import datetime as dt

    df = jobs.event_log_daily(spark, str(data_dir / "sf0.001"), dt.date(2025, 9, 1))
    plan = _plan(df)
    assert re.search(r"PushedFilters: \[[^\]]*transaction_created_at", plan)
    card = _plan(jobs.card_auth_rates_daily(spark, str(data_dir / "sf0.001")))
    read_schemas = re.findall(r"ReadSchema: struct<([^>]*)>", card)
    assert read_schemas and all("payload_json" not in s and "record_last_updated" not in s for s in read_schemas)
    assert all("customer_id" not in s for s in read_schemas)


def test_lookup_join_is_broadcast(spark, data_dir):
    plan = _plan(jobs.classified_failures(spark, str(data_dir / "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
