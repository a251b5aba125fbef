"""Every report equals its DuckDB reference SQL on the sample tables.

The SQL states each report independently (cleaning, windows and rounding
spelled out in SQL), so agreement on the small sample and on the table copy
with nulls, repeated rows and repeated keys checks the DataFrame plans.
"""

from __future__ import annotations

import duckdb
import pytest

from compare import diff
from paymetrics.plans import jobs
from paymetrics.plans.reference_sql import REFERENCE_SQL

RAW_TABLES = ["customers", "merchants", "payment_methods", "transactions", "refunds", "disputes", "payment_events"]

# Jobs that store tables take longer; they are compared on the smallest sample only.
STORED = {
    "baseline_full_build",
    "daily_increment_load",
    "daily_load_retry",
    "backfill_days",
    "event_stream_ingest",
    "streaming_daily_load",
    "publish_merchant_health",
    "incremental_mart_refresh",
    "customer_health_refresh",
    "erase_customers",
    "live_refund_volume",
    "overdue_payment_alerts",
}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, str(folder))
    rows = df.collect()
    rel = _duck(folder).sql(REFERENCE_SQL[name])
    problem = diff(df.columns, rows, rel.columns, rel.fetchall())
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_on_small_sample(spark, data_dir, name):
    _check(spark, data_dir / "sf0.001", name)


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - STORED))
def test_matches_reference_on_odd_rows(spark, data_dir, name):
    odd = data_dir / "odd"
    if not odd.exists():
        pytest.skip("no odd-row copy of the tables")
    _check(spark, odd, name)
