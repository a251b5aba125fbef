"""Erased persons leave no id behind and change no figure."""

from __future__ import annotations

from compare import diff
from paymetrics.plans.build import build_warehouse, load_tables
from paymetrics.plans.erasure import ERASED, erase_customers
from paymetrics.sources.raw import read_raw, table_path
from paymetrics.sources.schemas import ENTITY_TABLES, FACT_TABLES
from paymetrics.sources.storage import read_stored

FIGURES = ("card_auth_rates_daily", "failure_opportunity_daily", "merchant_health_daily", "monetization_daily")


def test_ids_go_and_figures_stay(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    raw = load_tables({name: read_raw(spark, table_path(folder, name), name) for name in (*ENTITY_TABLES, *FACT_TABLES)}, scratch)
    persons = raw["customers"].where("customer_id like '%3'").select("customer_unique_id")
    persons = spark.createDataFrame(persons.collect(), persons.schema)
    customers = raw["customers"].join(persons, "customer_unique_id", "left_semi").select("customer_id").collect()
    gone = {row[0] for row in customers}
    gone |= {row[0] for row in raw["payment_methods"].where(raw["payment_methods"].customer_id.isin(*gone)).select("payment_method_id").collect()}
    assert gone
    marts = build_warehouse(spark, raw, scratch, enforce=False)
    before = {name: marts[name].collect() for name in FIGURES}
    payments = {row.transaction_id: row.amount_minor for row in raw["transactions"].collect()}

    report = {row.table_name: row for row in erase_customers(spark, scratch, persons).collect()}
    assert report["customers"].rows_removed == len(customers) and report["transactions"].rows_changed > 0

    for name, old in marts.items():
        now = spark.read.schema(old.schema).parquet(f"{scratch}/marts/{name}").select(*old.columns)
        rows = now.collect()
        assert not gone & {row[column] for column in now.columns if column.endswith("_id") for row in rows}
        if name in FIGURES:
            assert diff(now.columns, rows, old.columns, before[name]) is None
    for name in (*ENTITY_TABLES, *FACT_TABLES):
        stored = read_stored(spark, scratch, name)
        assert not gone & {row[column] for column in stored.columns if column.endswith("_id") for row in stored.collect()}
    stored = read_stored(spark, scratch, "transactions").collect()
    assert {row.transaction_id: row.amount_minor for row in stored} == payments
    assert ERASED in {row.customer_id for row in stored}
    assert all(row.rows_removed == row.rows_changed == 0 for row in erase_customers(spark, scratch, persons).collect())
