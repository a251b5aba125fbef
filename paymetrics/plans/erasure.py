"""Erasing persons from a store without changing what it says about payments, merchants and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymetrics.functions.text import clean_lower
from paymetrics.plans.build import build_warehouse
from paymetrics.sources.storage import load_full, read_stored, stored_raw

ERASED = "erased"


def departed_persons(customers: DataFrame) -> DataFrame:
    """Persons (customer_unique_id) whose customer records are all closed; an unknown status isn't closed."""
    closed = F.coalesce(clean_lower("account_status") == "closed", F.lit(False))
    return customers.groupBy("customer_unique_id").agg(F.min(closed).alias("closed")).where("closed").select("customer_unique_id")


def _without(df: DataFrame, removed: dict[str, DataFrame]) -> DataFrame:
    """``df`` with every id that ``removed`` lists for its column replaced, and whether the row ``_changed``."""
    columns, found = df.columns, []
    for column, ids in removed.items():
        if column in columns:
            found.append(F.coalesce(f"_{column}", F.lit(False)))
            df = df.join(ids.select(column, F.lit(True).alias(f"_{column}")), column, "left")
    shown = {column: F.when(F.coalesce(f"_{column}", F.lit(False)), ERASED).otherwise(F.col(column)) for column in removed if column in columns}
    changed = F.greatest(F.lit(False), F.lit(False), *found)
    return df.select(*(shown[column].alias(column) if column in shown else column for column in columns), changed.alias("_changed"))


def erase_customers(spark: SparkSession, root: str, persons: DataFrame | None = None) -> DataFrame:
    """Erase ``persons`` (customer_unique_id) from the store at ``root``, by default those who left.

    Their customer records and payment methods go; in payments and events their ids become ``erased``, and
    no row is lost.  Marts and star schema are then rebuilt.  Each table is replaced whole or not at all,
    and the customer records, which tell whom to erase, go last: after a failure, run it again.  Landed
    batches and event payloads stay as delivered.  Returns the rows each table had, lost and changed.
    """
    customers, methods = (read_stored(spark, root, table) for table in ("customers", "payment_methods"))
    persons = departed_persons(customers) if persons is None else persons.select("customer_unique_id").distinct()
    gone = customers.join(persons, "customer_unique_id", "left_semi").select("customer_id").distinct()
    removed = {
        "customer_id": gone,
        "payment_method_id": methods.join(gone, "customer_id", "left_semi").select("payment_method_id").distinct(),
    }
    report = []
    for table in ("payment_events", "transactions"):
        rows = _without(read_stored(spark, root, table), removed)
        before, changed = rows.agg(F.count(F.lit(1)), F.count_if("_changed")).first()
        if changed:
            load_full(rows.drop("_changed"), root, table)
        report.append((table, before, 0, changed))
    for table, rows, kept in (
        ("payment_methods", methods, methods.join(gone, "customer_id", "left_anti")),
        ("customers", customers, customers.join(persons, "customer_unique_id", "left_anti")),
    ):
        before, left = rows.count(), kept.count()
        if left < before:
            load_full(kept.select(rows.columns), root, table)
        report.append((table, before, before - left, 0))
    build_warehouse(spark, stored_raw(spark, root), root, enforce=False)
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint")
