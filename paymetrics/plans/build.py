"""End-to-end jobs: the full build, daily loads, backfill and incremental refresh.

Every job stores its tables below a store root (a folder shared by all
executors).  Layers are materialized and read back, which cuts lineage the
way a warehouse table would and lets later layers push filters and column
pruning into Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymetrics.operators import quality as dq
from paymetrics.operators.audits import latest_rows
from paymetrics.operators.intermediate import customer_daily
from paymetrics.operators.marts import customer_payment_health, merchant_health
from paymetrics.operators.quarantine import FAULTS
from paymetrics.operators.staging import stage_disputes, stage_merchants, stage_refunds, stage_transactions
from paymetrics.plans.models import Models
from paymetrics.sources import storage
from paymetrics.sources.raw import row_counts
from paymetrics.sources.schemas import CREATED_AT, ENTITY_TABLES, FACT_TABLES

MERCHANT_HEALTH_PARTITION = ["metric_date"]
MERCHANT_HEALTH_CLUSTER = ["merchant_id", "merchant_tier", "risk_category"]

PUBLISHED_MARTS = [
    "card_auth_rates_daily",
    "failure_opportunity_daily",
    "customer_payment_health",
    "merchant_health_daily",
    "monetization_daily",
]
PUBLISHED_STAR = ["dim_customer", "dim_merchant", "dim_date", "fact_transactions"]


def materialize(df: DataFrame, path: str, partition_by=None, cluster_by=None) -> DataFrame:
    """Write ``df`` as a table (replacing it) and return the stored table."""
    storage.publish(df, path, partition_by, cluster_by)
    return storage.read_published(df.sparkSession, path, df)


def materialize_all(tables: dict[str, tuple], parallel: int = 4) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently: ``name -> (df, path[, partition_by, cluster_by])``.

    Each write is its own Spark job, submitted from its own thread, so the
    scheduler can run the tasks of several small jobs side by side instead of
    leaving executors idle between them.  A failure in any write is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = {name: pool.submit(materialize, *spec) for name, spec in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def run_checks(layer: str, suite: DataFrame, root: str, enforce: bool) -> DataFrame:
    """Store a suite's results under ``checks/<layer>``; stop the build on failure if ``enforce``."""
    stored = materialize(suite, f"{root}/checks/{layer}")
    if enforce:
        dq.enforce(layer, stored)
    return stored


def publish_merchant_health(mh: DataFrame, path: str) -> DataFrame:
    """Merchant health stored partitioned by date and clustered by merchant, tier, risk."""
    return materialize(mh, path, MERCHANT_HEALTH_PARTITION, MERCHANT_HEALTH_CLUSTER)


def _mart_specs(models: Models, root: str) -> dict[str, tuple]:
    specs = {name: (getattr(models, name), f"{root}/marts/{name}") for name in PUBLISHED_MARTS}
    mh = specs["merchant_health_daily"]
    specs["merchant_health_daily"] = (*mh, MERCHANT_HEALTH_PARTITION, MERCHANT_HEALTH_CLUSTER)
    return specs


def stage_once(spark: SparkSession, raw, root: str) -> Models:
    """Models over staged tables that are cleaned and stored once, whatever number of marts read them."""
    models = Models(spark, raw)
    staged = materialize_all({name: (df, f"{root}/staging/{name}") for name, df in models.staging_tables().items()})
    for name, table in staged.items():
        models.use(name, table)
    return models


def build_warehouse(spark: SparkSession, raw: dict[str, DataFrame], root: str, enforce: bool = True) -> dict[str, DataFrame]:
    """Stage, check, and build intermediate models, marts and star over ``raw``.

    Each layer's check suite runs before the next layer is built; with
    ``enforce`` any failing rule raises :class:`~paymetrics.operators.quality.QualityGateError`
    and nothing further is built.  All marts are rebuilt in full (late refunds
    and disputes restate older days).  Tables of one layer are written
    concurrently.  Returns the published tables, read back.
    """
    run_checks("raw", dq.check_suite({"transactions": raw["transactions"]}, dq.RAW_RULES), root, enforce)
    models = stage_once(spark, raw, root)
    run_checks("staging", models.staging_checks(), root, enforce)
    run_checks("intermediate", models.intermediate_checks(), root, enforce)

    published = materialize_all(_mart_specs(models, root))
    for name, table in published.items():
        models.use(name, table)
    run_checks("marts", models.mart_checks(), root, enforce)
    star_tables = materialize_all(
        {name: (getattr(models, name), f"{root}/marts/{name}") for name in PUBLISHED_STAR}
    )
    for name, table in star_tables.items():
        models.use(name, table)
    run_checks("star", models.star_checks(), root, enforce)
    return {**published, **star_tables}


def published_counts(published: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count of each published table."""
    return row_counts(published)


def baseline_full_build(spark: SparkSession, raw: dict[str, DataFrame], root: str, enforce: bool = True) -> DataFrame:
    """Load all raw tables wholesale, then build and check every layer.

    Raw tables are replaced wholesale in the store, read back with declared
    schemas, and the warehouse is built from them.  Returns one row per
    published table (five marts and four star tables) with its row count.
    """
    return published_counts(build_warehouse(spark, load_tables(raw, root), root, enforce))


def gated_full_build(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Set aside the records that would fail a check, then build from the others with blocking checks.

    Repeated and superseded deliveries of payments, refunds and disputes are dropped first.  Each
    table is judged against the kept records of those before it: a merchant's payments go with the
    merchant, a payment's refunds and disputes with the payment.  The records set aside are stored
    with their ``quarantine_reason`` under ``quarantine/<table>``, also if a check stops the build.
    Records without a key can't be told apart, so they stay and the checks stop the build.

    Returns table_name, record_id and reason of every record set aside.
    """
    latest = {t: (latest_rows(raw[t], key), f"{root}/latest/{t}") for t, (key, _) in FAULTS.items() if t in FACT_TABLES}
    kept, found = raw | materialize_all(latest), []
    for table, (key, faults) in FAULTS.items():
        rejected = materialize(kept[table].join(faults(Models(spark, kept)), key), f"{root}/quarantine/{table}")
        found.append(rejected.select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"), F.col("quarantine_reason").alias("reason")))
        kept = kept | {table: kept[table].join(rejected.select(key), key, "left_anti")}
    baseline_full_build(spark, kept, root, enforce=True)
    return reduce(DataFrame.unionByName, found)


def fact_range(facts: dict[str, DataFrame]) -> tuple[dt.date, dt.date] | None:
    """First and last load date over the given fact feeds (one small aggregate each); None without dated rows."""
    firsts, lasts = [], []
    for table, df in facts.items():
        row = storage.with_event_date(df.select(CREATED_AT[table]), CREATED_AT[table]).agg(
            F.min(storage.LOAD_DATE).alias("a"), F.max(storage.LOAD_DATE).alias("b")
        ).first()
        if row["a"] is not None:
            firsts.append(row["a"])
            lasts.append(row["b"])
    return (min(firsts), max(lasts)) if firsts else None


def backfill_days(
    spark: SparkSession, facts: dict[str, DataFrame], root: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Load ``start``..``end`` of every fact feed, one write per feed (the
    feeds concurrently), and report rows stored per (table, day), 0 for
    cleared days."""
    with ThreadPoolExecutor(max_workers=max(1, len(facts))) as pool:
        for f in [pool.submit(storage.backfill, spark, df, root, t, start, end) for t, df in facts.items()]:
            f.result()
    return storage.stored_day_counts(spark, root, list(facts), start, end)


def load_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Replace raw tables wholesale, several at a time, and return them as stored."""

    def load(table: str) -> DataFrame:
        storage.load_full(tables[table], root, table)
        return storage.read_stored(tables[table].sparkSession, root, table)

    with ThreadPoolExecutor(max_workers=max(1, min(4, len(tables)))) as pool:
        return dict(zip(tables, pool.map(load, tables)))


def rebuild_marts(spark: SparkSession, root: str, enforce: bool = True) -> dict[str, DataFrame]:
    """Rebuild every mart in full from everything stored, then run the mart checks."""
    models = stage_once(spark, storage.stored_raw(spark, root), root)
    published = materialize_all(_mart_specs(models, root))
    for name, table in published.items():
        models.use(name, table)
    run_checks("marts", models.mart_checks(), root, enforce)
    return published


def daily_increment_load(
    spark: SparkSession, facts: dict[str, DataFrame], root: str, day: dt.date, enforce: bool = True
) -> DataFrame:
    """Land and load one day of every fact feed, then rebuild all marts in full.

    Returns table_name, load_date, row_count: the rows stored for the day
    after the load, equal to the day's batch.
    """
    storage.land_and_load_day(spark, facts, root, day)
    rebuild_marts(spark, root, enforce)
    return storage.stored_day_counts(spark, root, list(facts), day, day)


def continue_history(
    spark: SparkSession, raw: dict[str, DataFrame], root: str, split: dt.date, enforce: bool = True
) -> DataFrame:
    """Load everything before ``split`` as the baseline, add all later days to the same store, rebuild the marts.

    Each later day gets its own partition, so the baseline is never written again.  Rows without a
    creation time belong to the baseline.  Returns the rows of every stored day, and of those without
    one (a null load_date): table_name, load_date, loaded_by ('baseline' or 'daily'), row_count.
    """
    facts, day = {t: raw[t] for t in FACT_TABLES}, F.col(storage.LOAD_DATE)
    before = {
        table: storage.with_event_date(df, CREATED_AT[table]).filter(day.isNull() | (day < F.lit(split))).drop(storage.LOAD_DATE)
        for table, df in facts.items()
    }
    load_tables({t: raw[t] for t in ENTITY_TABLES} | before, root)
    first, last = fact_range(facts) or (split, split)
    if last >= split:
        backfill_days(spark, facts, root, max(first, split), last)
    rebuild_marts(spark, root, enforce)
    loaded_by = F.when(F.col("load_date") >= F.lit(split), "daily").otherwise("baseline")
    stored = storage.stored_day_counts(spark, root, list(facts), first, last)
    for table in facts:
        undated = storage.read_stored(spark, root, table, with_load_date=True).filter(F.col(storage.LOAD_DATE).isNull())
        counted = undated.groupBy(storage.LOAD_DATE).agg(F.count(F.lit(1)).alias("row_count"))
        stored = stored.unionByName(counted.withColumn("table_name", F.lit(table)))
    stored = stored.filter("row_count > 0")
    return stored.select("table_name", "load_date", loaded_by.alias("loaded_by"), "row_count")


def adjusted_payment_days(spark: SparkSession, root: str, day: dt.date) -> set[dt.date]:
    """Dates of the payments that the stored refunds and disputes of ``day`` point to."""
    loaded = [
        storage.read_stored(spark, root, table, with_load_date=True).filter(F.col(storage.LOAD_DATE) == F.lit(day)).select("transaction_id")
        for table in ("refunds", "disputes")
        if storage.stored_days(spark, root, table)
    ]
    if not loaded or not storage.stored_days(spark, root, "transactions"):
        return set()
    txn = storage.read_stored(spark, root, "transactions", with_load_date=True)
    parents = reduce(DataFrame.unionByName, loaded)
    return {r[0] for r in txn.join(parents, "transaction_id", "left_semi").select(storage.LOAD_DATE).distinct().collect()}


def reload_and_refresh(
    spark: SparkSession, facts: dict[str, DataFrame], root: str, mart_path: str, day: dt.date
) -> DataFrame:
    """Load ``day`` and refresh merchant health where it changed.

    A corrected day may lack refunds or disputes that it held before; the
    payments these pointed to are looked up before they are replaced.
    """
    before = adjusted_payment_days(spark, root, day)
    storage.land_and_load_day(spark, facts, root, day)
    return refresh_merchant_health(spark, root, mart_path, day, before)


def refresh_merchant_health(
    spark: SparkSession, root: str, mart_path: str, day: dt.date, also: set[dt.date] = frozenset()
) -> DataFrame:
    """Recompute merchant health only for the dates that loading ``day`` touched.

    Touched dates are ``day``, those in ``also`` and the payment dates of the payments that the
    day's refunds and disputes point to (late adjustments restate old days).
    Only those date partitions of the stored mart are replaced; the rest is
    kept.  The touched dates are at most one per calendar day, so they are
    collected and used as a partition filter on the stored payments.
    """
    txn = storage.read_stored(spark, root, "transactions", with_load_date=True)
    refunds = storage.read_stored(spark, root, "refunds", with_load_date=True)
    disputes = storage.read_stored(spark, root, "disputes", with_load_date=True)
    touched = sorted({day} | also | adjusted_payment_days(spark, root, day))
    payments = stage_transactions(txn.filter(F.col(storage.LOAD_DATE).isin(touched)).drop(storage.LOAD_DATE))
    recomputed = merchant_health(
        payments,
        stage_refunds(refunds.drop(storage.LOAD_DATE)),
        stage_disputes(disputes.drop(storage.LOAD_DATE)),
        stage_merchants(storage.read_stored(spark, root, "merchants")),
    )
    stored = materialize(recomputed, f"{root}/work/merchant_health_{day.isoformat()}")
    storage.replace_partitions(stored, mart_path, MERCHANT_HEALTH_PARTITION, MERCHANT_HEALTH_CLUSTER)
    # A touched date that no longer has payments (an emptied day) must not keep old rows.
    kept = {r[0] for r in stored.select("metric_date").distinct().collect()}
    blank = spark.createDataFrame([], stored.drop("metric_date").schema)
    for gone in sorted(set(touched) - kept):
        blank.write.mode("overwrite").parquet(f"{mart_path}/metric_date={gone.isoformat()}")
    return storage.read_published(spark, mart_path, recomputed)


def refresh_customer_health(spark: SparkSession, root: str, mart_path: str, day: dt.date, window_days: int = 30) -> DataFrame:
    """Restate customer health after the payments of ``day`` were loaded or loaded again.

    A day counts in the trailing windows of its customers up to ``window_days`` - 1 days later, so
    only these customers' rows change, among those of customers who had a payment that day before
    the load too.  Dates that hold such rows are rewritten, each complete before it replaces the
    old one; a failed refresh leaves the rest of the mart as it was and can be repeated.
    """
    first, last = F.lit(day - dt.timedelta(days=window_days - 1)), F.lit(day + dt.timedelta(days=window_days - 1))
    date, load_date = F.col("transaction_date"), F.col(storage.LOAD_DATE)
    near = storage.read_stored(spark, root, "transactions", with_load_date=True).filter(load_date.between(first, last)).drop(storage.LOAD_DATE)
    daily = customer_daily(stage_transactions(near))
    like = customer_payment_health(daily, window_days)
    mart = storage.read_published(spark, mart_path, like).filter(date.between(F.lit(day), last))
    touched = daily.filter(date == F.lit(day)).select("customer_id").union(mart.filter(date == F.lit(day)).select("customer_id")).distinct()
    touched = materialize(touched, f"{root}/work/health_customers_{day.isoformat()}")
    new = customer_payment_health(daily.join(touched, "customer_id", "left_semi"), window_days).filter(date >= F.lit(day))
    new = materialize(new, f"{root}/work/health_rows_{day.isoformat()}")
    old = mart.join(touched, "customer_id", "left_semi")
    changed = {row[0] for row in old.select("transaction_date").union(new.select("transaction_date")).distinct().collect()}  # a date each, at most window_days
    kept = mart.join(touched, "customer_id", "left_anti").filter(date.isin(sorted(changed)))
    whole = materialize(kept.unionByName(new), f"{root}/work/health_days_{day.isoformat()}")
    storage.replace_partitions(whole, mart_path, ["transaction_date"])
    blank = spark.createDataFrame([], like.drop("transaction_date").schema)
    for gone in sorted(changed - {row[0] for row in whole.select("transaction_date").distinct().collect()}):
        blank.write.mode("overwrite").parquet(f"{mart_path}/transaction_date={gone.isoformat()}")
    return storage.read_published(spark, mart_path, like)


__all__ = [
    "ENTITY_TABLES",
    "FACT_TABLES",
    "backfill_days",
    "baseline_full_build",
    "build_warehouse",
    "continue_history",
    "daily_increment_load",
    "fact_range",
    "gated_full_build",
    "load_tables",
    "materialize",
    "publish_merchant_health",
    "rebuild_marts",
    "refresh_customer_health",
    "refresh_merchant_health",
    "reload_and_refresh",
    "run_checks",
    "stage_once",
]
