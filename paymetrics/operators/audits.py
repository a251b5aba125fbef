"""Audits of the delivered feeds and of the marts built from them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymetrics.functions.time import NS_PER_SECOND, floor_div, ns_to_date
from paymetrics.operators.intermediate import DECLINED, SUCCEEDED, zero_money
from paymetrics.operators.marts import MONEY_SUM
from paymetrics.sources.schemas import CREATED_AT, FACT_KEYS


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's compact JSON (nulls written out): equal rows, equal digests.

    Grouping by the 32-byte digest instead of every column keeps wide rows
    (multi-KB payloads) out of the shuffle; a collision would need two
    different rows with the same SHA-256.
    """
    return F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)


def duplicate_delivery_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    """Repeated deliveries of one feed: row_count, distinct_keys, distinct_rows,
    repeated_rows and conflicting_keys (keys carrying two or more distinct rows).

    Rows are reduced to (key, row digest) with their multiplicity, then to one
    row per key.  Both steps aggregate partially before their shuffle, so even
    a row delivered an enormous number of times collapses inside the tasks
    that read it.
    """
    versions = df.select(F.col(key), row_digest(df).alias("__digest")).groupBy(key, "__digest").agg(
        F.count(F.lit(1)).alias("__copies")
    )
    per_key = versions.groupBy(key).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__versions")
    )
    # count(key) skips the null-key group, if any: a null is not a key.
    totals = per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("row_count"),
        F.count(key).alias("distinct_keys"),
        F.coalesce(F.sum("__versions"), F.lit(0)).alias("distinct_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("__versions") >= 2)).alias("conflicting_keys"),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        F.col("row_count").cast("long").alias("row_count"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("conflicting_keys").cast("long").alias("conflicting_keys"),
    )


def duplicate_delivery_report(facts: dict[str, DataFrame]) -> DataFrame:
    """:func:`duplicate_delivery_profile` for each fact feed (first column is the key)."""
    return reduce(
        DataFrame.unionByName,
        [duplicate_delivery_profile(df, t, FACT_KEYS.get(t, df.columns[0])) for t, df in facts.items()],
    )


def late_arrival_profile(df: DataFrame, table: str, created: str) -> DataFrame:
    """Per creation day: rows, rows that arrived on a later day, longest delay in seconds.

    Arrival is ``record_created_at``; a null arrival is never late, and the
    delay is null when every arrival of the day is null.
    """
    created_date = ns_to_date(created)
    arrival_date = ns_to_date("record_created_at")
    delay = F.try_subtract(F.col("record_created_at"), F.col(created))
    return (
        df.groupBy(created_date.alias("created_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(arrival_date > created_date).alias("late_rows"),
            F.max(delay).alias("__max_delay"),
        )
        .select(
            F.lit(table).alias("table_name"),
            "created_date",
            "rows",
            "late_rows",
            floor_div(F.col("__max_delay"), NS_PER_SECOND).alias("max_delay_seconds"),
        )
    )


def late_arrival_report(facts: dict[str, DataFrame]) -> DataFrame:
    """:func:`late_arrival_profile` for each fact feed."""
    return reduce(
        DataFrame.unionByName,
        [late_arrival_profile(df, t, CREATED_AT[t]) for t, df in facts.items()],
    )


def cross_midnight_events(raw_events: DataFrame, raw_txn: DataFrame) -> DataFrame:
    """Payment-intent events whose UTC date differs from their payment's date.

    The payment side is reduced to one date per payment id first, so repeated
    payment rows never multiply events; events of unknown payments drop out.
    """
    days = raw_txn.groupBy("transaction_id").agg(
        F.min(ns_to_date("transaction_created_at")).alias("transaction_date")
    )
    ev = raw_events.filter(F.col("object_type") == "payment_intent").select(
        "event_id", "transaction_id", "event_type", ns_to_date("event_created_at").alias("event_date")
    )
    return (
        ev.join(days, "transaction_id", "inner")
        .filter(F.col("event_date") != F.col("transaction_date"))
        .select("event_id", "transaction_id", "event_type", "transaction_date", "event_date")
    )


# Terminal payment-intent event types and the payment status each one records.
EVENT_STATUS = {
    "payment_intent.succeeded": "succeeded",
    "payment_intent.payment_failed": "requires_payment_method",
    "payment_intent.canceled": "canceled",
    "payment_intent.requires_action": "requires_action",
    "payment_intent.processing": "processing",
}


def event_status_reconciliation(txn: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Payments whose latest status disagrees with their latest lifecycle event.

    The payment's status is that of its highest ``data_version`` (nulls lowest); its terminal
    event is the latest non-created payment-intent event (ties by event type
    ascending).  Both sides are reduced with ``max_by``/``min_by`` aggregates,
    which aggregate partially before the shuffle.
    """
    payments = txn.groupBy("transaction_id").agg(
        F.max_by("status", F.struct(F.col("data_version").isNotNull(), "data_version")).alias("payment_status")
    )
    mapping = F.create_map(*[F.lit(x) for kv in EVENT_STATUS.items() for x in kv])
    terminal = (
        raw_events.filter(
            (F.col("object_type") == "payment_intent")
            & (F.col("event_type") != "payment_intent.created")
        )
        .groupBy(F.col("object_id").alias("transaction_id"))
        .agg(
            F.min_by(
                "event_type", F.struct(-F.col("event_created_at"), F.col("event_type"))
            ).alias("event_type")
        )
        .select("transaction_id", mapping[F.col("event_type")].alias("event_status"))
    )
    return (
        payments.join(terminal, "transaction_id", "left")
        .filter(~F.col("payment_status").eqNullSafe(F.col("event_status")) | F.col("event_status").isNull())
        .select("transaction_id", "payment_status", "event_status")
    )


def late_refund_restatement(txn: DataFrame, refunds: DataFrame, cutoff) -> DataFrame:
    """Monetization refund volume per payment day and currency, before and after a cutoff.

    ``refund_volume_before`` counts only refunds created at or before
    ``cutoff``; rows where the two differ are the ones a late refund restated.
    A cutoff without a time zone is in UTC.
    Both versions come from one aggregation of the refunds per payment.
    """
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    before_cut = F.col("refund_created_at") <= F.lit(cutoff).cast("timestamp")
    per_payment = refunds.groupBy("transaction_id").agg(
        F.round(F.sum(F.when(before_cut, F.col("refund_amount"))), 2).alias("before"),
        F.round(F.sum("refund_amount"), 2).alias("after"),
    )
    daily = (
        txn.select("transaction_id", F.col("transaction_date").alias("metric_date"), "currency")
        .join(per_payment, "transaction_id", "left")
        .groupBy("metric_date", "currency")
        .agg(
            F.sum(F.coalesce(F.col("before").cast(MONEY_SUM), zero_money())).cast(MONEY_SUM).alias("refund_volume_before"),
            F.sum(F.coalesce(F.col("after").cast(MONEY_SUM), zero_money())).cast(MONEY_SUM).alias("refund_volume_after"),
        )
    )
    return daily.filter(F.col("refund_volume_before") != F.col("refund_volume_after")).select(
        "metric_date",
        "currency",
        "refund_volume_before",
        "refund_volume_after",
        (F.col("refund_volume_after") - F.col("refund_volume_before")).alias("restated_amount"),
    )


def mart_totals_reconciliation(
    txn: DataFrame,
    attempts: DataFrame,
    failures: DataFrame,
    card_auth: DataFrame,
    failure_opportunity: DataFrame,
    customer_health: DataFrame,
    merchant_health: DataFrame,
    monetization: DataFrame,
) -> DataFrame:
    """Each mart's totals against its input: check_name, expected, actual, passed.

    Every input and every mart is aggregated once, to one row that holds all its figures.
    """

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    def figures(df: DataFrame, expected: dict[str, Column] = {}, actual: dict[str, Column] = {}) -> DataFrame:
        none = F.lit(None).cast("long")
        row = lambda name, of, held: F.struct(F.lit(name).alias("check_name"), of.cast("long").alias("expected"), held.cast("long").alias("actual"))
        rows = [row(name, figure, none) for name, figure in expected.items()] + [row(name, none, figure) for name, figure in actual.items()]
        return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

    rows = F.count(F.lit(1))
    days = failure_opportunity.groupBy("transaction_date").agg(
        F.sum("failed_transaction_count").alias("declines"),
        F.sum("failed_payment_value").alias("value"),
        F.max("cumulative_failed_value_share_of_day").alias("top"),
    )
    positive = F.col("value") > 0
    customers = customer_health.select((F.col("failure_count") + F.col("successful_payment_count")).alias("attempts"))
    decisive = F.count_if(F.col("status").isin(SUCCEEDED, DECLINED))
    found = [
        figures(txn, {"merchant_health_total": rows, "monetization_total": rows, "customer_attempts": decisive}),
        figures(attempts, {"card_auth_eligible": F.count_if(F.col("payment_method_type") == "card")}),
        figures(failures, {"failure_count": rows}),
        figures(merchant_health, actual={"merchant_health_total": total("total_transactions")}),
        figures(monetization, actual={"monetization_total": total("total_transactions")}),
        figures(card_auth, actual={"card_auth_eligible": total("eligible_transactions")}),
        figures(customers, actual={"customer_attempts": total("attempts")}),
        figures(
            days,
            {"pareto_days": F.count_if(positive)},
            {"pareto_days": F.count_if(positive & (F.col("top") == 100)), "failure_count": total("declines")},
        ),
    ]
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("check_name")
        .agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
        .withColumn("passed", F.col("expected") == F.col("actual"))
    )


def baseline_drift_report(facts: dict[str, DataFrame], split: dt.date) -> DataFrame:
    """How often each value of each text or boolean column occurs before ``split`` and from then on.

    Values are compared as delivered and null is one of them.  Ids and payloads are left out.  Every
    table is read once and counted before its shuffle; undated rows count as daily.
    """
    counted = []
    for table, df in facts.items():
        compared = [f.name for f in df.schema if f.dataType.typeName() in ("string", "boolean") and not f.name.endswith("_id") and f.name != "payload_json"]
        dated = df.withColumn("baseline", F.coalesce(ns_to_date(CREATED_AT[table]) < F.lit(split), F.lit(False)))
        pairs = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")) for name in compared))
        counts = dated.select("baseline", F.inline(pairs)).groupBy("column_name", "value").agg(
            F.count_if("baseline").alias("baseline_rows"), F.count_if(~F.col("baseline")).alias("daily_rows")
        )
        counted.append(counts.withColumn("table_name", F.lit(table)))
    counts, keys = reduce(DataFrame.unionByName, counted), ["table_name", "column_name"]
    totals = counts.groupBy(*keys).agg(F.sum("baseline_rows").alias("baseline_total"), F.sum("daily_rows").alias("daily_total"))
    share = lambda part: F.when(F.col(f"{part}_total") > 0, F.lit(100.0) * F.col(f"{part}_rows") / F.col(f"{part}_total"))
    return counts.join(totals, keys).withColumns({f"{part}_share_pct": share(part) for part in ("baseline", "daily")}).select(
        *keys, "value", "baseline_rows", "baseline_share_pct", "daily_rows", "daily_share_pct",
        F.round(F.col("daily_share_pct") - F.col("baseline_share_pct"), 6).alias("change_points"),
    )


def latest_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: that of the highest ``data_version``.

    Equal versions are decided by record_last_updated, then by the row's other values, with nulls
    lowest, so the pick is repeatable.  The maximum is taken partially before the shuffle: a row
    delivered very many times collapses inside each task.
    """
    order = ["data_version", "record_last_updated"]
    row = F.struct(*order, *(c for c in df.columns if c not in (key, *order)))
    return df.groupBy(key).agg(F.max(row).alias("_row")).select(*(c if c == key else f"_row.{c}" for c in df.columns))


def latest_payment_versions(txn: DataFrame) -> DataFrame:
    """One staged row per payment id: re-sent payments carry a later version with their final status."""
    return latest_rows(txn, "transaction_id")


def decline_lookup_audit(txn: DataFrame, reasons: DataFrame) -> DataFrame:
    """Each decline code of the lookup or of the payments, with its number of declines.

    Codes with ``in_lookup`` false stay unclassified; those with 0 declines were never needed.
    """
    declines = txn.filter(F.col("status") == DECLINED).groupBy("failure_code").agg(F.count(F.lit(1)).alias("declines"))
    listed = reasons.select("failure_code", F.lit(True).alias("in_lookup"))
    return declines.join(listed, "failure_code", "full").select(
        "failure_code", F.coalesce("in_lookup", F.lit(False)).alias("in_lookup"), F.coalesce("declines", F.lit(0)).alias("declines")
    )
