"""Lifecycle-event and activity operators over payment tables.

Payments expand into two or three ``payment_intent.*`` events and each refund
or dispute into one event; a day's events get repeatable ids.  All of it is
column expressions plus one join, so it runs as a narrow map over the
payments, with no per-row Python.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymetrics.functions import clean_lower, clean_upper
from paymetrics.functions.time import NS_PER_DAY
from paymetrics.operators.intermediate import CANCELED, DECLINED, REQUIRES_ACTION, SUCCEEDED

EVENT_COLUMNS = [
    "event_type",
    "object_type",
    "object_id",
    "transaction_id",
    "customer_id",
    "merchant_id",
    "event_created_at",
    "api_version",
    "livemode",
    "source_system",
    "payload_json",
    "record_created_at",
]

NS_PER_MS = 1_000_000


def _json(*fields: Column) -> Column:
    """Compact JSON object of ``fields`` in order, nulls written as null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _event(event_type: str, at: Column, payload: Column) -> Column:
    return F.struct(
        F.lit(event_type).alias("event_type"),
        at.alias("event_created_at"),
        payload.alias("payload_json"),
    )


def on_day(ns_column: str, day: dt.date) -> Column:
    """``ns_column`` falls on UTC ``day``, as a range on the raw integer.

    A range on the stored long (not a derived date) reaches the Parquet scan
    as pushed filters and prunes row groups by their statistics.
    """
    start = (day - dt.date(1970, 1, 1)).days * NS_PER_DAY
    return (F.col(ns_column) >= F.lit(start)) & (F.col(ns_column) < F.lit(start + NS_PER_DAY))


def _with_envelope(df: DataFrame, api_version: str, livemode: bool, source_system: str) -> DataFrame:
    return df.select(
        "event_type",
        "object_type",
        "object_id",
        "transaction_id",
        "customer_id",
        "merchant_id",
        "event_created_at",
        F.lit(api_version).alias("api_version"),
        F.lit(livemode).alias("livemode"),
        F.lit(source_system).alias("source_system"),
        "payload_json",
        F.col("event_created_at").alias("record_created_at"),
    )


def payment_events(
    raw_txn: DataFrame,
    api_version: str = "synthetic-v1",
    livemode: bool = False,
    source_system: str = "synthetic",
) -> DataFrame:
    """Expand each payment row into its lifecycle events.

    Every payment is created at ``t`` (its raw nanosecond time).  Then, by
    cleaned status with ``p`` the processing time in ms: succeeded gives
    processing at ``t + 0.55p`` and succeeded at ``t + p``; a decline gives
    payment_failed at ``t + p``; canceled and requires_action give their own
    event at ``t + p``; any other or null status gives processing at
    ``t + p``.  A null ``p`` gives null times.
    """
    t = F.col("transaction_created_at")
    p = F.col("processing_time_ms")
    status = clean_lower("status")
    currency = clean_upper("currency")
    # try_ arithmetic: an absurd processing time yields a null time, not a failed job.
    at_end = F.try_add(t, F.try_multiply(p, F.lit(NS_PER_MS)))
    at_mid = F.try_add(t, F.try_multiply(p, F.lit(550_000)))
    created = _event(
        "payment_intent.created",
        t,
        _json(
            F.col("amount_minor").alias("amount_minor"),
            currency.alias("currency"),
            F.lit("requires_confirmation").alias("status"),
        ),
    )
    processing_status = _json(F.lit("processing").alias("status"))
    own_status = _json(status.alias("status"))
    second = (
        F.when(status == SUCCEEDED, _event("payment_intent.processing", at_mid, processing_status))
        .when(
            status == DECLINED,
            _event(
                "payment_intent.payment_failed",
                at_end,
                _json(status.alias("status"), clean_lower("failure_code").alias("failure_code")),
            ),
        )
        .when(status == CANCELED, _event("payment_intent.canceled", at_end, own_status))
        .when(status == REQUIRES_ACTION, _event("payment_intent.requires_action", at_end, own_status))
        .otherwise(_event("payment_intent.processing", at_end, processing_status))
    )
    third = F.when(status == SUCCEEDED, _event("payment_intent.succeeded", at_end, own_status))
    events = F.filter(F.array(created, second, third), lambda e: e.isNotNull())
    expanded = raw_txn.select(
        F.lit("payment_intent").alias("object_type"),
        F.col("transaction_id").alias("object_id"),
        "transaction_id",
        "customer_id",
        "merchant_id",
        F.inline(events),
    )
    return _with_envelope(expanded, api_version, livemode, source_system)


def payment_parties(raw_txn: DataFrame) -> DataFrame:
    """One row per payment id with the customer and merchant of its latest version.

    That is its row with the highest ``data_version``, where null is lowest.
    """
    latest = F.max(F.struct("data_version", "customer_id", "merchant_id")).alias("latest")
    return raw_txn.groupBy("transaction_id").agg(latest).select(
        "transaction_id", "latest.customer_id", "latest.merchant_id"
    )


def _no_unknown_parent(adjustments: DataFrame, raw_txn: DataFrame) -> DataFrame:
    """One row if every adjustment's payment is known; else reading it fails.

    Joined to the events, it is read before any of them: a check on the events
    themselves would miss those that a later filter or limit leaves out.
    """
    unknown = adjustments.join(raw_txn, "transaction_id", "left_anti")
    found = unknown.agg(F.count(F.lit(1)).alias("unknown_parents"), F.min("transaction_id").alias("first_unknown"))
    message = F.concat(F.lit("unknown parent payment: "), F.coalesce(F.col("first_unknown"), F.lit("null")))
    failure = F.raise_error(message).cast("boolean")
    return found.filter(F.when(F.col("unknown_parents") > 0, failure).otherwise(True))


def adjustment_events(
    raw_refunds: DataFrame,
    raw_disputes: DataFrame,
    raw_txn: DataFrame,
    api_version: str = "synthetic-v1",
    livemode: bool = False,
    source_system: str = "synthetic",
    strict: bool = True,
) -> DataFrame:
    """One event per refund row and per dispute row, with the parent's parties.

    Payload strings are as delivered.  If ``strict``, a refund or dispute
    whose parent payment is unknown makes the job fail, whatever is read of
    the result, so no partial event log is ever produced; otherwise its event
    stays, with null customer and merchant.  Only payments that have a refund
    or dispute are looked up.
    """
    refunds = raw_refunds.select(
        F.lit("refund.created").alias("event_type"),
        F.lit("refund").alias("object_type"),
        F.col("refund_id").alias("object_id"),
        "transaction_id",
        F.col("refund_created_at").alias("event_created_at"),
        _json(
            F.col("amount_minor").alias("amount_minor"),
            F.col("currency").alias("currency"),
            F.col("refund_status").alias("status"),
            F.col("refund_reason").alias("reason"),
        ).alias("payload_json"),
    )
    disputes = raw_disputes.select(
        F.lit("charge.dispute.created").alias("event_type"),
        F.lit("dispute").alias("object_type"),
        F.col("dispute_id").alias("object_id"),
        "transaction_id",
        F.col("dispute_created_at").alias("event_created_at"),
        _json(
            F.col("amount_minor").alias("amount_minor"),
            F.col("currency").alias("currency"),
            F.col("dispute_status").alias("status"),
            F.col("dispute_reason").alias("reason"),
        ).alias("payload_json"),
    )
    adjustments = refunds.unionByName(disputes)
    parents = raw_txn.join(adjustments.select("transaction_id"), "transaction_id", "left_semi")
    joined = adjustments.join(payment_parties(parents), "transaction_id", "left")
    if strict:
        joined = joined.crossJoin(F.broadcast(_no_unknown_parent(adjustments, raw_txn)))
    return _with_envelope(joined, api_version, livemode, source_system)


def event_log(
    lifecycle: DataFrame, adjustments: DataFrame, day: dt.date, id_prefix: str = "evt_"
) -> DataFrame:
    """Union of a day's events with repeatable ids, ordered by time then id.

    The id is the prefix plus 24 hex digits of SHA-256 over (day, object id,
    event type): no global counter, so any partitioning or rerun gives the
    same ids, and repeated input rows repeat their events.
    """
    events = lifecycle.unionByName(adjustments)
    key = F.concat_ws("|", F.lit(day.isoformat()), F.col("object_id"), F.col("event_type"))
    event_id = F.concat(F.lit(id_prefix), F.substring(F.sha2(key, 256), 1, 24))
    return events.select(event_id.alias("event_id"), *EVENT_COLUMNS).orderBy(
        "event_created_at", "event_id"
    )


def event_log_daily(
    raw_txn: DataFrame,
    raw_refunds: DataFrame,
    raw_disputes: DataFrame,
    day: dt.date,
    strict: bool = True,
    **envelope,
) -> DataFrame:
    """The event log of UTC ``day``: its payments' events (even past midnight)
    and events of refunds and disputes created that day (``strict`` as in
    ``adjustment_events``)."""
    lifecycle = payment_events(raw_txn.filter(on_day("transaction_created_at", day)), **envelope)
    adjustments = adjustment_events(
        raw_refunds.filter(on_day("refund_created_at", day)),
        raw_disputes.filter(on_day("dispute_created_at", day)),
        raw_txn,
        strict=strict,
        **envelope,
    )
    return event_log(lifecycle, adjustments, day)


def activity_profile(txn: DataFrame) -> DataFrame:
    """First and last day, span, rows per day, next day to load and share succeeded.

    One global aggregation: each task reduces its rows to a partial row.
    """
    agg = txn.agg(
        F.min("transaction_date").alias("first_day"),
        F.max("transaction_date").alias("last_day"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status") == SUCCEEDED).alias("succeeded"),
    )
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return agg.select(
        "first_day",
        "last_day",
        span.alias("day_span"),
        F.try_divide(F.col("rows").cast("double"), span.cast("double")).alias("rows_per_day"),
        F.date_add("last_day", 1).alias("next_day"),
        F.try_divide(F.col("succeeded").cast("double"), F.col("rows").cast("double")).alias(
            "success_share"
        ),
    )


def eligible_entities(customers: DataFrame, merchants: DataFrame, methods: DataFrame) -> DataFrame:
    """Active merchants, methods of active customers, and active customers holding one.

    Both membership tests are semi joins, which never multiply rows.
    """
    active = F.col("account_status") == "active"
    active_customers = customers.filter(active).select("customer_id")
    usable_methods = methods.join(active_customers, "customer_id", "left_semi")
    holders = active_customers.join(usable_methods.select("customer_id"), "customer_id", "left_semi")
    parts = [
        merchants.filter(active).select(F.lit("merchant").alias("entity_type"), F.col("merchant_id").alias("entity_id")),
        usable_methods.select(F.lit("payment_method").alias("entity_type"), F.col("payment_method_id").alias("entity_id")),
        holders.select(F.lit("customer").alias("entity_type"), F.col("customer_id").alias("entity_id")),
    ]
    return reduce(DataFrame.unionByName, parts)


def snapshot_attributes(txn: DataFrame, merchants: DataFrame, methods: DataFrame) -> DataFrame:
    """Stamp each payment with its merchant's and method's current attributes.

    Payments whose merchant or method is unknown are left out (inner joins).
    A null issuer becomes 'UNKNOWN', which never equals a merchant country, so
    it counts as cross-border.  Adaptive execution broadcasts a dimension that
    proves small and splits the partition of a hot merchant or method.
    """
    m = merchants.select("merchant_id", "mcc", "merchant_country", "settlement_currency")
    pm = methods.select(
        "payment_method_id",
        clean_lower("payment_method_type").alias("payment_method_type"),
        clean_lower("card_brand").alias("card_brand"),
        clean_lower("card_funding").alias("card_funding"),
        F.coalesce(clean_upper("issuer_country"), F.lit("UNKNOWN")).alias("issuer_country"),
    )
    payments = txn.select("transaction_id", "merchant_id", "payment_method_id")
    joined = payments.join(m, "merchant_id").join(pm, "payment_method_id")
    same = F.col("issuer_country") == F.col("merchant_country")
    return joined.select(
        "transaction_id",
        "merchant_id",
        "payment_method_id",
        "mcc",
        "merchant_country",
        "settlement_currency",
        "payment_method_type",
        "card_brand",
        "card_funding",
        "issuer_country",
        (~F.coalesce(same, F.lit(False))).alias("is_cross_border"),
    )


ADJUSTABLE_COLUMNS = ["transaction_id", "customer_id", "merchant_id", "transaction_created_at", "amount_minor", "currency"]


def adjustable_payments(txn: DataFrame, kind: str) -> DataFrame:
    """Payments open to a refund (``kind='refund'``: succeeded) or a dispute
    (``kind='dispute'``: succeeded card payments); repeated rows stay."""
    cond = F.col("status") == SUCCEEDED
    if kind == "dispute":
        cond = cond & (F.col("payment_method_type") == "card")
    elif kind != "refund":
        raise ValueError("kind must be 'refund' or 'dispute'")
    return txn.filter(cond).select(*ADJUSTABLE_COLUMNS)
