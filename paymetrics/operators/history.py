"""Histories rebuilt from payments and events: merchant attributes over time, payment states from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymetrics.operators.audits import EVENT_STATUS, latest_rows


def merchant_attribute_history(txn: DataFrame, merchants: DataFrame) -> DataFrame:
    """Versions of each merchant's (mcc, merchant_country), with the times between which they held.

    Payments show the pair at their time, the merchant record shows the current one.  Each longest
    run of equal pairs is a version.  Runs are first shortened to their first row within every hour,
    so that a merchant with very many payments leaves a few rows an hour for the ordering over its
    whole history.
    """
    seen = txn.select("merchant_id", F.lit(False).alias("record"), F.col("transaction_created_at").alias("at"), "mcc", "merchant_country")
    record = merchants.select("merchant_id", F.lit(True).alias("record"), F.lit(None).cast("timestamp").alias("at"), "mcc", "merchant_country")
    pair = F.struct("mcc", "merchant_country")
    order = ["record", "at", "mcc", "merchant_country"]
    hour = Window.partitionBy("merchant_id", F.date_trunc("hour", "at")).orderBy(*order)
    whole = Window.partitionBy("merchant_id").orderBy(*order)
    rows = seen.filter(F.col("at").isNotNull()).unionByName(record).filter("merchant_id is not null and mcc is not null and merchant_country is not null")
    for window in (hour, whole):
        rows = rows.withColumn("before", F.lag(pair).over(window)).filter(~F.col("before").eqNullSafe(pair)).drop("before")
    following = F.lead("at").over(whole)
    return rows.select(
        "merchant_id",
        F.row_number().over(whole).alias("version"),
        "mcc",
        "merchant_country",
        F.col("at").alias("valid_from"),
        following.alias("valid_to"),
        F.lead("mcc").over(whole).isNull().alias("is_current"),
    )


def payments_with_merchant_version(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Payments with their merchant's category code and country as they were at the payment's time.

    ``versions`` comes from :func:`merchant_attribute_history`.  They are gathered into one row per
    merchant, so the join keeps every payment once and the time picks among a few values.  Payments
    before the first known time get the first version; without any, all four columns are null.
    """
    version = F.struct("version", "valid_from", "mcc", "merchant_country", "is_current")
    gathered = versions.groupBy("merchant_id").agg(F.array_sort(F.collect_list(version)).alias("versions"))
    begun = F.filter("versions", lambda one: one["valid_from"] <= F.col("transaction_created_at"))
    valid = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("versions", F.lit(1)))
    return fact.drop("mcc", "merchant_country").join(gathered, "merchant_id", "left").withColumn("valid", valid).select(
        "transaction_id", "merchant_id", "transaction_created_at", F.col("valid.version").alias("merchant_version"), "valid.mcc", "valid.merchant_country",
        "valid.is_current", "amount", "currency", "is_successful",
    )


def _readable(events: DataFrame) -> DataFrame:
    """Events with the payment they belong to and what their payload says; ``unreadable`` if that is no JSON object."""
    payload = F.try_parse_json("payload_json")
    intent = F.col("event_type").startswith("payment_intent.")
    other = F.col("event_type").isin("refund.created", "charge.dispute.created")
    return (
        events.select(
            "event_id", "event_type", F.col("event_created_at").alias("at"), payload.alias("payload"),
            F.when(intent, F.col("object_id")).when(other, F.col("transaction_id")).alias("transaction_id"),
        )
        .filter(F.col("transaction_id").isNotNull())
        .withColumn("unreadable", ~F.coalesce(F.schema_of_variant("payload").startswith("OBJECT"), F.lit(False)))
        .select(
            "transaction_id", "event_id", "event_type", "at", "unreadable",
            F.when(~F.col("unreadable"), F.try_variant_get("payload", "$.amount_minor", "bigint")).alias("amount_minor"),
            F.when(~F.col("unreadable"), F.try_variant_get("payload", "$.currency", "string")).alias("currency"),
        )
    )


def unreadable_events(events: DataFrame) -> DataFrame:
    """Ids, types and payments of the events whose payload is null or no complete JSON object, once each."""
    return _readable(events).filter("unreadable").select("event_id", "event_type", "transaction_id").distinct()


def payment_state_replay(events: DataFrame) -> DataFrame:
    """Every payment's state from the event log alone; repeated deliveries count once.

    Amount and currency are those of the earliest created event, the status that of the latest
    status event.  Payloads are read before the shuffle, so only their few values travel.  Events
    are brought together by payment once, for removing repeats and for the state.
    """
    delivered = _readable(events)
    values = ["event_type", "at", "unreadable", "amount_minor", "currency"]
    once = (
        delivered.repartition("transaction_id")
        .groupBy("transaction_id", "event_id")
        .agg(F.min(F.struct(*values)).alias("event"))
        .select("transaction_id", "event_id", "event.*")
    )
    kind = F.col("event_type")
    created = F.min(F.when(kind == "payment_intent.created", F.struct("at", "event_id", "amount_minor", "currency")))
    latest = F.min(F.when(kind.isin(*EVENT_STATUS), F.struct((-F.col("at")).alias("before"), kind, "at")))
    status = F.create_map(*[F.lit(x) for pair in EVENT_STATUS.items() for x in pair])
    refund = kind == "refund.created"
    return (
        once.groupBy("transaction_id")
        .agg(
            created.alias("created"),
            latest.alias("latest"),
            F.count_if(refund).alias("refund_count"),
            F.coalesce(F.sum(F.when(refund, F.col("amount_minor"))), F.lit(0)).alias("refunded_minor"),
            F.count_if(kind == "charge.dispute.created").alias("dispute_count"),
            F.count_if("unreadable").alias("unreadable_events"),
        )
        .select(
            "transaction_id",
            F.col("created.at").alias("created_at"),
            "created.amount_minor",
            "created.currency",
            status[F.col("latest.event_type")].alias("status"),
            F.col("latest.at").alias("status_at"),
            "refund_count",
            "refunded_minor",
            "dispute_count",
            "unreadable_events",
        )
    )


#: What a customer snapshot history follows.
TRACKED = ("customer_segment", "customer_value_segment", "risk_level", "account_status")


def snapshot_changes(known: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers that a new snapshot shows with other values than ``known``, for the first time, again, or no more.

    ``known`` holds the changes of all earlier snapshots: customer_id, snapshot_date, present and the
    tracked values.  ``customers`` is the staged snapshot; of repeated ids the latest row counts.
    """
    state = F.struct("present", *TRACKED)
    before = known.groupBy("customer_id").agg(F.max_by(state, "snapshot_date").alias("before"))
    now = latest_rows(customers, "customer_id").withColumn("present", F.lit(True)).select("customer_id", state.alias("now"))
    absent = F.struct(F.lit(False).alias("present"), *(F.lit(None).cast("string").alias(name) for name in TRACKED))
    both = before.join(now, "customer_id", "full").select("customer_id", *(F.coalesce(side, absent).alias(side) for side in ("before", "now")))
    return both.where(~F.col("before").eqNullSafe(F.col("now"))).select("customer_id", "now.*")


def customer_versions(changes: DataFrame) -> DataFrame:
    """Each customer's versions with the dates between which they held, from the stored changes."""
    in_order = Window.partitionBy("customer_id").orderBy("snapshot_date")
    until = F.lead("snapshot_date").over(in_order)
    return (
        changes.withColumns({"valid_to": until, "version": F.sum(F.col("present").cast("int")).over(in_order).cast("int")})
        .where("present")
        .select("customer_id", "version", *TRACKED, F.col("snapshot_date").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    )
