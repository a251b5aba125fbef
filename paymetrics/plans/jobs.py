"""One job per report, each a function of ``(spark, root)``.

``root`` is a folder holding the raw tables as ``<root>/<table>.parquet``.
Each job reads the whole tables it needs with declared schemas and returns
a DataFrame (lazy unless the job has to store tables on the way).  Jobs that
store tables write below a fresh folder inside ``spark.checkpoint.dir``.
Parameters such as a run day default to values derived from the data (for
example the latest payment day); the operator functions take them
explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymetrics.operators import audits, events, exposure, history, identity, kpis, reach, star
from paymetrics.operators import quality as dq
from paymetrics.plans import build
from paymetrics.plans.models import Models
from paymetrics.session import configure, new_work_dir
from paymetrics.sources import storage
from paymetrics.sources.lookup import checked_failure_reasons
from paymetrics.sources.raw import RawTables, raw_table_profile, row_counts
from paymetrics.sources.schemas import ENTITY_TABLES, FACT_TABLES

DEFAULT_TOP_K = 10


def _models(spark: SparkSession, root: str, lookup: str | None = None) -> Models:
    configure(spark)
    return Models.from_root(spark, root, lookup)


def _raw(spark: SparkSession, root: str) -> RawTables:
    configure(spark)
    return RawTables(spark, root)


def _latest_payment_day(spark: SparkSession, root: str) -> dt.date:
    """The last UTC day with a payment: the natural "today" of a daily run."""
    return _models(spark, root).stage_transactions.agg(F.max("transaction_date")).first()[0]


# --------------------------------------------------------------------------- sources


def read_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Declared type and null count of every column of the seven raw tables."""
    return raw_table_profile(_raw(spark, root).all())


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each raw table as loaded."""
    return row_counts(_raw(spark, root).all())


# --------------------------------------------------------------------------- staging


def stage_transactions(spark, root):
    """Payment attempts typed and cleaned, one row per delivered row."""
    return _models(spark, root).stage_transactions


def stage_customers(spark, root):
    """Customer snapshot with trimmed tokens and case-normalised attributes."""
    return _models(spark, root).stage_customers


def stage_merchants(spark, root):
    """Merchant snapshot with decimal fee, string MCC and cleaned attributes."""
    return _models(spark, root).stage_merchants


def stage_refunds(spark, root):
    """Refunds with timestamps, refund date and major-unit amount; strings as delivered."""
    return _models(spark, root).stage_refunds


def stage_disputes(spark, root):
    """Disputes with all times as timestamps; amount stays in minor units."""
    return _models(spark, root).stage_disputes


# --------------------------------------------------------------------------- intermediate


def authorization_attempts(spark, root):
    """Attempts that count for authorization, with success/failure flags and risk bucket."""
    return _models(spark, root).authorization_attempts


def classified_failures(spark, root, lookup: str | None = None):
    """Declines classified by the decline-code lookup."""
    return _models(spark, root, lookup).classified_failures


def customer_daily_activity(spark, root):
    """Decisive attempts, successes and declines per customer and UTC day."""
    return _models(spark, root).customer_daily_activity


def refunds_by_transaction(spark, root):
    """Refund count and refunded amount per payment."""
    return _models(spark, root).refunds_by_transaction


def disputes_by_transaction(spark, root):
    """Dispute count, first/latest time and lost disputes per payment."""
    return _models(spark, root).disputes_by_transaction


# --------------------------------------------------------------------------- marts


def card_auth_rates_daily(spark, root):
    """Daily card authorization counts, rate and volume per country, brand and currency."""
    return _models(spark, root).card_auth_rates_daily


def failure_opportunity_daily(spark, root, lookup: str | None = None):
    """Failed and recoverable value per daily decline segment with Pareto shares of the day."""
    return _models(spark, root, lookup).failure_opportunity_daily


def failure_opportunity_per_currency(spark, root, lookup: str | None = None):
    """Failure opportunity with shares computed within each day and currency."""
    return _models(spark, root, lookup).failure_opportunity_per_currency


def customer_payment_health(spark, root):
    """Trailing 30-day attempts, successes and failures per customer and active day."""
    return _models(spark, root).customer_payment_health


def merchant_health_daily(spark, root):
    """Daily merchant health per currency with current merchant attributes."""
    return _models(spark, root).merchant_health_daily


def monetization_daily(spark, root):
    """Daily counts and volumes per status and currency, with refunds on the payment's day."""
    return _models(spark, root).monetization_daily


# --------------------------------------------------------------------------- star


def dim_customer(spark, root):
    """Customer dimension with an active flag."""
    return _models(spark, root).dim_customer


def dim_merchant(spark, root):
    """Merchant dimension with an active flag and processing-fee band."""
    return _models(spark, root).dim_merchant


def fact_transactions(spark, root):
    """Transaction fact table of the star schema."""
    return _models(spark, root).fact_transactions


def star_rollup(spark, root):
    """Fact rolled up by month, customer segment, merchant tier and currency."""
    m = _models(spark, root)
    return star.star_rollup(m.fact_transactions, m.dim_customer, m.dim_merchant, m.dim_date)


# --------------------------------------------------------------------------- checks


def merchant_health_rate_bounds(spark, root):
    """Merchant-health rows with a rate outside 0-100."""
    return dq.rate_bounds(_models(spark, root).merchant_health_daily)


def merchant_health_reconciliation(spark, root):
    """Merchant-health rows whose counts or values do not reconcile."""
    return dq.reconciliation(_models(spark, root).merchant_health_daily)


def merchant_health_grain_check(spark, root):
    """Repeated (date, merchant, currency) keys in merchant health."""
    return dq.unique_grain(_models(spark, root).merchant_health_daily, ["metric_date", "merchant_id", "currency"])


def not_null_violations(spark, root):
    """Null rows per column that staging declares not null."""
    return dq.not_null_report(_models(spark, root).staging_tables())


def unique_violations(spark, root):
    """Key values that occur more than once in the staged tables."""
    return dq.unique_report(_models(spark, root).staging_tables())


def accepted_values_violations(spark, root):
    """Status values outside their declared domains."""
    return dq.accepted_values_report(_models(spark, root).staging_tables())


def relationship_violations(spark, root):
    """Refund and dispute parents that match no staged payment."""
    return dq.relationships_report(_models(spark, root).staging_tables())


def range_violations(spark, root):
    """Rows outside the declared numeric ranges."""
    return dq.range_report(_models(spark, root).staging_tables())


def length_violations(spark, root):
    """Cleaned currencies that are not three characters long."""
    return dq.length_report(_models(spark, root).stage_transactions, "currency", 3)


def raw_check_suite(spark, root):
    """Key rules on the raw payments, gating staging."""
    return _models(spark, root).raw_checks()


def staging_check_suite(spark, root):
    """All declared staging rules, gating the intermediate models."""
    return _models(spark, root).staging_checks()


def intermediate_check_suite(spark, root):
    """Declared rules of the intermediate models, gating the marts."""
    return _models(spark, root).intermediate_checks()


def mart_check_suite(spark, root):
    """Declared mart rules including the three merchant-health tests."""
    return _models(spark, root).mart_checks()


def star_check_suite(spark, root):
    """Key and foreign-key rules of the star schema."""
    return _models(spark, root).star_checks()


# --------------------------------------------------------------------------- events and activity


def activity_profile(spark, root):
    """Span, daily volume, next day to load and success share of the payment history."""
    return events.activity_profile(_models(spark, root).stage_transactions)


def eligible_entities(spark, root):
    """Active merchants, methods of active customers, and customers holding one."""
    m = _models(spark, root)
    return events.eligible_entities(m.stage_customers, m.stage_merchants, m.raw["payment_methods"])


def snapshot_attributes(spark, root):
    """Payments stamped with their merchant's and method's current attributes."""
    m = _models(spark, root)
    return events.snapshot_attributes(m.stage_transactions, m.stage_merchants, m.raw["payment_methods"])


def refundable_payments(spark, root):
    """Payments open to a refund (succeeded)."""
    return events.adjustable_payments(_models(spark, root).stage_transactions, "refund")


def disputable_payments(spark, root):
    """Payments open to a dispute (succeeded card payments)."""
    return events.adjustable_payments(_models(spark, root).stage_transactions, "dispute")


def payment_lifecycle_events(spark, root):
    """Two or three lifecycle events per payment with compact JSON payloads."""
    return events.payment_events(_raw(spark, root)["transactions"])


def adjustment_events(spark, root, strict: bool = False):
    """One event per refund and dispute with the parent's parties: null if unknown, which fails a strict job."""
    raw = _raw(spark, root)
    return events.adjustment_events(raw["refunds"], raw["disputes"], raw["transactions"], strict=strict)


def event_log_daily(spark, root, day: dt.date | None = None, strict: bool = False):
    """A day's event log with repeatable ids, in time order (default: latest payment day).

    An unknown parent payment fails a strict job only.
    """
    raw = _raw(spark, root)
    day = day or _latest_payment_day(spark, root)
    return events.event_log_daily(raw["transactions"], raw["refunds"], raw["disputes"], day, strict=strict)


# --------------------------------------------------------------------------- reports


def payment_overview(spark, root, start=None, end=None, currencies=None):
    """Headline KPIs per currency from the monetization mart."""
    mon = kpis.restrict(_models(spark, root).monetization_daily, "metric_date", start, end, currencies)
    return kpis.payment_overview(mon)


def payment_trend_daily(spark, root, start=None, end=None, currencies=None):
    """Daily attempts, successes and success rate across currencies."""
    mon = kpis.restrict(_models(spark, root).monetization_daily, "metric_date", start, end, currencies)
    return kpis.payment_trend_daily(mon)


def authorization_by_country(spark, root, start=None, end=None, currencies=None):
    """Card authorization rate by merchant country."""
    ma1 = kpis.restrict(_models(spark, root).card_auth_rates_daily, "transaction_date", start, end, currencies)
    return kpis.authorization_by(ma1, "merchant_country")


def authorization_by_brand(spark, root, start=None, end=None, currencies=None):
    """Card authorization rate by card brand."""
    ma1 = kpis.restrict(_models(spark, root).card_auth_rates_daily, "transaction_date", start, end, currencies)
    return kpis.authorization_by(ma1, "card_brand")


def authorization_by_method(spark, root, start=None, end=None, currencies=None):
    """Authorization rate by payment method type over all eligible attempts."""
    fact = kpis.restrict(_models(spark, root).fact_transactions, "transaction_date", start, end, currencies)
    return kpis.authorization_by(fact, "payment_method_type", from_fact=True)


def failure_code_ranking(spark, root, k=DEFAULT_TOP_K, start=None, end=None, currencies=None):
    """Top k decline codes by failed value per currency with Pareto share."""
    m = _models(spark, root)
    ma2 = kpis.restrict(m.failure_opportunity_daily, "transaction_date", start, end, currencies)
    return kpis.failure_code_ranking(ma2, k, m.failure_reasons)


def merchant_failed_value_top(
    spark, root, k=DEFAULT_TOP_K, start=None, end=None, currencies=None, tiers=None, risks=None
):
    """Top k merchants by failed value per currency, optionally for some tiers and risk categories."""
    mh = kpis.restrict(
        _models(spark, root).merchant_health_daily, "metric_date", start, end, currencies,
        merchant_tier=tiers, risk_category=risks,
    )
    return kpis.merchant_failed_value_top(mh, k)


def merchant_auth_rate_histogram(spark, root, start=None, end=None, currencies=None):
    """Merchants per ten-point authorization-rate bucket."""
    mh = kpis.restrict(_models(spark, root).merchant_health_daily, "metric_date", start, end, currencies)
    return kpis.merchant_auth_rate_histogram(mh)


def refund_rate_by_category(spark, root, start=None, end=None, currencies=None):
    """Refund rate of successful payments by merchant category."""
    mh = kpis.restrict(_models(spark, root).merchant_health_daily, "metric_date", start, end, currencies)
    return kpis.refund_rate_by_category(mh)


def dispute_rate_by_tier(spark, root, start=None, end=None, currencies=None):
    """Dispute and lost-dispute rates by merchant tier."""
    mh = kpis.restrict(_models(spark, root).merchant_health_daily, "metric_date", start, end, currencies)
    return kpis.dispute_rate_by_tier(mh)


def customer_friction_daily(spark, root, start=None, end=None):
    """Repeat failers and customers without recent success per day."""
    ch = kpis.restrict(_models(spark, root).customer_payment_health, "transaction_date", start, end)
    return kpis.customer_friction_daily(ch)


def customer_friction_by_segment(spark, root, start=None, end=None):
    """Friction customer-days per customer segment."""
    m = _models(spark, root)
    ch = kpis.restrict(m.customer_payment_health, "transaction_date", start, end)
    return kpis.customer_friction_by_segment(ch, m.dim_customer)


def rolling_failure_distribution(spark, root, start=None, end=None):
    """Customer-days per trailing 30-day failure count."""
    ch = kpis.restrict(_models(spark, root).customer_payment_health, "transaction_date", start, end)
    return kpis.rolling_failure_distribution(ch)


def rolling_success_trend(spark, root, start=None, end=None):
    """Daily trailing 30-day successes and attempts across active customers."""
    ch = kpis.restrict(_models(spark, root).customer_payment_health, "transaction_date", start, end)
    return kpis.rolling_success_trend(ch)


# --------------------------------------------------------------------------- audits


def duplicate_delivery_report(spark, root):
    """Repeated rows and conflicting keys per fact feed."""
    raw = _raw(spark, root)
    return audits.duplicate_delivery_report({t: raw[t] for t in FACT_TABLES})


def late_arrival_report(spark, root):
    """Rows that arrived after their creation day, per feed and day."""
    raw = _raw(spark, root)
    return audits.late_arrival_report({t: raw[t] for t in FACT_TABLES})


def cross_midnight_events(spark, root):
    """Payment events dated after their payment's UTC day."""
    raw = _raw(spark, root)
    return audits.cross_midnight_events(raw["payment_events"], raw["transactions"])


def event_status_reconciliation(spark, root):
    """Payments whose latest event disagrees with their latest status."""
    m = _models(spark, root)
    return audits.event_status_reconciliation(m.stage_transactions, m.raw["payment_events"])


def _last_payment_instant(spark: SparkSession, root: str) -> dt.datetime:
    """The latest payment creation time: refunds after it are late restatements."""
    micros = _models(spark, root).stage_transactions.agg(F.unix_micros(F.max("transaction_created_at"))).first()[0]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros or 0)


def late_refund_restatement(spark, root, cutoff: dt.datetime | None = None):
    """Monetization refund volume restated by refunds after a cutoff (default: last payment time)."""
    m = _models(spark, root)
    cutoff = cutoff or _last_payment_instant(spark, root)
    return audits.late_refund_restatement(m.stage_transactions, m.stage_refunds, cutoff)


def mart_totals_reconciliation(spark, root):
    """Mart totals checked against their inputs."""
    m = _models(spark, root)
    return audits.mart_totals_reconciliation(
        m.stage_transactions,
        m.authorization_attempts,
        m.classified_failures,
        m.card_auth_rates_daily,
        m.failure_opportunity_daily,
        m.customer_payment_health,
        m.merchant_health_daily,
        m.monetization_daily,
    )


# --------------------------------------------------------------------------- stored jobs
#
# The jobs below write tables.  The registered run uses enforce=False for the
# quality gates: every layer's checks still run and are stored under
# checks/<layer>, but a failing rule (the delivered feeds repeat keys) does
# not stop the build.  Library callers pass enforce=True to gate each layer.


def publish_merchant_health(spark, root, store: str | None = None):
    """Merchant health stored partitioned by date and clustered, read back."""
    store = store or new_work_dir(spark, "publish")
    mh = _models(spark, root).merchant_health_daily
    return build.publish_merchant_health(mh, f"{store}/marts/merchant_health_daily")


def baseline_full_build(spark, root, store: str | None = None, enforce: bool = False):
    """Load everything wholesale, build and check every layer, report published row counts."""
    store = store or new_work_dir(spark, "full-build")
    return build.baseline_full_build(spark, _raw(spark, root).all(), store, enforce)


def gated_full_build(spark, root, store: str | None = None):
    """Full build with blocking checks; returns the records that were set aside first, with their reasons."""
    store = store or new_work_dir(spark, "gated-build")
    return build.gated_full_build(spark, _raw(spark, root).all(), store)


def _facts(spark, root) -> dict[str, DataFrame]:
    raw = _raw(spark, root)
    return {t: raw[t] for t in FACT_TABLES}


def _entities(spark, root) -> dict[str, DataFrame]:
    raw = _raw(spark, root)
    return {t: raw[t] for t in ENTITY_TABLES}


def backfill_days(spark, root, start=None, end=None, store=None):
    """Catch-up load of every day of the feeds (default: the whole span; feeds without rows load no day)."""
    store = store or new_work_dir(spark, "backfill")
    facts = _facts(spark, root)
    if start is None or end is None:
        span = build.fact_range(facts)
        if span is None:
            return _no_days(spark)
        start, end = start or span[0], end or span[1]
    return build.backfill_days(spark, facts, store, start, end)


def _no_days(spark: SparkSession) -> DataFrame:
    """The report of a load that had no day to load."""
    return spark.createDataFrame([], "table_name string, load_date date, row_count long")


def daily_increment_load(spark, root, day=None, store=None, enforce: bool = False):
    """Run the daily load of ``day`` (default: the latest payment day) and rebuild
    the marts over everything stored.  A new store first gets every earlier
    day; the history of an existing one stays as it is.  Feeds without rows load nothing."""
    store = store or new_work_dir(spark, "daily")
    facts = _facts(spark, root)
    span = build.fact_range(facts)
    if span is None:
        return _no_days(spark)
    first, last = span
    day = day or _latest_payment_day(spark, root) or last
    build.load_tables(_entities(spark, root), store)
    if first < day and not storage.stored_days(spark, store, "transactions"):
        build.backfill_days(spark, facts, store, first, day - dt.timedelta(days=1))
    return build.daily_increment_load(spark, facts, store, day, enforce)


def daily_load_retry(spark, root, day=None, store=None):
    """Load D, D again, D+1, then D once more; report what is stored for D and D+1."""
    store = store or new_work_dir(spark, "retry")
    latest = day or _latest_payment_day(spark, root)
    if latest is None:
        return _no_days(spark)
    day = day or latest - dt.timedelta(days=1)
    nxt = day + dt.timedelta(days=1)
    facts = _facts(spark, root)
    for d in (day, day, nxt, day):
        storage.land_and_load_day(spark, facts, store, d)
    return storage.stored_day_counts(spark, store, list(facts), day, nxt)


def incremental_mart_refresh(spark, root, day=None, store=None):
    """Store every day before ``day`` (default: the last day of any feed) and
    publish merchant health over it; then load ``day`` and refresh only the
    dates it touched.  Returns the refreshed table."""
    store = store or new_work_dir(spark, "incremental")
    facts = {t: df for t, df in _facts(spark, root).items() if t != "payment_events"}
    first, last = build.fact_range(facts) or (dt.date.today(), dt.date.today())
    day = day or last
    build.load_tables(_entities(spark, root), store)
    if first < day:
        build.backfill_days(spark, facts, store, first, day - dt.timedelta(days=1))
    elif not storage.stored_days(spark, store, "transactions"):  # a new store without earlier days
        build.load_tables({t: df.limit(0) for t, df in facts.items()}, store)
    mart_path = f"{store}/marts/merchant_health_daily"
    earlier = Models(spark, storage.stored_raw(spark, store)).merchant_health_daily
    build.publish_merchant_health(earlier, mart_path)
    return build.reload_and_refresh(spark, facts, store, mart_path, day)


# --------------------------------------------------------------------------- streaming


def event_stream_ingest(spark, root, store=None):
    """Stream the event feed into event-date partitions, then restart from the
    checkpoint (which must add nothing); returns the stored events."""
    from paymetrics.sources.raw import table_path
    from paymetrics.streaming import ingest_events

    configure(spark)
    store = store or new_work_dir(spark, "event-stream")
    source = table_path(root, "payment_events")
    for _ in range(2):
        result = ingest_events(spark, source, f"{store}/events", f"{store}/checkpoint")
    return result


def streaming_daily_load(spark, root, store=None):
    """Stream payments into daily partitions keeping monetization current, then
    restart from the checkpoint; returns the mart's streamed columns."""
    from paymetrics.sources.raw import table_path
    from paymetrics.streaming import stream_daily_load

    raw = _raw(spark, root)
    store = store or new_work_dir(spark, "payment-stream")
    source = table_path(root, "transactions")
    for _ in range(2):
        result = stream_daily_load(
            spark, source, raw["refunds"], f"{store}/payments", f"{store}/monetization", f"{store}/checkpoint"
        )
    return result


def live_refund_volume(spark, root, store=None):
    """Refund volume per payment day, with payments and refunds both read as live feeds.

    Runs twice: the restart from the checkpoint must add nothing."""
    from paymetrics.sources.raw import table_path
    from paymetrics.streaming import stream_refund_volume

    configure(spark)
    store = store or new_work_dir(spark, "refund-volume")
    feeds = table_path(root, "transactions"), table_path(root, "refunds")
    for _ in range(2):
        result = stream_refund_volume(spark, *feeds, f"{store}/totals", f"{store}/checkpoint")
    return result


def overdue_payment_alerts(spark, root, store=None):
    """Payments without a final outcome within a day, reported from the live event log.

    Runs twice: the restart from the checkpoint must repeat no alert."""
    from paymetrics.sources.raw import table_path
    from paymetrics.streaming import watch_overdue_payments

    configure(spark)
    store = store or new_work_dir(spark, "overdue")
    for _ in range(2):
        result = watch_overdue_payments(spark, table_path(root, "payment_events"), store, f"{store}/checkpoint")
    return result


# --------------------------------------------------------------------------- dashboard extras


def payment_status_mix_daily(spark, root, start=None, end=None, currencies=None):
    """Daily attempts per status across currencies, with each status's share."""
    mon = kpis.restrict(_models(spark, root).monetization_daily, "metric_date", start, end, currencies)
    return kpis.payment_status_mix_daily(mon)


def failure_recoverability_mix(spark, root, start=None, end=None, currencies=None):
    """Declined value per currency and recoverability class, with its share of the currency."""
    ma2 = kpis.restrict(_models(spark, root).failure_opportunity_daily, "transaction_date", start, end, currencies)
    return kpis.failure_recoverability_mix(ma2)


def merchant_scorecard(spark, root, start=None, end=None, currencies=None, tiers=None, risks=None):
    """Per merchant and currency over the period: volumes, counts and recomputed rates."""
    mh = kpis.restrict(
        _models(spark, root).merchant_health_daily, "metric_date", start, end, currencies,
        merchant_tier=tiers, risk_category=risks,
    )
    return kpis.merchant_scorecard(mh)


def payment_method_mix_daily(spark, root, start=None, end=None, currencies=None):
    """Daily eligible attempts, successes, rate and volume per method type, card funding and currency."""
    fact = kpis.restrict(_models(spark, root).fact_transactions, "transaction_date", start, end, currencies)
    return kpis.payment_method_mix_daily(fact)


def latest_payment_versions(spark, root):
    """One staged row per payment at its highest data_version (repeats and older versions removed)."""
    return audits.latest_payment_versions(_models(spark, root).stage_transactions)


def star_drilldown(spark, root, attributes=None, where=None, start=None, end=None):
    """Payments broken down by each chosen calendar, customer, merchant and payment attribute."""
    m = _models(spark, root)
    joined = star.with_attributes(m.fact_transactions, m.dim_customer, m.dim_merchant, m.dim_date)
    return star.star_drilldown(joined, attributes, where, start, end)


def merchant_health_change(spark, root, last_day: dt.date | None = None, days: int = 30):
    """Merchants' rates in the latest period against the period before (default: up to the latest payment day)."""
    last_day = last_day or _latest_payment_day(spark, root)
    return kpis.merchant_health_change(_models(spark, root).merchant_health_daily, last_day or dt.date.today(), days)


def decline_recovery_outcomes(spark, root, days: int = 7):
    """Share of declines that a later success with the same merchant made good, per decline code."""
    m = _models(spark, root)
    needed = ["transaction_id", "customer_id", "merchant_id", "currency", "status", "failure_code", "amount", "transaction_created_at"]
    latest = audits.latest_payment_versions(m.stage_transactions.select(*needed, "data_version", "record_last_updated"))
    return kpis.decline_recovery_outcomes(latest, m.failure_reasons, days)


# --------------------------------------------------------------------------- identities, histories, lookups


def customer_identity_groups(spark, root):
    """Persons behind several customer records."""
    return identity.customer_identity_groups(_models(spark, root).stage_customers)


def linked_customer_accounts(spark, root):
    """Customers linked by a person id or a stored card, directly or through others."""
    raw = _raw(spark, root)
    return identity.linked_customer_accounts(raw["customers"], raw["payment_methods"])


def merchant_attribute_history(spark, root):
    """Versions of each merchant's category code and country with their validity times."""
    m = _models(spark, root)
    return history.merchant_attribute_history(m.stage_transactions, m.stage_merchants)


def payment_state_replay(spark, root, store: str | None = None):
    """Payment states rebuilt from the event log; events with unreadable payloads are stored under ``quarantine``."""
    store = store or new_work_dir(spark, "replay")
    events_log = _raw(spark, root)["payment_events"]
    build.materialize(history.unreadable_events(events_log), f"{store}/quarantine/payment_events")
    return history.payment_state_replay(events_log)


def decline_lookup_audit(spark, root, lookup: str | None = None):
    """Check the decline-code lookup, then show which codes it lacks or never needs."""
    return audits.decline_lookup_audit(_models(spark, root).stage_transactions, checked_failure_reasons(spark, lookup))


def history_continuation_load(spark, root, split: dt.date = dt.date(2026, 8, 1), store: str | None = None, enforce: bool = False):
    """Load the history before ``split`` once, add the later days to it and rebuild the marts over the whole store."""
    store = store or new_work_dir(spark, "history")
    return build.continue_history(spark, _raw(spark, root).all(), store, split, enforce)


# --------------------------------------------------------------------------- proceeds, versions, reach


def star_subtotals(spark, root):
    """Monthly report of the star schema with subtotals at every level."""
    return star.star_subtotals(star_rollup(spark, root))


def payments_with_merchant_version(spark, root):
    """Payments with the merchant's category code and country valid at their time."""
    return history.payments_with_merchant_version(_models(spark, root).fact_transactions, merchant_attribute_history(spark, root))


def merchant_net_proceeds(spark, root):
    """What each merchant keeps of a month's payments after refunds, lost disputes and fees."""
    m = _models(spark, root)
    return exposure.merchant_net_proceeds(exposure.latest_payments(m.stage_transactions), m.stage_refunds, m.stage_disputes, m.stage_merchants)


def payment_exposure(spark, root, store: str | None = None):
    """Store payments, refunds and disputes by payment id, and report what each payment gave or may give back."""
    store = store or new_work_dir(spark, "exposure")
    m = _models(spark, root)
    tables = {"payments": exposure.latest_payments(m.stage_transactions), "refunds": m.stage_refunds, "disputes": m.stage_disputes}
    return exposure.payment_exposure(*(storage.store_bucketed(df, f"{store}/{name}", "transaction_id") for name, df in tables.items()))


def baseline_drift_report(spark, root, split: dt.date = dt.date(2026, 8, 1)):
    """Values whose share in the daily data differs from the history before ``split``."""
    return audits.baseline_drift_report(_facts(spark, root), split)


def customer_reach_by_period(spark, root, periods: list[tuple[dt.date, dt.date]] | None = None, store: str | None = None):
    """Active, new and lost customers per period (default: every calendar month), from stored daily sketches."""
    path = f"{store or new_work_dir(spark, 'reach')}/daily_customers"
    summaries = reach.daily_customers(_models(spark, root).customer_daily_activity)
    storage.replace_partitions(summaries, path, ["transaction_date"])
    stored = storage.read_published(spark, path, summaries)
    first, last = stored.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    return reach.customer_reach(stored, periods or (reach.calendar_months(first, last) if first else []))


def customer_health_refresh(spark, root, day: dt.date = dt.date(2026, 8, 1), store: str | None = None):
    """Store customer health without the payments of ``day``, load these, and rewrite only the rows they change."""
    store = store or new_work_dir(spark, "health-refresh")
    payments, load_date = _raw(spark, root)["transactions"], F.col(storage.LOAD_DATE)
    others = storage.with_event_date(payments, "transaction_created_at").filter(load_date.isNull() | (load_date != F.lit(day))).drop(storage.LOAD_DATE)
    storage.load_full(others, store, "transactions")
    mart = f"{store}/marts/customer_payment_health"
    storage.publish(Models(spark, storage.stored_raw(spark, store)).customer_payment_health, mart, ["transaction_date"])
    storage.land_and_load_day(spark, {"transactions": payments}, store, day)
    return build.refresh_customer_health(spark, store, mart, day)


def erase_customers(spark, root, store: str | None = None):
    """Load the raw tables into a store and erase the persons who left from it."""
    from paymetrics.plans.erasure import erase_customers

    raw, store = _raw(spark, root), store or new_work_dir(spark, "erasure")
    build.load_tables({table: raw[table] for table in (*ENTITY_TABLES, *FACT_TABLES)}, store)
    return erase_customers(spark, store)
