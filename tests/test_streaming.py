"""Streaming ingestion lands every row exactly once across stops and restarts."""

from __future__ import annotations

import datetime as dt

from compare import diff
from paymetrics.plans.models import Models
from paymetrics.sources.raw import read_raw, table_path
from paymetrics.streaming import ingest_events, stream_daily_load, stream_refund_volume, watch_overdue_payments
from paymetrics.streaming.ingest import STREAMED_MONETIZATION_COLUMNS


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files into ``folder`` (one write each)."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")
    return [f"{folder}/part={i}" for i in range(parts)]


def test_event_ingest_restarts_without_loss_or_duplicates(spark, data_dir, scratch):
    src = read_raw(spark, table_path(str(data_dir / "sf0.001"), "payment_events"), "payment_events")
    staged = f"{scratch}/incoming"
    pieces = _split(src, f"{scratch}/pieces", 3)
    out, ckpt = f"{scratch}/events", f"{scratch}/ckpt"
    # First run sees two files; a later run (after a stop) sees the third arrive.
    for p in pieces[:2]:
        spark.read.parquet(p).write.mode("append").parquet(staged)
    first = ingest_events(spark, staged, out, ckpt, max_files_per_trigger=1).count()
    spark.read.parquet(pieces[2]).write.mode("append").parquet(staged)
    ingest_events(spark, staged, out, ckpt, max_files_per_trigger=1)
    final = ingest_events(spark, staged, out, ckpt)  # restart with nothing new
    expected = src.collect()
    assert 0 < first < len(expected)
    got = final.drop("event_date")
    assert diff(got.columns, got.collect(), src.columns, expected) is None
    assert final.filter("event_date IS NULL").count() == 0


def test_streaming_daily_load_keeps_monetization_current(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    txn = read_raw(spark, table_path(root, "transactions"), "transactions")
    refunds = read_raw(spark, table_path(root, "refunds"), "refunds")
    incoming = f"{scratch}/incoming"
    pieces = _split(txn, f"{scratch}/pieces", 3)
    args = (refunds, f"{scratch}/payments", f"{scratch}/mart", f"{scratch}/ckpt")
    spark.read.parquet(pieces[0]).write.mode("append").parquet(incoming)
    stream_daily_load(spark, incoming, *args, max_files_per_trigger=1)
    for p in pieces[1:]:
        spark.read.parquet(p).write.mode("append").parquet(incoming)
    stream_daily_load(spark, incoming, *args, max_files_per_trigger=1)
    final = stream_daily_load(spark, incoming, *args)
    expected = Models(spark, {"transactions": txn, "refunds": refunds}).monetization_daily.select(
        *STREAMED_MONETIZATION_COLUMNS
    )
    assert diff(final.columns, final.collect(), expected.columns, expected.collect()) is None


def test_folder_named_like_a_file(spark, data_dir, scratch):
    events = read_raw(spark, table_path(str(data_dir / "sf0.001"), "payment_events"), "payment_events")
    folder = f"{scratch}/payment_events.parquet"
    events.repartition(3).write.parquet(folder)
    assert ingest_events(spark, folder, f"{scratch}/out", f"{scratch}/ckpt").count() == events.count()


def test_late_refund_restates_its_payment_day(spark, scratch):
    from rows import table

    source = f"{scratch}/transactions.parquet"
    table(spark, "transactions", {"transaction_id": "a"}, {"transaction_id": "b"}).write.parquet(source)
    places = (f"{scratch}/payments", f"{scratch}/mart", f"{scratch}/ckpt")
    refunds = table(spark, "refunds", {"transaction_id": "a", "amount_minor": 100})
    assert float(stream_daily_load(spark, source, refunds.limit(0), *places).first().refund_volume) == 0
    assert float(stream_daily_load(spark, source, refunds, *places).first().refund_volume) == 1


def test_refunds_match_payments_of_either_feed_once(spark, scratch):
    from rows import ns, table

    day = lambda number, hour=0: ns(dt.datetime(2025, 9, 1, hour) + dt.timedelta(days=number))
    payments, refunds = f"{scratch}/payments", f"{scratch}/refunds"
    args = (payments, refunds, f"{scratch}/totals", f"{scratch}/ckpt")
    found = lambda: sorted((str(r.metric_date), r.matched_refunds, float(r.refund_volume)) for r in stream_refund_volume(spark, *args).collect())
    paid = lambda *rows: table(spark, "transactions", *rows).coalesce(1).write.mode("append").parquet(payments)
    returned = lambda *rows: table(spark, "refunds", *rows).coalesce(1).write.mode("append").parquet(refunds)

    paid({"transaction_id": "a", "transaction_created_at": day(0)})
    returned(  # b's payment comes later; the third is too long after its payment, the fourth before it
        {"transaction_id": "a", "refund_created_at": day(30), "amount_minor": 100},
        {"transaction_id": "b", "refund_created_at": day(3), "amount_minor": 200},
        {"transaction_id": "a", "refund_created_at": day(30, 1), "amount_minor": 400},
        {"transaction_id": "a", "refund_created_at": day(-1), "amount_minor": 800},
    )
    assert found() == [("2025-09-01", 1, 1.0)]
    paid({"transaction_id": "b", "transaction_created_at": day(2)})
    assert found() == found() == [("2025-09-01", 1, 1.0), ("2025-09-03", 1, 2.0)]


def test_each_overdue_payment_is_reported_once(spark, scratch):
    from rows import ns, table

    hour = lambda number: ns(dt.datetime(2025, 9, 1)) + number * 3_600_000_000_000
    feed = f"{scratch}/events"

    def alerts(*events):
        """Alerts after these events (payment, kind, hour) arrived in one more file."""
        if events:
            rows = [{"event_id": f"{e}", "object_id": e[0], "event_type": e[1], "event_created_at": hour(e[2])} for e in events]
            table(spark, "payment_events", *rows).coalesce(1).write.mode("append").parquet(feed)
        found = watch_overdue_payments(spark, feed, f"{scratch}/store", f"{scratch}/ckpt", max_files_per_trigger=1)
        return sorted((r.transaction_id, r.deadline_at, r.last_event_type) for r in found.collect())

    created, action, paid, refunded = "payment_intent.created", "payment_intent.requires_action", "payment_intent.succeeded", "refund.created"
    assert alerts(("stuck", created, 0), ("stuck", created, 0), ("stuck", action, 1), ("late", created, 2), ("fine", created, 2)) == []
    assert alerts(("fine", paid, 26), ("late", paid, 27), ("unknown", action, 5)) == []
    stuck, late = ("stuck", hour(24), action), ("late", hour(26), created)
    assert alerts(("x", refunded, 72)) == [stuck]  # any event moves the clock
    assert alerts(("x", refunded, 74), ("stuck", paid, 73)) == [late, stuck]
    assert alerts(("stuck", created, 0), ("y", refunded, 400)) == [late, stuck]  # a repeated delivery
    assert alerts() == [late, stuck]
