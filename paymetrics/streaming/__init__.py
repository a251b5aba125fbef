"""Streaming ingestion of the event and payment feeds, and reports kept current from live feeds."""

from paymetrics.streaming.ingest import ingest_events, stream_daily_load
from paymetrics.streaming.overdue import watch_overdue_payments
from paymetrics.streaming.refund_volume import stream_refund_volume

__all__ = ["ingest_events", "stream_daily_load", "stream_refund_volume", "watch_overdue_payments"]
