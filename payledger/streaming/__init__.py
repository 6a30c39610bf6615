"""Structured Streaming versions of the webhook and notification jobs."""

from payledger.streaming.jobs import (
    StreamRun,
    stream_failure_bursts,
    stream_notifications,
    stream_payment_status,
    stream_reject_counts,
    stream_token_capture,
)
from payledger.streaming.waiting import stream_pending_alerts, stream_waiting_webhooks, tick

__all__ = [
    "StreamRun",
    "stream_failure_bursts",
    "stream_notifications",
    "stream_payment_status",
    "stream_pending_alerts",
    "stream_reject_counts",
    "stream_token_capture",
    "stream_waiting_webhooks",
    "tick",
]
