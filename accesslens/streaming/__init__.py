"""Structured Streaming jobs: incremental share ingest, live windowed request
counts and error alerts, and compaction of a streamed share table."""
from accesslens.streaming.windows import (
    current_results,
    error_alerts,
    sent_alerts,
    start_window_stream,
    windowed_request_counts,
)

__all__ = [
    "current_results",
    "error_alerts",
    "sent_alerts",
    "start_window_stream",
    "windowed_request_counts",
]
