"""Incremental jobs on Structured Streaming."""

from growthkit.streaming.web_activity import (
    read_streamed_daily_activity,
    run_daily_activity_stream,
    start_daily_activity_stream,
)

__all__ = ["start_daily_activity_stream", "run_daily_activity_stream", "read_streamed_daily_activity"]
