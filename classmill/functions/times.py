"""Helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def epoch_millis(timestamp: str) -> str:
    """Convert a timestamp to milliseconds since the Unix epoch, rounded down."""
    seconds = (
        f"CAST({timestamp} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS DECIMAL(24, 6))"
    )
    return f"bigint(floor({seconds} * 1000))"
