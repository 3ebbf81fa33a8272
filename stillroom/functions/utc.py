"""Extract and format timestamp fields in UTC, independent of the session time zone."""

from __future__ import annotations


def _to_utc_ntz(timestamp: str) -> str:
    return f"(TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date({_to_utc_ntz(timestamp)})"


def utc_month(timestamp: str) -> str:
    """Format a timestamp as its UTC year and month, e.g. ``2025-01``."""
    return f"date_format(trunc({utc_date(timestamp)}, 'month'), 'yyyy-MM')"


def utc_stamp(timestamp: str) -> str:
    """Format a timestamp as its UTC date and time, e.g. ``20250131_235959``."""
    units = ("year", "month", "day", "hour", "minute", "second")
    parts = ", ".join(f"{unit}({_to_utc_ntz(timestamp)})" for unit in units)
    return f"format_string('%04d%02d%02d_%02d%02d%02d', {parts})"
