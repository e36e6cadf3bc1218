"""Exact timestamp arithmetic in integer microseconds."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The interval at which a site is expected to report.
SLOT = 15 * MINUTE


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // TICK


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC regardless of local time zone."""
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_to(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned UTC interval."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"
