"""Synthetic raw readings for tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from penstock.plans.bronze import MESSAGE_SCHEMA
from penstock.sources.tables import create_literal_table

DAY_MINUTES = 24 * 60


def at(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` after the start of 2026."""
    return datetime(2026, 1, 1) + timedelta(minutes=minutes)


def make_message(
    seq: int,
    minutes: float | str,
    level: float | str = 1.0,
    status: str | None = "ON",
    *,
    site: str | None = "A",
    flow: str = "30",
    pressure: str = "2.5",
    source: str = "north",
    delay: float = 0,
) -> tuple:
    """Build a raw message row. If ``minutes`` is a string, it is used verbatim as the timestamp."""
    is_string = isinstance(minutes, str)
    timestamp, received_at = (
        (minutes, at(0)) if is_string else (str(at(minutes)), at(minutes + delay))
    )
    return (
        seq,
        site,
        timestamp,
        str(level),
        flow,
        pressure,
        status,
        source,
        received_at,
    )


def messages(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame from raw message rows."""
    return create_literal_table(spark, MESSAGE_SCHEMA, list(rows))


# One row for each case handled by the quality gate and Silver cleaning.
MIXED_MESSAGES = (
    make_message(1, 0, 1.2, "AUTO"),
    make_message(2, 15, 1.6, "AUTO"),
    make_message(3, 30, 2.01, " on "),
    make_message(4, 45, -1, "AUTO"),
    make_message(5, 45, 1.5, "AUTO"),
    make_message(6, 405, 2.0, flow="0"),
    make_message(7, 420, 1.5, "OFF", pressure="-1"),
    make_message(8, 435, 1.5, "OFF", flow="abc"),
    make_message(9, 450, 1.5, None),
    make_message(10, 465, "NaN", "OFF"),
    make_message(11, "bad", site=None),
    make_message(12, "worse", site=None),
    make_message(13, 0, 3.0, site="B"),
    make_message(14, 0, 1.0, "OFF", site="B"),
)
