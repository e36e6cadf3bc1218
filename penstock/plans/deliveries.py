"""Split a table into daily batches by arrival date, for backfills and catch-up runs."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.functions.times import DAY, timestamp_literal


def is_on_date(column: str, day: date) -> Column:
    """Return a predicate for a UTC date, as a range so Parquet statistics can skip other days."""
    midnight = datetime.combine(day, time())
    return (F.col(column) >= timestamp_literal(midnight)) & (
        F.col(column) < timestamp_literal(midnight + DAY)
    )


def iter_daily_batches(
    df: DataFrame, arrival_col: str
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each UTC arrival date and its rows in order. Only the distinct dates are collected."""
    date_rows = df.select(F.to_date(arrival_col).alias("day")).distinct().collect()
    for day in sorted(row.day for row in date_rows):
        yield day, df.where(is_on_date(arrival_col, day))
