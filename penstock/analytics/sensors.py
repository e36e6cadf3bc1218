"""Sensor health checks: gaps, stuck values and freshness."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.functions.times import (
    HOUR,
    MINUTE,
    SLOT,
    TICK,
    floor_to,
    to_micros,
    micros_between,
    shift_timestamp,
)
from penstock.operators.temporal import label_runs
from penstock.operators.timeline import Timeline
from penstock.schema import MEASURES

# A site that has sent nothing for longer than this counts as stale or silent.
FRESHNESS_THRESHOLD = timedelta(minutes=30)


def find_reading_gaps(silver: DataFrame, slot: timedelta = SLOT) -> DataFrame:
    """Find runs of missing time slots between each site's first and last reading.

    Gaps are derived from consecutive readings, so even a clock reset of years yields only one row.
    """
    gaps = silver.select(
        "site_id",
        shift_timestamp(floor_to("previous_timestamp", slot), slot).alias("gap_start"),
        floor_to("timestamp", slot).alias("gap_end"),
    )
    slot_count = (micros_between("gap_start", "gap_end") / to_micros(slot)).cast(
        "bigint"
    )
    return gaps.where(F.col("gap_start") < F.col("gap_end")).withColumn(
        "missing_slots", slot_count
    )


def resample_readings(
    silver: Timeline, slot: timedelta = SLOT, max_age: timedelta = HOUR
) -> DataFrame:
    """Resample each site to fixed slots, forward-filling readings less than ``max_age`` old."""
    with_next = silver.link(following=["timestamp"]).rows
    expiry = F.least("next_timestamp", shift_timestamp("timestamp", max_age))
    first_slot = floor_to(shift_timestamp("timestamp", slot - TICK), slot)
    last_slot = floor_to(shift_timestamp(expiry, -TICK), slot)
    slots = F.sequence(
        F.unix_micros(first_slot), F.unix_micros(last_slot), F.lit(to_micros(slot))
    )
    return with_next.withColumn(
        "slot", F.explode(F.when(first_slot <= last_slot, slots))
    ).select(
        "site_id",
        F.timestamp_micros("slot").alias("slot_time"),
        F.col("timestamp").alias("reading_time"),
        *MEASURES,
        "pump_status",
    )


def stuck_sensor_runs(
    silver: Timeline, min_readings: int = 4, min_duration: timedelta = 2 * HOUR
) -> DataFrame:
    """Find long runs of a constant level. A stuck sensor looks fresh but would mask a rise."""
    is_unchanged = F.col("level_m").eqNullSafe(F.col("previous_level_m"))
    # Only unchanged readings are grouped, so add 1 to count the first reading of each run.
    runs = (
        label_runs(silver, ~is_unchanged, "started_at")
        .rows.where(is_unchanged)
        .groupBy("site_id", "started_at")
        .agg(
            F.max("timestamp").alias("ended_at"),
            F.max("level_m").alias("level_m"),
            (F.count("*") + 1).alias("readings"),
        )
    )
    meets_min_duration = micros_between("started_at", "ended_at") >= to_micros(
        min_duration
    )
    return runs.where((F.col("readings") >= min_readings) & meets_min_duration)


def site_freshness(
    readings: DataFrame,
    register: DataFrame,
    checked_at: Column,
    max_age: timedelta = FRESHNESS_THRESHOLD,
) -> DataFrame:
    """Compute the age of each site's latest reading as of ``checked_at``.

    Readings with a later timestamp do not count towards freshness. ``readings`` must be valid
    readings; duplicates do not affect the result.
    """
    timestamp = F.col("timestamp")
    reading_times = readings.select(
        "site_id",
        F.when(timestamp <= checked_at, timestamp).alias("past"),
        F.when(timestamp > checked_at, timestamp).alias("future"),
    )
    sites = (
        reading_times.unionByName(register.select("site_id"), allowMissingColumns=True)
        .groupBy("site_id")
        .agg(
            F.max("past").alias("last_reading_at"),
            F.count_distinct("future").alias("future_readings"),
        )
    )
    age = micros_between("last_reading_at", checked_at)
    return sites.select(
        "site_id",
        "last_reading_at",
        (age / to_micros(MINUTE)).alias("age_minutes"),
        F.coalesce(age > to_micros(max_age), F.lit(True)).alias("stale"),
        "future_readings",
    )
