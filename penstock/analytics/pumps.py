"""Pump runtime, and consistency checks between pump status and water level."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    to_micros,
    shift_timestamp,
)
from penstock.operators.timeline import Timeline
from penstock.plans.silver import DEFAULT_THRESHOLDS, Limits

_LITRES_PER_CUBIC_METRE = 1000


def expected_status(level: Column, thresholds: Limits = DEFAULT_THRESHOLDS) -> Column:
    """Return the expected pump status: forced ``ON`` at a high level, otherwise ``AUTO``."""
    return F.when(level > thresholds.high_m, "ON").otherwise("AUTO")


def status_agreement(
    silver: DataFrame, thresholds: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the reading count and time range per site, reported status and expected status."""
    return (
        silver.withColumn(
            "expected_status", expected_status(F.col("level_m"), thresholds)
        )
        .groupBy("site_id", "pump_status", "expected_status")
        .agg(
            (F.col("pump_status") == F.col("expected_status")).alias("agrees"),
            F.count("*").alias("readings"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )


def daily_runtime(silver: Timeline, max_hold: timedelta = HOUR) -> DataFrame:
    """Compute runtime, pump starts and time-weighted pumped volume per site and UTC date.

    A reading's status and flow are carried forward to the next reading, for at most ``max_hold``.
    """
    with_neighbours = silver.link(["pump_status"], ["timestamp"]).rows
    valid_until = F.least(
        F.coalesce("next_timestamp", "timestamp"),
        shift_timestamp("timestamp", max_hold),
    )
    start = F.unix_micros("timestamp")
    end = F.unix_micros(valid_until)
    midnight = F.col("midnight")
    midnights = F.sequence(
        F.unix_micros(floor_to("timestamp", DAY)), end, F.lit(to_micros(DAY))
    )
    daily_intervals = with_neighbours.withColumn(
        "midnight", F.explode(midnights)
    ).withColumn(
        "held", F.least(end, midnight + to_micros(DAY)) - F.greatest(start, midnight)
    )

    duration = F.col("held")
    is_on = F.col("pump_status") == "ON"
    switched_on = is_on & (F.col("previous_pump_status") != "ON") & (start >= midnight)
    minute = to_micros(MINUTE)
    second = to_micros(SECOND)
    daily_totals = daily_intervals.groupBy(
        "site_id", F.to_date(F.timestamp_micros(midnight)).alias("run_date")
    ).agg(
        (F.sum(duration) / minute).alias("covered_minutes"),
        (F.sum(F.when(is_on, duration).otherwise(0)) / minute).alias("on_minutes"),
        (
            F.sum(F.col("flow_lps") * (duration / second)) / _LITRES_PER_CUBIC_METRE
        ).alias("volume_m3"),
        F.count_if(switched_on).alias("starts"),
    )
    return daily_totals.where(F.col("covered_minutes") > 0)
