"""Cross-feed comparisons: latency, backup loggers and field uploads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penstock.functions.times import (
    MINUTE,
    SLOT,
    TICK,
    to_micros,
    micros_between,
    shift_timestamp,
)
from penstock.operators.temporal import as_of_join, summarise_periods
from penstock.operators.timeline import Timeline
from penstock.plans.feeds import cast_logger_readings
from penstock.plans.silver import ALLOWED_LATENESS, is_on_time, is_valid, parse_readings
from penstock.schema import MEASURES, READING_KEY
from penstock.sources.tables import materialise


def feed_latency(
    valid_readings: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Summarise the arrival latency of valid readings per load date and feed.

    This shows the impact of the allowed lateness, since streaming Silver excludes late rows.
    """
    delay = micros_between("timestamp", "received_at")
    on_time = is_on_time(lateness)
    return valid_readings.groupBy(
        F.to_date("received_at").alias("load_date"), "source_system"
    ).agg(
        F.count_if(delay < 0).alias("stamped_ahead"),
        F.count_if(on_time).alias("on_time"),
        F.count_if(delay > to_micros(lateness)).alias("late"),
        F.avg(F.when(on_time, delay / to_micros(MINUTE))).alias(
            "mean_on_time_delay_minutes"
        ),
    )


def get_valid_logger_levels(logger_readings: DataFrame) -> Timeline:
    """Return the valid backup logger levels with exact duplicates removed."""
    levels = (
        cast_logger_readings(logger_readings).select(*READING_KEY, "level_m").dropna()
    )
    return Timeline.of(levels.where(F.col("level_m") >= 0).distinct())


def logger_offsets(
    silver: Timeline, logger_levels: Timeline, max_age: timedelta = SLOT
) -> DataFrame:
    """Compute each site's logger offset from the latest main sensor level within ``max_age``.

    A consistent offset indicates a drifting or badly calibrated probe.
    """
    joined = as_of_join(logger_levels, silver, ["level_m"], "sensor").rows
    is_recent = micros_between("sensor.since", "timestamp") <= to_micros(max_age)
    offset = F.when(is_recent, F.col("level_m") - F.col("sensor.level_m"))
    return joined.groupBy("site_id").agg(
        F.count("*").alias("logger_readings"),
        F.count(offset).alias("compared_readings"),
        F.avg(offset).alias("mean_offset_m"),
        F.avg(F.abs(offset)).alias("mean_difference_m"),
    )


def logger_gap_coverage(gaps: DataFrame, logger_levels: Timeline) -> DataFrame:
    """Count the logger readings available to backfill each gap."""
    periods = materialise(gaps, "gaps").withColumns(
        {
            "started_at": F.col("gap_start"),
            "ended_at": shift_timestamp("gap_end", -TICK),
        }
    )
    counts = {"logger_readings": F.lit(True)}
    first_times = {"first_logged_at": F.lit(True)}
    return summarise_periods(logger_levels, periods, counts, first_times).drop(
        "started_at", "ended_at"
    )


def reconcile_uploads(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the records per uploaded file that are invalid, new, match Silver or conflict."""
    values = F.struct(*MEASURES, "pump_status")
    record_count = F.col("count")
    # Pre-aggregate identical records so that duplicates enter the join as a single row.
    uploaded = (
        parse_readings(records)
        .groupBy("file_id", *READING_KEY, F.when(is_valid(), values).alias("uploaded"))
        .count()
    )
    existing = silver.select(*READING_KEY, values.alias("known")).hint("merge")
    status = (
        F.when(F.col("uploaded").isNull(), "invalid")
        .when(F.col("known").isNull(), "new")
        .when(F.col("uploaded") == F.col("known"), "matching")
        .otherwise("conflicting")
    )
    status_counts = [
        F.sum(F.when(status == name, record_count).otherwise(0)).alias(
            f"{name}_records"
        )
        for name in ("invalid", "new", "matching", "conflicting")
    ]
    return (
        uploaded.join(existing, list(READING_KEY), "left")
        .groupBy("file_id")
        .agg(*status_counts)
    )
