"""Rapid rises, high levels and possible pump failures in Silver."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penstock.functions.times import HOUR, SLOT, to_micros, micros_between
from penstock.operators.temporal import as_of_join, label_runs, with_trailing_aggregates
from penstock.operators.timeline import Timeline, min_aggregate
from penstock.plans.silver import (
    DEFAULT_THRESHOLDS,
    Limits,
    build_flag_count_aggs,
    build_flag_columns,
    compute_level_change,
)
from penstock.schema import FLAG_COLUMNS, READING_KEY

_EVENT_COLUMNS = (
    *READING_KEY,
    "previous_timestamp",
    "level_m",
    "previous_level_m",
    "level_change_m",
    "minutes_since_previous",
    "level_rate_m_per_min",
    "pump_status",
)


def rapid_rise_events(silver: DataFrame) -> DataFrame:
    """Return readings flagged as a rapid rise from the previous one, regardless of the time gap."""
    return silver.where("rapid_rise_flag").select(*_EVENT_COLUMNS, "rapid_rise_flag")


def pump_failure_events(silver: DataFrame) -> DataFrame:
    """Return rapid rises that reach a high level while the pump is on."""
    return silver.where("possible_pump_failure_flag").select(
        *_EVENT_COLUMNS, *FLAG_COLUMNS
    )


def failure_candidates(silver: DataFrame) -> DataFrame:
    """Return possible pump failures with only the columns sent to the control room."""
    return pump_failure_events(silver).drop(
        "previous_timestamp",
        "minutes_since_previous",
        "rapid_rise_flag",
        "high_level_flag",
    )


def _summarise_events_by_site(
    events: DataFrame, count_name: str, verb: str
) -> DataFrame:
    return events.groupBy("site_id").agg(
        F.count("*").alias(count_name),
        F.min("timestamp").alias(f"first_{verb}_at"),
        F.max("timestamp").alias(f"last_{verb}_at"),
        F.max("level_change_m").alias("largest_level_change_m"),
        F.max("level_m").alias("highest_level_m"),
    )


def rapid_rises_by_site(silver: DataFrame) -> DataFrame:
    """Summarise the count, time range and largest rapid rise for each site that had any."""
    summary = _summarise_events_by_site(
        rapid_rise_events(silver), "rapid_rise_events", "flagged"
    )
    return summary.drop("highest_level_m")


def pump_failures_by_site(silver: DataFrame) -> DataFrame:
    """Summarise the count, time range and severity of possible pump failures per site."""
    return _summarise_events_by_site(
        pump_failure_events(silver), "possible_failure_events", "detected"
    )


def silver_totals(silver: DataFrame) -> DataFrame:
    """Return one row of totals. The event counts are null, not 0, if Silver is empty."""
    sites = silver.groupBy("site_id").agg(*build_flag_count_aggs())
    return sites.agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("total_rows"),
        F.sum("rapid_rises").alias("rapid_rise_events"),
        F.sum("possible_failures").alias("possible_pump_failure_events"),
        F.count("*").alias("site_count"),
    )


def find_rises_in_window(
    silver: Timeline,
    lookback: timedelta = SLOT,
    thresholds: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return readings that exceed their trailing-window minimum by more than the rise threshold.

    Silver's flag only compares consecutive readings, so it misses a steep rise that a
    high-frequency logger reports in many small increments.
    """
    levels = silver.select("level_m", "rapid_rise_flag")
    windows = with_trailing_aggregates(
        levels,
        lookback,
        {"lowest_level_m": min_aggregate(F.col("level_m"))},
        closed="left",
    )
    return (
        windows.rows.withColumn(
            "rise_m", compute_level_change(F.col("level_m"), F.col("lowest_level_m"))
        )
        .where(F.col("rise_m") > thresholds.rise_m)
        .select(*READING_KEY, "level_m", "lowest_level_m", "rise_m", "rapid_rise_flag")
    )


def high_level_episodes(
    silver: Timeline, max_gap: timedelta = HOUR, thresholds: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group consecutive high readings into episodes, splitting on gaps longer than ``max_gap``."""
    continues_episode = (F.col("previous_level_m") > thresholds.high_m) & (
        micros_between("previous_timestamp", "timestamp") <= to_micros(max_gap)
    )
    high_readings = silver.where(F.col("level_m") > thresholds.high_m)
    runs = label_runs(high_readings, ~continues_episode.eqNullSafe(True), "started_at")
    return runs.rows.groupBy("site_id", "started_at").agg(
        F.max("timestamp").alias("ended_at"),
        F.count("*").alias("readings"),
        F.max("level_m").alias("peak_level_m"),
        F.count_if("rapid_rise_flag").alias("rapid_rises"),
        F.count_if("possible_pump_failure_flag").alias("possible_failures"),
    )


def flag_with_site_limits(
    silver: Timeline, site_limits: DataFrame, fallback: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag each reading using its site's thresholds as of its timestamp, or else ``fallback``."""
    defaults = {"rise_limit_m": fallback.rise_m, "high_limit_m": fallback.high_m}
    settings = Timeline.of(site_limits.withColumnRenamed("valid_from", "timestamp"))
    readings = silver.select("level_m", "level_change_m", "pump_status")
    effective_thresholds = {
        name: F.coalesce(F.nanvl(F.col("setting")[name], F.lit(None)), F.lit(default))
        for name, default in defaults.items()
    }
    return (
        as_of_join(readings, settings, ["limit_id", *defaults], "setting")
        .rows.withColumns(effective_thresholds)
        .withColumns(
            build_flag_columns(Limits(F.col("rise_limit_m"), F.col("high_limit_m")))
        )
        .select(*READING_KEY, "level_m", "level_change_m", *defaults, *FLAG_COLUMNS)
    )
