"""Queries for sensors, pumps and baseline levels, and backtests of the detection rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from penstock.analytics import backtests, levels, pumps, sensors
from penstock.functions.times import timestamp_literal
from penstock.plans.silver import parse_valid_readings
from penstock.queries.inputs import latest_arrival_time, load_raw, load_silver
from penstock.sources.tables import load_table


def missing_slot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive 15-minute slots in which a site has no valid reading."""
    return sensors.find_reading_gaps(load_silver(spark, data_dir).rows)


def regular_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to 15-minute intervals, forward-filling short gaps."""
    return sensors.resample_readings(load_silver(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a level sensor reported a constant value."""
    return sensors.stuck_sensor_runs(load_silver(spark, data_dir))


def site_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime | None = None
) -> DataFrame:
    """Flag stale sites as of ``checked_at``, which defaults to the latest message arrival time."""
    raw = load_raw(spark, data_dir)
    register = load_table(spark, data_dir, "site_register")
    as_of = timestamp_literal(checked_at) if checked_at else latest_arrival_time(raw)
    return sensors.site_freshness(parse_valid_readings(raw), register, as_of)


def pump_status_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's reported pump statuses with those expected from its levels."""
    return pumps.status_agreement(load_silver(spark, data_dir).rows)


def pump_runtime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily pump runtime, start count and pumped volume per site."""
    return pumps.daily_runtime(load_silver(spark, data_dir))


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate level percentiles per site."""
    return levels.level_quantiles(load_silver(spark, data_dir).rows)


def site_normal_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's baseline level and spread, excluding outliers."""
    return levels.compute_baseline_levels(load_silver(spark, data_dir).rows)


def ramp_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the rules detect a synthetic fault ramp injected into each site's readings."""
    return backtests.backtest_fault_ramp(load_silver(spark, data_dir))


def fault_detection_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the flags raised at the site during each crew-reported fault."""
    reports = load_table(spark, data_dir, "fault_reports")
    return backtests.evaluate_fault_detection(load_silver(spark, data_dir), reports)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms and detected pump failures for each threshold pair in a parameter grid."""
    reports = load_table(spark, data_dir, "fault_reports")
    return backtests.sweep_thresholds(load_silver(spark, data_dir).rows, reports)
