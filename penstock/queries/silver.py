"""Queries that build Silver and report its flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from penstock.analytics import events
from penstock.plans.bronze import save_bronze
from penstock.plans.silver import (
    build_silver,
    clean_readings,
    parse_readings,
    write_silver,
)
from penstock.queries.inputs import load_bronze, load_feed, load_silver
from penstock.sources.files import scratch_path
from penstock.sources.tables import load_table


def readings_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp, numeric and status columns of the raw readings."""
    return parse_readings(load_feed(spark, data_dir))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed readings, deduplicated by site and timestamp."""
    return clean_readings(load_feed(spark, data_dir))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings into a Bronze table, write Silver from it, and read Silver back."""
    table_name = "bronze_messages"
    base_dir = scratch_path(spark, "silver-build")
    save_bronze(
        load_bronze(spark, data_dir).drop("received_at"),
        table_name,
        f"{base_dir}/bronze",
    )
    return build_silver(spark, table_name, f"{base_dir}/silver")


def _materialise_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_silver(load_bronze(spark, data_dir), scratch_path(spark, "silver"))


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and flags in the materialised Silver table to validate the write."""
    return events.silver_totals(_materialise_silver(spark, data_dir))


def saved_failure_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possible pump failures from the materialised Silver table."""
    return events.failure_candidates(_materialise_silver(spark, data_dir))


def rapid_rise_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose level rose by more than the threshold since the previous reading."""
    return events.rapid_rise_events(load_silver(spark, data_dir).rows)


def rapid_rise_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rapid rises by site: count, first and last timestamps, and largest rise."""
    return events.rapid_rises_by_site(load_silver(spark, data_dir).rows)


def pump_failure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possible pump failures: rapid rises to a high level while the pump is on."""
    return events.pump_failure_events(load_silver(spark, data_dir).rows)


def pump_failures_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate possible pump failures by site: count, first and last timestamps, and severity."""
    return events.pump_failures_by_site(load_silver(spark, data_dir).rows)


def rise_within_15_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rises above the threshold in a 15-minute window, regardless of reporting frequency."""
    return events.find_rises_in_window(load_silver(spark, data_dir))


def high_level_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group high-level readings into episodes and count the rises and failures in each."""
    return events.high_level_episodes(load_silver(spark, data_dir))


def site_threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each reading using the site thresholds in effect at its timestamp."""
    limits_df = load_table(spark, data_dir, "site_limits")
    return events.flag_with_site_limits(load_silver(spark, data_dir), limits_df)
