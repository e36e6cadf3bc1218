"""Queries over raw readings in the Bronze layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.analytics import landing
from penstock.operators.profile import table_profile
from penstock.plans import bronze
from penstock.queries.inputs import load_bronze, load_feed, load_raw
from penstock.schema import READING_FIELDS
from penstock.sources.files import scratch_path
from penstock.sources.tables import overwrite

log = logging.getLogger(__name__)


def rows_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows per site."""
    counts = landing.count_rows_per_site(load_raw(spark, data_dir))
    result = overwrite(
        counts, scratch_path(spark, "site-counts"), {"rows": F.sum("row_count")}
    )
    log.info(
        "Bronze has %d rows from %d sites",
        result.metrics["rows"] or 0,
        result.row_count,
    )
    return result.rows


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 Bronze rows, ordered by site and timestamp."""
    return landing.preview_readings(load_feed(spark, data_dir))


def high_level_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw readings with a high level, regardless of pump status."""
    return landing.high_level_readings(load_feed(spark, data_dir))


def high_level_pump_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw readings with a high level while the pump is on."""
    return landing.high_level_pump_on(load_feed(spark, data_dir))


def readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw readings: data type, null count and distinct count per column."""
    return table_profile(load_raw(spark, data_dir))


def bronze_site_lookup(
    spark: SparkSession, data_dir: str, site_id: str | None = None
) -> DataFrame:
    """Write Bronze partitioned by site and read one site back.

    Defaults to the site with the most rows.
    """
    bronze_df = load_bronze(spark, data_dir)
    path = scratch_path(spark, "bronze-by-site")
    bronze.write_partitioned_by_site(bronze.select_raw_fields(bronze_df), path)
    site_id = site_id or landing.find_busiest_site(bronze_df)
    site_df = (
        bronze.read_site_partition(spark, path, site_id)
        if site_id
        else bronze_df.limit(0)
    )
    return site_df.select("seq", *READING_FIELDS)


def approx_reporting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting sites per feed from stored daily sketches."""
    summaries = landing.feed_day_summaries(load_raw(spark, data_dir))
    return landing.estimate_reporting_sites(
        overwrite(summaries, scratch_path(spark, "feed-days")).rows
    )
