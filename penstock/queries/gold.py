"""Queries that build the star schema and dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from penstock.plans import risk, star
from penstock.plans.silver import parse_valid_readings
from penstock.queries.inputs import load_feed, load_silver
from penstock.schema import FLAG_COLUMNS, MEASURES, READING_KEY
from penstock.sources.files import scratch_path
from penstock.sources.tables import load_table, materialise, overwrite


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the star schema, and return its stored fact table."""
    silver = load_silver(spark, data_dir).rows.select(
        *READING_KEY, *MEASURES, *FLAG_COLUMNS
    )
    register = load_table(spark, data_dir, "site_register")
    path = scratch_path(spark, "gold")
    return star.build_star_schema(
        materialise(silver, "silver"), register, path
    ).fact_readings


def dim_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site dimension with a stable surrogate key, asset type and current attributes."""
    register = load_table(spark, data_dir, "site_register")
    return star.build_site_dimension(
        parse_valid_readings(load_feed(spark, data_dir)), register
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with one row for every day in the readings' date range."""
    return star.build_date_dimension(parse_valid_readings(load_feed(spark, data_dir)))


def event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts by operating area, asset type and date, with subtotals."""
    facts = star.fact_readings(load_silver(spark, data_dir).rows)
    daily_counts = materialise(star.count_events_by_site_day(facts), "site-days")
    sites = star.build_site_dimension(
        daily_counts, load_table(spark, data_dir, "site_register")
    )
    return star.rollup_events(daily_counts, sites)


def _load_hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.hourly_risk(load_silver(spark, data_dir).rows)


def hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly risk scores from each site's flags, write the table, and read it back."""
    return overwrite(
        _load_hourly_risk(spark, data_dir), scratch_path(spark, "hourly-risk")
    ).rows


def site_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's highest-risk hour and its red/amber/green risk class."""
    return risk.site_risk(_load_hourly_risk(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: counts of readings, flagged events and sites per risk class."""
    return risk.kpi_summary(_load_hourly_risk(spark, data_dir))


def daily_top_risk_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten highest-risk sites per day and asset type for triage."""
    return risk.rank_daily_top_sites(_load_hourly_risk(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily level statistics and flag counts per site for trend charts."""
    return risk.compute_daily_trend(load_silver(spark, data_dir).rows)
