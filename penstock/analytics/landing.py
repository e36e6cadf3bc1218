"""Profiling of raw landed readings, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from penstock.functions.parsing import empty_to_null, parse_number, parse_timestamp
from penstock.operators.layout import evaluate_once
from penstock.plans.bronze import select_raw_fields
from penstock.plans.silver import DEFAULT_THRESHOLDS, Limits
from penstock.schema import READING_FIELDS

# 2^14 registers give an HLL sketch of about 8 kB with a standard error below 1 percent.
_SKETCH_PRECISION = 14


def count_rows_per_site(raw: DataFrame) -> DataFrame:
    """Count the rows per site. Rows without a site form one group."""
    sites = raw.groupBy(empty_to_null("site_id").alias("site_id"))
    return sites.agg(F.count("*").alias("row_count"))


def find_busiest_site(raw: DataFrame) -> str | None:
    """Return the site with the most rows (smallest id on a tie), or None if no row has a site."""
    top_site = (
        count_rows_per_site(raw)
        .dropna()
        .orderBy(F.desc("row_count"), "site_id")
        .first()
    )
    return top_site and top_site.site_id


def preview_readings(raw: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows of the table, ordered by site, timestamp and arrival."""
    sort_keys = ["site_id", "_instant", "seq"]
    parsed = select_raw_fields(raw).withColumn("_instant", parse_timestamp("timestamp"))
    # The unpartitioned window runs after the limit, so it only numbers the previewed rows.
    row_no = F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no")
    return (
        parsed.orderBy(*sort_keys)
        .limit(num_rows)
        .select(row_no, "seq", *READING_FIELDS)
    )


def high_level_readings(
    raw: DataFrame, thresholds: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return raw rows above the high-level threshold, with their pump status as received."""
    levels = evaluate_once(
        raw.withColumn("level_m", parse_number("level_m")), "level_m"
    )
    high_readings = select_raw_fields(
        levels.where(F.col("level_m") > thresholds.high_m)
    )
    timestamp = parse_timestamp("timestamp").alias("timestamp")
    return high_readings.select("seq", "site_id", timestamp, "level_m", "pump_status")


def high_level_pump_on(
    raw: DataFrame, thresholds: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return raw rows above the high-level threshold whose pump status is exactly ``ON``."""
    return high_level_readings(raw.where(F.col("pump_status") == "ON"), thresholds)


def feed_day_summaries(raw: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HLL sketch of site ids per feed and load date."""
    return (
        select_raw_fields(raw)
        .where(F.col("site_id").isNotNull())
        .groupBy("source_system", F.to_date("received_at").alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("site_id", _SKETCH_PRECISION).alias("site_sketch"),
        )
    )


def estimate_reporting_sites(summaries: DataFrame) -> DataFrame:
    """Estimate distinct sites per feed and day, per feed and overall by merging the sketches."""

    def aggregate_scope(scope: str, *group_cols: str) -> DataFrame:
        site_count = F.hll_sketch_estimate(F.hll_union_agg("site_sketch"))
        return summaries.groupBy(*group_cols).agg(
            F.lit(scope).alias("scope"),
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
            site_count.alias("sites_estimate"),
        )

    return (
        aggregate_scope("feed_day", "source_system", "load_date")
        .unionByName(aggregate_scope("feed", "source_system"), allowMissingColumns=True)
        .unionByName(aggregate_scope("all"), allowMissingColumns=True)
        .select("scope", "source_system", "load_date", "row_count", "sites_estimate")
    )
