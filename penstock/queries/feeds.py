"""Queries that merge and reconcile the reading feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.analytics import feeds
from penstock.analytics.sensors import find_reading_gaps
from penstock.plans.feeds import export_csv, union_feeds_by_name, cast_logger_readings
from penstock.plans.silver import clean_readings, parse_readings, parse_valid_readings
from penstock.queries.inputs import load_feed, load_raw, load_silver
from penstock.sources.files import scratch_path
from penstock.sources.tables import load_table
from penstock.sources.uploads import read_accepted_records


def _load_merged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    logger_df = load_table(spark, data_dir, "logger_readings")
    return union_feeds_by_name(
        {
            "scada": parse_readings(load_feed(spark, data_dir)),
            "logger": cast_logger_readings(
                logger_df.withColumn("seq", F.col("_metadata.row_index"))
            ),
        }
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sensor and backup logger feeds, tagging each row with its source feed."""
    return _load_merged_feeds(spark, data_dir).drop("seq")


def readings_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both feeds as sorted CSV files with rounded measures, and read them back."""
    return export_csv(
        _load_merged_feeds(spark, data_dir), scratch_path(spark, "export")
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and future-dated readings per feed and day."""
    return feeds.feed_latency(parse_valid_readings(load_raw(spark, data_dir)))


def logger_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level offset between each backup logger and its site's primary sensor."""
    logger_df = feeds.get_valid_logger_levels(
        load_table(spark, data_dir, "logger_readings")
    )
    return feeds.logger_offsets(load_silver(spark, data_dir), logger_df)


def logger_gap_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which gaps in the primary feed could be backfilled from a backup logger."""
    logger_df = feeds.get_valid_logger_levels(
        load_table(spark, data_dir, "logger_readings")
    )
    return feeds.logger_gap_coverage(
        find_reading_gaps(load_silver(spark, data_dir).rows), logger_df
    )


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each uploaded file against Silver, reporting new and conflicting readings."""
    records = read_accepted_records(load_table(spark, data_dir, "scada_files"))
    return feeds.reconcile_uploads(records, clean_readings(load_feed(spark, data_dir)))
