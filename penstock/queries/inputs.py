"""Input loaders shared across queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.operators.timeline import Timeline
from penstock.plans.bronze import with_audit_columns
from penstock.plans.silver import build_silver_timeline
from penstock.plans.stations import parse_station_items
from penstock.sources.tables import load_table

# Default cutoff timestamp for queries that split historical data from newer data.
CUT_OFF = datetime(2026, 4, 1, tzinfo=UTC)


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw sensor messages: ``seq``, the feed's string fields and ``received_at``."""
    return load_table(spark, data_dir, "scada_readings")


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sensor messages with the feed's file schema: ``seq`` and the string fields."""
    return load_raw(spark, data_dir).drop("received_at")


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sensor messages with audit columns."""
    return with_audit_columns(load_raw(spark, data_dir))


def load_silver(spark: SparkSession, data_dir: str) -> Timeline:
    """Build Silver from the sensor messages without writing the table."""
    return build_silver_timeline(load_raw(spark, data_dir))


def load_station_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parsed items from all valid station API responses."""
    return parse_station_items(load_table(spark, data_dir, "station_responses"))


def latest_arrival_time(raw: DataFrame) -> Column:
    """Return the latest ``received_at`` timestamp, used as a proxy for the current time."""
    latest_micros = raw.agg(F.max(F.unix_micros("received_at"))).first()[0]
    return F.timestamp_micros(F.lit(latest_micros).cast("bigint"))
