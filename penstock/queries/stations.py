"""Queries over river-station API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.analytics import rivers
from penstock.analytics.events import pump_failure_events
from penstock.operators.profile import null_profile
from penstock.plans import stations
from penstock.queries.inputs import load_silver, load_station_items
from penstock.sources import station_json, station_service
from penstock.sources.files import scratch_path
from penstock.sources.tables import load_table, materialise


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "station_responses")


def station_api_fetch(
    spark: SparkSession,
    data_dir: str,
    limit: int = station_service.STATION_LIMIT,
    timeout: float = station_service.TIMEOUT_SECONDS,
) -> DataFrame:
    """Replay each request against the recorded API responses and classify its outcome."""
    responses_df = station_service.fetch_responses(
        _load_responses(spark, data_dir),
        station_service.from_recording,
        limit=limit,
        timeout=timeout,
    )
    is_ok = F.col("outcome") == "ok"
    return station_json.classify_responses(responses_df).select(
        "response_id",
        "url",
        "outcome",
        F.when(is_ok, F.size("items")).otherwise(0).alias("item_count"),
        F.when(is_ok, F.col("body")).alias("body"),
    )


def station_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid response into one row per station, with the item as a JSON string."""
    items_df = station_json.explode_items(
        station_json.classify_responses(_load_responses(spark, data_dir))
    )
    item_json = station_json.item_json().alias("item_json")
    return items_df.select("response_id", "item_no", "fetched_at", item_json)


def station_fields_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every item's fields to dotted paths, so that new fields can be detected."""
    return station_json.flatten_items(
        station_json.classify_responses(_load_responses(spark, data_dir))
    )


def stations_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed table with one row per station, and read it back."""
    return stations.ingest_stations(
        _load_responses(spark, data_dir), scratch_path(spark, "stations")
    )


def stations_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the station table."""
    return null_profile(
        stations.deduplicate_stations(load_station_items(spark, data_dir))
    )


def station_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a river-level time series from repeated API polls."""
    return stations.build_reading_history(load_station_items(spark, data_dir))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest river station within 10 km of each registered site."""
    candidates_df = stations.get_valid_stations(load_station_items(spark, data_dir))
    return rivers.find_nearest_stations(
        load_table(spark, data_dir, "site_register"), candidates_df
    )


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stations within 100 m, which deduplication by ID misses."""
    return rivers.group_colocated_stations(
        stations.get_valid_stations(load_station_items(spark, data_dir))
    )


def failure_river_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each possible pump failure with the nearest station's river level as of that time."""
    items_df = materialise(load_station_items(spark, data_dir), "station-items")
    register_df = load_table(spark, data_dir, "site_register")
    return rivers.with_river_level(
        pump_failure_events(load_silver(spark, data_dir).rows),
        rivers.find_nearest_stations(
            register_df, stations.get_valid_stations(items_df)
        ),
        stations.build_reading_history(items_df),
    )
