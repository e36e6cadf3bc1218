"""Joins between sites and river stations, to help distinguish storms from faults."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penstock.functions.geo import valid_latitude, valid_longitude
from penstock.functions.times import DAY, to_micros, micros_between
from penstock.operators.proximity import group_by_proximity, find_nearest_within_radius
from penstock.operators.temporal import as_of_join
from penstock.operators.timeline import Timeline
from penstock.plans.sites import get_current_sites
from penstock.schema import READING_KEY
from penstock.sources.tables import materialise


def find_nearest_stations(
    register: DataFrame, stations: DataFrame, max_km: float = 10.0
) -> DataFrame:
    """Return each registered site's nearest station, or nulls if none is within ``max_km``."""
    sites = get_current_sites(register)
    sites_with_coords = sites.where(
        valid_latitude(F.col("latitude")) & valid_longitude(F.col("longitude"))
    )
    nearest = find_nearest_within_radius(
        sites_with_coords, "site_id", stations, "station_id", max_km
    )
    return sites.select("site_id").join(nearest, "site_id", "left")


def group_colocated_stations(stations: DataFrame, max_km: float = 0.1) -> DataFrame:
    """Cluster stations that are within ``max_km`` of each other, directly or transitively."""
    return group_by_proximity(stations, "station_id", max_km)


def with_river_level(
    failures: DataFrame,
    nearest_stations: DataFrame,
    history: DataFrame,
    max_age: timedelta = DAY,
) -> DataFrame:
    """Enrich each failure with the nearest station's latest level, if at most ``max_age`` old."""
    failures_with_station = materialise(
        failures.select(*READING_KEY, "level_m", "level_change_m").join(
            nearest_stations.select("site_id", "station_id"), "site_id", "left"
        ),
        "placed-failures",
    )
    levels = materialise(
        history.select(
            "station_id", F.col("reading_time").alias("timestamp"), "reading"
        ),
        "river-levels",
    )
    has_station = F.col("station_id").isNotNull()
    joined = as_of_join(
        Timeline.of(failures_with_station.where(has_station), "station_id"),
        Timeline.of(levels, "station_id"),
        ["reading"],
        "river",
    )
    recent_reading = F.when(
        micros_between("river.since", "timestamp") <= to_micros(max_age), F.col("river")
    )
    return joined.rows.select(
        *failures_with_station.columns,
        recent_reading["since"].alias("river_reading_time"),
        recent_reading["reading"].alias("river_reading"),
    ).unionByName(failures_with_station.where(~has_station), allowMissingColumns=True)
