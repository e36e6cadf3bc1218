"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def valid_latitude(degrees: Column) -> Column:
    """Check that a latitude is between -90 and 90 inclusive. NaN is invalid."""
    return degrees.between(-90, 90)


def valid_longitude(degrees: Column) -> Column:
    """Check that a longitude is between -180 and 180 inclusive. NaN is invalid."""
    return degrees.between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance in km, which is numerically stable down to centimetres."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2)
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        lat_term**2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term**2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def earth_centred_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Cartesian x, y, z to avoid grid discontinuities at the poles and antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
