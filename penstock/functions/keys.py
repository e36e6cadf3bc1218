"""Star schema surrogate keys, derived from natural keys so fact tables need no lookup join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asset types keyed by the two-character site id prefix.
ASSET_TYPES = {
    "PS": "pumping_station",
    "SR": "service_reservoir",
    "CS": "sewer_overflow",
    "WW": "treatment_works",
}

# Event names in ascending order of severity. The index is the event key.
EVENTS = ("normal", "high_level", "rapid_rise", "possible_pump_failure")


def site_key(site_id: Column | str = "site_id") -> Column:
    """Return 128 bits of the id's SHA-256, stable across runs and independent of other sites."""
    return F.substring(F.sha2(site_id, 256), 1, 32)


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def event_key() -> Column:
    """Return the key of the most severe event flagged on a Silver reading."""
    return F.greatest(
        *(
            F.col(f"{event}_flag").cast("int") * key
            for key, event in enumerate(EVENTS)
            if key
        )
    )


def asset_type(site_id: Column | str = "site_id") -> Column:
    """Look up the asset type by site id prefix, defaulting to ``unknown``."""
    prefix_map = F.map_from_arrays(
        F.lit(list(ASSET_TYPES)), F.lit(list(ASSET_TYPES.values()))
    )
    return F.coalesce(
        F.try_element_at(prefix_map, F.substring(site_id, 1, 2)), F.lit("unknown")
    )
