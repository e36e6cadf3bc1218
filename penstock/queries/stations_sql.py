"""DuckDB SQL for the queries over river-station API responses."""

from penstock.queries.inputs_sql import (
    CURRENT_SITES,
    parse_number_sql,
    parse_timestamp_sql,
    to_utc,
)
from penstock.queries.silver_sql import PUMP_FAILURE_EVENTS
from penstock.schema import STATION_COLUMNS

STATION_COLUMN_LIST = ", ".join(STATION_COLUMNS)
NEWEST_FIRST = "fetched_at DESC, response_id DESC, item_no"

_DISTANCE_KM = """2 * 6371 * asin(sqrt(least(1,
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2)))"""

TYPED_ITEMS = f"""
WITH lists AS (
    SELECT response_id, {to_utc("fetched_at")} AS fetched_at,
        json_extract(if(json_valid(body), body, 'null'), '$.items[*]') AS items
    FROM station_responses WHERE http_status < 400
), items AS (
    SELECT response_id, fetched_at, generate_subscripts(items, 1) - 1 AS item_no,
        unnest(items) AS item
    FROM lists
)
SELECT response_id, item_no, fetched_at,
    item ->> '$.stationReference' AS station_id, item ->> '$.label' AS station_name,
    {parse_number_sql("(item ->> '$.lat')")} AS latitude, {parse_number_sql("(item ->> '$.long')")} AS longitude,
    item ->> '$.riverName' AS river_name, item ->> '$.catchmentName' AS catchment_name,
    item ->> '$.town' AS town,
    {parse_number_sql("(item ->> '$.measures.latestReading.value')")} AS latest_reading,
    {parse_timestamp_sql("(item ->> '$.measures.latestReading.dateTime')")} AS latest_reading_time
FROM items
"""

STATIONS = f"""
SELECT {STATION_COLUMN_LIST} FROM ({TYPED_ITEMS})
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY response_id, item_no) = 1
"""

STATION_NULL_PROFILE = f"WITH stations AS ({STATIONS})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count(*) AS row_count
    FROM stations
    """ for name in STATION_COLUMNS)

READING_HISTORY = f"""
SELECT station_id, latest_reading_time AS reading_time,
    first(latest_reading ORDER BY {NEWEST_FIRST}) AS reading,
    min(fetched_at) AS first_fetched_at, count(DISTINCT latest_reading) > 1 AS revised
FROM ({TYPED_ITEMS})
WHERE station_id IS NOT NULL AND latest_reading IS NOT NULL AND latest_reading_time IS NOT NULL
GROUP BY ALL
"""

_VALID_STATIONS = f"""
SELECT * FROM ({STATIONS})
WHERE station_id IS NOT NULL AND station_name IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
"""

NEAREST_STATIONS = f"""
WITH sites AS MATERIALIZED (
    SELECT site_id, if(abs(latitude) <= 90, latitude, NULL) AS latitude,
        if(abs(longitude) <= 180, longitude, NULL) AS longitude
    FROM ({CURRENT_SITES})
), pairs AS (
    SELECT site_id, station_id, {_DISTANCE_KM} AS distance_km
    FROM sites a JOIN ({_VALID_STATIONS}) b
        ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
    WHERE distance_km <= 10
)
SELECT site_id, station_id, distance_km FROM sites LEFT JOIN pairs USING (site_id)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY distance_km, station_id) = 1
"""

COLOCATED_GROUPS = f"""
WITH RECURSIVE stations AS MATERIALIZED ({_VALID_STATIONS}),
links AS MATERIALIZED (
    SELECT a.station_id AS here, b.station_id AS there
    FROM stations a JOIN stations b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE {_DISTANCE_KM} <= 0.1
), reachable AS (
    SELECT station_id, station_id AS other FROM stations
    UNION SELECT station_id, there FROM reachable JOIN links ON other = here
)
SELECT station_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
"""

FAILURES_WITH_RIVER_LEVEL = f"""
SELECT site_id, timestamp, level_m, level_change_m, n.station_id,
    reading_time AS river_reading_time, reading AS river_reading
FROM ({PUMP_FAILURE_EVENTS})
LEFT JOIN ({NEAREST_STATIONS}) n USING (site_id)
LEFT JOIN ({READING_HISTORY}) h ON h.station_id = n.station_id
    AND reading_time BETWEEN timestamp - INTERVAL 24 HOUR AND timestamp
QUALIFY row_number() OVER (PARTITION BY site_id, timestamp ORDER BY reading_time DESC) = 1
"""
