"""DuckDB reference SQL for the queries that merge and reconcile the reading feeds."""

from penstock.queries.assets_sql import MISSING_SLOT_RUNS
from penstock.queries.inputs_sql import (
    FIELDS,
    IS_VALID,
    TYPED_MESSAGES,
    clean_readings_sql,
    to_shortest_decimal,
    to_utc,
)

MERGED_FEEDS = f"""
SELECT 'scada' AS feed, {FIELDS}, NULL::DOUBLE AS battery_v FROM ({TYPED_MESSAGES})
UNION ALL
SELECT 'logger', site_id, {to_utc("timestamp")}, if(isfinite(level_m), level_m, NULL),
    if(isfinite(flow_lps), flow_lps, NULL), NULL, NULL, 'logger',
    if(isfinite(battery_v), battery_v, NULL)
FROM logger_readings
"""


def _round_half_even(column: str) -> str:
    scaled = f"{to_shortest_decimal(column)} * 100"
    rounded = f"if(abs({scaled}) % 2 = 0.5, trunc({scaled}), round({scaled}))"
    return f"coalesce({rounded}::DOUBLE / 100, {column}) AS {column}"


EXPORTED_READINGS = f"""
SELECT nullif(site_id, '') AS site_id, timestamp, {_round_half_even("level_m")},
    {_round_half_even("flow_lps")}, {_round_half_even("pressure_bar")},
    nullif(pump_status, '') AS pump_status, source_system
FROM ({MERGED_FEEDS})
"""

FEED_LATENCY = f"""
SELECT received_at::DATE AS load_date, source_system, count(*) FILTER (delay < 0) AS stamped_ahead,
    count(*) FILTER (delay BETWEEN 0 AND 120) AS on_time, count(*) FILTER (delay > 120) AS late,
    avg(delay) FILTER (delay BETWEEN 0 AND 120) AS mean_on_time_delay_minutes
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 60e6 AS delay
    FROM ({TYPED_MESSAGES}) WHERE {IS_VALID}
) GROUP BY ALL
"""

_LOGGER_LEVELS = f"""
SELECT DISTINCT site_id, {to_utc("timestamp")} AS logged_at, level_m AS logged_m FROM logger_readings
WHERE site_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(level_m) AND level_m >= 0
"""

LOGGER_OFFSETS = f"""
SELECT site_id, count(*) AS logger_readings, count(offset_m) AS compared_readings,
    avg(offset_m) AS mean_offset_m, avg(abs(offset_m)) AS mean_difference_m
FROM (
    SELECT l.site_id,
        if(logged_at <= timestamp + INTERVAL 15 MINUTE, logged_m - level_m, NULL) AS offset_m
    FROM ({_LOGGER_LEVELS}) l
    ASOF LEFT JOIN ({clean_readings_sql()}) r ON l.site_id = r.site_id AND logged_at >= timestamp
) GROUP BY site_id
"""

LOGGER_GAP_COVER = f"""
SELECT g.*, count(logged_at) AS logger_readings, min(logged_at) AS first_logged_at
FROM ({MISSING_SLOT_RUNS}) g
LEFT JOIN ({_LOGGER_LEVELS}) l
    ON g.site_id = l.site_id AND logged_at >= gap_start AND logged_at < gap_end
GROUP BY ALL
"""
