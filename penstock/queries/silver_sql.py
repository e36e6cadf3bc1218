"""DuckDB SQL for the queries that build Silver and report its flags."""

from penstock.queries.inputs_sql import (
    SITE_TIME_WINDOW,
    FIELDS,
    FLAGS,
    SILVER,
    TYPED_MESSAGES,
    clean_readings_sql,
    round_half_up,
    to_utc,
)

TYPED_READINGS = f"SELECT seq, {FIELDS} FROM ({TYPED_MESSAGES})"

CLEAN_READINGS = clean_readings_sql()

SILVER_TOTALS = f"""
SELECT count(*) AS total_rows, sum(rapid_rise_flag::INT)::BIGINT AS rapid_rise_events,
    sum(possible_pump_failure_flag::INT)::BIGINT AS possible_pump_failure_events,
    count(DISTINCT site_id) AS site_count
FROM ({SILVER})
"""

FAILURE_CANDIDATES = f"""
SELECT site_id, timestamp, level_m, previous_level_m, level_change_m, level_rate_m_per_min,
    pump_status, possible_pump_failure_flag
FROM ({SILVER}) WHERE possible_pump_failure_flag
"""

_EVENT_COLUMNS = """
    site_id, timestamp, previous_timestamp, level_m, previous_level_m, level_change_m,
    minutes_since_previous, level_rate_m_per_min, pump_status
"""

RAPID_RISE_EVENTS = f"""
SELECT {_EVENT_COLUMNS}, rapid_rise_flag FROM ({SILVER}) WHERE rapid_rise_flag
"""

RAPID_RISES_BY_SITE = f"""
SELECT site_id, count(*) AS rapid_rise_events, min(timestamp) AS first_flagged_at,
    max(timestamp) AS last_flagged_at, max(level_change_m) AS largest_level_change_m
FROM ({RAPID_RISE_EVENTS}) GROUP BY site_id
"""

PUMP_FAILURE_EVENTS = f"""
SELECT {_EVENT_COLUMNS}, {FLAGS} FROM ({SILVER}) WHERE possible_pump_failure_flag
"""

PUMP_FAILURES_BY_SITE = f"""
SELECT site_id, count(*) AS possible_failure_events, min(timestamp) AS first_detected_at,
    max(timestamp) AS last_detected_at, max(level_change_m) AS largest_level_change_m,
    max(level_m) AS highest_level_m
FROM ({PUMP_FAILURE_EVENTS}) GROUP BY site_id
"""

RISES_WITHIN_15_MINUTES = f"""
SELECT site_id, timestamp, level_m, lowest_level_m,
    {round_half_up("level_m - lowest_level_m", 3)} AS rise_m, rapid_rise_flag
FROM (
    SELECT *, min(level_m) OVER (
        PARTITION BY site_id ORDER BY timestamp
        RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS lowest_level_m
    FROM ({SILVER})
) WHERE rise_m > 0.4
"""

HIGH_LEVEL_EPISODES = f"""
SELECT site_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
    max(level_m) AS peak_level_m, count(*) FILTER (rapid_rise_flag) AS rapid_rises,
    count(*) FILTER (possible_pump_failure_flag) AS possible_failures
FROM (
    SELECT *, count(*) FILTER (
        NOT high_level_flag OR timestamp > previous_timestamp + INTERVAL 60 MINUTE
    ) OVER {SITE_TIME_WINDOW} AS breaks
    FROM ({SILVER})
) WHERE high_level_flag GROUP BY site_id, breaks
"""

SITE_THRESHOLD_FLAGS = f"""
WITH settings AS (
    SELECT site_id, {to_utc("valid_from")} AS since,
        if(isnan(rise_limit_m), NULL, rise_limit_m) AS rise,
        if(isnan(high_limit_m), NULL, high_limit_m) AS high
    FROM site_limits
    QUALIFY row_number() OVER (PARTITION BY site_id, valid_from ORDER BY limit_id DESC) = 1
)
SELECT r.site_id, timestamp, level_m, level_change_m,
    coalesce(rise, 0.4) AS rise_limit_m, coalesce(high, 2.0) AS high_limit_m,
    coalesce(level_change_m > rise_limit_m, false) AS rapid_rise_flag,
    level_m > high_limit_m AS high_level_flag,
    rapid_rise_flag AND high_level_flag AND pump_status = 'ON' AS possible_pump_failure_flag
FROM (SELECT * EXCLUDE ({FLAGS}) FROM ({SILVER})) r
ASOF LEFT JOIN settings s ON r.site_id = s.site_id AND timestamp >= since
"""
