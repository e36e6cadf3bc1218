"""DuckDB reference SQL for the sensor, pump and backtest queries."""

from penstock.queries.inputs_sql import (
    SITE_TIME_WINDOW,
    SILVER,
    clean_readings_sql,
    flag_readings_sql,
    round_half_up,
    to_utc,
)

MISSING_SLOT_RUNS = f"""
WITH covered AS (
    SELECT DISTINCT site_id, time_bucket(INTERVAL 15 MINUTE, timestamp) AS timestamp
    FROM ({clean_readings_sql()})
)
SELECT site_id, timestamp + INTERVAL 15 MINUTE AS gap_start,
    lead(timestamp) OVER {SITE_TIME_WINDOW} AS gap_end,
    date_diff('minute', gap_start, gap_end) // 15 AS missing_slots
FROM covered QUALIFY missing_slots > 0
"""

_WITH_NEIGHBOURS = f"""
SELECT *, lag(pump_status) OVER site AS previous_status, lead(timestamp) OVER site AS next_time
FROM ({clean_readings_sql()}) WINDOW site AS {SITE_TIME_WINDOW}
"""

REGULAR_SERIES = f"""
SELECT site_id, time_bucket(INTERVAL 15 MINUTE, timestamp) + to_minutes(15 * step) AS slot_time,
    timestamp AS reading_time, level_m, flow_lps, pressure_bar, pump_status
FROM (SELECT *, unnest(range(5)) AS step FROM ({_WITH_NEIGHBOURS}))
WHERE slot_time >= timestamp AND slot_time < least(next_time, timestamp + INTERVAL 60 MINUTE)
"""

STUCK_SENSOR_RUNS = f"""
SELECT site_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    min(level_m) AS level_m, count(*) AS readings
FROM (
    SELECT *, count(*) FILTER (level_m <> previous_level_m) OVER {SITE_TIME_WINDOW} AS changes
    FROM ({SILVER})
)
GROUP BY site_id, changes
HAVING readings >= 4 AND ended_at >= started_at + INTERVAL 120 MINUTE
"""

SITE_FRESHNESS = f"""
WITH readings AS (
    SELECT *, (SELECT {to_utc("max(received_at)")} FROM scada_readings) AS checked_at FROM (
        SELECT site_id, timestamp FROM ({clean_readings_sql()})
        UNION ALL SELECT site_id, NULL FROM site_register)
)
SELECT site_id, max(timestamp) FILTER (timestamp <= checked_at) AS last_reading_at,
    (epoch_us(checked_at) - epoch_us(last_reading_at)) / 60e6 AS age_minutes,
    coalesce(age_minutes > 30, true) AS stale,
    count(*) FILTER (timestamp > checked_at) AS future_readings
FROM readings GROUP BY site_id, checked_at
"""

PUMP_STATUS_AGREEMENT = f"""
SELECT site_id, pump_status, expected_status, pump_status = expected_status AS agrees,
    count(*) AS readings, min(timestamp) AS first_at, max(timestamp) AS last_at
FROM (SELECT *, if(level_m > 2.0, 'ON', 'AUTO') AS expected_status FROM ({clean_readings_sql()}))
GROUP BY ALL
"""

DAILY_PUMP_RUNTIME = f"""
WITH spans AS (
    SELECT *, least(coalesce(next_time, timestamp), timestamp + INTERVAL 60 MINUTE) AS held_until,
        (timestamp::DATE + 1)::TIMESTAMP AS midnight
    FROM ({_WITH_NEIGHBOURS})
), pieces AS (
    SELECT site_id, timestamp::DATE AS run_date, pump_status, flow_lps,
        (epoch_us(least(held_until, midnight)) - epoch_us(timestamp)) / 1e6 AS seconds_held,
        pump_status = 'ON' AND previous_status <> 'ON' AS is_start
    FROM spans
    UNION ALL
    SELECT site_id, midnight::DATE, pump_status, flow_lps,
        (epoch_us(held_until) - epoch_us(midnight)) / 1e6, false
    FROM spans WHERE held_until > midnight
)
SELECT site_id, run_date, sum(seconds_held) / 60 AS covered_minutes,
    sum(if(pump_status = 'ON', seconds_held, 0)) / 60 AS on_minutes,
    sum(flow_lps * seconds_held) / 1000 AS volume_m3, count(*) FILTER (is_start) AS starts
FROM pieces GROUP BY site_id, run_date HAVING covered_minutes > 0
"""

_RAMPED_READINGS = f"""
SELECT site_id, timestamp, place, on_ramp, coalesce(raised, level_m) AS level_m,
    if(on_ramp, if(raised > 2.0, 'ON', 'AUTO'), pump_status) AS pump_status
FROM (
    SELECT *, place BETWEEN 10 AND 14 AS on_ramp,
        if(on_ramp, {round_half_up("level_m + [0.2, 0.45, 0.7, 0.95, 1.2][place - 9]", 2)}, NULL)
            AS raised
    FROM (SELECT *, row_number() OVER {SITE_TIME_WINDOW} - 1 AS place FROM ({clean_readings_sql()})))
"""

RAMP_BACKTEST = f"""
SELECT site_id, min(timestamp) FILTER (on_ramp) AS ramp_start,
    count(*) FILTER (on_ramp AND rapid_rise_flag) AS rapid_rises,
    count(*) FILTER (on_ramp AND possible_pump_failure_flag) AS possible_failures,
    min(timestamp) FILTER (on_ramp AND rapid_rise_flag) AS first_rise_at,
    count(*) FILTER (NOT on_ramp AND rapid_rise_flag) AS rises_elsewhere
FROM ({flag_readings_sql(_RAMPED_READINGS)}) GROUP BY site_id HAVING count(*) >= 15
"""

_FAULT_PERIODS = f"""
SELECT DISTINCT report_id, site_id, fault_type, {to_utc("started_at")} AS since,
    coalesce({to_utc("ended_at")}, since + INTERVAL 6 HOUR) AS until
FROM fault_reports WHERE site_id IS NOT NULL AND since <= until
"""

FAULT_DETECTION_REVIEW = f"""
SELECT report_id, f.site_id, fault_type, count(timestamp) AS readings,
    count(*) FILTER (high_level_flag) AS high_readings,
    count(*) FILTER (rapid_rise_flag) AS rapid_rises,
    count(*) FILTER (possible_pump_failure_flag) AS possible_failures,
    min(timestamp) FILTER (possible_pump_failure_flag) AS first_detected_at
FROM ({_FAULT_PERIODS}) f
LEFT JOIN ({SILVER}) r ON r.site_id = f.site_id AND timestamp BETWEEN since AND until
GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
WITH grid AS (
    SELECT rise_limit_m, unnest([1.8, 2.0, 2.2, 2.5])::DOUBLE AS high_limit_m
    FROM (SELECT unnest([0.2, 0.3, 0.4, 0.5, 0.6])::DOUBLE AS rise_limit_m)
), faults AS (
    SELECT * FROM ({_FAULT_PERIODS}) WHERE fault_type = 'pump_failure'
)
SELECT rise_limit_m, high_limit_m, count(DISTINCT seq) AS alarms,
    count(DISTINCT seq) FILTER (report_id IS NOT NULL) AS confirmed_alarms,
    count(DISTINCT report_id) AS faults_caught,
    (SELECT count(*) FROM faults) - faults_caught AS faults_missed
FROM grid
LEFT JOIN ({SILVER}) r
    ON pump_status = 'ON' AND level_change_m > rise_limit_m AND level_m > high_limit_m
LEFT JOIN faults f ON r.site_id = f.site_id AND timestamp BETWEEN since AND until
GROUP BY rise_limit_m, high_limit_m
"""
