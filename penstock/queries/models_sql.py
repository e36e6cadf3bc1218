"""DuckDB reference SQL for the labelled feature table."""

from penstock.queries.inputs_sql import SITE_TIME_WINDOW, SILVER

FAILURE_FEATURES = f"""
SELECT site_id, timestamp, level_m, level_change_m, flow_lps, pressure_bar,
    pump_status = 'ON' AS pump_on,
    avg(flow_lps) OVER past_day AS mean_flow_24h,
    avg(pressure_bar) OVER past_day AS mean_pressure_24h,
    count(*) FILTER (rapid_rise_flag) OVER past_day AS rapid_rises_24h,
    lead(timestamp) OVER site AS next_timestamp,
    lead(possible_pump_failure_flag) OVER site AS label
FROM ({SILVER})
WINDOW site AS {SITE_TIME_WINDOW}, past_day AS (
    PARTITION BY site_id ORDER BY timestamp
    RANGE BETWEEN INTERVAL 24 HOUR - INTERVAL 1 MICROSECOND PRECEDING AND CURRENT ROW)
"""
