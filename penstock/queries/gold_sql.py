"""DuckDB reference SQL for the star schema and dashboard tables."""

from penstock.queries.inputs_sql import (
    CURRENT_SITES,
    FLAG_COUNTS,
    FLAGS,
    SILVER,
    clean_readings_sql,
)

_SITE_KEY = "left(sha256(site_id), 32) AS site_key"
_ASSET_TYPE = """
    CASE left(site_id, 2) WHEN 'PS' THEN 'pumping_station' WHEN 'SR' THEN 'service_reservoir'
        WHEN 'CS' THEN 'sewer_overflow' WHEN 'WW' THEN 'treatment_works' ELSE 'unknown'
    END AS asset_type
"""

FACT_READINGS = f"""
SELECT site_id, timestamp, {_SITE_KEY}, strftime(timestamp, '%Y%m%d')::INT AS date_key,
    CASE WHEN possible_pump_failure_flag THEN 3 WHEN rapid_rise_flag THEN 2
        WHEN high_level_flag THEN 1 ELSE 0 END AS event_key,
    level_m, flow_lps, pressure_bar, {FLAGS}
FROM ({SILVER})
"""

SITE_DIMENSION = f"""
SELECT site_id, {_SITE_KEY}, {_ASSET_TYPE}, site_name, operating_area, latitude, longitude,
    readings IS NOT NULL AS reporting, entry_id IS NOT NULL AS registered
FROM (SELECT site_id, count(*) AS readings FROM ({clean_readings_sql()}) GROUP BY site_id)
FULL JOIN ({CURRENT_SITES}) USING (site_id)
"""

DATE_DIMENSION = f"""
SELECT strftime(calendar_date, '%Y%m%d')::INT AS date_key, calendar_date,
    year(calendar_date)::INT AS year, month(calendar_date)::INT AS month,
    day(calendar_date)::INT AS day
FROM (
    SELECT unnest(
        generate_series(min(timestamp)::DATE, max(timestamp)::DATE, INTERVAL 1 DAY)
    )::DATE AS calendar_date
    FROM ({clean_readings_sql()}))
"""

EVENT_ROLLUP = f"""
SELECT (3 - bit_count(grouping(operating_area, asset_type, date_key)))::INT AS depth,
    operating_area, asset_type, date_key, count(*) AS readings, count(DISTINCT site_key) AS sites,
    count(*) FILTER (event_key = 1) AS high_level_events,
    count(*) FILTER (event_key = 2) AS rapid_rise_events,
    count(*) FILTER (event_key = 3) AS failure_events
FROM ({FACT_READINGS}) JOIN ({SITE_DIMENSION}) USING (site_key)
GROUP BY ROLLUP (operating_area, asset_type, date_key)
"""


def hourly_risk_sql(silver_sql: str) -> str:
    """Return SQL that computes flag counts and the risk score per site and hour."""
    return f"""
    SELECT site_id, date_trunc('hour', timestamp) AS hour_start, {FLAG_COUNTS},
        least(100, 50 * possible_failures + 20 * rapid_rises + 10 * high_readings)::INT
            AS risk_score
    FROM ({silver_sql}) GROUP BY site_id, hour_start
    """


HOURLY_RISK = hourly_risk_sql(SILVER)

SITE_RISK = f"""
SELECT site_id, {_ASSET_TYPE}, hour_start AS worst_hour, risk_score,
    CASE WHEN risk_score >= 70 THEN 'RED' WHEN risk_score >= 30 THEN 'AMBER' ELSE 'GREEN' END
        AS risk_class
FROM ({HOURLY_RISK})
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY risk_score DESC, hour_start) = 1
"""

KPI_SUMMARY = f"""
SELECT count(*) AS total_rows, count(*) FILTER (rapid_rise_flag) AS rapid_rise_events,
    count(*) FILTER (possible_pump_failure_flag) AS possible_pump_failure_events,
    count(DISTINCT site_id) AS site_count,
    count(DISTINCT site_id) FILTER (risk_class = 'RED') AS red_sites,
    count(DISTINCT site_id) FILTER (risk_class = 'AMBER') AS amber_sites,
    count(DISTINCT site_id) FILTER (risk_class = 'GREEN') AS green_sites
FROM ({SILVER}) JOIN ({SITE_RISK}) USING (site_id)
"""

DAILY_TOP_RISK_SITES = f"""
SELECT risk_date, asset_type,
    row_number() OVER (
        PARTITION BY risk_date, asset_type ORDER BY daily_score DESC, site_id)::INT AS place,
    site_id, daily_score
FROM (
    SELECT hour_start::DATE AS risk_date, {_ASSET_TYPE}, site_id,
        sum(risk_score)::BIGINT AS daily_score
    FROM ({HOURLY_RISK}) GROUP BY ALL
) WHERE daily_score > 0 QUALIFY place <= 10
"""

DAILY_TREND = f"""
SELECT site_id, timestamp::DATE AS reading_date, min(level_m) AS min_level_m,
    avg(level_m) AS mean_level_m, max(level_m) AS max_level_m, {FLAG_COUNTS}
FROM ({SILVER}) GROUP BY ALL
"""
