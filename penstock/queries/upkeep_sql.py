"""DuckDB SQL for the expected table contents after merges and corrections."""

from penstock.queries.gold_sql import HOURLY_RISK, hourly_risk_sql
from penstock.queries.inputs_sql import (
    SILVER,
    clean_readings_sql,
    flag_readings_sql,
    to_utc,
)

_CUT_OFF = "TIMESTAMP '2026-04-01'"
_SILVER_AT_CUT_OFF = flag_readings_sql(clean_readings_sql(f"received_at < {_CUT_OFF}"))
_SILVER_WITHOUT_BAD_LOAD = flag_readings_sql(
    clean_readings_sql(
        "source_system IS DISTINCT FROM 'radio_rtu' OR received_at::DATE <> DATE '2026-03-30'"
    )
)


def _any_column_differs(*columns: str) -> str:
    return " OR ".join(
        f"(a.{column} IS DISTINCT FROM b.{column})" for column in columns
    )


UPSERTED_HOURLY_RISK = f"""
SELECT b.*, CASE WHEN a.readings IS NULL THEN 'inserted'
    WHEN {_any_column_differs("readings", "high_readings", "rapid_rises", "possible_failures")}
    THEN 'updated' ELSE 'unchanged' END AS action
FROM ({HOURLY_RISK}) b LEFT JOIN ({hourly_risk_sql(_SILVER_AT_CUT_OFF)}) a USING (site_id, hour_start)
"""

ROLLBACK_EFFECTS = f"""
SELECT site_id, timestamp,
    CASE WHEN b.seq IS NULL THEN 'deleted' WHEN a.seq <> b.seq THEN 'replaced'
        WHEN {_any_column_differs("previous_timestamp", "previous_level_m")} THEN 'relinked' END AS effect,
    a.level_change_m AS change_before_m, b.level_change_m AS change_after_m,
    a.possible_pump_failure_flag AS failure_before, b.possible_pump_failure_flag AS failure_after
FROM ({SILVER}) a LEFT JOIN ({_SILVER_WITHOUT_BAD_LOAD}) b USING (site_id, timestamp)
WHERE effect IS NOT NULL
"""

LATE_CHANGES = f"""
SELECT site_id, timestamp, if(a.seq IS NULL, 'added', 'changed') AS effect,
    a.level_change_m AS change_then_m, b.level_change_m AS change_now_m,
    a.rapid_rise_flag AS rise_then, b.rapid_rise_flag AS rise_now,
    a.possible_pump_failure_flag AS failure_then, b.possible_pump_failure_flag AS failure_now
FROM ({SILVER}) b LEFT JOIN ({_SILVER_AT_CUT_OFF}) a USING (site_id, timestamp)
WHERE timestamp < {_CUT_OFF}
    AND ({_any_column_differs("level_m", "pump_status", "previous_timestamp", "previous_level_m")})
"""

SITE_VERSIONS = f"""
WITH entries AS (
    SELECT *, (site_name, operating_area, latitude, longitude) AS details FROM site_register
    QUALIFY row_number() OVER (PARTITION BY site_id, updated_at ORDER BY entry_id DESC) = 1
), changes AS (
    SELECT * FROM entries
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY site_id ORDER BY updated_at)
)
SELECT site_id, (row_number() OVER site)::INT AS version_no,
    site_name, operating_area, latitude, longitude, {to_utc("updated_at")} AS valid_from,
    {to_utc("lead(updated_at) OVER site")} AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW site AS (PARTITION BY site_id ORDER BY updated_at)
"""
