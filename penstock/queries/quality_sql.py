"""DuckDB SQL for the data quality queries."""

from penstock.queries.inputs_sql import (
    FIELDS,
    IS_VALID,
    TYPED_MESSAGES,
    clean_readings_sql,
    parse_number_sql,
    parse_timestamp_sql,
    to_utc,
)


def _missing_to_null_sql(column: str) -> str:
    return (
        f"if({column} IN ('', 'NA', 'N/A', 'null', 'None'), NULL, {column}) AS {column}"
    )


def _failed_rules_sql(**rules: str) -> str:
    failure_exprs = ", ".join(
        f"if({condition}, NULL, '{name}')" for name, condition in rules.items()
    )
    return f"[name FOR name IN [{failure_exprs}] IF name IS NOT NULL] AS failed_rules"


_READING_RULES = _failed_rules_sql(
    missing_site_id="site_id IS NOT NULL",
    invalid_timestamp="timestamp IS NOT NULL",
    invalid_level="level_m >= 0",
    invalid_flow="flow_lps >= 0",
    invalid_pump_status="pump_status IN ('ON', 'OFF', 'AUTO')",
    duplicate_reading="row_number() OVER (PARTITION BY site_id, timestamp ORDER BY seq) = 1",
)

_STATION_RULES = _failed_rules_sql(
    missing_station_id="station_id IS NOT NULL",
    missing_station_name="station_name IS NOT NULL",
    invalid_latitude="abs(latitude) <= 90",
    invalid_longitude="abs(longitude) <= 180",
    duplicate_station="row_number() OVER (PARTITION BY station_id ORDER BY record_id) = 1",
)

CHECKED_READINGS = f"""
SELECT *, {_READING_RULES} FROM (
    SELECT seq, {_missing_to_null_sql("site_id")}, {parse_timestamp_sql("timestamp")} AS timestamp,
        {parse_number_sql("level_m")} AS level_m, {parse_number_sql("flow_lps")} AS flow_lps,
        {_missing_to_null_sql("pressure_bar")}, {_missing_to_null_sql("pump_status")}, {_missing_to_null_sql("source_system")}
    FROM scada_readings)
"""

CHECKED_STATIONS = f"""
SELECT *, {_STATION_RULES} FROM (
    SELECT * REPLACE (
        {parse_number_sql("latitude")} AS latitude, {parse_number_sql("longitude")} AS longitude,
        if(isnan(latest_reading), NULL, latest_reading) AS latest_reading,
        {to_utc("latest_reading_time")} AS latest_reading_time)
    FROM station_records)
"""

PASSED_READINGS = f"""
SELECT * EXCLUDE (failed_rules) FROM ({CHECKED_READINGS}) WHERE len(failed_rules) = 0
"""

PASSED_STATIONS = f"""
SELECT * EXCLUDE (failed_rules) FROM ({CHECKED_STATIONS}) WHERE len(failed_rules) = 0
"""

QUARANTINED_READINGS = f"""
SELECT seq, {FIELDS}, failed_rules
FROM scada_readings JOIN (SELECT seq, failed_rules FROM ({CHECKED_READINGS})) USING (seq)
WHERE len(failed_rules) > 0
"""

QUARANTINED_STATIONS = f"""
SELECT record_id, station_id, station_name, latitude, longitude, failed_rules
FROM station_records
JOIN (SELECT record_id, failed_rules FROM ({CHECKED_STATIONS})) USING (record_id)
WHERE len(failed_rules) > 0
"""

RULE_FAILURE_COUNTS = f"""
SELECT dataset, rule_name, count(*) AS failed_rows FROM (
    SELECT 'readings' AS dataset, unnest(failed_rules) AS rule_name FROM ({CHECKED_READINGS})
    UNION ALL SELECT 'stations', unnest(failed_rules) FROM ({CHECKED_STATIONS})
) GROUP BY ALL
"""

CONFIGURED_RULE_VERDICTS = f"""
WITH checks AS (
    SELECT *, {parse_number_sql("text")} AS value
    FROM (SELECT * FROM scada_readings UNPIVOT INCLUDE NULLS (text FOR target_column IN ({FIELDS})))
    JOIN quality_rules USING (target_column)
), failures AS (
    SELECT seq, list(rule_name ORDER BY rule_name) AS names FROM checks
    WHERE CASE check_kind
        WHEN 'required' THEN text <> ''
        WHEN 'range' THEN value IS NOT NULL
            AND (min_value IS NULL OR isnan(min_value) OR value >= min_value)
            AND (max_value IS NULL OR isnan(max_value) OR value <= max_value)
        WHEN 'one_of' THEN list_contains(allowed_values, text)
        ELSE true END IS NOT TRUE
    GROUP BY seq
)
SELECT seq, names IS NULL AS passed, coalesce(names, []) AS failed_rules
FROM scada_readings LEFT JOIN failures USING (seq)
"""

SILVER_RECONCILIATION = f"""
SELECT received_at::DATE AS load_date, source_system, count(*) AS bronze_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (is_valid AND NOT is_kept) AS duplicate_rows,
    count(*) FILTER (is_kept) AS silver_rows
FROM (
    SELECT *, {IS_VALID} AS is_valid, seq IN (SELECT seq FROM ({clean_readings_sql()})) AS is_kept
    FROM ({TYPED_MESSAGES})
) GROUP BY ALL
"""

GATE_SILVER_DIFFERENCES = f"""
SELECT seq, site_id, timestamp, if(len(failed_rules) = 0, 'gate', 'silver') AS kept_by,
    coalesce(failed_rules[1], 'invalid_pressure') AS reason
FROM ({TYPED_MESSAGES}) JOIN (SELECT seq, failed_rules FROM ({CHECKED_READINGS})) USING (seq)
WHERE (len(failed_rules) = 0) <> (seq IN (SELECT seq FROM ({clean_readings_sql()})))
"""

CONFLICTING_DUPLICATES = f"""
SELECT site_id, timestamp, count(*) AS copies,
    count(DISTINCT (level_m, flow_lps, pressure_bar, pump_status)) AS versions,
    min(seq) AS kept_seq, min(level_m) AS min_level_m, max(level_m) AS max_level_m
FROM ({TYPED_MESSAGES}) WHERE {IS_VALID} GROUP BY site_id, timestamp HAVING versions > 1
"""

_CHILD_TABLES = {
    "silver": f"({clean_readings_sql()})",
    **{name: name for name in ("logger_readings", "site_limits", "fault_reports")},
}

ORPHAN_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS child_table, count(*) AS checked_rows,
        count(*) - count(site_id) AS null_keys, count(site_id) FILTER (is_orphan) AS orphan_rows,
        count(DISTINCT site_id) FILTER (is_orphan) AS orphan_sites
    FROM (
        SELECT site_id, site_id NOT IN (SELECT site_id FROM site_register) AS is_orphan
        FROM {table})
    """ for name, table in _CHILD_TABLES.items())
