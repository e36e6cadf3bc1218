"""DuckDB reference SQL for the Bronze queries."""

from penstock.queries.inputs_sql import (
    FIELDS,
    RECEIVED_READINGS,
    parse_number_sql,
    parse_timestamp_sql,
)

ROWS_PER_SITE = (
    f"SELECT site_id, count(*) AS row_count FROM ({RECEIVED_READINGS}) GROUP BY site_id"
)

FIRST_READINGS = f"""
SELECT row_number() OVER (
    ORDER BY site_id NULLS FIRST, {parse_timestamp_sql("timestamp")} NULLS FIRST, seq)::INT AS row_no, *
FROM ({RECEIVED_READINGS}) QUALIFY row_no <= 20
"""

HIGH_LEVEL_READINGS = f"""
SELECT * FROM (
    SELECT seq, site_id, {parse_timestamp_sql("timestamp")} AS timestamp, {parse_number_sql("level_m")} AS level_m,
        pump_status
    FROM ({RECEIVED_READINGS})
) WHERE level_m > 2.0
"""

HIGH_LEVEL_PUMP_ON = f"SELECT * FROM ({HIGH_LEVEL_READINGS}) WHERE pump_status = 'ON'"

_COLUMN_TYPES = {
    "seq": "bigint",
    **dict.fromkeys(FIELDS.split(", "), "string"),
    "received_at": "timestamp",
}

READINGS_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {column_no} AS column_no, '{data_type}' AS data_type,
        count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count
    FROM scada_readings
    """ for column_no, (name, data_type) in enumerate(_COLUMN_TYPES.items(), start=1))

BUSIEST_SITE_ROWS = f"""
SELECT * FROM ({RECEIVED_READINGS}) WHERE site_id = (
    SELECT site_id FROM ({ROWS_PER_SITE}) WHERE site_id IS NOT NULL
    ORDER BY row_count DESC, site_id LIMIT 1)
"""
