"""DuckDB reference SQL for the type conversions and inputs shared across queries."""

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"([+-])(\d\d):([0-5]\d)"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, or null if invalid."""
    sign, hours, minutes = (
        f"regexp_extract({expr}, '{_UTC_OFFSET_PATTERN} *$', {i})" for i in (1, 2, 3)
    )
    offset = f"try_cast({sign} || {hours} AS INT) * 60 + try_cast({sign} || {minutes} AS INT)"
    return f"""CASE WHEN regexp_full_match({expr}, ' *{_LOCAL_TIME_PATTERN}(Z|{_UTC_OFFSET_PATTERN})? *')
        AND NOT regexp_matches({expr}, '^ *0000') AND coalesce(abs({offset}), 0) <= 18 * 60
        THEN try_cast(regexp_extract({expr}, '{_LOCAL_TIME_PATTERN}') AS TIMESTAMP)
            - to_minutes(coalesce({offset}, 0)) END"""


def to_utc(expr: str) -> str:
    """Return SQL that converts a stored timestamp to UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({expr}))"


def to_shortest_decimal(expr: str) -> str:
    """Return SQL that casts a double to a decimal via its string form, or null on overflow."""
    return f"try_cast(({expr})::VARCHAR AS DECIMAL(38, 21))"


def round_half_up(expr: str, decimals: int) -> str:
    """Return SQL that rounds a double half away from zero."""
    return f"coalesce(round({to_shortest_decimal(expr)}, {decimals})::DOUBLE, {expr})"


FIELDS = (
    "site_id, timestamp, level_m, flow_lps, pressure_bar, pump_status, source_system"
)
FLAGS = "rapid_rise_flag, high_level_flag, possible_pump_failure_flag"
FLAG_COUNTS = """
    count(*) AS readings,
    count(*) FILTER (high_level_flag) AS high_readings,
    count(*) FILTER (rapid_rise_flag) AS rapid_rises,
    count(*) FILTER (possible_pump_failure_flag) AS possible_failures
"""
IS_VALID = """coalesce(
    site_id IS NOT NULL AND timestamp IS NOT NULL AND pump_status IN ('ON', 'OFF', 'AUTO')
    AND level_m >= 0 AND flow_lps >= 0 AND pressure_bar >= 0, false)"""
SITE_TIME_WINDOW = "(PARTITION BY site_id ORDER BY timestamp)"

RECEIVED_READINGS = f"""
SELECT seq, {", ".join(f"nullif({name}, '') AS {name}" for name in FIELDS.split(", "))}
FROM scada_readings
"""

TYPED_MESSAGES = f"""
SELECT seq, nullif(site_id, '') AS site_id, {parse_timestamp_sql("timestamp")} AS timestamp,
    {parse_number_sql("level_m")} AS level_m, {parse_number_sql("flow_lps")} AS flow_lps,
    {parse_number_sql("pressure_bar")} AS pressure_bar,
    upper(trim(nullif(pump_status, ''), ' ')) AS pump_status,
    nullif(source_system, '') AS source_system, {to_utc("received_at")} AS received_at
FROM scada_readings
"""


def clean_readings_sql(condition: str = "true") -> str:
    """Return SQL that deduplicates the valid parsed messages matching ``condition``.

    Keeps the first row per site and timestamp, ordered by ``seq``.
    """
    return f"""
    SELECT seq, {FIELDS} FROM ({TYPED_MESSAGES}) WHERE {IS_VALID} AND ({condition})
    QUALIFY row_number() OVER (PARTITION BY site_id, timestamp ORDER BY seq) = 1
    """


def flag_readings_sql(readings_sql: str) -> str:
    """Return SQL that compares each clean reading with its site's previous one and adds flags."""
    return f"""
    WITH linked AS (
        SELECT *, lag(timestamp) OVER site AS previous_timestamp,
            lag(level_m) OVER site AS previous_level_m
        FROM ({readings_sql}) WINDOW site AS {SITE_TIME_WINDOW}
    ), compared AS (
        SELECT *,
            (floor(epoch(timestamp)) - floor(epoch(previous_timestamp))) / 60
                AS minutes_since_previous,
            {round_half_up("level_m - previous_level_m", 3)} AS level_change_m
        FROM linked
    )
    SELECT *,
        {round_half_up("level_change_m / nullif(minutes_since_previous, 0)", 4)} AS level_rate_m_per_min,
        coalesce(level_change_m > 0.4, false) AS rapid_rise_flag,
        level_m > 2.0 AS high_level_flag,
        rapid_rise_flag AND high_level_flag AND pump_status = 'ON' AS possible_pump_failure_flag
    FROM compared
    """


SILVER = flag_readings_sql(clean_readings_sql())

CURRENT_SITES = """
SELECT * FROM site_register
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY updated_at DESC, entry_id DESC) = 1
"""
