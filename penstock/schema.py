"""Column names and value sets shared by all layers."""

READING_KEY = ("site_id", "timestamp")
MEASURES = ("level_m", "flow_lps", "pressure_bar")

# The seven fields of the sensor feed, in file order.
READING_FIELDS = (*READING_KEY, *MEASURES, "pump_status", "source_system")
SILVER_REQUIRED_COLUMNS = (*READING_KEY, *MEASURES, "pump_status")
GATE_REQUIRED_COLUMNS = (*READING_KEY, "level_m", "flow_lps", "pump_status")
AUDIT_COLUMNS = ("ingested_at", "source_file")

# Columns that Silver derives from each reading and the previous one.
LAG_COLUMNS = ("previous_timestamp", "previous_level_m")
CHANGE_COLUMNS = ("minutes_since_previous", "level_change_m", "level_rate_m_per_min")
FLAG_COLUMNS = ("rapid_rise_flag", "high_level_flag", "possible_pump_failure_flag")

# Allowed values of pump_status.
PUMP_STATUSES = ("ON", "OFF", "AUTO")

# Placeholder strings that field devices and spreadsheets write for null.
NULL_TOKENS = ("", "NA", "N/A", "null", "None")

# Maps dotted JSON paths in a station API item to station table columns.
STATION_FIELDS = {
    "stationReference": "station_id",
    "label": "station_name",
    "lat": "latitude",
    "long": "longitude",
    "riverName": "river_name",
    "catchmentName": "catchment_name",
    "town": "town",
    "measures.latestReading.value": "latest_reading",
    "measures.latestReading.dateTime": "latest_reading_time",
}
STATION_COLUMNS = tuple(STATION_FIELDS.values())
