"""Silver layer: valid readings deduplicated by site and timestamp, with deltas and alarm flags."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.functions.parsing import (
    empty_to_null,
    finite_or_null,
    normalise_status,
    parse_number,
    parse_timestamp,
)
from penstock.functions.rounding import rounded
from penstock.functions.times import to_micros, micros_between
from penstock.operators.guards import require_columns, require_rows
from penstock.operators.layout import evaluate_once
from penstock.operators.slicing import Slicing
from penstock.operators.timeline import Timeline
from penstock.schema import (
    AUDIT_COLUMNS,
    CHANGE_COLUMNS,
    FLAG_COLUMNS,
    LAG_COLUMNS,
    MEASURES,
    PUMP_STATUSES,
    READING_FIELDS,
    READING_KEY,
    SILVER_REQUIRED_COLUMNS,
)
from penstock.session import configure
from penstock.sources.arrival import with_arrival_order
from penstock.sources.tables import overwrite, verify_row_count

log = logging.getLogger(__name__)

# Output columns of a full build, including audit columns.
SILVER_COLUMNS = (
    *READING_FIELDS,
    *AUDIT_COLUMNS,
    *LAG_COLUMNS,
    *CHANGE_COLUMNS,
    "rapid_rise_flag",
    "silver_processed_at",
    "high_level_flag",
    "possible_pump_failure_flag",
)

# Schema of incremental and streaming Silver, which keeps ``seq`` to deduplicate later arrivals.
CLEAN_COLUMNS = ("seq", *READING_FIELDS)
FLAGGED_COLUMNS = (*CLEAN_COLUMNS, *LAG_COLUMNS, *CHANGE_COLUMNS, *FLAG_COLUMNS)
CLEAN_SCHEMA = """
    seq bigint, site_id string, timestamp timestamp,
    level_m double, flow_lps double, pressure_bar double, pump_status string, source_system string
"""
FLAGGED_SCHEMA = f"""{CLEAN_SCHEMA},
    previous_timestamp timestamp, previous_level_m double,
    minutes_since_previous double, level_change_m double, level_rate_m_per_min double,
    rapid_rise_flag boolean, high_level_flag boolean, possible_pump_failure_flag boolean
"""


@dataclass(frozen=True)
class Limits:
    """Alarm thresholds in metres, as constants or columns. Only values above them are flagged."""

    rise_m: float | Column = 0.4
    high_m: float | Column = 2.0


DEFAULT_THRESHOLDS = Limits()

# Maximum delay between a reading's event time and its arrival that the streaming jobs accept.
ALLOWED_LATENESS = timedelta(minutes=120)


# Cache parameterless expressions, since every Column operation is a call to the JVM.
@cache
def _field_parsing_exprs() -> dict[str, Column]:
    return {
        "site_id": F.col("site_id").cast("string"),
        "timestamp": parse_timestamp("timestamp"),
        **{measure: parse_number(measure) for measure in MEASURES},
        "pump_status": normalise_status("pump_status"),
        "source_system": empty_to_null("source_system"),
    }


@cache
def _pretyped_field_exprs() -> list[tuple[tuple[str, str], Column]]:
    """Return expressions for already typed columns, equivalent to parsing their string form."""
    timestamp_expr = F.when(F.year("timestamp").between(1, 9999), F.col("timestamp"))
    measure_exprs = [
        ((measure, "double"), finite_or_null(F.col(measure))) for measure in MEASURES
    ]
    return [(("timestamp", "timestamp"), timestamp_expr), *measure_exprs]


def _parse_readings_except_site_id(raw_df: DataFrame) -> DataFrame:
    """Parse readings without normalising ``site_id``, so filters on it push down to the scan."""
    require_columns(raw_df, SILVER_REQUIRED_COLUMNS, "Bronze")
    if "source_system" not in raw_df.columns:
        raw_df = raw_df.withColumn("source_system", F.lit(None))
    pretyped_exprs = {
        name: expr
        for (name, dtype), expr in _pretyped_field_exprs()
        if (name, dtype) in raw_df.dtypes
    }
    return raw_df.withColumns(_field_parsing_exprs() | pretyped_exprs)


def parse_readings(raw_df: DataFrame) -> DataFrame:
    """Parse raw strings into timestamps, numbers and statuses. Other columns pass through."""
    return _parse_readings_except_site_id(raw_df).withColumn(
        "site_id", empty_to_null("site_id")
    )


@cache
def is_valid() -> Column:
    """Check that a parsed reading has a site, timestamp, non-negative measures and known status."""
    condition = (F.col("site_id") != "") & F.col("timestamp").isNotNull()
    for measure in MEASURES:
        condition &= F.col(measure) >= 0
    return F.coalesce(
        condition & F.col("pump_status").isin(*PUMP_STATUSES), F.lit(False)
    )


def is_on_time(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Check that a reading arrived at or after its timestamp and within the allowed lateness."""
    return micros_between("timestamp", "received_at").between(
        0, to_micros(allowed_lateness)
    )


def filter_valid_readings(parsed_df: DataFrame) -> DataFrame:
    """Filter parsed readings to the valid rows, without deduplicating."""
    return evaluate_once(parsed_df, "timestamp", *MEASURES, "pump_status").where(
        is_valid()
    )


def parse_valid_readings(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows and return the valid ones, without deduplicating."""
    return filter_valid_readings(_parse_readings_except_site_id(raw_df))


def clean_readings(raw_df: DataFrame) -> DataFrame:
    """Drop invalid rows, then deduplicate by site and timestamp, keeping the first to arrive."""
    return build_valid_timeline(raw_df).link(keep_lowest="seq").rows


def compute_level_change(level: Column, previous_level: Column) -> Column:
    """Return the signed level change, rounded to the millimetre.

    Without rounding, floating-point error would make 1.6 - 1.2 exceed a threshold of 0.4.
    """
    return rounded(level - previous_level, 3)


def build_flag_columns(
    thresholds: Limits = DEFAULT_THRESHOLDS,
    level_col: str = "level_m",
    change_col: str = "level_change_m",
    status_col: str = "pump_status",
) -> dict[str, Column]:
    """Build the three alarm flags from the given columns. None is null for a valid reading."""
    rapid_rise = F.coalesce(F.col(change_col) > thresholds.rise_m, F.lit(False))
    high_level = F.col(level_col) > thresholds.high_m
    return {
        "rapid_rise_flag": rapid_rise,
        "high_level_flag": high_level,
        "possible_pump_failure_flag": rapid_rise
        & high_level
        & (F.col(status_col) == "ON"),
    }


def build_flag_count_aggs() -> list[Column]:
    """Build aggregate expressions for the total reading count and the count of each flag."""
    return [
        F.count("*").alias("readings"),
        F.count_if("high_level_flag").alias("high_readings"),
        F.count_if("rapid_rise_flag").alias("rapid_rises"),
        F.count_if("possible_pump_failure_flag").alias("possible_failures"),
    ]


def compare_with_previous(
    lagged: Timeline, thresholds: Limits = DEFAULT_THRESHOLDS
) -> Timeline:
    """Derive the time gap, level change, rate and flags from each reading's lag columns."""
    gap_minutes = F.col("minutes_since_previous")
    gap_seconds = F.unix_seconds("timestamp") - F.unix_seconds("previous_timestamp")
    return lagged.with_columns(
        minutes_since_previous=gap_seconds / 60,
        level_change_m=compute_level_change(
            F.col("level_m"), F.col("previous_level_m")
        ),
    ).with_columns(
        level_rate_m_per_min=F.when(
            gap_minutes > 0, rounded(F.col("level_change_m") / gap_minutes, 4)
        ),
        **build_flag_columns(thresholds),
    )


def build_valid_timeline(raw_df: DataFrame) -> Timeline:
    """Build a per-site timeline of the valid raw rows, without deduplicating."""
    parsed_df = _parse_readings_except_site_id(with_arrival_order(raw_df))
    # Measure before adding arrival order and filtering, so the count scans only the site column.
    slicing = Slicing.measure(_parse_readings_except_site_id(raw_df), *READING_KEY)
    return Timeline.of(filter_valid_readings(parsed_df), slicing=slicing)


def build_silver_timeline(
    raw_df: DataFrame, thresholds: Limits = DEFAULT_THRESHOLDS
) -> Timeline:
    """Build Silver from raw rows. Deduplication and lag columns share one shuffle and sort.

    For stored rows without a ``seq``, arrival order is by file name and then row position.
    """
    lagged = build_valid_timeline(raw_df).link(
        ["timestamp", "level_m"], keep_lowest="seq"
    )
    return compare_with_previous(lagged, thresholds)


def write_silver(
    bronze: DataFrame,
    path: str,
    thresholds: Limits = DEFAULT_THRESHOLDS,
    table_format: str = "parquet",
) -> DataFrame:
    """Build Silver from the Bronze rows, overwrite ``path`` and read the result back.

    Missing audit columns are filled with nulls.
    """
    audit_fields = zip(AUDIT_COLUMNS, ("timestamp", "string"))
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in audit_fields
        if name not in bronze.columns
    }
    silver = build_silver_timeline(bronze, thresholds).rows
    output_df = silver.withColumns(
        missing_columns | {"silver_processed_at": F.current_timestamp()}
    )
    write_result = overwrite(
        output_df.select(*SILVER_COLUMNS), path, table_format=table_format
    )
    verify_row_count(write_result.rows, write_result.row_count, "Silver")
    bronze_count = bronze.count()
    silver_count = write_result.row_count
    log.info(
        "Bronze has %d rows, Silver %d; %d were removed",
        bronze_count,
        silver_count,
        bronze_count - silver_count,
    )
    return write_result.rows


def build_silver(
    spark: SparkSession,
    bronze_table: str,
    path: str,
    thresholds: Limits = DEFAULT_THRESHOLDS,
    table_format: str = "parquet",
) -> DataFrame:
    """Rebuild Silver from the Bronze catalog table.

    Fails without modifying the existing Silver if Bronze is empty or lacks a required column.
    """
    bronze = configure(spark).table(bronze_table)
    require_rows(bronze, f"Bronze table {bronze_table}")
    require_columns(bronze, SILVER_REQUIRED_COLUMNS, f"Bronze table {bronze_table}")
    return write_silver(bronze, path, thresholds, table_format)
