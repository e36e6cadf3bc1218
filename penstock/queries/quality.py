"""Data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from penstock.analytics import reconciliation
from penstock.operators.rules import apply_configured_rules, log_failures
from penstock.plans.gates import READINGS_GATE, STATIONS_GATE, build_failures_table
from penstock.plans.silver import parse_valid_readings
from penstock.queries.inputs import load_feed, load_raw
from penstock.schema import READING_FIELDS, READING_KEY
from penstock.sources.files import scratch_path
from penstock.sources.tables import load_table, materialise


def readings_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings that pass all six quality rules."""
    readings = load_raw(spark, data_dir).drop("received_at")
    valid_readings, _ = READINGS_GATE.run(
        readings, scratch_path(spark, "passed-readings")
    )
    return valid_readings


def stations_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station records that pass all five quality rules."""
    stations = load_table(spark, data_dir, "station_records")
    valid_stations, _ = STATIONS_GATE.run(
        stations, scratch_path(spark, "passed-stations")
    )
    return valid_stations


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings rejected by the quality gate, each with all its failed rules."""
    path = scratch_path(spark, "readings-quarantine")
    return READINGS_GATE.quarantine(load_feed(spark, data_dir), path)


def stations_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station records rejected by the quality gate, each with all its failed rules."""
    stations = load_table(spark, data_dir, "station_records")
    gate_input = stations.select(STATIONS_GATE.order, *STATIONS_GATE.required)
    return STATIONS_GATE.quarantine(
        gate_input, scratch_path(spark, "stations-quarantine")
    )


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and station records that fail each rule."""
    readings_report = READINGS_GATE.report(load_feed(spark, data_dir))
    stations_report = STATIONS_GATE.report(
        load_table(spark, data_dir, "station_records")
    )
    return build_failures_table(spark, [readings_report, stations_report])


def configured_rules_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw reading against the user-defined rules in ``quality_rules``."""
    rules = load_table(spark, data_dir, "quality_rules")
    evaluated = apply_configured_rules(
        load_feed(spark, data_dir), rules, "seq", READING_FIELDS
    )
    validation_results = materialise(evaluated, "verdicts")
    log_failures(validation_results, "readings")
    return validation_results


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze to Silver: count retained, invalid and duplicate rows per day and feed."""
    return reconciliation.reconcile_silver(load_raw(spark, data_dir))


def gate_silver_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw readings where the quality gate and Silver cleaning disagree, with the reason."""
    return reconciliation.gate_silver_differences(load_feed(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings with conflicting values."""
    return reconciliation.conflicting_duplicates(load_feed(spark, data_dir))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's orphan rows, whose ``site_id`` is missing from the site register."""
    silver_keys = (
        parse_valid_readings(load_feed(spark, data_dir)).select(*READING_KEY).distinct()
    )
    child_tables = {"silver": silver_keys} | {
        name: load_table(spark, data_dir, name)
        for name in ("logger_readings", "site_limits", "fault_reports")
    }
    register = load_table(spark, data_dir, "site_register")
    orphan_counts = reconciliation.count_orphans(child_tables, register, "site_id")
    return orphan_counts.withColumnRenamed("orphan_keys", "orphan_sites")
