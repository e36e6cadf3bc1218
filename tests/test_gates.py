"""Tests for data quality gates and user-defined validation rules."""

import pytest
from pyspark.sql import functions as F

from penstock.operators.rules import apply_rules
from penstock.plans.gates import (
    READINGS_GATE,
    STATIONS_GATE,
    run_quality_gates,
    build_summary_table,
)
from penstock.plans.silver import build_silver_timeline
from penstock.sources.csv_files import write_csv
from penstock.sources.tables import load_table, create_literal_table
from tests.compare import assert_rows, collect_rows
from tests.samples import MIXED_MESSAGES, messages

STATION_SCHEMA = (
    "station_id string, station_name string, latitude string, longitude string"
)
STATIONS = [
    ("a", "on the bounds", "90", "-180"),
    ("b", "too far north", "90.01", "0"),
    ("b", "after a rejected copy", "0", "0"),
    (None, None, "north", "180.01"),
    ("", " ", "0", "0"),
]


def test_quarantined_rows_list_all_failed_rules(spark, tmp_path):
    rejected_df = READINGS_GATE.quarantine(
        messages(spark, *MIXED_MESSAGES), str(tmp_path)
    )
    assert dict(collect_rows(rejected_df, "seq", "failed_rules")) == {
        3: ["invalid_pump_status"],
        4: ["invalid_level"],
        5: ["duplicate_reading"],
        8: ["invalid_flow"],
        9: ["invalid_pump_status"],
        10: ["invalid_level"],
        11: ["missing_site_id", "invalid_timestamp"],
        12: ["missing_site_id", "invalid_timestamp", "duplicate_reading"],
        14: ["duplicate_reading"],
    }


def test_run_and_report_counts_match_and_are_logged(spark, tmp_path, caplog):
    raw_df = messages(spark, *MIXED_MESSAGES)
    valid_df, report = READINGS_GATE.run(raw_df, str(tmp_path))
    assert {seq for (seq,) in collect_rows(valid_df, "seq")} == {1, 2, 6, 7, 13}
    assert (report.input_rows, report.removed_rows, sum(report.failures.values())) == (
        14,
        9,
        12,
    )
    assert report == READINGS_GATE.report(raw_df)
    assert "readings: 3 rows fail duplicate_reading" in caplog.text


@pytest.mark.parametrize(
    ("gate", "name"),
    [(READINGS_GATE, "scada_readings"), (STATIONS_GATE, "station_records")],
)
def test_quality_gate_is_idempotent(spark, awkward_dir, tmp_path, gate, name):
    first_pass_df, _ = gate.run(
        load_table(spark, awkward_dir, name), f"{tmp_path}/once"
    )
    second_pass_df, report = gate.run(first_pass_df, f"{tmp_path}/twice")
    assert report.output_rows > 0 and not report.failures
    assert_rows(second_pass_df, collect_rows(first_pass_df))


def test_empty_input_passes_with_zero_counts(spark, tmp_path):
    valid_df, report = READINGS_GATE.run(messages(spark), str(tmp_path))
    assert valid_df.isEmpty()
    assert report == READINGS_GATE.report(messages(spark))
    assert (report.input_rows, report.output_rows, report.failures) == (0, 0, {})


def test_missing_required_columns_are_reported_in_sorted_order(spark):
    raw_df = messages(spark, *MIXED_MESSAGES)
    with pytest.raises(ValueError, match=r"\['level_m', 'timestamp'\]"):
        READINGS_GATE.judge(raw_df.drop("timestamp", "level_m"))
    assert (
        READINGS_GATE.report(raw_df.drop("pressure_bar", "source_system")).output_rows
        == 5
    )


def test_null_rule_result_counts_as_failure(spark):
    df = create_literal_table(spark, "x int", [(1,), (-1,), (None,)])
    validated_df = apply_rules(df, {"negative": F.col("x") < 0})
    assert_rows(
        validated_df,
        [(1, [], True), (-1, ["negative"], False), (None, ["negative"], False)],
    )
    assert apply_rules(df, {}).where("passed").count() == 3


def test_stored_rows_without_seq_are_ordered_by_file_and_row(spark, tmp_path):
    no_seq_df = messages(spark, *MIXED_MESSAGES).drop("seq", "received_at")
    no_seq_df.coalesce(1).write.option("maxRecordsPerFile", 13).parquet(
        f"{tmp_path}/plain"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/plain")
    assert READINGS_GATE.report(stored_df) == READINGS_GATE.report(
        messages(spark, *MIXED_MESSAGES)
    )
    assert collect_rows(
        build_silver_timeline(stored_df).rows.where("site_id = 'B'"), "level_m"
    ) == [(3.0,)]
    with pytest.raises(ValueError, match="need a seq column"):
        READINGS_GATE.report(no_seq_df)


def test_run_quality_gates_validates_rows_in_file_order(spark, tmp_path):
    csv_path = f"{tmp_path}/csv"
    stations_path = f"{tmp_path}/stations"
    write_csv(messages(spark, *MIXED_MESSAGES).drop("seq", "received_at"), csv_path)
    with pytest.raises(FileNotFoundError):
        run_quality_gates(spark, csv_path, stations_path)

    create_literal_table(spark, STATION_SCHEMA, STATIONS).write.parquet(stations_path)
    with pytest.raises(FileNotFoundError):
        run_quality_gates(spark, f"{tmp_path}/absent", stations_path)

    reports = run_quality_gates(spark, csv_path, stations_path)
    assert_rows(
        build_summary_table(spark, reports),
        [("readings", 14, 5, 9), ("stations", 5, 2, 3)],
    )
    assert reports[1].failures["duplicate_station"] == 1

    assert (
        run_quality_gates(spark, csv_path, stations_path, f"{tmp_path}/out") == reports
    )
    valid_df = spark.read.parquet(f"{tmp_path}/out/stations/passed")
    assert collect_rows(valid_df, "station_id", "latitude") == [("", 0.0), ("a", 90.0)]
