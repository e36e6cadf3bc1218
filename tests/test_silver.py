"""Tests for cleaning, flagging and writing the Silver layer."""

import pytest
from pyspark.sql import functions as F

from penstock.analytics.events import silver_totals
from penstock.plans.bronze import save_bronze, with_audit_columns
from penstock.plans.silver import (
    FLAGGED_COLUMNS,
    SILVER_COLUMNS,
    Limits,
    build_silver,
    build_silver_timeline,
    parse_readings,
)
from penstock.queries import silver
from penstock.queries.inputs import load_silver
from penstock.queries.inputs_sql import SILVER
from penstock.schema import CHANGE_COLUMNS, FLAG_COLUMNS
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.samples import MIXED_MESSAGES, make_message, messages


def create_bronze_table(df):
    with_audit_columns(df, F.lit("test.csv")).createOrReplaceTempView("test_bronze")
    return "test_bronze"


def test_computes_change_and_flag_columns(spark):
    silver_df = build_silver_timeline(messages(spark, *MIXED_MESSAGES)).rows
    assert_rows(
        silver_df.select("seq", *CHANGE_COLUMNS, *FLAG_COLUMNS),
        [
            (1, None, None, None, False, False, False),
            (2, 15.0, 0.4, 0.0267, False, False, False),
            (3, 15.0, 0.41, 0.0273, True, True, True),
            (5, 15.0, -0.51, -0.034, False, False, False),
            (6, 360.0, 0.5, 0.0014, True, False, False),
            (13, None, None, None, False, True, False),
        ],
    )
    assert_rows(silver_totals(silver_df), [(6, 2, 1, 2)])


def test_rate_is_null_for_readings_within_one_second(spark):
    raw_df = messages(spark, make_message(1, 0.001, 1.0), make_message(2, 0.002, 3.0))
    second_df = build_silver_timeline(raw_df).rows.where("seq = 2")
    assert collect_rows(second_df, *CHANGE_COLUMNS, *FLAG_COLUMNS) == [
        (0.0, 2.0, None, True, True, True)
    ]


def test_alarm_thresholds_are_configurable(spark):
    silver_df = build_silver_timeline(
        messages(spark, *MIXED_MESSAGES), Limits(0.3, 1.9)
    ).rows
    assert_rows(silver_totals(silver_df), [(6, 3, 2, 2)])


def test_typed_and_raw_bronze_produce_same_silver(spark):
    raw_df = messages(spark, *MIXED_MESSAGES)
    assert_rows(
        build_silver_timeline(parse_readings(raw_df)).rows,
        collect_rows(build_silver_timeline(raw_df).rows),
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, sliced):
    duplicates = [make_message(100 + i, 15, 9.0) for i in range(200)]
    timeline = build_silver_timeline(messages(spark, *MIXED_MESSAGES, *duplicates))
    assert timeline.slicing.has_pile_up
    assert_rows(silver_totals(timeline.rows), [(6, 2, 1, 2)])


def test_empty_silver_has_null_event_counts(spark):
    silver_df = build_silver_timeline(messages(spark, make_message(1, "bad"))).rows
    assert_rows(silver_totals(silver_df), [(0, None, None, 0)])


def test_silver_plan_has_one_shuffle_one_sort_and_no_python_udfs(
    spark, small_dir, capsys
):
    load_silver(spark, small_dir).rows.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_stored_silver_matches_sql_and_has_audit_columns(spark, data_dir):
    silver_df = silver.silver_build(spark, data_dir)
    assert silver_df.columns == list(SILVER_COLUMNS)
    expected_sql = f"SELECT * EXCLUDE (seq) FROM ({SILVER})"
    assert_matches_sql(silver_df.select(*FLAGGED_COLUMNS[1:]), expected_sql, data_dir)
    audit_df = silver_df.select(
        "ingested_at", "silver_processed_at", "source_file"
    ).distinct()
    [(ingested_at, processed_at, source_file)] = collect_rows(audit_df)
    assert ingested_at <= processed_at
    assert source_file.endswith("scada_readings.parquet")


def test_bronze_and_silver_table_format_is_configurable(spark, tmp_path):
    raw_df = with_audit_columns(messages(spark, *MIXED_MESSAGES), F.lit("test.csv"))
    save_bronze(raw_df, "orc_bronze", f"{tmp_path}/bronze", "orc")
    silver_df = build_silver(
        spark, "orc_bronze", f"{tmp_path}/silver", table_format="orc"
    )
    assert_rows(silver_totals(silver_df), [(6, 2, 1, 2)])
    assert {file.suffix for file in tmp_path.glob("*/part-*")} == {".orc"}


def test_invalid_bronze_fails_build_and_leaves_silver_intact(spark, tmp_path, caplog):
    raw_df = messages(spark, *MIXED_MESSAGES)
    path = str(tmp_path)
    with caplog.at_level("INFO", "penstock"):
        build_silver(spark, create_bronze_table(raw_df), path)
    assert "Bronze has 14 rows, Silver 6; 8 were removed" in caplog.text

    with pytest.raises(ValueError, match="is empty"):
        build_silver(spark, create_bronze_table(raw_df.limit(0)), path)
    with pytest.raises(ValueError, match=r"\['flow_lps', 'site_id'\]"):
        build_silver(
            spark, create_bronze_table(raw_df.drop("site_id", "flow_lps")), path
        )
    assert spark.read.parquet(path).count() == 6
