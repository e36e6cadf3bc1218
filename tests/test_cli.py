"""End-to-end tests for the CLI."""

import pytest

from penstock.cli import main
from penstock.plans.daily import DailyPipeline
from penstock.schema import READING_FIELDS
from tests.compare import collect_rows
from tests.samples import DAY_MINUTES as DAY
from tests.samples import MIXED_MESSAGES, at, make_message, messages

READINGS = """
PS1,2026-01-01 00:00:00,1.50,30.1,2.5,AUTO,north
PS1,2026-01-01 00:15:00,2.10,29.0,2.6,ON,north
SR1,2026-01-01 00:00:00,1.20,31.5,2.4,AUTO,north
"""


def test_builds_star_schema_from_csv(spark, small_dir, tmp_path, capsys):
    csv_path = tmp_path / "readings.csv"
    register_path = f"{small_dir}/site_register.parquet"
    csv_path.write_text(",".join(READING_FIELDS) + READINGS)
    main(
        [
            "bronze",
            str(csv_path),
            "cli_bronze",
            f"--location={tmp_path}/bronze",
            "--infer-types",
        ]
    )
    main(["silver", "cli_bronze", f"{tmp_path}/silver"])
    main(["gold", f"{tmp_path}/silver", register_path, f"{tmp_path}/gold"])
    fact_df = spark.read.parquet(f"{tmp_path}/gold/fact_readings")
    assert collect_rows(fact_df, "site_id", "event_key") == [
        ("PS1", 0),
        ("PS1", 3),
        ("SR1", 0),
    ]

    main(["gate", str(csv_path), f"{small_dir}/station_records.parquet"])
    assert "|readings|3|3|0|" in capsys.readouterr().out.replace(" ", "")


def test_builds_gold_from_parquet_via_quality_gate_and_orc_silver(
    spark, small_dir, tmp_path
):
    input_path, gate_path, silver_path = (
        f"{tmp_path}/{name}" for name in ("plain", "gated", "silver")
    )
    messages(spark, *MIXED_MESSAGES).select(*READING_FIELDS).write.parquet(input_path)
    main(["gate", input_path, "--format=parquet", f"--output={gate_path}"])
    valid_df, rejected_df = (
        spark.read.parquet(f"{gate_path}/readings/{n}") for n in ("passed", "rejected")
    )
    assert collect_rows(valid_df, "level_m") == [(1.2,), (1.5,), (1.6,), (2.0,), (3.0,)]
    assert collect_rows(rejected_df.where("site_id = 'B'"), "failed_rules") == [
        (["duplicate_reading"],)
    ]

    main(["silver", f"{gate_path}/readings/passed", silver_path, "--format=orc"])
    register_path = f"{small_dir}/site_register.parquet"
    main(
        ["gold", silver_path, register_path, f"{tmp_path}/gold", "--silver-format=orc"]
    )
    main(["risk", silver_path, f"{tmp_path}/risk", "--silver-format=orc"])
    assert spark.read.parquet(f"{tmp_path}/gold/fact_readings").count() == 4
    scores = collect_rows(
        spark.read.parquet(f"{tmp_path}/risk"), "site_id", "risk_score"
    )
    assert scores == [("A", 0), ("A", 0), ("B", 10)]


def test_daily_loads_and_rollback_propagate_to_all_layers(spark, tmp_path):
    raw_path = f"{tmp_path}/messages"
    lake_path = f"{tmp_path}/lake"
    bad_rows = [
        make_message(2, 70, 1.0, source="radio/1"),
        make_message(3, 15, 2.4, source="radio/1"),
    ]
    good_rows = [make_message(1, 0, 2.3), make_message(4, DAY, 2.5)]
    messages(spark, *good_rows, *bad_rows, make_message(5, 2 * DAY)).write.parquet(
        raw_path
    )
    hourly_risk = DailyPipeline(spark, lake_path).hourly_risk

    for _ in range(2):
        main(["load", raw_path, lake_path, "--today=2026-01-03"])
    scores = collect_rows(hourly_risk.read(), "hour_start", "risk_score")
    assert dict(scores) == {at(0): 20, at(60): 0, at(DAY): 80}

    main(["compact", lake_path])
    main(["withdraw", lake_path, "radio/1", "2026-01-01"])
    main(["load", raw_path, lake_path, "--today=2026-01-03"])
    scores = collect_rows(hourly_risk.read(), "hour_start", "risk_score")
    assert dict(scores) == {at(0): 10, at(DAY): 10}


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path, capsys):
    messages(spark, make_message(1, 0, 1.0), make_message(2, 15, 2.5)).write.parquet(
        f"{tmp_path}/landing"
    )
    main(["live", "alerts", f"{tmp_path}/landing", f"{tmp_path}/job"])
    assert "|2.5|1.0|1.5|" in capsys.readouterr().out.replace(" ", "")


def test_query_writes_output_and_rejects_unknown_name(spark, small_dir, tmp_path):
    main(["query", "kpi_summary", small_dir, f"--output={tmp_path}"])
    assert spark.read.parquet(str(tmp_path)).count() == 1
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", small_dir])
