"""Tests that larger inputs increase task count, not task size. The readings are synthetic."""

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from penstock.analytics import backtests, events
from penstock.models import next_reading
from penstock.operators import layout
from penstock.plans import bronze, compaction, incremental, silver
from penstock.session import configure
from penstock.sources import csv_files
from penstock.sources.restartable import DailyTable
from penstock.streaming.job import publish_in_order
from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.samples import DAY_MINUTES, at, make_message, messages

TASK_ROWS = 100


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(layout.TASK_ROWS_SETTING, str(TASK_ROWS))
    yield
    spark.conf.unset(layout.TASK_ROWS_SETTING)


@pytest.fixture
def raw(spark):
    """Return enough readings for four small tasks per core, with five rising readings per site."""
    seqs = range(4 * TASK_ROWS * spark.sparkContext.defaultParallelism)
    return messages(
        spark, *(make_message(n, n % 5 * 10, n % 5, site=f"S{n // 5}") for n in seqs)
    )


def max_partition_rows(df):
    return max(df.rdd.glom().map(len).collect())


def assert_same_rows_from_small_tasks(request, build_df):
    expected = collect_rows(build_df())
    request.getfixturevalue("small_tasks")
    actual_df = build_df()
    assert get_physical_plan(actual_df).count("hashpartitioning(") == 1
    assert max_partition_rows(actual_df) < 2 * TASK_ROWS
    assert_rows(actual_df, expected)


def test_feature_table_uses_one_shuffle_with_small_partitions(raw, request):
    assert_same_rows_from_small_tasks(
        request,
        lambda: next_reading.build_feature_table(silver.build_silver_timeline(raw)),
    )


@pytest.fixture
def executed_writes(spark):
    """Return a function that lists the physical plans of recent writes under a directory."""

    def get_write_plans(output_dir):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        plans = (
            executions.apply(n).physicalPlanDescription()
            for n in range(executions.size())
        )
        return [
            plan for plan in plans if "WriteFiles" in plan and str(output_dir) in plan
        ]

    return get_write_plans


def test_daily_partitions_are_written_without_sorting(spark, tmp_path, executed_writes):
    raw_df = messages(spark, *(make_message(n, n % 3 * DAY_MINUTES) for n in range(30)))
    table = bronze.BronzeTable(spark, str(tmp_path))
    table.backfill(bronze.with_audit_columns(raw_df, F.lit("test")))
    [plan] = executed_writes(tmp_path)
    assert "Sort" not in plan
    assert collect_rows(table.summary(), "row_count") == [(10,)] * 3


def test_large_withdrawal_shuffles_only_affected_site_days(
    spark, tmp_path, monkeypatch
):
    withdrawn = [make_message(n, n) for n in range(5)]
    remaining = [
        make_message(5, 0, 2.0),
        make_message(6, 9 * DAY_MINUTES),
        make_message(7, 0, site="B"),
    ]
    table = incremental.SilverTable(spark, str(tmp_path))
    table.rebuild("first", messages(spark, *withdrawn, *remaining))
    plans = {}
    original_materialise = incremental.materialise

    def spy_materialise(df, purpose):
        plans[purpose] = get_physical_plan(df)
        return original_materialise(df, purpose)

    monkeypatch.setattr(incremental, "materialise", spy_materialise)
    monkeypatch.setattr(layout, "MAX_BROADCAST_ROWS", 4)
    staged = table.stage_withdrawal(
        "undo", messages(spark, *withdrawn), messages(spark, *remaining)
    )
    table.table.commit("undo", staged)
    assert plans["substitutes"].count("BroadcastHashJoin LeftSemi") == 2
    assert plans["substitutes"].count("SortMergeJoin LeftSemi") == 1
    assert collect_rows(table.read(), "seq") == [(5,), (6,), (7,)]


def test_rises_in_window_use_one_shuffle_with_small_partitions(raw, request):
    assert_same_rows_from_small_tasks(
        request, lambda: events.find_rises_in_window(silver.build_silver_timeline(raw))
    )


def test_written_partitions_are_tracked_without_computing_per_row_paths(
    spark, tmp_path, executed_writes
):
    table = DailyTable(
        spark, str(tmp_path), "seq bigint, site_id string", "day", site_buckets=2
    )
    raw_df = messages(
        spark, *(make_message(n, n % 2 * DAY_MINUTES, site=f"S{n}") for n in range(20))
    )
    partitioned_df = table.placed(raw_df, F.to_date("received_at"))
    table.rebuild("first", partitioned_df)
    [plan] = executed_writes(tmp_path)
    assert "collect_set" not in plan
    expected = collect_rows(
        partitioned_df.select(table.folder().alias("folder")).distinct()
    )
    assert [
        (partition_dir,) for partition_dir in table.folders_changed_by("first")
    ] == expected


def test_compaction_writes_files_without_sorting(
    spark, tmp_path, monkeypatch, executed_writes
):
    raw_df = messages(
        spark, *(make_message(n, n % 2 * DAY_MINUTES) for n in range(40))
    ).repartition(3)
    table = bronze.BronzeTable(spark, str(tmp_path))
    table.backfill(bronze.with_audit_columns(raw_df, F.lit("test")))
    plans, original_stage = [], DailyTable.stage

    def spy_stage(*args):
        staged = original_stage(*args)
        plans.extend(executed_writes(tmp_path / "_staging"))
        return staged

    monkeypatch.setattr(DailyTable, "stage", spy_stage)
    closed_days_df = compaction.compact(table).where("closed")
    assert len(plans) == 1 and "Sort" not in plans[0]
    assert collect_rows(closed_days_df, "row_count", "files_after") == [(20, 1)]


def test_fault_detection_is_evaluated_in_small_partitions(raw, small_tasks):
    reports_df = raw.where("seq % 50 = 0").select(
        F.col("seq").alias("report_id"),
        "site_id",
        F.lit("pump_failure").alias("fault_type"),
        F.col("received_at").alias("started_at"),
        F.lit(None).cast("timestamp").alias("ended_at"),
    )
    evaluation_df = backtests.evaluate_fault_detection(
        silver.build_silver_timeline(raw), reports_df
    )
    partition_counts = re.findall(
        r"hashpartitioning\(site_id#\d+, (\d+)\)", get_physical_plan(evaluation_df)
    )
    assert set(partition_counts) == {str(raw.count() // TASK_ROWS)}
    actual_df = evaluation_df.select(
        "readings", "possible_failures", "first_detected_at"
    )
    assert_rows(actual_df, [(5, 2, at(30))] * reports_df.count())


@pytest.mark.parametrize(
    "setting",
    [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ],
)
def test_partition_size_defaults_to_16_mib_unless_overridden(spark, setting):
    session = spark.newSession()
    assert configure(session).conf.get(setting) == str(16 << 20)
    session.conf.set(setting, "1g")
    assert configure(session).conf.get(setting) == "1g"


def test_cleaning_uses_one_sort_with_small_partitions(raw, request):
    duplicated_df = raw.union(raw.withColumn("seq", -1 - F.col("seq")))
    assert_same_rows_from_small_tasks(
        request, lambda: silver.clean_readings(duplicated_df)
    )
    cleaned_df = silver.clean_readings(duplicated_df)
    assert len(re.findall(r"- Sort ", get_physical_plan(cleaned_df))) == 1
    assert_rows(cleaned_df.select("seq"), [(-1 - n,) for n in range(raw.count())])


def test_large_batch_is_published_as_small_ordered_files(
    spark, raw, small_tasks, tmp_path
):
    received_at = F.when(F.col("seq") > 2, F.timestamp_seconds(F.col("seq") * 7 % 1000))
    batch_df = raw.withColumn("received_at", received_at)
    publish_in_order(batch_df, str(tmp_path), "received_at")
    paths = sorted(tmp_path.glob("*/part-*"), key=lambda path: path.stat().st_mtime)
    time_columns = [
        pq.read_table(path)["received_at"].cast("int64").fill_null(-1) for path in paths
    ]
    times_per_file = [column.to_pylist() for column in time_columns]
    assert max(map(len, times_per_file)) < 2 * TASK_ROWS
    assert all(max(earlier) < min(later) for earlier, later in pairwise(times_per_file))
    assert_rows(spark.read.parquet(*map(str, paths)), collect_rows(batch_df))


def test_typed_columns_skip_string_round_trip(spark):
    numbers = F.lit([0.1, -0.0, -1.5, 1e-320, 1e300, float("nan"), float("inf"), None])
    start = -62_135_596_800_000_000
    end = 253_402_300_800_000_000
    micros = F.lit([start - 1, start, -1, 0, 1_500_000, end - 1, end, None])
    index = F.col("id").cast("int")
    fields = {"timestamp": F.timestamp_micros(micros[index])}
    fields |= dict.fromkeys(("level_m", "flow_lps", "pressure_bar"), numbers[index])
    typed_df = spark.range(8).withColumns(
        {"site_id": F.lit("A"), "pump_status": F.lit("ON")} | fields
    )
    string_df = typed_df.withColumns(
        {name: F.col(name).cast("string") for name in fields}
    )
    actual_df, expected_df = (
        silver.parse_readings(df).withColumn("timestamp", F.unix_micros("timestamp"))
        for df in (typed_df, string_df)
    )
    assert "RLIKE" not in get_physical_plan(actual_df)
    assert_rows(actual_df, collect_rows(expected_df))


def test_backfill_scans_input_once(spark, tmp_path):
    table = incremental.SilverTable(spark, str(tmp_path))
    table.rebuild("first", messages(spark, make_message(1, 0), make_message(2, 30)))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    uploaded_df = messages(
        spark, make_message(1, 0), make_message(2, 15), make_message(3, 45)
    )
    lineage_cols = {"file_id": F.col("seq"), "record_no": F.lit(1)}
    records_df = (
        uploaded_df.mapInArrow(count_rows, uploaded_df.schema)
        .withColumns(lineage_cols)
        .drop("seq")
    )
    table.backfill("uploads", records_df)
    assert rows_read.value == 3
    table.merge("next", messages(spark, make_message(3, DAY_MINUTES)))
    expected = [
        (0, None),
        (15, at(0)),
        (30, at(15)),
        (45, at(30)),
        (DAY_MINUTES, at(45)),
    ]
    actual_df = table.read().select("timestamp", "previous_timestamp")
    assert_rows(
        actual_df, [(at(minutes), previous_ts) for minutes, previous_ts in expected]
    )


def test_complete_csv_records_after_first_split_are_not_aggregated(
    spark, tmp_path, small_splits
):
    path = tmp_path / "long.csv"
    path.write_text(
        "n,note\n" + "".join(f"{n:04},plain\n" for n in range(2000)) + '2000,"a\nb"\n'
    )
    line_info_df = csv_files._find_header_and_partial_lines(spark.read.text(str(path)))
    assert (
        line_info_df.count() < 100
        and line_info_df.where("is_partial AND is_split").count() == 1
    )
    expected = [(f"{n:04}", "plain") for n in range(2000)] + [("2000", "a\nb")]
    assert_rows(csv_files.read_csv(spark, str(path)), expected)
