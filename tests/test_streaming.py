"""Tests for the streaming jobs, using handwritten input. Each batch runs in a newly started job."""

import os
import re

import pytest
from penstock.plans.bronze import MESSAGE_SCHEMA
from penstock.schema import READING_FIELDS
from penstock.sources.csv_files import write_csv
from penstock.sources.station_json import RESPONSE_SCHEMA
from penstock.sources.tables import create_literal_table
from penstock.streaming.alerts import LivePumpAlerts
from penstock.streaming.bronze import LiveBronze, csv_stream
from penstock.streaming.gate import LiveGate
from penstock.streaming.job import BATCH_BYTES_SETTING, parquet_stream, publish_in_order
from penstock.streaming.sessions import LiveIncidents, LiveSilences
from penstock.streaming.silver import LiveHourlyRisk, LiveSilver
from penstock.streaming.stations import LiveStationLevels
from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.samples import DAY_MINUTES, at, make_message, messages


@pytest.fixture
def feed(spark, tmp_path):
    def append_and_run(job_class, *rows, schema=MESSAGE_SCHEMA, **options):
        landing_dir = f"{tmp_path}/landing"
        if rows:
            create_literal_table(spark, schema, list(rows)).coalesce(2).write.mode(
                "append"
            ).parquet(landing_dir)
        job = job_class(spark, f"{tmp_path}/job", **options)
        job.start(parquet_stream(spark, landing_dir, schema)).awaitTermination()
        return job

    return append_and_run


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    yield
    spark.conf.unset(BATCH_BYTES_SETTING)


def delete_last_commit(tmp_path):
    """Delete the last checkpoint commit to simulate a crash right after the batch was written."""
    commits_dir = tmp_path / "job" / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_bronze_assigns_seq_and_splits_seven_column_files(
    spark, tmp_path, small_splits
):
    for name, columns in (("z", READING_FIELDS), ("a", READING_FIELDS[::-1])):
        raw_df = messages(
            spark, *(make_message(0, 0, site=f"{name}{n:02}") for n in range(99))
        )
        write_csv(raw_df.select(*columns).coalesce(1), f"{tmp_path}/in/{name}")
        job = LiveBronze(spark, f"{tmp_path}/job")
        job.start(csv_stream(spark, f"{tmp_path}/in")).awaitTermination()
    sites = [site for _, site in sorted(collect_rows(job.read(), "seq", "site_id"))]
    assert sites == [f"{name}{n:02}" for name in "za" for n in range(99)]
    assert len(job.read().inputFiles()) > 4


def test_bronze_ingests_files_added_while_stopped(spark, tmp_path):
    for seq in (1, 2):
        write_csv(
            messages(spark, make_message(seq, 0)).drop("received_at"),
            f"{tmp_path}/in/{seq}",
        )
        job = LiveBronze(spark, f"{tmp_path}/job")
        job.start(csv_stream(spark, f"{tmp_path}/in")).awaitTermination()
    ingested_rows = collect_rows(
        job.read().where("ingested_at IS NOT NULL"), "seq", "source_file"
    )
    assert [(seq, f"/in/{seq}/" in file) for seq, file in ingested_rows] == [
        (1, True),
        (2, True),
    ]


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    job = LivePumpAlerts(spark, f"{tmp_path}/job")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = job.start(
        parquet_stream(spark, str(landing_dir), MESSAGE_SCHEMA), every="0.2 seconds"
    )
    try:
        for reading in (make_message(1, 0, 1.0), make_message(2, 15, 2.5)):
            messages(spark, reading).write.mode("append").parquet(str(landing_dir))
        # The first call can return early if its file listing predates the last file's arrival.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive and collect_rows(job.read(), "seq") == [(2,)]
    finally:
        query.stop()


def test_unordered_files_are_not_split_into_micro_batches(
    spark, feed, tmp_path, tiny_batches
):
    for seq in range(3):
        input_dir = tmp_path / "landing" / str(seq)
        messages(spark, make_message(seq, seq * 300)).write.parquet(str(input_dir))
        for file in input_dir.glob("part-*"):
            os.utime(file, (1000 - seq, 1000 - seq))
    job = feed(LiveSilver)
    assert collect_rows(job.read(), "seq") == [(0,), (1,), (2,)]
    assert job.off_time().isEmpty()


@pytest.mark.parametrize(
    ("job_class", "order"),
    [
        (LiveGate, "seq"),
        (LivePumpAlerts, "seq"),
        (LiveSilver, "received_at"),
        (LiveHourlyRisk, "received_at"),
        (LiveIncidents, "received_at"),
        (LiveSilences, "received_at"),
    ],
)
def test_splitting_ordered_input_into_micro_batches_preserves_output(
    spark, tmp_path, tiny_batches, job_class, order
):
    # Each reading is duplicated, and the input is passed in reverse order (newest first).
    rows = [
        make_message(seq, seq // 4 * 200 + seq % 2 * 15, 1.0 + seq % 2 * 1.5)
        for seq in range(16)
    ]
    landing_dir, results = f"{tmp_path}/landing", {}
    writer_session = spark.newSession()
    writer_session.conf.set("spark.sql.shuffle.partitions", "3")
    writer_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    publish_in_order(messages(writer_session, *rows[::-1]), landing_dir, order)
    for allow_split, num_batches in ((False, 1), (True, 3)):
        job = job_class(spark, f"{tmp_path}/job-{num_batches}")
        query = job.start(
            parquet_stream(spark, landing_dir, MESSAGE_SCHEMA, may_cut=allow_split)
        )
        query.awaitTermination()
        assert (
            sum(progress.numInputRows > 0 for progress in query.recentProgress)
            == num_batches
        )
        results[allow_split] = collect_rows(job.read())
    assert results[True] == results[False] != []


def test_quality_gate_detects_duplicates_of_rejected_rows(feed, tmp_path):
    feed(LiveGate, make_message(2, 0), make_message(1, 0, -1))
    feed(LiveGate, make_message(3, 0), make_message(4, 15), make_message(5, 15))
    delete_last_commit(tmp_path)
    job = feed(LiveGate)
    duplicate = (False, ["duplicate_reading"])
    expected = [(1, False, ["invalid_level"]), (4, True, [])] + [
        (n, *duplicate) for n in (2, 3, 5)
    ]
    assert_rows(job.read(), expected)
    assert collect_rows(job.passed(), "seq", "level_m") == [(4, 1.0)]


def test_quality_gate_prunes_key_partitions_to_batch_dates(spark, feed, tmp_path):
    feed(
        LiveGate,
        make_message(1, 0),
        make_message(2, "bad"),
        make_message(3, 5 * DAY_MINUTES),
    )
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()
    seen_keys_df = spark.read.parquet(f"{tmp_path}/job/first_rows")
    [(other_day,)] = collect_rows(seen_keys_df.where("seq = 3"), "key_day")
    # Deliberately corrupt this day's key partition so that any attempt to read it fails.
    [file] = tmp_path.glob(f"job/first_rows/*/key_day={other_day}/part-*")
    file.write_bytes(b"unreadable")
    job = feed(
        LiveGate, make_message(4, 0), make_message(5, "worse"), make_message(6, 15)
    )
    assert_rows(
        job.read().where("seq > 3").drop("passed"),
        [
            (4, ["duplicate_reading"]),
            (5, ["invalid_timestamp", "duplicate_reading"]),
            (6, []),
        ],
    )


def test_silver_accepts_readings_within_allowed_lateness(feed, tmp_path):
    job = feed(
        LiveSilver,
        make_message(1, 0, 1.0),
        make_message(9, 30, 2.5),
        make_message(3, 140, 2.5),
    )
    assert collect_rows(job.finished(), "seq") == [(1,)]

    at_max_delay = make_message(4, 20, 2.4, delay=120)
    too_late = make_message(5, 19, 0.1, delay=121)
    future_dated = make_message(6, 9999, delay=-9859)
    lower_seq = make_message(2, 30, 2.6, delay=110)
    feed(
        LiveSilver,
        at_max_delay,
        too_late,
        future_dated,
        lower_seq,
        make_message(7, 200, site="B"),
    )
    delete_last_commit(tmp_path)
    job = feed(LiveSilver)
    assert collect_rows(job.finished(), "seq", "level_change_m") == [
        (1, None),
        (2, 0.2),
        (4, 1.4),
    ]
    assert collect_rows(job.off_time(), "seq") == [(5,), (6,)]
    assert collect_rows(job.read(), "seq") == [(1,), (2,), (3,), (4,), (7,)]


def test_hourly_risk_is_finalised_after_window_closes(feed):
    job = feed(LiveHourlyRisk, make_message(1, 0, 1.0), make_message(2, 170, 1.0))
    assert job.finished().isEmpty()
    job = feed(
        LiveHourlyRisk, make_message(3, 59, 2.5, delay=115), make_message(4, 181, 1.0)
    )
    assert collect_rows(job.finished(), "hour_start", "readings", "risk_score") == [
        (at(0), 2, 80)
    ]
    assert job.read().count() == 3


def test_alerts_are_emitted_immediately_and_ignore_out_of_order_readings(
    feed, tmp_path
):
    job = feed(
        LivePumpAlerts,
        make_message(1, 0, 1.0),
        make_message(2, 30, 2.1),
        make_message(3, 30, 9.0),
    )
    assert collect_rows(job.read(), "seq") == [(2,)]
    out_of_order = make_message(4, 15, 0.1, delay=20)
    future_dated = make_message(5, 99, 0.1, delay=-60)
    feed(LivePumpAlerts, out_of_order, future_dated, make_message(6, 45, 2.6))
    delete_last_commit(tmp_path)
    assert collect_rows(feed(LivePumpAlerts).read(), "seq", "level_change_m") == [
        (2, 1.1),
        (6, 0.5),
    ]


def test_late_alarm_merges_incidents_and_normal_readings_close_them(feed):
    job = feed(LiveIncidents, make_message(1, 0, 2.5), make_message(2, 120, 2.1))
    assert job.read().count() == 2 and job.closed().isEmpty()
    job = feed(
        LiveIncidents, make_message(3, 60, 3.0, delay=120), make_message(4, 400, 1.0)
    )
    assert_rows(job.closed(), [("A", at(0), at(120), 3, 3.0)])
    assert job.read().count() == 1


def test_outage_is_reported_before_site_resumes(feed):
    job = feed(
        LiveSilences,
        make_message(1, 0),
        make_message(2, 30),
        make_message(3, 60, site=None),
    )
    assert job.read().isEmpty()
    job = feed(LiveSilences, make_message(4, 61, site="B"))
    assert_rows(job.reported(), [("A", at(30))])
    assert_rows(job.read(), [("A", at(30), None)])
    job = feed(LiveSilences, make_message(5, 91))
    assert_rows(job.read(), [("A", at(30), at(91))])


def test_station_levels_keep_latest_revision_and_ignore_stale_readings(feed):
    def make_response(response_id, minutes, value):
        reading = (
            f'{{"latestReading": {{"dateTime": "{at(minutes)}", "value": {value}}}}}'
        )
        body = f'{{"items": [{{"stationReference": "G", "measures": {reading}}}]}}'
        return response_id, at(response_id), 200, body

    feed(
        LiveStationLevels,
        make_response(2, 60, 1.5),
        (9, at(9), 200, "<html>"),
        schema=RESPONSE_SCHEMA,
    )
    job = feed(
        LiveStationLevels,
        make_response(1, 60, 1.0),
        make_response(3, 0, 9.0),
        schema=RESPONSE_SCHEMA,
    )
    assert_rows(job.read(), [("G", at(60), 1.5)])


def test_batch_temp_files_are_read_with_column_pruning_and_deleted(
    feed, tmp_path, monkeypatch
):
    plans, original_horizon = [], LiveSilver._horizon

    def spy_horizon(job, valid_df, previous):
        plans.append(get_physical_plan(valid_df.select("received_at")))
        return original_horizon(job, valid_df, previous)

    monkeypatch.setattr(LiveSilver, "_horizon", spy_horizon)
    job = feed(LiveSilver, make_message(1, 0), make_message(2, 200))
    [plan] = plans
    assert (
        "ReadSchema: struct<received_at:timestamp>" in plan
        and "InMemoryRelation" not in plan
    )
    assert not list(tmp_path.glob("job/work-*"))
    assert collect_rows(job.read(), "seq") == [(1,), (2,)]


def test_streaming_risk_prunes_unused_columns_before_shuffle(feed, monkeypatch):
    plans = {}
    original_append = LiveHourlyRisk._append

    def spy_append(job, table, df, batch_id):
        plans[table] = get_physical_plan(df)
        original_append(job, table, df, batch_id)

    monkeypatch.setattr(LiveHourlyRisk, "_append", spy_append)
    feed(
        LiveHourlyRisk,
        make_message(2, 0, 2.4),
        make_message(1, 0, 1.0),
        make_message(3, 200, site="B"),
    )
    feed(LiveHourlyRisk, make_message(4, 400, site="B"))
    job = feed(LiveHourlyRisk, make_message(5, 600, 2.5))
    shuffle_inputs = re.findall(r"\) Exchange\nInput [^\n]*", plans["hourly_risk"])
    assert shuffle_inputs and not any(
        "flow_lps" in columns for columns in shuffle_inputs
    )
    scores_df = job.read().where("site_id = 'A'")
    assert collect_rows(scores_df, "hour_start", "readings", "risk_score") == [
        (at(0), 1, 0),
        (at(600), 1, 80),
    ]
