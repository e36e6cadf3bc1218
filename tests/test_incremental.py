"""Tests for incremental merges, rollbacks and failure recovery of persisted tables."""

import itertools
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from penstock.plans import incremental
from penstock.plans.bronze import BronzeTable, with_audit_columns
from penstock.plans.corrections import rollback_load
from penstock.plans.incremental import HourlyRiskTable, SilverTable
from penstock.plans.silver import FLAGGED_COLUMNS, build_silver_timeline
from penstock.plans.sites import SiteHistory
from penstock.queries import upkeep
from penstock.queries.inputs import load_raw
from penstock.sources import files, restartable
from penstock.sources.restartable import SnapshotTable
from penstock.sources.tables import load_table, create_literal_table
from penstock.sources.uploads import read_accepted_records
from tests.compare import assert_rows, collect_rows
from tests.samples import DAY_MINUTES as DAY
from tests.samples import at, make_message, messages


def assert_equals_full_build(spark, silver, rows):
    full_build_df = build_silver_timeline(messages(spark, *rows)).rows
    assert_rows(silver.read(), collect_rows(full_build_df, *FLAGGED_COLUMNS))


def test_merge_updates_adjacent_readings_across_days_and_skips_unaffected_partitions(
    spark, tmp_path
):
    batches = [
        [make_message(10 + day, day * DAY, 1 + day / 10, site="B") for day in range(10)]
        + [
            make_message(30, 0, 1.0),
            make_message(31, 2 * DAY, 2.4),
            make_message(32, 8 * DAY, 2.5),
        ],
        # A late-arriving reading between two existing ones, and a duplicate key with a lower seq.
        [
            make_message(40, 4 * DAY, 1.0),
            make_message(1, 2 * DAY, 0.5),
            make_message(41, 0, 9.0),
        ],
    ]
    silver = SilverTable(spark, str(tmp_path))
    assert silver.merge("first", messages(spark, *batches[0]))
    unaffected_files = set((tmp_path / "reading_date=2026-01-07").rglob("*"))
    assert silver.merge("second", messages(spark, *batches[1]))
    assert_equals_full_build(spark, silver, batches[0] + batches[1])
    assert set((tmp_path / "reading_date=2026-01-07").rglob("*")) == unaffected_files

    assert not silver.merge("second", messages(spark, *batches[1]))
    assert silver.merge("first again", messages(spark, *batches[0]))
    assert_equals_full_build(spark, silver, batches[0] + batches[1])


def test_random_sparse_merges_and_rollbacks_match_full_build(spark, tmp_path):
    rng = random.Random(0)
    all_rows = [
        make_message(
            seq,
            rng.randrange(50) * DAY / 2,
            rng.choice([1.0, 2.5]),
            site=rng.choice("ABC"),
        )
        for seq in rng.sample(range(39), 39)
    ]
    current_rows = all_rows[9:]
    silver = SilverTable(spark, str(tmp_path))
    silver.rebuild("first", messages(spark, *current_rows))
    for step in range(3):
        batch = all_rows[3 * step : 3 * step + 3]
        silver.merge(f"merge {step}", messages(spark, *batch))
        assert_equals_full_build(spark, silver, current_rows + batch)

        shuffled = rng.sample(current_rows + batch, len(current_rows + batch))
        rollback_df = messages(spark, *shuffled[:3])
        current_rows = shuffled[3:]
        staged = silver.stage_withdrawal(
            f"undo {step}", rollback_df, messages(spark, *current_rows)
        )
        silver.table.commit(f"undo {step}", staged)
        assert_equals_full_build(spark, silver, current_rows)


def test_merge_handles_extreme_timestamps(spark, tmp_path):
    first = [
        make_message(1, "0001-01-01 00:00:00"),
        make_message(2, "9999-12-31 23:59:59"),
        make_message(3, 0),
    ]
    second = [make_message(4, "0001-01-01 00:15:00", 2.5), make_message(5, 15, 3.0)]
    third = [make_message(6, "1582-10-10 12:00:00", 0.5)]
    silver = SilverTable(spark, str(tmp_path))
    for batch_id, batch in enumerate((first, second, third)):
        silver.merge(str(batch_id), messages(spark, *batch))
    assert_equals_full_build(spark, silver, first + second + third)


@pytest.mark.parametrize("moves_done", [0, 1, 3, 5])
def test_interrupted_merge_recovers_without_scratch_directory(
    spark, tmp_path, monkeypatch, moves_done
):
    allowed_moves = iter(range(moves_done))
    original_move = restartable.move

    def move_or_interrupt(*args):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        original_move(*args)

    batches = (
        [make_message(1, 0), make_message(2, DAY)],
        [make_message(3, 15, 3.0)],
        [make_message(4, 20, 0.5)],
    )
    path = f"{tmp_path}/silver"
    scratch_dir = tmp_path / "scratch"
    SilverTable(spark, path).rebuild("first", messages(spark, *batches[0]))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(restartable, "move", move_or_interrupt)
        patch.setattr(files, "_scratch_root", lambda _: str(scratch_dir))
        SilverTable(spark, path).merge("second", messages(spark, *batches[1]))
    scratch_dir.rename(tmp_path / "unreachable")

    restarted = SilverTable(spark, path)
    assert not restarted.merge("second", messages(spark, *batches[1]))
    assert_equals_full_build(spark, restarted, batches[0] + batches[1])
    restarted.merge("third", messages(spark, *batches[2]))
    assert_equals_full_build(spark, restarted, sum(batches, []))


def test_late_row_recomputes_one_site_day_and_rewrites_one_partition(
    spark, tmp_path, monkeypatch
):
    reading_keys = itertools.product("ABCDEFGH", range(0, 6 * DAY, 360))
    history = [
        make_message(seq, minutes, site=site)
        for seq, (site, minutes) in enumerate(reading_keys)
    ]
    silver = SilverTable(spark, f"{tmp_path}/silver")
    hourly = HourlyRiskTable(silver, f"{tmp_path}/hourly")
    silver.rebuild("first", messages(spark, *history))
    hourly.rebuild("first")

    captured_inputs = {}

    def spy_on(target, name):
        original = getattr(target, name)

        def wrapper(df):
            days = {
                day
                for path in df.inputFiles()
                for day in re.findall("date=(.+?)/", path)
            }
            captured_inputs[name] = days, collect_rows(df.groupBy("site_id").count())
            return original(df)

        monkeypatch.setattr(target, name, wrapper)

    spy_on(incremental.Timeline, "of")
    spy_on(incremental, "hourly_risk")
    late_row = make_message(999, 3 * DAY + 10, 2.5)
    old_files = set(silver.table.read().inputFiles())
    hourly.apply_delivery("late", messages(spark, late_row))
    monkeypatch.undo()

    assert captured_inputs["of"] == ({"2026-01-03", "2026-01-04"}, [("A", 9)])
    assert captured_inputs["hourly_risk"] == ({"2026-01-04"}, [("A", 3)])
    [partition_dir] = silver.table.folders_changed_by("late")
    assert all(
        partition_dir in path
        for path in old_files ^ set(silver.table.read().inputFiles())
    )
    assert not list(tmp_path.glob("silver/_staging/**/*.parquet"))
    assert_equals_full_build(spark, silver, [*history, late_row])
    with pytest.raises(ValueError, match="4 site buckets"):
        SilverTable(spark, f"{tmp_path}/silver", site_buckets=9).merge(
            "next", messages(spark)
        )


def test_uploads_backfill_gaps_and_main_feed_takes_precedence(spark, tmp_path, caplog):
    def make_uploads(*rows):
        df = messages(spark, *rows).withColumnRenamed("seq", "file_id")
        return df.withColumn("record_no", F.lit(1))

    def read_silver_rows():
        return collect_rows(
            silver.table.read(), "site_id", "timestamp", "file_id", "level_change_m"
        )

    silver = SilverTable(spark, str(tmp_path))
    silver.rebuild(
        "main", messages(spark, make_message(1, 0, 1.0), make_message(2, 30, 2.5))
    )
    records = [
        make_message(7, 30, 9),
        make_message(7, 15, -1),
        make_message(9, 15, 9),
        make_message(8, 15, 2.25),
    ]
    with caplog.at_level("INFO", "penstock"):
        silver.backfill("uploads", make_uploads(*records, make_message(9, 0, site="B")))
    assert "Inserted 2 records and left out 3" in caplog.text
    first = ("A", at(0), None, None)
    other_site = ("B", at(0), 9, None)
    expected = [first, ("A", at(15), 8, 1.25), ("A", at(30), None, 0.25), other_site]
    assert read_silver_rows() == expected
    silver.backfill("again", make_uploads(*records, make_message(1, 15, 0)))
    assert read_silver_rows() == expected
    silver.merge("late", messages(spark, make_message(3, 15, 1.5)))
    assert read_silver_rows() == [
        first,
        ("A", at(15), None, 0.5),
        ("A", at(30), None, 1.0),
        other_site,
    ]


def test_backfill_matches_full_build_with_uploads_ordered_last(spark, data_dir):
    uploads_df = read_accepted_records(load_table(spark, data_dir, "scada_files"))
    combined_df = load_raw(spark, data_dir).unionByName(
        uploads_df, allowMissingColumns=True
    )
    sequenced_df = combined_df.withColumn(
        "seq", F.struct("file_id", "record_no", "seq")
    )
    actual_df = upkeep.silver_backfill(spark, data_dir)
    assert_rows(
        actual_df,
        collect_rows(build_silver_timeline(sequenced_df).rows, *actual_df.columns),
    )


def test_late_reading_can_lower_risk_score_of_later_hour(spark, tmp_path):
    silver = SilverTable(spark, f"{tmp_path}/silver")
    hourly = HourlyRiskTable(silver, f"{tmp_path}/hourly")
    silver.rebuild(
        "first", messages(spark, make_message(1, 0, 1.0), make_message(2, 130, 2.2))
    )
    hourly.rebuild("first")
    assert collect_rows(hourly.read(), "risk_score") == [(0,), (80,)]
    for _ in range(2):
        hourly.apply_delivery("late", messages(spark, make_message(3, 70, 2.0)))
        assert_rows(
            hourly.read_with_actions("late").select(
                "hour_start", "risk_score", "action"
            ),
            [
                (at(0), 0, "unchanged"),
                (at(60), 20, "inserted"),
                (at(120), 10, "updated"),
            ],
        )


def test_rollback_can_empty_entire_date_partitions(spark, tmp_path):
    good_rows = [
        make_message(1, 0, 1.0),
        make_message(4, 2 * DAY, 1.1, delay=2 * DAY),
        make_message(5, 5 * DAY, 2.5),
    ]
    bad_rows = [
        make_message(2, 2 * DAY, 2.0, source="radio", delay=DAY),
        make_message(3, 3 * DAY, 2.4, source="radio"),
    ]
    bronze = BronzeTable(spark, f"{tmp_path}/b")
    silver = SilverTable(spark, f"{tmp_path}/s")
    bronze.backfill(
        with_audit_columns(messages(spark, *good_rows, *bad_rows), F.lit("test"))
    )
    silver.rebuild("first", bronze.table.read())

    assert rollback_load(
        bronze, silver, "unknown", date(2026, 1, 4), f"{tmp_path}/none"
    ).isEmpty()
    for _ in range(2):
        assert_rows(
            rollback_load(
                bronze, silver, "radio", date(2026, 1, 4), f"{tmp_path}/audit"
            ),
            [
                ("A", at(2 * DAY), "replaced", 1.0, 0.1, False, False),
                ("A", at(3 * DAY), "deleted", 0.4, None, False, None),
                ("A", at(5 * DAY), "relinked", 0.1, 1.4, False, True),
            ],
        )
    assert_equals_full_build(spark, silver, good_rows)
    assert collect_rows(bronze.table.read(), "seq") == [(1,), (4,), (5,)]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/audit/withdrawn_rows"), "seq"
    ) == [(2,), (3,)]


def test_late_entry_turns_noop_update_into_new_version(spark, tmp_path):
    def make_entries(*rows):
        schema = """entry_id bigint, site_id string, site_name string, operating_area string,
            latitude double, longitude double, updated_at timestamp"""
        updates = [
            (entry_id, "A", name, None, 1.0, 2.0, at(minutes))
            for entry_id, name, minutes in rows
        ]
        return create_literal_table(spark, schema, updates)

    history = SiteHistory(spark, str(tmp_path))
    history.merge(make_entries((1, "old", 0), (2, "old", 20)))
    assert history.read().count() == 1
    history.merge(make_entries((3, "typo", 10), (4, "new", 10)))
    assert collect_rows(
        history.read(), "version_no", "site_name", "valid_from", "valid_to"
    ) == [
        (1, "old", at(0), at(10)),
        (2, "new", at(10), at(20)),
        (3, "old", at(20), None),
    ]


def test_failed_snapshot_write_keeps_previous_version_current(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert snapshots.latest().rows.isEmpty()
    for version in range(4):
        snapshots.write(spark.range(version), version, size=version)
    with pytest.raises(Exception, match="stopped"):
        snapshots.write(spark.range(1).where(F.raise_error("stopped").isNull()), 4)
    latest = snapshots.latest()
    assert (latest.version, latest.rows.count(), latest.facts) == (3, 3, {"size": 3})
    assert snapshots.latest(before=3).version == 2
    assert len(list(tmp_path.iterdir())) == snapshots.kept_versions
