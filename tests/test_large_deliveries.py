"""Tests for batches whose affected site-days exceed the broadcast limit. Readings are synthetic."""

import itertools

import pytest

from penstock.operators import layout
from penstock.plans import incremental
from penstock.plans.risk import hourly_risk
from penstock.plans.silver import FLAGGED_COLUMNS, build_silver_timeline
from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.samples import DAY_MINUTES as DAY
from tests.samples import at, make_message, messages

HISTORY_TIMES = ["1969-12-31 22:30:00", "1969-12-31 23:00:00", *range(0, 4 * DAY, 360)]
LATE_EVENT_TIMES = ["1969-12-31 23:59:59.999999", 2 * DAY + 10, 3 * DAY - 1, 4 * DAY]
HISTORY = [
    make_message(seq, event_time, 2.5, site=site)
    for seq, (site, event_time) in enumerate(itertools.product("ABC", HISTORY_TIMES))
]
DELIVERY = [
    make_message(seq, event_time, 1.0, site=site)
    for seq, (site, event_time) in enumerate(
        itertools.product("AB", LATE_EVENT_TIMES), len(HISTORY)
    )
]


@pytest.mark.parametrize(("broadcast_rows", "is_shuffled"), [(6, False), (1, True)])
def test_stored_readings_lookup_avoids_shuffle_when_sites_fit_broadcast_limit(
    spark, tmp_path, monkeypatch, broadcast_rows, is_shuffled
):
    silver = incremental.SilverTable(spark, f"{tmp_path}/silver")
    hourly = incremental.HourlyRiskTable(silver, f"{tmp_path}/hourly")
    silver.rebuild("first", messages(spark, *HISTORY))
    hourly.rebuild("first")
    previous_by_key = {row[:2]: row for row in collect_rows(hourly.read())}
    plans = []
    linked_times = []
    original_link = incremental.Timeline.link

    def link_spy(timeline, *columns, **options):
        plans.append(get_physical_plan(timeline.rows))
        linked_times.extend(collect_rows(timeline.rows, "timestamp"))
        return original_link(timeline, *columns, **options)

    def hourly_risk_spy(df):
        plans.append(get_physical_plan(df))
        return hourly_risk(df)

    with monkeypatch.context() as patch:
        patch.setattr(layout, "MAX_BROADCAST_ROWS", broadcast_rows)
        patch.setattr(incremental.Timeline, "link", link_spy)
        patch.setattr(incremental, "hourly_risk", hourly_risk_spy)
        hourly.apply_delivery("late", messages(spark, *DELIVERY))

    full_build_df = build_silver_timeline(messages(spark, *HISTORY, *DELIVERY)).rows
    assert_rows(silver.read(), collect_rows(full_build_df, *FLAGGED_COLUMNS))

    def get_expected_action(row):
        if row[:2] not in previous_by_key:
            return "inserted"
        return "unchanged" if previous_by_key[row[:2]] == row else "updated"

    expected = [
        (*row, get_expected_action(row))
        for row in collect_rows(hourly_risk(full_build_df))
    ]
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_rows(hourly.read_with_actions("late"), expected)

    assert ["SortMergeJoin" in plan for plan in plans] == [is_shuffled, is_shuffled]
    # Day two is only lookback for the next affected day, so only its last reading is included.
    assert {ts for (ts,) in linked_times if at(DAY) <= ts < at(2 * DAY)} == {
        at(2 * DAY - 360)
    }
