"""Test timeline operators against brute-force results under several slicing configurations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from penstock.operators import temporal
from penstock.operators.slicing import SLICE, Slicing
from penstock.operators.timeline import Timeline, max_aggregate, min_aggregate, total
from penstock.sources.tables import create_literal_table
from tests.compare import assert_rows
from tests.samples import at

SCHEMA = "site_id string, timestamp timestamp, value bigint"


def cuts(*minutes):
    return frozenset(
        (at(m) - at(0)).total_seconds() * 1e6 + 1_767_225_600e6 for m in minutes
    )


SLICINGS = {
    "plain": Slicing(),
    "one cut": Slicing(frozenset("A"), cuts(100)),
    "tiny and empty slices": Slicing(frozenset("AB"), cuts(*range(-10, 260, 2))),
    "pile-up": Slicing(frozenset("A"), cuts(50, 51, 150), has_pile_up=True),
}

_rng = random.Random(1)
ROWS = [
    (site, at(minute), _rng.choice([None, *range(9)]))
    for site, row_count in (("A", 70), ("B", 12), ("C", 1))
    for minute in sorted(_rng.sample(range(240), row_count))
]


@pytest.fixture(params=SLICINGS)
def slicing(request):
    return SLICINGS[request.param]


@pytest.fixture
def timeline(spark, slicing):
    return Timeline.of(create_literal_table(spark, SCHEMA, ROWS), slicing=slicing)


def values(site, time_predicate):
    return [v for s, t, v in ROWS if s == site and time_predicate(t) and v is not None]


def test_link_deduplicates_by_lowest_rank_and_preserves_nulls(spark, slicing):
    rows = [(*row, 1) for row in ROWS] + [
        (site, time, 99, 2) for site, time, _ in ROWS[::2]
    ]
    ranked = Timeline.of(
        create_literal_table(spark, f"{SCHEMA}, rank int", rows[::-1]), slicing=slicing
    )
    linked = ranked.link(["timestamp", "value"], ["value"], keep_lowest="rank")

    def get_neighbour(index, site):
        return (
            ROWS[index]
            if 0 <= index < len(ROWS) and ROWS[index][0] == site
            else (None,) * 3
        )

    assert_rows(
        linked.rows.drop("rank"),
        [
            (*row, *get_neighbour(i - 1, row[0])[1:], get_neighbour(i + 1, row[0])[2])
            for i, row in enumerate(ROWS)
        ],
    )


def test_running_aggregates_in_both_directions(timeline):
    value = F.col("value")
    result = timeline.running(
        {"sum": total(value), "max": max_aggregate(value)},
        {"min": min_aggregate(value)},
    )

    def compute_expected(site, time):
        preceding = values(site, time.__gt__)
        following = values(site, time.__lt__)
        running_sum = sum(preceding) if preceding else None
        return running_sum, max(preceding, default=None), min(following, default=None)

    assert_rows(result.rows, [(*row, *compute_expected(*row[:2])) for row in ROWS])


@pytest.mark.parametrize("closed", ["left", "right"])
def test_trailing_windows(timeline, closed):
    duration = timedelta(minutes=14)
    result = temporal.with_trailing_aggregates(
        timeline, duration, {"sum": total(F.col("value"))}, closed
    )

    def compute_expected(site, time):
        open_bound = time if closed == "left" else time - duration
        window_values = values(
            site, lambda t: time - duration <= t <= time and t != open_bound
        )
        return sum(window_values) if window_values else None

    assert_rows(result.rows, [(*row, compute_expected(*row[:2])) for row in ROWS])


def test_large_value_does_not_cause_precision_loss_in_later_windows(spark):
    rows = [("A", at(0), 1e300), ("A", at(10), 1.0), ("A", at(20), 2.0)]
    timeline = Timeline.of(
        create_literal_table(spark, SCHEMA.replace("bigint", "double"), rows)
    )
    sums = temporal.with_trailing_aggregates(
        timeline, at(15) - at(0), {"sum": total(F.col("value"))}, "right"
    )
    assert_rows(sums.rows.select("sum"), [(1e300,), (1e300,), (3.0,)])


def test_as_of_join_uses_latest_state_and_breaks_ties_by_max_value(spark, timeline):
    states = [
        ("A", ROWS[9][1], 1),
        ("A", ROWS[9][1], 2),
        ("A", at(200), 0),
        ("Z", at(0), 7),
    ]
    changes = Timeline.of(
        create_literal_table(spark, SCHEMA, states), slicing=timeline.slicing
    )
    joined = temporal.as_of_join(timeline, changes, ["value"], "state")

    def compute_expected(site, time):
        return max(
            (s for s in states if s[0] == site and s[1] <= time), default=[None]
        )[-1]

    actual_df = joined.rows.select("site_id", "timestamp", "state.value")
    assert_rows(
        actual_df,
        [(site, time, compute_expected(site, time)) for site, time, _ in ROWS],
    )


def test_periods_have_inclusive_bounds_and_may_overlap(spark, timeline):
    periods = [
        ("A", ROWS[3][1], ROWS[40][1]),
        ("A", ROWS[40][1], ROWS[40][1]),
        ("A", ROWS[20][1], ROWS[50][1]),
        ("B", at(-9), at(-1)),
        ("Z", at(0), at(999)),
    ]
    periods_df = create_literal_table(
        spark, "site_id string, started_at timestamp, ended_at timestamp", periods
    )
    is_large = F.col("value") > 5

    def summarise_large_values(site, start, end):
        times = [
            t for s, t, v in ROWS if s == site and start <= t <= end and (v or 0) > 5
        ]
        return len(times), min(times, default=None)

    assert_rows(
        temporal.summarise_periods(
            timeline, periods_df, {"count": is_large}, {"first": is_large}
        ),
        [(*period, *summarise_large_values(*period)) for period in periods],
    )
    assert_rows(
        temporal.flag_events_in_periods(timeline, periods_df, "covered"),
        [
            (
                *row,
                any(
                    s == row[0] and start <= row[1] <= end for s, start, end in periods
                ),
            )
            for row in ROWS
        ],
    )


def create_skewed_df(spark, position):
    """Create a DataFrame of 30,000 rows, a third of which share one hot key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "busy").otherwise((row_id % 500).cast("string"))
    return spark.range(30_000).select(key.alias("key"), position.alias("position"))


def test_slice_size_stays_below_rows_per_task_for_bursty_data(spark, sliced):
    burst_with_outliers = F.when(F.col("id") < 30, F.col("id") * -(10**12)).otherwise(
        F.col("id")
    )
    timeline = Timeline.of(
        create_skewed_df(spark, burst_with_outliers), "key", "position"
    )
    max_slice_size = (
        timeline.labelled.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert timeline.slicing.busy_keys == {"busy"}
    assert not timeline.slicing.has_pile_up
    assert max_slice_size < 30_000 / 8 / 2


def test_detects_skew_from_duplicate_positions(spark, sliced):
    assert Slicing.measure(
        create_skewed_df(spark, F.lit(1)), "key", "position"
    ).has_pile_up


def test_low_volume_keys_are_not_sliced(spark):
    assert not Slicing.measure(create_skewed_df(spark, F.col("id")), "key", "position")
