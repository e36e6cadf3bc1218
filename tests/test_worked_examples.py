"""Test report boundary conditions on small synthetic datasets with hand-calculated results."""

import math
from datetime import date

import pytest

from penstock.analytics import (
    backtests,
    events,
    feeds,
    levels,
    pumps,
    reconciliation,
    sensors,
)
from penstock.operators.rules import apply_configured_rules
from penstock.plans import star
from penstock.plans.corrections import find_late_changes
from penstock.plans.silver import build_silver_timeline, parse_valid_readings
from penstock.schema import READING_FIELDS
from penstock.sources.tables import create_literal_table
from tests.compare import assert_rows
from tests.samples import DAY_MINUTES as DAY
from tests.samples import MIXED_MESSAGES, at, make_message, messages

SECOND = 1 / 60
RULE_SCHEMA = """rule_name string, target_column string, check_kind string,
    min_value double, max_value double, allowed_values array<string>"""


def build_silver(spark, **readings_by_site):
    """Build a silver timeline from per-site (minutes, level[, status]) tuples."""
    readings = [
        (site, reading)
        for site, site_readings in readings_by_site.items()
        for reading in site_readings
    ]
    rows = [
        make_message(seq, *reading, site=site)
        for seq, (site, reading) in enumerate(readings)
    ]
    return build_silver_timeline(messages(spark, *rows))


def build_logger_levels(spark, *readings):
    schema = """site_id string, timestamp timestamp, level_m double, flow_lps double,
        battery_v double"""
    rows = [("A", at(minutes), level, None, None) for minutes, level in readings]
    return feeds.get_valid_logger_levels(create_literal_table(spark, schema, rows))


def test_fault_ramp_starts_at_eleventh_reading_and_requires_fifteen_readings(spark):
    # With the ramp applied, the levels at indices 10 to 14 are 1.2, 1.6, 2.01, 2.26 and 2.7.
    base_levels = [1.0, 1.5, *[1.0] * 9, 1.15, 1.31, 1.31, 1.5, 2.0]
    readings = [(15 * n, level, "OFF") for n, level in enumerate(base_levels)]
    constant_readings = [(15 * n, 1.0) for n in range(15)]
    assert_rows(
        backtests.backtest_fault_ramp(
            build_silver(
                spark, A=readings, B=constant_readings, C=constant_readings[:14]
            )
        ),
        [("A", at(150), 2, 2, at(180), 1), ("B", at(150), 0, 0, None, 0)],
    )


def test_runtime_forward_fills_up_to_one_hour_and_splits_at_midnight(spark):
    readings = [
        (DAY - 30, 1, "AUTO"),
        (DAY - 20, 1),
        (DAY + 100, 1, "OFF"),
        (DAY + 110, 1),
    ]
    assert_rows(
        pumps.daily_runtime(build_silver(spark, A=readings, B=[(0, 1)])),
        [
            ("A", date(2026, 1, 1), 30.0, 20.0, 54.0, 1),
            ("A", date(2026, 1, 2), 50.0, 40.0, 90.0, 1),
        ],
    )


def test_resampling_forward_fills_until_reading_is_one_hour_old(spark):
    resampled_df = sensors.resample_readings(
        build_silver(spark, A=[(0, 1), (90, 2), (105 + SECOND, 3)])
    )
    levels_by_slot = {
        0: 1,
        15: 1,
        30: 1,
        45: 1,
        90: 2,
        105: 2,
        120: 3,
        135: 3,
        150: 3,
        165: 3,
    }
    expected = [
        (at(minutes), float(level)) for minutes, level in levels_by_slot.items()
    ]
    assert_rows(resampled_df.select("slot_time", "level_m"), expected)


def test_stuck_sensor_run_requires_four_readings_and_two_hours(spark):
    silver = build_silver(
        spark,
        A=[
            (0, 2),
            (10, 1.5),
            (20, "1.50"),
            (25, "ERR"),
            (30, "15e-1"),
            (130, 1.5),
            (140, 2),
        ],
        B=[(0, 1), (10, 1), (20, 1), (120 - SECOND, 1)],
        C=[(0, 1), (100, 1), (200, 1)],
    )
    assert_rows(sensors.stuck_sensor_runs(silver), [("A", at(10), at(130), 1.5, 4)])


def test_slot_is_start_inclusive_and_end_exclusive(spark):
    silver = build_silver(
        spark, A=[(15 - SECOND, 1), (30, 1), (60 - SECOND, 1), (70, -1), (105, 1)]
    )
    expected = [("A", at(15), at(30), 1), ("A", at(60), at(105), 3)]
    assert_rows(sensors.find_reading_gaps(silver.rows), expected)


def test_high_level_episode_allows_gaps_of_at_most_one_hour(spark):
    readings = [
        (0, 2.0),
        (10, 2.5),
        (70, 3.0, "OFF"),
        (130 + SECOND, 2.01),
        (140, 2.0),
        (150, 2.4),
    ]
    assert_rows(
        events.high_level_episodes(build_silver(spark, A=readings)),
        [
            ("A", at(10), at(70), 2, 3.0, 2, 1),
            ("A", at(130 + SECOND), at(130 + SECOND), 1, 2.01, 0, 0),
            ("A", at(150), at(150), 1, 2.4, 0, 0),
        ],
    )


def test_site_limits_take_effect_at_valid_from_and_missing_values_use_defaults(spark):
    schema = """limit_id bigint, site_id string, valid_from timestamp,
        rise_limit_m double, high_limit_m double"""
    limits = [
        (2, "A", at(15), 0.1, 1.1),
        (1, "A", at(15), 9.0, 9.0),
        (3, "A", at(30), math.nan, None),
    ]
    silver = build_silver(spark, A=[(0, 1.0), (15, 1.2), (30, 1.6)])
    assert_rows(
        events.flag_with_site_limits(
            silver, create_literal_table(spark, schema, limits)
        ).drop("site_id"),
        [
            (at(0), 1.0, None, 0.4, 2.0, False, False, False),
            (at(15), 1.2, 0.2, 0.1, 1.1, True, True, True),
            (at(30), 1.6, 0.4, 0.4, 2.0, False, False, False),
        ],
    )


def test_threshold_sweep_counts_alarms_once_and_reports_separately(spark):
    schema = """report_id bigint, site_id string, started_at timestamp, ended_at timestamp,
        fault_type string"""
    reports = [
        *[(1, "A", at(0), at(15), "pump_failure")] * 2,
        (2, "A", at(0), at(15), "pump_failure"),
        (3, "A", at(40), None, "pump_failure"),
        (4, "A", at(0), at(999), "blockage"),
        (5, "A", at(15), at(14), "pump_failure"),
    ]
    silver_df = build_silver(
        spark, A=[(0, 1.6), (15, 2.1), (400, 2.5), (401, 3.2)]
    ).rows
    rise_limits, high_limits = (0.3, 0.4), (2.0, 2.1)
    reports_df = create_literal_table(spark, schema, reports)
    assert_rows(
        backtests.sweep_thresholds(silver_df, reports_df, rise_limits, high_limits),
        [
            (0.3, 2.0, 3, 2, 3, 0),
            (0.3, 2.1, 2, 1, 1, 2),
            (0.4, 2.0, 2, 1, 2, 1),
            (0.4, 2.1, 1, 0, 0, 3),
        ],
    )


def test_rollup_distinguishes_null_area_from_subtotal(spark):
    silver = build_silver(
        spark, A=[(0, 1), (15, 1.5), (30, 2.5), (DAY, 2.5)], B=[(0, 1)]
    )
    schema = "site_id string, operating_area string, asset_type string"
    sites_df = create_literal_table(
        spark, schema, [("A", None, "pump"), ("B", "north", "tank")]
    )
    assert_rows(
        star.rollup_events(
            star.count_events_by_site_day(star.fact_readings(silver.rows)), sites_df
        ),
        [
            (0, None, None, None, 5, 2, 1, 1, 1),
            (1, None, None, None, 4, 1, 1, 1, 1),
            (2, None, "pump", None, 4, 1, 1, 1, 1),
            (3, None, "pump", 20260101, 3, 1, 0, 1, 1),
            (3, None, "pump", 20260102, 1, 1, 1, 0, 0),
            (1, "north", None, None, 1, 1, 0, 0, 0),
            (2, "north", "tank", None, 1, 1, 0, 0, 0),
            (3, "north", "tank", 20260101, 1, 1, 0, 0, 0),
        ],
    )


def test_row_received_at_cutoff_is_late(spark):
    early = [
        make_message(1, 0, 1.0),
        make_message(2, 30, 2.2),
        make_message(3, 45, 2.3),
    ]
    late = [
        make_message(4, 15, 2.0, delay=45),
        make_message(5, 45, 9, delay=30),
        make_message(6, 60, 9),
    ]
    assert_rows(
        find_late_changes(messages(spark, *early, *late), at(60)),
        [
            ("A", at(15), "added", None, 1.0, None, True, None, False),
            ("A", at(30), "changed", 1.2, 0.2, True, False, True, False),
        ],
    )


def test_reconciliation_reports_each_mismatch_type_between_quality_gate_and_silver(
    spark,
):
    raw_df = messages(
        spark, *MIXED_MESSAGES, make_message(15, 0, status="on", site="NA")
    )
    assert_rows(
        reconciliation.gate_silver_differences(raw_df),
        [
            (3, "A", at(30), "silver", "invalid_pump_status"),
            (5, "A", at(45), "silver", "duplicate_reading"),
            (7, "A", at(420), "gate", "invalid_pressure"),
            (15, "NA", at(0), "silver", "missing_site_id"),
        ],
    )


def test_configured_rules_handle_boundary_values(spark):
    rules = [
        ("site", "site_id", "required", None, None, None),
        ("Level", "level_m", "range", 0.0, 2.0, None),
        ("numeric", "level_m", "range", math.nan, None, None),
        ("status", "pump_status", "one_of", None, None, ["ON", None]),
        ("other kind", "site_id", "unique", None, None, None),
        ("other column", "seq", "one_of", None, None, None),
    ]
    raw_df = messages(
        spark,
        make_message(1, 0, " 2e0 ", site=" "),
        make_message(2, 0, 0, "on", site=""),
        make_message(3, 0, 2.01, None),
        make_message(4, 0, "NaN", site=None),
    )
    assert_rows(
        apply_configured_rules(
            raw_df,
            create_literal_table(spark, RULE_SCHEMA, rules),
            "seq",
            READING_FIELDS,
        ),
        [
            (1, True, []),
            (2, False, ["site", "status"]),
            (3, False, ["Level", "status"]),
            (4, False, ["Level", "numeric", "site"]),
        ],
    )


@pytest.mark.parametrize("count", [0, 25_000])
def test_configured_rules_support_empty_and_large_rule_sets(spark, count):
    rules = [
        (f"{n:05}", "level_m", "range", None, float(n), None) for n in range(count)
    ]
    raw_df = messages(spark, make_message(1, 0, 20_000))
    rules_df = create_literal_table(spark, RULE_SCHEMA, rules)
    [result] = apply_configured_rules(raw_df, rules_df, "seq", READING_FIELDS).collect()
    assert result.failed_rules == [rule[0] for rule in rules[:20_000]]


def test_feed_latency_treats_two_hour_delay_as_on_time(spark):
    delays = [-SECOND, 0, 120, 120 + SECOND]
    raw_df = messages(
        spark, *(make_message(seq, 60, delay=delay) for seq, delay in enumerate(delays))
    )
    latency_df = feeds.feed_latency(parse_valid_readings(raw_df))
    assert_rows(latency_df, [(date(2026, 1, 1), "north", 1, 2, 1, 60.0)])


def test_logger_offsets_match_readings_at_most_one_slot_earlier(spark):
    logger_levels = build_logger_levels(
        spark, (-1, 9.0), (0, 1.5), (0, 1.5), (15, 0.75), (16, 9.0), (30, -999.0)
    )
    offsets_df = feeds.logger_offsets(
        build_silver(spark, A=[(0, 1.0), (30, 2.0)]), logger_levels
    )
    assert_rows(offsets_df, [("A", 4, 2, 0.125, 0.375)])


def test_logger_gap_coverage_excludes_reading_at_gap_end(spark):
    gaps_df = sensors.find_reading_gaps(
        build_silver(spark, A=[(0, 1), (45, 1), (90, 1)]).rows
    )
    assert_rows(
        feeds.logger_gap_coverage(
            gaps_df,
            build_logger_levels(spark, (14, 1.0), (15, 1.0), (44, 1.0), (90, 1.0)),
        ),
        [("A", at(15), at(45), 2, 2, at(15)), ("A", at(60), at(90), 2, 0, None)],
    )


def test_outlier_removal_stops_on_convergence(spark, monkeypatch):
    histogram_sizes = []
    original_moments = levels._moments

    def spy_on_moments(histogram):
        histogram_sizes.append(histogram.count())
        return original_moments(histogram)

    monkeypatch.setattr(levels, "_moments", spy_on_moments)
    silver = build_silver(
        spark, A=list(enumerate([0.1] * 20 + [5, 1e12])), B=[(0, 1), (1, 3)]
    )
    expected = [("A", 22, 20, 0.1, 0.0, 2), ("B", 2, 2, 2.0, 1.0, 0)]
    assert_rows(levels.compute_baseline_levels(silver.rows), expected)
    assert histogram_sizes == [5, 2, 1]
