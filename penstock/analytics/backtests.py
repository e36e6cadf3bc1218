"""Backtests of the detection rules against synthetic faults and crew fault reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.analytics.pumps import expected_status
from penstock.functions.times import shift_timestamp
from penstock.operators.temporal import flag_events_in_periods, summarise_periods
from penstock.operators.timeline import Timeline, total
from penstock.plans.silver import (
    DEFAULT_THRESHOLDS,
    Limits,
    compare_with_previous,
    build_flag_columns,
)
from penstock.sources.tables import materialise

# Synthetic fault: metres added to consecutive readings, starting at each site's eleventh.
RAMP_M = (0.2, 0.45, 0.7, 0.95, 1.2)
RAMP_START = 10

# Assumed duration of a fault whose report was never closed.
OPEN_FAULT_DURATION = timedelta(hours=6)

# Candidate values for the threshold sweep.
RISE_LIMITS_M = (0.2, 0.3, 0.4, 0.5, 0.6)
HIGH_LIMITS_M = (1.8, 2.0, 2.2, 2.5)


def backtest_fault_ramp(
    silver: Timeline,
    ramp_m: Sequence[float] = RAMP_M,
    start_index: int = RAMP_START,
    thresholds: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Inject a fault ramp into each site's real readings and count the resulting flags.

    Sites with too few readings for the full ramp are excluded.
    """
    step = F.col("step")

    def is_on_ramp(index: Column) -> Column:
        return index.between(0, len(ramp_m) - 1)

    def apply_ramp(level_col: str, index: Column) -> Column:
        raised = F.round(
            F.col(level_col) + F.get(F.lit(list(ramp_m)), index.cast("int")), 2
        )
        return F.when(is_on_ramp(index), raised).otherwise(F.col(level_col))

    # The previous reading is at step - 1, so its level can be adjusted without another lag.
    injected = (
        silver.running({"earlier": total(F.lit(1))})
        .with_columns(step=F.coalesce("earlier", F.lit(0)) - start_index)
        .with_columns(
            level_m=apply_ramp("level_m", step),
            previous_level_m=apply_ramp("previous_level_m", step - 1),
        )
    )
    status = F.when(is_on_ramp(step), expected_status(F.col("level_m"), thresholds))
    simulated = injected.with_columns(pump_status=F.coalesce(status, "pump_status"))

    is_rise = F.col("rapid_rise_flag")
    sites = (
        compare_with_previous(simulated, thresholds)
        .rows.groupBy("site_id")
        .agg(
            F.min(F.when(step == 0, F.col("timestamp"))).alias("ramp_start"),
            F.count_if(is_on_ramp(step) & is_rise).alias("rapid_rises"),
            F.count_if(is_on_ramp(step) & F.col("possible_pump_failure_flag")).alias(
                "possible_failures"
            ),
            F.min(F.when(is_on_ramp(step) & is_rise, F.col("timestamp"))).alias(
                "first_rise_at"
            ),
            F.count_if(~is_on_ramp(step) & is_rise).alias("rises_elsewhere"),
            F.max(step).alias("last_step"),
        )
    )
    return sites.where(F.col("last_step") >= len(ramp_m) - 1).drop("last_step")


def get_valid_fault_periods(reports: DataFrame) -> DataFrame:
    """Return the distinct fault periods that have a site and ``started_at <= ended_at``."""
    ended_at = F.coalesce(
        "ended_at", shift_timestamp("started_at", OPEN_FAULT_DURATION)
    ).alias("ended_at")
    periods = reports.select(
        "report_id", "site_id", "fault_type", "started_at", ended_at
    )
    is_valid = F.col("site_id").isNotNull() & (F.col("started_at") <= F.col("ended_at"))
    return periods.where(is_valid).distinct()


def evaluate_fault_detection(silver: Timeline, reports: DataFrame) -> DataFrame:
    """Summarise the flags raised at the affected site during each reported fault."""
    is_failure = F.col("possible_pump_failure_flag")
    counts = {
        "readings": F.lit(True),
        "high_readings": F.col("high_level_flag"),
        "rapid_rises": F.col("rapid_rise_flag"),
        "possible_failures": is_failure,
    }
    periods = get_valid_fault_periods(reports)
    summary = summarise_periods(
        silver, periods, counts, {"first_detected_at": is_failure}
    )
    return summary.drop("started_at", "ended_at")


def sweep_thresholds(
    silver: DataFrame,
    reports: DataFrame,
    rise_limits_m: Sequence[float] = RISE_LIMITS_M,
    high_limits_m: Sequence[float] = HIGH_LIMITS_M,
) -> DataFrame:
    """Count the alarms raised and the pump failures detected or missed per threshold pair.

    Silver is scanned once, keeping the readings that alarm at the lowest thresholds. Each pair is
    evaluated as a column over those readings, which avoids duplicating rows per pair.
    """

    def build_alarm_flag(thresholds: Limits) -> Column:
        return build_flag_columns(thresholds)["possible_pump_failure_flag"]

    grid = {
        f"pair_{i}": Limits(*p)
        for i, p in enumerate(product(rise_limits_m, high_limits_m))
    }
    min_thresholds = Limits(min(rise_limits_m), min(high_limits_m))
    flagged = silver.where(build_alarm_flag(min_thresholds)).select(
        "site_id",
        "timestamp",
        *(
            build_alarm_flag(thresholds).alias(pair)
            for pair, thresholds in grid.items()
        ),
    )
    alarms = Timeline.of(materialise(flagged, "alarms"))
    failures = get_valid_fault_periods(reports).where(
        F.col("fault_type") == "pump_failure"
    )

    per_failure = summarise_periods(
        alarms, failures, {pair: F.col(pair) for pair in grid}
    )
    detections = per_failure.select(*((F.col(pair) > 0).alias(pair) for pair in grid))
    # One row per alarm and one per failure; ``confirmed`` is null only on the failure rows.
    outcomes = flag_events_in_periods(alarms, failures, "confirmed").unionByName(
        detections, allowMissingColumns=True
    )
    is_confirmed = F.col("confirmed")
    is_failure = is_confirmed.isNull()
    results = [
        F.struct(
            F.lit(float(thresholds.rise_m)).alias("rise_limit_m"),
            F.lit(float(thresholds.high_m)).alias("high_limit_m"),
            F.count_if(~is_failure & F.col(pair)).alias("alarms"),
            F.count_if(is_confirmed & F.col(pair)).alias("confirmed_alarms"),
            F.count_if(is_failure & F.col(pair)).alias("faults_caught"),
            F.count_if(is_failure & ~F.col(pair)).alias("faults_missed"),
        )
        for pair, thresholds in grid.items()
    ]
    return outcomes.agg(F.array(*results).alias("results")).select(F.inline("results"))
