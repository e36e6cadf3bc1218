"""Sliding windows, runs, as-of joins and interval joins on timelines.

The joins avoid pairwise comparisons. Both sides are unioned into one sorted timeline and a running
aggregate propagates values between them, so the work is linear however many rows share a key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.functions.times import floor_to, to_micros, shift_timestamp
from penstock.operators.timeline import (
    MergeableAggregate,
    Timeline,
    max_aggregate,
    min_aggregate,
    total,
)

# Sort order for rows with the same timestamp, which makes both period boundaries inclusive.
_PERIOD_START, _EVENT, _PERIOD_END = -1, 0, 1


def label_runs(timeline: Timeline, is_run_start: Column, output_col: str) -> Timeline:
    """Label each row with its run's start position. Runs begin where ``is_run_start`` is true."""
    run_start = F.when(is_run_start, F.col(timeline.order))
    filled = timeline.running({output_col: max_aggregate(run_start)})
    return filled.with_columns(**{output_col: F.coalesce(run_start, F.col(output_col))})


def with_trailing_aggregates(
    timeline: Timeline,
    span: timedelta,
    aggs: Mapping[str, MergeableAggregate],
    closed: Literal["left", "right"],
) -> Timeline:
    """Aggregate over ``[t - span, t)`` if closed on the left, else over ``(t - span, t]``.

    Spark's range frames recompute the whole frame for every row, which is quadratic in the
    reporting rate. This splits time into blocks of length ``span``, as in the van Herk and
    Gil-Werman filters: a window is the head of its own block plus the tail of the previous one.
    Every row is duplicated one span later, so that tail consists of the copies that follow the row.
    """
    key = timeline.key
    order = timeline.order
    slicing = timeline.slicing
    is_copy = F.col("_echo")
    shifted_time = F.when(is_copy, shift_timestamp(order, span)).otherwise(F.col(order))
    duplicated = (
        timeline.transform(
            lambda df: df.withColumn("_echo", F.explode(F.lit([False, True])))
        )
        .transform(lambda df: df.withColumn(order, shifted_time))
        .with_columns(
            _block=floor_to(order, span), _tie=is_copy if closed == "left" else ~is_copy
        )
    )
    heads = {
        f"_head_{n}": a._replace(value=F.when(~is_copy, a.value))
        for n, a in aggs.items()
    }
    tails = {
        f"_tail_{n}": a._replace(value=F.when(is_copy, a.value))
        for n, a in aggs.items()
    }
    blocks = duplicated.resliced(slicing.shifted(to_micros(span)))
    partials = blocks.running(heads, tails, ties=["_tie"], within=["_block"]).where(
        ~is_copy
    )

    def merge_partials(name: str, agg: MergeableAggregate) -> Column:
        preceding = agg.merge(F.col(f"_head_{name}"), F.col(f"_tail_{name}"))
        return (
            preceding if closed == "left" else agg.merge(preceding, agg.value)
        ).alias(name)

    value_cols = [name for name in timeline.rows.columns if name not in (key, order)]
    return partials.select(
        *value_cols, *(merge_partials(name, agg) for name, agg in aggs.items())
    )


def as_of_join(
    events: Timeline, states: Timeline, columns: Sequence[str], name: str
) -> Timeline:
    """Join each event to the latest state for its key at or before it, as a struct or null.

    The struct contains ``since`` (the state's position) followed by ``columns``. Ties between
    states at the same position are broken by taking the greatest by those columns.
    """
    state = F.struct(F.col(states.order).alias("since"), *columns).alias("_state")
    states = states.select(state)
    if states.slicing.has_pile_up:
        # States at the same position cannot be split across slices, so deduplicate pre-shuffle.
        deduped = states.rows.groupBy(states.key, states.order).agg(
            F.max("_state").alias("_state")
        )
        states = Timeline.of(deduped, states.key, states.order, states.slicing)
    merged = events.union(states).with_columns(_is_event=F.col("_state").isNull())
    filled = merged.running({name: max_aggregate(F.col("_state"))}, ties=["_is_event"])
    value_cols = [
        col for col in events.rows.columns if col not in (events.key, events.order)
    ]
    return filled.where(F.col("_is_event")).select(*value_cols, name)


def _period_boundaries(events: Timeline, periods: DataFrame) -> DataFrame:
    """Explode each ``_period`` into one row for ``started_at`` and one for ``ended_at``."""
    bounds = [
        F.struct(F.col(column).alias(events.order), F.lit(role).alias("_role"))
        for column, role in (("started_at", _PERIOD_START), ("ended_at", _PERIOD_END))
    ]
    return periods.select(
        events.key, F.struct("*").alias("_period"), F.inline(F.array(*bounds))
    )


def _with_boundary_markers(events: Timeline, bounds: DataFrame) -> Timeline:
    """Union the events with one marker per key, timestamp and role, counting its ``_periods``."""
    markers = bounds.groupBy(events.key, events.order, "_role").agg(
        F.count("*").alias("_periods")
    )
    tagged_events = events.with_columns(_role=F.lit(_EVENT))
    return tagged_events.union(Timeline.of(markers, events.key, events.order))


def summarise_periods(
    events: Timeline,
    periods: DataFrame,
    counts: Mapping[str, Column],
    first_times: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate the events for each period's key from ``started_at`` to ``ended_at``, inclusive.

    ``counts`` maps output columns to conditions to count or integers to sum. ``first_times`` maps
    output columns to conditions whose earliest matching event time is returned. Periods may
    overlap, but must not contain duplicate rows.
    """
    first_times = first_times or {}
    conditions = {**counts, **first_times}
    indicators = events.select(
        *(cond.alias(f"_is_{name}") for name, cond in conditions.items())
    )
    role = F.col("_role")
    ts = F.col(events.order)
    bounds = _period_boundaries(events, periods)
    markers = _with_boundary_markers(indicators, bounds).running(
        before={name: total(F.col(f"_is_{name}").cast("bigint")) for name in counts},
        after={
            name: min_aggregate(F.when(F.col(f"_is_{name}"), ts))
            for name in first_times
        },
        ties=["_role"],
    )
    bounds = bounds.join(
        markers.rows.where(role != _EVENT), [events.key, events.order, "_role"]
    )
    # The role also acts as a sign: the running count at the end minus the count before the start.
    count_aggs = [
        F.sum(role * F.coalesce(name, F.lit(0))).alias(name) for name in counts
    ]
    time_aggs = [
        F.min(F.when(F.col(name) <= F.col("_period.ended_at"), F.col(name))).alias(name)
        for name in first_times
    ]
    return (
        bounds.groupBy("_period")
        .agg(*count_aggs, *time_aggs)
        .select("_period.*", *conditions)
    )


def flag_events_in_periods(
    events: Timeline, periods: DataFrame, flag_col: str
) -> DataFrame:
    """Flag events that fall within at least one period for their key, boundaries included."""
    role = F.col("_role")
    marked = _with_boundary_markers(events, _period_boundaries(events, periods))
    counts = marked.running({"_open": total(-role * F.col("_periods"))}, ties=["_role"])
    in_period = F.coalesce("_open", F.lit(0)) > 0
    return counts.rows.where(role == _EVENT).select(
        *events.rows.columns, in_period.alias(flag_col)
    )
