"""Skew-aware window operations that never process an entire hot key in a single task.

``Window.partitionBy("site_id")`` sorts a site's entire history in a single task, and one
high-frequency logger can account for a third of all readings. A ``Timeline`` splits out the rows of
these hot keys once and runs their windows over slices (ranges of the order column). Each slice is
also aggregated to one summary row, and a window over the summaries carries values across slice
boundaries. All other keys use regular windows, and chained operations share one scan and one
shuffle of their rows. The partition count scales with the row count so that sorts do not spill.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from penstock.operators.dedupe import first_per_key
from penstock.operators.layout import repartition_by_row_count, with_join_hint
from penstock.operators.slicing import SLICE, Slicing, position
from penstock.sources.files import scratch_path
from penstock.sources.tables import materialise, overwrite


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged. A null result represents no rows."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values."""
    return MergeableAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def min_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum of the non-null values."""
    return MergeableAggregate(value, F.min, F.least)


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum of the non-null values."""
    return MergeableAggregate(value, F.max, F.greatest)


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[str], sort_fn: Callable
) -> WindowSpec:
    """Return a window over all rows that sort before the current row.

    To look ahead, reverse the sort order: Spark evaluates a growing frame incrementally, but
    recomputes a shrinking frame for every row.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*map(sort_fn, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Neither the key nor the order column may be null."""

    # Holds all rows until an operation moves the hot-key rows to ``busy`` and assigns their slices.
    ordinary: DataFrame
    busy: DataFrame | None
    key: str
    order: str
    slicing: Slicing
    uses_scratch: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str = "site_id",
        order: str = "timestamp",
        slicing: Slicing | None = None,
        *,
        uses_scratch: bool = True,
    ) -> Timeline:
        """Create a timeline. If no slicing is given, run a counting job to compute one.

        Disable ``uses_scratch`` for cached input in a long-running job, so that scratch files do
        not accumulate.
        """
        if slicing is None:
            slicing = Slicing.measure(df, key, order)
        return cls(df, None, key, order, slicing, uses_scratch)

    @property
    def rows(self) -> DataFrame:
        """All rows as a single DataFrame."""
        if self.busy is None:
            return self.ordinary
        return self.ordinary.unionByName(self.busy.drop(SLICE))

    @property
    def labelled(self) -> DataFrame:
        """All rows, with a slice number column if there are any hot keys."""
        return self.slicing.label(self.rows, self.key, self.order)

    def gathered(self) -> DataFrame:
        """Repartition the rows by key, and also by slice for hot keys."""
        partition_cols = [self.key, SLICE] if self.slicing else [self.key]
        return self.labelled.repartition(*partition_cols).drop(SLICE)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a row-wise transformation. Follow with ``resliced`` if it changes key or order."""
        hot_df = None if self.busy is None else func(self.busy)
        return replace(self, ordinary=func(self.ordinary), busy=hot_df)

    def where(self, condition: Column) -> Timeline:
        """Filter the rows by a condition."""
        return self.transform(lambda df: df.where(condition))

    def select(self, *columns: Column | str) -> Timeline:
        """Select the key, the order column and the given columns."""
        selected_cols = (self.key, self.order, *columns)
        hot_df = None if self.busy is None else self.busy.select(*selected_cols, SLICE)
        return replace(self, ordinary=self.ordinary.select(*selected_cols), busy=hot_df)

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns other than the key and the order column."""
        return self.transform(lambda df: df.withColumns(columns))

    def resliced(self, extra_slicing: Slicing = Slicing()) -> Timeline:
        """Split out hot-key rows and assign slices, merging in any extra keys and boundaries."""
        slicing = self.slicing | extra_slicing
        regular_df = self.ordinary
        hot_df = self.busy
        if not slicing:
            return replace(self, slicing=slicing)
        if hot_df is None or slicing.busy_keys != self.slicing.busy_keys:
            is_hot_key = slicing.is_busy(self.key)
            regular_df, new_hot_df = regular_df.where(~is_hot_key), regular_df.where(
                is_hot_key
            )
            new_hot_df = (
                materialise(new_hot_df, "busy-keys")
                if self.uses_scratch
                else new_hot_df
            )
            hot_df = (
                new_hot_df
                if hot_df is None
                else new_hot_df.unionByName(hot_df.drop(SLICE))
            )
        labelled_df = slicing.label(hot_df, self.key, self.order)
        return replace(self, ordinary=regular_df, busy=labelled_df, slicing=slicing)

    def union(self, other: Timeline) -> Timeline:
        """Union two timelines with the same key and order columns. Missing columns are null."""
        left = self.resliced(other.slicing)
        other = other.resliced(self.slicing)
        regular_df = left.ordinary.unionByName(other.ordinary, allowMissingColumns=True)
        if left.busy is None:
            return replace(left, ordinary=regular_df)
        hot_df = left.busy.unionByName(other.busy, allowMissingColumns=True)
        return replace(left, ordinary=regular_df, busy=hot_df)

    def link(
        self,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        *,
        keep_lowest: str | None = None,
    ) -> Timeline:
        """Add ``previous_<name>`` (lag) and ``next_<name>`` (lead) columns.

        Order values must be unique within a key. If they are not, pass a column as ``keep_lowest``
        to deduplicate in the same sort, keeping the row with the lowest value in that column.
        """
        offset_specs = [("previous", F.lag, name) for name in previous]
        offset_specs += [("next", F.lead, name) for name in following]

        def repartition_and_deduplicate(
            df: DataFrame, partition_cols: list[str]
        ) -> DataFrame:
            if not keep_lowest:
                return self._dealt(df, partition_cols)
            if SLICE in partition_cols and self.slicing.has_pile_up:
                # Slicing cannot split rows with equal order values, so deduplicate pre-shuffle.
                deduplicated_df = first_per_key(df, [self.key, self.order], keep_lowest)
                return self._dealt(deduplicated_df, partition_cols)
            df = self._dealt(df, partition_cols)
            window = Window.partitionBy(*partition_cols).orderBy(
                self.order, keep_lowest
            )
            is_duplicate = F.lag(self.order).over(window).eqNullSafe(F.col(self.order))
            return (
                df.withColumn("_copy", is_duplicate)
                .where(~F.col("_copy"))
                .drop("_copy")
            )

        timeline = self._parted()
        key_window = Window.partitionBy(self.key).orderBy(self.order)
        regular_df = repartition_and_deduplicate(
            timeline.ordinary, [self.key]
        ).withColumns(
            {
                f"{prefix}_{name}": offset_fn(name).over(key_window)
                for prefix, offset_fn, name in offset_specs
            }
        )
        if timeline.busy is None:
            return replace(timeline, ordinary=regular_df)

        partition_cols = [self.key, SLICE]
        if not offset_specs:
            return replace(
                timeline,
                ordinary=regular_df,
                busy=repartition_and_deduplicate(timeline.busy, partition_cols),
            )
        slice_window = Window.partitionBy(*partition_cols).orderBy(self.order)

        def get_adjacent_value(prefix: str, offset_fn: Callable, name: str) -> Column:
            is_in_slice = offset_fn(SLICE).over(slice_window).isNotNull()
            return F.when(is_in_slice, offset_fn(name).over(slice_window)).otherwise(
                F.col(f"_{prefix}")[name]
            )

        boundary_df = timeline._edge_rows(
            previous, following, keep_lowest or self.order
        )
        hot_df = repartition_and_deduplicate(timeline.busy, partition_cols).join(
            boundary_df, partition_cols, "left"
        )
        hot_df = hot_df.withColumns(
            {
                f"{prefix}_{name}": get_adjacent_value(prefix, offset_fn, name)
                for prefix, offset_fn, name in offset_specs
            }
        )
        return replace(
            timeline, ordinary=regular_df, busy=hot_df.drop("_previous", "_next")
        )

    def running(
        self,
        before: Mapping[str, MergeableAggregate] | None = None,
        after: Mapping[str, MergeableAggregate] | None = None,
        *,
        ties: Sequence[str] = (),
        within: Sequence[str] = (),
    ) -> Timeline:
        """Add running aggregates over the rows strictly before or after each row within its key.

        ``ties`` lists tie-breaker columns for rows with the same order value. ``within`` lists
        additional columns to partition the window by.
        """
        agg_specs = [(name, agg, F.asc) for name, agg in (before or {}).items()]
        agg_specs += [(name, agg, F.desc) for name, agg in (after or {}).items()]

        def with_running_aggregates(
            df: DataFrame, partition_cols: list[str]
        ) -> DataFrame:
            order_cols = [self.order, *ties]
            return df.withColumns(
                {
                    name: agg.aggregate(agg.value).over(
                        _preceding_rows_window(partition_cols, order_cols, sort_fn)
                    )
                    for name, agg, sort_fn in agg_specs
                }
            )

        timeline = self._parted()
        regular_df = with_running_aggregates(
            self._dealt(timeline.ordinary, [self.key]), [self.key, *within]
        )
        if timeline.busy is None:
            return replace(timeline, ordinary=regular_df)

        partition_cols = [self.key, SLICE, *within]
        summaries_df = timeline.busy.groupBy(*partition_cols).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs)
        )
        cross_slice_aggs = [
            agg.aggregate(F.col(name))
            .over(_preceding_rows_window([self.key, *within], [SLICE], sort_fn))
            .alias(name)
            for name, agg, sort_fn in agg_specs
        ]
        cross_slice_df = self._small(
            summaries_df.select(
                *partition_cols, F.struct(*cross_slice_aggs).alias("_beyond")
            )
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col("_beyond")[name])
            for name, agg, _ in agg_specs
        }
        hot_df = with_running_aggregates(
            self._dealt(timeline.busy, [self.key, SLICE]), partition_cols
        )
        hot_df = hot_df.join(cross_slice_df, partition_cols, "left").withColumns(
            merged_cols
        )
        return replace(timeline, ordinary=regular_df, busy=hot_df.drop("_beyond"))

    def _parted(self) -> Timeline:
        return self.resliced() if self.busy is None else self

    def _dealt(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        row_count = (
            self.slicing.busy_rows
            if SLICE in partition_cols
            else self.slicing.ordinary_rows
        )
        return repartition_by_row_count(df, row_count, *partition_cols)

    def _small(self, summaries_df: DataFrame) -> DataFrame:
        """Materialise and count the summaries so a broadcast join can preserve slice sort order."""
        if not self.uses_scratch:
            return summaries_df.hint("merge")
        write_result = overwrite(
            summaries_df, scratch_path(summaries_df.sparkSession, "slice-summaries")
        )
        return with_join_hint(write_result.rows, write_result.row_count)

    def _edge_rows(
        self, previous: Sequence[str], following: Sequence[str], tie_breaker: str
    ) -> DataFrame:
        """For each slice, return the previous slice's last row and the next slice's first row."""
        order_value = position(self.busy, self.order)
        first_last_df = self.busy.groupBy(self.key, SLICE).agg(
            F.min_by(
                F.struct(SLICE, *previous), F.struct(-order_value, tie_breaker)
            ).alias("_last"),
            F.min_by(
                F.struct(SLICE, *following), F.struct(order_value, tie_breaker)
            ).alias("_first"),
        )
        window = Window.partitionBy(self.key).orderBy(SLICE)
        boundary_cols = {
            "_previous": F.lag("_last").over(window),
            "_next": F.lead("_first").over(window),
        }
        return self._small(
            first_last_df.withColumns(boundary_cols).drop("_last", "_first")
        )
