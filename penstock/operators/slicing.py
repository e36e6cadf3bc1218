"""Skew handling: detect hot keys that are too large for one task and choose their split points."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from penstock.operators.layout import compute_partition_count
from penstock.session import get_shuffle_partitions

SLICE = "_slice"

# A key with up to this many rows is never split: one task sorts it in a fraction of a second.
HOT_KEY_ROWS_SETTING = "spark.penstock.minBusyKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Keep slices well below the hot key threshold, because several may hash to the same partition.
_SLICES_PER_LIMIT = 4
_SAMPLES_PER_SLICE = 25
_SAMPLES_PER_RANGE = 100


def position(df: DataFrame, order_col: str) -> Column:
    """Return the order column as a number, converting timestamps to epoch microseconds."""
    is_timestamp = isinstance(df.schema[order_col].dataType, TimestampType)
    return F.unix_micros(order_col) if is_timestamp else F.col(order_col)


def partition_by_range(df: DataFrame, order_col: str) -> DataFrame:
    """Range-partition by a column in ascending order, with nulls first and equal values together.

    Spark's range partitioner uses a fixed partition count and reads every column when sampling.
    For large inputs ordered by a timestamp or integer, this scales the partition count with the
    row count and samples only the order column.
    """
    is_supported_type = isinstance(
        df.schema[order_col].dataType, (IntegralType, TimestampType)
    )
    row_count = df.count() if is_supported_type else 0
    num_partitions = compute_partition_count(df.sparkSession, row_count)
    if num_partitions is None:
        return df.repartitionByRange(order_col)
    position_df = df.withColumn(
        "_at", F.coalesce(position(df, order_col), F.lit(-(2.0**63)))
    )
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_partitions / row_count)
    sample = (
        position_df.select("_at")
        .sample(fraction=fraction, seed=0)
        .toArrow()["_at"]
        .to_numpy()
    )
    bounds = np.unique(
        np.quantile(sample, np.arange(1, num_partitions) / num_partitions)
    ).tolist()
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_at", outputCol=SLICE
    )
    bucketed = bucketizer.transform(position_df).drop("_at")
    return bucketed.repartitionById(len(bounds) + 1, F.col(SLICE).cast("int")).drop(
        SLICE
    )


@dataclass(frozen=True)
class Slicing:
    """Hot keys and the split points that divide them into contiguous slices.

    Slicing only affects how work is distributed, never the results, so one computed from raw
    rows can be reused for the cleaned rows.
    """

    busy_keys: frozenset = frozenset()
    cuts: frozenset[float] = frozenset()
    # True if too many rows share one position, where no split point can separate them.
    has_pile_up: bool = False
    # Row counts for non-hot and hot keys, which determine the number of tasks.
    ordinary_rows: int = 0
    busy_rows: int = 0

    @classmethod
    def measure(cls, df: DataFrame, key_col: str, order_col: str) -> Slicing:
        """Count rows per key and choose split points at quantiles of the hot keys' positions.

        A key is hot if it has more than half the average rows per task. Data collected to the
        driver is thus bounded by the task count, not the input size: at most two keys and about
        200 sampled positions per task. If there are no hot keys, only ``key_col`` is read.
        """
        spark = df.sparkSession
        min_hot_rows = int(
            spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        max_hot_keys = 2 * get_shuffle_partitions(spark)
        # The rollup returns its grand total under the null key.
        counts = df.where(F.col(key_col).isNotNull()).rollup(key_col).count()
        is_candidate_or_total = (F.col("count") > min_hot_rows) | F.col(
            key_col
        ).isNull()
        top_keys = counts.where(is_candidate_or_total).orderBy(F.desc("count"))
        sizes = dict(top_keys.limit(max_hot_keys + 1).collect())
        row_count = sizes.get(None, 0)
        may_be_truncated = len(sizes) > max_hot_keys
        if (
            scaled_max := 2 * (compute_partition_count(spark, row_count) or 0)
        ) > max_hot_keys:
            max_hot_keys = scaled_max
            sizes = (
                dict(top_keys.limit(max_hot_keys + 1).collect())
                if may_be_truncated
                else sizes
            )
        threshold = max(min_hot_rows, sizes.pop(None, 0) / max_hot_keys)
        hot_keys = [key for key, size in sizes.items() if size > threshold]
        if not hot_keys:
            return cls(ordinary_rows=row_count)

        slice_rows = math.ceil(threshold / _SLICES_PER_LIMIT)
        step = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = df.where(F.col(key_col).isin(hot_keys)).sample(
            fraction=step / slice_rows, seed=0
        )
        table = (
            sample.select(position(df, order_col).cast("double").alias("at"))
            .dropna()
            .toArrow()
        )
        positions = np.sort(table["at"].to_numpy())
        if not positions.size:
            return cls(ordinary_rows=row_count)
        hot_row_count = sum(sizes[key] for key in hot_keys)
        return cls(
            busy_keys=frozenset(hot_keys),
            cuts=frozenset(positions[::step].tolist()),
            has_pile_up=bool((positions[step:] == positions[:-step]).any()),
            ordinary_rows=row_count - hot_row_count,
            busy_rows=hot_row_count,
        )

    def __bool__(self) -> bool:
        return bool(self.busy_keys)

    def __or__(self, other: Slicing) -> Slicing:
        """Merge two slicings into one that handles the skew of both inputs."""
        return Slicing(
            self.busy_keys | other.busy_keys,
            self.cuts | other.cuts,
            self.has_pile_up or other.has_pile_up,
            max(self.ordinary_rows, other.ordinary_rows),
            max(self.busy_rows, other.busy_rows),
        )

    def shifted(self, offset: float) -> Slicing:
        """Return a copy with every split point shifted by ``offset``."""
        return replace(self, cuts=frozenset(split + offset for split in self.cuts))

    def is_busy(self, key_col: str) -> Column:
        """Return a condition that is true for rows with a hot key."""
        return F.col(key_col).isin(sorted(self.busy_keys))

    def label(self, df: DataFrame, key_col: str, order_col: str) -> DataFrame:
        """Add the slice id, which increases with position for hot keys and is 0 for other keys."""
        if not self:
            return df
        splits = [-math.inf, *sorted(self.cuts), math.inf]
        binner = Bucketizer(
            splits=splits, inputCol="_at", outputCol=SLICE, handleInvalid="keep"
        )
        position_df = df.drop(SLICE).withColumn(
            "_at", position(df, order_col).cast("double")
        )
        slice_id = F.when(self.is_busy(key_col), F.col(SLICE).cast("int")).otherwise(0)
        return binner.transform(position_df).withColumn(SLICE, slice_id).drop("_at")
