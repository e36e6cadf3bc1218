"""Baseline level statistics per site, used to set alarm thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.operators.layout import with_join_hint
from penstock.sources.files import scratch_path
from penstock.sources.tables import materialise, overwrite

PERCENTILES = (5, 50, 95, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Differences below this are treated as floating-point error rather than spread or outliers.
_TOLERANCE_M = 1e-9


def level_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate level percentiles per site using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("level_m", fractions, _QUANTILE_ACCURACY)
    return silver.groupBy("site_id").agg(
        F.count("*").alias("readings"),
        *(
            estimates[i].alias(f"p{percentile:02}_m")
            for i, percentile in enumerate(percentiles)
        ),
    )


def _moments(histogram: DataFrame) -> DataFrame:
    """Compute the count, range, mean and standard deviation per site.

    The standard deviation uses a second pass for numerical stability.
    """
    level, count = F.col("level_m"), F.col("count")
    # Clamp the mean to [min, max], since rounding can push it outside when all levels are equal.
    mean = F.sum(level * count) / F.sum(count)
    first_pass = histogram.groupBy("site_id").agg(
        F.sum(count).alias("kept_readings"),
        F.min(level).alias("low"),
        F.max(level).alias("high"),
        F.least(F.greatest(mean, F.min(level)), F.max(level)).alias("mean"),
    )
    variance = F.sum(count * (level - F.col("mean")) ** 2) / F.sum(count)
    joined = histogram.join(first_pass, "site_id")
    return joined.groupBy(first_pass.columns).agg(F.sqrt(variance).alias("spread"))


def compute_baseline_levels(
    silver: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each site's mean level and standard deviation with iterative sigma clipping.

    The readings are aggregated once into counts per site and level. A site's minimum and maximum
    show whether it still has outliers, so each iteration only processes the sites that do, and
    the loop stops as soon as all sites have converged.
    """

    def is_outlier(level_col: str) -> Column:
        return (
            F.abs(F.col(level_col) - F.col("mean"))
            > num_stddevs * F.col("spread") + _TOLERANCE_M
        )

    histogram = materialise(
        silver.groupBy("site_id", "level_m").count(), "level-counts"
    )
    has_outlier = is_outlier("low") | is_outlier("high")
    is_inlier = F.col("level_m").between(F.col("low"), F.col("high")) & ~is_outlier(
        "level_m"
    )
    inliers, final_stats = histogram, []
    for iteration in range(max_iterations + 1):
        needs_clipping = has_outlier & F.lit(iteration < max_iterations)
        path = scratch_path(silver.sparkSession, "level-moments")
        site_stats, _, metrics = overwrite(
            _moments(inliers), path, {"sites": F.count_if(needs_clipping)}
        )
        final_stats.append(
            site_stats.where(~needs_clipping).withColumn("rounds", F.lit(iteration))
        )
        if not metrics["sites"]:
            break
        joined = histogram.join(
            with_join_hint(site_stats.where(needs_clipping), metrics["sites"]),
            "site_id",
        )
        inliers = joined.where(is_inlier).select(histogram.columns)

    stddev = F.when(F.col("spread") < _TOLERANCE_M, 0.0).otherwise(F.col("spread"))
    totals = histogram.groupBy("site_id").agg(F.sum("count").alias("readings"))
    return totals.join(reduce(DataFrame.union, final_stats), "site_id").select(
        "site_id",
        "readings",
        "kept_readings",
        F.col("mean").alias("normal_level_m"),
        stddev.alias("spread_m"),
        "rounds",
    )
