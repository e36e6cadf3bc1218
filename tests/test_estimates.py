"""Tests comparing approximate aggregates and iterative statistics with exact results."""

from bisect import bisect_left, bisect_right

import numpy as np

from penstock.queries import assets, bronze
from penstock.queries.inputs_sql import TYPED_MESSAGES, clean_readings_sql
from tests.compare import assert_rows, collect_rows, fetch_sql_rows


def fetch_sorted_levels(data_dir):
    query = f"SELECT site_id, list(level_m ORDER BY level_m) FROM ({clean_readings_sql()}) GROUP BY ALL"
    return dict(fetch_sql_rows(query, data_dir))


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, medium_dir
):
    levels = fetch_sorted_levels(medium_dir)
    quantiles_df = assets.approx_level_quantiles(spark, medium_dir)
    assert dict(collect_rows(quantiles_df, "site_id", "readings")) == {
        s: len(v) for s, v in levels.items()
    }
    for site, count, *estimates in collect_rows(quantiles_df):
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect_left(levels[site], estimate) + 1
            max_rank = bisect_right(levels[site], estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_distinct_site_counts_are_within_five_percent(spark, medium_dir):
    query = f"""
        SELECT ['feed_day', 'feed', NULL, 'all'][grouping(source_system, day) + 1],
            source_system, day, count(*), count(DISTINCT site_id)
        FROM (SELECT *, received_at::DATE AS day FROM ({TYPED_MESSAGES}) WHERE site_id IS NOT NULL)
        GROUP BY ROLLUP (source_system, day)
    """
    exact = {row[:4]: row[4] for row in fetch_sql_rows(query, medium_dir)}
    approx = {
        row[:4]: row[4]
        for row in collect_rows(bronze.approx_reporting_sites(spark, medium_dir))
    }
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - count) <= max(2, 0.05 * count) for key, count in exact.items()
    )


def test_normal_levels_match_numpy_sigma_clipping(spark, data_dir):
    def compute_sigma_clipped_stats(levels):
        inliers, iterations = np.array(levels), 0
        while (
            iterations < 10
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        return (
            len(levels),
            len(inliers),
            float(inliers.mean()),
            float(inliers.std()),
            iterations,
        )

    expected = [
        (site, *compute_sigma_clipped_stats(levels))
        for site, levels in fetch_sorted_levels(data_dir).items()
    ]
    assert max(row[-1] for row in expected) > 1
    assert_rows(assets.site_normal_levels(spark, data_dir), expected)
