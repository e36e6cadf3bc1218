"""Tests for the fast rounding function against Spark's built-in round."""

import math

import pytest
from pyspark.sql import functions as F

from penstock.functions.rounding import rounded
from penstock.sources.tables import create_literal_table


@pytest.mark.parametrize("places", [3, 4])
def test_rounding_matches_spark_exactly_including_signed_zero(spark, places):
    ties = [
        (start + n + 0.5) / 10**places for start in (0, 10**9 - 500) for n in range(999)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    extremes = [0.0, 5e-324, 1e-9, 1.6 - 1.2, 2.0**53, 1.7e308, math.inf, math.nan]
    edge_cases = [
        (sign * value,) for value in ties + near_ties + extremes for sign in (1, -1)
    ]
    random_df = spark.range(100_000).select(
        F.randn(0) * F.pow(10.0, F.col("id") % 16 - 5)
    )
    values_df = create_literal_table(
        spark, "value double", [*edge_cases, (None,)]
    ).union(random_df)
    actual, expected = (
        fn(F.col("value"), places).cast("string") for fn in (rounded, F.round)
    )
    assert values_df.where(~actual.eqNullSafe(expected)).collect() == []
