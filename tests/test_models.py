"""Tests for the models, using held-out accuracy and exact reference results."""

from datetime import date

import numpy as np
import pytest

from penstock.models import clusters
from penstock.queries.inputs import load_silver
from penstock.queries.inputs_sql import clean_readings_sql
from penstock.sources.tables import create_literal_table
from tests.compare import assert_matches_sql


def roc_auc(predictions):
    """Return the probability that a positive outranks a negative, counting ties as half."""
    labelled = predictions.dropna(subset="label")
    is_positive = labelled["label"].astype(bool)
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    assert (
        min(num_positives, num_negatives) >= 10
        and predictions["score"].between(0, 1).all()
    )
    return (
        labelled["score"].rank()[is_positive].mean() - (num_positives + 1) / 2
    ) / num_negatives


HOURLY_MEDIANS = f"""
    SELECT site_id, hour(timestamp) AS hour, median(level_m) AS median FROM ({clean_readings_sql()}) GROUP BY ALL
"""


def test_hourly_medians_are_exact(spark, data_dir):
    medians_df = clusters.hourly_medians(load_silver(spark, data_dir).rows)
    assert_matches_sql(medians_df, HOURLY_MEDIANS, data_dir)


@pytest.mark.parametrize("shapes", [0, 2, 4])
def test_cluster_count_matches_distinct_profile_count(spark, shapes):
    peak_hours = [0] * 300 + list(range(shapes)) if shapes else []
    rows = [
        (str(site), np.eye(24)[hour].tolist()) for site, hour in enumerate(peak_hours)
    ]
    profiles_df = create_literal_table(
        spark, "site_id string, profile array<double>", rows
    )
    clustered_df = clusters.cluster_profiles(profiles_df)
    assert clustered_df.count() == len(rows)
    assert clustered_df.select("cluster").distinct().count() == shapes
