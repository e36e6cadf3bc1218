"""Tests for spatial searches and connected components against brute-force results."""

import numpy as np
from pyspark.sql import functions as F

from penstock.operators.components import connected_components
from penstock.operators.proximity import group_by_proximity, find_nearest_within_radius
from penstock.sources.tables import create_literal_table
from tests.compare import assert_rows

POINT_CLUSTERS = [
    # Latitude, longitude, maximum offset in degrees, number of points.
    (52.0, -1.0, 0.0, 80),
    (52.0, -1.0, 0.00002, 300),
    (52.00093, -1.0, 0.00002, 300),
    (52.00190, -1.0, 0.00002, 100),
    (0.0, 180.0, 0.004, 60),
    (-89.999, 0.0, 0.001, 10),
    (52.0, -1.0, 0.3, 150),
]


def generate_points(seed):
    rng = np.random.default_rng(seed)
    points = np.vstack(
        [c[:2] + rng.uniform(-c[2], c[2], (c[3], 2)) for c in POINT_CLUSTERS]
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return rng.permutation(points)


def create_points_df(spark, id_col, points):
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    return create_literal_table(
        spark, f"{id_col} bigint, latitude double, longitude double", rows
    )


def haversine_km(a, b):
    hav = np.sin(np.radians(b[None] - a[:, None]) / 2) ** 2
    cosines = np.outer(np.cos(np.radians(a[:, 0])), np.cos(np.radians(b[:, 0])))
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.minimum(hav[..., 0] + cosines * hav[..., 1], 1)))
    )


def test_nearest_neighbour_is_exact_in_and_around_dense_clusters(spark):
    probes = generate_points(1)
    targets = generate_points(2)
    nearest_df = find_nearest_within_radius(
        create_points_df(spark, "p", probes),
        "p",
        create_points_df(spark, "t", targets),
        "t",
        3,
    )
    expected = [
        (probe_id, int(distances.argmin()), float(distances.min()))
        for probe_id, distances in enumerate(haversine_km(probes, targets))
        if distances.min() <= 3
    ]
    assert 0 < len(expected) < len(probes)
    assert_rows(nearest_df, expected)


def test_proximity_groups_are_exact_for_clusters_near_distance_threshold(spark):
    points = generate_points(3)
    adjacency, labels = haversine_km(points, points) <= 0.1, np.arange(len(points))
    while (
        (new_labels := np.where(adjacency, labels, len(points)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    sizes = np.bincount(labels)
    expected = [
        (point_id, int(label), int(sizes[label]))
        for point_id, label in enumerate(labels)
    ]
    assert {680, 100} < set(sizes)
    assert_rows(
        group_by_proximity(create_points_df(spark, "id", points), "id", 0.1), expected
    )


def test_connected_components_of_permuted_chain_and_star(spark):
    chain = np.random.default_rng(4).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    edges_df = create_literal_table(spark, "a bigint, b bigint", edges)
    components_df = connected_components(edges_df, F.col("a"), F.col("b"))
    expected = [(node, 0) for node in chain] + [
        (node, 500) for node in (999, *range(500, 600))
    ]
    assert_rows(components_df, expected)
