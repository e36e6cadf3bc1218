"""Test approximate nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from penstock.llm import queries
from penstock.llm.neighbours import Quantiser, build_index
from penstock.sources.tables import create_literal_table
from tests.compare import assert_rows, collect_rows, fetch_sql_rows
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall_at_5(result_df, vectors, query_ids):
    """Return recall@5, asserting that the scores match the exact cosine similarities."""
    similarities = normalise_vectors(vectors) @ normalise_vectors(vectors).T
    np.fill_diagonal(similarities, -2)
    rows = collect_rows(result_df, "query_id", "vec_id", "score")
    assert [row[2] for row in rows] == pytest.approx(
        [similarities[row[:2]] for row in rows], abs=1e-12
    )
    expected = {
        (query_id, int(vec_id))
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    assert len(rows) == len(expected)
    return len(expected & {row[:2] for row in rows}) / len(expected)


def test_estimates_are_unbiased_and_error_bounds_allow_pruning():
    vectors = normalise_vectors(np.random.default_rng(0).normal(0.3, 1, (4000, 48)))
    quantiser = Quantiser(vectors.mean(axis=0), min_bits=256, seed=1)
    codes = quantiser.encode(vectors[1:])
    estimate, error = quantiser.estimate(vectors[0], codes)
    exact = vectors[1:] @ vectors[0]
    assert codes["code"].nbytes == 3999 * 256 // 8
    assert abs((estimate - exact).mean()) < 0.005
    assert (np.abs(estimate - exact) <= 3 * error).mean() > 0.99
    assert (estimate + 3 * error >= np.sort(exact)[-5]).mean() < 0.1


def test_recall_on_embeddings_table(spark, medium_dir):
    ids, vectors = zip(
        *fetch_sql_rows(
            "SELECT vec_id, embedding FROM embeddings ORDER BY 1", medium_dir
        )
    )
    result_df = queries.nearest_embeddings(spark, medium_dir)
    assert recall_at_5(result_df, np.array(vectors), ids[::50]) >= 0.98


def test_recall_across_many_tiles_with_dense_cluster(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 20))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    vectors_df = create_literal_table(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = build_index(vectors_df).search(
        vectors_df.where("vec_id % 25 = 0"), tile_values=6000
    )
    assert recall_at_5(result_df, vectors, range(0, 1500, 25)) >= 0.98


def test_breaks_ties_by_vector_id(spark):
    vectors_df = create_literal_table(
        spark, SCHEMA, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(99, -1, -1)]
    )
    result_df = build_index(vectors_df).search(vectors_df.where("vec_id = 1"), k=3)
    assert_rows(result_df, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)])


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (2, [-1e-200, 0.0]),
        *[(3, [0.0, 2.0])] * 2,
    ]
    rows += [(3, [1.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = add_conflicting_columns(create_literal_table(spark, SCHEMA, rows))
    empty_df = create_literal_table(spark, SCHEMA)
    index = build_index(vectors_df)
    result_df = index.search(vectors_df.where("vec_id NOT IN (1, 2, 3)"))
    assert_rows(result_df, [(0, 1, 1, 0.6), (0, 2, 3, 0.0), (0, 3, 2, -1.0)])
    assert (
        index.search(empty_df).isEmpty()
        and build_index(empty_df).search(vectors_df).isEmpty()
    )
