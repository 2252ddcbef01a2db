"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from tarnhouse.llm.forest import Forest
from tarnhouse.llm.neighbours import (
    SearchConfig,
    find_nearest_neighbours,
    query_nearest_neighbours,
)
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import get_data_folder, fetch_sql_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_clustered_vectors(count, spread):
    rng = np.random.default_rng(1)
    return rng.normal(size=(60, 24))[
        rng.integers(60, size=count)
    ] + spread * rng.normal(size=(count, 24))


def assert_recall(result, matrix, query_ids):
    """Assert that each query has five ranked results with exact cosine scores, and overall recall@5 is at least 90%."""
    similarities = normalize_rows(matrix) @ normalize_rows(matrix).T - 9 * np.eye(
        len(matrix)
    )
    hits = 0
    rows = sorted(result.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    for query_id, _, neighbour_id, score in rows:
        assert score == pytest.approx(similarities[query_id, neighbour_id], abs=1e-12)
        hits += score >= np.sort(similarities[query_id])[-5] - 1e-12
    assert hits >= 0.9 * len(rows)


@pytest.mark.parametrize("spread", [0.3, 30])
def test_recall_generalises_beyond_trial_queries(uncoalesced, spread):
    matrix = generate_clustered_vectors(4000, spread)
    vectors = make_documents_df(uncoalesced, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    config = SearchConfig(
        leaf_rows=32, sample_rows=1000, trial_queries=60, stripe_rows=24
    )
    assert_recall(
        find_nearest_neighbours(vectors.filter("vec_id % 10 = 0"), vectors, 5, config),
        matrix,
        range(0, 4000, 10),
    )


def test_probe_order_starts_with_query_leaves_and_covers_all_leaves():
    unit_vectors = normalize_rows(generate_clustered_vectors(1024, 0.3))
    forest = Forest.fit(unit_vectors, trees=4, depth=5, seed=0)
    probe_order = list(forest.leaves_by_promise(unit_vectors[0]))
    assert probe_order[:4] == forest.leaves_of(unit_vectors[:1])[0].tolist() and sorted(
        probe_order
    ) == list(range(4 * 32))
    assert (
        np.bincount(forest.leaves_of(unit_vectors).ravel()).tolist()
        == forest.sampled.tolist()
        == [32] * 128
    )


def test_breaks_ties_by_smallest_id(spark):
    rows = [(vec_id, [2.0 ** (vec_id % 50), 0.0]) for vec_id in range(3000)] + [
        (5000, [0.0, 1.0])
    ]
    vectors = make_documents_df(spark, rows, VECTORS_SCHEMA)
    result = find_nearest_neighbours(
        vectors.filter("vec_id IN (1, 2999, 5000)"),
        vectors,
        3,
        SearchConfig(leaf_rows=8),
    )
    neighbour_ids = [row.vec_id for row in sorted(result.collect())]
    assert neighbour_ids == [0, 2, 3, 0, 1, 2, 0, 1, 2]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (3, [0.0, 5.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors = with_conflicting_columns(make_documents_df(spark, rows, VECTORS_SCHEMA))
    result = sorted(
        find_nearest_neighbours(
            vectors.filter("vec_id NOT IN (2, 3)"), vectors
        ).collect()
    )
    assert result == [(1, 1, 2, pytest.approx(math.sqrt(0.5))), (1, 2, 3, 0.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors = make_documents_df(spark, rows, VECTORS_SCHEMA)
    result = find_nearest_neighbours(vectors, vectors)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert result.collect() == []


def test_query_meets_recall_target_on_sample_data(spark):
    folder = get_data_folder("sf0.1")
    matrix = np.array(
        [
            vector
            for (vector,) in fetch_sql_rows(
                folder, "SELECT embedding FROM embeddings ORDER BY vec_id"
            )
        ]
    )
    assert_recall(
        query_nearest_neighbours(spark, folder), matrix, range(0, len(matrix), 50)
    )
