"""Test exact top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from spokewise.llm import top_k
from spokewise.llm.m_tree import QUERIES_PER_TRAVERSAL, MTree
from spokewise.llm.top_k import quantize, top_inner_products


def test_m_tree_finds_nearest_neighbors_with_few_distance_computations():
    random = np.random.default_rng(1)
    points = random.normal(size=(40, 16)).repeat(200, axis=0) * 20 + random.normal(
        size=(8000, 16)
    )
    tree = MTree(points, leaf_size=32)
    queries = points[::400] + 0.1
    for query, actual in zip(queries, tree.nearest(queries, 5), strict=True):
        nearest = np.linalg.norm(points - query, axis=1).argsort()
        assert set(nearest[:5]) <= set(actual) <= set(nearest[:7])
    assert tree.measured < 0.2 * len(queries) * len(points)


@pytest.mark.parametrize(
    ("size", "dimensions", "k"), [(3000, 2, 1), (3000, 9, 40), (7, 3, 10)]
)
def test_batched_queries_return_all_ties(size, dimensions, k):
    random = np.random.default_rng(3)
    points = random.integers(-4, 5, (size, dimensions)).astype(float)
    queries = random.integers(
        -6, 7, (2 * QUERIES_PER_TRAVERSAL + 1, dimensions)
    ).astype(float)
    tree = MTree(points, leaf_size=8)
    for query, actual in zip(queries, tree.nearest(queries, k), strict=True):
        squared_distances = ((points - query) ** 2).sum(axis=1)
        assert (
            actual.tolist()
            == np.flatnonzero(
                squared_distances <= np.sort(squared_distances)[:k][-1]
            ).tolist()
        )


@pytest.mark.parametrize("components_per_task", [2**21, 1000])
def test_results_match_brute_force(spark, monkeypatch, components_per_task):
    monkeypatch.setattr(top_k, "COMPONENTS_PER_TASK", components_per_task)
    random = np.random.default_rng(2)
    valid_vectors = (
        random.normal(size=(2500, 4)) * random.uniform(0, 3, (2500, 1))
    ).tolist()
    valid_vectors += [[9.0, 9.0, 0.0, 0.0]] * 1000 + [
        [],
        [12.0],
        [0.0] * 4,
        [-4e8, 0.0, 1.0, 1.0],
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (7, valid_vectors[7]),
        (None, [99.0]),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, id array<double>")
    vectors = vectors.withColumn("vector", quantize("id", 4))
    actual = top_inner_products(
        vectors, vectors.filter("vec_id % 25 = 0 OR vec_id >= 3500")
    ).collect()

    matrix = np.floor(
        [np.pad(vector, (0, 4 - len(vector))) * 4 for vector in valid_vectors]
    ).astype(np.int64)
    expected = []
    for query_id in [*range(0, 3500, 25), *range(3500, len(valid_vectors))]:
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:11]
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    assert sorted(actual) == expected


def test_small_or_empty_input_returns_all_available_matches(spark):
    vectors = spark.createDataFrame(
        [(1, [2]), (2, [-3])], "vec_id long, vector array<int>"
    )
    actual = top_inner_products(
        vectors, vectors.filter("vec_id = 1"), skip_own_id=False
    )
    assert sorted(actual.collect()) == [(1, 1, 1, 4), (1, 2, 2, -6)]
    assert top_inner_products(vectors.limit(0), vectors).collect() == []
    assert top_inner_products(vectors, vectors.limit(0)).collect() == []
