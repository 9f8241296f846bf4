from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starflow.llm.forest import build_forest
from starflow.llm.neighbours import SearchSettings, nearest_neighbours
from tests.llm.support import with_conflicting_columns


def make_vectors_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def search(spark, rows, k, query_filter="true", **options) -> dict[int, list]:
    vectors_df = make_vectors_df(spark, rows)
    neighbours_by_query = defaultdict(list)
    result_df = nearest_neighbours(
        vectors_df.filter(query_filter), vectors_df, k, SearchSettings(**options)
    )
    for row in result_df.orderBy("rank").collect():
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 24))
    return (
        centroids[rng.integers(40, size=count)] + rng.normal(0, 0.3, (count, 24))
    ).astype("f")


def test_ranked_leaves_yields_query_leaves_first_and_each_leaf_once():
    points = clustered(2000).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = build_forest(points[:1500], trees=4, leaf_size=30, seed=0)
    assert np.bincount(forest.leaves_of(points[:1500]).ravel()).max() <= 31
    for point, leaves in zip(points[1500:1520], forest.leaves_of(points[1500:1520])):
        ranked = list(forest.ranked_leaves(point))
        assert sorted(ranked[:4]) == sorted(leaves) and sorted(ranked) == list(
            range(len(forest.leaf_trees))
        )


@pytest.mark.parametrize("shape", ["clustered", "uneven norms"])
def test_recall_against_brute_force(spark, large_data_plans, shape):
    rng = np.random.default_rng(1)
    varying_norm_points = rng.normal(size=(4000, 24)) * rng.lognormal(0, 0.5, (4000, 1))
    points = clustered(4000) if shape == "clustered" else varying_norm_points
    points = points.astype("f").astype(float)
    options = {
        "sample_rows": 1000,
        "trial_queries": 60,
        "cell_values": 24 * 150,
        "trees": 4,
    }
    results = search(
        spark, list(enumerate(points.tolist())), 10, "vec_id % 20 = 0", **options
    )

    hits = 0
    assert sorted(results) == list(range(0, 4000, 20))
    for query_id, neighbours in results.items():
        exact_scores = points @ points[query_id]
        exact_scores[query_id] = -np.inf
        ids, scores = zip(*neighbours)
        assert len(set(ids)) == 10 and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:10]))
    assert hits / 2000 >= 0.9


def test_breaks_ties_by_smallest_id_when_leaf_spans_cells(spark):
    rows = [(vec_id, [3.0, 4.0]) for vec_id in range(300)] + [
        (300 + n, [-1.0, n / 1000]) for n in range(300)
    ]
    results = search(
        spark, rows, 3, "vec_id IN (1, 299)", sample_rows=4, cell_values=100, trees=2
    )
    assert results == {1: [(0, 25), (2, 25), (3, 25)], 299: [(0, 25), (1, 25), (2, 25)]}


def test_ignores_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_rows = [
        (None, [9.0, 9.0]),
        (4, None),
        (5, []),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-1.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 2.0]),
        (9, [math.inf, 1.0]),
    ]
    assert search(spark, rows + invalid_rows, 20) == {
        1: [(3, 4), (2, -1)],
        2: [(3, 0), (1, -1)],
        3: [(1, 4), (2, 0)],
    }


def test_handles_empty_queries_or_vectors(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert (
        nearest_neighbours(vectors_df, empty_df).collect()
        == nearest_neighbours(empty_df, vectors_df).collect()
        == []
    )
