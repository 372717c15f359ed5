"""Tests for random-projection nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from racelake.llm import neighbours
from racelake.llm.kd_tree import KdTree
from racelake.llm.neighbours import (
    build_index,
    chi_square_quantile,
    recall_at_k,
    search,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import rows


def table(spark, vectors):
    ids, embeddings = zip(*vectors) if vectors else ([], [])
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float32())),
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(columns))).repartition(
        3
    )


def brute_force_neighbours(points, query_ids, k):
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from ((query_id, vec_id) for vec_id in nearest)


def test_chi_square_quantiles():
    assert chi_square_quantile(2, 0.9) == pytest.approx(-2 * math.log(0.1))
    assert chi_square_quantile(1, 0.95) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(12, 0.99) == pytest.approx(26.217, abs=1e-3)


@pytest.mark.parametrize("count", [1, 2, 9, 500])
def test_kd_tree_yields_all_points_nearest_first(count):
    points = np.random.default_rng(count).integers(0, 6, (count, 3)).astype(float)
    batches = list(KdTree(points, leaf_size=8).browse(np.array([1.5, 0, 7])))
    order = np.concatenate([indices for indices, _, _ in batches])
    assert sorted(order) == list(range(count))
    assert (np.diff(np.square(points[order] - [1.5, 0, 7]).sum(axis=1)) >= 0).all()


def test_recall_on_random_gaussian_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 16)
    points = np.random.default_rng(1).standard_normal((3000, 64)).astype(np.float32)
    vectors_df = table(spark, list(enumerate(points)))
    index = build_index(vectors_df, cell_rows=400)
    queries_df = vectors_df.where("vec_id % 50 = 0")
    result_df = search(index, queries_df).cache()
    ground_truth = set(brute_force_neighbours(points, range(0, 3000, 50), 10))
    recall = len(ground_truth & set(rows(result_df, "query_id", "vec_id"))) / len(
        ground_truth
    )
    assert index.points.count() == 3000 and index.top.leaves > 4
    assert 0.95 < recall == pytest.approx(recall_at_k(result_df, index, queries_df))
    assert rows(result_df, "query_id", "rank") == [
        (query_id, rank) for query_id in range(0, 3000, 50) for rank in range(1, 11)
    ]
    for query_id, _, vec_id, score in result_df.collect():
        assert score == pytest.approx(
            math.dist(points[query_id], points[vec_id]), rel=1e-12
        )


def test_early_termination_skips_distant_clusters(monkeypatch):
    rng = np.random.default_rng(2)
    verified_indices = []
    points = np.repeat(
        rng.standard_normal((40, 32)) * 20, 100, axis=0
    ) + rng.standard_normal((4000, 32))
    projected = neighbours.RandomProjection(12, 0)(points)
    shard = pa.table(
        {"vec_id": range(4000), "vector": list(points), "point": list(projected)}
    )
    query = (
        shard[:1]
        .rename_columns({"vec_id": "query_id"})
        .append_column("bound", [[math.inf]])
    )

    def spy_squared_distances(
        vectors, indices, vector, original=neighbours.squared_distances
    ):
        verified_indices.extend(indices)
        return original(vectors, indices, vector)

    monkeypatch.setattr(neighbours, "squared_distances", spy_squared_distances)
    result = neighbours._search_shard(shard, query, 10, chi_square_quantile(12, 0.999))
    assert result["vec_id"].to_pylist() == [
        vec_id for _, vec_id in brute_force_neighbours(points, [0], 10)
    ]
    assert len(verified_indices) < 400


def test_duplicate_vectors_are_sharded_and_ties_are_broken_by_smallest_id(spark):
    points = np.random.default_rng(3).standard_normal((900, 8)).astype(np.float32)
    points[::3] = points[0]
    vectors_df = table(spark, list(enumerate(points)))
    index = build_index(vectors_df, cell_rows=100)
    assert max(index.pieces) >= 3
    assert rows(search(index, vectors_df.where("vec_id = 6"), k=3)) == [
        (6, 1, 0, 0.0),
        (6, 2, 3, 0.0),
        (6, 3, 9, 0.0),
    ]


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_embeddings = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    vectors_df = table(
        spark,
        [
            (0, [3, 4]),
            (1, [3]),
            (1, [3]),
            (None, [3, 4]),
            *enumerate(invalid_embeddings, 2),
        ],
    )
    assert rows(search(build_index(vectors_df), vectors_df)) == [
        (0, 1, 1, 4.0),
        (0, 2, 1, 4.0),
        (1, 1, 0, 4.0),
    ]


def test_empty_index_returns_no_results_with_or_without_queries(spark):
    index = build_index(table(spark, []))
    assert (
        rows(search(index, table(spark, [])))
        == rows(search(index, table(spark, [(1, [1])])))
        == []
    )
