"""Approximate nearest neighbour search by Euclidean distance, using a kd-tree over Gaussian random projections.

Implements SRS, from Sun et al., "Solving c-approximate nearest neighbor queries in high dimensional Euclidean
space with a tiny index" (2014). The Gaussian is 2-stable, so a squared projected distance is the true one times a
chi-square variable. Candidates are visited by projected distance and verified against the original vectors. The search
stops once any point within the current k-th distance would have been visited with the requested confidence.

The top of the tree is fitted on a bounded sample and partitions the space into cells. Tasks build the subtrees of their
cells. A query searches its own cell first, and then only the cells that the stopping condition cannot prune.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from racelake.llm.kd_tree import KdTree, box_distances, assign_leaves, squared_distances
from racelake.llm.tables import collection_literal, get_shuffle_partitions, store

MAX_CELLS = 8192
SAMPLE_PER_CELL = 16
LEAF_SIZE = 256
VERIFY_BATCH_SIZE = 256
QUERY_BLOCK = 4096


@dataclass(frozen=True)
class RandomProjection:
    """Seeded Gaussian random projection for vectors of any dimension."""

    dimensions: int
    seed: int

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.dimensions)
        )


@dataclass(frozen=True)
class VectorIndex:
    """Vectors with their cell assignments, the top-level tree, and each cell's bounding box and shard count."""

    points: DataFrame
    projection: RandomProjection
    top: KdTree
    boxes: np.ndarray
    pieces: list[int]


def build_index(
    vectors_df: DataFrame, dimensions: int = 12, cell_rows: int = 16_384, seed: int = 0
) -> VectorIndex:
    """Build a vector index from the ``vec_id`` and ``embedding`` columns.

    Rows with a null id are dropped, as are vectors that are null, all zero, or have a null or non-finite component.
    Shorter vectors are zero-padded, and duplicate rows are preserved. The top-level tree is fitted on at most
    ``MAX_CELLS * SAMPLE_PER_CELL`` rows. A cell with more than ``cell_rows`` rows, such as one skewed by duplicates,
    is split into shards of about that size.
    """
    projection = RandomProjection(dimensions, seed)
    valid_df = _filter_valid_vectors(vectors_df)
    row_count = valid_df.count()
    sample_size = SAMPLE_PER_CELL * min(2 * math.ceil(row_count / cell_rows), MAX_CELLS)
    sample_key = pmod(xxhash64("vec_id", lit(seed)), max(row_count, 1))
    sampled_df = valid_df.where(sample_key < 2 * sample_size).withColumn(
        "lot", sample_key
    )
    sample = sampled_df.mapInArrow(
        partial(_project, projection), "lot long, point array<double>"
    )
    sample = [
        row.point for row in sample.orderBy("lot", "point").limit(sample_size).collect()
    ]
    top_tree = KdTree(np.array(sample).reshape(-1, dimensions), SAMPLE_PER_CELL)
    points_df = store(_assign_cells(valid_df, projection, top_tree))
    corners = [
        array(*(agg_func(col("point")[axis]) for axis in range(dimensions)))
        for agg_func in (F.min, F.max)
    ]
    boxes = np.zeros((2, top_tree.leaves, dimensions))
    shard_counts = [0] * top_tree.leaves
    for cell, count, low, high in (
        points_df.groupBy("cell").agg(F.count("*"), *corners).collect()
    ):
        boxes[:, cell], shard_counts[cell] = (low, high), math.ceil(count / cell_rows)
    return VectorIndex(points_df, projection, top_tree, boxes, shard_counts)


def search(
    index: VectorIndex, queries_df: DataFrame, k: int = 10, confidence: float = 0.97
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and exact distance ``score``.

    Each true neighbour is found with probability at least ``confidence``. Rows with the query's own id are excluded.
    If there are fewer than ``k`` candidates, all are returned. Ties go to the smaller id. Queries are validated like
    indexed rows and deduplicated by id, keeping the smallest vector. An empty query set or index returns no rows.
    """
    factor = chi_square_quantile(index.projection.dimensions, confidence)
    deduplicated_df = (
        _filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    assigned_df = store(
        _assign_cells(deduplicated_df, index.projection, index.top).withColumnRenamed(
            "vec_id", "query_id"
        )
    )
    own_cell_matches_df = store(
        _select_top_k(
            _search_cells(
                index, assigned_df.withColumn("bound", lit(math.inf)), k, factor
            ),
            k,
        )
    )
    bounds_df = own_cell_matches_df.where(col("rank") == k).select(
        "query_id", col("score").alias("bound")
    )
    bounded_df = assigned_df.join(bounds_df, "query_id", "left").withColumn(
        "bound", coalesce("bound", lit(math.inf))
    )
    find_cells = partial(_find_candidate_cells, index.boxes, factor)
    candidate_cells_df = store(
        bounded_df.mapInArrow(
            find_cells, f"{bounded_df.schema.toDDL()}, cells array<int>"
        )
    )
    other_cell_matches_df = _search_cells(
        index,
        candidate_cells_df.withColumn("cell", explode("cells")).drop("cells"),
        k,
        factor,
    )
    return _select_top_k(
        own_cell_matches_df.drop("rank").unionByName(other_cell_matches_df), k
    )


def recall_at_k(
    results_df: DataFrame, index: VectorIndex, queries_df: DataFrame, k: int = 10
) -> float:
    """Return the recall@k of ``results_df`` against an exact search, which checks every indexed row for every query."""
    exact_df = store(search(index, queries_df, k, confidence=1.0))
    return 1 - exact_df.join(
        results_df, ["query_id", "vec_id"], "left_anti"
    ).count() / max(exact_df.count(), 1)


def chi_square_quantile(degrees_of_freedom: int, probability: float) -> float:
    """Return the inverse CDF of the chi-square distribution at the given probability."""
    if probability >= 1:
        return math.inf
    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(60):
        middle = (low + high) / 2
        shapes = (degrees_of_freedom / 2 + term for term in range(int(middle) + 100))
        cdf = sum(
            math.exp(shape * math.log(middle / 2) - middle / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors_df.where(is_valid).select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )


def _assign_cells(
    vectors_df: DataFrame, projection: RandomProjection, top_tree: KdTree
) -> DataFrame:
    """Add each vector's projected ``point`` and its ``cell``."""
    axes, splits = top_tree.axes, top_tree.splits

    def project_and_assign(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = projection(_to_padded_matrix(batch["vector"]))
            cells = pa.array(assign_leaves(points, axes, splits), pa.int32())
            yield batch.append_column("point", _lists(points)).append_column(
                "cell", cells
            )

    return vectors_df.mapInArrow(
        project_and_assign,
        f"{vectors_df.schema.toDDL()}, point array<double>, cell int",
    )


def _search_cells(
    index: VectorIndex, probes_df: DataFrame, k: int, factor: float
) -> DataFrame:
    """Cogroup each shard of a cell with each bounded block of queries probing that cell, and search every pair."""

    def explode_buckets(num_buckets: Column) -> Column:
        return explode(when(num_buckets > 0, sequence(lit(0), num_buckets - 1)))

    def hash_bucket(num_buckets: Column, key: str) -> Column:
        return pmod(F.hash(key), greatest(num_buckets, lit(1)))

    query_counts = dict(probes_df.groupBy("cell").count().collect())
    num_blocks = [
        math.ceil(query_counts.get(cell, 0) / QUERY_BLOCK)
        for cell in range(len(index.pieces))
    ]
    num_blocks, num_shards = (
        collection_literal(counts, "array<int>")[col("cell")]
        for counts in (num_blocks, index.pieces)
    )
    points = index.points.select(
        "*",
        hash_bucket(num_shards, "vec_id").alias("piece"),
        explode_buckets(num_blocks).alias("block"),
    )
    queries = probes_df.select(
        "*",
        explode_buckets(num_shards).alias("piece"),
        hash_bucket(num_blocks, "query_id").alias("block"),
    )
    group_keys = ["cell", "piece", "block"]
    num_partitions = get_shuffle_partitions(probes_df.sparkSession)
    points, queries = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (points, queries)
    )
    return points.cogroup(queries).applyInArrow(
        lambda piece, block: _search_shard(piece, block, k, factor),
        "query_id long, vec_id long, score double",
    )


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _project(
    projection: RandomProjection, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "lot": batch["lot"],
                "point": _lists(projection(_to_padded_matrix(batch["vector"]))),
            }
        )


def _pruning_threshold(point: np.ndarray, distance: float, factor: float) -> float:
    """Return the squared projected distance beyond which the chi-square test rules out a match within ``distance``."""
    # The second term is a floating-point tolerance: identical vectors may project to slightly different points.
    return (
        math.inf
        if math.isinf(factor)
        else factor * distance * distance + 1e-18 * (point @ point)
    )


def _find_candidate_cells(
    boxes: np.ndarray, factor: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[start : start + 256]
        for input_batch in batches
        for start in range(0, len(input_batch), 256)
    ):
        cells = []
        for point, own_cell, bound in zip(
            _to_padded_matrix(batch["point"]),
            batch["cell"].to_numpy(),
            batch["bound"].to_numpy(),
        ):
            candidates = np.flatnonzero(
                box_distances(point, *boxes) <= _pruning_threshold(point, bound, factor)
            )
            cells.append(candidates[candidates != own_cell].astype(np.int32))
        yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))


def _search_shard(
    piece: pa.Table, queries: pa.Table, k: int, factor: float
) -> pa.Table:
    """Return each query's top ``k`` matches in one index shard, limited to distances within its ``bound``."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not (len(piece) and len(queries)):
        return schema.empty_table()
    piece = piece.sort_by("vec_id")
    ids = piece["vec_id"].to_numpy()
    tree = KdTree(_to_padded_matrix(piece["point"].combine_chunks()), LEAF_SIZE)
    vector_arrays = [
        table["vector"].combine_chunks().cast(pa.list_(pa.float64()))
        for table in (piece, queries)
    ]
    vectors = _to_padded_matrix(pa.concat_arrays(vector_arrays))

    def search_query(
        query_id: int, bound: float, point: np.ndarray, vector: np.ndarray
    ) -> pa.RecordBatch:
        best_ids = np.empty(0, np.int64)
        best_distances = np.empty(0)
        threshold = _pruning_threshold(point, bound, factor)
        for rows, projected_distances, min_unvisited_distance in tree.browse(point):
            while count := min(
                np.searchsorted(projected_distances, threshold, "right"),
                VERIFY_BATCH_SIZE,
            ):
                batch = rows[:count]
                rows = rows[count:]
                projected_distances = projected_distances[count:]
                distances = np.sqrt(squared_distances(vectors, batch, vector))
                is_candidate = (distances <= bound) & (ids[batch] != query_id)
                if is_candidate.any():
                    best_ids = np.append(best_ids, ids[batch[is_candidate]])
                    best_distances = np.append(best_distances, distances[is_candidate])
                    top_k_indices = np.lexsort((best_ids, best_distances))[:k]
                    best_ids = best_ids[top_k_indices]
                    best_distances = best_distances[top_k_indices]
                    bound = best_distances[-1] if len(best_distances) == k else bound
                    threshold = _pruning_threshold(point, bound, factor)
            if min_unvisited_distance > threshold:
                break
        return pa.record_batch(
            [np.full(len(best_distances), query_id), best_ids, best_distances],
            schema=schema,
        )

    query_args = (
        queries["query_id"].to_pylist(),
        queries["bound"].to_pylist(),
        _to_padded_matrix(queries["point"].combine_chunks()),
    )
    return pa.Table.from_batches(
        map(search_query, *query_args, vectors[len(piece) :])
    ).combine_chunks()


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, right-padding shorter ones with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )
