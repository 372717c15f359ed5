"""Exact hard negative mining for contrastive training, using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2001). Each block of rows is sorted once
per dimension. For each anchor, the lists are scanned in the direction given by the sign of its component, and every
row visited is fully scored. The inner product with the last values read is an upper bound on any unseen row's score,
so the search stops once that threshold is strictly below the k-th score in each of the anchor's score windows.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from racelake.llm.tables import get_shuffle_partitions, store
from racelake.llm.tasks import expand_ranges
from racelake.operators.joins import skew_join

BLOCK_ROWS = 16_384
ANCHORS_PER_BATCH = 8192

_FIRST_DEPTH, _DEPTH_GROWTH = 4, 4
_LEAST_SCORE = -(2**63)
_GREATEST_SCORE = 2**63 - 1
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "window", "vec_id", "score"], pa.int64())
)


def mine_triplets(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Mine triplets from each anchor's top ``positives`` and each anchor-positive pair's top ``negatives``.

    Both inputs have ``vec_id``, ``label`` and ``embedding`` columns. Each component x is quantized to floor(scale * x),
    and a row's score is its integer inner product with the anchor. Positives have the anchor's label and a different id.
    Negatives have a different label and a score within ``percent_range`` (inclusive) of the positive's. Rows are ranked
    by descending score, with ties broken by smallest id. Returns ``anchor_id``, ``positive_id``, the negative's 1-based
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score`` and ``positive_rank``.

    Rows with a null id, label or vector, or a null or non-finite component, are excluded, as are pairs whose score
    overflows 64 bits. Shorter or empty vectors are zero-padded. Duplicate rows are separate candidates; anchors are
    deduplicated by id, keeping the smallest label and vector. Returns no rows if either input is empty.
    """
    # The surrogate key distinguishes duplicate rows; materializing it keeps it stable across reads.
    rows = store(
        _filter_valid_vectors(vectors, scale).withColumn(
            "lot", monotonically_increasing_id()
        )
    )
    anchors_by_id = _filter_valid_vectors(anchors, scale).groupBy(
        col("vec_id").alias("anchor_id")
    )
    anchors = store(
        anchors_by_id.agg(F.min(struct("label", "vector")).alias("least")).select(
            "anchor_id", "least.*"
        )
    )
    search = partial(_search_tiles, scale=scale)

    labels = rows.selectExpr("label", "false AS asks").unionByName(
        anchors.selectExpr("label", "true AS asks")
    )
    grid_aggs = [
        ceil(count_if(~col("asks")) / block_rows).alias("blocks"),
        ceil(count_if("asks") / ANCHORS_PER_BATCH).alias("batches"),
    ]
    label_grids = store(
        labels.groupBy("label").agg(*grid_aggs).where("blocks * batches > 0")
    )
    full_range = array(
        _make_score_window(lit(_LEAST_SCORE), lit(_GREATEST_SCORE), lit(0))
    )
    per_label_inputs = (
        skew_join(df, label_grids, "label")
        for df in (rows, anchors.withColumn("windows", full_range))
    )
    top_positives = search(*per_label_inputs, same_label=True, k=positives).drop(
        "window"
    )
    top_positives = store(
        top_positives.toDF(
            "anchor_id", "positive_id", "positive_score", "positive_rank"
        )
    )

    low, high = (
        col("positive_score").cast("decimal(19)") * percent / 100
        for percent in percent_range
    )
    window = _make_score_window(ceil(low), floor(high), col("positive_rank"))
    windows = top_positives.groupBy("anchor_id").agg(
        collect_list(window).alias("windows")
    )
    global_grid = {
        name: lit(max(size, 1))
        for name, size in labels.agg(*grid_aggs).first().asDict().items()
    }
    global_inputs = (
        df.withColumns(global_grid) for df in (rows, anchors.join(windows, "anchor_id"))
    )
    hard_negatives = search(*global_inputs, same_label=False, k=negatives)
    hard_negatives = hard_negatives.toDF(
        "anchor_id", "positive_rank", "negative_id", "negative_score", "rank"
    )
    return top_positives.join(hard_negatives, ["anchor_id", "positive_rank"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
        "positive_rank",
    )


class SortedLists:
    """A top-k index over integer-valued vectors, with one sorted list per dimension. Ties go to the lower row index."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows_scored = 0
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def best(
        self,
        anchor: np.ndarray,
        allowed: np.ndarray,
        windows: Sequence[tuple[int, int]],
        k: int,
    ) -> list[list[tuple[int, int]]]:
        """Return the top ``k`` allowed rows and their scores for each inclusive ``(low, high)`` score window."""
        dimensions = np.arange(len(anchor))
        descending = (anchor > 0).astype(int)
        unseen = allowed.copy()
        top_k = [[] for _ in windows]
        # Minimum score required to enter each window's top k.
        min_scores = [low if low <= high else math.inf for low, high in windows]
        offset = 0
        depth = _FIRST_DEPTH
        threshold = _GREATEST_SCORE
        while threshold >= min(min_scores) and unseen.any():
            visited = self._lists[descending, dimensions, offset:depth]
            prev_unseen = unseen.copy()
            unseen[visited] = False
            rows = np.flatnonzero(prev_unseen ^ unseen)
            scores = self.vectors.take(rows, axis=0) @ anchor
            self.rows_scored += len(rows)
            for i, (_, high) in enumerate(windows):
                eligible = np.flatnonzero((scores >= min_scores[i]) & (scores <= high))
                eligible = eligible[np.argsort(-scores[eligible], kind="stable")[:k]]
                candidates = [
                    *top_k[i],
                    *zip(rows[eligible].tolist(), map(int, scores[eligible])),
                ]
                top_k[i] = sorted(
                    candidates, key=lambda candidate: (-candidate[1], candidate[0])
                )[:k]
                if len(top_k[i]) == k:
                    min_scores[i] = top_k[i][-1][1]
            threshold = int(self.vectors[visited[:, -1], dimensions] @ anchor)
            offset, depth = depth, depth * _DEPTH_GROWTH
        return top_k


def _filter_valid_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double") * scale) < math.inf
    )
    valid_vectors = vectors.where(isnotnull("vec_id") & isnotnull("label") & is_finite)
    return valid_vectors.select(
        col("vec_id").cast("long"), "label", col("embedding").alias("vector")
    )


def _make_score_window(low: Column, high: Column, number: Column) -> Column:
    bounds = (
        least(greatest(bound, lit(_LEAST_SCORE)), lit(_GREATEST_SCORE))
        for bound in (low, high)
    )
    return struct(*bounds, number).cast("struct<low: long, high: long, number: long>")


def _search_tiles(
    rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, scale: int
) -> DataFrame:
    """Return ``anchor_id``, ``window``, ``vec_id``, ``score`` and ``rank`` for the top ``k`` rows per anchor and window.

    Rows are hash-partitioned into ``blocks`` and anchors into ``batches``; each (block, batch) pair is one tile.
    """
    tile_keys = ["label"] * same_label + ["block", "batch"]

    def assign_tiles(
        df: DataFrame,
        key: str,
        hash_col: str,
        hash_count_col: str,
        replica_col: str,
        replica_count_col: str,
    ) -> DataFrame:
        replica_ids = explode(sequence(lit(0).cast("long"), col(replica_count_col) - 1))
        tiled = df.withColumns(
            {hash_col: pmod(xxhash64(key), hash_count_col), replica_col: replica_ids}
        )
        return tiled.drop(hash_count_col, replica_count_col).repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        )

    blocks = assign_tiles(rows, "lot", "block", "blocks", "batch", "batches").groupBy(
        *tile_keys
    )
    batches = assign_tiles(
        anchors, "anchor_id", "batch", "batches", "block", "blocks"
    ).groupBy(*tile_keys)
    matches = blocks.cogroup(batches).applyInArrow(
        lambda block, batch: _search_tile(block, batch, same_label, k, scale),
        "anchor_id long, window long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("anchor_id", "window").orderBy(
        desc("score"), "vec_id"
    )
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _search_tile(
    block: pa.Table, batch: pa.Table, same_label: bool, k: int, scale: int
) -> pa.Table:
    if not (len(block) and len(batch)):
        return _RESULT_SCHEMA.empty_table()
    block = block.sort_by("vec_id")
    vectors, anchors = _to_quantized_matrices(block["vector"], batch["vector"], scale)
    index = SortedLists(vectors)
    ids = block["vec_id"].to_numpy()
    matches = []
    for anchor, query in zip(
        anchors, batch.select(["anchor_id", "label", "windows"]).to_pylist()
    ):
        allowed = (
            ids != query["anchor_id"]
            if same_label
            else pc.not_equal(block["label"], query["label"]).to_numpy()
        )
        top_k = index.best(
            anchor,
            allowed,
            [(window["low"], window["high"]) for window in query["windows"]],
            k,
        )
        for window, rows in zip(query["windows"], top_k):
            matches += [
                (query["anchor_id"], window["number"], ids[row], score)
                for row, score in rows
            ]
    return pa.table(
        list(np.array(matches, np.int64).reshape(-1, 4).T), schema=_RESULT_SCHEMA
    )


def _to_quantized_matrices(
    rows: pa.ChunkedArray, anchors: pa.ChunkedArray, scale: int
) -> list[np.ndarray]:
    """Quantize rows and anchors into matrices, using the fastest dtype that keeps all inner products exact."""
    lengths = [pc.list_value_length(side).to_numpy() for side in (rows, anchors)]
    width = max(min(side.max() for side in lengths), 1)
    matrices = []
    for side, side_lengths in zip((rows, anchors), lengths):
        row, dimension = expand_ranges(np.zeros_like(side_lengths), side_lengths)
        values = pc.list_flatten(side).to_numpy().astype(np.float64)
        in_bounds = dimension < width
        matrices.append(np.zeros((len(side), width)))
        matrices[-1][row[in_bounds], dimension[in_bounds]] = np.floor(
            scale * values[in_bounds]
        )
    score_bound = int(width) * math.prod(
        int(np.abs(matrix).max()) + 1 for matrix in matrices
    )
    if score_bound > 2**53:
        return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]
    return [
        matrix.astype(np.float32 if score_bound < 2**24 else np.float64)
        for matrix in matrices
    ]
