"""Match 64-bit fingerprints within a Hamming distance using a self-join on their binary trie.

Nodes at the same depth are traversed in pairs, accumulating the Hamming distance between their prefixes. A pair is
pruned once it exceeds the distance budget. Spark traverses the top of the trie as a DataFrame of node pairs, going
deeper in dense regions. Each pair of small subtrees is then searched within a task, one bit at a time.

Near the root, where every node exists, the full budget would prune little. The join therefore uses two tries, one with
the halves of each fingerprint swapped, and splits the budget between their first halves; see Mihov and Schulz, "Fast
approximate search in large dictionaries" (2004). For a distance of two, a matching pair differs either in at most one
bit of the first half or in no bits of the second, so there are no false negatives.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from racelake.llm.tables import (
    collection_literal,
    create_literal_df,
    get_shuffle_partitions,
    store,
)
from racelake.operators.joins import skew_join, union_all

SUBTREE_SIZE = 1 << 17
PAIRS_AT_ONCE = 1 << 17

_BITS, _HALF, _STRIDE = 64, 32, 4


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as the graph of all matching pairs.

    ``fingerprints`` must be unique on ``fingerprint``. A task loads two subtrees of at most ``max_subtree_size`` and
    returns a spanning forest of their matches, which avoids emitting every pair in a dense cluster.
    """
    spark = fingerprints.sparkSession
    head_budgets = [
        budget for budget in (max_distance // 2, (max_distance - 1) // 2) if budget >= 0
    ]
    swapped = shiftleft("fingerprint", _HALF).bitwiseOR(
        shiftrightunsigned("fingerprint", _HALF)
    )
    paths = array(*[col("fingerprint"), swapped][: len(head_budgets)])
    members = fingerprints.select(posexplode(paths).alias("trie", "path"))
    roots = [
        {"trie": trie, "one": 0, "other": 0, "errors": 0}
        for trie in range(len(head_budgets))
    ]
    pairs = create_literal_df(
        spark, roots, "trie int, one long, other long, errors int"
    )
    subtree_pair_dfs = []
    for depth in range(_STRIDE, _BITS + 1, _STRIDE):
        members = members.withColumn("node", shiftrightunsigned("path", _BITS - depth))
        budgets = head_budgets if depth <= _HALF else [max_distance] * len(head_budgets)
        pairs = store(
            _expand_child_pairs(pairs, members.groupBy("trie", "node").count(), budgets)
        )
        is_small = col("size") <= max_subtree_size
        is_small_values = {
            value for (value,) in pairs.select(is_small).distinct().collect()
        }
        if True in is_small_values:
            subtree_pair_dfs.append(
                _with_subtrees(pairs.where(is_small), members).withColumn(
                    "depth", lit(depth)
                )
            )
        if False not in is_small_values:
            break
        pairs = pairs.where(~is_small)
        members = store(_filter_subtree_members(pairs, members))
    if not subtree_pair_dfs:
        return create_literal_df(spark, [], "src long, dst long")
    subtree_pairs = union_all(subtree_pair_dfs).repartition(
        get_shuffle_partitions(spark), "trie", "one", "other"
    )
    return subtree_pairs.mapInArrow(
        partial(_search_subtree_pairs, head_budgets, max_distance), "src long, dst long"
    )


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, budgets: Sequence[int]
) -> DataFrame:
    """Expand node pairs by ``_STRIDE`` bits, keeping the child pairs within their trie's distance budget."""
    for side in ("one", "other"):
        children = nodes.select(
            "trie", shiftrightunsigned("node", _STRIDE), "node", "count"
        )
        pairs = pairs.join(
            children.toDF("trie", side, f"{side}_child", f"{side}_size"), ["trie", side]
        )
    differing_bits = (
        col("one_child").bitwiseXOR(col("other_child")).bitwiseAND((1 << _STRIDE) - 1)
    )
    distance = col("errors") + bit_count(differing_bits)
    within_budget = distance <= collection_literal(budgets, "array<int>")[col("trie")]
    return pairs.where(
        within_budget & expr("one <> other OR one_child <= other_child")
    ).select(
        "trie",
        col("one_child").alias("one"),
        col("other_child").alias("other"),
        distance.alias("errors"),
        greatest("one_size", "other_size").alias("size"),
    )


def _filter_subtree_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    nodes = pairs.select("trie", explode(array("one", "other")).alias("node"))
    return skew_join(members, nodes, ["trie", "node"], "left_semi")


def _with_subtrees(pairs: DataFrame, members: DataFrame) -> DataFrame:
    subtrees = (
        _filter_subtree_members(pairs, members)
        .groupBy("trie", "node")
        .agg(collect_list("path"))
    )
    for side in ("one", "other"):
        pairs = pairs.join(subtrees.toDF("trie", side, f"{side}_paths"), ["trie", side])
    return pairs


def _search_subtree_pairs(
    head_budgets: Sequence[int], budget: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = batch.select(["trie", "depth", "errors"]).to_pylist()
        for pair, left, right in zip(pairs, batch["one_paths"], batch["other_paths"]):
            paths = np.union1d(
                left.values.to_numpy().view(np.uint64),
                right.values.to_numpy().view(np.uint64),
            )
            start = np.array(
                [
                    [0],
                    [len(left)],
                    [len(paths) - len(right)],
                    [len(paths)],
                    [pair["errors"]],
                ]
            )
            roots = np.arange(len(paths))
            for src, dst in _traverse(
                paths, start, pair["depth"], head_budgets[pair["trie"]], budget
            ):
                roots = _union_components(roots, src, dst)
            fingerprints = (
                paths << _HALF | paths >> _HALF if pair["trie"] else paths
            ).view(np.int64)
            non_roots = np.flatnonzero(roots != np.arange(len(paths)))
            yield pa.record_batch(
                {"src": fingerprints[roots[non_roots]], "dst": fingerprints[non_roots]}
            )


def _traverse(
    paths: np.ndarray, start: np.ndarray, depth: int, head_budget: int, budget: int
) -> Iterator[np.ndarray]:
    """Yield the index pairs of matching leaves under a pair of nodes.

    A node is an index range into the sorted paths. Each column of ``start`` holds the bounds of two nodes and the
    Hamming distance between their prefixes.
    """
    stack = [(depth, start)]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaves = pairs[[0, 2]][:, is_leaf_pair & (pairs[0] != pairs[2])]
        yield leaves[:, np.bitwise_count(paths[leaves[0]] ^ paths[leaves[1]]) <= budget]
        if is_leaf_pair.all():
            continue
        left_low, left_high, right_low, right_high, distance = pairs[:, ~is_leaf_pair]
        shift = _BITS - 1 - depth
        left = (
            left_low,
            np.searchsorted(paths, (paths[left_low] >> shift | 1) << shift),
            left_high,
        )
        right = (
            right_low,
            np.searchsorted(paths, (paths[right_low] >> shift | 1) << shift),
            right_high,
        )
        children = []
        for left_bit, right_bit in product((0, 1), repeat=2):
            bounds = [*left[left_bit : left_bit + 2], *right[right_bit : right_bit + 2]]
            child_distance = distance + (left_bit != right_bit)
            is_valid_pair = (
                (bounds[0] < bounds[1])
                & (bounds[2] < bounds[3])
                & (bounds[0] <= bounds[2])
            )
            is_candidate = is_valid_pair & (
                child_distance <= (head_budget if depth < _HALF else budget)
            )
            children.append(
                np.array([row[is_candidate] for row in (*bounds, child_distance)])
            )
        pairs = np.concatenate(children, axis=1)
        stack += [
            (depth + 1, pairs[:, i : i + PAIRS_AT_ONCE])
            for i in range(0, pairs.shape[1], PAIRS_AT_ONCE)
        ]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components joined by the given edges in a fully path-compressed union-find forest."""
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
