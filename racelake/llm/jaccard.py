"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Based on Wang et al., "Leveraging set relations in exact set similarity join" (2017). Each set is added to an inverted
index under its rarest shingles. Posting lists are split into blocks of equal set size and sorted by the shingle's
position in the set, so a probe can skip the rest of a block once the required overlap is unreachable. Results are also
reused across highly similar sets, in two ways:

- Equal-sized sets that differ only in shingles unique to one document have the same matches. Like exact duplicates,
  they are collapsed into one equivalence *class* of unbounded size.
- Highly similar classes are grouped into a *pack* of bounded size. Only the pack's leader is intersected in full. The
  other members' overlaps are derived from the leader's using their deltas: the few shingles they add or remove.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from racelake.graph.components import connected_components
from racelake.graph.model import Graph
from racelake.llm.shingle_sets import find_shared_shingles
from racelake.llm.tables import get_shuffle_partitions, store
from racelake.llm.tasks import (
    to_bytes_list,
    iter_rows,
    lengths_to_offsets,
    expand_ranges,
    rebatch_by_key,
)
from racelake.operators.joins import skew_join

MAX_SETS_PER_PACK = 1024
MAX_SHINGLES_PER_PACK = 1 << 19
STRIPE_ENTRIES = 256

_SHINGLES_AT_ONCE = 2048
_DELTA_DTYPE = np.dtype([("shingle", "<i8"), ("member", "<i4"), ("sign", "i1")])
_MEMBERS_TYPE = "array<struct<class_id long, size long, documents long>>"
_PACK_SCHEMA = (
    f"pack long, members {_MEMBERS_TYPE}, leader binary, changes binary,"
    " entries array<struct<shingle long, size long, position long>>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """The materialized shingle sets and equivalence classes of a corpus, and the candidate pack pairs to verify."""

    sets: DataFrame
    classes: DataFrame
    candidates: DataFrame
    percent: int

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id``, which is null if no match is possible.

        ``class_linked`` indicates whether the documents in the class match each other.
        """
        return self._with_class(
            self.classes.select("digest", "class_id", "class_linked")
        )

    def links(self) -> DataFrame:
        """Return each matching class pair once: ``class_id``, the larger ``other_id``, ``overlap`` and ``similarity``."""
        schema = "class_id long, other_id long, overlap long, similarity double"
        return self.candidates.mapInArrow(
            partial(_emit_similar_pairs, self.percent), schema
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` without enumerating the pairs.

        ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the other matching rows.
        """
        schema = "src long, dst long, linked long"
        spanning_edges = store(
            self.candidates.mapInArrow(
                partial(_emit_spanning_edges, self.percent), schema
            )
        )
        graph = Graph(self.classes.select(col("class_id").alias("id")), spanning_edges)
        components = connected_components(graph).toDF("class_id", "component")
        labelled = self.classes.select(
            "class_id", "digest", "documents", "first_id", "class_linked"
        )
        labelled = labelled.join(components, "class_id")
        component_ids = labelled.groupBy("component").agg(
            F.min("first_id").alias("smallest_id")
        )
        cross_class_counts = spanning_edges.groupBy(col("src").alias("class_id")).agg(
            F.sum("linked").alias("outside")
        )
        per_class = skew_join(
            labelled.join(cross_class_counts, "class_id", "left"),
            component_ids,
            "component",
        )
        n_links = expr("if(class_linked, documents - 1, 0) + coalesce(outside, 0)")
        component = when(n_links > 0, col("smallest_id")).otherwise(col("doc_id"))
        return self._with_class(per_class).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            n_links.alias("n_links"),
        )

    def _with_class(self, per_class: DataFrame) -> DataFrame:
        """Join class-level columns onto each row. Most rows have no class, so they bypass the join."""
        rows = self.sets.select("doc_id", col("size").alias("n_shingles"), "digest")
        joined = skew_join(rows.where("digest IS NOT NULL"), per_class, "digest")
        return joined.unionByName(
            rows.where("digest IS NULL"), allowMissingColumns=True
        ).drop("digest")


def self_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    pack_sets: int = MAX_SETS_PER_PACK,
    stripe_entries: int = STRIPE_ENTRIES,
) -> JaccardJoin:
    """Join the rows whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Null, empty or blank text has an empty set and matches nothing. Text is never truncated, and the threshold is
    inclusive. Duplicate rows are preserved and match each other. Rows with a null id can match too, but a component's
    id is null only if all of its members have null ids. Empty input returns empty results.
    ``pack_sets`` and ``stripe_entries`` limit the work per task and do not affect the result.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"A similarity of {percent} percent is out of range.")
    sets = find_shared_shingles(docs, shingle_words, percent)
    grouped = sets.where("digest IS NOT NULL").groupBy("digest", "size", "family")
    classes = grouped.agg(
        F.count("*").alias("documents"),
        F.min("doc_id").alias("first_id"),
        first("shingles", True).alias("shingles"),
    )
    num_shared = expr("length(shingles) div 8")
    class_cols = {
        "shared": num_shared,
        "class_linked": num_shared >= _min_overlap(col("size"), col("size"), percent),
    }
    classes = store(
        classes.withColumns({"class_id": monotonically_increasing_id(), **class_cols})
    )
    packs = store(
        _group_into_packs(classes, pack_sets).mapInArrow(
            partial(_build_packs, percent), _PACK_SCHEMA
        )
    )
    pairs = store(_candidate_pairs(packs, percent, stripe_entries))
    payloads = packs.select("pack", struct("members", "leader", "changes").alias("one"))
    with_left = skew_join(pairs, payloads, "pack")
    with_both = skew_join(
        with_left.where("pack <> partner"), payloads.toDF("partner", "other"), "partner"
    )
    # Pack pairs are small but expensive to verify, so set an explicit partition count to stop Spark coalescing them.
    repartitioned = with_both.repartition(
        get_shuffle_partitions(docs.sparkSession), "pack", "partner"
    )
    candidates = repartitioned.unionByName(
        with_left.where("pack = partner"), allowMissingColumns=True
    )
    return JaccardJoin(sets, classes, candidates, percent)


def probe_posting_lists(
    list_ids: np.ndarray, sizes: np.ndarray, positions: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate entry pairs within each posting list. Entries must be sorted by list id, size and position.

    Positional filter: two sets cannot overlap by more than the shorter suffix starting at their rarest common shingle.
    """
    keys = list_ids << 32 | sizes
    block_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    block_keys = keys[block_starts]
    min_sizes = -(-percent * sizes // 100)
    max_sizes = np.clip(
        (sizes - positions) * (100 + percent) // percent - sizes, 0, sizes
    )
    probes, blocks = expand_ranges(
        np.searchsorted(block_keys, list_ids << 32 | min_sizes),
        np.searchsorted(block_keys, list_ids << 32 | max_sizes, "right"),
    )
    block_sizes = sizes[block_starts[blocks]]
    last_position = block_sizes - np.ceil(
        _min_overlap(sizes[probes], block_sizes, percent)
    ).astype(np.int64)
    entry_keys = np.searchsorted(block_keys, keys) << 32 | positions
    probe_idx, entries = expand_ranges(
        block_starts[blocks],
        np.searchsorted(entry_keys, blocks << 32 | last_position, "right"),
    )
    return probes[probe_idx], entries


@dataclass(frozen=True)
class Pack:
    """Delta-encoded sets: a sorted ``leader`` set plus each member's ``changes`` from it, sorted by shingle."""

    count: int
    leader: np.ndarray
    changes: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> "Pack":
        """Delta-encode the sets, choosing the leader that minimizes the number of changes."""
        shingles = np.concatenate(sets)
        member_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        leader = np.sort(
            sets[np.bincount(member_ids, 2 * counts[inverse] - len(sets)).argmax()]
        )
        parts = []
        for member_id, member in enumerate(map(np.sort, sets)):
            for sign, changed in (
                (1, member[~_isin_sorted(member, leader)]),
                (-1, leader[~_isin_sorted(leader, member)]),
            ):
                parts.append(np.empty(len(changed), _DELTA_DTYPE))
                parts[-1]["shingle"], parts[-1]["member"], parts[-1]["sign"] = (
                    changed,
                    member_id,
                    sign,
                )
        changes = np.concatenate(parts)
        return cls(
            len(sets), leader, changes[np.argsort(changes["shingle"], kind="stable")]
        )

    def overlaps(self, other: "Pack") -> np.ndarray:
        """Return the pairwise intersection sizes of the two packs' members, derived from the leaders' overlap."""
        leader_overlaps = np.count_nonzero(
            _isin_sorted(self.leader, other.leader)
        ) + other._changes_within(self.leader)
        overlaps = leader_overlaps + self._changes_within(other.leader)[:, None]
        changed_in_both = np.intersect1d(
            self.changes["shingle"], other.changes["shingle"]
        )
        for start in range(0, len(changed_in_both), _SHINGLES_AT_ONCE):
            shingles = changed_in_both[start : start + _SHINGLES_AT_ONCE]
            overlaps += (self._signs(shingles) @ other._signs(shingles).T).astype(
                np.int64
            )
        return overlaps

    def _changes_within(self, shingles: np.ndarray) -> np.ndarray:
        deltas = self.changes[_isin_sorted(self.changes["shingle"], shingles)]
        return np.bincount(deltas["member"], deltas["sign"], self.count).astype(
            np.int64
        )

    def _signs(self, shingles: np.ndarray) -> np.ndarray:
        deltas = self.changes[_isin_sorted(self.changes["shingle"], shingles)]
        signs = np.zeros((self.count, len(shingles)), np.float32)
        signs[deltas["member"], np.searchsorted(shingles, deltas["shingle"])] = deltas[
            "sign"
        ]
        return signs


def _min_overlap[Sizes](left_size: Sizes, right_size: Sizes, percent: int) -> Sizes:
    """Return the minimum overlap for sets of these sizes to match. The division is exact for integer results."""
    return percent * (left_size + right_size) / (100 + percent)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _group_into_packs(classes: DataFrame, pack_sets: int) -> DataFrame:
    """Group classes into one row per family, salting to split families with too many sets or shingles."""
    weight = greatest(col("shared") / MAX_SHINGLES_PER_PACK, lit(1 / pack_sets))
    oversized = store(
        classes.groupBy("family")
        .agg(ceil(F.sum(weight)).alias("pieces"))
        .where("pieces > 1")
    )
    salt = pmod(xxhash64("digest"), coalesce("pieces", lit(1)))
    member = struct(struct("class_id", "size", "documents").alias("member"), "shingles")
    grouped = skew_join(classes, oversized, "family", "left").groupBy("family", salt)
    return grouped.agg(collect_list(member).alias("all")).select(
        col("all.member").alias("members"), "all.shingles"
    )


def _build_packs(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        pack_ids, packs, entries = [], [], []
        for row in iter_rows([batch]):
            sets = [
                np.frombuffer(shingles, "<i8")
                for shingles in to_bytes_list(row["shingles"].values)
            ]
            class_ids, sizes, _ = _member_columns(row)
            pack_ids.append(class_ids[0])
            packs.append(Pack.of(sets))
            entries.append(_build_prefix_entries(sets, sizes, percent))
        flat_entries = pa.StructArray.from_arrays(
            list(np.hstack(entries)), ["shingle", "size", "position"]
        )
        yield pa.record_batch(
            {
                "pack": pack_ids,
                "members": batch["members"],
                "leader": [pack.leader.tobytes() for pack in packs],
                "changes": [pack.changes.tobytes() for pack in packs],
                "entries": pa.ListArray.from_arrays(
                    lengths_to_offsets([part.shape[1] for part in entries]),
                    flat_entries,
                ),
            }
        )


def _build_prefix_entries(
    sets: list[np.ndarray], sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Build index entries for the members' prefixes, keeping the lowest position per shingle and set size.

    Prefix filter: matching sets must share a prefix shingle. Shingles unique to a set occupy its first positions.
    """
    lengths = np.array([len(shingles) for shingles in sets])
    num_unshared = sizes - lengths
    member_ids, positions = expand_ranges(
        num_unshared, sizes + (-percent * sizes // 100) + 1
    )
    shingles = np.concatenate(sets)[
        (lengths_to_offsets(lengths)[:-1] - num_unshared)[member_ids] + positions
    ]
    entries = np.stack([shingles, sizes[member_ids], positions])
    entries = entries[:, np.lexsort(entries[::-1])]
    return np.delete(
        entries,
        1 + np.flatnonzero((entries[:2, 1:] == entries[:2, :-1]).all(axis=0)),
        axis=1,
    )


def _candidate_pairs(packs: DataFrame, percent: int, stripe_entries: int) -> DataFrame:
    """Find candidate (``pack``, ``partner``) pairs. Long posting lists are split into stripes, one tile per stripe pair."""
    entries = packs.select(
        "pack", (size("members") > 1).alias("several"), inline("entries")
    )
    num_stripes = ceil(F.count("*") / stripe_entries).alias("stripes")
    long_lists = store(entries.groupBy("shingle").agg(num_stripes).where("stripes > 1"))
    striped = skew_join(entries, long_lists, "shingle", "left").fillna({"stripes": 1})
    tiled = striped.withColumns(
        {
            "own": pmod(xxhash64("pack", "size"), "stripes"),
            "met": expr("explode(sequence(0L, stripes - 1))"),
        }
    )
    # A hash collision merges posting lists, which is safe because it can only add candidates.
    tile_key = xxhash64("shingle", least("own", "met"), greatest("own", "met")).alias(
        "list"
    )
    postings = tiled.select(
        tile_key, "size", "position", "pack", "several"
    ).repartition(get_shuffle_partitions(packs.sparkSession), "list")
    sorted_postings = postings.sortWithinPartitions("list", "size", "position")
    return sorted_postings.mapInArrow(
        partial(_probe_batches, percent), "pack long, partner long"
    ).distinct()


def _probe_batches(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "list"):
        list_ids, sizes, positions, packs, is_multi_member = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        probes, entries = probe_posting_lists(
            np.searchsorted(list_ids, list_ids), sizes, positions, percent
        )
        is_candidate = is_multi_member[probes] | (packs[probes] != packs[entries])
        left = packs[probes[is_candidate]]
        right = packs[entries[is_candidate]]
        pairs = pa.table(
            {"pack": np.minimum(left, right), "partner": np.maximum(left, right)}
        )
        yield from pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _member_columns(pack: pa.StructScalar) -> list[np.ndarray]:
    return [column.to_numpy() for column in pack["members"].values.flatten()]


def _verify_pack_pair(
    pair: pa.StructScalar, percent: int
) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Return both packs' member columns and their overlaps, zeroed below the threshold. Intra-pack pairs count once."""
    sides = [pair["one"], pair["other"] if pair["other"].is_valid else pair["one"]]
    left_members, right_members = map(_member_columns, sides)
    left_pack, right_pack = (
        Pack(
            len(side["members"]),
            np.frombuffer(side["leader"].as_py(), "<i8"),
            np.frombuffer(side["changes"].as_py(), _DELTA_DTYPE),
        )
        for side in sides
    )
    overlaps = left_pack.overlaps(right_pack)
    overlaps[
        overlaps < _min_overlap(left_members[1][:, None], right_members[1], percent)
    ] = 0
    return (
        left_members,
        right_members,
        overlaps if pair["other"].is_valid else np.triu(overlaps, 1),
    )


def _emit_similar_pairs(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in iter_rows(batches):
        (ids, sizes, _), (other_ids, other_sizes, _), overlaps = _verify_pack_pair(
            pair, percent
        )
        rows, columns = np.nonzero(overlaps)
        num_shared = overlaps[rows, columns]
        yield pa.record_batch(
            {
                "class_id": np.minimum(ids[rows], other_ids[columns]),
                "other_id": np.maximum(ids[rows], other_ids[columns]),
                "overlap": num_shared,
                "similarity": num_shared
                / (sizes[rows] + other_sizes[columns] - num_shared),
            }
        )


def _emit_spanning_edges(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each pack pair, emit an edge from each matched class to its local root, with its matching document count."""
    for batch in filter(len, batches):
        parts = []
        for pair in iter_rows([batch]):
            (ids, _, doc_counts), (other_ids, _, other_doc_counts), overlaps = (
                _verify_pack_pair(pair, percent)
            )
            adjacency = overlaps > 0
            row_roots, column_roots = _first_connected_rows(adjacency)
            parts.append([ids, ids[row_roots], adjacency @ other_doc_counts])
            parts.append([other_ids, ids[column_roots], doc_counts @ adjacency])
        edges = np.hstack(parts)
        yield pa.record_batch(list(edges[:, edges[2] > 0]), ["src", "dst", "linked"])


def _first_connected_rows(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with its component's first row, or -1 if isolated."""
    row_roots, column_roots = (np.full(count, -1) for count in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = adjacency[rows].any(axis=0) & (column_roots < 0)
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots
