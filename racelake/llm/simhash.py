"""SimHash near-duplicate detection (Charikar, "Similarity estimation techniques from rounding algorithms", 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct

from racelake.graph.components import connected_components
from racelake.graph.model import Graph
from racelake.llm.tables import select_one_per_key, row_key, store, exclude_by_key
from racelake.llm.trie_join import SUBTREE_SIZE, find_hamming_edges
from racelake.operators.joins import skew_join

HASH_SEED = 42
_SHINGLES_AT_ONCE = (1 << 16) - 1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is labeled with
    its smallest id. A null, empty or blank text has fingerprint 0 and is matched like any other. Texts are never
    truncated, and duplicate rows are preserved. Rows with a null id are matched too, but ``component_id`` is null only
    if every id in the component is null. Empty input returns an empty result.
    """
    fingerprints_df, components_df = _compute_fingerprints_and_components(
        docs, shingle_words, max_distance, subtree_size
    )
    component_ids_df = components_df.groupBy("component").agg(
        F.min("first")["key"]["id"].alias("component_id")
    )
    labeled_df = skew_join(components_df, component_ids_df, "component").select(
        "fingerprint", "component_id"
    )
    return skew_join(
        fingerprints_df.select(col("key.id").alias("doc_id"), "fingerprint"),
        labeled_df,
        "fingerprint",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unchanged row per ``find_near_duplicates`` component: the one with the smallest id, even if tied."""
    fingerprints_df, components_df = _compute_fingerprints_and_components(
        docs, shingle_words, max_distance, SUBTREE_SIZE
    )
    canonical_df = components_df.groupBy("component").agg(
        F.min("first")["key"].alias("key"), lit(True).alias("kept")
    )
    key_counts_df = (
        fingerprints_df.groupBy("key").count().join(canonical_df, "key", "left")
    )
    duplicates_df = store(
        key_counts_df.where("kept IS NULL OR count > 1").select("key", "kept")
    )
    # A window, which shuffles the texts, is only needed if a canonical row is itself duplicated.
    if duplicates_df.where("kept").isEmpty():
        return exclude_by_key(docs, row_key("text"), duplicates_df.select("key"))
    return select_one_per_key(docs, row_key("text"), canonical_df.select("key"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its XXH64 shingle hashes, including duplicates.

    Lowercasing and whitespace splitting are ASCII-only. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _simhash_fingerprint(text: Column, shingle_words: int) -> Column:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _compute_fingerprints_and_components(
    docs: DataFrame, shingle_words: int, max_distance: int, subtree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each distinct fingerprint's first row and connected component.

    Fingerprints are deduplicated before any join, so exact duplicates do not increase the join size.
    """
    fingerprint_col = _simhash_fingerprint(col("text"), shingle_words)
    fingerprints_df = store(
        docs.select(row_key("text").alias("key"), fingerprint_col.alias("fingerprint"))
    )
    first_row = F.min(struct(col("key.id").isNull().alias("without_id"), "key")).alias(
        "first"
    )
    distinct_df = store(fingerprints_df.groupBy("fingerprint").agg(first_row))
    edges_df = find_hamming_edges(distinct_df, max_distance, subtree_size)
    components_df = connected_components(
        Graph(distinct_df.select(col("fingerprint").alias("id")), edges_df)
    )
    return fingerprints_df, distinct_df.join(
        components_df.withColumnRenamed("id", "fingerprint"), "fingerprint"
    )
