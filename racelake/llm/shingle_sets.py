"""Per-document word shingle sets, filtered to shingles shared with another document and ordered rarest first.

Shingles are represented by 64-bit hashes. Document frequency is computed over the corpus without a row per occurrence:
each block of documents shuffles five bytes per distinct shingle to a hash bucket, which returns a one-byte frequency
level.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from racelake.llm.tables import get_shuffle_partitions, store, store_bucketed
from racelake.llm.tasks import (
    to_binary_array,
    get_binary_buffers,
    to_bytes_list,
    iter_rows,
    lengths_to_offsets,
    to_single_row_list,
    compress_values,
    iter_run_bounds,
    slice_by_text_bytes,
    decompress_values,
    rebatch_by_key,
)
from racelake.sources.storage import scratch_folder

BLOCK_BYTES = 12 << 20
TEXT_BYTES_PER_BUCKET = 48 << 20

# Within a bucket, a shingle is keyed by the low 32 bits of its hash. Collisions can only overestimate its frequency.
_SHINGLE_COUNT_DTYPE = np.dtype([("key", "<u4"), ("documents", "u1")])
_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, digest binary, family long, shingles binary"
)


def compute_shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles.

    A text shorter than ``shingle_words`` yields one shingle, or none if it has no words. Lowercasing and whitespace
    splitting are ASCII-only.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = (hashes ^ hashes >> 29)[:-1] * np.uint64(
            0x9E3779B97F4A7C15
        ) + word_hashes[offset:]
    hashes.sort()
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def find_shared_shingles(
    docs: DataFrame, shingle_words: int, percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return a materialized table with each row's ``doc_id``, shingle set ``size`` and shared shingles.

    A set that shares less than ``percent`` of its shingles with the rest of the corpus cannot reach that similarity,
    so its remaining columns are null. Other sets get a ``digest`` of their size and shared shingles, and a ``family``
    MinHash that highly similar sets are likely to share. Only one row per digest and block stores the ``shingles``.
    """
    spark = docs.sparkSession
    raw_blocks_df = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_split_into_blocks, block_bytes),
        "doc_ids array<long>, texts binary, bytes long",
    )
    with scratch_folder(spark, "shingles") as work_dir:
        blocks_df = store_bucketed(
            raw_blocks_df.withColumn("block", monotonically_increasing_id()),
            "block",
            work_dir,
        )
        num_partitions = get_shuffle_partitions(spark)
        buckets = num_partitions * math.ceil(
            (blocks_df.agg(F.sum("bytes")).first()[0] or 1)
            / TEXT_BYTES_PER_BUCKET
            / num_partitions
        )
        levels_df = (
            blocks_df.select("block", "texts")
            .mapInArrow(
                partial(_count_block_shingles, shingle_words, buckets),
                "block long, bucket int, sightings binary",
            )
            .repartitionById(num_partitions, "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                _compute_frequency_levels, "block long, bucket int, levels binary"
            )
            .groupBy("block")
            .agg(
                sort_array(collect_list(struct("bucket", "levels")))["levels"].alias(
                    "levels"
                )
            )
        )
        joined_df = blocks_df.join(levels_df.hint("merge"), "block", "left")
        return store(
            joined_df.mapInArrow(
                partial(_build_ranked_sets, shingle_words, percent), _SHINGLE_SET_SCHEMA
            )
        )


def _split_into_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_by_text_bytes(batches, block_bytes):
        texts = docs["text"]
        yield pa.record_batch(
            {
                "doc_ids": to_single_row_list(docs["doc_id"]),
                "texts": [compress_values(texts)],
                "bytes": [texts.nbytes],
            }
        )


def _compute_block_shingle_sets(
    block: pa.StructScalar, shingle_words: int
) -> list[np.ndarray]:
    return [
        compute_shingle_set(text, shingle_words)
        for text in to_bytes_list(decompress_values(block["texts"].as_py()))
    ]


def _count_block_shingles(
    shingle_words: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document counts per shingle in ascending hash order, which is also bucket order."""
    for block in iter_rows(batches):
        shingles, doc_counts = np.unique(
            np.concatenate(_compute_block_shingle_sets(block, shingle_words)),
            return_counts=True,
        )
        partial_counts = np.empty(len(shingles), _SHINGLE_COUNT_DTYPE)
        partial_counts["key"], partial_counts["documents"] = shingles, np.minimum(
            doc_counts, 255
        )
        bucket_ids, lengths = np.unique(
            ((shingles >> 32) * buckets >> 32).astype(np.int32), return_counts=True
        )
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"], len(bucket_ids)),
                "bucket": bucket_ids,
                "sightings": to_binary_array(
                    partial_counts, lengths_to_offsets(lengths)
                ),
            }
        )


def _compute_frequency_levels(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each partial count with its shingle's ``ceil(log2(document frequency))``, which is 0 if not shared."""
    for batch in rebatch_by_key(batches, "bucket"):
        for bucket_rows in (
            batch[start:stop]
            for start, stop in iter_run_bounds(batch["bucket"].to_numpy())
        ):
            data, offsets = get_binary_buffers(bucket_rows["sightings"])
            partial_counts = data.view(_SHINGLE_COUNT_DTYPE)
            shingle_indices = np.unique(partial_counts["key"], return_inverse=True)[1]
            levels = np.ceil(
                np.log2(np.bincount(shingle_indices, partial_counts["documents"]))
            ).astype(np.uint8)
            encoded_levels = to_binary_array(
                levels[shingle_indices], offsets // _SHINGLE_COUNT_DTYPE.itemsize
            )
            yield bucket_rows.drop_columns("sightings").append_column(
                "levels", encoded_levels
            )


def _build_ranked_sets(
    shingle_words: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        shingle_sets = _compute_block_shingle_sets(block, shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        block_levels = np.frombuffer(b"".join(block["levels"].as_py() or []), np.uint8)
        all_levels = block_levels[
            np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
        ]
        digests, minhashes, payloads = ([None] * len(shingle_sets) for _ in range(3))
        seen_digests = set()
        for row, (shingles, levels) in enumerate(
            zip(shingle_sets, np.split(all_levels, lengths_to_offsets(sizes)[1:-1]))
        ):
            num_shared = np.count_nonzero(levels)
            if num_shared and 100 * num_shared >= percent * len(shingles):
                order = np.argsort(levels, kind="stable")[-num_shared:]
                ranked_shingles = shingles[order].tobytes()
                digests[row] = xxhash.xxh3_128_digest(
                    ranked_shingles, seed=len(shingles)
                )
                # MinHash only the shingles near the median frequency, to exclude both edits and boilerplate.
                near_median = (
                    np.abs(levels.astype(np.int8) - int(levels[order[num_shared // 2]]))
                    <= 1
                )
                minhashes[row] = int(shingles[near_median & (levels > 0)][0]) >> 1
                if digests[row] not in seen_digests:
                    seen_digests.add(digests[row])
                    payloads[row] = ranked_shingles
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"].values,
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "family": pa.array(minhashes, pa.int64()),
                "shingles": pa.array(payloads, pa.binary()),
            }
        )
