"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's token counts are feature-hashed into a vector and projected to a few dimensions. Documents are sorted
along a Hilbert curve through that space, and the resulting token stream is split into sequences. Only the last
sequence of the corpus needs padding.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from racelake.llm.hilbert import hilbert_keys
from racelake.llm.offsets import salt_from_row_position, with_offsets
from racelake.llm.tables import store
from racelake.llm.tasks import (
    WorkerSingleton,
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    release_memory,
    iter_run_bounds,
    slice_by_text_bytes,
)
from racelake.llm.tokenizer import load_encoder

FEATURE_BITS = 9
DIMENSIONS = 4
BITS_PER_DIMENSION = 9
TOKENS_PER_BATCH = 1 << 21
# Tokenization needs over 10x a slice's size in memory, and earlier stages may have already raised worker memory usage.
SLICE_BYTES = 3 << 20

# Number of doc_id hash bits appended to the Hilbert key, to spread large duplicate groups across range buckets.
_TIEBREAK_BITS = 17
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs_df: DataFrame, tokenizer_file: str, length: int, end_id: int, seed: int = 0
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split them into chunks that fill sequences of ``length`` tokens.

    Each chunk has a ``doc_id``, ``start`` within the document, ``length``, the document's ``doc_tokens``, a
    ``sequence_id``, ``offset`` within that sequence, and ``ids`` as little-endian uint32. Every token belongs to
    exactly one chunk. Null or empty text produces only ``end_id``, and long text spans multiple sequences. Documents
    with the same Hilbert key are ordered by a hash of ``doc_id``, in unspecified order if that id also matches.
    Duplicate rows and rows with a null id are all packed, across multiple tasks if there are many. Empty input
    returns no chunks.
    """
    encoder, encoders = load_encoder(docs_df.sparkSession, tokenizer_file)
    tokenized_df = docs_df.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_tokenize_with_curve_keys, encoders, end_id, seed),
        "doc_id long, place long, doc_tokens long, ids binary",
    )
    sort_key = shiftleft("place", _TIEBREAK_BITS) + shiftrightunsigned(
        xxhash64("doc_id"), 64 - _TIEBREAK_BITS
    )
    materialized_df = store(tokenized_df.withColumn("place", sort_key))
    offsets_df = with_offsets(
        materialized_df,
        "place",
        ["doc_id", "ids"],
        col("doc_tokens"),
        salt_from_row_position(),
    )
    return offsets_df.select("doc_id", "before", "ids").mapInArrow(
        partial(_chunk_batches, encoder.id_type, length), _CHUNK_SCHEMA
    )


def build_sequences(chunks_df: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Assemble ``pack_documents`` chunks into sequences with ``sequence_id``, ``n_tokens``, ``doc_ids`` and ``ids``.

    A short sequence is padded to ``length``, unless its size is a power of two.
    """
    grouped_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(length - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        concat(ids, padding).alias("ids"),
    )


def _tokenize_with_curve_keys(
    encoders: WorkerSingleton, end_id: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    projection = np.random.default_rng(seed).standard_normal(
        (1 << FEATURE_BITS, DIMENSIONS)
    )
    for batch in slice_by_text_bytes(batches, SLICE_BYTES):
        release_memory()
        ids, offsets = encoders.get().encode_texts(batch["text"], end_id)
        features = (ids * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)
        # The square roots of relative token frequencies form a unit vector, so each projected coordinate is of order 1.
        points = [
            np.sqrt(
                np.bincount(doc_features, minlength=len(projection)) / len(doc_features)
            )
            @ projection
            for doc_features in np.split(features, offsets[1:-1])
        ]
        grid_coords = (
            (np.tanh(np.array(points) / 2) + 1) / 2 * ((1 << BITS_PER_DIMENSION) - 1)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "place": hilbert_keys(grid_coords.round(), BITS_PER_DIMENSION),
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )


def _chunk_batches(
    id_type: np.dtype, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets = get_binary_buffers(batch["ids"])
        for start, stop in iter_run_bounds(
            offsets[:-1] // (TOKENS_PER_BATCH * id_type.itemsize)
        ):
            yield _split_into_chunks(batch[start:stop], id_type, length)


def _split_into_chunks(
    docs: pa.RecordBatch, id_type: np.dtype, length: int
) -> pa.RecordBatch:
    """Split documents wherever the global token offset crosses a multiple of ``length``."""
    data, offsets = get_binary_buffers(docs["ids"])
    doc_tokens = np.diff(offsets).astype(np.int64) // id_type.itemsize
    doc_starts = docs["before"].to_numpy()
    chunk_counts = (doc_starts + doc_tokens - 1) // length - doc_starts // length + 1
    doc_indices = np.repeat(np.arange(len(docs)), chunk_counts)
    sequence_ids = (
        doc_starts[doc_indices] // length
        + np.arange(len(doc_indices))
        - lengths_to_offsets(chunk_counts)[doc_indices]
    )
    chunk_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
    chunk_lengths = (
        np.minimum((doc_starts + doc_tokens)[doc_indices], (sequence_ids + 1) * length)
        - chunk_starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": chunk_starts - doc_starts[doc_indices],
            "length": chunk_lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": chunk_starts % length,
            "ids": to_binary_array(
                data.view(id_type).astype("<u4"), lengths_to_offsets(chunk_lengths)
            ),
        }
    )
