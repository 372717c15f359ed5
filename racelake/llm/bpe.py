"""BPE encoding via a lookup table of distinct words, and decoding via a broadcast join with the vocabulary.

Exploding to one row per word occurrence would shuffle several times the corpus size and skew on frequent words
such as "the". Instead, documents are first split into blocks of bounded size. Each block is dictionary-encoded,
and only its dictionary of distinct words is joined with the word table.
"""

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    from_json,
    inline,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
)
from tokenizers import Tokenizer, decoders

from racelake.llm.tables import get_shuffle_partitions, store_bucketed
from racelake.llm.tasks import (
    WorkerSingleton,
    get_binary_buffers,
    to_bytes_list,
    iter_rows,
    to_single_row_list,
    compress_integers,
    iter_run_bounds,
    slice_by_text_bytes,
    decompress_integers,
)
from racelake.llm.tokenizer import assemble_token_ids, load_encoder, split_words

BLOCK_BYTES = 16 << 20
MAX_WORD_BUCKETS = 16_384
WORDS_PER_BATCH = 1 << 18

_MIN_COMPRESS_BYTES = 2048
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_BLOCK_SCHEMA = (
    "doc_ids array<long>, text_offsets binary, positions binary, buckets binary,"
    " words array<struct<bucket int, words binary>>"
)


def encode(
    docs: DataFrame, tokenizer_file: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, matching the tokenizer on the full text with no special tokens added.

    Each distinct word in the corpus is encoded exactly once, by the task that owns its bucket of the word table.
    Null or empty text yields no ids, and very long text produces an oversized block. Duplicate rows and rows with
    a null id are encoded normally. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    encoder, encoders = load_encoder(spark, tokenizer_file)
    num_partitions = get_shuffle_partitions(spark)
    split_blocks = partial(
        _split_into_blocks, block_bytes, min(4 * num_partitions, MAX_WORD_BUCKETS)
    )
    blocks = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_blocks, _BLOCK_SCHEMA
    )
    blocks = store_bucketed(
        blocks.withColumn("block", monotonically_increasing_id()), "block"
    )
    word_ids = (
        blocks.select("block", inline("words"))
        .repartition(num_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_join_word_table, encoders), "block long, bucket int, ids binary"
        )
        .groupBy("block")
        .agg(sort_array(collect_list(struct("bucket", "ids")))["ids"].alias("word_ids"))
    )
    blocks_with_ids = blocks.drop("words").join(word_ids, "block", "left")
    return blocks_with_ids.mapInArrow(
        partial(_scatter_token_ids, encoder.id_type), "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace each row's ``ids`` with the decoded ``text``, including special tokens. Other columns pass through.

    Null or empty ids decode to an empty string. Out-of-vocabulary ids are skipped, matching the tokenizer.
    The fixed-size vocabulary is broadcast, which keeps each row's pieces contiguous and avoids a shuffle.
    Supports tokenizers with a byte-level decoder or no decoder; any other raises ``ValueError``.
    """
    vocabulary, separator = _pieces(Tokenizer.from_file(tokenizer_file))
    row_schema = encoded.drop("ids", "text").schema
    # Each column and nesting level adds per-token overhead, so serialize the pass-through columns as one JSON value.
    row_json = to_json(
        struct(*(f"`{name}`" for name in row_schema.names)), _LOSSLESS_JSON_OPTIONS
    )
    tokens = encoded.select(row_json.alias("row"), posexplode_outer("ids"))
    tokens = tokens.selectExpr(
        "if(coalesce(pos, 0) = 0, row, NULL) AS row", "col AS id"
    )
    pieces = tokens.join(
        broadcast(encoded.sparkSession.createDataFrame(vocabulary)), "id", "left"
    )
    texts = pieces.select("row", "piece").mapInArrow(
        partial(_concat_pieces, separator), "row string, text string"
    )
    return texts.withColumn(
        "row", from_json("row", row_schema, _LOSSLESS_JSON_OPTIONS)
    ).select("row.*", "text")


def _split_into_blocks(
    block_bytes: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its distinct words grouped by word table hash bucket."""
    for batch in slice_by_text_bytes(batches, block_bytes):
        words, text_offsets = split_words(batch["text"])
        bucket_ids = (
            np.fromiter(
                map(xxhash.xxh32_intdigest, to_bytes_list(words.dictionary)), np.uint32
            )
            % buckets
        )
        order = np.argsort(bucket_ids, kind="stable")
        sorted_words = to_bytes_list(words.dictionary.take(order))
        word_lists = pa.array(
            [
                _serialize_list(sorted_words[start:stop])
                for start, stop in iter_run_bounds(bucket_ids[order])
            ],
            pa.binary(),
        )
        grouped = pa.StructArray.from_arrays(
            [np.unique(bucket_ids).astype(np.int32), word_lists], ["bucket", "words"]
        )
        yield pa.record_batch(
            {
                "doc_ids": to_single_row_list(batch["doc_id"]),
                "text_offsets": [compress_integers(text_offsets)],
                "positions": [compress_integers(words.indices.to_numpy())],
                "buckets": [compress_integers(bucket_ids)],
                "words": to_single_row_list(grouped),
            }
        )


def _join_word_table(
    encoders: WorkerSingleton, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map words to token ids with a streaming hash join, building the lookup table lazily, one bucket at a time."""
    current_bucket, ids_by_word = None, {}
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        word_lists = to_bytes_list(batch["words"])
        id_lists = []
        for bucket, words in zip(buckets.tolist(), map(_deserialize_list, word_lists)):
            if bucket != current_bucket:
                current_bucket, ids_by_word = bucket, {}
            if new_words := [word for word in words if word not in ids_by_word]:
                ids_by_word.update(
                    zip(new_words, encoders.get().encode_words(new_words))
                )
            id_lists.append(_serialize_list([ids_by_word[word] for word in words]))
        yield batch.drop_columns("words").append_column(
            "ids", pa.array(id_lists, pa.binary())
        )


def _scatter_token_ids(
    id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assemble each document's token ids by scattering the per-word ids to the words' original positions."""
    for block in (row.as_py() for row in iter_rows(batches)):
        word_ids = pa.array(
            list(chain.from_iterable(map(_deserialize_list, block["word_ids"] or []))),
            pa.binary(),
        )
        inverse_order = np.argsort(
            np.argsort(decompress_integers(block["buckets"]), kind="stable")
        )
        positions = decompress_integers(block["positions"])
        text_offsets = decompress_integers(block["text_offsets"])
        for start, stop in iter_run_bounds(text_offsets[:-1] // WORDS_PER_BATCH):
            bounds = text_offsets[start : stop + 1]
            codes = inverse_order[positions[bounds[0] : bounds[-1]]]
            ids, offsets = assemble_token_ids(
                word_ids, codes, bounds - bounds[0], id_type
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"][start:stop], pa.int64()),
                    "ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.astype(np.int32)
                    ),
                }
            )


def _pieces(tokenizer: Tokenizer) -> tuple[pa.Table, bytes]:
    """Return a lookup table from token id to decoded bytes, and the separator that prefixes every piece."""
    tokens, ids = zip(*tokenizer.get_vocab().items())
    if tokenizer.decoder is None:
        pieces = [f" {token}".encode() for token in tokens]
        separator = b" "
    elif isinstance(tokenizer.decoder, decoders.ByteLevel):
        # Visible Latin-1 bytes map to themselves; all other bytes map to code points starting at 256.
        printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
        remapped = sorted(set(range(256)) - set(printable))
        char_to_byte = {chr(byte): byte for byte in printable} | {
            chr(256 + i): byte for i, byte in enumerate(remapped)
        }
        decoded = (
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else None
            )
            for token in tokens
        )
        pieces = [piece or token.encode() for piece, token in zip(decoded, tokens)]
        separator = b""
    else:
        raise ValueError(
            f"A {type(tokenizer.decoder).__name__} decoder cannot be applied piece by piece."
        )
    return pa.table({"id": pa.array(ids, pa.int32()), "piece": pieces}), separator


def _concat_pieces(
    separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate pieces into documents. Each non-null ``row`` starts a new document, which may span batches."""

    def to_record_batch(docs: list[tuple[str, bytearray]]) -> pa.RecordBatch:
        texts = [
            text.removeprefix(separator).decode(errors="replace") for _, text in docs
        ]
        return pa.record_batch({"row": [row for row, _ in docs], "text": texts})

    docs = []
    for batch in batches:
        data, offsets = get_binary_buffers(batch["piece"])
        doc_starts = np.flatnonzero(
            batch["row"].is_valid().to_numpy(zero_copy_only=False)
        )
        continuation, *doc_chunks = np.split(data, offsets[doc_starts])
        if docs:
            docs[-1][1].extend(continuation.data)
        docs += zip(
            batch["row"].take(doc_starts).to_pylist(),
            (bytearray(chunk.data) for chunk in doc_chunks),
        )
        if len(docs) > 1:
            yield to_record_batch(docs[:-1])
            docs = docs[-1:]
    if docs:
        yield to_record_batch(docs)


def _serialize_list(values: list[bytes]) -> bytes:
    """Pickle a list, compressing only if large: on big clusters, overhead adds up over thousands of lists per block."""
    packed = pickle.dumps(values)
    return (
        zstandard.compress(packed, 1) if len(packed) >= _MIN_COMPRESS_BYTES else packed
    )


def _deserialize_list(packed: bytes) -> list[bytes]:
    return pickle.loads(
        packed if packed.startswith(pickle.PROTO) else zstandard.decompress(packed)
    )
