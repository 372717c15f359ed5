"""Read and write a tokenised corpus as Simple-8b encoded binary files, sorted by ascending ``doc_id``.

Each ``doc_id`` range is written to one file, ``tokens-<n>.s8b``, and file names sort in corpus order. A file is a
sequence of self-contained segments with the following layout. All numbers are little-endian:

    header    magic bytes "S8B1" and the CRC-32 of the segment body (u32)
    counts    row counts of the next four sections (4 x i64)
    per doc   document id and end offset of its tokens within the segment (2 x i64)
    blocks    word and escape offsets of each block of 2048 tokens, followed by the totals (2 x i64)
    words     encoded token ids (u64)
    escapes   token ids that overflow their slot (u32)
    per doc   1 if the document id is null (u8)

The Parquet table ``index`` in the same folder lists each segment with its global token offset. Spark commits it
last, so a corpus without an index is incomplete. Writes are idempotent: a retried task produces the same files.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from racelake.llm.offsets import (
    repartition_by_range_bucket,
    salt_from_text,
    with_offsets,
    with_range_buckets,
)
from racelake.llm.simple8b import EncodedIds, decode, encode
from racelake.llm.tables import get_shuffle_partitions, store
from racelake.llm.tasks import (
    WorkerSingleton,
    to_binary_array,
    get_binary_buffers,
    iter_run_bounds,
    slice_by_text_bytes,
)
from racelake.llm.tokenizer import SLICE_BYTES, WordEncoder, load_encoder
from racelake.sources.storage import to_qualified_uri, list_names, make_folder

TOKENS_PER_SEGMENT = 1 << 21

_MAGIC = b"S8B1"
_HEADER_FORMAT = "<4sI"
_COUNTS_FORMAT = "<4q"
_SEGMENT_INDEX_SCHEMA = "number long, file string, position long, size long, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    segment_ids: int = TOKENS_PER_SEGMENT,
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, write the files to an empty folder, and return the segment index.

    A null or empty text produces only ``end_id``. A very long text produces an oversized segment. Null document ids
    sort first. Rows with duplicate ids are all written, ordered by the CRC-32 of the text and then by the text, so
    that a hot key can span several files. Empty input produces an empty index and no token files.
    Executors access the folder through Arrow, so it can be on HDFS, S3, GCS or a shared mount.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    make_folder(spark, folder)
    _, encoders = load_encoder(spark, tokenizer_file)
    segments = (
        repartition_by_range_bucket(
            with_range_buckets(
                docs.select(col("doc_id").cast("long"), "text"),
                "doc_id",
                salt_from_text("text"),
            )
        )
        .sortWithinPartitions("range", "doc_id", salt_from_text("text"), "text")
        .mapInArrow(
            partial(
                _write_files,
                _to_arrow_uri(spark, folder),
                encoders,
                end_id,
                segment_ids,
            ),
            _SEGMENT_INDEX_SCHEMA,
        )
    )
    index = with_offsets(store(segments), "number", ["position"], col("n_tokens"))
    index.drop("number", "range").withColumnRenamed("before", "start").write.parquet(
        f"{folder}/index"
    )
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. An incomplete corpus or a corrupt segment fails the job.
    """
    index = spark.read.parquet(f"{folder}/index").repartition(
        get_shuffle_partitions(spark), "start"
    )
    read_partition = partial(_read_segments, _to_arrow_uri(spark, folder))
    return index.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3[an]:", "s3:", to_qualified_uri(spark, folder))


def _write_files(
    uri: str,
    encoders: WorkerSingleton,
    end_id: int,
    segment_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one file per range bucket, one segment at a time, and yield the segment index rows."""
    fs, folder = FileSystem.from_uri(uri)
    slices = slice_by_text_bytes(batches, SLICE_BYTES)
    range_slices = (
        batch[start:stop]
        for batch in slices
        for start, stop in iter_run_bounds(batch["range"].to_numpy())
    )
    for range_id, parts in groupby(range_slices, lambda part: part["range"][0].as_py()):
        file_name = f"tokens-{range_id:06d}.s8b"
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        index_rows = []
        with fs.open_output_stream(temp_path) as stream:
            for docs in _rebatch_into_segments(
                _tokenize_batches(parts, encoders.get(), end_id), segment_ids
            ):
                position = stream.tell()
                stream.write(_serialize_segment(docs, encoders.get().id_type))
                index_rows.append(
                    {
                        "number": range_id,
                        "file": file_name,
                        "position": position,
                        "size": stream.tell() - position,
                        "n_documents": len(docs),
                        "n_tokens": docs["n_tokens"].sum().as_py(),
                    }
                )
        fs.move(temp_path, f"{folder}/{file_name}")
        yield pa.RecordBatch.from_pylist(index_rows)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: WordEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise each document and record its running token offset across the batches in ``before``."""
    token_offset = 0
    for batch in batches:
        ids, offsets = encoder.encode_texts(batch["text"], end_id)
        counts = {"before": token_offset + offsets[:-1], "n_tokens": np.diff(offsets)}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **counts, "ids": to_binary_array(ids, offsets)}
        )
        token_offset += len(ids)


def _rebatch_into_segments(
    batches: Iterable[pa.RecordBatch], segment_ids: int
) -> Iterator[pa.RecordBatch]:
    """Group documents by token offset in the file, so that segment boundaries do not depend on input batching."""
    parts = (
        batch[start:stop]
        for batch in batches
        for start, stop in iter_run_bounds(batch["before"].to_numpy() // segment_ids)
    )
    for _, segment_parts in groupby(
        parts, lambda part: part["before"][0].as_py() // segment_ids
    ):
        yield pa.concat_batches(segment_parts)


def _serialize_segment(docs: pa.RecordBatch, id_type: np.dtype) -> bytes:
    data, offsets = get_binary_buffers(docs["ids"])
    encoded = encode(data.view(id_type))
    documents = np.column_stack(
        [docs["doc_id"].fill_null(0).to_numpy(), offsets[1:] // id_type.itemsize]
    )
    sections = [documents.astype("<i8"), encoded.blocks, encoded.words, encoded.escapes]
    counts = struct.pack(_COUNTS_FORMAT, *map(len, sections))
    null_mask = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
    body = b"".join(
        [counts, *(section.tobytes() for section in [*sections, null_mask])]
    )
    return struct.pack(_HEADER_FORMAT, _MAGIC, zlib.crc32(body)) + body


def _read_segments(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for segment in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{segment['file']}") as stream:
            segment_bytes = stream.read_at(segment["size"], segment["position"])
        body = segment_bytes[struct.calcsize(_HEADER_FORMAT) :]
        if not segment_bytes.startswith(
            struct.pack(_HEADER_FORMAT, _MAGIC, zlib.crc32(body))
        ):
            raise ValueError(
                f"{segment['file']} is damaged in the segment at byte {segment['position']}."
            )
        yield _deserialize_segment(body, segment["start"])


def _deserialize_segment(body: bytes, token_offset: int) -> pa.RecordBatch:
    n_documents, n_blocks, n_words, n_escapes = struct.unpack_from(_COUNTS_FORMAT, body)
    layout = [
        ("documents", "<i8", (n_documents, 2)),
        ("blocks", "<i8", (n_blocks, 2)),
        ("words", "<u8", (n_words,)),
        ("escapes", "<u4", (n_escapes,)),
        ("without_id", "?", (n_documents,)),
    ]
    (sections,) = np.frombuffer(body, layout, offset=struct.calcsize(_COUNTS_FORMAT))
    doc_ids, end_offsets = sections["documents"].T
    offsets = np.append(0, end_offsets)
    ids = decode(
        EncodedIds(sections["blocks"], sections["words"], sections["escapes"]),
        0,
        end_offsets[-1],
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=sections["without_id"]),
            "start": token_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }
    )
