"""Utilities for processing Arrow batches in Python tasks."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256


class WorkerSingleton:
    """An object that is lazily initialised once per Python worker and reused across its tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Any]):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Any:
        """Return this worker's instance, creating it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]


def iter_run_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, stop)`` indices of each run of consecutive equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(keys)] if len(keys) else [])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into parallel arrays of range ids and indices."""
    lengths = np.maximum(stops - starts, 0)
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric ``key`` so that no key spans two batches. Each key's rows must fit in memory."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or pending and pending[0][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Iterate over rows without copying their large values."""
    return (row for batch in batches for row in batch.to_struct_array())


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.Array:
    """Wrap all values in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``text`` size exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        total = max(int(sizes.sum()), 1)
        for start, stop in iter_run_bounds(
            (np.cumsum(sizes) - sizes) * -(-total // max_bytes) // total
        ):
            yield batch[start:stop]
    # Workers are reused across tasks, and Arrow would otherwise retain the memory of the largest slice.
    pa.default_memory_pool().release_unused()


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy have separate allocators and cannot share freed memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their zero-based offsets. Nulls are treated as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``items`` between consecutive offsets."""
    byte_offsets = pa.array(offsets.astype(np.int64) * items.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(items)],
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes. Much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def decode_texts(values: pa.Array) -> Iterator[str]:
    """Decode each value as UTF-8. Nulls become empty strings and invalid bytes become replacement characters."""
    return (
        (value.as_py() or b"").decode(errors="replace")
        for value in values.cast(pa.binary())
    )


def compress_integers(values: np.ndarray) -> bytes:
    """Compress 32-bit integers with a byte shuffle and Zstandard, which works well when most values are small."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_integers(compressed: bytes) -> np.ndarray:
    """Decompress the output of ``compress_integers``."""
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<u4")
    )


def compress_values(values: pa.Array) -> bytes:
    """Compress a string or binary array into a single blob. Nulls are treated as empty."""
    data, offsets = get_binary_buffers(values)
    lengths = compress_integers(np.diff(offsets))
    return len(lengths).to_bytes(4) + lengths + zstandard.compress(data.tobytes(), 1)


def decompress_values(compressed: bytes) -> pa.Array:
    """Decompress the output of ``compress_values`` into a binary array."""
    data_start = 4 + int.from_bytes(compressed[:4])
    data = np.frombuffer(zstandard.decompress(compressed[data_start:]), np.uint8)
    return to_binary_array(
        data, lengths_to_offsets(decompress_integers(compressed[4:data_start]))
    )
