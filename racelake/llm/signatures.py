"""Bit-sliced Bloom signatures for a block of documents, based on Goodwin et al., "BitFunnel" (2017).

Each document has a Bloom filter of its terms. The filters are stored transposed: a *slice* holds one bit position of
every document, so ANDing a term's slices gives all documents that may contain it. Documents are grouped by filter
width. A term is inserted once for each term frequency threshold in ``LEVELS`` that it meets.
"""

from dataclasses import dataclass

import numpy as np

LEVELS = (1, 2, 3, 5, 9, 17)
NUM_HASHES = 4
MIN_BITS_PER_KEY = 10

_BITS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class Signatures:
    """A bit-packed matrix per filter width, with one row per slice, and each document's global column index."""

    groups: list[np.ndarray]
    columns: np.ndarray

    @staticmethod
    def encode(
        num_docs: int, doc_indices: np.ndarray, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[bytes, bytes]:
        """Encode filter widths and bit slices from parallel arrays of document index, term hash and term count."""
        terms_by_level = [np.flatnonzero(counts >= min_count) for min_count in LEVELS]
        keys = np.concatenate(
            [_keys(hashes[terms], level) for level, terms in enumerate(terms_by_level)]
        )
        key_doc_indices = doc_indices[np.concatenate(terms_by_level)]
        required_bits = MIN_BITS_PER_KEY * np.maximum(
            np.bincount(key_doc_indices, minlength=num_docs), 16
        )
        log2_widths = np.ceil(np.log2(required_bits)).astype(np.uint8)
        key_log2_widths = log2_widths[key_doc_indices]
        slices = []
        for log2_width in np.unique(log2_widths).tolist():
            doc_mask = log2_widths == log2_width
            key_mask = key_log2_widths == log2_width
            matrix = np.zeros((1 << log2_width, np.count_nonzero(doc_mask)), bool)
            columns = (np.cumsum(doc_mask) - 1)[key_doc_indices[key_mask]]
            for positions in _bit_positions(keys[key_mask]):
                matrix[positions & len(matrix) - 1, columns] = True
            slices.append(np.packbits(matrix, axis=1).tobytes())
        return log2_widths.tobytes(), b"".join(slices)

    @classmethod
    def decode(cls, widths: bytes, slices: bytes) -> "Signatures":
        """Deserialize the output of ``encode``."""
        log2_widths = np.frombuffer(widths, np.uint8)
        remaining = np.frombuffer(slices, np.uint8)
        groups = []
        columns = np.empty(len(log2_widths), np.intp)
        for log2_width in np.unique(log2_widths).tolist():
            doc_indices = np.flatnonzero(log2_widths == log2_width)
            columns[doc_indices] = 8 * sum(
                group.shape[1] for group in groups
            ) + np.arange(len(doc_indices))
            group_data, remaining = np.split(
                remaining, [-(-len(doc_indices) // 8) << log2_width]
            )
            groups.append(group_data.reshape(1 << log2_width, -1))
        return cls(groups, columns)

    def weighted_sums(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return, per level and document, an upper bound on the total weight of terms that meet that frequency."""
        bits_per_term = 8 * len(LEVELS) * sum(group.shape[1] for group in self.groups)
        sums = np.zeros(bits_per_term)
        chunk_size = max(_BITS_PER_CHUNK // bits_per_term, 1)
        for start in range(0, len(hashes), chunk_size):
            keys = _keys(
                hashes[start : start + chunk_size, None],
                np.arange(len(LEVELS), dtype=np.uint64),
            )
            positions = np.stack(_bit_positions(keys))
            candidates = [
                np.bitwise_and.reduce(group[positions & len(group) - 1])
                for group in self.groups
            ]
            # A level matches only if all lower levels do, which reduces the false positive rate at each level.
            matches = np.bitwise_and.accumulate(
                np.concatenate(candidates, axis=2), axis=1
            )
            sums += weights[start : start + chunk_size].astype(float) @ np.unpackbits(
                matches
            ).reshape(len(keys), -1)
        return sums.reshape(len(LEVELS), -1)[:, self.columns].astype(np.int64)


def _keys(hashes: np.ndarray, level: int | np.ndarray) -> np.ndarray:
    mixed = (hashes + level) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> 32) * np.uint64(0xBF58476D1CE4E5B9)


def _bit_positions(keys: np.ndarray) -> list[np.ndarray]:
    """Compute each key's bit positions by double hashing. Filters use only the low bits of each position."""
    base_hash = (keys >> 32).astype(np.uint32)
    stride = keys.astype(np.uint32) | 1
    return [base_hash + i * stride for i in range(NUM_HASHES)]
