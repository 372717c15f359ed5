"""Simple-8b, from Anh and Moffat, "Index compression using 64-bit words" (2010), with escapes and blocks.

The top four bits of a word select how its other 60 bits are divided into slots. A slot of all ones is an escape: its
id is stored in a separate list, so one large id does not widen the adjacent slots. Words never span blocks, and each
block's word and escape offsets are stored, so any range of blocks can be decoded independently.
"""

from dataclasses import dataclass

import numpy as np

IDS_PER_BLOCK = 2048

# Slots per word and bits per slot, by selector. The first two selectors encode runs of zeros.
SLOTS_PER_SELECTOR = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.uint8
)
BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)


@dataclass(frozen=True)
class EncodedIds:
    """Encoded ids. ``blocks`` holds each block's starting word and escape offsets, plus a final row of end offsets."""

    blocks: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned ids of up to 32 bits."""
    best_selectors = _choose_selectors(ids)
    block_starts = np.arange(0, len(ids), IDS_PER_BLOCK)
    is_word_start = np.zeros(len(ids), bool)
    # Each word's start depends on the previous word, so vectorize across blocks instead.
    cursors = block_starts
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SLOTS_PER_SELECTOR[best_selectors[cursors]]
        cursors = cursors[(cursors % IDS_PER_BLOCK != 0) & (cursors < len(ids))]
    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = selectors.astype("<u8") << 60
    is_escaped = np.zeros(len(ids), bool)
    for selector, word_indices in _group_words_by_selector(selectors):
        width = BIT_WIDTHS[selector]
        id_offsets = word_starts[word_indices]
        payload = words[word_indices]
        escape_code = (1 << width) - 1
        for slot in range(SLOTS_PER_SELECTOR[selector]):
            values = ids[slot:][id_offsets].astype(np.uint64)
            is_escaped[slot:][id_offsets[values >= escape_code]] = True
            payload |= np.minimum(values, escape_code) << slot * width
        words[word_indices] = payload
    escape_indices = np.flatnonzero(is_escaped)
    bounds = np.append(block_starts, len(ids))
    block_offsets = np.column_stack(
        [np.searchsorted(word_starts, bounds), np.searchsorted(escape_indices, bounds)]
    )
    return EncodedIds(
        block_offsets.astype("<i8"), words, ids[escape_indices].astype("<u4")
    )


def decode(encoded: EncodedIds, start: int, stop: int) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, unpacking only the blocks that contain them."""
    first_block = start // IDS_PER_BLOCK
    (first_word, first_escape), (end_word, end_escape) = encoded.blocks[
        [first_block, -(-stop // IDS_PER_BLOCK)]
    ]
    words = encoded.words[first_word:end_word]
    selectors = (words >> 60).astype(np.uint8)
    slot_counts = SLOTS_PER_SELECTOR[selectors].astype(np.int64)
    word_starts = np.cumsum(slot_counts) - slot_counts
    ids = np.zeros(slot_counts.sum(), "<u4")
    is_escaped = np.zeros(len(ids), bool)
    for selector, word_indices in _group_words_by_selector(selectors):
        width = BIT_WIDTHS[selector]
        id_offsets = word_starts[word_indices]
        payload = words[word_indices]
        escape_code = (1 << width) - 1
        for slot in range(SLOTS_PER_SELECTOR[selector]):
            values = payload >> slot * width & escape_code
            is_escaped[slot:][id_offsets[values == escape_code]] = True
            ids[slot:][id_offsets] = values
    ids[is_escaped] = encoded.escapes[first_escape:end_escape]
    return ids[start - first_block * IDS_PER_BLOCK : stop - first_block * IDS_PER_BLOCK]


def _group_words_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    groups = (
        (selector, np.flatnonzero(selectors == selector))
        for selector, width in enumerate(BIT_WIDTHS)
        if width
    )
    return [
        (selector, word_indices)
        for selector, word_indices in groups
        if len(word_indices)
    ]


def _choose_selectors(ids: np.ndarray) -> np.ndarray:
    """For each start position, choose the selector with the fewest bits per id, allowing at most one escape."""
    countdown = np.arange(IDS_PER_BLOCK, 0, -1, dtype=np.uint16)
    remaining_in_block = np.append(
        np.tile(countdown, len(ids) // IDS_PER_BLOCK),
        countdown[IDS_PER_BLOCK - len(ids) % IDS_PER_BLOCK :],
    )
    plain_selectors, patched_selectors = np.full(
        (2, len(ids)), len(BIT_WIDTHS) - 1, np.uint8
    )
    # Ids that fit one selector also fit every selector with fewer slots, so counting the fits finds the densest.
    for num_slots, width in zip(
        SLOTS_PER_SELECTOR.tolist()[-2::-1], BIT_WIDTHS[-2::-1]
    ):
        overflow_counts = _sliding_window_sums(
            (ids >= max((1 << width) - 1, 1)).view(np.uint8), num_slots
        )
        fits_in_block = remaining_in_block >= num_slots
        fits_patched = fits_in_block & (overflow_counts <= min(width, 1))
        if not fits_patched.any():
            break
        patched_selectors -= fits_patched
        plain_selectors -= fits_in_block & (overflow_counts == 0)
    # An escape costs half a word, so a patched word must hold over 1.5 times as many ids to save space.
    escape_saves_bits = 2 * SLOTS_PER_SELECTOR.astype(int)[
        :, None
    ] > 3 * SLOTS_PER_SELECTOR.astype(int)
    return np.where(
        escape_saves_bits.ravel()[patched_selectors << 4 | plain_selectors],
        patched_selectors,
        plain_selectors,
    )


def _sliding_window_sums(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Sum each flag with the next ``window_size - 1`` flags, using recursive doubling."""
    if window_size == 1:
        return flags
    half_sums = _sliding_window_sums(flags, window_size // 2)
    sums = half_sums.copy()
    sums[: -(window_size // 2)] += half_sums[window_size // 2 :]
    if window_size % 2:
        sums[: 1 - window_size] += flags[window_size - 1 :]
    return sums
