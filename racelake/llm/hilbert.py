"""N-dimensional Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2 ** bits``. Consecutive indices are adjacent cells."""
    axes = cells.T.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            # If this axis has the current bit set, invert the first axis's low bits; otherwise swap their low bits.
            is_set = axis & level != 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_set, level - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    parity = np.zeros(len(cells), np.int64)
    for level in levels:
        parity ^= np.where(axes[-1] & level, level - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes ^ parity:
            keys = keys << 1 | axis >> bit & 1
    return keys
