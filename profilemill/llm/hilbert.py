"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np

CELLS_PER_AXIS = 256


def hilbert_keys(coords: np.ndarray) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates (0 to 255) as a big-endian key with one byte per axis."""
    axes = np.array(coords.T, np.uint8, order="C")
    for level in range(7, 0, -1):
        low_bits_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.unpackbits(axes.T[:, None, :], axis=1).reshape(
        len(coords), 8 * len(axes)
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)
