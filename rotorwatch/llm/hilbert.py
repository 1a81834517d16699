"""Hilbert curve indexing (Skilling, 2004). Points that are close on the curve are close in space."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates, which must be below ``2 ** bits``."""
    if coords.shape[1] * bits > 63:
        raise ValueError("a key holds 63 bits at most")
    axes = coords.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are the Gray-coded index, so each key bit is the cumulative XOR of the bits up to it.
    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys
