"""Positions of points along a Hilbert curve in any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve positions of integer points (rows x dimensions, each below 2**bits).

    Follows Skilling (2004): undo the excess work of a Gray-coded traversal from the
    coarsest to the finest bit, then interleave. dimensions * bits must be at most 63.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    if dims * bits > 63:
        raise ValueError("dimensions * bits must be at most 63")
    for b in range(bits - 1, 0, -1):
        q, low = 1 << b, (1 << b) - 1
        for i in range(dims):
            set_ = (x[i] & q) != 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> b & 1)
    return key
