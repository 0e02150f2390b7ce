"""Vectorised word and shingle hashing over whole Arrow string columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. All functions work on the column's own buffers, a
bounded slice of rows at a time, so memory follows the slice and not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
PIECE_BYTES = 1 << 16  # hashed at once, so that a very long text takes no more memory than others
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_rng = np.random.default_rng(20231001)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = int(_rng.integers(1, 2**62)) * 2 + 1
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _SHIFT)) * _ODD
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(1, dtype=np.uint64)
    step = base
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(step)])
        step = step * step % 2**64
    return out[:n]


_POWERS_UP = _powers(_BASE, PIECE_BYTES)
_POWERS_DOWN = _powers(pow(_BASE, -1, 2**64), PIECE_BYTES)


def _run_hashes(data: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the bytes of ``data`` from each start to the next; only those where ``counts`` holds count."""
    out = np.zeros(len(starts), np.uint64)
    for low in range(int(starts[0]) if len(starts) else 0, len(data) if len(starts) else 0, PIECE_BYTES):
        high = min(low + PIECE_BYTES, len(data))
        values = _BYTE_VALUE[data[low:high]]
        values *= _POWERS_UP[: high - low]
        values *= counts[low:high]
        first, end = np.searchsorted(starts, low, side="right") - 1, np.searchsorted(starts, high)
        at = np.maximum(starts[first:end] - low, 0)
        scale = _POWERS_DOWN[at]
        if starts[first] < low:  # goes on from the piece before
            scale[0] = pow(_BASE, low - int(starts[first]), 2**64)
        out[first:end] += np.add.reduceat(values, at) * scale
    return mix(out)


@dataclass
class WordRuns:
    """The words of some texts: hash, first byte and length of each, and each text's range."""

    data: np.ndarray      # the texts' bytes, lower-cased if asked for
    text_at: np.ndarray   # byte offset of each text, one more than there are texts
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray     # index of each text's first word, one more than there are texts

    def __len__(self) -> int:
        return len(self.text_at) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes and text offsets; a null text is empty."""
    column = pc.fill_null(column, "")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < batch.num_rows:
        before = sizes[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield batch.slice(row, end - row)
        row = end


def find_words(column: pa.Array, lower: bool = True, breaks: np.ndarray = _IS_SPACE) -> WordRuns:
    """Locate and hash every word of every text of the column.

    ``breaks`` marks the bytes (256 booleans) that separate words.
    """
    raw, at = text_bytes(column)
    n = len(raw)
    if not n:
        none = np.zeros(0, np.int64)
        return WordRuns(raw, at, np.zeros(0, np.uint64), none, none, np.zeros(len(at), np.int64))
    data = _LOWER[raw] if lower else raw
    inside = ~breaks[data]
    joined = np.empty(n + 1, dtype=bool)  # whether a byte and the one before it can share a word
    joined[1:n] = inside[:-1]
    joined[n] = False
    joined[at] = False
    starts = np.flatnonzero(inside & ~joined[:n])
    follows = np.zeros(n, dtype=bool)
    follows[:-1] = inside[1:] & joined[1:n]
    ends = np.flatnonzero(inside & ~follows) + 1
    return WordRuns(data, at, _run_hashes(data, inside, starts), starts, ends, np.searchsorted(starts, at))


def windows(words: WordRuns, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``size`` words; also give each text's first window.

    A text with fewer words, but at least one, has its whole word sequence as its
    only window. A text without words has none.
    """
    n = len(words.hashes)
    counts = np.diff(words.first)
    full = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        full[: n - k] += words.hashes[k:] * _PLACE[k]
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(per_text)])
    picked = np.repeat(words.first[:-1] - first[:-1], per_text) + np.arange(first[-1])
    out = full[picked]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.first[i]: words.first[i + 1]]
        out[first[i]] = np.sum(own * _PLACE[: len(own)], dtype=np.uint64) + np.uint64(len(own))
    return mix(out), first


def line_hashes(words: WordRuns) -> tuple[np.ndarray, np.ndarray]:
    """Hash every line that has a word; also give each text's first such line."""
    data, at = words.data, words.text_at
    if not len(words.hashes):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    begins = np.union1d(np.flatnonzero(data == 10) + 1, at[:-1])
    begins = begins[begins < len(data)]
    hashes = _run_hashes(data, data != 10, begins)  # the line's end is no part of it
    filled = np.unique(np.searchsorted(begins, words.starts, side="right") - 1)
    return hashes[filled], np.searchsorted(begins[filled], at)
