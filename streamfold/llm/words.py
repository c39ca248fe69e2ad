"""Hashed words of whole text columns, computed on the Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words are hashed for a block of documents at once
by differences of one running polynomial, without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over the others."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n``."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, row after the last, bytes, row bounds)`` of runs of rows of
    about ``most`` bytes together; a longer text makes a block alone.  Null
    counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    _, ends, data = column.buffers()
    if len(column) == 0:
        return
    bounds = np.frombuffer(ends, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        after = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        yield row, after, data[bounds[row] : bounds[after]], bounds[row : after + 1] - bounds[row]
        row = after


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and each row's first word's index
    (with the number of words at the end)."""
    n = len(data)
    gap = np.empty(n + 1, dtype=bool)
    gap[0] = True
    gap[1:] = _SPACE[data]
    edge = gap.copy()
    edge[bounds] = True
    first = np.flatnonzero(~gap[1:] & edge[:-1])
    edge[:-1] = gap[1:]
    edge[bounds] = True
    last = np.flatnonzero(~gap[1:] & edge[1:]) + 1
    power, inverse = _powers_to(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    return mixed((total[last] - total[first]) * inverse[first]), np.searchsorted(first, bounds)


def windows(words: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each word on, and whether they all lie in
    that word's row."""
    n = len(words)
    if n < length:
        return np.zeros(n, np.uint64), np.zeros(n, dtype=bool)
    out = words[: n - length + 1].copy()
    for k in range(1, length):
        out *= _STEP
        out += words[k : n - length + 1 + k]
    full = np.zeros(n, np.uint64)
    full[: len(out)] = mixed(out)
    end = np.repeat(rows[1:], np.diff(rows))
    return full, np.arange(n) + length <= end
