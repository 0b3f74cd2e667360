"""Whole-batch tokenising of Arrow text columns with numpy.

Words are maximal runs of bytes other than the six ASCII white-space characters
(0x20, 0x09-0x0D); A-Z are lower-cased, all other characters stay as they are.
Each word is known by a 64-bit hash that is the same in every process, so counts
and joins on words move eight bytes instead of a string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 1 << 15

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2 ... modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, SLICE_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES + 1)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & _MASK)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xCA9B0C7EBA1DA115)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of a run of rows: byte range and row bounds; row i has words rows[i]:rows[i+1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(out):
            first = int(self.starts[i])
            j = max(i + 1, int(np.searchsorted(self.ends, first + SLICE_BYTES, "right")))
            part = _BYTE[self.data[first:int(self.ends[j - 1])]]
            up, down = _UP, _DOWN
            if len(part) >= len(up):
                up, down = _powers(_BASE, len(part) + 1), _powers(pow(_BASE, -1, 1 << 64), len(part) + 1)
            total = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(part * up[:len(part)], out=total[1:])
            at = self.starts[i:j] - first
            out[i:j] = (total[self.ends[i:j] - first] - total[at]) * down[at]
            i = j
        return mix(out)

    def texts(self, which: np.ndarray) -> list[bytes]:
        """The bytes of the chosen words."""
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets of the rows in those bytes); null
    counts as empty.  A longer row forms a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        j = min(j, n)
        yield i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j
    pa.default_memory_pool().release_unused()


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the lower-cased words of each row."""
    data = LOWER[data]
    n = len(data)
    inside = ~SPACE[data]
    start, end = inside.copy(), inside.copy()
    if n:
        start[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        cut = offsets[(offsets > 0) & (offsets < n)]
        start[cut] = inside[cut]
        end[cut - 1] = inside[cut - 1]
    starts = np.flatnonzero(start)
    return Words(data, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets))
