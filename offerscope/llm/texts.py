"""Words and shingles of whole Arrow text columns, found with numpy.

A column's UTF-8 bytes are scanned in one go, so no Python object is made per
word. Words are told apart by 64-bit hashes that depend on their bytes only,
not on the process or the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Everything but the six ASCII white-space characters.
NOT_SPACE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII letters and digits and every character beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: A to Z become a to z; other bytes stay.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


@dataclass
class Words:
    """Words of several texts: byte ranges, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + PIECE_BYTES, "right")))
            at = self.starts[i]
            power, inverse = _powers(int(self.ends[j - 1] - at))
            sums = np.zeros(self.ends[j - 1] - at + 1, dtype=np.uint64)
            np.cumsum((self.data[at : self.ends[j - 1]] + np.uint64(1)) * power, out=sums[1:])
            starts = self.starts[i:j] - at
            out[i:j] = (sums[self.ends[i:j] - at] - sums[starts]) * inverse[starts]
            i = j
        return mix(out)


def _powers(n: int, kept: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base and of its inverse, modulo 2^64."""
    if n > PIECE_BYTES:
        return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, x, np.uint64)]) for x in (_BASE, _INVERSE))
    if not kept:
        kept["powers"] = _powers(PIECE_BYTES + 1)
    return tuple(x[:n] for x in kept["powers"])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its texts; NULL has no bytes."""
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Longest runs of bytes for which `is_word` holds; none spans two texts."""
    inside = is_word[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    start[first], end[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def row_pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most `max_bytes` of text, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a text, and each one's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(n, np.uint64)
    for i in range(size):
        sums = sums * np.uint64(_BASE) + hashes[i : i + n]
    within = np.ones(n, bool)
    for i in range(1, size):
        cut = first[1:-1] - i
        within[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(within)
    return mix(sums[at]), at


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run [start, end) of words or lines, which depends on these only."""
    power, inverse = _powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])
