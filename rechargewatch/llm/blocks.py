"""Words of many texts at once, as numpy arrays.

A block is a run of rows whose texts lie behind each other in one byte array.
Hashes of words, lines and byte windows come from prefix sums of random
per-byte values times powers of an odd number, all modulo 2**64, so no step
loops over words.  Work arrays take about 80 bytes per byte of text; blocks of
``BLOCK_BYTES`` keep a task's memory flat however long its partition is, and
one longer text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C13  # odd, 3 modulo 8
_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is not a letter; bytes of non-ASCII characters stay in words.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the step and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, dtype=np.uint64))])
                for base in (_STEP, _INVERSE)
            )
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Block:
    """Texts ``data[bounds[i]:bounds[i + 1]]`` of the rows ``first .. first + len - 1`` of a batch."""

    data: np.ndarray
    bounds: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def rows(self) -> slice:
        return slice(self.first, self.first + len(self))

    def prefix(self, lower: bool) -> np.ndarray:
        """Prefix sums from which ``hashes`` takes the hash of any byte range."""
        values = _BYTE_VALUES[LOWER_ASCII] if lower else _BYTE_VALUES
        up, _ = _POWERS.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * up[:-1], out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        _, down = _POWERS.upto(len(self.data) + 1)
        return (sums[end] - sums[start]) * down[start]

    def spans(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run without a separator byte, inside single rows."""
        inside = ~separator[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = self.bounds[:-1][np.diff(self.bounds) > 0]
        opens[filled] = inside[filled]
        last = self.bounds[1:][np.diff(self.bounds) > 0] - 1
        closes[last] = inside[last]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    def words(self, lower: bool = True, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of each word, and ``ends``: words of row i are ``ends[i] .. ends[i + 1]``."""
        start, end = self.spans(separator)
        return mix(self.hashes(self.prefix(lower), start, end)), np.searchsorted(start, self.bounds)

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[self.bounds])


def row_of(ends: np.ndarray) -> np.ndarray:
    """The row each item belongs to, from the bounds of the rows' items."""
    return np.repeat(np.arange(len(ends) - 1), np.diff(ends))


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of at most ``limit`` bytes, or one row."""
    column = column.cast(pa.large_string())
    n = len(column)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=n + column.offset + 1)[column.offset :] if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield Block(raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], first)
        first = last
