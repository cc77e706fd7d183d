"""Words and their hashes for whole columns of text at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_is_space = np.isin(np.arange(256), list(SPACES))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and their inverses."""
    def series(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return series(_BASE), series(pow(_BASE, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, bytes, row ends within them starting with 0).

    A NULL text counts as empty. A text longer than a slice stays whole.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words between ASCII white space, A-Z lower-cased.

    Returns each word's start and end, a 64-bit hash of its bytes, and for
    every text the number of words before it (with the total at the end).
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_is_space[data]
    starts = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    # Texts lie side by side: a word also ends where its text does.
    first = ends[:-1][ends[:-1] < ends[1:]]
    starts[first] = inside[1:-1][first]
    last = first[1:] - 1
    stops[last] = inside[1:-1][last]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    size = 1 << max(16, int(len(data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_lower[data].astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    hashes = mixed((sums[stops] - sums[starts]) * inverses[starts])
    return starts, stops, hashes, np.searchsorted(starts, ends)
