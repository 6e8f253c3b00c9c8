"""Words of a batch of texts as NumPy arrays, read straight from Arrow's UTF-8 buffers.

A word is a run of bytes other than the six ASCII white-space characters
(space, and tab to carriage return). Those never occur inside a multi-byte
character, so working on bytes and on characters gives the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000

GAP = np.zeros(256, bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_ODD = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_ODD, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_ODD, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Texts `first` to `last` of a batch.

    data: their bytes. bounds: where each text starts in `data`, and its end.
    starts, ends: every word's place in `data`. of_text: text k holds the words
    of_text[k] to of_text[k + 1].
    """

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        up, down = _powers_up_to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offsets of its values in them; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about `size` bytes together, a longer text alone: first, last, bytes, bounds."""
    if not len(column):
        return
    data, bounds = string_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def words(column: pa.Array, lower: bool = False, fold: np.ndarray | None = None) -> Iterator[Words]:
    """The words of every text of a string column, slice by slice.

    `lower` folds A-Z only; `fold` instead names what each of the 256 bytes is read as.
    """
    fold = _LOWER if fold is None and lower else fold
    for first, last, data, bounds in slices(column):
        if fold is not None:
            data = fold[data]
        inside = np.zeros(len(data) + 2, bool)
        np.logical_not(GAP[data], out=inside[1:-1])
        begins = inside[1:] & ~inside[:-1]
        stops = ~inside[1:] & inside[:-1]
        joint = bounds[1:-1]
        joint = joint[inside[joint] & inside[joint + 1]]  # texts that touch without white space
        begins[joint] = stops[joint] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        yield Words(first, last, data, bounds, starts, ends, np.searchsorted(starts, bounds))
