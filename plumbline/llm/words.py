"""Vectorised word splitting and hashing of whole batches of texts.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. A batch of UTF-8 texts is laid out as one byte array; the hash of any word, or
of any run of consecutive words, is the difference of two prefix sums of a polynomial modulo
2**64, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
#: Bytes of text laid out at a time; a longer text forms a slice of its own.
SLICE_BYTES = 500_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; tables of the usual size are kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values; on whole numbers sorting beats the hash table of np.unique."""
    x = np.sort(x)
    new = np.ones(len(x), bool)
    new[1:] = x[1:] != x[:-1]
    return x[new]


class Prefix:
    """Hashes of any slices of a sequence from one prefix sum."""

    def __init__(self, values: np.ndarray, base: int):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * powers(base, len(values)), out=self.sums[1:])
        self.inverse = powers(pow(base, -1, 1 << 64), len(values) + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One value for each slice [start, end), the same wherever equal content stands."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of a run of texts: where each stands in ``data`` and which text it is from."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # index of each text's first word, with the total at the end
    prefix: Prefix

    def hashes(self) -> np.ndarray:
        return self.prefix.hash(self.start, self.end)


def split(texts: list[bytes], lower: bool = False) -> Words:
    joined = b"\n".join(texts)
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    first = np.searchsorted(start, begins)
    return Words(data, start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first, Prefix(data, BYTE_BASE))


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts that hold at most ``limit`` bytes, or one longer text."""
    at = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield at, i
            at, size = i, 0
        size += len(t) + 1
    if at < len(texts):
        yield at, len(texts)
