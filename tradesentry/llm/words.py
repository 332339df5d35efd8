"""Words of many texts at once, found and hashed with array operations on their UTF-8 bytes.

A word is a run of characters other than space and the control characters 9
to 13. Nothing here works word by word, so a batch of texts costs a few
passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time (a longer text is handled alone).
CHUNK_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class Texts:
    """Some texts: row numbers in their batch, bytes, and where each text and word lies."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def is_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = True
    return table


def texts(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a batch of texts into runs of bounded size and find their words."""
    offsets, data = utf8(column)
    space = is_space()
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + chunk_bytes, "right")) - 1)
        bounds = offsets[begin : end + 1] - offsets[begin]
        part = data[offsets[begin] : offsets[end]]
        inside = ~space[part]
        edges = bounds[(bounds > 0) & (bounds < len(part))]
        before = np.zeros(len(part), bool)
        before[1:] = inside[:-1]
        before[edges] = False
        after = np.zeros(len(part), bool)
        after[:-1] = inside[1:]
        after[edges - 1] = False
        starts = np.flatnonzero(inside & ~before)
        yield Texts(
            slice(begin, end), part, bounds, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, bounds)
        )
        begin = end
    # Workers are used again; what one batch needed is not kept for the next stage.
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of words: a polynomial over random byte values, read off running sums."""

    def __init__(self, lower: bool = False):
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
        if lower:
            self.values[65:91] = self.values[97:123]
        self.powers = self.inverse = np.ones(1, np.uint64)

    def reader(self, data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function that gives a hash of each span of ``data``, from begins and ends."""
        if len(self.powers) <= len(data):
            size = max(len(data), CHUNK_BYTES) + 1
            self.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, _BASE)])
            self.inverse = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, _BASE_INVERSE)])
        sums, inverse = np.zeros(len(data) + 1, np.uint64), self.inverse
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        return lambda begins, ends: mix((sums[ends] - sums[begins]) * inverse[begins])

    def __call__(self, some: Texts) -> np.ndarray:
        return self.reader(some.data)(some.starts, some.ends)


def shingles(hashes: np.ndarray, first_word: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text, hashes of its runs of ``size`` words in order.

    A text with fewer words gives one hash for the whole sequence, a text
    without words none.
    """
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size):
        runs = mix(runs + hashes[i : i + len(runs)] * np.uint64(2 * i + 3))
    for begin, end in zip(first_word[:-1].tolist(), first_word[1:].tolist(), strict=True):
        if end - begin >= size:
            yield runs[begin : end - size + 1]
        elif end > begin:
            whole = np.full(1, end - begin, np.uint64)
            for h in hashes[begin:end]:
                whole = mix(whole * np.uint64(3) + h)
            yield whole
        else:
            yield runs[:0]

