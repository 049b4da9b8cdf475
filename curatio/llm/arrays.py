"""Texts as flat numpy arrays: byte buffers, words, rolling hashes and window minima.

Arrow hands a task whole batches of texts in one byte buffer.  The functions here work on
that buffer at once, so per-byte and per-word work stays in numpy and no Python loop runs
over documents.  All hashes are 64-bit polynomials over random values, taken modulo 2**64,
so the hash of any stretch follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000
"""Text handled at once; a longer document makes a chunk of its own."""

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
"""The bytes that separate words: space and the ASCII controls from tab to return."""


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string or binary column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("" if "string" in str(column.type) else b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents that hold about ``size`` bytes each."""
    first, last = 0, len(offsets) - 1
    while first < last:
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(stop, last)
        first = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of any stretch of a sequence, by prefix sums of a polynomial."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        powers, self.inverse = self._tables(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    @classmethod
    def _tables(cls, base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of ``base`` (odd) and of its inverse modulo 2**64."""
        if base not in cls._powers or len(cls._powers[base][0]) < n:
            tables = []
            for b in (base, pow(base, -1, 1 << 64)):
                steps = np.full(max(n, 1 << 16), b, np.uint64)
                steps[0] = 1
                tables.append(np.cumprod(steps, dtype=np.uint64))
            cls._powers[base] = tuple(tables)
        return cls._powers[base]

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each ``values[start:end]``."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def grams(self, length: int) -> np.ndarray:
        """Hash of every stretch of ``length`` consecutive values."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length: length + n] - self.sums[:n]) * self.inverse[:n])


BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
"""A fixed random value for each byte."""


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte range of each word, and the first word of each document.

    ``first`` has one more entry than there are documents; no word crosses documents.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = SPACE[data]
    filled = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
    before = np.empty_like(space)
    before[0], before[1:] = True, space[:-1]
    before[filled] = True
    starts = np.flatnonzero(before & ~space)
    after = np.empty_like(space)
    after[-1], after[:-1] = True, space[1:]
    after[filled[1:] - 1] = True
    return starts, np.flatnonzero(after & ~space) + 1, np.searchsorted(starts, offsets)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window of ``width`` consecutive values, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:]) if len(values) > reach else values[:0]
        reach *= 2
    rest = width - reach
    if rest:
        values = np.minimum(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values


def winnowed_runs(sequence: Rolling, first: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Group the windows of each document by the seed they are anchored on.

    A window is ``window`` consecutive values of one document, and its anchor the first of
    the least hashes of the ``seed``-long stretches in it, so equal windows have equal
    anchors wherever they stand.  ``first`` gives each document's first value (and the end).
    Returns, for each run of neighbouring windows on one anchor: document, first window,
    number of windows and the anchor's hash.  No window occurs twice in a run.
    """
    grams = sequence.grams(seed)
    anchors = window_minima(grams, window - seed + 1)
    room = np.repeat(first[1:], np.diff(first))[: len(anchors)]
    whole = np.flatnonzero(np.arange(len(anchors)) + window <= room)
    anchors = anchors[whole]
    new = np.ones(len(whole), bool)
    # The anchor changes when a smaller hash comes in or the anchor itself drops out.
    new[1:] = (anchors[1:] != anchors[:-1]) | (grams[whole[:-1]] == anchors[:-1]) | (np.diff(whole) > 1)
    at = np.flatnonzero(new)
    starts = whole[at]
    return np.searchsorted(first, starts, side="right") - 1, starts, np.diff(at, append=len(whole)), anchors[at]
