"""Character n-grams of whole texts, hashed to a fixed number of buckets.

An n-gram lies inside one word or touches its borders, so a misspelling shares most of them
with the word it hides.  A-Z is lower-cased; everything else is taken as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from curatio.llm.arrays import BYTE_VALUES, SPACE, chunks

LENGTHS = (4, 5)
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS

PADDING = 500
"""Neutral n-grams added to every mean, so that a few rare ones don't decide a short text."""

_CHUNK = 250_000
_PLAIN = np.arange(256)
_PLAIN[ord("A"): ord("Z") + 1] += 32
_PLAIN[SPACE] = 0x20
_VALUES = BYTE_VALUES[_PLAIN]
_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, ``(valid, bucket)`` of the n-gram that starts at each byte."""
    values, size = _VALUES[data], len(data)
    inner = SPACE[data]
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    hashes, broken = values, np.zeros(size, bool)
    for n in range(2, max(LENGTHS) + 1):
        hashes = hashes[: size - n + 1] * _BASE + values[n - 1:]
        if n > 2:  # no separator between the first and the last byte
            broken = broken[: size - n + 1] | inner[n - 2: size - 1]
        if n in LENGTHS:
            ok = left[: len(hashes)] >= n
            ok &= ~broken[: len(hashes)]
            yield ok, ((hashes ^ (hashes >> np.uint64(29))) * _SPREAD >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last in chunks(offsets, _CHUNK):
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]


def bag_means(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's n-grams and the padding; 0 for a text that has none."""
    means = np.zeros(len(offsets) - 1)
    for first, last, part, edges in _pieces(data, offsets):
        total, count = np.zeros(last - first), np.zeros(last - first)
        for ok, buckets in ngram_buckets(part, edges):
            at = np.minimum(edges, len(ok))
            sums = np.zeros((2, len(ok) + 1))
            np.cumsum(weights[buckets] * ok, out=sums[0, 1:], dtype=np.float64)
            np.cumsum(ok, out=sums[1, 1:])
            total += np.diff(sums[0, at])
            count += np.diff(sums[1, at])
        means[first:last] = total / (count + PADDING)
    return means


def bags(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(buckets, shares)`` of each text: its distinct n-gram buckets and how often each occurs."""
    for first, last, part, edges in _pieces(data, offsets):
        found = list(ngram_buckets(part, edges))
        for start, stop in zip(edges[:-1], edges[1:]):
            own = np.concatenate([b[start:stop][ok[start:stop]] for ok, b in found])
            buckets, counts = np.unique(own, return_counts=True)
            yield buckets, (counts / (len(own) + PADDING)).astype(np.float32)
