"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

Suffixes are classified as smaller (S) or larger (L) than their successor.  The order of the
leftmost S suffixes of each ascent gives the order of all others in two linear scans, which
here run bucket by bucket: all suffixes that one bucket induces are placed at once.
"""

from __future__ import annotations

import numpy as np


def _classify(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(smaller, leftmost)``: S suffixes as marks, leftmost S suffixes as positions."""
    n = len(text)
    rises = np.zeros(n, np.int8)
    rises[:-1] = np.sign(text[1:].astype(np.int32) - text[:-1])
    # Equal neighbours take the type of the next position where the text changes.
    change = np.where(rises != 0, np.arange(n), n - 1)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = rises[change] > 0
    smaller[-1] = True
    return smaller, np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from ``seeds``: leftmost S suffixes in their order."""
    n, ends = len(text), np.cumsum(sizes)
    order = np.full(n, -1, np.int32)

    def place(suffixes: np.ndarray, pointers: np.ndarray, step: int) -> None:
        """Append ``suffixes`` to their buckets, in the order given."""
        heads = text[suffixes]
        by_head = np.argsort(heads, kind="stable")
        counts = np.bincount(heads, minlength=len(pointers))
        rank = np.arange(len(heads)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[pointers[heads[by_head]] + step * rank] = suffixes[by_head]
        pointers += step * counts

    seeds_of = np.split(seeds, np.cumsum(np.bincount(text[seeds], minlength=len(sizes)))[:-1])
    fronts = ends - sizes
    used = np.flatnonzero(sizes)
    for c in used:  # left to right: L suffixes behind their successors
        done = ends[c] - sizes[c]
        while done < fronts[c]:
            found = order[done: fronts[c]]
            done = fronts[c]
            before = found[found > 0] - 1
            before = before[~smaller[before]]
            if len(before):
                place(before, fronts, 1)
        before = seeds_of[c][seeds_of[c] > 0] - 1
        if len(before):
            place(before, fronts, 1)
    backs = ends - 1
    for c in used[::-1]:  # right to left: S suffixes before their successors
        done = ends[c] - 1
        while done > backs[c]:
            found = order[backs[c] + 1: done + 1][::-1]
            done = backs[c]
            before = found[found > 0] - 1
            before = before[smaller[before]]
            if len(before):
                place(before, backs, -1)
        larger = order[ends[c] - sizes[c]: fronts[c]][::-1]
        before = larger[larger > 0] - 1
        before = before[smaller[before]]
        if len(before):
            place(before, backs, -1)
        if c == used[0]:
            order[ends[c] - 1] = n - 1  # the closing symbol, the least suffix of all
    return order


def _rank(names: np.ndarray, reach: int, depth: int) -> np.ndarray:
    """Ranks of the suffixes of ``names``, exact over ``depth`` names, by recursion on pairs."""
    if reach >= depth or names.max(initial=0) == len(names) - 1:
        return names
    follower = np.zeros(len(names), np.int64)
    follower[:-reach] = names[reach:] + 1
    pairs = names.astype(np.int64) * (len(names) + 1) + follower
    return _rank(np.unique(pairs, return_inverse=True)[1], 2 * reach, depth)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` symbols at least.

    ``text`` holds small non-negative integers and ends with a 0 that occurs nowhere else.
    """
    smaller, leftmost = _classify(text)
    sizes = np.bincount(text)
    by_head = leftmost[np.argsort(text[leftmost], kind="stable")]
    order = _induce(text, smaller, by_head, sizes)
    marks = np.zeros(len(text), bool)
    marks[leftmost] = True
    ranked = order[marks[order]]  # leftmost S suffixes, sorted by the stretch up to the next one
    stop = np.empty(len(text), np.int64)
    stop[leftmost] = np.append(leftmost[1:], len(text) - 1)
    a, b = ranked[:-1], ranked[1:]
    length = stop[b] - b
    same = np.flatnonzero(stop[a] - a == length)
    at = 0
    while len(same):  # compare neighbours symbol by symbol until they differ or end
        equal = text[a[same] + at] == text[b[same] + at]
        same = same[equal]
        ended = length[same] == at
        length[same[ended]] = -1
        same = same[~ended]
        at += 1
    names = np.empty(len(text), np.int64)
    names[ranked] = np.concatenate(([0], np.cumsum(length != -1)))
    ranks = _rank(names[leftmost], 1, depth)
    return _induce(text, smaller, leftmost[np.argsort(ranks, kind="stable")], sizes)


def permuted_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(previous, common)`` by text position: the suffix before it in order, and their common prefix.

    Where both suffixes step on together, the common prefix is one shorter than at the
    position before; only the other positions are compared with the text.
    """
    n = len(text)
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    carried = np.zeros(n, bool)
    carried[1:] = (previous[1:] == previous[:-1] + 1) & (previous[:-1] >= 0)
    carried[1:] &= text[:-1] == text[previous[:-1]]
    common = np.zeros(n, np.int64)
    words = np.zeros(n + 4, np.uint64)
    words[:n] = text
    for shift in (1, 2):
        words[:-shift] |= words[shift:] << np.uint64(16 * shift)
    active = np.flatnonzero(~carried & (previous >= 0))
    while len(active):
        i, j = active + common[active], previous[active] + common[active]
        differ = words[np.minimum(i, n)] ^ words[np.minimum(j, n)]
        low = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 4, np.log2(np.maximum(low, np.uint64(1)).astype(np.float64)).astype(np.int64) // 16)
        common[active] += equal
        active = active[equal == 4]
    last = np.maximum.accumulate(np.where(carried, 0, at))
    return previous, common[last] - (at - last)
