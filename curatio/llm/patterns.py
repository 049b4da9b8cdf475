"""Filling sequences of a fixed capacity from a histogram of lengths.

Nothing here looks at single items: a *group* is a number of sequences that hold the same
lengths, and the work depends on how many lengths there are, not on how many items.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

CLASSES = 48
"""Most length classes of the linear program."""

ROUNDS = 600
"""Rounds of multiplicative weights."""

UNIT = 8
"""Resolution of the knapsack in tokens."""

RATE, STEP = 5.0, 0.1
"""How fast a class loses weight, and the share of the scarcest class that a round supplies."""


def price_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How often each class stands in the most valuable sequence (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    order = np.argsort(sizes, kind="stable")
    ordered, values = sizes[order], prices[order]
    fits = np.searchsorted(ordered, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        best[c] = best[c - 1]
        if fits[c]:
            total = best[c - ordered[: fits[c]]] + values[: fits[c]]
            k = int(total.argmax())
            if total[k] > best[c]:
                best[c], chosen[c] = total[k], order[k]
    counts, c = np.zeros(len(sizes), np.int64), capacity
    while c > 0:
        if chosen[c] < 0:
            c -= 1
        else:
            counts[chosen[c]] += 1
            c -= sizes[chosen[c]]
    return counts


def solve_configurations(demand: np.ndarray, sizes: np.ndarray, capacity: int, rounds: int = ROUNDS) -> dict[tuple, int]:
    """Whole numbers of patterns, rounded down from the configuration linear program.

    The program asks for the fewest sequences whose patterns supply the ``demand`` of every
    class.  Classes that lag behind gain weight, and the best pattern under these weights is
    used next; the average over all rounds approaches the optimum.
    """
    demand = demand.astype(float)
    supplied = np.zeros(len(demand))
    used: dict[tuple, float] = {}
    for _ in range(rounds):
        # A class's price is its weight for each item asked for; the weight falls with what is supplied.
        lag = supplied / demand
        prices = np.exp(RATE * (lag.min() - lag)) / demand
        pattern = price_pattern(prices, sizes, capacity)
        step = STEP * (demand[pattern > 0] / pattern[pattern > 0]).min()
        supplied += step * pattern
        key = tuple(pattern.tolist())
        used[key] = used.get(key, 0) + step
    limit = (supplied / demand).max()
    return {p: int(n / limit) for p, n in used.items() if n >= limit}


class Sequences:
    """Groups of equally filled sequences, kept by free room for best fit."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []  # the different amounts of free room, sorted
        self.groups: dict[int, list[tuple[int, int]]] = {}  # by free room: first sequence and number
        self.total = 0
        self.placed: list[tuple[int, int, int, int, int]] = []  # length, first rank, number, first sequence, offset

    def _keep(self, room: int, first: int, count: int) -> None:
        if room:
            if room not in self.groups:
                insort(self.rooms, room)
                self.groups[room] = []
            self.groups[room].append((first, count))

    def open(self, parts: list[list[tuple[int, int, int]]], count: int) -> None:
        """Start ``count`` sequences; each part lists ``(length, first rank, number)`` that sum to ``count``."""
        borders = sorted({0, count, *(int(b) for part in parts for b in np.cumsum([n for _, _, n in part]))})
        at = [(0, 0)] * len(parts)  # piece and position in it
        for start, stop in zip(borders[:-1], borders[1:]):
            offset = 0
            for k, part in enumerate(parts):
                piece, used = at[k]
                length, rank, number = part[piece]
                self.placed.append((length, rank + used, stop - start, self.total + start, offset))
                offset += length
                at[k] = (piece + 1, 0) if used + stop - start == number else (piece, used + stop - start)
            self._keep(self.capacity - offset, self.total + start, stop - start)
        self.total += count

    def fit(self, length: int, rank: int, count: int) -> None:
        """Put items where they leave the least room, and open new sequences for the rest."""
        while count:
            k = bisect_left(self.rooms, length)
            if k == len(self.rooms):
                each = self.capacity // length
                whole, rest = divmod(count, each)
                for sequences, items in ((whole, each), (min(1, rest), rest)):
                    for i in range(items if sequences else 0):
                        self.placed.append((length, rank, sequences, self.total, i * length))
                        rank += sequences
                    if sequences:
                        self._keep(self.capacity - items * length, self.total, sequences)
                        self.total += sequences
                return
            room = self.rooms[k]
            first, number = self.groups[room].pop()
            if not self.groups[room]:
                del self.groups[room], self.rooms[k]
            taken = min(number, count)
            self.placed.append((length, rank, taken, first, self.capacity - room))
            self._keep(room - length, first, taken)
            if taken < number:
                self._keep(room, first + taken, number - taken)
            rank, count = rank + taken, count - taken


def _fill(histogram: np.ndarray, capacity: int, least: int) -> Sequences:
    """Deal items over ``least`` tokens by the linear program, the rest by best fit.

    The shortest place of each pattern stays open, since an item of just the right length
    often closes it without waste.
    """
    left, taken = histogram.astype(np.int64).copy(), np.zeros(len(histogram), np.int64)
    result = Sequences(capacity)
    long = np.flatnonzero(left)
    long = long[(long > least) & (long <= capacity)]
    if len(long):
        share = np.cumsum(left[long]) / left[long].sum()
        classes = [c for c in np.split(long, np.searchsorted(share, np.arange(1, CLASSES) / CLASSES)) if len(c)]
        demand = np.array([left[c].sum() for c in classes])
        sizes = np.array([-(-int(c[-1]) // UNIT) for c in classes])

        def draw(lengths: np.ndarray, count: int) -> list[tuple[int, int, int]]:
            """The next ``count`` items of a class, longest first."""
            drawn = []
            for length in lengths[::-1]:
                n = min(count, int(left[length]))
                if n:
                    drawn.append((int(length), int(taken[length]), n))
                    left[length] -= n
                    taken[length] += n
                    count -= n
                if not count:
                    break
            return drawn

        for pattern, count in solve_configurations(demand, sizes, capacity // UNIT).items():
            members = np.repeat(np.arange(len(pattern)), pattern)[::-1]
            result.open([draw(classes[k], count) for k in members[: max(1, len(members) - 1)]], count)
    for length in np.flatnonzero(left)[::-1]:
        result.fit(int(length), int(taken[length]), int(left[length]))
    return result


def fill_sequences(histogram: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Place ``histogram[length]`` items of every length; returns ``(placed, number of sequences)``.

    A row ``(length, first rank, number, first sequence, offset)`` of ``placed`` says that the
    items of this length from the first rank on go to consecutive sequences at this offset.
    The linear program deals all lengths, or only the longer ones, whose rounding costs least;
    of these packings the one with the fewest sequences is taken.
    """
    best = min((_fill(histogram, capacity, least) for least in (0, capacity // 16, capacity // 4, capacity)), key=lambda s: s.total)
    return np.array(best.placed, np.int64).reshape(-1, 5), best.total
