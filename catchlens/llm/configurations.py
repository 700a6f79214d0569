"""Packs a histogram of lengths into as few sequences as possible.

A configuration is a multiset of lengths that fits one sequence. The linear
program asks for the least number of sequences, split over configurations,
that covers every length as often as it occurs. It is solved by multiplicative
weights: each round adds a small step of the dearest configurations, which a
knapsack dynamic program finds for every room at once, and lengths that lag
behind become dearer. Any prices also give a lower bound, so the rounds end at
a known gap. Whole multiples of each configuration are then taken, and best
fit places the few pieces left over.

The work depends on the capacity alone, not on how many pieces there are.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# The rounds end within this share of the lower bound, or after so many.
GAP = 0.005
ROUNDS = 600
# The most of any length that a round covers, and how fast its price falls with what is covered.
STEP, FALL = 0.05, 0.5

Configuration = tuple[tuple[int, int], ...]


def best_fillings(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every room, what the dearest filling of it is worth and a length that it holds; 0 where it stays empty.

    ``prices`` has an entry for each length from 0 to the capacity; lengths
    priced 0 are not used.
    """
    capacity = len(prices) - 1
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    usable = np.flatnonzero(prices > 0)
    for room in range(1, capacity + 1):
        lengths = usable[: np.searchsorted(usable, room, side="right")]
        if len(lengths):
            worth = prices[lengths] + value[room - lengths]
            best = int(np.argmax(worth))
            value[room], choice[room] = worth[best], lengths[best]
    return value, choice


def _filling(choice: np.ndarray, length: int, capacity: int) -> Counter[int]:
    """``length`` with the dearest filling of the room it leaves."""
    held, room = Counter({length: 1}), capacity - length
    while choice[room]:
        held[int(choice[room])] += 1
        room -= int(choice[room])
    return held


def best_fit(left: np.ndarray) -> Counter[Configuration]:
    """Configurations for the pieces left over, longest first, each where it leaves the least room."""
    capacity = len(left) - 1
    open_bins: list[list[Counter]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where a sequence with room r is open
    for length in range(capacity, 0, -1):
        for _ in range(int(left[length])):
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                held = open_bins[room].pop()
                if not open_bins[room]:
                    rooms &= ~(1 << room)
            else:
                room, held = capacity, Counter()
            held[length] += 1
            open_bins[room - length].append(held)
            rooms |= 1 << (room - length)
    return Counter(tuple(sorted(held.items())) for held in (x for bins in open_bins for x in bins))


def fractional(counts: np.ndarray) -> dict[Configuration, float]:
    """A cover of ``counts`` by fractions of configurations, if the rounds suffice within ``GAP`` of the fewest sequences."""
    capacity, lengths = len(counts) - 1, np.flatnonzero(counts)
    covered, uses, total, bound = np.zeros(capacity + 1), Counter(), 0.0, 0.0
    for _ in range(ROUNDS):
        prices = np.zeros(capacity + 1)
        prices[lengths] = lengths * np.exp(-FALL * (covered[lengths] - covered[lengths].min()))
        value, choice = best_fillings(prices)
        bound = max(bound, counts @ prices / value[capacity])
        if 0 < total <= (1 + GAP) * bound * covered[lengths].min():
            break
        worth = prices[lengths] + value[capacity - lengths]
        dearest = {}
        for length in lengths[worth >= (1 - GAP / 4) * value[capacity]].tolist():
            held = tuple(sorted(_filling(choice, length, capacity).items()))
            dearest[held] = max(dearest.get(held, 0), min(counts[own] / n for own, n in held))
        added = np.zeros(capacity + 1)
        for held, amount in dearest.items():
            for own, n in held:
                added[own] += n * amount
        step = STEP / (added[lengths] / counts[lengths]).max()
        for held, amount in dearest.items():
            uses[held] += step * amount
            total += step * amount
        covered[lengths] += step * added[lengths] / counts[lengths]
    least = covered[lengths].min()
    return {held: amount / least for held, amount in uses.items()} if least else {}


def _whole(counts: np.ndarray, cover: dict[Configuration, float]) -> tuple[Counter[Configuration], np.ndarray]:
    """Whole multiples of the configurations in ``cover``, most used first, and the pieces that they leave."""
    left, used = counts.copy(), Counter()
    for configuration, amount in sorted(cover.items(), key=lambda x: -x[1]):
        times = min(int(amount + 1e-6), *(int(left[length]) // n for length, n in configuration))
        if times:
            used[configuration] += times
            for length, n in configuration:
                left[length] -= times * n
    return used, left


def configurations(counts: np.ndarray) -> Counter[Configuration]:
    """How often each configuration is used, so that every length occurs exactly ``counts`` times."""
    counts = counts.astype(np.int64)
    if not counts.any():
        return Counter()

    used, left = _whole(counts, fractional(counts))
    return used + best_fit(left)
