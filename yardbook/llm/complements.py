"""Plan sequence packing from a histogram of piece lengths.

Uses best-fit decreasing: lengths are processed longest first, and each goes into the smallest gap
that fits it. A subset-sum index then checks whether one, two or three remaining pieces fill the
rest of that gap exactly. If so, they are consumed for as many sequences at once as their counts
allow. Otherwise the gap stays open for best fit. Time and memory depend on the capacity, not on the
number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """A layout of (length, piece count) ``runs`` and the number of ``sequences`` that use it."""

    gap: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


class PieceInventory:
    """Tracks the remaining pieces and the sums reachable with one, two or three of their lengths.

    ``ways[n, s]`` is the number of ordered choices of ``n`` available lengths that sum to ``s``.
    Sums index the array directly, since none exceeds the capacity.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self.ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for size in range(MAX_COMPLEMENT):
            self.ways[size + 1] = np.convolve(self.ways[size], self.counts > 0)[
                : capacity + 1
            ]

    def consume(self, length: int, num_pieces: int) -> None:
        self.counts[length] -= num_pieces
        if not self.counts[length]:
            # Subtract the choices that use the exhausted length once, twice or three times.
            for size in range(1, MAX_COMPLEMENT + 1):
                for uses in range(1, size + 1):
                    affected = self.ways[size, uses * length :]
                    affected -= (
                        comb(size, uses) * self.ways[size - uses, : len(affected)]
                    )

    def _choices(
        self, total: int, size: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield non-increasing tuples of ``size`` lengths that sum to ``total``.

        The most balanced tuples come first, which saves short pieces for small gaps.
        """
        if not size:
            yield ()
            return
        candidates = np.arange(-(-total // size), min(total, max_length) + 1)
        candidates = candidates[
            (self.counts[candidates] > 0)
            & (self.ways[size - 1, total - candidates] > 0)
        ]
        for first in candidates.tolist():
            yield from (
                (first, *rest) for rest in self._choices(total - first, size - 1, first)
            )

    def exact_filling(
        self, gap: int, length: int, max_complement: int = MAX_COMPLEMENT
    ) -> Counter | None:
        """Return counts of available pieces that fill ``gap`` exactly, or ``None`` if not found.

        Uses at least one piece of ``length`` and up to ``max_complement`` additional pieces.
        """
        max_copies = min(gap // length, int(self.counts[length]))
        for copies in range(max_copies, max(max_copies - MAX_COMPLEMENT, 0), -1):
            remainder = gap - copies * length
            for size in np.flatnonzero(
                self.ways[: max_complement + 1, remainder]
            ).tolist():
                for complement in self._choices(remainder, size, length):
                    allocation = Counter({length: copies}) + Counter(complement)
                    if all(
                        self.counts[piece_len] >= needed
                        for piece_len, needed in allocation.items()
                    ):
                        return allocation
        return None


def _plan_patterns(
    counts: Mapping[int, int], capacity: int, max_complement: int
) -> list[PackingPattern]:
    inventory = PieceInventory(counts, capacity)
    patterns = []
    for length in sorted(counts, reverse=True):
        while remaining := int(inventory.counts[length]):
            best_fit = bisect_left(patterns, (length,))
            has_fit = best_fit < len(patterns)
            gap, runs, num_sequences = (
                patterns.pop(best_fit) if has_fit else (capacity, (), remaining)
            )
            allocation = inventory.exact_filling(gap, length, max_complement)
            allocation = allocation or {length: min(gap // length, remaining)}
            num_filled = min(
                num_sequences,
                *(
                    int(inventory.counts[piece_len]) // n
                    for piece_len, n in allocation.items()
                ),
            )
            for piece_len, num_pieces in allocation.items():
                inventory.consume(piece_len, num_pieces * num_filled)
            used_tokens = sum(
                piece_len * num_pieces for piece_len, num_pieces in allocation.items()
            )
            insort(
                patterns,
                PackingPattern(
                    gap - used_tokens, (*runs, *allocation.items()), num_filled
                ),
            )
            if has_fit and num_filled < num_sequences:
                insort(patterns, PackingPattern(gap, runs, num_sequences - num_filled))
    return patterns


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns covering ``counts[length]`` pieces of each length, fullest first.

    Three-piece complements can exhaust short pieces that a very frequent length needs later, so
    smaller complement sizes are also tried. They are chosen only if they need fewer sequences.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    plans = (
        _plan_patterns(counts, capacity, size) for size in range(MAX_COMPLEMENT, 0, -1)
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))
