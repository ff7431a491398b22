"""Plan sequence packing from a histogram of chunk lengths. The histogram size is bounded by the sequence capacity."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# The chunk lengths packed into one sequence, in descending order.
Pattern = tuple[int, ...]


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences to build from each pattern so that every chunk is packed.

    Longest first, each chunk is matched with one, then two, then three others that fill its sequence exactly.
    The rest are packed with best-fit decreasing. Exact pairs and triples can use up the short chunks that best fit
    needs, so a full plan is built after each of the three passes and the one with the fewest sequences is returned.
    """
    inventory = _PieceInventory(histogram, capacity)
    exact_patterns: Counter[Pattern] = Counter()
    candidate_plans = []
    for num_chunks in (1, 2, 3):
        for length in range(capacity - 1, 0, -1):
            while pattern := inventory.exact_pattern(length, num_chunks):
                exact_patterns[pattern] += inventory.consume(pattern)
        candidate_plans.append(
            exact_patterns + best_fit_decreasing(inventory.counts, capacity)
        )
    return min(reversed(candidate_plans), key=Counter.total)


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Run best-fit decreasing on ``counts[length]`` chunks of each length, updating identical sequences in bulk."""
    patterns_by_gap: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    gaps: list[int] = []

    def add_sequences(gap: int, pattern: Pattern, num_sequences: int) -> None:
        if num_sequences:
            if not patterns_by_gap[gap]:
                insort(gaps, gap)
            patterns_by_gap[gap].append((pattern, num_sequences))

    add_sequences(capacity, (), int(counts.sum()))
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            gap = gaps[bisect_left(gaps, length)]
            pattern, num_sequences = patterns_by_gap[gap].pop()
            if not patterns_by_gap[gap]:
                gaps.remove(gap)
            chunks_per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // chunks_per_sequence)
            add_sequences(gap, pattern, num_sequences - num_filled)
            add_sequences(
                gap - chunks_per_sequence * length,
                pattern + (length,) * chunks_per_sequence,
                num_filled,
            )
            remaining -= chunks_per_sequence * num_filled

    plan: Counter[Pattern] = Counter()
    for gap in gaps:
        for pattern, num_sequences in patterns_by_gap[gap]:
            plan[pattern] += num_sequences
    del plan[()]
    return plan


class _PieceInventory:
    """Counts of unpacked chunks by length, with an index of the pairwise sums of available lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._stocked = (self.counts > 0).astype(np.int64)
        self._pair_sums = np.convolve(self._stocked, self._stocked)

    def exact_pattern(self, length: int, num_chunks: int) -> Pattern | None:
        """Find a pattern that exactly fills a sequence with a chunk of ``length`` and ``num_chunks`` others, none longer."""
        return (
            self._completed((length,), self.capacity - length, num_chunks)
            if self.counts[length]
            else None
        )

    def consume(self, pattern: Pattern) -> int:
        """Remove the chunks for as many sequences of ``pattern`` as the counts allow, and return the sequence count."""
        required_counts = Counter(pattern)
        num_sequences = int(
            min(
                self.counts[length] // count
                for length, count in required_counts.items()
            )
        )
        for length, count in required_counts.items():
            self.counts[length] -= count * num_sequences
            if not self.counts[length]:
                self._stocked[length] = 0
                self._pair_sums[length : length + self.capacity + 1] -= (
                    2 * self._stocked
                )
                self._pair_sums[2 * length] -= 1
        return num_sequences

    def _completed(self, prefix: Pattern, gap: int, num_chunks: int) -> Pattern | None:
        """Extend ``prefix`` with ``num_chunks`` chunks that sum to ``gap``. Triples are pruned using the pair-sum index."""
        if not num_chunks:
            return prefix
        lengths = np.arange(
            -(-gap // num_chunks), min(prefix[-1], gap - num_chunks + 1) + 1
        )
        available = self.counts[lengths] - (lengths == prefix[-1]) * prefix.count(
            prefix[-1]
        )
        if num_chunks == 2:
            available = np.minimum(available, self.counts[gap - lengths])
        elif num_chunks == 3:
            available = available * (self._pair_sums[gap - lengths] > 0)
        # Try the most frequent lengths first to keep as many sums as possible available for later gaps.
        for length in lengths[
            np.argsort(-available, kind="stable")[: np.count_nonzero(available > 0)]
        ].tolist():
            if pattern := self._completed(
                (*prefix, length), gap - length, num_chunks - 1
            ):
                return pattern
        return None
