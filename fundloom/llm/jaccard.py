"""The bounds that filters of a set-similarity join rest on, in exact integer arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

LEVEL_BITS = 7


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale that fits in ``LEVEL_BITS``. Only what occurs at most once has level 0."""
    return np.minimum(
        np.ceil(3 * np.log2(np.maximum(counts, 1))), (1 << LEVEL_BITS) - 1
    ).astype(np.uint8)


def encode_rarest_first(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Hashes with their frequency level in the top bits, so that sorting puts the rarest first."""
    return levels.astype(np.uint64) << 64 - LEVEL_BITS | hashes >> LEVEL_BITS


class JaccardThreshold:
    """A least Jaccard similarity. Sizes are 64-bit integers or arrays of them."""

    def __init__(self, similarity: float):
        if not 0.001 <= similarity <= 1:
            raise ValueError(
                f"similarity must lie between 0.001 and 1, not {similarity}"
            )
        self._shared, self._united = (
            Fraction(similarity).limit_denominator(100_000).as_integer_ratio()
        )

    def smallest_partner(self, size):
        """The length filter: no smaller set is similar to one of ``size``."""
        return -(-size * self._shared // self._united)

    def prefix_length(self, size):
        """The prefix filter: similar sets share one of their first so many tokens."""
        return size - self.smallest_partner(size) + 1

    def overlap(self, size, other_size):
        """How many tokens sets of these sizes must share."""
        return -(-(size + other_size) * self._shared // (self._shared + self._united))

    def is_met(self, shared, size, other_size):
        """Whether sets of these sizes are similar if they share so many tokens. This takes columns too."""
        return (
            shared * (self._shared + self._united) >= (size + other_size) * self._shared
        )

    def largest_partner(self, size, remaining):
        """The positional filter: no larger set is similar if only the last ``remaining`` tokens can be shared."""
        return remaining * (self._shared + self._united) // self._shared - size
