"""Suffix sorting with hash-based comparisons.

Prefix sums of a polynomial hash test two substrings for equality in constant time. A binary search over the length
then finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order. A mergesort with
this comparator sorts any subset of suffixes. Hashes can collide, so the result is verified against the bytes, and the
sort is retried with a different base if verification fails.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The product of two residues fits in a signed 64-bit integer.
HASH_PRIME = 2**31 - 1


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array and its LCP array.

    Attributes:
        order: The input indices of the suffixes, in sorted order.
        common: The LCP length in bytes of each suffix and its predecessor; -1 for the first suffix of a group.
    """

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return class ids in sorted order, equal if and only if the suffixes share their first ``length`` bytes."""
        return np.cumsum(self.common < length)


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    prime: int = HASH_PRIME,
) -> SuffixArray:
    """Sort the suffixes ``text[start:end]`` within each group. ``groups`` must be non-empty and ascending."""
    group_positions = np.arange(len(groups)) - np.searchsorted(groups, groups)
    non_first_indices = np.flatnonzero(group_positions)
    for attempt in count():
        suffixes = _HashedSuffixes(
            text,
            starts,
            ends,
            int(np.random.default_rng(attempt).integers(2, prime)),
            prime,
        )
        order = _mergesort(suffixes, group_positions)
        previous = order[non_first_indices - 1]
        current = order[non_first_indices]
        lcp = np.full(len(order), -1)
        lcp[non_first_indices] = suffixes.common_extension(previous, current)
        if suffixes.verify(previous, current, lcp[non_first_indices]):
            return SuffixArray(order, lcp)


class _HashedSuffixes:
    """Vectorised pairwise suffix comparisons. Suffixes are identified by their indices in ``starts``."""

    def __init__(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        base: int,
        prime: int,
    ):
        self.starts = starts
        self.lengths = ends - starts
        self.prime = prime
        self.longest = int(self.lengths.max())
        self.text = np.append(text, np.zeros(self.longest + 1, np.uint8))
        powers = np.ones(1, np.int64)
        while len(powers) <= len(text):
            powers = np.append(
                powers,
                powers[: len(text) + 1 - len(powers)]
                * pow(base, len(powers), prime)
                % prime,
            )
        self.scales = powers[starts]
        self.prefixes = np.zeros(len(text) + 1, np.int64)
        np.cumsum(powers[:-1] * text, out=self.prefixes[1:])

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of ``a`` and ``b`` according to their hashes."""
        lcp = np.minimum(self.lengths[a], self.lengths[b])
        # Fast path: duplicates match to the end, so they need only one comparison.
        unequal = np.flatnonzero(~self._agree(a, b, lcp))
        a = a[unequal]
        b = b[unequal]
        limit = lcp[unequal]
        matched_lengths = np.zeros(len(unequal), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate_lengths = np.minimum(matched_lengths + (1 << bit), limit)
            matched_lengths = np.where(
                self._agree(a, b, candidate_lengths), candidate_lengths, matched_lengths
            )
        lcp[unequal] = matched_lengths
        return lcp

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether ``a`` sorts before ``b``."""
        lcp = self.common_extension(a, b)
        return self._byte(a, lcp) < self._byte(b, lcp)

    def verify(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that all pairs are in order and share exactly ``lcp`` leading bytes."""
        windows = sliding_window_view(self.text, self.longest + 1)
        mismatches = windows[self.starts[a]] != windows[self.starts[b]]
        mismatches[np.arange(len(a)), np.minimum(self.lengths[a], self.lengths[b])] = (
            True
        )
        return bool(
            (
                (mismatches.argmax(axis=1) == lcp)
                & (self._byte(a, lcp) <= self._byte(b, lcp))
            ).all()
        )

    def _agree(self, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        # Each hash is scaled by base**start, so cross-multiply to compare them.
        return (
            self._hash(a, lengths) * self.scales[b]
            - self._hash(b, lengths) * self.scales[a]
        ) % self.prime == 0

    def _hash(self, suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        starts = self.starts[suffixes]
        return (self.prefixes[starts + lengths] - self.prefixes[starts]) % self.prime

    def _byte(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.where(
            offsets < self.lengths[suffixes],
            self.text[self.starts[suffixes] + offsets],
            np.int16(-1),
        )


def _mergesort(suffixes: _HashedSuffixes, group_positions: np.ndarray) -> np.ndarray:
    """Sort with a bottom-up mergesort, vectorising the merges of each level across all groups.

    Each element of a right run is positioned by binary search in the left run; the left run fills the remaining slots.
    """
    order = np.arange(len(group_positions))
    for level in range(int(group_positions.max()).bit_length()):
        width = 1 << level
        in_right_run = (group_positions & width) > 0
        right = np.flatnonzero(in_right_run)
        left_end = right - group_positions[right] % width
        low, high = left_end - width, left_end.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = suffixes.less(order[right[active]], order[middle])
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
        # The running maximum keeps the result a permutation even if a hash collision made a comparison wrong.
        from_right = np.zeros(len(order), bool)
        from_right[right - left_end + np.maximum.accumulate(low)] = True
        merged = np.empty_like(order)
        merged[from_right], merged[~from_right] = (
            order[in_right_run],
            order[~in_right_run],
        )
        order = merged
    return order
