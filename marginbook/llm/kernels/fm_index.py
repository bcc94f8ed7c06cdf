"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, "Opportunistic data structures", 2000).

The index stores the Burrows-Wheeler transform in a wavelet tree, along with a sampled suffix array. All operations are
vectorized over arrays of queries.
"""

import numpy as np

from marginbook.llm.kernels.texts import sizes_to_offsets


class BitVector:
    """A packed bit vector with a precomputed rank for each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree in wavelet matrix layout: the nodes of each level are concatenated into one bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = (symbols & (1 << bit)) > 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        run_starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        self._leaves = np.zeros(alphabet_size, np.int64)
        self._leaves[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, positions, (symbols & (1 << bit)) > 0)
        return positions - self._leaves[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros_like(positions)
        for bit, level in enumerate(self._levels):
            go_right = level.at(positions)
            symbols |= go_right.astype(np.int64) << bit
            positions = self._descend(level, positions, go_right)
        return symbols, positions - self._leaves[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, go_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(go_right, level.zeros + ones, positions - ones)


class FmIndex:
    """An FM-index over a text of positive symbols, with the suffix array sampled every ``sampling`` text positions."""

    def __init__(self, text: np.ndarray, sampling: int = 16):
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._smaller = sizes_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffix_array - 1], len(self._smaller) - 1)
        is_sampled = suffix_array % sampling == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern ``symbols[start:end]``.

        Uses backward search. Patterns must be non-empty, and symbols absent from the text must be passed as 0.
        """
        bounds = np.stack(
            [np.zeros(len(starts), np.int64), np.full(len(starts), self._smaller[-1])]
        )
        active, cursors = np.arange(len(starts)), ends - 1
        while len(active):
            symbol = symbols[cursors]
            new_bounds = (
                self._smaller[symbol] + self._transform.rank(symbol, bounds[:, active])
            ) * (symbol > 0)
            bounds[:, active] = new_bounds
            still_active = (new_bounds[0] < new_bounds[1]) & (cursors > starts[active])
            active = active[still_active]
            cursors = cursors[still_active] - 1
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF-mapping back to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(active):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            active = active[~is_sampled]
            symbols, ranks = self._transform.read(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            positions[active] += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. ``text`` must end in a unique 0."""
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    ranks, prefix_len = text.astype(np.int64), 1
    radix = max(len(text), int(text.max()) + 1)
    while len(tied):
        suffixes = suffix_array[tied]
        keys, order = _sort_with_indices(
            ranks[suffixes] * radix + ranks.take(suffixes + prefix_len, mode="clip")
        )
        suffix_array[tied] = suffixes = suffixes[order]
        is_boundary = np.ones(len(tied) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        ranks[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_len = 2 * prefix_len
    return suffix_array


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When a key and its index fit in one int64, sorting the packed values is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1
