"""b-bit MinHash (Li and König, "b-bit minwise hashing", 2010) on sets of word shingles."""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from marginbook.llm.kernels.texts import (
    WHITESPACE,
    unflatten,
    compute_fingerprints,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
    build_struct_array,
)


@dataclass(frozen=True)
class MinHashConfig:
    """The similarity threshold and sketch parameters for near-duplicate detection.

    Attributes:
        percent: The minimum Jaccard similarity of two texts' shingle sets, as a percentage.
        shingle_words: The number of words per shingle. A text with fewer words, but at least one, is a single shingle.
        permutations: The number of MinHash permutations, a multiple of 64.
        bits: The number of low bits of each MinHash value stored in the signature.
        miss_rate: The approximate maximum false negative rate of the LSH bands, or of the signatures, for a pair at
            the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.permutations % 64
            or not 0 < self.bits <= 8
        ):
            raise ValueError(
                "percent must be 1 to 100, permutations a multiple of 64 and bits 1 to 8"
            )

    @property
    def band_width(self) -> int:
        """The rows per LSH band: as many as the miss rate allows, since wider bands give fewer false positives."""
        widths = np.arange(1, self.permutations + 1)
        miss_probs = (1 - (self.percent / 100) ** widths) ** (
            self.permutations // widths
        )
        return int(widths[miss_probs <= self.miss_rate].max(initial=1))

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity worth verifying, with one extra standard deviation for binomial skew."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        std_dev = (match_prob * (1 - match_prob) / self.permutations) ** 0.5 / (
            1 - collision_prob
        )
        return self.percent / 100 + (NormalDist().inv_cdf(self.miss_rate) - 1) * std_dev

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_shingles``, packed ``signature`` and ``bands`` keys; empty if it has no words."""
        shingles, offsets = self._hash_shingles(texts)
        non_empty = np.diff(offsets) > 0
        minhashes = self._minima(shingles, offsets[:-1][non_empty])

        bit_planes = [
            np.packbits(minhashes.astype(np.uint8) >> bit & 1, axis=1)
            for bit in range(self.bits)
        ]
        signatures = unflatten(
            np.hstack(bit_planes).tobytes(),
            sizes_to_offsets(non_empty) * self.bits * self.permutations // 8,
        )
        num_bands = self.permutations // self.band_width
        width = self.band_width
        band_keys = (
            minhashes[:, : num_bands * width]
            .reshape(-1, width)
            .sum(axis=1)
            .view(np.int64)
        )
        duplicate_counts = [
            np.count_nonzero(np.diff(np.sort(hashes)) == 0)
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        return build_struct_array(
            n_shingles=np.diff(offsets) - duplicate_counts,
            signature=signatures.cast(pa.binary()),
            bands=pa.ListArray.from_arrays(
                (sizes_to_offsets(non_empty) * num_bands).astype(np.int32), band_keys
            ),
        )

    def unpack(self, signatures: bytes) -> np.ndarray:
        """View concatenated signatures as 64-bit words, indexed by signature and bit plane."""
        return np.frombuffer(signatures, np.uint64).reshape(
            -1, self.bits, self.permutations // 64
        )

    def estimate(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from unpacked signatures, correcting for random collisions in the low bits."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(query ^ candidates, axis=-2)
        ).sum(axis=-1)
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        """Return the list of 64-bit shingle hashes for each text, including duplicates."""
        shingles, offsets = self._hash_shingles(texts)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )

    def shingle_set(self, text: bytes) -> frozenset[bytes]:
        """Return the text's distinct shingles, unhashed."""
        words = text.lower().split()
        count = max(len(words) - self.shingle_words + 1, 1) if words else 0
        return frozenset(
            b" ".join(words[start : start + self.shingle_words])
            for start in range(count)
        )

    def confirms(self, a: frozenset[bytes], b: frozenset[bytes]) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = len(a & b)
        return intersection_size > 0 and 100 * intersection_size >= self.percent * (
            len(a) + len(b) - intersection_size
        )

    def _hash_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, WHITESPACE)
        padding = np.maximum(self.shingle_words - words.counts, 0)
        padded = np.insert(
            compute_fingerprints(words.vocabulary)[words.ids],
            np.repeat(words.offsets[1:], padding),
            0,
        )
        hashes = np.zeros(len(padded) - self.shingle_words + 1, np.uint64)
        for position in range(self.shingle_words):
            hashes = splitmix64(hashes + padded[position : position + len(hashes)])
        counts = np.where(
            words.counts > 0, words.counts + padding - self.shingle_words + 1, 0
        )
        return hashes[
            concat_ranges(sizes_to_offsets(words.counts + padding)[:-1], counts)
        ], sizes_to_offsets(counts)

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute MinHash values by text and permutation, remixed so that their low bits are mutually independent."""
        multipliers = (
            splitmix64(np.arange(1, self.permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        odd_hashes = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(odd_hashes)
        minhashes = np.empty((self.permutations, len(starts)), np.uint32)
        for row, multiplier in zip(minhashes, multipliers):
            np.minimum.reduceat(
                np.multiply(odd_hashes, multiplier, out=permuted), starts, out=row
            )
        return splitmix64(
            minhashes.T + (np.arange(self.permutations, dtype=np.uint64) << 32)
        )
