"""Vectorized pre-tokenization and byte-level BPE encoding over arrays of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from marginbook.llm.kernels.texts import (
    unflatten,
    lookup_sorted,
    flatten,
    sizes_to_offsets,
    concat_ranges,
)

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# English contraction suffixes. Each forms a separate pre-token together with its leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Each sweep applies one merge rule per pre-token. Longer pre-tokens would need thousands of sweeps, so they fall back
# to heap-based merging.
_MAX_SWEEP_BYTES = 1024


@dataclass(frozen=True)
class MergeRules:
    """The merge rules of a BPE vocabulary. Each rule merges two tokens that are bytes or results of earlier rules.

    Attributes:
        byte_tokens: The token id of each of the 256 byte values.
        pairs: The token pair of each rule, packed as ``left << 32 | right`` and sorted.
        ranks: The merge rank of each pair, followed by a sentinel (the number of rules) that means no merge.
        results: The token id that each rule produces, indexed by rank.
    """

    byte_tokens: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each non-empty pre-token."""
        return np.diff(self.encode(pre_tokens)[1])

    def encode(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pre-tokens into concatenated token ids and start offsets, which end with the total count."""
        counts = pc.binary_length(pre_tokens).to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(counts)
        is_long = counts > _MAX_SWEEP_BYTES
        tokens = np.empty(offsets[-1], np.int32)
        short_idx = np.flatnonzero(~is_long)
        for finished, sizes, merged in self._sweep(pre_tokens.take(short_idx)):
            (
                counts[short_idx[finished]],
                tokens[concat_ranges(offsets[short_idx[finished]], sizes)],
            ) = (sizes, merged)
        for i in np.flatnonzero(is_long):
            merged = [
                token.id
                for token in self._heap_model.tokenize(
                    pre_tokens[i].as_py().decode("latin-1")
                )
            ]
            counts[i], tokens[offsets[i] : offsets[i] + len(merged)] = (
                len(merged),
                merged,
            )
        return tokens[concat_ranges(offsets[:-1], counts)], sizes_to_offsets(counts)

    def _sweep(
        self, pre_tokens: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Repeatedly apply each pre-token's lowest-rank merge, yielding indices, counts and tokens of finished ones."""
        data, offsets = flatten(pre_tokens)
        no_merge_rank = len(self.results)
        counts = np.diff(offsets)
        active = np.arange(len(pre_tokens))
        tokens = self.byte_tokens[np.frombuffer(data, np.uint8)]
        is_last = np.zeros(len(tokens), bool)
        is_last[offsets[1:] - 1] = True
        ranks = self._rank_with_next(tokens, is_last, np.arange(len(tokens)))
        while len(active):
            min_ranks = np.minimum.reduceat(ranks, sizes_to_offsets(counts)[:-1])
            target_ranks = np.repeat(min_ranks, counts)
            keep = target_ranks < no_merge_rank
            finished = min_ranks == no_merge_rank
            yield active[finished], counts[finished], tokens.compress(~keep)

            merge_idx = _select_non_overlapping(
                np.flatnonzero(keep & (ranks == target_ranks))
            )
            tokens[merge_idx], is_last[merge_idx] = (
                self.results[ranks[merge_idx]],
                is_last[merge_idx + 1],
            )
            keep[merge_idx + 1], ranks[merge_idx] = False, -1
            tokens = tokens.compress(keep)
            ranks = ranks.compress(keep)
            is_last = is_last.compress(keep)

            active = active[~finished]
            counts = np.diff(np.flatnonzero(is_last), prepend=-1)
            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, merged - 1])
            ranks[changed] = self._rank_with_next(tokens, is_last, changed)

    @cached_property
    def _heap_model(self) -> BPE:
        """An equivalent ``tokenizers`` BPE model, with each byte represented by its Latin-1 character."""
        id_to_text = {
            token: chr(byte) for byte, token in enumerate(self.byte_tokens.tolist())
        }
        merges = []
        for pair, result in zip(
            self.pairs[np.argsort(self.ranks[:-1])].tolist(), self.results.tolist()
        ):
            merges.append((id_to_text[pair >> 32], id_to_text[pair & 2**32 - 1]))
            id_to_text[result] = "".join(merges[-1])
        return BPE({text: token for token, text in id_to_text.items()}, merges)

    def _rank_with_next(
        self, tokens: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = tokens[positions].astype(np.int64) << 32 | tokens.take(
            positions + 1, mode="clip"
        )
        return np.where(
            is_last[positions],
            len(self.results),
            self.ranks[lookup_sorted(pairs, self.pairs)],
        )


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts like the byte-level pre-tokenizer. Return the pre-tokens and each text's start offset.

    A pre-token is a contraction; a run of letters, digits or other symbols with at most one leading space; or a run of
    whitespace. A whitespace run followed by more text excludes its last character, which starts the next pre-token.
    """
    data, offsets = flatten(texts)
    code_points = np.frombuffer((data.decode() + "\0\0\0").encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    categories = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True

    is_token_start = is_text_start.copy()
    is_token_start[1:] |= categories[1:] != categories[:-1]
    is_last_space = (
        (categories[:-1] == _SPACE) & (categories[1:] != _SPACE) & ~is_text_start[1:]
    )
    is_token_start[:-1] |= is_last_space
    is_token_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_token_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + step] == ord(letter))
                & ~is_text_start[matches + step]
            ]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    boundaries = char_offsets.compress(is_token_start[: len(char_offsets)])
    return unflatten(data, boundaries), np.searchsorted(boundaries, offsets)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Categorize each code point using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    distinct_points = np.union1d(np.arange(128), code_points[code_points >= 128])
    lookup = np.full(distinct_points[-1] + 1, _SPACE, np.uint8)
    for code_point in distinct_points.tolist():
        for category, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
                lookup[code_point] = category
                break
    return lookup[code_points]


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. of each run of consecutive positions, since overlapping pairs merge left to right."""
    run_starts = np.maximum.accumulate(positions * (np.diff(positions, prepend=-2) > 1))
    return positions[(positions - run_starts) & 1 == 0]
