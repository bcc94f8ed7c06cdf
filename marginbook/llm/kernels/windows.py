"""Detection of duplicate fixed-length windows using minimizers.

A window's *minimizer* (or anchor) is its lowest-hashing substring of a fixed shorter length. It depends only on the
window, so equal windows have the same minimizer at the same offset. Consecutive windows of a text that share a
minimizer form a *piece*, and only the suffixes that start at minimizers need to be sorted.

Periodic text, such as a run of one character, can produce a piece for every byte. These are *local repeats* of earlier
pieces in the same text. One substring comparison verifies them all, and only the first occurrences need to be sorted.
"""

from dataclasses import dataclass

import numpy as np

from marginbook.llm.kernels.spans import merge_spans
from marginbook.llm.kernels.suffix_sort import sort_suffixes
from marginbook.llm.kernels.texts import concat_ranges, splitmix64

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_BITS = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Pieces:
    """The pieces of a batch of texts, in order. Byte offsets are relative to the start of the first text.

    Attributes:
        owners: The index of the text that contains each piece.
        anchors: The hash of each piece's minimizer.
        starts: The start offset of each piece.
        pivots: The start offset of each piece's minimizer.
        ends: The exclusive end offset of each piece.
        echoed: The text indices, starts and ends of the disjoint spans covered by the omitted local repeats and the
            earlier occurrences that they match.
    """

    owners: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    pivots: np.ndarray
    ends: np.ndarray
    echoed: tuple[np.ndarray, np.ndarray, np.ndarray]


def find_pieces(data: bytes, offsets: np.ndarray, window_size: int) -> Pieces:
    """Assign each window to exactly one piece or local repeat. Every text must have at least ``window_size`` bytes."""
    # Longer minimizers produce fewer chance matches but more pieces.
    minimizer_size = max(1, window_size // 5)
    hashes = _rolling_hashes(np.frombuffer(data, np.uint8), minimizer_size)
    minimizers = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - minimizer_size + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    stops = offsets[1:] - window_size + 1
    is_boundary[concat_ranges(stops[:-1], offsets[1:-1] - stops[:-1])] = False
    is_boundary[offsets[:-1]] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    minimizer_starts = (minimizers[starts] & _POSITION_BITS).astype(np.int64)
    ends = np.minimum(boundaries[1:], stops[text_indices]) + window_size - 1

    content_hashes = (text_indices << 32 | ends - starts).astype(np.uint64)
    for offset in range(0, int((ends - starts).max()), minimizer_size):
        content_hashes = (
            content_hashes * np.uint64(_ODD_MULTIPLIER)
            ^ hashes[np.minimum(starts + offset, ends - minimizer_size)]
        )
    keep_mask, repeat_spans = _split_local_repeats(
        data, text_indices, starts, ends, content_hashes
    )
    minimizer_hashes = splitmix64(hashes[minimizer_starts[keep_mask]]).view(np.int64)
    return Pieces(
        text_indices[keep_mask],
        minimizer_hashes,
        starts[keep_mask],
        minimizer_starts[keep_mask],
        ends[keep_mask],
        repeat_spans,
    )


def find_repeated_ranges(
    data: bytes,
    offsets: np.ndarray,
    minimizer_offsets: np.ndarray,
    groups: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's start and end of the range covered by windows that also occur in another piece of its group.

    ``minimizer_offsets`` are byte offsets within each piece, and ``groups`` must be ascending. Suffixes are sorted both
    forwards and backwards from the minimizers. Two windows are equal if they share an equivalence class in both orders.
    Every window of a piece contains its minimizer, so the duplicates cover one range, which is empty if there are none.
    """
    text = np.frombuffer(data, np.uint8)
    minimizer_starts = offsets[:-1] + minimizer_offsets
    forward_suffixes = sort_suffixes(text, minimizer_starts, offsets[1:], groups)
    backward_suffixes = sort_suffixes(
        text[::-1], len(text) - minimizer_starts, len(text) - offsets[:-1], groups
    )

    forward_ranks = np.argsort(forward_suffixes.order)[backward_suffixes.order]
    max_left = minimizer_offsets[backward_suffixes.order]
    max_right = (offsets[1:] - minimizer_starts)[backward_suffixes.order]
    starts = minimizer_offsets.copy()
    ends = minimizer_offsets.copy()
    for left_size in range(window_size - max_right.max(), max_left.max() + 1):
        right_size = window_size - left_size
        candidates = np.flatnonzero((max_left >= left_size) & (max_right >= right_size))
        window_keys = (
            backward_suffixes.classes(left_size)[candidates] * len(minimizer_offsets)
            + forward_suffixes.classes(right_size)[forward_ranks[candidates]]
        )
        repeated = backward_suffixes.order[
            candidates[_find_duplicate_indices(window_keys)]
        ]
        starts[repeated] = minimizer_offsets[repeated] - left_size
        ends[repeated] = np.maximum(
            ends[repeated], minimizer_offsets[repeated] + right_size
        )
    return starts, ends


def _split_local_repeats(
    data: bytes,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    content_hashes: np.ndarray,
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return a mask of the pieces that are not local repeats, and the spans of the repeats and their earlier matches.

    Consecutive pieces whose hashes last occurred at the same lag form a run, which is then verified against the bytes.
    """
    order = np.argsort(content_hashes, kind="stable")
    lags = np.zeros(len(starts), np.int64)
    previous, current = order[:-1], order[1:]
    is_match = (content_hashes[previous] == content_hashes[current]) & (
        text_indices[previous] == text_indices[current]
    )
    lags[current[is_match]] = starts[current[is_match]] - starts[previous[is_match]]

    boundaries = np.flatnonzero(np.diff(lags, prepend=0, append=0))
    keep_mask, spans = np.ones(len(starts), bool), []
    for run_start, run_end in zip(boundaries, boundaries[1:]):
        start = starts[run_start]
        end = ends[run_end - 1]
        lag = lags[run_start]
        if lag and data[start:end] == data[start - lag : end - lag]:
            keep_mask[run_start:run_end] = False
            spans += [
                (text_indices[run_start], start, end),
                (text_indices[run_start], start - lag, end - lag),
            ]
    return keep_mask, merge_spans(*np.array(spans, np.int64).reshape(-1, 3).T)


def _rolling_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each position by repeatedly doubling the covered width."""
    hashes, covered = text.astype(np.uint64), 1
    while step := min(covered, width - covered):
        hashes = (
            hashes[:-step] * np.uint64(pow(_ODD_MULTIPLIER, covered, 2**64))
            + hashes[step:]
        )
        covered += step
    return hashes * np.uint64(_ODD_MULTIPLIER)


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of the values that occur more than once."""
    order = np.argsort(values, kind="stable")
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = np.diff(values[order]) == 0
    return order[equals_previous[:-1] | equals_previous[1:]]
