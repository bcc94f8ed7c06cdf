"""Utilities for half-open intervals (spans)."""

import numpy as np


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each group, sorted by group id. Group ids must be small integers."""
    if not len(group_ids):
        return group_ids, starts, ends
    group_offsets = group_ids.astype(np.int64) * (int(ends.max()) + 1)
    order = np.argsort(starts + group_offsets)
    group_ids = group_ids[order]
    starts = starts[order]
    group_offsets = group_offsets[order]
    running_max_end = np.maximum.accumulate(ends[order] + group_offsets)
    has_gap = (starts + group_offsets)[1:] > running_max_end[:-1]
    is_first = np.append(True, has_gap)
    is_last = np.append(has_gap, True)
    return (
        group_ids[is_first],
        starts[is_first],
        (running_max_end - group_offsets)[is_last],
    )
