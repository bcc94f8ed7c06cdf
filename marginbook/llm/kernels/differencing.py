"""Multiway number partitioning with the largest differencing method (Karmarkar and Karp, 1982).

Each item starts as its own *partial partition*, with the item in one window (bin) and all other windows empty. The two
partial partitions with the largest load spread are merged so that their imbalances cancel: the most loaded window of
one is combined with the least loaded of the other, and so on. This repeats until a single partition remains.
"""

from heapq import heapify, heappop, heappush

import numpy as np

from marginbook.llm.kernels.texts import sizes_to_offsets


def assign_balanced_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based window index of each item. Sizes must be between 1 and ``capacity``.

    Starts with the minimum number of windows that could hold all items. While any window overflows, adds enough windows
    to hold the overflow and retries. Items of size ``capacity`` skip differencing, since each needs its own window.
    """
    is_full_size = sizes == capacity
    smaller_sizes = sizes[~is_full_size]
    windows = np.zeros(len(sizes), np.int64)
    num_windows = 0
    overflow = int(smaller_sizes.sum())
    while overflow:
        num_windows += -(-overflow // capacity)
        windows[~is_full_size] = difference(smaller_sizes.tolist(), num_windows)
        overflow = int(
            np.maximum(
                np.bincount(windows[~is_full_size], smaller_sizes) - capacity, 0
            ).sum()
        )
    windows[is_full_size] = num_windows + np.arange(is_full_size.sum())
    return np.unique(windows, return_inverse=True)[1]


def split_to_fit(sizes: np.ndarray, capacity: int, num_windows: int) -> np.ndarray:
    """Split items to fit at most ``num_windows`` windows, returning the chunks as rows of item, start, size and window.

    The windows must have enough total capacity for all items. After differencing, each overflowing window is ordered
    with its longest items last, truncated at capacity and closed. The overflow is partitioned again together with the
    items of the windows that are still open, so each window causes at most one split.
    """
    assigned, num_closed = [], 0
    pending = np.stack([np.arange(len(sizes)), np.zeros_like(sizes), sizes])
    while pending.size:
        windows = difference(pending[-1].tolist(), num_windows - num_closed)
        order = np.lexsort((pending[-1], windows))
        (items, starts, sizes), windows = pending[:, order], windows[order]
        loads = np.bincount(windows, sizes).astype(np.int64)
        should_close = (loads >= capacity) | (loads.max() <= capacity)
        free_space = capacity - (
            sizes_to_offsets(sizes)[:-1] - sizes_to_offsets(loads)[windows]
        )
        fit_sizes = np.clip(free_space, 0, sizes) * should_close[windows]
        assigned.append(
            np.stack(
                [
                    items,
                    starts,
                    fit_sizes,
                    num_closed + sizes_to_offsets(should_close)[windows],
                ]
            )[:, fit_sizes > 0]
        )
        pending = np.stack([items, starts + fit_sizes, sizes - fit_sizes])[
            :, fit_sizes < sizes
        ]
        num_closed += int(should_close.sum())
    chunks = np.hstack(assigned)
    return chunks[:, np.lexsort(chunks[1::-1])]


def difference(sizes: list[int], num_windows: int) -> np.ndarray:
    """Partition one or more items into at most ``num_windows`` load-balanced windows. Ties go to the earlier item.

    A partial partition stores only its non-empty windows, as a min-heap of loads, each identified by one of its items.
    The smaller partition is merged into the larger, so the running time is near-linear for any number of windows.
    """
    parents = np.arange(len(sizes))
    partitions = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, max_load, windows), (
            _,
            other_id,
            other_max_load,
            other_windows,
        ) = heappop(partitions), heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(max_load, other_max_load)
        num_empty = num_windows - len(windows)
        other_windows.sort(reverse=True)
        for i in range(num_empty, len(other_windows)):
            (load, window), (other_load, item) = heappop(windows), other_windows[i]
            other_windows[i], parents[item], max_load = (
                (load + other_load, window),
                window,
                max(max_load, load + other_load),
            )
        for window in other_windows:
            heappush(windows, window)
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heappush(
            partitions,
            (min_load - max_load, min(partition_id, other_id), max_load, windows),
        )
    while (parents != parents[parents]).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]
