"""Exact equal-average nearest-neighbour search (ENNS) over a codebook (Guan and Kamel, 1992).

If the component sums of two ``d``-dimensional points differ by ``gap``, their squared distance is at least
``gap**2 / d``. The search starts at the entries whose sums are closest to the query's and expands in both directions,
pruning a direction once this lower bound exceeds the best distance so far. It continues when the bound equals the best
distance, since a later entry could still tie.
"""

import numpy as np

# Below this limit, integer dot products are exact in float64, where matrix multiplication is much faster.
_EXACT_DOUBLE_LIMIT = 2**53


class EqualAverageSearch:
    """Index of a non-empty integer codebook, sorted by sum into *slabs* of ``stride`` entries compared as a batch."""

    def __init__(self, entries: np.ndarray, stride: int = 16):
        sums = entries.sum(axis=1)
        order = np.argsort(sums, kind="stable")
        self._entries = entries
        self._slabs = [
            np.sort(order[start : start + stride])
            for start in range(0, len(entries), stride)
        ]
        self._lowest = np.array([sums[slab].min() for slab in self._slabs])
        self._highest = np.array([sums[slab].max() for slab in self._slabs])
        self.comparisons = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry. Ties go to the lowest index."""
        max_abs = int(max(np.abs(points).max(initial=0), np.abs(self._entries).max()))
        dtype = (
            np.float64
            if 4 * max_abs**2 * points.shape[1] < _EXACT_DOUBLE_LIMIT
            else np.int64
        )
        sums = points.sum(axis=1)
        start_slabs = np.minimum(
            np.searchsorted(self._highest, sums), len(self._slabs) - 1
        )
        indices, distances = np.zeros((2, len(points)), np.int64)
        for start_slab in np.unique(start_slabs):
            rows = np.flatnonzero(start_slabs == start_slab)
            indices[rows], distances[rows] = self._expand(
                points[rows].astype(dtype), sums[rows], start_slab
            )
        return indices, distances

    def _expand(
        self, points: np.ndarray, sums: np.ndarray, start_slab: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search outwards from the points' shared start slab, alternating between lower and higher slabs."""
        sq_norms = (points * points).sum(axis=1)
        best_idx, best_dist = self._nearest_in(start_slab, points, sq_norms)
        queue = [
            (start_slab - 1, -1, np.arange(len(points))),
            (start_slab + 1, 1, np.arange(len(points))),
        ]
        while queue:
            slab, direction, active = queue.pop(0)
            if not 0 <= slab < len(self._slabs):
                continue
            gaps = (
                sums[active] - (self._lowest if direction > 0 else self._highest)[slab]
            )
            active = active[gaps * gaps <= points.shape[1] * best_dist[active]]
            if len(active):
                candidates, distances = self._nearest_in(
                    slab, points[active], sq_norms[active]
                )
                improved = (distances < best_dist[active]) | (
                    (distances == best_dist[active]) & (candidates < best_idx[active])
                )
                best_idx[active[improved]], best_dist[active[improved]] = (
                    candidates[improved],
                    distances[improved],
                )
                queue.append((slab + direction, direction, active))
        return best_idx, best_dist

    def _nearest_in(
        self, slab: int, points: np.ndarray, sq_norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        entry_idx = self._slabs[slab]
        entries = self._entries[entry_idx].astype(points.dtype)
        partial_dist = (entries * entries).sum(axis=1) - points @ (2 * entries.T)
        closest = partial_dist.argmin(axis=1)
        self.comparisons += partial_dist.size
        return entry_idx[closest], (
            sq_norms + partial_dist[np.arange(len(points)), closest]
        ).astype(np.int64)
