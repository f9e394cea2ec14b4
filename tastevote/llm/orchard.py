"""Vectorized nearest-neighbour search over a codebook using Orchard's algorithm (Orchard, 1991).

Each entry has a neighbour list of all entries, sorted by distance. The search scans the list of the current best
entry, skips visited entries, and switches to the list of any closer entry. By the triangle inequality, an entry more
than twice as far from the best entry as the query point is cannot be as close to that point, so the search stops there.
"""

from __future__ import annotations

import numpy as np


class Codebook:
    """Integer `entries`, one per row, with their neighbour lists. All distances are squared and exact."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        upcast_entries = entries.astype(_choose_exact_dtype(entries, entries))
        pairwise_distances = np.stack(
            [_squared_norms(upcast_entries - entry) for entry in upcast_entries]
        )
        self.neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")
        self.gaps = np.take_along_axis(pairwise_distances, self.neighbours, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest entry, its distance, and a mask of visited entries. Ties go to the lower index."""
        dtype = _choose_exact_dtype(self.entries, points)
        entries = self.entries.astype(dtype)
        points = points.astype(dtype)
        best = np.zeros(len(points), np.intp)
        best_distance = _squared_norms(points - entries[0])
        cursor = np.zeros(len(points), np.intp)
        visited = np.zeros((len(points), len(entries)), bool)
        visited[:, 0] = True

        active = np.arange(len(points))
        while len(active := self._to_unvisited(active, best, cursor, visited)):
            active = active[
                self.gaps[best[active], cursor[active]] <= 4 * best_distance[active]
            ]
            current = best[active]
            current_distance = best_distance[active]
            candidate = self.neighbours[current, cursor[active]]
            visited[active, candidate] = True
            candidate_distance = _squared_norms(points[active] - entries[candidate])
            is_better = (candidate_distance < current_distance) | (
                (candidate_distance == current_distance) & (candidate < current)
            )
            improved = active[is_better]
            best[improved], best_distance[improved], cursor[improved] = (
                candidate[is_better],
                candidate_distance[is_better],
                0,
            )
        return best, best_distance, visited

    def _to_unvisited(
        self,
        active: np.ndarray,
        best: np.ndarray,
        cursor: np.ndarray,
        visited: np.ndarray,
    ) -> np.ndarray:
        """Advance each active point's `cursor` to its next unvisited neighbour; return the indices of points that have one."""
        pending, n_entries = active, len(self.entries)
        while len(pending):
            pending = pending[
                visited[pending, self.neighbours[best[pending], cursor[pending]]]
            ]
            cursor[pending] += 1
            pending = pending[cursor[pending] < n_entries]
        return active[cursor[active] < n_entries]


def _choose_exact_dtype(entries: np.ndarray, points: np.ndarray) -> type:
    """Return int64 if four times any squared distance fits in it, otherwise `object` for arbitrary-precision integers."""
    max_abs_diff = sum(
        int(np.abs(values).max(initial=0)) for values in (entries, points)
    )
    return np.int64 if 4 * entries.shape[1] * max_abs_diff**2 < 2**63 else object


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
