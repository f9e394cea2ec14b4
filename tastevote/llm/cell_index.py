"""Inverted file (IVF) index for approximate cosine similarity search.

Spherical k-means partitions the vector space into cells. Each indexed vector is added to the inverted lists of its
few nearest cells, and a query probes only the list of its own nearest cell. Query cost grows with the square root of
the number of indexed vectors.
"""

from __future__ import annotations

import math

import numpy as np

from tastevote.functions.arrays import group_indices_by_value, split_rows

_ITERATIONS = 5
_MAX_COSINES_PER_BATCH = 1 << 18


class IvfIndex:
    """IVF index over `vectors`. Each row of `cells` holds one vector's cell assignments as indices into `centres`."""

    def __init__(
        self, vectors: np.ndarray, centres: np.ndarray, cells: np.ndarray
    ) -> None:
        self.vectors = vectors
        self.centres = centres
        self.cells = cells
        self._lists = {
            cell: indices // cells.shape[1]
            for cell, indices in group_indices_by_value(cells.ravel())
        }

    @classmethod
    def build(cls, vectors: np.ndarray, cells_per_vector: int) -> IvfIndex:
        """Index the non-empty `vectors`, assigning each to its `cells_per_vector` nearest cells.

        Search is exhaustive if `cells_per_vector` is at least the number of vectors.
        """
        n_cells = min(
            math.ceil(math.sqrt(cells_per_vector * len(vectors))), len(vectors)
        )
        centres = vectors[np.arange(n_cells) * len(vectors) // n_cells]
        for _ in range(_ITERATIONS):
            np.add.at(
                sums := np.zeros_like(centres),
                _nearest_centroids(vectors, centres, 1)[:, 0],
                vectors,
            )
            centres = sums / np.maximum(
                np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
            )
        return cls(
            vectors,
            centres,
            _nearest_centroids(vectors, centres, min(cells_per_vector, n_cells)),
        )

    def search(
        self, queries: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query rows, indexed rows and cosines of matches at or above `min_cosine`, sorted by query row."""
        matches = [
            (np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0, np.float32))
        ]
        for cell, cell_query_rows in group_indices_by_value(
            _nearest_centroids(queries, self.centres, 1)[:, 0]
        ):
            if (candidates := self._lists.get(cell)) is None:
                continue
            candidate_vectors = self.vectors[candidates].T
            for query_rows in split_rows(
                cell_query_rows, len(candidates), _MAX_COSINES_PER_BATCH
            ):
                cosines = (queries[query_rows] @ candidate_vectors).ravel()
                hits = np.flatnonzero(cosines >= min_cosine)
                matches.append(
                    (
                        query_rows[hits // len(candidates)],
                        candidates[hits % len(candidates)],
                        cosines[hits],
                    )
                )
        query_rows, indexed_rows, cosines = map(np.concatenate, zip(*matches))
        order = np.argsort(query_rows, kind="stable")
        return query_rows[order], indexed_rows[order], cosines[order]


def _nearest_centroids(
    vectors: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    cells = np.empty((len(vectors), count), np.int32)
    batch_size = max(_MAX_COSINES_PER_BATCH // len(centres), 1)
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ centres.T
        nearest = (
            cosines.argmax(axis=1, keepdims=True)
            if count == 1
            else cosines.argpartition(-count)[:, -count:]
        )
        cells[start : start + batch_size] = nearest
    return cells
