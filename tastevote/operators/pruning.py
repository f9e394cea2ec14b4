"""Find each user's top-k movies in a strip with block-max MaxScore pruning, which skips most exact scoring.

A score is a sum of one term per history entry. Terms are quantized by rounding up to small integers, so their sums are
cheap *upper bounds* that exceed the scores by at most one quantization unit per entry. Movies are processed in blocks,
most promising first, and the best bounds so far give each user a *threshold*: a lower bound on their k-th best score.

* A block is skipped for a user if the sum of its maximum terms is below the threshold. The user's search is complete
  once this holds for all remaining blocks.
* In the other blocks, only movies whose own upper bound reaches the threshold are scored exactly.

Pruning never drops a movie that is in the top k or ties with the k-th entry (Turtle and Flood, 1995; Ding and Suel,
2011).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tastevote.functions.arrays import SparseRows, split_rows
from tastevote.settings import SCORE_DECIMALS

_MOVIES_PER_BLOCK = 32
_MAX_QUANTIZED_VALUE = 127
_UPPER_BOUNDS_PER_BATCH = 1 << 21
_ENTRIES_PER_BATCH = 1 << 17
_CACHED_VALUES = 1 << 17
# Allows for score rounding, which can turn a slightly lower score into a tie.
_TOLERANCE = 10.0 ** (2 - SCORE_DECIMALS)

SparseScores = tuple[np.ndarray, np.ndarray, np.ndarray]


class CandidateMovies(NamedTuple):
    """Movies to search. `columns` has one row per movie, encoded like the histories; `terms` has one value per entry.

    `seen` maps each code to the row index of its movie, or -1 if that movie is not a candidate.
    """

    columns: SparseRows
    terms: np.ndarray
    seen: np.ndarray


class TopKSearch:
    """Pruned search for each user's top `count` movies that score at least `min_score`.

    `histories` holds the users' opinions, with optional non-negative `weights`. `min_score` is a scalar or a per-user
    array, such as the `floors` of an earlier search. `work` counts the user-movie pairs that were searched (`pairs`),
    given an individual upper bound (`bounded`), and scored exactly (`scored`).
    """

    def __init__(
        self,
        histories: SparseRows,
        weights: np.ndarray | None,
        count: int,
        min_score: float | np.ndarray,
    ) -> None:
        self._histories = histories
        self._weights = weights
        self._count = count
        self._min_scores = np.broadcast_to(min_score, len(histories.lengths))
        self._assured = np.full((len(histories.lengths), count), -np.inf)
        self._floors = self._min_scores - _TOLERANCE
        self.work: Counter[str] = Counter()

    @property
    def floors(self) -> np.ndarray:
        """Per-user lower bound on the final top-k scores, valid regardless of which other movies are searched."""
        return np.maximum(self._floors, self._min_scores)

    def run(self, candidates: CandidateMovies, capacity: int) -> Iterator[SparseScores]:
        """Yield (users, movies, exact scores) for a superset of each user's top k. Ties go to the lower movie index.

        Each dense term matrix is limited to about `capacity` values.
        """
        for movies, panel, batch in self._meetings(candidates, capacity):
            rows, positions = self._shortlist(panel, batch)
            self.work["scored"] += len(rows)
            yield self._leaders(
                batch.users[rows],
                movies[positions],
                panel.scores(batch, rows, positions),
            )

    def raise_floors(self, candidates: CandidateMovies, capacity: int) -> None:
        """Update the thresholds like `run`, without exact scoring. Never pass the same movie to a search twice."""
        for _, panel, batch in self._meetings(candidates, capacity):
            self._shortlist(panel, batch)

    def _meetings(
        self, candidates: CandidateMovies, capacity: int
    ) -> Iterator[tuple[np.ndarray, _TermPanel, _UserBatch]]:
        """Yield (movies, panel, user batch) for every panel and batch, highest-scoring movies on average first."""
        columns, terms, seen = candidates
        code_frequencies = np.bincount(
            self._histories.codes, self._weights, columns.n_codes
        )
        spans = map(slice, columns.starts, columns.starts + columns.lengths)
        total_scores = np.array(
            [
                (terms[span] * code_frequencies[columns.codes[span]]).sum()
                for span in spans
            ]
        )
        for movies in _split_into_panels(
            np.argsort(-total_scores, kind="stable"), columns, capacity
        ):
            panel = _TermPanel(columns, terms, movies, seen)
            for batch in panel.groups(self._histories, self._weights):
                self.work["pairs"] += len(batch.users) * len(movies)
                yield movies, panel, batch

    def _shortlist(
        self, panel: _TermPanel, batch: _UserBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Raise the thresholds block by block; return the batch rows and panel positions whose bounds reach them."""
        all_rows = np.arange(len(batch.users))
        thresholds = self._floors[batch.users]
        block_bounds = panel.unit * batch.add_up(all_rows, panel.highest)
        max_error = panel.unit * batch.total_weights
        seen_mask = panel.seen_by(batch)
        candidates = [(all_rows[:0], all_rows[:0], thresholds[:0])]
        for block_idx, quantized_terms in enumerate(panel.units):
            if not len(
                rows := np.flatnonzero(block_bounds[:, block_idx] >= thresholds)
            ):
                continue
            sums = batch.add_up(rows, quantized_terms)
            offset = block_idx * _MOVIES_PER_BLOCK
            self.work["bounded"] += sums.size
            has_candidate = panel.unit * sums.max(axis=1) >= thresholds[rows]
            rows = rows[has_candidate]
            upper_bounds = panel.unit * sums[has_candidate]
            np.putmask(
                upper_bounds,
                seen_mask[rows, offset : offset + quantized_terms.shape[1]],
                -np.inf,
            )
            thresholds[rows] = self._assure(
                batch.users[rows], upper_bounds - max_error[rows, None]
            )
            row_idx, col_idx = np.divmod(
                np.flatnonzero(upper_bounds >= thresholds[rows, None]),
                quantized_terms.shape[1],
            )
            candidates.append(
                (rows[row_idx], offset + col_idx, upper_bounds[row_idx, col_idx])
            )
        rows, positions, upper_bounds = map(np.concatenate, zip(*candidates))
        keep_mask = (upper_bounds >= thresholds[rows]) & (upper_bounds > -np.inf)
        return rows[keep_mask], positions[keep_mask]

    def _assure(self, users: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        top_bounds = np.sort(np.hstack([self._assured[users], lower_bounds]), axis=1)[
            :, -self._count :
        ]
        self._assured[users] = top_bounds
        self._floors[users] = (
            np.maximum(top_bounds[:, 0], self._min_scores[users]) - _TOLERANCE
        )
        return self._floors[users]

    def _leaders(
        self, users: np.ndarray, movies: np.ndarray, scores: np.ndarray
    ) -> SparseScores:
        """Apply the minimum score and truncate long runs of ties, so each user emits at most `2 * count` rows."""
        keep_mask = scores >= self._min_scores[users]
        overflow_idx = np.flatnonzero(np.bincount(users)[users] > 2 * self._count)
        order = overflow_idx[
            np.lexsort(
                [movies[overflow_idx], -scores[overflow_idx], users[overflow_idx]]
            )
        ]
        keep_mask[
            order[
                np.arange(len(order)) - np.searchsorted(users[order], users[order])
                >= self._count
            ]
        ] = False
        return users[keep_mask], movies[keep_mask], scores[keep_mask]


@dataclass(frozen=True)
class _UserBatch:
    """Users with similar history lengths. `codes` and the optional `weights` have one zero-padded row per user."""

    users: np.ndarray
    codes: np.ndarray
    weights: np.ndarray | None

    @property
    def total_weights(self) -> np.ndarray:
        return (
            np.count_nonzero(self.codes, axis=1)
            if self.weights is None
            else self.weights.sum(axis=1)
        )

    def add_up(self, rows: np.ndarray, quantized_terms: np.ndarray) -> np.ndarray:
        """Sum `quantized_terms` over the history of each user in `rows`, in the narrowest dtype that cannot overflow."""
        history_length = self.codes.shape[1]
        sum_dtype = np.promote_types(
            quantized_terms.dtype,
            np.min_scalar_type(-1 - history_length * (_MAX_QUANTIZED_VALUE + 1)),
        )
        sums = []
        for chunk_rows in split_rows(
            rows, history_length * quantized_terms.shape[1], _CACHED_VALUES
        ):
            terms = quantized_terms.take(self.codes.take(chunk_rows, axis=0).T, axis=0)
            if self.weights is None:
                sums.append(terms.sum(axis=0, dtype=sum_dtype))
            else:
                sums.append(np.einsum("eum,ue->um", terms, self.weights[chunk_rows]))
        return np.concatenate(sums)


class _TermPanel:
    """Dense term matrix for a subset of movies. Opinions relevant to any of them are coded from 1; 0 is padding.

    `units` holds each block's terms by opinion, rounded up to whole steps of `unit`; `highest` holds the block maxima.
    """

    def __init__(
        self,
        columns: SparseRows,
        terms: np.ndarray,
        movies: np.ndarray,
        seen: np.ndarray,
    ) -> None:
        positions = np.full(len(columns.lengths) + 1, -1)
        positions[movies] = np.arange(len(movies))
        spans = list(
            map(
                slice,
                columns.starts[movies],
                (columns.starts + columns.lengths)[movies],
            )
        )
        self._bears = positions[seen] >= 0
        for span in spans:
            self._bears[columns.codes[span]] = True
        self._seen_places, local_codes = np.append(
            -1, positions[seen][self._bears]
        ), np.cumsum(self._bears)
        self._terms = np.zeros((len(movies), len(self._seen_places)))
        for movie_terms, span in zip(self._terms, spans):
            movie_terms[local_codes[columns.codes[span]]] = terms[span]

        self.unit = (
            max(self._terms.max(), -self._terms.min()) / _MAX_QUANTIZED_VALUE or 1.0
        )
        blocks = np.split(
            self._terms, range(_MOVIES_PER_BLOCK, len(movies), _MOVIES_PER_BLOCK)
        )
        self.units = [
            np.ceil(block / self.unit).T.astype(np.int16, order="C") for block in blocks
        ]
        self.highest = np.stack([block.max(axis=1) for block in self.units], axis=1)

    def groups(
        self, histories: SparseRows, weights: np.ndarray | None
    ) -> Iterator[_UserBatch]:
        """Yield all users in batches, with their histories filtered to the opinions relevant to this panel."""
        relevant_entries = np.flatnonzero(self._bears[histories.codes])
        codes = np.append(np.cumsum(self._bears)[histories.codes[relevant_entries]], 0)
        weights = None if weights is None else np.append(weights[relevant_entries], 0)
        starts = np.searchsorted(relevant_entries, histories.starts)
        lengths = np.diff(starts, append=len(relevant_entries))
        remaining_users = np.argsort(-lengths, kind="stable")
        while len(remaining_users):
            offsets = np.arange(max(lengths[remaining_users[0]], 1))
            batch_size = max(
                min(
                    _ENTRIES_PER_BATCH // len(offsets),
                    _UPPER_BOUNDS_PER_BATCH // len(self._terms),
                ),
                1,
            )
            users = remaining_users[:batch_size]
            remaining_users = remaining_users[batch_size:]
            entries = np.where(
                offsets < lengths[users, None], starts[users, None] + offsets, -1
            )
            yield _UserBatch(
                users, codes[entries], None if weights is None else weights[entries]
            )

    def seen_by(self, batch: _UserBatch) -> np.ndarray:
        """Return a user-by-movie boolean mask of the movies each user has rated."""
        positions = self._seen_places.take(batch.codes.ravel())
        entries = np.flatnonzero(positions >= 0)
        seen = np.zeros((len(batch.users), len(self._terms)), bool)
        seen[entries // batch.codes.shape[1], positions[entries]] = True
        return seen

    def scores(
        self, batch: _UserBatch, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of each user-movie pair, summing terms in history order."""
        scores = np.zeros(len(rows))
        for pairs in split_rows(
            np.arange(len(rows)), batch.codes.shape[1], _CACHED_VALUES
        ):
            terms = self._terms.take(
                batch.codes[rows[pairs]] + self._terms.shape[1] * positions[pairs, None]
            )
            weighted_terms = (
                terms if batch.weights is None else terms * batch.weights[rows[pairs]]
            )
            scores[pairs] += weighted_terms.cumsum(axis=1)[:, -1]
        return scores.round(SCORE_DECIMALS)


def _split_into_panels(
    movies: np.ndarray, columns: SparseRows, capacity: int
) -> Iterator[np.ndarray]:
    """Split movies into consecutive panels that fit `capacity`. Sparse columns have few opinions, so more fit per panel."""
    while len(movies):
        heights = np.minimum(np.cumsum(columns.lengths[movies]), columns.n_codes)
        width = max(
            np.searchsorted(heights * np.arange(1, len(movies) + 1), capacity, "right"),
            1,
        )
        yield movies[:width]
        movies = movies[width:]
