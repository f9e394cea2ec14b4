"""NumPy views of Arrow list columns, for vectorized batch computation on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CACHE_BLOCK_SIZE = 1 << 15
# Each lookup rehashes the vocabulary, so key blocks are at least this multiple of its size to amortize the cost.
_KEYS_PER_KNOWN_KEY = 16


def flatten(lists: pa.ChunkedArray) -> np.ndarray:
    """Concatenate the elements of all lists into one array."""
    return pc.list_flatten(lists).to_numpy()


def owners(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each flattened element."""
    return pc.list_parent_indices(lists).to_numpy()


def is_in(lists: pa.ChunkedArray, values: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean mask of the flattened elements that appear in `values`."""
    return pc.is_in(pc.list_flatten(lists), values).to_numpy()


def find_sorted_indices(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the index of each of `ids` in the non-empty `sorted_ids`, or -1 if it is not found."""
    indices = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return np.where(sorted_ids[indices] == ids, indices, -1)


def group_indices_by_value(
    values: np.ndarray, mask: np.ndarray | None = None
) -> Iterator[tuple]:
    """Yield (value, indices) for each distinct value in ascending order, optionally filtered by `mask`."""
    indices = np.arange(len(values)) if mask is None else np.flatnonzero(mask)
    indices = indices[np.argsort(values[indices], kind="stable")]
    unique_values, starts = np.unique(values[indices], return_index=True)
    return zip(unique_values.tolist(), np.split(indices, starts[1:]))


class SparseRows:
    """A CSR-style sparse matrix with one row per list of keys.

    Each key, combined with its optional small integer tag, is dictionary-encoded as a dense code. Pass `like` or
    `vocabulary` to share an encoding between matrices. Out-of-vocabulary keys map to reserved codes.
    """

    def __init__(
        self,
        keys: pa.ChunkedArray,
        tags: pa.ChunkedArray | None = None,
        n_tags: int = 1,
        like: SparseRows | None = None,
        vocabulary: pa.Array | None = None,
    ) -> None:
        flat_keys = pc.list_flatten(keys)
        shared_vocabulary = vocabulary if like is None else like.vocabulary
        self.vocabulary = (
            pc.unique(flat_keys) if shared_vocabulary is None else shared_vocabulary
        )
        self.n_tags = n_tags
        self.n_codes = (len(self.vocabulary) + 1) * n_tags
        self.codes = (
            np.zeros(len(flat_keys), np.int32)
            if tags is None
            else flatten(tags).astype(np.int32)
        )
        block_size = max(_CACHE_BLOCK_SIZE, _KEYS_PER_KNOWN_KEY * len(self.vocabulary))
        for start in range(0, len(flat_keys), block_size):
            key_codes = pc.index_in(
                flat_keys[start : start + block_size], self.vocabulary
            ).fill_null(len(self.vocabulary))
            self.codes[start : start + block_size] += key_codes.to_numpy() * n_tags
        self.lengths = pc.list_value_length(keys).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    @staticmethod
    def stacked(matrices: Sequence[SparseRows]) -> SparseRows:
        """Vertically stack matrices that share an encoding."""
        result = copy(matrices[0])
        result.codes = np.concatenate([matrix.codes for matrix in matrices])
        result.lengths = np.concatenate([matrix.lengths for matrix in matrices])
        result.starts = np.cumsum(result.lengths) - result.lengths
        return result

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode `codes` into keys and tags."""
        key_codes, tags = np.divmod(codes, self.n_tags)
        return self.vocabulary.to_numpy()[key_codes], tags.astype(np.int8)

    def rows_of(self, flat_indices: np.ndarray) -> np.ndarray:
        """Return the row index for each flat entry index."""
        return np.searchsorted(self.starts, flat_indices, side="right") - 1

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat index of every entry in `rows`, along with the position of its parent row in `rows`."""
        lengths = self.lengths[rows]
        parent_indices = np.repeat(np.arange(len(rows)), lengths)
        offsets = self.starts[rows] - (np.cumsum(lengths) - lengths)
        return np.arange(len(parent_indices)) + offsets[parent_indices], parent_indices

    def entries_in_blocks(
        self, items: np.ndarray, item_to_row: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Split `items` into blocks that fit in the CPU cache, and yield each with the `entries` of its rows."""
        block_ids = np.cumsum(self.lengths[item_to_row[items]]) // _CACHE_BLOCK_SIZE
        for block in np.split(
            items, np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1
        ):
            yield block, *self.entries(item_to_row[block])

    def dense_row(self, row: int, values: np.ndarray) -> np.ndarray:
        """Return one row as a dense vector indexed by code. `values` has one value per flat entry."""
        row_slice = slice(self.starts[row], self.starts[row] + self.lengths[row])
        dense = np.zeros(self.n_codes)
        dense[self.codes[row_slice]] = values[row_slice]
        return dense

    def dense_transpose(self, values: np.ndarray) -> np.ndarray:
        """Return the dense transpose, with one row per code. `values` has one value per flat entry."""
        dense = np.zeros((self.n_codes, len(self.lengths)))
        dense[self.codes, np.repeat(np.arange(len(self.lengths)), self.lengths)] = (
            values
        )
        return dense

    def multiply(
        self, rows: np.ndarray, dense: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Multiply `rows` by a dense matrix with one row per code. Entries default to 1 if `values` is omitted.

        Terms are summed in list order, so a row's result does not depend on the other rows in the batch.
        """
        product = np.empty((len(rows), dense.shape[1]))
        longest_first = np.argsort(-self.lengths[rows], kind="stable")
        for block in split_rows(longest_first, dense.shape[1], _CACHE_BLOCK_SIZE):
            starts = self.starts[rows[block]]
            lengths = self.lengths[rows[block]]
            sums = np.zeros((len(block), dense.shape[1]))
            for offset, n_active in enumerate(
                np.searchsorted(-lengths, -np.arange(lengths[0]))
            ):
                flat_indices = starts[:n_active] + offset
                terms = dense[self.codes[flat_indices]]
                sums[:n_active] += (
                    terms if values is None else terms * values[flat_indices, None]
                )
            product[block] = sums
        return product


def split_rows(rows: np.ndarray, width: int, max_values: int) -> list[np.ndarray]:
    """Split `rows` into blocks of at most `max_values` values (but at least one row), given `width` values per row."""
    block_size = max(1, max_values // width)
    return [
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    ]


def top_k_per_row(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `count` scores.

    Ties are broken by lowest column index, and scores of -inf are excluded.
    """
    remaining = scores.copy()
    rows = np.arange(len(scores))
    top_columns = np.empty((len(scores), min(count, scores.shape[1])), dtype=np.int64)
    is_valid = np.empty(top_columns.shape, dtype=bool)
    for rank in range(top_columns.shape[1]):
        top_columns[:, rank] = columns = remaining.argmax(axis=1)
        is_valid[:, rank] = remaining[rows, columns] > -np.inf
        remaining[rows, columns] = -np.inf
    return np.nonzero(is_valid)[0], top_columns[is_valid]


def mask_scores(
    scores: np.ndarray, column_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray
) -> None:
    """Set the score of each (row, id) pair to -inf in place, ignoring ids missing from the sorted `column_ids`."""
    columns = find_sorted_indices(column_ids, ids)
    scores[rows[columns >= 0], columns[columns >= 0]] = -np.inf
