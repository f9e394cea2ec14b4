"""Task-side handling of vote columns: accumulate in compact dtypes, compress for transfer and unpack in chunks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastevote.functions.arrays import SparseRows

PACKED_SCHEMA = "movie_id BIGINT, n_cells INT, packed BINARY"

# The parallel arrays of one vote column, keyed by field name.
Cells = dict[str, np.ndarray]
# Sparse updates to a column: entry codes and, for each count name, the increments at those codes.
Terms = tuple[np.ndarray, dict[str, np.ndarray]]

_CELLS_AT_A_TIME = 1 << 18
# Sorting one term costs about as much as zeroing and scanning this many codes in a dense array.
_MAX_CODES_PER_SORTED_TERM = 16
_MIN_CELLS_TO_COMPRESS = 1 << 12


class ColumnAccumulator:
    """Running sums of vote columns. Columns are updated one at a time, so a strip is never duplicated in memory.

    Long columns are compressed between updates, because with many tags they have far more cells than a strip allows.
    """

    def __init__(self, n_tags: int = 2) -> None:
        self.vocabulary = pa.array([], pa.int64())
        self._n_tags = n_tags
        self._totals: dict[int, Terms | bytes] = {}

    def coded(self, table: pa.Table) -> SparseRows:
        """Encode histories or vote columns as a sparse matrix, extending the vocabulary so that codes stay stable."""
        ids = pc.unique(pc.list_flatten(table["history_ids"])).cast(pa.int64())
        self.vocabulary = pa.concat_arrays(
            [self.vocabulary, ids.filter(pc.invert(pc.is_in(ids, self.vocabulary)))]
        )
        return SparseRows(
            table["history_ids"],
            table["history_liked"],
            self._n_tags,
            vocabulary=self.vocabulary,
        )

    def add(self, movie_id: int, blocks: Iterable[Terms]) -> None:
        """Add blocks of terms to a movie's vote column."""
        n_codes, blocks, unique_codes = (
            len(self.vocabulary) * self._n_tags,
            iter(blocks),
            None,
        )
        head_blocks = list(islice(blocks, 2))
        is_single_block = len(head_blocks) == 1
        if movie_id in self._totals:
            head_blocks.insert(0, self._take(movie_id))
        if (
            is_single_block
            and sum(len(codes) for codes, _ in head_blocks) * _MAX_CODES_PER_SORTED_TERM
            < n_codes
        ):
            # Sum a short column over only the codes it contains, so the cost does not grow with the catalogue size.
            unique_codes = np.unique(
                np.concatenate([codes for codes, _ in head_blocks])
            )
            head_blocks = [
                (np.searchsorted(unique_codes, codes), terms)
                for codes, terms in head_blocks
            ]
        sums = defaultdict(
            lambda: np.zeros(n_codes if unique_codes is None else len(unique_codes))
        )
        for codes, terms in chain(head_blocks, blocks):
            for name, values in terms.items():
                np.add.at(sums[name], codes, values.astype(np.float64, copy=False))
        nonzero_idx = np.flatnonzero(
            np.logical_or.reduce([values != 0 for values in sums.values()])
        )
        codes = (
            nonzero_idx if unique_codes is None else unique_codes[nonzero_idx]
        ).astype(np.min_scalar_type(n_codes))
        self._keep(
            movie_id,
            codes,
            {name: _downcast(values[nonzero_idx]) for name, values in sums.items()},
        )

    def drain(self) -> Iterator[tuple[int, Cells]]:
        """Yield each movie's column and remove it from the accumulator."""
        for movie_id in sorted(self._totals):
            codes, counts = self._take(movie_id)
            vocab_idx, tags = np.divmod(codes, self._n_tags)
            history = {
                "history_ids": self.vocabulary.to_numpy()[vocab_idx],
                "history_liked": tags.astype(np.int8),
            }
            yield movie_id, history | {
                name: values.astype(np.float64) for name, values in counts.items()
            }

    def _keep(
        self, movie_id: int, codes: np.ndarray, counts: dict[str, np.ndarray]
    ) -> None:
        if len(codes) < _MIN_CELLS_TO_COMPRESS:
            self._totals[movie_id] = codes, counts
        else:
            self._totals[movie_id] = _compress_cells(
                {"gaps": _downcast(np.diff(codes, prepend=0)), **counts}
            )

    def _take(self, movie_id: int) -> Terms:
        if not isinstance(stored := self._totals.pop(movie_id), bytes):
            return stored
        batch = _decompress_cells(stored)
        counts = {name: batch[name].to_numpy() for name in batch.column_names}
        return counts.pop("gaps").cumsum(dtype=np.int64), counts


def plain_row(movie_id: int, cells: Cells) -> dict[str, list]:
    """Convert a vote column to a single row of uncompressed arrays."""
    return {
        "movie_id": [movie_id],
        **{name: [values] for name, values in cells.items()},
    }


def packed_row(movie_id: int, cells: Cells) -> dict[str, list]:
    """Losslessly compress a vote column into a single `PACKED_SCHEMA` row."""
    packed = _compress_cells({name: _downcast(cells[name]) for name in sorted(cells)})
    return {
        "movie_id": [movie_id],
        "n_cells": [len(cells["history_ids"])],
        "packed": [packed],
    }


def column_lengths(columns: pa.Table) -> np.ndarray:
    """Return the number of cells in each plain or packed column."""
    is_packed = "packed" in columns.column_names
    return (
        columns["n_cells"]
        if is_packed
        else pc.list_value_length(columns["history_ids"])
    ).to_numpy()


def iter_column_chunks(columns: pa.Table) -> Iterator[pa.Table]:
    """Yield plain or packed columns as rows of arrays, in order and in chunks with a bounded number of cells."""
    is_packed = "packed" in columns.column_names
    chunk_ids = np.cumsum(column_lengths(columns)) // _CELLS_AT_A_TIME
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(columns)]
    ):
        yield _unpack_columns(columns[start:stop]) if is_packed else columns[start:stop]


def _compress_cells(cells: Cells) -> bytes:
    batch = pa.record_batch(cells)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), batch.schema, options=options
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress_cells(packed: bytes | pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _unpack_columns(table: pa.Table) -> pa.Table:
    batches = [_decompress_cells(packed.as_buffer()) for packed in table["packed"]]
    offsets = np.append(0, np.cumsum(table["n_cells"].to_numpy()))

    def build_list_array(name: str) -> pa.ListArray:
        dtype = {"history_ids": np.int64, "history_liked": np.int8}.get(
            name, np.float64
        )
        return pa.ListArray.from_arrays(
            offsets,
            np.concatenate([batch[name].to_numpy() for batch in batches], dtype=dtype),
        )

    return pa.table(
        {
            "movie_id": table["movie_id"],
            **{name: build_list_array(name) for name in batches[0].column_names},
        }
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest of int8, int16 and int32 that is lossless, or return the values unchanged."""
    min_value = values.min(initial=0)
    max_value = values.max(initial=0)
    for limits in map(np.iinfo, (np.int8, np.int16, np.int32)):
        if limits.min <= min_value and max_value <= limits.max:
            cast_values = values.astype(limits.dtype)
            return cast_values if np.array_equal(cast_values, values) else values
    return values
