"""Exact maximum inner product search, using a block matrix join on int8-quantized vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and every query block is paired with every
candidate block. Each task multiplies the int8 codes tile by tile. By the Cauchy-Schwarz inequality, the quantization
residuals bound the error of each product, so most pairs can be safely pruned. The rest are rescored from the original
vectors in double precision and merged into a top-k heap per query. No true neighbour is ever pruned, so recall is 1.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tastevote.functions.arrays import split_rows
from tastevote.llm.embeddings import as_matrix, is_finite, is_nonzero, max_vector_length
from tastevote.operators.ordering import get_latest_per_key, get_top_n_per_group

_INT8_LIMIT = 127
_TILE_QUERIES = 128
_TILE_CANDIDATES = 1024
_VALUES_PER_BATCH = 1 << 18
# Above this many block pairs, each task processes several pairs sequentially.
_MAX_TASKS = 1 << 17
# Allows for floating-point rounding in the error bounds and in the exact scores they are compared with.
_ROUNDING_TOLERANCE = 1e-9
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class QuantizedVectors:
    """Int8-quantized vectors: `exact[i]` equals `steps[i] * codes[i]` plus a residual of norm at most `errors[i]`."""

    ids: np.ndarray
    exact: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, exact: np.ndarray) -> QuantizedVectors:
        """Quantize each vector, scaling its largest absolute component to the int8 limit."""
        max_abs = np.abs(exact).max(axis=1)
        scaled = exact / max_abs[:, None] * _INT8_LIMIT
        codes = np.rint(scaled)
        steps = max_abs / _INT8_LIMIT
        norms, errors = (
            steps * np.linalg.norm(matrix, axis=1)
            for matrix in (scaled, scaled - codes)
        )
        return cls(
            ids,
            exact,
            codes.astype(np.int8),
            steps,
            norms,
            errors + _ROUNDING_TOLERANCE * norms,
        )

    def __getitem__(self, rows: np.ndarray | slice) -> QuantizedVectors:
        return QuantizedVectors(
            *(getattr(self, field.name)[rows] for field in fields(self))
        )

    def tiles(self, size: int) -> list[QuantizedVectors]:
        """Split into consecutive tiles of at most `size` rows."""
        return [self[start : start + size] for start in range(0, len(self.ids), size)]

    def estimate(self, others: QuantizedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the approximate pairwise inner products and an error bound for each row of `self`."""
        # Floats represent these sums of int8 products exactly, and NumPy's float matmul is much faster than integer.
        compute_dtype = (
            np.float32 if self.codes.shape[1] * _INT8_LIMIT**2 < 1 << 24 else np.float64
        )
        products = (
            self.codes.astype(compute_dtype) @ others.codes.astype(compute_dtype).T
        ) * others.steps
        products *= self.steps[:, None]
        return (
            products,
            (self.lengths + self.errors) * others.errors.max()
            + self.errors * others.lengths.max(),
        )


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int, block_values: int = 1 << 22
) -> DataFrame:
    """Return up to `count` nearest candidates per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an `embedding`; other columns are ignored. The score is the inner product
    of the original vectors, summed sequentially in double precision, with ties going to the lower id. A query never
    matches its own id. `block_values` roughly caps the number of components per block and does not affect the result.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or non-finite component.
    Each input is deduplicated by id, keeping the greatest vector. When dimensions differ, the shorter vector is
    zero-padded. The result is empty if either input is empty.
    """
    (query_blocks, n_query_blocks), (candidate_blocks, n_candidate_blocks) = (
        _assign_blocks(df, block_values, min_blocks)
        for df, min_blocks in (
            (queries, 1),
            (candidates, queries.sparkSession.sparkContext.defaultParallelism),
        )
    )
    query_blocks = query_blocks.selectExpr(
        "*", f"explode(sequence(0, {n_candidate_blocks - 1})) AS partner"
    )
    candidate_blocks = candidate_blocks.selectExpr(
        "*", f"explode(sequence(0, {n_query_blocks - 1})) AS partner"
    )
    n_cells = n_query_blocks * n_candidate_blocks

    def group_by_cell(df: DataFrame, cell_expr: str) -> GroupedData:
        keyed_df = df.selectExpr("vec_id", "embedding", f"{cell_expr} AS cell")
        if n_cells > _MAX_TASKS:
            return keyed_df.repartition(_MAX_TASKS, "cell").groupBy("cell")
        return (
            keyed_df.withColumn("cell", F.col("cell").cast("int"))
            .repartitionById(n_cells, "cell")
            .groupBy("cell")
        )

    def join_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            search_block(left, right, count), _NEIGHBOUR_SCHEMA
        )

    cogrouped = group_by_cell(
        query_blocks, f"block * {n_candidate_blocks} + partner"
    ).cogroup(
        group_by_cell(candidate_blocks, f"partner * {n_candidate_blocks}L + block")
    )
    local_top_k = cogrouped.applyInArrow(
        join_blocks, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    ranked = get_top_n_per_group(
        local_top_k, ["query_id"], ["score DESC", "vec_id"], count
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_block(
    queries: pa.Table, candidates: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `count` nearest candidates for each query within a single block pair."""
    if not (len(queries) and len(candidates)):
        return
    dim = max_vector_length(queries["embedding"], candidates["embedding"])
    query_vectors, candidate_vectors = (
        QuantizedVectors.of(
            table["vec_id"].to_numpy(), as_matrix(table["embedding"], dim)
        )
        for table in (queries, candidates)
    )
    tiles = candidate_vectors[
        _order_by_norm_desc(candidate_vectors, max_copies=count + 1)
    ].tiles(max(_TILE_CANDIDATES, 2 * count))
    for query_tile in query_vectors.tiles(_TILE_QUERIES):
        heaps = _TopKHeaps(len(query_tile.ids), count)
        for tile in tiles:
            rows, columns = filter_candidate_pairs(
                query_tile, tile, heaps.floors, count
            )
            heaps.offer(
                rows,
                tile.ids[columns],
                _compute_exact_scores(query_tile.exact, rows, tile.exact, columns),
            )
        yield heaps.as_rows(query_tile.ids)


def filter_candidate_pairs(
    queries: QuantizedVectors,
    candidates: QuantizedVectors,
    thresholds: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of pairs that could meet their query's threshold and enter its top `count`."""
    products, error_bounds = queries.estimate(candidates)
    _, *self_matches = np.intersect1d(
        queries.ids, candidates.ids, assume_unique=True, return_indices=True
    )
    products[*self_matches] = -np.inf
    if np.isneginf(thresholds).any() and products.shape[1] >= count:
        thresholds = np.maximum(
            thresholds, np.partition(products, -count, axis=1)[:, -count] - error_bounds
        )
    is_pruned = products < (thresholds - error_bounds)[:, None]
    is_pruned[*self_matches] = True
    return np.divmod(np.flatnonzero(~is_pruned), products.shape[1])


class _TopKHeaps:
    """One min-heap of the top `count` candidates per query. `floors` holds each full heap's minimum score."""

    def __init__(self, n_queries: int, count: int) -> None:
        self._count = count
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in range(n_queries)]
        self.floors = np.full(n_queries, -np.inf)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = scores >= self.floors[query_indices]
        for query_idx, vec_id, score in zip(
            *(
                values[meets_threshold].tolist()
                for values in (query_indices, ids, scores)
            )
        ):
            heap = self._heaps[query_idx]
            (heapq.heappush if len(heap) < self._count else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
            if len(heap) == self._count:
                self.floors[query_idx] = heap[0][0]

    def as_rows(self, query_ids: np.ndarray) -> pa.RecordBatch:
        entries = [entry for heap in self._heaps for entry in heap]
        ids = [-negated_id for _, negated_id in entries]
        scores = [score for score, _ in entries]
        return pa.record_batch(
            [query_ids.repeat(list(map(len, self._heaps))), ids, scores],
            schema=_NEIGHBOUR_SCHEMA,
        )


def _assign_blocks(
    vectors: DataFrame, block_values: int, at_least: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with their `block`, and the block count. Ids are deduplicated, so blocks are balanced."""
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & is_finite() & is_nonzero())
    # The alias avoids ambiguous column references in a self-join.
    valid_df = valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("embedding")
    )
    n_values = valid_df.selectExpr(
        "count(*) * coalesce(max(size(embedding)), 0)"
    ).first()[0]
    n_blocks = max(math.ceil(n_values / block_values), at_least)
    deduplicated_df = get_latest_per_key(valid_df, ["vec_id"], ["embedding"])
    return (
        deduplicated_df.selectExpr("*", f"pmod(xxhash64(vec_id), {n_blocks}) AS block"),
        n_blocks,
    )


def _order_by_norm_desc(vectors: QuantizedVectors, max_copies: int) -> np.ndarray:
    """Return row indices by descending norm, which raises the pruning thresholds early.

    Among duplicate vectors, keep only the `max_copies` lowest ids, since the rest cannot reach the top k.
    """
    as_bytes = (
        np.ascontiguousarray(vectors.exact).view(f"V{vectors.exact[0].nbytes}").ravel()
    )
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort([vectors.ids, group_ids, -vectors.lengths])
    is_excess_copy = np.zeros(len(order), bool)
    is_excess_copy[max_copies:] = (
        group_ids[order][max_copies:] == group_ids[order][:-max_copies]
    )
    return order[~is_excess_copy]


def _compute_exact_scores(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products by sequential summation, so identical vectors get identical scores in every task."""
    scores = np.empty(len(rows))
    for pairs in split_rows(np.arange(len(rows)), left.shape[1], _VALUES_PER_BATCH):
        scores[pairs] = (
            np.cumsum(left[rows[pairs]] * right[columns[pairs]], axis=1)[:, -1] + 0.0
        )
    return scores
