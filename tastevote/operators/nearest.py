"""Exact top-k movie search by inner product, computed as block matrix products on a task grid."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastevote.functions.arrays import (
    SparseRows,
    top_k_per_row,
    mask_scores,
    flatten,
    owners,
    split_rows,
)
from tastevote.operators.grid import TaskGrid, ColumnBatch, get_strip_capacity
from tastevote.operators.ordering import get_top_n_per_group
from tastevote.operators.ranking import SCORES_PER_BLOCK
from tastevote.settings import SCORE_DECIMALS
from tastevote.workspace import map_concurrently

# Takes a strip of movies and a chunk of queries; returns a function mapping query row indices to a score block.
_DotProductFactory = Callable[[pa.Table, pa.Table], Callable[[np.ndarray], np.ndarray]]


def nearest_by_vector(queries: DataFrame, movies: DataFrame, count: int) -> DataFrame:
    """Return the top `count` movies for each query by inner product of the dense `vector` columns.

    Queries have a `query_id` and an optional `excluded_ids` column of movies to exclude. The result has
    `query_id`, `movie_id`, `score` and `rank`; ties go to the lower movie id. Both inputs are read twice.
    """
    spark = movies.sparkSession
    (_, n_query_values), (_, n_movie_values) = map_concurrently(
        spark, _count_vectors_and_values, [queries, movies]
    )
    grid = TaskGrid.sized(
        spark, n_movie_values / get_strip_capacity(spark), n_query_values
    )
    return _find_nearest_neighbors(grid, queries, movies, _make_dense_product, count)


def nearest_by_terms(queries: DataFrame, movies: DataFrame, count: int) -> DataFrame:
    """Like `nearest_by_vector`, for sparse vectors: `terms` holds the dimensions and `vector` their values."""
    spark = movies.sparkSession
    (_, n_query_values), (n_movies, n_movie_values) = map_concurrently(
        spark, _count_vectors_and_values, [queries, movies]
    )
    # Each task holds a dense term-by-movie matrix for its strip, and both dimensions shrink as the strip count grows.
    grid = TaskGrid.sized(
        spark,
        math.sqrt(n_movie_values * n_movies / get_strip_capacity(spark)),
        n_query_values,
    )
    return _find_nearest_neighbors(grid, queries, movies, _make_sparse_product, count)


def _count_vectors_and_values(vectors: DataFrame) -> tuple[int, int]:
    return tuple(
        vectors.selectExpr("count(*)", "coalesce(sum(size(vector)), 0)").first()
    )


def _find_nearest_neighbors(
    grid: TaskGrid,
    queries: DataFrame,
    movies: DataFrame,
    make_product: _DotProductFactory,
    count: int,
) -> DataFrame:
    def compute_local_top_k(strip: pa.Table, chunk: pa.Table) -> Iterator[ColumnBatch]:
        movie_ids = strip["movie_id"].to_numpy()
        query_ids = chunk["query_id"].to_numpy()
        compute_scores = make_product(strip, chunk)
        for rows in split_rows(np.arange(len(chunk)), len(strip), SCORES_PER_BLOCK):
            scores = compute_scores(rows).round(SCORE_DECIMALS)
            if "excluded_ids" in chunk.column_names:
                excluded = chunk["excluded_ids"].take(rows)
                mask_scores(scores, movie_ids, owners(excluded), flatten(excluded))
            row_idx, col_idx = top_k_per_row(scores, count)
            yield {
                "query_id": query_ids[rows[row_idx]],
                "movie_id": movie_ids[col_idx],
                "score": scores[row_idx, col_idx],
            }

    schema = "query_id BIGINT, movie_id BIGINT, score DOUBLE"
    local_top_k = grid.combine(
        movies, grid.scatter(queries, "query_id"), compute_local_top_k, schema
    )
    return get_top_n_per_group(
        local_top_k, ["query_id"], ["score DESC", "movie_id"], count
    )


def _make_dense_product(
    strip: pa.Table, chunk: pa.Table
) -> Callable[[np.ndarray], np.ndarray]:
    movie_matrix = flatten(strip["vector"]).reshape(len(strip), -1)
    query_matrix = flatten(chunk["vector"]).reshape(len(chunk), -1)
    return lambda rows: query_matrix[rows] @ movie_matrix.T


def _make_sparse_product(
    strip: pa.Table, chunk: pa.Table
) -> Callable[[np.ndarray], np.ndarray]:
    movie_matrix = SparseRows(strip["terms"])
    term_movie_matrix = movie_matrix.dense_transpose(flatten(strip["vector"]))
    query_matrix = SparseRows(chunk["terms"], like=movie_matrix)
    query_values = flatten(chunk["vector"])
    return lambda rows: query_matrix.multiply(rows, term_movie_matrix, query_values)
