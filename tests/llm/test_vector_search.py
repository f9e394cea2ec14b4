"""Test nearest neighbours and their scores against a brute-force all-pairs search."""

import math
from functools import reduce
from operator import add, mul

import numpy as np
import pyarrow as pa
import pytest

from tastevote.llm import vector_search
from tastevote.llm.queries import read_corpus_table, search_embeddings
from tastevote.llm.vector_search import (
    QuantizedVectors,
    find_nearest_neighbours,
    search_block,
    filter_candidate_pairs,
)
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def reference_search(queries, candidates, count):
    for query_id, query in sorted(queries):
        scores = [
            (reduce(add, map(mul, query, vector), 0.0), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda entry: (-entry[0], entry[1]))[:count]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def random_vectors(seed, count, dim):
    """Generate vectors with widely varying norms and values exactly representable in float32."""
    rng = np.random.default_rng(seed)
    return (
        (rng.standard_normal((count, dim)) * rng.lognormal(0, 1, (count, 1)))
        .astype(np.float32)
        .astype(float)
    )


@pytest.mark.parametrize("width", [1, 64, 1500])
def test_dot_product_estimates_are_within_error_bounds(width):
    vectors = random_vectors(1, 200, width) * np.logspace(-30, 30, 200)[:, None]
    quantized = QuantizedVectors.of(np.arange(200), vectors)
    for tile in quantized.tiles(7):
        estimates, bounds = quantized.estimate(tile)
        assert (
            tile.codes.dtype == np.int8
            and (np.abs(estimates - vectors @ tile.exact.T) <= bounds[:, None]).all()
        )


def test_first_tile_rescores_under_five_percent_of_pairs():
    quantized = QuantizedVectors.of(
        np.arange(1000), np.random.default_rng(2).standard_normal((1000, 64))
    )
    rows, _ = filter_candidate_pairs(
        quantized[:100], quantized, np.full(100, -np.inf), 20
    )
    assert 100 * 20 <= len(rows) < 100 * 1000 / 20


def test_top_k_merges_across_tiles_with_many_duplicate_vectors():
    vectors = random_vectors(3, 6000, 4)
    vectors[::3] = vectors[np.abs(vectors).sum(axis=1).argmax()]
    rows = list(enumerate(vectors.tolist()))
    table = pa.table({"vec_id": np.arange(6000), "embedding": vectors.tolist()})
    neighbours = pa.Table.from_batches(search_block(table[:40], table, 5)).to_pylist()
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_search(rows[:40], rows, 5)
    }
    assert {tuple(row.values()) for row in neighbours} == expected


def test_search_has_full_recall_on_sample(spark, sample_dir):
    rows = collect_tuples(
        read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbours = search_embeddings(spark, sample_dir)
    assert collect_tuples(neighbours) == list(
        reference_search([row for row in rows if row[0] % 20 == 0], rows, 20)
    )
    assert [dtype for _, dtype in neighbours.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


@pytest.mark.parametrize(("count", "max_tasks"), [(3, 5), (500, 100)])
def test_edge_case_rows_across_many_blocks(spark, monkeypatch, count, max_tasks):
    monkeypatch.setattr(vector_search, "_MAX_TASKS", max_tasks)
    valid_rows = list(enumerate(random_vectors(4, 80, 6).tolist() + [[1.0] * 6] * 30))
    valid_rows += [
        (-(2**63), [1.0] * 6),
        (2**63 - 1, [2.0**127] * 6),
        (200, [2.0**-140]),
        (201, [-1.0] * 9),
    ]
    invalid_rows = [
        *enumerate([None, [], [0.0, -0.0], [1.0, None], [math.nan], [math.inf]], 300),
        (None, [1.0]),
    ]
    vectors = with_conflicting_columns(
        frame(
            spark,
            [*valid_rows, *valid_rows[:5], (201, [-2.0]), *invalid_rows],
            VECTORS_SCHEMA,
        )
    )
    neighbours = find_nearest_neighbours(
        vectors,
        vectors.selectExpr("*", "1 AS block", "1 AS cell"),
        count,
        block_values=400,
    )
    assert collect_tuples(neighbours) == list(
        reference_search(valid_rows, valid_rows, count)
    )


def test_empty_tables_and_single_vector_return_no_neighbours(spark):
    single = frame(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty = frame(spark, [], VECTORS_SCHEMA)
    assert all(
        find_nearest_neighbours(*inputs, 3).isEmpty()
        for inputs in ((single, single), (single, empty), (empty, single))
    )
