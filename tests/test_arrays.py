"""Test the array helpers against equivalent dense computations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tastevote.functions.arrays import (
    SparseRows,
    top_k_per_row,
    mask_scores,
    group_indices_by_value,
)

KEY_LISTS = st.lists(st.lists(st.integers(0, 7), unique=True), min_size=1, max_size=6)
SCORES = arrays(
    float,
    array_shapes(min_dims=2, max_dims=2),
    elements=st.sampled_from([-np.inf, -1.0, 0.0, 2.5]),
)
property_test_settings = settings(database=None, deadline=None)


def column(key_lists):
    """Build a two-chunk Arrow array whose second chunk is an offset slice, mimicking Spark's batches."""
    array = pa.array(key_lists, pa.list_(pa.int64()))
    return pa.chunked_array([array[:1], array[1:]])


@property_test_settings
@given(KEY_LISTS, KEY_LISTS)
def test_sparse_product_counts_shared_keys(left, right):
    left_matrix = SparseRows(column(left))
    right_matrix = SparseRows(column(right), like=left_matrix)
    product = left_matrix.multiply(
        np.arange(len(left)),
        right_matrix.dense_transpose(np.ones(len(right_matrix.codes))),
    )
    assert product.tolist() == [[len(set(a) & set(b)) for b in right] for a in left]


@property_test_settings
@given(KEY_LISTS, st.data())
def test_entries_gather_whole_rows(key_lists, data):
    rows = data.draw(st.lists(st.integers(0, len(key_lists) - 1)))
    matrix = SparseRows(column(key_lists))
    positions, index = matrix.entries(np.array(rows, dtype=int))
    keys, _ = matrix.decode(matrix.codes[positions])
    assert list(zip(index, keys)) == [
        (i, key) for i, row in enumerate(rows) for key in key_lists[row]
    ]


@property_test_settings
@given(SCORES, st.integers(1, 8))
def test_top_k_per_row_matches_stable_sort(scores, k):
    expected = [
        (row, col)
        for row, values in enumerate(scores)
        for col in np.argsort(-values, kind="stable")[:k]
        if np.isfinite(values[col])
    ]
    assert list(zip(*top_k_per_row(scores, k))) == expected


def test_group_indices_by_value_respects_mask():
    values = np.array([5, 3, 5, 9])
    groups = [
        (value, indices.tolist())
        for value, indices in group_indices_by_value(values, values < 9)
    ]
    assert groups == [(3, [1]), (5, [0, 2])]
    assert list(group_indices_by_value(values, values > 9)) == []


def test_mask_scores_ignores_ids_without_a_column():
    scores = np.zeros((2, 2))
    mask_scores(
        scores, np.array([10, 20]), np.array([0, 0, 1, 1]), np.array([20, 30, 5, 15])
    )
    assert scores.tolist() == [[0, -np.inf], [0, 0]]
