"""Test product quantization codes and codebooks against a brute-force reference that uses Python integers."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastevote.llm.orchard import Codebook
from tastevote.llm.queries import SCHEMAS, compress_embeddings, read_corpus_table
from tastevote.llm.vector_codes import (
    QuantizerSettings,
    compress_vectors,
    decompress_vectors,
    train_quantizer,
)
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import assert_extra_columns_preserved, with_conflicting_columns

VECTORS_SCHEMA = SCHEMAS["embeddings"]


def nearest(centroids, point):
    return min(
        (sum((a - b) ** 2 for a, b in zip(centroid, point)), index)
        for index, centroid in enumerate(centroids)
    )


def reference_codes(rows):
    valid_rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    sub_dim = math.ceil(max(len(vector) for _, vector, _ in valid_rows) / 8)
    scaled = [
        [math.floor(4096 * x) for x in vector] + [0] * (8 * sub_dim - len(vector))
        for _, vector, _ in valid_rows
    ]
    components, subspace_matches = [], []
    for start in range(0, 8 * sub_dim, sub_dim):
        subvectors = [vector[start : start + sub_dim] for vector in scaled]
        centroids = subvectors[:16]
        for _ in range(6):
            assignments = [nearest(centroids, subvector)[1] for subvector in subvectors]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, cluster in zip(subvectors, assignments)
                    if cluster == index
                ]
                centroids[index] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        components += [str(value) for centroid in centroids for value in centroid]
        subspace_matches.append(
            [nearest(centroids, subvector) for subvector in subvectors]
        )
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    error_by_label = Counter()
    results = [
        (bytes(index for _, index in matches).hex(), sum(error for error, _ in matches))
        for matches in zip(*subspace_matches)
    ]
    for (_, _, label), (_, error) in zip(valid_rows, results):
        error_by_label[label] += error
    return [
        (vec_id, *result, error_by_label[label], digest)
        for (vec_id, _, label), result in zip(valid_rows, results)
    ]


def run_compression(spark, data_dir, rows):
    frame(spark, rows, VECTORS_SCHEMA).repartition(3).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return collect_tuples(compress_embeddings(spark, str(data_dir)))


POINTS = st.lists(
    st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=20
)


@settings(deadline=None, database=None)
@given(POINTS, POINTS, st.sampled_from([1, 2**60]))
def test_orchard_search_finds_nearest_centroid_and_breaks_ties_by_index(
    centroids, points, scale
):
    centroids, points = np.array(centroids) * scale, np.array(points) * scale
    indices, distances, _ = Codebook(centroids).nearest(points)
    assert list(zip(distances, indices)) == [
        nearest(centroids.tolist(), point) for point in points.tolist()
    ]


def test_orchard_search_prunes_most_centroids():
    rng = np.random.default_rng(1)
    _, _, visited = Codebook(rng.integers(1000, size=(256, 2))).nearest(
        rng.integers(1000, size=(500, 2))
    )
    assert visited.mean() < 0.15


def test_sample_codes_match_reference(spark, sample_dir):
    rows = [
        tuple(row)
        for row in read_corpus_table(spark, sample_dir, "embeddings").collect()
    ]
    assert collect_tuples(compress_embeddings(spark, sample_dir)) == reference_codes(
        rows
    )


def test_edge_case_vectors_ties_and_null_labels(spark, tmp_path, no_broadcasts):
    rng = np.random.default_rng(2)
    vectors = [
        None,
        [math.nan] * 16,
        [1.0, None],
        [-math.inf],
        [],
        [0.5],
        [2.0**40] * 16,
        [-(2.0**-20)] * 16,
    ]
    vectors += [[0.25] * 16] * 5 + (rng.integers(-2, 3, (60, 16)) / 4096).tolist()
    rows = [(i - 9, vector, [None, 1, 2][i % 3]) for i, vector in enumerate(vectors)]
    assert run_compression(spark, tmp_path, rows + rows[-2:]) == reference_codes(
        rows + rows[-2:]
    )


def test_fewer_vectors_than_centroids(spark, tmp_path):
    rows = [(5, [1.0] * 9, None), (2, [-1.0] * 9, None)]
    assert run_compression(spark, tmp_path, rows) == reference_codes(rows)


def test_quantization_error_is_null_on_int64_overflow(spark, tmp_path):
    rows = [(i, [(-1) ** i * 10.0 ** (i - 8)] * 8, int(i < 16)) for i in range(46)]
    results = run_compression(spark, tmp_path, rows)
    assert len(results) == 46 and None in {error for _, _, error, _, _ in results[16:]}
    assert {label_error for _, _, _, label_error, _ in results[16:]} == {None}


def test_reconstruction_error_matches_reported_error(spark):
    vectors = (np.random.default_rng(3).integers(-99, 99, (300, 6)) / 64).tolist()
    df = frame(
        spark,
        [(i if i % 7 else None, vector, 0) for i, vector in enumerate(vectors)],
        VECTORS_SCHEMA,
    )
    df = with_conflicting_columns(
        df.selectExpr("*", "embedding AS original", "'x' AS code", "'x' AS error")
    )
    quantizer = train_quantizer(
        df, QuantizerSettings(n_parts=3, n_entries=200, n_iterations=2, scale=64)
    )
    reconstructed_df = decompress_vectors(compress_vectors(df, quantizer), quantizer)
    assert_extra_columns_preserved(reconstructed_df)
    results = reconstructed_df.collect()
    assert len(results) == 300 and max(max(row.code) for row in results) > 127
    assert all(
        np.sum((64 * np.subtract(row.original, row.embedding)) ** 2) == row.error
        for row in results
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_result_is_empty_without_valid_vectors(spark, tmp_path, rows):
    assert run_compression(spark, tmp_path, rows) == []
