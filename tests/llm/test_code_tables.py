"""Test that a later job can upsert and fetch quantized vectors given only the store's location."""

import math

import pytest

from tastevote.llm.code_tables import (
    upsert_vectors,
    fetch_vectors,
    store_vectors,
    load_quantizer,
)
from tastevote.llm.vector_codes import QuantizerSettings, train_quantizer
from tastevote.sources.store import open_snapshot
from tests.helpers import frame, collect_tuples
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
SETTINGS = QuantizerSettings(n_parts=2, n_entries=2, n_iterations=1, scale=4)


def test_reopened_store_upserts_and_fetches_vectors(spark, tmp_path):
    low, high = [-1.0, 0.25], [2.0, 8.0]
    rows = [
        (1, low),
        (2, high),
        (3, low),
        (3, low),
        (None, high),
        (4, None),
        (5, [math.nan, 1.0]),
    ]
    vectors = with_conflicting_columns(frame(spark, rows, VECTORS_SCHEMA)).selectExpr(
        "*", "'x' AS code"
    )
    initial_snapshot = store_vectors(vectors, str(tmp_path), SETTINGS)
    reopened_snapshot = open_snapshot(spark, str(tmp_path))
    assert (
        load_quantizer(reopened_snapshot).sha256
        == train_quantizer(vectors, SETTINGS).sha256
    )

    updated_snapshot = upsert_vectors(
        reopened_snapshot,
        frame(spark, [(1, [2.0, 0.0]), (6, [-1.5]), (6, [-3.0])], VECTORS_SCHEMA),
    )
    actual = collect_tuples(
        fetch_vectors(updated_snapshot, spark.range(9).toDF("vec_id")),
        "vec_id",
        "embedding",
        "error",
    )
    assert actual == [(1, [2.0, 0.25], 1), (2, high, 0), (3, low, 0), (6, low, 5)]
    assert initial_snapshot.used_folders < updated_snapshot.used_folders
    with pytest.raises(ValueError, match="Vector 7 has more than the 2 components"):
        upsert_vectors(updated_snapshot, frame(spark, [(7, [1.0] * 3)], VECTORS_SCHEMA))


def test_upsert_rejects_missing_and_empty_codebooks(spark, tmp_path):
    single_vector = frame(spark, [(1, [1.0])], VECTORS_SCHEMA)
    with pytest.raises(FileNotFoundError, match="No codebooks"):
        upsert_vectors(open_snapshot(spark, str(tmp_path)), single_vector)
    empty_snapshot = store_vectors(single_vector.limit(0), str(tmp_path), SETTINGS)
    assert fetch_vectors(empty_snapshot, single_vector).isEmpty()
    with pytest.raises(ValueError, match="learned from no vectors"):
        upsert_vectors(empty_snapshot, single_vector)
