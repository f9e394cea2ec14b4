"""Tests for nearest-neighbour search on a fine-grained partition grid and for text encoders."""

import random
from itertools import combinations

import numpy as np
import pytest

from tastevote.operators.text_encoding import encode_pretrained, encode_lsa
from tastevote.plans import content
from tests.comparison import assert_matches_sql, fetch_sql_rows
from tests.helpers import frame, collect_tuples

TEXTS_SCHEMA = "movie_id BIGINT, text STRING"


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message. Integers and lengths must be under 16,384."""

    def encode_varint(value):
        return bytes([value] if value < 128 else [value % 128 + 128, value // 128])

    return b"".join(
        (
            encode_varint(field_number * 8) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
        )
        for field_number, value in fields
    )


@pytest.fixture
def one_hot_encoder(tmp_path):
    """Write a minimal ONNX model that one-hot encodes a three-word vocabulary and return its directory."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "ship": 1, "moon": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    float32, int64 = 1, 7
    weights = encode_protobuf(
        (1, 3),
        (1, 3),
        (2, float32),
        (8, b"axes"),
        (9, np.eye(3, dtype="<f4").tobytes()),
    )
    gather_node = encode_protobuf(
        (1, b"axes"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather")
    )
    io_fields = (11, encode_value_info(b"input_ids", int64)), (
        12,
        encode_value_info(b"vectors", float32),
    )
    graph = encode_protobuf((1, gather_node), (2, b"encoder"), (5, weights), *io_fields)
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "name",
    [
        "similar_movies_by_embedding",
        "similar_movies_by_synopsis",
        "recommend_unrated_movies",
    ],
)
def test_neighbours_do_not_depend_on_grid_partitioning(
    spark, awkward_dir, fine_grid, set_conf, name
):
    set_conf("spark.tastevote.valuesPerShard", 150 if "synopsis" in name else 700)
    assert_matches_sql(getattr(content, name)(spark, awkward_dir), awkward_dir, name)


def test_pretrained_encoder_does_not_truncate_long_text(spark, one_hot_encoder):
    texts = frame(
        spark,
        [(1, "ship " * 30 + "moon " * 10), (2, "moon zzz"), (3, " ")],
        TEXTS_SCHEMA,
    )
    assert collect_tuples(encode_pretrained(texts, one_hot_encoder, window=7)) == [
        (1, [0, 0.75, 0.25]),
        (2, [0.5, 0, 0.5]),
    ]


def test_lsa_embeddings_separate_topics(spark):
    rng = random.Random(2)
    topics = [
        [f"{topic}{letter}" for letter in "abcdefgh"] for topic in ("sea", "sky", "war")
    ]
    texts = [
        (movie_id, " ".join(rng.choices(topics[movie_id % 3], k=30)))
        for movie_id in range(150)
    ]
    vectors = np.array(
        [
            vector
            for _, vector in collect_tuples(
                encode_lsa(frame(spark, texts, TEXTS_SCHEMA), 8)
            )
        ]
    )
    same_topic = np.equal.outer(np.arange(150) % 3, np.arange(150) % 3)
    similarities = vectors @ vectors.T
    assert similarities[same_topic].min() > abs(similarities[~same_topic]).max()


def test_rare_words_change_embeddings_and_equivalent_texts_match(spark, set_conf):
    set_conf("spark.tastevote.maxBroadcastRows", -1)
    common = "the ship sails " * 50
    texts = [
        "dragon wizard",
        "robot laser",
        common,
        f"{common} café",
        f"{common} cafe",
        "Dragon, wizard!",
    ]
    rows = [*enumerate(texts + [common] * 300), (-1, "42"), (-2, None)]
    vectors = np.array(
        [
            vector
            for _, vector in collect_tuples(
                encode_lsa(frame(spark, rows, TEXTS_SCHEMA), 32)
            )
        ]
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx([1] * 306, abs=1e-6)
    assert vectors[5] == pytest.approx(vectors[0], abs=1e-6)
    assert all(
        np.linalg.norm(first - second) > 0.01
        for first, second in combinations(vectors[:5], 2)
    )


def test_learned_embeddings_cluster_by_genre_and_work_with_hybrid_scorer(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    rows = collect_tuples(
        content.learn_synopsis_embeddings(spark, data_dir, str(tmp_path))
    )
    n_words = r"coalesce(len(regexp_extract_all(lower(synopsis), '\pL+')), 0)"
    assert [row[:2] for row in rows] == sorted(
        fetch_sql_rows(data_dir, f"SELECT movie_id, {n_words} FROM movie_content")
    )
    assert all((row[2] is None) == (row[1] == 0) for row in rows)

    genre_flags = fetch_sql_rows(
        data_dir, "SELECT movie_id, coalesce(COLUMNS('^genre_') = 1, false) FROM movies"
    )
    genres_by_id = {row[0]: row[1:] for row in genre_flags if any(row[1:])}
    labelled = [
        (vector, genres_by_id[movie_id])
        for movie_id, _, vector in rows
        if vector and movie_id in genres_by_id
    ]
    vectors, genres = map(np.array, zip(*labelled))
    neighbour_indices = np.argpartition(
        2 * np.eye(len(vectors)) - vectors @ vectors.T, 10
    )[:, :10]
    assert (genres[:, None] & genres[neighbour_indices]).any(axis=2).mean() >= 0.9
    assert (
        not content.hybrid_predictions(spark, data_dir, embeddings_dir=str(tmp_path))
        .dropna()
        .isEmpty()
    )


def test_hybrid_scorer_uses_stored_embeddings(
    spark, awkward_dir, one_hot_encoder, tmp_path_factory
):
    output_dir = str(tmp_path_factory.mktemp("embeddings"))
    embeddings = content.embed_synopses(spark, awkward_dir, one_hot_encoder, output_dir)
    assert collect_tuples(embeddings.selectExpr("size(embedding)").distinct()) == [(3,)]
    predictions = (
        content.hybrid_predictions(spark, awkward_dir, 1.0, output_dir)
        .dropna()
        .collect()
    )
    assert predictions and all(
        0.5 < row.hybrid == pytest.approx((1 + row.similarity) / 2)
        for row in predictions
    )
