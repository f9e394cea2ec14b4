"""Content-based and hybrid recommendation jobs, for cases where ratings are sparse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastevote.functions.attributes import words
from tastevote.functions.scores import hybrid_score, round_score
from tastevote.operators import content
from tastevote.operators.content import EMBEDDING_SIZE
from tastevote.operators.dataset import filter_valid_ratings
from tastevote.operators.nearest import nearest_by_vector
from tastevote.operators.scoring import score_pairs
from tastevote.operators.text_encoding import (
    encode_pretrained,
    encode_lsa,
    build_movie_descriptions,
)
from tastevote.plans.inputs import read_all_votes, read_current_ratings
from tastevote.settings import RECOMMENDATION_COUNT, SEED
from tastevote.sources.store import open_snapshot, publish
from tastevote.sources.tables import read_table
from tastevote.workspace import map_concurrently, materialize, scratch_scope


def similar_movies_by_embedding(
    spark: SparkSession,
    data_dir: str,
    length: int = RECOMMENDATION_COUNT,
    embedding_size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Find each movie's nearest neighbours by content embedding."""
    return content.find_similar_by_embedding(
        read_table(spark, data_dir, "movie_content"), length, embedding_size
    )


def similar_movies_by_synopsis(
    spark: SparkSession, data_dir: str, length: int = RECOMMENDATION_COUNT
) -> DataFrame:
    """Find each movie's nearest neighbours by text similarity over the full synopsis."""
    return content.find_similar_by_synopsis(
        read_table(spark, data_dir, "movie_content"), length
    )


def embed_synopses(
    spark: SparkSession, data_dir: str, encoder_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each movie's genres and synopsis, and publish the `embeddings` for `hybrid_predictions`.

    `encoder_dir` must contain a pretrained sentence encoder. If none is available, use `learn_synopsis_embeddings`.
    """
    texts = build_movie_descriptions(
        read_table(spark, data_dir, "movies"),
        read_table(spark, data_dir, "movie_content"),
    )
    tables = {"embeddings": encode_pretrained(texts, encoder_dir)}
    return publish(spark, output_dir, tables, {"encoder": encoder_dir}).table(
        "embeddings"
    )


def learn_synopsis_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = EMBEDDING_SIZE,
    passes: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Fit LSA embeddings on the catalogue's synopses, and publish them for `hybrid_predictions`.

    A synopsis with no words gets a null embedding.
    """
    texts = read_table(spark, data_dir, "movie_content").selectExpr(
        "movie_id", "coalesce(synopsis, '') AS text"
    )
    word_counts = texts.select(
        "movie_id", F.size(words("text")).cast("long").alias("n_words")
    )
    with scratch_scope(spark):
        tables = {
            "embeddings": word_counts.join(
                encode_lsa(texts, size, seed, passes), "movie_id", "left"
            )
        }
        return publish(
            spark, output_dir, tables, {"size": size, "passes": passes, "seed": seed}
        ).table("embeddings")


def hybrid_predictions(
    spark: SparkSession,
    data_dir: str,
    content_share: float = 0.5,
    embeddings_dir: str | None = None,
) -> DataFrame:
    """Score each request with a weighted blend of like probability and content similarity to the user's liked movies.

    Similarity uses the embeddings at `embeddings_dir` if given, and the vendor-supplied embeddings otherwise.
    """
    if not 0 <= content_share <= 1:
        raise ValueError(f"content_share must lie between 0 and 1, got {content_share}")
    raw_embeddings = read_table(spark, data_dir, "movie_content")
    embedding_size = EMBEDDING_SIZE
    if embeddings_dir:
        raw_embeddings = open_snapshot(spark, embeddings_dir).table("embeddings")
        embedding_size = (
            raw_embeddings.selectExpr("max(size(embedding))").first()[0]
            or EMBEDDING_SIZE
        )
    requests = read_table(spark, data_dir, "score_requests")
    votes = read_all_votes(spark, data_dir, requests)
    embeddings = content.normalize_embeddings(raw_embeddings, embedding_size)
    profiles = content.build_content_profiles(votes.ratings, embeddings, embedding_size)
    similarities = materialize(
        content.with_similarity(requests, profiles, embeddings, spread_by="request_id")
    )
    score_columns = {
        "hybrid": hybrid_score(f"{content_share}D"),
        "similarity": round_score("similarity"),
    }
    return (
        score_pairs(votes, similarities)
        .withColumns(score_columns)
        .select("request_id", "probability", "similarity", "hybrid")
    )


def recommend_unrated_movies(
    spark: SparkSession,
    data_dir: str,
    length: int = RECOMMENDATION_COUNT,
    embedding_size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Recommend cold-start movies (those with no ratings) by content similarity to each user's liked movies."""
    embeddings = content.normalize_embeddings(
        read_table(spark, data_dir, "movie_content"), embedding_size
    )
    rated_ids = (
        filter_valid_ratings(read_table(spark, data_dir, "ratings"))
        .select("movie_id")
        .distinct()
    )
    unrated_ids = (
        read_table(spark, data_dir, "movies")
        .select("movie_id")
        .join(rated_ids, "movie_id", "left_anti")
    )
    profiles = content.build_content_profiles(
        read_current_ratings(spark, data_dir), embeddings, embedding_size
    )
    search_inputs = [
        profiles.withColumnRenamed("user_id", "query_id"),
        embeddings.join(unrated_ids, "movie_id", "left_semi"),
    ]
    neighbours = nearest_by_vector(
        *map_concurrently(spark, materialize, search_inputs), length
    )
    return neighbours.selectExpr(
        "query_id AS user_id", "rank", "movie_id", "score AS similarity"
    )
