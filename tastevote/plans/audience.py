"""Audience analysis jobs: genre preferences, taste drift, user clustering and user similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastevote.operators import tastes
from tastevote.operators.lookalikes import BAND_WIDTH, find_similar_users
from tastevote.plans.inputs import read_current_ratings
from tastevote.reporting import log_rows
from tastevote.settings import MIN_SUPPORT, SEED, SMOOTHING
from tastevote.sources.store import publish
from tastevote.sources.tables import read_table
from tastevote.workspace import scratch_scope


def genre_likes_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate genre likes by gender and occupation, with subtotals."""
    users = read_table(spark, data_dir, "users")
    movies = read_table(spark, data_dir, "movies")
    return tastes.aggregate_genre_likes_by_group(
        read_current_ratings(spark, data_dir), users, movies
    )


def user_genre_profiles(
    spark: SparkSession, data_dir: str, smoothing: float = SMOOTHING
) -> DataFrame:
    """Rank each user's genres by how often the user liked them."""
    movies = read_table(spark, data_dir, "movies")
    return tastes.build_genre_profiles(
        read_current_ratings(spark, data_dir), movies, smoothing
    )


def user_taste_drift(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_SUPPORT
) -> DataFrame:
    """Measure each active user's taste drift between their earlier and later ratings."""
    return tastes.compute_taste_drift(
        read_current_ratings(spark, data_dir),
        read_table(spark, data_dir, "movies"),
        min_ratings,
    )


def user_taste_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Cluster active users by genre preference, and publish the `members` and a `clusters` summary."""
    with scratch_scope(spark):
        vectors = tastes.build_taste_vectors(
            read_current_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
        )
        clustered = tastes.cluster_tastes(vectors, n_clusters, seed)
        tables = {
            "members": clustered.drop("taste"),
            "clusters": tastes.summarize_clusters(clustered),
        }
        snapshot = publish(spark, output_dir, tables, {"seed": seed})
    log_rows("Taste cluster", snapshot.table("clusters"), n_clusters)
    return snapshot.table("members")


def like_minded_users(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.5,
    min_ratings: int = MIN_SUPPORT,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Find pairs of active users who rated mostly the same movies the same way, such as duplicate accounts."""
    return find_similar_users(
        read_current_ratings(spark, data_dir),
        min_similarity,
        min_ratings,
        band_width=band_width,
    )
