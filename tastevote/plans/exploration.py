"""Exploratory analysis of the ratings: table sizes, support, trends and rating graph structure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastevote.functions.ratings import liked
from tastevote.operators import graph, statistics
from tastevote.operators.dataset import (
    PAIR_KEYS,
    get_known_ratings,
    filter_known_users_and_movies,
    get_rated_pairs,
)
from tastevote.plans.inputs import read_current_ratings, read_rating_data
from tastevote.reporting import report, log_rows
from tastevote.settings import DEFAULT_SETTINGS, MIN_SUPPORT, ModelSettings
from tastevote.sources.store import publish
from tastevote.sources.tables import read_table, table_path


def explore_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the uncleaned tables: shapes, label balance and the rating histogram.

    Also logs and publishes their column types and first few rows.
    """
    tables = {
        name: spark.read.parquet(table_path(data_dir, name))
        for name in ("ratings", "movies")
    }
    ratings = tables["ratings"]
    previews = {
        "first_ratings": ratings.orderBy("line_no").limit(5),
        "first_labels": ratings.orderBy("line_no")
        .limit(10)
        .select("line_no", "rating", liked().alias("liked")),
        "first_movies": tables["movies"].orderBy("movie_id").limit(5),
    }
    column_types = {name: dict(table.dtypes) for name, table in tables.items()}
    snapshot = publish(spark, output_dir, previews, {"column_types": column_types})
    for name, dtypes in column_types.items():
        report(f"Columns of {name}", dtypes)
    for name in previews:
        log_rows(name, snapshot.table(name))

    table_name_expr = "'ratings' AS table_name"
    histogram = statistics.compute_rating_histogram(ratings).selectExpr(
        "'histogram' AS section", table_name_expr, "rating", "n"
    )
    return histogram.unionByName(
        statistics.compute_label_balance(ratings).selectExpr("*", table_name_expr),
        allowMissingColumns=True,
    ).unionByName(statistics.compute_table_shapes(tables), allowMissingColumns=True)


def user_rating_counts(
    spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Count each user's ratings and likes, and flag the users that meet the support threshold."""
    return statistics.summarize_user_activity(
        read_table(spark, data_dir, "ratings"), min_support
    )


def movie_rating_counts(
    spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Count each movie's raters and likes, and flag the movies that meet the support threshold."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return statistics.summarize_movie_activity(ratings, movies, min_support)


def dataset_drop_report(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count all stored ratings by outcome: kept in the dataset, or the reason they were dropped."""
    return statistics.count_drop_outcomes(read_rating_data(spark, data_dir), settings)


def support_threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """Report the ratings, users and movies retained by each pair of support thresholds, and the resulting density."""
    data = read_rating_data(spark, data_dir)
    pairs = filter_known_users_and_movies(
        get_rated_pairs(data.ratings), data.users, data.movies
    )
    return statistics.count_retained_by_threshold(pairs, thresholds)


def approx_support_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the rating counts per user and per movie, to choose thresholds and detect key skew."""
    return statistics.estimate_degree_percentiles(
        get_rated_pairs(read_table(spark, data_dir, "ratings")), percents
    )


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct raters per genre, monthly and overall, from published `sketches` that merge across months."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    sketches = statistics.build_audience_sketches(ratings, movies)
    return statistics.estimate_audience_sizes(
        publish(spark, output_dir, {"sketches": sketches}).table("sketches")
    )


def monthly_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's monthly rating count and like rate."""
    return statistics.compute_monthly_trends(read_current_ratings(spark, data_dir))


def true_k_core(
    spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute the k-core by repeating the support filter until every remaining user and movie meets the threshold."""
    known_ratings = get_known_ratings(read_rating_data(spark, data_dir)).select(
        *PAIR_KEYS, "rating"
    )
    return graph.compute_k_core(known_ratings, min_support, min_support)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's and movie's core number: the largest k for which it belongs to the k-core."""
    return graph.compute_core_numbers(
        get_rated_pairs(read_table(spark, data_dir, "ratings"))
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph. No evidence is shared between components."""
    return graph.components(get_rated_pairs(read_table(spark, data_dir, "ratings")))
