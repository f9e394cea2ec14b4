"""Build the training dataset from stored ratings."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.attributes import display_title, genre_names
from tastevote.functions.ratings import is_valid_rating, liked
from tastevote.operators.frames import (
    aggregate,
    can_broadcast,
    join_skewed_lookup,
    semi_join_skewed,
    estimate_partition_count,
)
from tastevote.operators.ordering import get_latest_per_key
from tastevote.settings import (
    DEFAULT_SETTINGS,
    LIKE_THRESHOLD,
    MIN_SUPPORT,
    ModelSettings,
)
from tastevote.workspace import cached, materialize

PAIR_KEYS = ["user_id", "movie_id"]
LABEL_COLUMNS = (*PAIR_KEYS, "liked")
RATING_COLUMNS = (*PAIR_KEYS, "rating", "rated_at", "liked")

# Size of a movie row, including its title and link, as a multiple of a narrow row. Used for broadcast decisions.
_MOVIE_ROW_WEIGHT = 10


@dataclass(frozen=True)
class RatingData:
    """The three training inputs. Users and movies are unique by id; ratings may have invalid or duplicate rows."""

    ratings: DataFrame
    users: DataFrame
    movies: DataFrame


def filter_valid_ratings(
    ratings: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Keep ratings of 1 to 5 stars and add the `liked` label."""
    return ratings.filter(is_valid_rating()).withColumn(
        "liked", liked(threshold=like_threshold)
    )


def get_latest_ratings(
    ratings: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Deduplicate to the latest valid rating per user and movie, and add the `liked` label.

    Downstream steps can rely on at most one row per user-movie pair, however many the input had.
    """
    latest_df = get_latest_per_key(
        ratings.filter(is_valid_rating()), PAIR_KEYS, ["rated_at", "line_no"]
    )
    return latest_df.withColumn("liked", liked(threshold=like_threshold))


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs with a valid rating."""
    return ratings.filter(is_valid_rating()).select(*PAIR_KEYS).distinct()


def filter_known_users_and_movies(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, n_movies: int | None = None
) -> DataFrame:
    """Drop ratings with no match in `users` or no match in `movies`. Pass `n_movies` to avoid counting the movies."""
    return (
        semi_join_skewed(
            ratings,
            movies,
            "movie_id",
            "user_id",
            movies.count() if n_movies is None else n_movies,
        )
        .join(users.select("user_id"), "user_id", "left_semi")
        .select(*ratings.columns)
    )


def cache_by_user(stored_df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache a stored table partitioned by user within a `with` block, so that per-user passes avoid a shuffle."""
    return cached(
        stored_df.repartition(
            estimate_partition_count(stored_df), "user_id"
        ).sortWithinPartitions("user_id")
    )


def with_user_support(ratings: DataFrame) -> DataFrame:
    """Add `user_support`, the user's row count, to deduplicated ratings."""
    return ratings.selectExpr(
        "*", "count(*) OVER (PARTITION BY user_id) AS user_support"
    )


def with_movie_support(
    ratings: DataFrame, reference_df: DataFrame, n_movies: int | None = None
) -> DataFrame:
    """Add `movie_support`, the movie's row count in `reference_df`; null if it has no rows there.

    Popular movies would skew a window partition, so the counts are broadcast instead. If they are too large to
    broadcast, the join is salted by user. `n_movies` is an optional upper bound on the number of movies counted.
    """
    counts = aggregate(reference_df, ["movie_id"], movie_support="count(*)")
    return join_skewed_lookup(ratings, counts, "movie_id", "user_id", n_movies)


def filter_by_support(
    ratings: DataFrame,
    min_user_ratings: int = MIN_SUPPORT,
    min_movie_ratings: int = MIN_SUPPORT,
    n_movies: int | None = None,
) -> DataFrame:
    """Drop users and movies with too few ratings in a single pass over deduplicated ratings.

    Both counts are computed before filtering, so a user or movie may end up below its minimum.
    `graph.compute_k_core` repeats the filter until all minimums are met.
    """
    support_df = materialize(with_user_support(ratings))
    predicate = f"user_support >= {min_user_ratings:d} AND movie_support >= {min_movie_ratings:d}"
    return (
        with_movie_support(support_df, support_df, n_movies)
        .filter(predicate)
        .select(*ratings.columns)
    )


def get_known_ratings(
    data: RatingData,
    like_threshold: float = LIKE_THRESHOLD,
    n_movies: int | None = None,
) -> DataFrame:
    """Return the latest valid ratings whose user and movie exist in the users and movies tables."""
    return filter_known_users_and_movies(
        get_latest_ratings(data.ratings, like_threshold),
        data.users,
        data.movies,
        n_movies,
    )


def get_supported_ratings(
    data: RatingData,
    settings: ModelSettings = DEFAULT_SETTINGS,
    columns: Sequence[str] = RATING_COLUMNS,
) -> DataFrame:
    """Return the known ratings with minimum support. Rows are materialized, so request only the `columns` needed."""
    return _filter_by_min_support(data, settings, columns, data.movies.count())


def build_wide_dataset(
    data: RatingData, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the dataset with all user and movie columns. They are joined last to keep the shuffled rows small."""
    detail_cols = [
        name
        for name in (*data.users.columns, *data.movies.columns)
        if name not in PAIR_KEYS
    ]
    n_movies = data.movies.count()
    user_ratings = _filter_by_min_support(
        data, settings, RATING_COLUMNS, n_movies
    ).join(data.users, "user_id")
    joined_df = join_skewed_lookup(
        user_ratings, data.movies, "movie_id", "user_id", _MOVIE_ROW_WEIGHT * n_movies
    )
    return joined_df.select(*RATING_COLUMNS, *detail_cols)


def with_movie_details(
    df: DataFrame, details: DataFrame, key: str = "movie_id", weight: int = 1
) -> DataFrame:
    """Left-join the stored `details` table, which has one row per movie, each the size of `weight` narrow rows.

    A small catalogue is broadcast. Otherwise the join is salted by the id columns to handle skew from popular movies.
    Salting scans `df` twice, so it is materialized first.
    """
    n_rows = weight * details.count()
    salt_cols = ", ".join(name for name in df.columns if name.endswith("_id"))
    return join_skewed_lookup(
        df if can_broadcast(details, n_rows) else materialize(df),
        details,
        key,
        salt_cols,
        n_rows,
    )


def with_titles(
    df: DataFrame, movies: DataFrame, key: str = "movie_id", name: str = "title"
) -> DataFrame:
    """Add the display title of the movie in column `key`."""
    titles = movies.selectExpr(f"movie_id AS {key}", f"title AS {name}")
    return with_movie_details(df, titles, key).withColumn(
        name, display_title(name, key)
    )


def with_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `genres`, the array of the movie's genre names; empty if the movie is not in `movies`."""
    joined_df = with_movie_details(
        df, movies.select("movie_id", genre_names().alias("genres"))
    )
    return joined_df.withColumn("genres", F.expr("coalesce(genres, array())"))


def explode_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each row into one row per `genre` of its movie."""
    return with_genres(df, movies).selectExpr(
        "* EXCEPT (genres)", "explode(genres) AS genre"
    )


def _filter_by_min_support(
    data: RatingData, settings: ModelSettings, columns: Sequence[str], n_movies: int
) -> DataFrame:
    known_ratings = get_known_ratings(data, settings.like_threshold, n_movies).select(
        *columns
    )
    return filter_by_support(
        known_ratings, settings.min_user_ratings, settings.min_movie_ratings, n_movies
    )
