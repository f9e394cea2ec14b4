"""Baseline predictors for benchmarking recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastevote.functions.scores import round_score
from tastevote.operators.dataset import cache_by_user
from tastevote.operators.frames import aggregate, broadcast_if_small
from tastevote.operators.graph import union_entities
from tastevote.workspace import materialize

_SWEEPS_PER_PLAN = 5


def with_majority_votes(df: DataFrame, train: DataFrame) -> DataFrame:
    """Add `movie_majority` and `user_majority`: 1 if at least half of the entity's training rows are likes, else 0."""
    for entity in ("movie", "user"):
        col_name = f"{entity}_majority"
        majorities = aggregate(
            train,
            [f"{entity}_id"],
            **{col_name: "IF(2 * sum(liked) >= count(*), 1, 0)"},
        )
        df = df.join(majorities, f"{entity}_id", "left").fillna({col_name: 0})
    return df


def with_movie_means(
    df: DataFrame, train: DataFrame, column: str, default: float
) -> DataFrame:
    """Add `movie_mean`: the mean of `column` over the movie's training rows, or `default` if it has none."""
    means = aggregate(train, ["movie_id"], movie_mean=f"avg({column})")
    return df.join(means, "movie_id", "left").fillna({"movie_mean": default})


def fit_rating_biases(
    ratings: DataFrame, sweeps: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit each user's and movie's `bias` from the global mean rating by alternating updates, starting with movies.

    `damping` is added to every count, shrinking the bias of users and movies with few ratings towards 0.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, got {sweeps}")
    ratings = materialize(ratings.select("user_id", "movie_id", "rating"))
    global_mean, n_movies = ratings.selectExpr(
        "coalesce(avg(rating), 0)", "count(DISTINCT movie_id)"
    ).first()
    centered = ratings.selectExpr(
        "user_id", "movie_id", f"rating - {global_mean!r}D AS offset"
    )

    def fit_biases(residuals: DataFrame, key: str) -> DataFrame:
        return aggregate(
            residuals,
            [key],
            n_ratings="count(*)",
            bias=f"sum(residual) / (count(*) + {damping}D)",
        )

    def subtract_movie_bias(df: DataFrame, movie_biases: DataFrame) -> DataFrame:
        joined_df = df.join(
            broadcast_if_small(movie_biases, n_movies), "movie_id", "left"
        )
        return joined_df.selectExpr(*df.columns, "offset - bias AS residual")

    # Ratings are partitioned by user, so the user bias window is partition-local and only movie sums are shuffled.
    user_bias_expr = f"sum(residual) OVER (PARTITION BY user_id) / (count(*) OVER (PARTITION BY user_id) + {damping}D)"
    with cache_by_user(centered) as by_user:
        movie_biases = fit_biases(
            by_user.selectExpr("movie_id", "offset AS residual"), "movie_id"
        )
        for sweep in range(2, sweeps + 1):
            residuals = subtract_movie_bias(by_user, movie_biases).selectExpr(
                "movie_id", f"offset - {user_bias_expr} AS residual"
            )
            movie_biases = fit_biases(residuals, "movie_id")
            if sweep == sweeps or sweep % _SWEEPS_PER_PLAN == 0:
                movie_biases = materialize(movie_biases)
    return union_entities(
        fit_biases(subtract_movie_bias(centered, movie_biases), "user_id"), movie_biases
    ).withColumn("bias", round_score("bias"))
