"""Explain a prediction by listing its witnesses: other raters of the movie who agree with the user on any movie.

Scoring needs only their counts. Listing them yields one row per pair and rater of its movie, so this is meant for
inspecting a few pairs, however many raters they have. The query side of each join is broadcast if it is small and
salted otherwise, so the raters of a popular movie are never shuffled into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastevote.operators.dataset import LABEL_COLUMNS, PAIR_KEYS
from tastevote.operators.frames import aggregate, join_skewed_lookup


def find_other_raters(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each distinct pair, return every other user who rated its movie, as `rater_id` and `rater_liked`."""
    raters = ratings.selectExpr(
        "movie_id", "user_id AS rater_id", "liked AS rater_liked"
    )
    return join_skewed_lookup(
        raters, pairs.select(*PAIR_KEYS).distinct(), "movie_id", "rater_id"
    ).filter("rater_id != user_id")


def compute_history_overlap(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """For each user in `users` and each other `rater_id`, count their co-rated movies and matching labels."""
    histories = ratings.select(*LABEL_COLUMNS).join(
        users.select("user_id"), "user_id", "left_semi"
    )
    other_ratings = ratings.selectExpr(
        "movie_id", "user_id AS rater_id", "liked AS other_liked"
    )
    co_ratings = join_skewed_lookup(
        other_ratings, histories, "movie_id", "rater_id"
    ).filter("rater_id != user_id")
    return aggregate(
        co_ratings,
        ["user_id", "rater_id"],
        n_shared="count(*)",
        n_agree="count_if(liked = other_liked)",
    )


def find_witnesses(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each pair's witnesses and their votes on its movie. Each vote counts `n_agree` times."""
    agreeing_raters = compute_history_overlap(ratings, pairs).filter("n_agree > 0")
    witnesses = find_other_raters(ratings, pairs).join(
        agreeing_raters, ["user_id", "rater_id"]
    )
    return witnesses.select(
        *PAIR_KEYS, "rater_id", "n_shared", "n_agree", "rater_liked"
    )
