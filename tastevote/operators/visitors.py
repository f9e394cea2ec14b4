"""Validate visitor input: login user ids and new users' survey answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.parsing import (
    is_integer_input,
    parse_integer_input,
    parse_number_input,
)
from tastevote.functions.ratings import is_valid_rating, liked
from tastevote.operators.dataset import PAIR_KEYS
from tastevote.operators.frames import aggregate, salted_left_join
from tastevote.settings import LIKE_THRESHOLD, SURVEY_LENGTH


def get_login_user_ids(logins: DataFrame) -> DataFrame:
    """Return the distinct user ids parsed from `logins`, whether or not those users exist."""
    return logins.select(parse_integer_input("user_input").alias("user_id")).distinct()


def with_login_status(logins: DataFrame, known_users: DataFrame) -> DataFrame:
    """Add the parsed `user_id` and a `status` of 'known', 'unknown' or 'malformed'.

    `known_users` must have one row per user. Its other columns are added as well.
    """
    parsed_logins = logins.withColumn("user_id", parse_integer_input("user_input"))
    joined = salted_left_join(
        parsed_logins,
        known_users.selectExpr("*", "'known' AS status"),
        "user_id",
        "request_id",
    )
    unmatched_status = F.when(is_integer_input("user_input"), "unknown").otherwise(
        "malformed"
    )
    return joined.withColumn("status", F.coalesce("status", unmatched_status))


def rater_counts(ratings: DataFrame) -> DataFrame:
    """Count the ratings of each movie as `n_ratings`."""
    return aggregate(ratings, ["movie_id"], n_ratings="count(*)")


def get_most_rated_movies(
    rating_counts: DataFrame, count: int = SURVEY_LENGTH
) -> DataFrame:
    """Return the top `count` movies from `rater_counts` for the survey, with their `rank`. Lower ids break ties."""
    top_movies = rating_counts.orderBy(F.desc("n_ratings"), "movie_id").limit(count)
    return top_movies.selectExpr(
        "row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS rank", "*"
    )


def validate_answers(
    answers: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Validate each answer independently. Supports batch and streaming DataFrames.

    `status` is 'accepted' (1 to 5 stars), 'unseen' (0), 'out_of_range' or 'not_a_number'. Only accepted
    answers get a `rating` and `liked`. Accepted and unseen answers are `valid`, so the question is not repeated.
    """
    is_accepted = is_valid_rating("number")
    fallback_status = F.expr(
        "CASE WHEN number = 0 THEN 'unseen' WHEN number IS NULL THEN 'not_a_number' ELSE 'out_of_range' END"
    )
    validation_cols = {
        "status": F.when(is_accepted, "accepted").otherwise(fallback_status),
        "rating": F.when(is_accepted, F.expr("number")),
        "liked": F.when(is_accepted, liked("number", like_threshold)),
    }
    return (
        answers.withColumn("number", parse_number_input("answer"))
        .withColumns(validation_cols)
        .selectExpr("* EXCEPT (number)", "status IN ('accepted', 'unseen') AS valid")
    )


def build_respondent_answers(
    survey: DataFrame,
    user_id: int,
    answers: Sequence[str],
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Match one respondent's answers to the movies from `get_most_rated_movies` by rank, and validate them."""
    raw_answer = F.element_at(F.lit(list(answers)).cast("array<string>"), F.col("rank"))
    answer_cols = {
        "answer_id": F.col("rank"),
        "user_id": F.lit(user_id).cast("long"),
        "answer": raw_answer,
    }
    return validate_answers(
        survey.filter(f"rank <= {len(answers)}").withColumns(answer_cols),
        like_threshold,
    )


def deduplicate_answers(validated_answers: DataFrame) -> DataFrame:
    """Return one row per respondent and movie, keeping the first valid answer. `rating` is null if unseen."""
    first_valid_sql = "min(struct(answer_id, rating, liked)) FILTER (WHERE valid)"
    deduplicated = aggregate(
        validated_answers,
        PAIR_KEYS,
        n_rejected="count_if(NOT valid)",
        first=first_valid_sql,
    )
    return deduplicated.selectExpr(
        *PAIR_KEYS,
        "n_rejected",
        "first IS NOT NULL AS settled",
        "first.rating",
        "first.liked",
    )


def build_survey_profiles(
    deduplicated_answers: DataFrame, survey_length: int = SURVEY_LENGTH
) -> DataFrame:
    """Aggregate the output of `deduplicate_answers` to one row per respondent."""
    return aggregate(
        deduplicated_answers,
        ["user_id"],
        n_rejected="sum(n_rejected)",
        n_unseen="count_if(settled AND rating IS NULL)",
        liked_movies="sort_array(collect_list(movie_id) FILTER (WHERE liked = 1))",
        disliked_movies="sort_array(collect_list(movie_id) FILTER (WHERE liked = 0))",
        complete=f"count_if(settled) >= {survey_length:d}",
    )


def get_newcomer_ratings(
    validated_answers: DataFrame, known_ratings: DataFrame, survey: DataFrame
) -> DataFrame:
    """Return the ratings of `survey` movies from respondents who are not in `known_ratings`."""
    return (
        deduplicate_answers(
            validated_answers.join(survey.select("movie_id"), "movie_id", "left_semi")
        )
        .filter("rating IS NOT NULL")
        .join(known_ratings.select("user_id").distinct(), "user_id", "left_anti")
        .select(*PAIR_KEYS, "rating", "liked")
    )


def find_unserved_respondents(
    validated_answers: DataFrame, known_ratings: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the respondents missing from `profiles`, with the `reason`."""
    known_users = (
        known_ratings.select("user_id")
        .distinct()
        .selectExpr("user_id", "'already_in_model' AS reason")
    )
    return (
        validated_answers.select("user_id")
        .distinct()
        .join(profiles.select("user_id"), "user_id", "left_anti")
        .join(known_users, "user_id", "left")
        .fillna({"reason": "no_usable_answer"})
    )
