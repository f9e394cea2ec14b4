"""Recommendation serving jobs for logged-in users and new users who complete the survey.

The `serve_` jobs need only a saved model and the requests. The others read their requests from a data
folder, and first train a model on that folder unless `model_dir` is provided.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastevote.operators.coverage import AudienceCoverage
from tastevote.operators.dataset import PAIR_KEYS, RATING_COLUMNS, with_titles
from tastevote.operators.frames import aggregate, union_with_label
from tastevote.operators.ranking import (
    RankingConfig,
    collect_recommendation_arrays,
    format_for_display,
    recommend,
)
from tastevote.operators.visitors import (
    with_login_status,
    build_respondent_answers,
    get_login_user_ids,
    get_newcomer_ratings,
    find_unserved_respondents,
)
from tastevote.plans.inputs import read_answers, read_split
from tastevote.plans.training import fit_model
from tastevote.reporting import log_status_counts
from tastevote.settings import (
    DEFAULT_SETTINGS,
    RECOMMENDATION_COUNT,
    MIN_PROBABILITY,
    SURVEY_LENGTH,
)
from tastevote.sources.models import (
    Model,
    SavedModel,
    add_survey_ratings,
    load_model,
    read_model,
)
from tastevote.sources.store import publish
from tastevote.sources.tables import read_path, read_table, table_path
from tastevote.workspace import materialize, scratch_scope

_SURVEY_COLUMNS = ["rank", "movie_id", "title", "n_ratings", "n_new", "coverage"]


def serve_logins(
    spark: SparkSession,
    model_dir: str,
    requests_path: str,
    output_dir: str | None = None,
    length: int = RECOMMENDATION_COUNT,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Write the top unseen movies for each known user who logged in to the `lists` table.

    Malformed and unknown IDs go to `refused_logins`, and users with no qualifying movies to `unserved_users`.
    """
    model = load_model(spark, model_dir)
    with scratch_scope(spark):
        requests = read_path(spark, requests_path, "login_requests")
        profiles = materialize(model.ratings_of(get_login_user_ids(requests)))
        known_users = profiles.select("user_id").distinct()
        logins = with_login_status(requests, known_users)
        recommendations = _recommend_with_titles(
            model, profiles, length, min_probability
        )
        unserved = known_users.join(recommendations, "user_id", "left_anti").selectExpr(
            "user_id", "'nothing_qualifies' AS reason"
        )
        tables = {
            "lists": recommendations,
            "refused_logins": logins.filter("status != 'known'"),
            "unserved_users": unserved,
        }
        snapshot = publish(spark, output_dir, tables)
    log_status_counts("Refused logins", snapshot.table("refused_logins"), "status")
    log_status_counts(
        "Known users without a list", snapshot.table("unserved_users"), "reason"
    )
    return snapshot.table("lists")


def serve_newcomers(
    spark: SparkSession,
    model_dir: str,
    answers_path: str,
    output_dir: str | None = None,
    length: int = RECOMMENDATION_COUNT,
    min_probability: float = MIN_PROBABILITY,
    survey_length: int = SURVEY_LENGTH,
) -> DataFrame:
    """Write the top movies for each new user, based only on their survey answers, to the `lists` table.

    Invalid answers go to `rejected_answers`, and respondents without recommendations to `unserved_users` with a reason.
    New users are scored independently of one another; use `onboard_respondents` to add them to the model.
    """
    model = load_model(spark, model_dir)
    with scratch_scope(spark):
        answers = read_answers(spark, answers_path, model.settings.like_threshold)
        existing_ratings = model.ratings_of(answers)
        profiles = materialize(
            get_newcomer_ratings(answers, existing_ratings, model.survey(survey_length))
        )
        recommendations = _recommend_with_titles(
            model, profiles, length, min_probability
        )
        unserved_candidates = profiles.selectExpr(
            "user_id", "'nothing_qualifies' AS reason"
        ).distinct()
        unserved = find_unserved_respondents(
            answers, existing_ratings, profiles
        ).unionByName(unserved_candidates.join(recommendations, "user_id", "left_anti"))
        tables = {
            "lists": recommendations,
            "rejected_answers": answers.filter("NOT valid"),
            "unserved_users": unserved,
        }
        snapshot = publish(spark, output_dir, tables)
    log_status_counts("Rejected answers", snapshot.table("rejected_answers"), "status")
    log_status_counts(
        "Respondents without a list", snapshot.table("unserved_users"), "reason"
    )
    return snapshot.table("lists")


def onboard_respondents(
    spark: SparkSession,
    model_dir: str,
    answers_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Append new users' survey ratings to a saved model and serve all respondents from the updated model.

    A respondent's `status` is 'member' if they are in the training data, 'joined' if their answers were added to the
    model, or 'no_ratings'. Also writes `lists` (with titles) and `rejected_answers`. The model update is idempotent.
    """
    model = load_model(spark, model_dir)
    return _onboard(
        model,
        read_answers(spark, answers_path, model.settings.like_threshold),
        output_dir,
    )


def onboard_newcomer(
    spark: SparkSession,
    model_dir: str,
    user_id: int,
    answers: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Onboard a single user as in `onboard_respondents`. `answers` must follow the order of `survey_movies`."""
    model = load_model(spark, model_dir)
    return _onboard(
        model,
        build_respondent_answers(
            model.survey(), user_id, answers, model.settings.like_threshold
        ),
        output_dir,
    )


def onboard_newcomers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Add new users who answered the survey to the model and recommend ten movies for each respondent."""
    model_dir = model_dir or fit_model(spark, data_dir)
    return onboard_respondents(
        spark, model_dir, table_path(data_dir, "survey_answers"), output_dir
    )


def recommend_for_logins(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend ten unseen movies for each known user in the login requests."""
    model_dir = model_dir or fit_model(spark, data_dir)
    return serve_logins(
        spark, model_dir, table_path(data_dir, "login_requests"), output_dir
    )


def recommend_new_users(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend ten movies for each new user who rated at least one movie in the survey."""
    model_dir = model_dir or fit_model(spark, data_dir)
    return serve_newcomers(
        spark, model_dir, table_path(data_dir, "survey_answers"), output_dir
    ).drop("confidence")


def validate_logins(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Classify the user ID in each login request as known to the model, unknown or malformed."""
    logins = with_login_status(
        read_table(spark, data_dir, "login_requests"),
        _load_or_train_model(spark, data_dir, model_dir).users,
    )
    return logins.select("request_id", "user_id", "status")


def login_histories(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the rating history that the model uses to generate each logged-in user's recommendations."""
    model = _load_or_train_model(spark, data_dir, model_dir)
    histories = model.ratings_of(
        get_login_user_ids(read_table(spark, data_dir, "login_requests"))
    )
    return with_titles(histories, model.titles).select(
        *PAIR_KEYS, "title", "rating", "liked"
    )


def survey_movies(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    survey_length: int = SURVEY_LENGTH,
) -> DataFrame:
    """Return the model's saved survey, or else its most-rated movies, which new users are most likely to have seen."""
    model = _load_or_train_model(spark, data_dir, model_dir)
    survey = with_titles(model.survey(survey_length), model.titles)
    return survey.select("rank", "movie_id", "title", "n_ratings")


def design_survey(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    survey_length: int = SURVEY_LENGTH,
) -> DataFrame:
    """Compare two survey strategies by coverage: the fraction of the model's users who rated at least one survey movie.

    The 'most_rated' `strategy` selects the movies with the most raters, while 'coverage' greedily selects the movie
    that covers the most additional users. Use `adopt_survey` to save the latter with the model.
    """
    model = _load_or_train_model(spark, data_dir, model_dir)
    audience = AudienceCoverage.of(model.training_ratings)
    surveys = {
        "most_rated": audience.most_rated(survey_length),
        "coverage": audience.widest_cover(survey_length),
    }
    coverage_by_strategy = union_with_label(
        {strategy: audience.reach(movies) for strategy, movies in surveys.items()},
        "strategy",
    )
    return with_titles(coverage_by_strategy, model.titles).select(
        "strategy", *_SURVEY_COLUMNS
    )


def adopt_survey(
    spark: SparkSession,
    model_dir: str,
    survey_length: int = SURVEY_LENGTH,
    required: Sequence[int] = (),
) -> DataFrame:
    """Build a survey that greedily maximizes user coverage, starting with any `required` movies, and save it.

    The survey is stored with the model and replaces the default of asking new users about the most-rated movies.
    """
    model = load_model(spark, model_dir)
    with scratch_scope(spark):
        audience = AudienceCoverage.of(model.training_ratings)
        snapshot = model.snapshot.commit(
            {"survey": audience.reach(audience.widest_cover(survey_length, required))}
        )
    return (
        with_titles(snapshot.table("survey"), model.titles)
        .select(*_SURVEY_COLUMNS)
        .orderBy("rank")
    )


def validate_survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw survey answer as a rating, an unseen movie, or invalid input that must be re-entered."""
    answers = read_answers(spark, table_path(data_dir, "survey_answers"))
    return answers.select("answer_id", *PAIR_KEYS, "status", "rating", "liked")


def _load_or_train_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Model:
    if model_dir:
        return load_model(spark, model_dir)
    train = read_split(spark, data_dir, DEFAULT_SETTINGS, RATING_COLUMNS).train
    return Model.from_training(train, read_table(spark, data_dir, "movies"))


def _onboard(
    model: SavedModel, answers: DataFrame, output_dir: str | None
) -> DataFrame:
    spark = answers.sparkSession
    with scratch_scope(spark):
        answers = materialize(answers)
        new_ratings = materialize(
            get_newcomer_ratings(answers, model.ratings_of(answers), model.survey())
        )
        if not new_ratings.isEmpty():
            model = read_model(add_survey_ratings(model.snapshot, new_ratings))
        profiles = materialize(model.ratings_of(answers))
        recommendations = _recommend_with_titles(
            model, profiles, RECOMMENDATION_COUNT, MIN_PROBABILITY
        )
        status_expr = "IF(bool_or(source = 'model'), 'member', 'joined')"
        respondents = (
            answers.select("user_id")
            .distinct()
            .join(
                aggregate(
                    profiles, ["user_id"], status=status_expr, n_ratings="count(*)"
                ),
                "user_id",
                "left",
            )
            .join(collect_recommendation_arrays(recommendations), "user_id", "left")
            .fillna({"status": "no_ratings", "n_ratings": 0})
            .selectExpr(
                "* EXCEPT (movie_ids)", "coalesce(movie_ids, array()) AS movie_ids"
            )
        )
        tables = {
            "respondents": respondents,
            "lists": recommendations,
            "rejected_answers": answers.filter("NOT valid"),
        }
        snapshot = publish(spark, output_dir, tables)
    log_status_counts("Rejected answers", snapshot.table("rejected_answers"), "status")
    log_status_counts("Respondents", snapshot.table("respondents"), "status")
    return snapshot.table("respondents")


def _recommend_with_titles(
    model: SavedModel, profiles: DataFrame, length: int, min_probability: float
) -> DataFrame:
    ranking_config = RankingConfig(length, min_probability, model.settings.smoothing)
    return materialize(
        format_for_display(
            recommend(model.votes_for(profiles), ranking_config), model.titles
        )
    )
