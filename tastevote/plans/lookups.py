"""Read-only ad hoc queries against a saved model, typically run from the command line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastevote.operators.dataset import with_titles
from tastevote.operators.ranking import RankingConfig, format_for_display, recommend
from tastevote.operators.scoring import score_pairs
from tastevote.operators.visitors import build_respondent_answers
from tastevote.operators.witnesses import find_witnesses
from tastevote.settings import RECOMMENDATION_COUNT, MIN_PROBABILITY
from tastevote.sources.models import SavedModel, load_model
from tastevote.workspace import materialize


def recommend_for_user(
    spark: SparkSession,
    model_dir: str,
    user_id: int,
    length: int = RECOMMENDATION_COUNT,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the top unseen movies for an existing user."""
    model = load_model(spark, model_dir)
    history = model.ratings_of(spark.sql("SELECT bigint(?) AS user_id", [user_id]))
    if history.isEmpty():
        raise ValueError(f"The model has no ratings of user {user_id}.")
    return _recommend_for_profile(model, history, length, min_probability)


def recommend_for_newcomer(
    spark: SparkSession,
    model_dir: str,
    answers: Sequence[str],
    length: int = RECOMMENDATION_COUNT,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the top movies for a new user based on their survey answers.

    `answers` follows the order of `survey_movies`. Each answer is 1 to 5 stars, or 0 for unseen.
    """
    model = load_model(spark, model_dir)
    validated = materialize(
        build_respondent_answers(
            model.survey(len(answers)), 0, answers, model.settings.like_threshold
        )
    )
    if invalid := validated.filter("NOT valid").first():
        raise ValueError(
            f"Answer {invalid.rank} is {invalid.answer!r}; expected 1 to 5, or 0 for unseen."
        )
    return _recommend_for_profile(
        model, validated.filter("status = 'accepted'"), length, min_probability
    )


def predict_pair(
    spark: SparkSession, model_dir: str, user_id: int, movie_id: int
) -> DataFrame:
    """Predict whether a user will like a movie."""
    model = load_model(spark, model_dir)
    pair = _create_pair_df(spark, user_id, movie_id)
    scored = score_pairs(model.votes_on(pair), pair, model.settings.smoothing)
    return with_titles(scored, model.titles).select(*scored.columns, "title")


def list_witnesses(
    spark: SparkSession, model_dir: str, user_id: int, movie_id: int
) -> DataFrame:
    """List the similar users whose votes determine a prediction, ordered by descending agreement count."""
    neighbors = find_witnesses(
        load_model(spark, model_dir).ratings, _create_pair_df(spark, user_id, movie_id)
    )
    return neighbors.orderBy(F.desc("n_agree"), "rater_id")


def _create_pair_df(spark: SparkSession, user_id: int, movie_id: int) -> DataFrame:
    return spark.sql(
        "SELECT bigint(?) AS user_id, bigint(?) AS movie_id", [user_id, movie_id]
    )


def _recommend_for_profile(
    model: SavedModel, profile: DataFrame, length: int, min_probability: float
) -> DataFrame:
    ranking_config = RankingConfig(length, min_probability, model.settings.smoothing)
    recommendations = format_for_display(
        recommend(model.votes_for(profile), ranking_config), model.titles
    )
    return recommendations.drop("user_id").orderBy("rank")
