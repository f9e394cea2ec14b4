"""Score requests and explain the predictions, using all current ratings or a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastevote.operators.dataset import PAIR_KEYS, with_titles
from tastevote.operators.frames import salted_left_join
from tastevote.operators.rater_index import find_nearest_raters, build_rater_index
from tastevote.operators.scoring import (
    make_top_evidence_filter,
    list_evidence,
    score_likelihoods,
    score_pairs,
    strongest_evidence,
    with_decay_weights,
)
from tastevote.operators.votes import count_votes, votes_from_cells
from tastevote.plans.inputs import read_all_votes, read_current_ratings, read_split
from tastevote.settings import (
    DEFAULT_SETTINGS,
    EVALUATION_SMOOTHING,
    HALF_LIFE_DAYS,
    SMOOTHING,
)
from tastevote.sources.models import load_model
from tastevote.sources.store import open_snapshot
from tastevote.sources.tables import read_table
from tastevote.workspace import materialize

_PREDICTION_COLUMNS = ["n_evidence", "log_odds", "probability", "prediction"]


def predict_likes(
    spark: SparkSession,
    data_dir: str,
    smoothing: float = SMOOTHING,
    votes_dir: str | None = None,
) -> DataFrame:
    """Predict for each request whether the user will like the movie, and with what probability.

    If `votes_dir` is given, reuse the `votes` table published there by `cooccurrence_counts` instead of recomputing it.
    """
    requests = read_table(spark, data_dir, "score_requests")
    if votes_dir:
        snapshot = open_snapshot(spark, votes_dir)
        votes = votes_from_cells(snapshot.table("votes"), snapshot.table("ratings"))
    else:
        votes = read_all_votes(spark, data_dir, requests)
    return score_pairs(votes, requests, smoothing).select(
        "request_id", *PAIR_KEYS, *_PREDICTION_COLUMNS
    )


def class_likelihoods(
    spark: SparkSession, data_dir: str, smoothing: float = EVALUATION_SMOOTHING
) -> DataFrame:
    """Return the like and dislike log-likelihoods and the resulting prediction for each request."""
    requests = read_table(spark, data_dir, "score_requests")
    scored = score_likelihoods(
        read_all_votes(spark, data_dir, requests), requests, smoothing
    )
    return scored.select(
        "request_id", "log_high", "log_low", "probability", "prediction"
    )


def time_decayed_predictions(
    spark: SparkSession,
    data_dir: str,
    half_life_days: float = HALF_LIFE_DAYS,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Score each request with time decay applied to the ratings of both the user and their neighbors."""
    ratings = materialize(
        read_current_ratings(spark, data_dir).select(*PAIR_KEYS, "liked", "rated_at")
    )
    requests = read_table(spark, data_dir, "score_requests")
    votes = count_votes(
        with_decay_weights(ratings, half_life_days), weight="weight", targets=requests
    )
    return score_pairs(votes, requests, smoothing).select(
        "request_id", *_PREDICTION_COLUMNS
    )


def evidence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count similar users and their votes on the target movie, for each requested pair and history movie."""
    requests = read_table(spark, data_dir, "score_requests")
    return list_evidence(read_all_votes(spark, data_dir, requests), requests)


def explain_predictions(
    spark: SparkSession, data_dir: str, n_reasons: int = 3, smoothing: float = SMOOTHING
) -> DataFrame:
    """Return the history movies with the largest positive or negative contribution to each prediction."""
    requests = read_table(spark, data_dir, "score_requests")
    evidence = list_evidence(
        read_all_votes(spark, data_dir, requests),
        requests,
        make_top_evidence_filter(n_reasons, smoothing),
    )
    reasons = strongest_evidence(evidence, n_reasons, smoothing)
    enriched = with_titles(
        reasons,
        read_table(spark, data_dir, "movies"),
        "history_movie_id",
        "history_title",
    )
    history_columns = ["history_movie_id", "history_title", "history_liked"]
    return enriched.select(
        *PAIR_KEYS, "rank", *history_columns, "n_high", "n_low", "weight"
    )


def strongest_witnesses(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    n_witnesses: int = 5,
) -> DataFrame:
    """Return each request's nearest neighbors and their votes on the requested movie.

    Neighbors are the movie's raters who agree most with the requesting user. Only the saved model's ratings
    are used, or the training set if `model_dir` is not given.
    """
    ratings = (
        load_model(spark, model_dir).ratings
        if model_dir
        else read_split(spark, data_dir, DEFAULT_SETTINGS).train
    )
    requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", *PAIR_KEYS
    )
    neighbors = find_nearest_raters(build_rater_index(ratings), requests, n_witnesses)
    matched = salted_left_join(requests, neighbors, PAIR_KEYS, "request_id").filter(
        "rank IS NOT NULL"
    )
    return matched.select(
        "request_id",
        "rank",
        *PAIR_KEYS,
        "witness_id",
        "n_shared",
        "n_agree",
        "witness_liked",
    )
