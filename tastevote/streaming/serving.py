"""Serve predictions and recommendations for streaming requests from a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastevote.operators.ranking import (
    RankingConfig,
    collect_recommendation_arrays,
    recommend,
)
from tastevote.operators.scoring import score_pairs
from tastevote.operators.visitors import with_login_status, get_login_user_ids
from tastevote.sources.models import SavedModel
from tastevote.sources.store import Append, Snapshot
from tastevote.streaming.runner import DEFAULT_TRIGGER, TriggerSettings, run_streams
from tastevote.workspace import materialize


def serve_score_requests(
    model: SavedModel,
    requests: DataFrame,
    location: str,
    trigger: TriggerSettings = DEFAULT_TRIGGER,
) -> Snapshot:
    """Append a `probability` and a `prediction` per request to `answers`.

    Each batch looks up only its users' rating histories and the votes on the requested movies.
    """

    def process_batch(state: Snapshot, requests: DataFrame) -> dict:
        scored = score_pairs(
            model.votes_on(requests), requests, model.settings.smoothing
        )
        return {
            "answers": Append(scored.select("request_id", "probability", "prediction"))
        }

    return run_streams({"requests": requests}, process_batch, location, trigger)


def serve_login_recommendations(
    model: SavedModel,
    logins: DataFrame,
    location: str,
    rules: RankingConfig,
    trigger: TriggerSettings = DEFAULT_TRIGGER,
) -> Snapshot:
    """Append a `status` and a list of `movie_ids` per login to `answers`. Only users who log in are scored."""

    def process_batch(state: Snapshot, logins: DataFrame) -> dict:
        user_ratings = materialize(model.ratings_of(get_login_user_ids(logins)))
        recommendations = collect_recommendation_arrays(
            recommend(model.votes_for(user_ratings), rules)
        )
        known_users = (
            user_ratings.select("user_id")
            .distinct()
            .join(recommendations, "user_id", "left")
        )
        responses = with_login_status(logins, known_users).selectExpr(
            "request_id", "status", "coalesce(movie_ids, array()) AS movie_ids"
        )
        return {"answers": Append(responses)}

    return run_streams({"logins": logins}, process_batch, location, trigger)
