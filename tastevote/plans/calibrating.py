"""Jobs that fit a probability calibration for a model and serve calibrated predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastevote.operators.calibration import (
    brier_scores,
    fit_calibration,
    min_score_for_probability,
    with_calibrated_probability,
)
from tastevote.operators.dataset import LABEL_COLUMNS, PAIR_KEYS
from tastevote.operators.ranking import RankingConfig, format_for_display, recommend
from tastevote.operators.scoring import score_pairs
from tastevote.operators.splits import hash_split
from tastevote.operators.visitors import get_login_user_ids
from tastevote.plans.inputs import load_model_and_split, score_test_set
from tastevote.reporting import log_rows
from tastevote.settings import RECOMMENDATION_COUNT, MIN_PROBABILITY, TEST_FRACTION
from tastevote.sources.models import SavedModel, load_model, read_model
from tastevote.sources.store import publish
from tastevote.sources.tables import read_path
from tastevote.workspace import map_concurrently, materialize, scratch_scope


def calibrate_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Calibrate a saved model, and publish its `predictions` and `brier_scores` for the full test set.

    The calibration is fitted on the model's training ratings, so no test data leaks into it. If `model_dir`
    does not contain a model, one is trained first.
    """
    with scratch_scope(spark):
        model, split = load_model_and_split(
            spark, data_dir, model_dir, train_if_missing=True
        )
        tasks = [
            lambda: _fit_model_calibration(model),
            lambda: materialize(
                score_pairs(
                    model.votes_on_test(split.test),
                    split.test,
                    model.settings.smoothing,
                )
            ),
        ]
        calibrated_model, scored = map_concurrently(spark, lambda task: task(), tasks)
        predictions = with_calibrated_probability(
            scored.select(*LABEL_COLUMNS, "log_odds"), calibrated_model.calibration
        )
        snapshot = publish(
            spark,
            output_dir,
            {"predictions": predictions, "brier_scores": brier_scores(predictions)},
        )
    log_rows("Calibration", snapshot.table("brier_scores"))
    return snapshot.table("predictions")


def calibrate_saved_model(
    spark: SparkSession, model_dir: str, inner_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add a calibration to a saved model using only the model's own files, and return the calibration bins."""
    with scratch_scope(spark):
        calibration_bins = _fit_model_calibration(
            load_model(spark, model_dir), inner_fraction
        ).calibration
    return calibration_bins.selectExpr(
        "*", "n_liked / n AS calibrated_probability"
    ).orderBy("low")


def predict_calibrated(
    spark: SparkSession, model_dir: str, requests_path: str
) -> DataFrame:
    """Score requests with a calibrated model, returning both the raw and the calibrated probability."""
    model = load_model(spark, model_dir)
    requests = read_path(spark, requests_path, "score_requests")
    calibration_bins = model.calibration
    scored = score_pairs(model.votes_on(requests), requests, model.settings.smoothing)
    return with_calibrated_probability(
        scored.select("request_id", *PAIR_KEYS, "log_odds", "probability"),
        calibration_bins,
    )


def serve_calibrated(
    spark: SparkSession,
    model_dir: str,
    requests_path: str,
    output_dir: str | None = None,
    length: int = RECOMMENDATION_COUNT,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Publish recommendation `lists` for known logged-in users, with a calibrated threshold and displayed confidence."""
    model = load_model(spark, model_dir)
    config = RankingConfig(
        length,
        0.0,
        model.settings.smoothing,
        min_score_for_probability(model.calibration, min_probability),
    )
    with scratch_scope(spark):
        user_ratings = materialize(
            model.ratings_of(
                get_login_user_ids(read_path(spark, requests_path, "login_requests"))
            )
        )
        recommendations = with_calibrated_probability(
            recommend(model.votes_for(user_ratings), config), model.calibration
        )
        formatted = format_for_display(
            recommendations.withColumn(
                "probability", recommendations["calibrated_probability"]
            ),
            model.titles,
        )
        return publish(spark, output_dir, {"lists": formatted}).table("lists")


def _fit_model_calibration(
    model: SavedModel, inner_fraction: float = TEST_FRACTION
) -> SavedModel:
    """Fit and commit a calibration on an inner holdout of the training ratings, mirroring the train/test split."""
    settings = model.settings
    training_ratings = model.training_ratings.select(*LABEL_COLUMNS)
    scored = score_test_set(
        hash_split(training_ratings, inner_fraction, settings.seed), settings.smoothing
    )
    return read_model(model.snapshot.commit({"calibration": fit_calibration(scored)}))
