"""Model evaluation jobs. Each one uses the full test set of the standard train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tastevote.functions.attributes import age_decade, normalize_category
from tastevote.functions.scores import round_score
from tastevote.operators.bootstrap import N_RESAMPLES, bootstrap_metric_intervals
from tastevote.operators.dataset import PAIR_KEYS, with_genres
from tastevote.operators.delong import compare_aucs
from tastevote.operators.frames import aggregate
from tastevote.operators.metrics import (
    METRICS,
    calibration,
    compute_classification_metrics,
    compute_confusion_matrix,
    compute_movie_exposure,
    compute_ranking_metrics,
    compute_precision_by_confidence,
    compute_roc_curve,
)
from tastevote.operators.ranking import RankingConfig, recommend
from tastevote.operators.scoring import ScoringVariant, sum_evidence
from tastevote.operators.votes import count_votes
from tastevote.plans.inputs import read_split, score_test_set
from tastevote.reporting import log_rows
from tastevote.settings import (
    DEFAULT_SETTINGS,
    EVALUATION_SMOOTHING,
    RECOMMENDATION_COUNT,
    MIN_PROBABILITY,
    ModelSettings,
)
from tastevote.sources.store import publish
from tastevote.sources.tables import read_table
from tastevote.workspace import materialize, scratch_scope

EVALUATION_SETTINGS = replace(DEFAULT_SETTINGS, smoothing=EVALUATION_SMOOTHING)


def holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the score and true label of every test row as `predictions`."""
    with scratch_scope(spark):
        scored = _load_and_score_test_set(spark, data_dir, settings)
        predictions = scored.select(
            *PAIR_KEYS, "liked", "n_evidence", "log_odds", "probability", "prediction"
        )
        return publish(spark, output_dir, {"predictions": predictions}).table(
            "predictions"
        )


def holdout_metrics(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and AUC, and count the test rows without evidence."""
    metrics = compute_classification_metrics(
        _load_and_score_test_set(spark, data_dir, settings), auc_of="log_odds"
    )
    return metrics.select("n_test", "n_no_evidence", *METRICS, "auc")


def metric_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    confidence: float = 0.95,
    n_resamples: int = N_RESAMPLES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute bootstrap confidence intervals for accuracy, precision, recall and F1 by resampling test users."""
    return bootstrap_metric_intervals(
        _load_and_score_test_set(spark, data_dir, settings),
        confidence,
        n_resamples,
        settings.seed,
    )


def paired_auc_difference(
    spark: SparkSession,
    data_dir: str,
    evaluated_smoothing: float = EVALUATION_SMOOTHING,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Test whether the served and evaluated smoothing values differ in AUC, using a paired 95% DeLong interval."""
    split = read_split(spark, data_dir, settings)
    score_exprs = {
        "served": ScoringVariant(settings.smoothing).log_odds,
        "evaluated": ScoringVariant(evaluated_smoothing).log_odds,
    }
    scored = sum_evidence(count_votes(split.train), split.test, score_exprs)
    comparison = compare_aucs(
        scored.withColumns({name: round_score(name) for name in score_exprs}),
        *score_exprs,
    )
    return comparison.withColumnsRenamed(
        {"auc_first": "auc_served", "auc_second": "auc_evaluated"}
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EVALUATION_SETTINGS
) -> DataFrame:
    """Count the test rows by actual and predicted class."""
    return compute_confusion_matrix(_load_and_score_test_set(spark, data_dir, settings))


def roc_curve(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EVALUATION_SETTINGS
) -> DataFrame:
    """Return the points of the ROC curve, with log-odds as thresholds."""
    return compute_roc_curve(_load_and_score_test_set(spark, data_dir, settings))


def confidence_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    minimums: Sequence[float] = (0.5, MIN_PROBABILITY, 0.6, 0.7, 0.8, 0.9, 0.99),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute precision and recall at each minimum probability threshold for recommendations."""
    return compute_precision_by_confidence(
        _load_and_score_test_set(spark, data_dir, settings), minimums
    )


def calibration_table(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the confidence displayed to users with the observed like rate."""
    return calibration(_load_and_score_test_set(spark, data_dir, settings))


def metrics_by_user_segment(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute classification metrics by gender, occupation and age decade to find underperforming segments."""
    segment_columns = {
        "gender": normalize_category("gender"),
        "occupation": normalize_category("occupation"),
        "age": age_decade(),
    }
    users = read_table(spark, data_dir, "users").withColumns(segment_columns)
    scored = _load_and_score_test_set(spark, data_dir, settings).join(users, "user_id")
    by_segment = scored.unpivot(
        ["liked", "prediction"], list(segment_columns), "dimension", "segment"
    )
    group_keys = ["dimension", "segment"]
    return compute_classification_metrics(by_segment, group_keys).select(
        *group_keys, "n_test", *METRICS
    )


def metrics_by_genre(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute classification metrics by the target movie's genre. Movies without a genre are grouped under 'none'."""
    scored = with_genres(
        _load_and_score_test_set(spark, data_dir, settings),
        read_table(spark, data_dir, "movies"),
    )
    by_genre = scored.selectExpr("*", "explode_outer(genres) AS genre").fillna(
        {"genre": "none"}
    )
    return compute_classification_metrics(by_genre, ["genre"]).select(
        "genre", "n_test", *METRICS
    )


def top_n_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = RECOMMENDATION_COUNT,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate top-N recommendations against held-out likes, and publish the `per_user` metrics and their `means`."""
    with scratch_scope(spark):
        split = read_split(spark, data_dir, settings)
        recommendations = recommend(
            count_votes(split.train),
            RankingConfig(length, smoothing=settings.smoothing),
        )
        per_user = materialize(
            compute_ranking_metrics(recommendations, split.test, length)
        )
        mean_exprs = {name: f"avg({name})" for name in ("precision", "recall", "ndcg")}
        means = aggregate(per_user, [], n_users="count(*)", **mean_exprs)
        snapshot = publish(spark, output_dir, {"per_user": per_user, "means": means})
    log_rows("Mean list quality", snapshot.table("means"))
    return snapshot.table("per_user")


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    length: int = RECOMMENDATION_COUNT,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count how often each movie is recommended, to measure catalogue coverage and popularity bias."""
    train = read_split(spark, data_dir, settings).train
    return compute_movie_exposure(
        recommend(
            count_votes(train), RankingConfig(length, smoothing=settings.smoothing)
        ),
        train,
    )


def _load_and_score_test_set(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> DataFrame:
    return score_test_set(read_split(spark, data_dir, settings), settings.smoothing)
