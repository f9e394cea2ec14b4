"""Baseline and alternative models, trained on the same split for comparison with the vote-based model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tastevote.operators import classifiers
from tastevote.operators.baselines import fit_rating_biases, with_movie_means
from tastevote.operators.dataset import PAIR_KEYS
from tastevote.operators.factorization import (
    DEFAULT_FACTOR_SETTINGS,
    FactorSettings,
    tune_hyperparameters,
    fit_als,
)
from tastevote.operators.metrics import METRICS, compute_classification_metrics
from tastevote.plans.inputs import (
    read_current_ratings,
    read_rating_data,
    read_split,
    score_test_set,
    split_dataset,
)
from tastevote.reporting import log_rows
from tastevote.settings import DEFAULT_SETTINGS, ModelSettings
from tastevote.sources.learned import classifier_files, factor_properties, factor_tables
from tastevote.sources.store import Change, publish
from tastevote.workspace import map_concurrently, materialize, scratch_scope

FACTOR_CANDIDATES = (
    FactorSettings(rank=4, regularization=0.05),
    FactorSettings(rank=6, regularization=0.07),
    FactorSettings(rank=10, regularization=0.1),
)

_LABELLED_RATING_COLUMNS = (*PAIR_KEYS, "rating", "liked")


def rating_bias_baseline(
    spark: SparkSession, data_dir: str, sweeps: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit user and movie biases as offsets from the global mean rating."""
    return fit_rating_biases(read_current_ratings(spark, data_dir), sweeps, damping)


def factorization_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factor_settings: FactorSettings = DEFAULT_FACTOR_SETTINGS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and publish an ALS model, predict the test ratings, and compare RMSE with the movie-mean baseline."""
    with scratch_scope(spark):
        split = read_split(spark, data_dir, settings, _LABELLED_RATING_COLUMNS)
        factors = fit_als(split.train, factor_settings)
        predictions = factors.predict(split.test.select(*PAIR_KEYS, "rating"))
        metrics = with_movie_means(
            predictions, split.train, "rating", factors.mean
        ).selectExpr(
            "sqrt(avg(pow(predicted_rating - rating, 2))) AS rmse",
            "sqrt(avg(pow(movie_mean - rating, 2))) AS movie_mean_rmse",
        )
        return _publish(
            output_dir,
            predictions,
            metrics,
            factor_tables(factors),
            factor_properties(factors),
        )


def factorization_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factor_settings: FactorSettings = DEFAULT_FACTOR_SETTINGS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit an ALS model and publish each training user's top 10 unseen movies to the `lists` table."""
    with scratch_scope(spark):
        train = read_split(spark, data_dir, settings, _LABELLED_RATING_COLUMNS).train
        factors = fit_als(train, factor_settings)
        snapshot = publish(
            spark,
            output_dir,
            {"lists": factors.recommend(train)},
            factor_properties(factors),
        )
    return snapshot.table("lists")


def neural_like_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden_layers: Sequence[int] = (12,),
    iterations: int = 20,
    factor_settings: FactorSettings = DEFAULT_FACTOR_SETTINGS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and publish ALS factors and an MLP classifier trained on them, and predict likes for the test set."""
    with scratch_scope(spark):
        split = read_split(spark, data_dir, settings, _LABELLED_RATING_COLUMNS)
        factors = fit_als(split.train, factor_settings)
        mlp = classifiers.fit_mlp(split.train, factors, hidden_layers, iterations)
        predictions = mlp.predict(
            classifiers.with_factor_features(
                split.test.select(*PAIR_KEYS, "liked"), factors
            )
        )
        metrics = _compute_metrics_per_model(
            with_movie_means(predictions, split.train, "liked", 0.5),
            {
                "neural": ("probability", "probability >= 0.5"),
                "movie_like_share": ("movie_mean", "movie_mean >= 0.5"),
            },
        )
        properties = factor_properties(factors) | {
            "hidden_layers": list(hidden_layers),
            "iterations": iterations,
        }
        model_artifacts = factor_tables(factors) | classifier_files(mlp)
        return _publish(output_dir, predictions, metrics, model_artifacts, properties)


def side_feature_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict likes for the test set from age, gender, occupation and genres only, as a cold-start baseline."""
    with scratch_scope(spark):
        data = read_rating_data(spark, data_dir)
        split = split_dataset(data, settings)
        train, test = (
            classifiers.with_traits(
                df.select(*PAIR_KEYS, "liked"), data.users, data.movies
            )
            for df in (split.train, split.test)
        )
        regression = classifiers.fit_trait_regression(train)
        predictions = materialize(
            regression.predict(classifiers.with_trait_features(test))
        )
        metrics = _compute_metrics_per_model(
            predictions, {"side_features": ("probability", "probability >= 0.5")}
        )
        return _publish(
            output_dir,
            predictions,
            metrics,
            classifier_files(regression),
            {"settings": asdict(settings)},
        )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[FactorSettings] = FACTOR_CANDIDATES,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the vote-based and ALS models on the test set. ALS is tuned on the training set only."""
    with scratch_scope(spark):
        split = read_split(spark, data_dir, settings, _LABELLED_RATING_COLUMNS)
        tasks = [
            lambda: tune_hyperparameters(
                split.train, candidates, seed=settings.seed + 1
            ),
            lambda: materialize(score_test_set(split, settings.smoothing)),
        ]
        (best_settings, cutoff), bayes_scores = map_concurrently(
            spark, lambda task: task(), tasks
        )
        factors = fit_als(split.train, best_settings)
        scored = factors.predict(bayes_scores).selectExpr(
            "*",
            "prediction AS bayes_prediction",
            f"IF(predicted_rating >= {cutoff}D, 1, 0) AS factor_prediction",
        )
        metrics = _compute_metrics_per_model(
            scored,
            {
                "bayes": ("log_odds", "bayes_prediction"),
                "factors": ("predicted_rating", "factor_prediction"),
            },
        )
        predictions = scored.select(
            *PAIR_KEYS, "liked", "bayes_prediction", "factor_prediction"
        )
        properties = factor_properties(factors) | {"cutoff": cutoff}
        return _publish(
            output_dir, predictions, metrics, factor_tables(factors), properties
        )


def _compute_metrics_per_model(
    rows: DataFrame, model_exprs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row of metrics per model, given each model's (score, prediction) SQL expressions."""
    stack_args = ", ".join(
        f"'{name}', {score}, CAST({prediction} AS INT)"
        for name, (score, prediction) in model_exprs.items()
    )
    stacked = rows.selectExpr(
        "liked",
        f"stack({len(model_exprs)}, {stack_args}) AS (model, score, prediction)",
    )
    return compute_classification_metrics(stacked, ["model"], auc_of="score").select(
        "model", "n_test", *METRICS, "auc"
    )


def _publish(
    output_dir: str | None,
    predictions: DataFrame,
    metrics: DataFrame,
    model: Mapping[str, Change],
    properties: Mapping,
) -> DataFrame:
    tables = {"predictions": predictions, "metrics": metrics, **model}
    snapshot = publish(predictions.sparkSession, output_dir, tables, properties)
    log_rows("Test side", snapshot.table("metrics"))
    return snapshot.table("predictions")
