"""Jobs that train, save, update and evaluate the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastevote.operators.dataset import PAIR_KEYS, RATING_COLUMNS
from tastevote.operators.metrics import (
    METRICS,
    compute_classification_metrics,
    compute_confusion_matrix,
    compute_roc_curve,
)
from tastevote.operators.scoring import score_pairs
from tastevote.operators.splits import sample_rows, sample_users
from tastevote.operators.visitors import get_newcomer_ratings, find_unserved_respondents
from tastevote.operators.votes import count_votes
from tastevote.plans.ingestion import load_data_folder
from tastevote.plans.inputs import (
    get_raw_input_paths,
    load_model_and_split,
    read_answers,
    read_rating_data,
    read_rating_files,
    read_split,
    split_dataset,
)
from tastevote.reporting import log_status_counts, log_rows
from tastevote.settings import DEFAULT_SETTINGS, EVALUATION_SMOOTHING, ModelSettings
from tastevote.sources.models import (
    Model,
    SavedModel,
    add_survey_ratings,
    load_model,
    read_model,
    save_model,
)
from tastevote.sources.store import Snapshot, open_snapshot, publish
from tastevote.sources.tables import table_path
from tastevote.workspace import (
    map_concurrently,
    materialize,
    resolve_output_folder,
    scratch_scope,
)

N_SAMPLED_USERS = 5
N_SAMPLED_ROWS = 300

_SPOT_CHECK_COLUMNS = [*PAIR_KEYS, "rating", "liked", "probability", "prediction"]


def train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
    n_users: int = N_SAMPLED_USERS,
) -> DataFrame:
    """Build and split the dataset, evaluate on a sample of test users, and save the training set as the model."""
    with scratch_scope(spark):
        data = read_rating_data(spark, data_dir)
        split = split_dataset(data, settings, RATING_COLUMNS)
        sample = materialize(sample_users(split.test, n_users, settings.seed))
        metrics = compute_classification_metrics(
            _score_target_pairs(split.train, sample, settings.smoothing)
        ).selectExpr(
            f"{split.n_train}L AS n_train",
            f"{split.n_test}L AS n_test",
            "n_test AS n_evaluated",
            *METRICS,
        )
        snapshot = save_model(
            Model.from_training(split.train, data.movies, settings),
            model_dir,
            {"metrics": metrics},
        )
    log_rows("Trained model", snapshot.table("metrics"))
    return snapshot.table("metrics")


def train_model_from_files(
    spark: SparkSession,
    ratings_path: str,
    users_path: str,
    movies_path: str,
    model_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    n_users: int = N_SAMPLED_USERS,
) -> DataFrame:
    """Run `train_model` on raw files, writing the parsed tables and `rejected` lines to `<model_dir>/input`."""
    data_dir = load_data_folder(
        spark, ratings_path, users_path, movies_path, f"{model_dir}/input"
    )
    return train_model(spark, data_dir, model_dir, settings, n_users)


def fit_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> str:
    """Train and save a model without evaluating it, and return its path."""
    with scratch_scope(spark):
        data = read_rating_data(spark, data_dir)
        model = Model.from_training(
            split_dataset(data, settings, RATING_COLUMNS).train, data.movies, settings
        )
        return save_model(model, model_dir).location


def save_and_load_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a model, reload it from storage, and return its ratings with movie titles."""
    return (
        load_model(spark, fit_model(spark, data_dir, model_dir, settings))
        .titled_ratings()
        .drop("source")
    )


def append_survey_ratings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Append new users' survey ratings to a saved model, so they can log in and contribute to other users' scores.

    Respondents already in the model are reported and skipped, which makes the append idempotent. The minimum
    support filter is not reapplied. Trains a model first if `model_dir` is omitted.
    """
    snapshot = open_snapshot(spark, model_dir or fit_model(spark, data_dir))
    model = read_model(snapshot)
    with scratch_scope(spark):
        answers = read_answers(
            spark, table_path(data_dir, "survey_answers"), model.settings.like_threshold
        )
        existing_ratings = model.ratings_of(answers)
        new_ratings = materialize(
            get_newcomer_ratings(answers, existing_ratings, model.survey())
        )
        skipped_respondents = find_unserved_respondents(
            answers, existing_ratings, new_ratings
        )
        updated_snapshot = add_survey_ratings(
            snapshot, new_ratings, {"skipped_respondents": skipped_respondents}
        )
    log_status_counts(
        "Respondents not added", updated_snapshot.table("skipped_respondents"), "reason"
    )
    return read_model(updated_snapshot).titled_ratings()


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    n_rows: int = N_SAMPLED_ROWS,
    smoothing: float = EVALUATION_SMOOTHING,
) -> DataFrame:
    """Evaluate a saved model on a sample of its test set, and write `metrics`, `roc_curve` and `confusion_matrix`.

    The test set is rebuilt from the model's saved settings. Trains a model first if `model_dir` is omitted.
    """
    with scratch_scope(spark):
        model, split = load_model_and_split(spark, data_dir, model_dir)
        sample = materialize(sample_rows(split.test, n_rows, model.settings.seed))
        metrics = _evaluate(model, sample, smoothing, output_dir).table("metrics")
    return metrics.select("tp", "fp", "fn", "tn", *METRICS, "auc")


def evaluate_model_from_files(
    spark: SparkSession,
    ratings_path: str,
    users_path: str,
    movies_path: str,
    model_dir: str,
    output_dir: str | None = None,
    smoothing: float = EVALUATION_SMOOTHING,
) -> DataFrame:
    """Evaluate a saved model on its full test set, rebuilt from raw files, and return the predictions.

    The predictions are written along with `metrics`, `roc_curve` and `confusion_matrix`.
    """
    model = load_model(spark, model_dir)
    with scratch_scope(spark):
        data, _ = read_rating_files(spark, ratings_path, users_path, movies_path)
        snapshot = _evaluate(
            model, split_dataset(data, model.settings).test, smoothing, output_dir
        )
    return snapshot.table("predictions").select(
        *PAIR_KEYS, "liked", "log_odds", "prediction"
    )


def train_and_evaluate_from_files(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the raw lines in a data folder, then evaluate using only the saved model and those lines."""
    paths = get_raw_input_paths(data_dir)
    model_dir = resolve_output_folder(spark, model_dir)
    train_model_from_files(spark, *paths, model_dir, settings)
    return evaluate_model_from_files(spark, *paths, model_dir, output_dir)


def spot_check_users(
    spark: SparkSession,
    data_dir: str,
    n_users: int = N_SAMPLED_USERS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return predictions for all test rows of the sampled users, from which `train_model` computes its metrics."""
    split = read_split(spark, data_dir, settings, RATING_COLUMNS)
    sample = materialize(sample_users(split.test, n_users, settings.seed))
    return _score_target_pairs(split.train, sample, settings.smoothing).select(
        *_SPOT_CHECK_COLUMNS
    )


def spot_check_rows(
    spark: SparkSession,
    data_dir: str,
    n_rows: int = N_SAMPLED_ROWS,
    smoothing: float = EVALUATION_SMOOTHING,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return predictions for the sampled test rows, from which `evaluate_saved_model` computes its metrics."""
    split = read_split(spark, data_dir, settings, RATING_COLUMNS)
    sample = materialize(sample_rows(split.test, n_rows, settings.seed))
    return _score_target_pairs(split.train, sample, smoothing).select(
        *_SPOT_CHECK_COLUMNS
    )


def _evaluate(
    model: SavedModel, test: DataFrame, smoothing: float, output_dir: str | None
) -> Snapshot:
    spark = test.sparkSession
    predictions = materialize(score_pairs(model.votes_on_test(test), test, smoothing))
    report_builders = {
        "metrics": lambda: compute_classification_metrics(
            predictions, auc_of="log_odds"
        ),
        "roc_curve": lambda: compute_roc_curve(predictions),
        "confusion_matrix": lambda: compute_confusion_matrix(predictions),
    }
    tables = dict(
        zip(
            report_builders,
            map_concurrently(spark, lambda build: build(), report_builders.values()),
        )
    )
    snapshot = publish(spark, output_dir, {"predictions": predictions, **tables})
    log_rows("Saved model", snapshot.table("metrics"))
    return snapshot


def _score_target_pairs(
    ratings: DataFrame, pairs: DataFrame, smoothing: float
) -> DataFrame:
    return score_pairs(count_votes(ratings, targets=pairs), pairs, smoothing)
