"""Scheduled job that retrains on recent ratings and decides whether to promote the new model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastevote.functions.dates import unix_seconds
from tastevote.operators.dataset import (
    LABEL_COLUMNS,
    PAIR_KEYS,
    RATING_COLUMNS,
    get_latest_ratings,
    filter_by_support,
    filter_known_users_and_movies,
    filter_valid_ratings,
)
from tastevote.operators.frames import union_all, upsert_rows
from tastevote.operators.merging import compute_rating_changes
from tastevote.operators.metrics import METRICS, compute_classification_metrics
from tastevote.operators.scoring import ScoringVariant, score_variants
from tastevote.operators.splits import temporal_split
from tastevote.plans.inputs import read_rating_data
from tastevote.reporting import log_rows
from tastevote.settings import DEFAULT_SETTINGS, ModelSettings
from tastevote.sources.models import Model, SavedModel, read_model, save_model
from tastevote.sources.store import republish
from tastevote.sources.tables import read_path, table_path
from tastevote.workspace import (
    map_concurrently,
    materialize,
    resolve_output_folder,
    scratch_scope,
)


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    events_path: str | None = None,
    model_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and evaluate a current and a candidate model, and promote the one with the higher F1.

    The current model is trained on the stored ratings; the candidate also includes the older events. The most
    recent events form the test set, and ties go to the candidate. Both models are saved to the `current` and
    `candidate` subdirectories of `model_dir` before the best one is published to `model_dir` itself.
    """
    model_dir, data = resolve_output_folder(spark, model_dir), read_rating_data(
        spark, data_dir
    )
    raw_events = read_path(
        spark, events_path or table_path(data_dir, "rating_events"), "rating_events"
    )
    arrival_micros = (unix_seconds("arrived_at") * 1_000_000).cast("long")
    with scratch_scope(spark):
        valid_events = (
            filter_valid_ratings(raw_events, settings.like_threshold)
            .distinct()
            .withColumn("arrival", arrival_micros)
        )
        event_split = temporal_split(
            valid_events, settings.test_fraction, ["arrival", "event_id"]
        )
        current_ratings = materialize(
            get_latest_ratings(data.ratings, settings.like_threshold).select(
                *RATING_COLUMNS
            )
        )
        changes = materialize(
            compute_rating_changes(
                current_ratings, event_split.train, settings.like_threshold
            ).drop("change_type")
        )
        training_sets = {
            "current": current_ratings,
            "candidate": upsert_rows(current_ratings, changes, PAIR_KEYS),
        }
        test_requests = event_split.test.selectExpr(
            "event_id AS request_id", *LABEL_COLUMNS
        )

        def train_and_evaluate(name: str) -> tuple[SavedModel, DataFrame]:
            known_ratings = filter_known_users_and_movies(
                training_sets[name], data.users, data.movies
            )
            ratings = materialize(
                filter_by_support(
                    known_ratings, settings.min_user_ratings, settings.min_movie_ratings
                )
            )
            # The test set comes from the events, so these models have no holdout of their own.
            trained_model = Model.from_training(
                ratings, data.movies, replace(settings, test_fraction=0.0)
            )
            model = read_model(save_model(trained_model, f"{model_dir}/{name}"))
            variants = {name: ScoringVariant(settings.smoothing, without_target=True)}
            scored = score_variants(
                model.votes_on(test_requests), test_requests, "model", variants
            )
            metric_exprs = [
                f"'{name}' AS model",
                f"{ratings.count()}L AS n_train",
                "n_test",
                *METRICS,
            ]
            return model, compute_classification_metrics(scored).selectExpr(
                *metric_exprs
            )

        models, metric_dfs = zip(
            *map_concurrently(spark, train_and_evaluate, training_sets)
        )
        metrics = materialize(union_all(metric_dfs))
        best_model_name = (
            metrics.orderBy(F.desc("f1"), F.expr("model != 'candidate'")).first().model
        )
        promotion_tables = {
            "promotion": metrics.withColumn("served", F.col("model") == best_model_name)
        }
        promoted = republish(
            dict(zip(training_sets, models))[best_model_name].snapshot,
            model_dir,
            promotion_tables,
        )
    log_rows("Retraining", promoted.table("promotion"))
    return promoted.table("promotion")
