"""Experiments that vary the hyperparameters or the holdout strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastevote.functions.dates import utc_month
from tastevote.functions.scores import hybrid_score
from tastevote.operators.baselines import with_majority_votes
from tastevote.operators.content import (
    build_content_profiles,
    normalize_embeddings,
    with_similarity,
)
from tastevote.operators.dataset import (
    LABEL_COLUMNS,
    filter_by_support,
    get_known_ratings,
    get_supported_ratings,
)
from tastevote.operators.frames import union_with_label
from tastevote.operators.metrics import (
    METRICS,
    compute_classification_metrics,
    compute_roc_curve,
)
from tastevote.operators.replay import score_folds
from tastevote.operators.scoring import (
    ScoringVariant,
    score_pairs,
    score_variants,
    with_decay_weights,
)
from tastevote.operators.splits import hash_split, with_folds, with_holdout_folds
from tastevote.operators.visitors import get_most_rated_movies, rater_counts
from tastevote.operators.votes import count_votes
from tastevote.plans.inputs import (
    read_current_ratings,
    read_rating_data,
    read_split,
    read_temporal_split,
    score_test_set,
)
from tastevote.plans.splitting import N_FOLDS, STANDARD_HOLDOUTS
from tastevote.settings import (
    DEFAULT_SETTINGS,
    HALF_LIFE_DAYS,
    MIN_SUPPORT,
    SMOOTHING,
    ModelSettings,
)
from tastevote.sources.store import publish
from tastevote.sources.tables import read_table
from tastevote.workspace import map_concurrently, materialize, scratch_scope


def smoothing_sweep(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = (0.01, 0.1, 0.5, 1.0, 5.0),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare smoothing values on the same split. The evidence is computed once and shared by all values."""
    split = read_split(spark, data_dir, settings)
    variants = {float(alpha): ScoringVariant(alpha) for alpha in alphas}
    scored = score_variants(count_votes(split.train), split.test, "alpha", variants)
    metrics = compute_classification_metrics(
        scored, {"alpha": list(variants)}, auc_of="log_odds"
    )
    return metrics.select("alpha", "n_test", *METRICS, "auc")


def survey_cold_start_evaluation(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (5, 10, 20),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate cold-start surveys of several lengths by restricting user histories to the surveyed movies."""
    split = read_split(spark, data_dir, settings)
    most_rated = get_most_rated_movies(rater_counts(split.train), max(lengths))
    survey_movie_ids = [movie.movie_id for movie in sorted(most_rated.collect())]
    variants = {
        length: ScoringVariant(
            settings.smoothing, only_movies=survey_movie_ids[:length]
        )
        for length in lengths
    }
    scored = score_variants(
        count_votes(split.train), split.test, "survey_length", variants
    )
    metrics = compute_classification_metrics(scored, {"survey_length": list(variants)})
    return metrics.select("survey_length", "n_test", "n_no_evidence", *METRICS)


def leave_one_out_evaluation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict every rating from all others, with the target rating excluded from or included in the user's history.

    The gap between the two modes shows how much evaluating on training rows inflates the metrics.
    """
    ratings = materialize(
        get_supported_ratings(
            read_rating_data(spark, data_dir), settings, LABEL_COLUMNS
        )
    )
    variants = {
        "left_out": ScoringVariant(settings.smoothing, without_target=True),
        "seen": ScoringVariant(settings.smoothing),
    }
    scored = score_variants(count_votes(ratings), ratings, "mode", variants)
    metrics = compute_classification_metrics(
        scored, {"mode": list(variants)}, auc_of="log_odds"
    )
    return metrics.selectExpr("mode", "n_test AS n_rows", *METRICS, "auc")


def baseline_comparison(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the model with the always-like, per-movie majority and per-user majority baselines."""
    split = read_split(spark, data_dir, settings)
    scored = score_test_set(split, settings.smoothing).selectExpr(
        *LABEL_COLUMNS, "prediction AS bayes", "1 AS always_like"
    )
    model_names = ["bayes", "always_like", "movie_majority", "user_majority"]
    predictions = with_majority_votes(scored, split.train).unpivot(
        "liked", model_names, "model", "prediction"
    )
    return compute_classification_metrics(predictions, {"model": model_names}).select(
        "model", "n_test", *METRICS
    )


def support_filter_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    supports: Sequence[int] = (1, MIN_SUPPORT),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and evaluate once per support threshold, and publish the `metrics` and `roc_curve` of each run."""
    with scratch_scope(spark):
        known_ratings = get_known_ratings(
            read_rating_data(spark, data_dir), settings.like_threshold
        )
        known_ratings = materialize(known_ratings.select(*LABEL_COLUMNS))

        def evaluate_threshold(support: int) -> dict[str, DataFrame]:
            split = hash_split(
                filter_by_support(known_ratings, support, support),
                settings.test_fraction,
                settings.seed,
            )
            scored = materialize(score_test_set(split, settings.smoothing))
            metrics = compute_classification_metrics(scored, auc_of="log_odds")
            summary = metrics.selectExpr(
                f"{split.train.count()}L AS n_train", "n_test", *METRICS, "auc"
            )
            return {"metrics": summary, "roc_curve": compute_roc_curve(scored)}

        results_by_support = dict(
            zip(supports, map_concurrently(spark, evaluate_threshold, supports))
        )
        tables = {
            name: union_with_label(
                {
                    support: results[name]
                    for support, results in results_by_support.items()
                },
                "min_support",
            )
            for name in ("metrics", "roc_curve")
        }
        return publish(spark, output_dir, tables).table("metrics")


def cross_validation(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = N_FOLDS,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Run k-fold cross-validation over contiguous blocks of ratings. Fold 0 holds the mean across folds."""
    ratings = materialize(
        read_current_ratings(spark, data_dir).select("line_no", *LABEL_COLUMNS)
    )
    ratings_with_folds = materialize(
        with_folds(ratings, n_folds).select(*LABEL_COLUMNS, "fold")
    )
    fold_metrics = compute_classification_metrics(
        score_folds(ratings_with_folds, n_folds, smoothing),
        {"fold": range(1, n_folds + 1)},
    )
    mean_exprs = (F.avg(name).alias(name) for name in METRICS)
    return (
        fold_metrics.rollup("fold")
        .agg(F.sum("n_test").alias("n_test"), *mean_exprs)
        .fillna({"fold": 0})
    )


def user_holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = MIN_SUPPORT,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Evaluate on ten held-out ratings per active user, for each of the two standard per-user holdouts."""
    ratings = with_holdout_folds(
        read_current_ratings(spark, data_dir), STANDARD_HOLDOUTS, min_ratings
    )
    holdout_names = [holdout.name for holdout in STANDARD_HOLDOUTS]
    scored = score_folds(
        materialize(ratings.select(*LABEL_COLUMNS, "fold")),
        len(holdout_names),
        smoothing,
    )
    by_holdout = scored.withColumn(
        "holdout", F.element_at(F.lit(holdout_names), F.col("fold"))
    )
    metrics = compute_classification_metrics(
        by_holdout, {"holdout": holdout_names}, auc_of="log_odds"
    )
    return metrics.select("holdout", "n_test", *METRICS, "auc")


def temporal_holdout_evaluation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on older ratings and evaluate on the latest ones by month, to measure how quickly the model degrades."""
    split = read_temporal_split(spark, data_dir, settings)
    scored = score_test_set(split, settings.smoothing).withColumn(
        "rating_month", utc_month("rated_at")
    )
    return compute_classification_metrics(scored, ["rating_month"]).select(
        "rating_month", "n_test", "n_no_evidence", *METRICS
    )


def half_life_sweep(
    spark: SparkSession,
    data_dir: str,
    half_lives: Sequence[float] = (30.0, HALF_LIFE_DAYS, 36_500.0),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare time-decay half-lives on the latest ratings. A 100-year half-life effectively disables decay."""
    split = read_temporal_split(spark, data_dir, settings)

    def score_with_decay(half_life_days: float) -> DataFrame:
        votes = count_votes(
            with_decay_weights(split.train, half_life_days), weight="weight"
        )
        return score_pairs(votes, split.test, settings.smoothing)

    half_lives = [float(days) for days in half_lives]
    scored = union_with_label(
        dict(zip(half_lives, map_concurrently(spark, score_with_decay, half_lives))),
        "half_life_days",
    )
    metrics = compute_classification_metrics(
        scored, {"half_life_days": half_lives}, auc_of="log_odds"
    )
    return metrics.select("half_life_days", "n_test", *METRICS, "auc")


def hybrid_share_sweep(
    spark: SparkSession,
    data_dir: str,
    shares: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare weights for content similarity in the hybrid score. A score of at least 0.5 predicts a like."""
    split = read_split(spark, data_dir, settings)
    embeddings = normalize_embeddings(read_table(spark, data_dir, "movie_content"))
    profiles = build_content_profiles(split.train, embeddings)
    similarities = with_similarity(
        score_test_set(split, settings.smoothing),
        profiles,
        embeddings,
        spread_by="movie_id",
    )
    shares = [float(share) for share in shares]
    scored = (
        similarities.withColumn("content_share", F.explode(F.lit(shares)))
        .withColumn("hybrid", hybrid_score("content_share"))
        .withColumn("prediction", F.expr("IF(hybrid >= 0.5, 1, 0)"))
    )
    metrics = compute_classification_metrics(
        scored, {"content_share": shares}, auc_of="hybrid"
    )
    return metrics.select("content_share", "n_test", *METRICS, "auc")
