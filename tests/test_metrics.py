import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tastevote.operators.metrics import (
    compute_classification_metrics,
    compute_confusion_matrix,
    compute_ranking_metrics,
    compute_roc_curve,
)
from tests.helpers import frame, collect_tuples

SCHEMA = "liked INT, log_odds DOUBLE, prediction INT"
EXAMPLE = [
    (1, 0.9, 1),
    (1, 0.8, 1),
    (0, 0.7, 1),
    (1, 0.5, 1),
    (0, 0.5, 0),
    (1, 0.5, 0),
    (0, 0.2, 0),
    (1, 0.1, 0),
]


def test_classification_metrics_match_worked_example(spark):
    metrics = (
        compute_classification_metrics(frame(spark, EXAMPLE, SCHEMA), auc_of="log_odds")
        .first()
        .asDict()
    )
    expected_counts = {"tp": 3, "fp": 1, "fn": 2, "tn": 2, "n_test": 8}
    expected_scores = {
        "accuracy": 0.625,
        "precision": 0.75,
        "recall": 0.6,
        "f1": 2 / 3,
        "auc": 0.6,
    }
    assert metrics == pytest.approx(expected_counts | expected_scores)


def test_all_negative_labels_give_zero_metrics_and_null_auc(spark):
    scored = frame(spark, [(0, 0.3, 0), (0, 0.4, 0)], SCHEMA)
    metrics = compute_classification_metrics(scored, auc_of="log_odds")
    assert collect_tuples(metrics, "accuracy", "precision", "recall", "f1", "auc") == [
        (1, 0, 0, 0, None)
    ]
    assert collect_tuples(compute_confusion_matrix(scored)) == [
        (0, 0, 2),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
    ]
    assert collect_tuples(compute_roc_curve(scored), "tpr", "fpr") == [
        (None, 0),
        (None, 0.5),
        (None, 1),
    ]


def test_roc_matches_worked_example(spark):
    points = collect_tuples(
        compute_roc_curve(frame(spark, EXAMPLE, SCHEMA)), "point", "fpr", "tpr"
    )
    expected_rates = [
        (0, 0),
        (0, 0.2),
        (0, 0.4),
        (1 / 3, 0.4),
        (2 / 3, 0.8),
        (1, 0.8),
        (1, 1),
    ]
    assert points == [(point, *rates) for point, rates in enumerate(expected_rates)]


@pytest.mark.parametrize(
    "n_liked", [3, 500], ids=["a slice per score", "many scores per slice"]
)
def test_roc_drops_only_intermediate_points_between_equal_steps(spark, n_liked):
    scored = frame(
        spark, [(int(score > 0), score / 10, 1) for score in range(n_liked + 1)], SCHEMA
    )
    assert collect_tuples(compute_roc_curve(scored), "point", "tp", "fp") == [
        (0, 0, 0),
        (1, 1, 0),
        (2, n_liked, 0),
        (3, n_liked, 1),
    ]


def test_auc_matches_mllib_unbinned_auc(spark):
    rng = random.Random(1)
    rows = [
        (liked, round(rng.gauss(liked, 2), rng.choice([0, 5])), 1)
        for liked in rng.choices([0, 1], k=3000)
    ]
    scored = frame(spark, [(liked, score + 0.0, 1) for liked, score, _ in rows], SCHEMA)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="log_odds", labelCol="liked", numBins=0
    )
    assert compute_classification_metrics(
        scored, auc_of="log_odds"
    ).first().auc == pytest.approx(evaluator.evaluate(scored))


def test_ranking_metrics_include_users_without_recommendations(spark):
    recs = frame(
        spark,
        [(1, 10, 1), (1, 20, 2), (1, 30, 3)],
        "user_id BIGINT, movie_id BIGINT, rank INT",
    )
    test = frame(
        spark,
        [(1, 10, 0), (1, 30, 1), (2, 10, 1), (3, 10, 0)],
        "user_id BIGINT, movie_id BIGINT, liked INT",
    )
    assert collect_tuples(compute_ranking_metrics(recs, test, 10)) == [
        (1, 1, 1, 0.1, 1.0, 0.5),
        (2, 1, 0, 0.0, 0.0, 0.0),
    ]
