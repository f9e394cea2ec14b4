"""Learned models outperform their baselines on the test set and can be reloaded."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tastevote.operators import classifiers
from tastevote.operators.factorization import FactorSettings, fit_als
from tastevote.plans import rivals
from tastevote.plans.sql import statement
from tastevote.sources.learned import read_classifier, read_factors
from tastevote.sources.store import open_snapshot
from tests.comparison import fetch_sql_rows
from tests.helpers import make_labelled_ratings, pairs, random_ratings, collect_tuples


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def side(data_dir, split_name, columns):
    return sorted(
        fetch_sql_rows(
            data_dir,
            f"WITH {statement('shared/split')} SELECT {columns} FROM {split_name}",
        )
    )


def auc(predictions):
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="liked", numBins=0
    )
    return evaluator.evaluate(predictions)


def test_als_beats_movie_mean_baseline_and_reloads(spark, data_dir, tmp_path):
    predictions = rivals.factorization_predictions(spark, data_dir, str(tmp_path))
    rows = collect_tuples(predictions)
    snapshot = open_snapshot(spark, str(tmp_path))
    assert [row[:3] for row in rows] == side(
        data_dir, "test", "user_id, movie_id, rating"
    )
    means = dict(side(data_dir, "train GROUP BY movie_id", "movie_id, avg(rating)"))
    errors = np.array(
        [
            (predicted - rating, means[movie] - rating)
            for _, movie, rating, predicted in rows
        ]
    )
    rmse, baseline = np.sqrt((errors**2).mean(axis=0))
    assert rmse <= 0.92 * baseline and all(1 <= row[3] <= 5 for row in rows)
    assert tuple(snapshot.table("metrics").first()) == pytest.approx((rmse, baseline))
    assert (
        collect_tuples(
            read_factors(snapshot).predict(predictions.drop("predicted_rating"))
        )
        == rows
    )


def test_als_handles_64_bit_ids_and_cold_start(spark):
    ratings = [
        (2**62 + user, -(2**62) - movie, 5 if (user + movie) % 2 else 1)
        for user in range(120)
        for movie in range(8)
    ]
    factors = fit_als(make_labelled_ratings(spark, ratings[1:]), FactorSettings(rank=2))
    query_pairs = [
        ratings[0][:2],
        ratings[1][:2],
        (7, ratings[0][1]),
        (ratings[0][0], 7),
    ]
    predicted = {
        row[:2]: row[2]
        for row in collect_tuples(factors.predict(pairs(spark, query_pairs)))
    }
    assert [predicted[pair] for pair in query_pairs] == pytest.approx(
        [1, 5, 3, 3], abs=0.3
    )


def test_als_is_independent_of_batch_size_and_broadcasting(spark, set_conf):
    ratings = make_labelled_ratings(spark, random_ratings(1))
    settings = FactorSettings(rank=3, iterations=2)
    baseline = fit_als(ratings, settings)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    set_conf("spark.tastevote.maxBroadcastRows", -1)
    batched = fit_als(ratings, settings)
    first, second = (
        [row[-1] for row in collect_tuples(factors.predict(ratings))]
        for factors in (baseline, batched)
    )
    assert first == pytest.approx(second, abs=1e-9)


def test_als_recommendations_are_diverse_and_relevant(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    seen = set(side(data_dir, "train", "user_id, movie_id"))
    test_labels = {
        row[:2]: row[2] for row in side(data_dir, "test", "user_id, movie_id, liked")
    }
    recs_by_user = defaultdict(list)
    for user, rank, movie, score in collect_tuples(
        rivals.factorization_recommendations(spark, data_dir)
    ):
        recs_by_user[user].append((-score, movie))
        assert rank == len(recs_by_user[user]) and (user, movie) not in seen
    assert recs_by_user.keys() == {user for user, _ in seen}
    assert all(
        len(entries) == 10 and entries == sorted(set(entries))
        for entries in recs_by_user.values()
    )
    recommended_pairs = [
        (user, movie) for user, entries in recs_by_user.items() for _, movie in entries
    ]
    assert max(Counter(movie for _, movie in recommended_pairs).values()) <= 0.8 * len(
        recs_by_user
    )
    outcomes = [test_labels[pair] for pair in recommended_pairs if pair in test_labels]
    assert (
        len(outcomes) >= 50
        and np.mean(outcomes) >= np.mean(list(test_labels.values())) + 0.15
    )


def test_neural_network_beats_like_rate_baseline_and_reloads(spark, data_dir, tmp_path):
    predictions = rivals.neural_like_predictions(spark, data_dir, str(tmp_path))
    rows = collect_tuples(predictions)
    snapshot = open_snapshot(spark, str(tmp_path))
    assert [row[:3] for row in rows] == side(
        data_dir, "test", "user_id, movie_id, liked"
    )
    auc_by_model = dict(collect_tuples(snapshot.table("metrics"), "model", "auc"))
    assert auc_by_model["neural"] == pytest.approx(auc(predictions), abs=1e-5)
    assert auc_by_model["neural"] >= auc_by_model["movie_like_share"] + 0.03
    features = classifiers.with_factor_features(
        predictions.drop("probability"), read_factors(snapshot)
    )
    assert collect_tuples(read_classifier(snapshot).predict(features)) == rows


def test_side_feature_model_beats_random_baseline(spark, data_root):
    predictions = rivals.side_feature_predictions(spark, f"{data_root}/sf0.1")
    assert collect_tuples(predictions.drop("probability")) == side(
        f"{data_root}/sf0.1", "test", "user_id, movie_id, liked"
    )
    assert auc(predictions) >= 0.54


@pytest.mark.parametrize(
    "job", [rivals.side_feature_predictions, rivals.neural_like_predictions]
)
def test_rows_with_dirty_fields_are_not_dropped(spark, awkward_dir, job):
    rows = collect_tuples(job(spark, awkward_dir))
    assert [row[:3] for row in rows] == side(
        awkward_dir, "test", "user_id, movie_id, liked"
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_tuned_als_is_at_least_as_accurate_as_bayes(spark, data_dir, tmp_path):
    rows = collect_tuples(rivals.model_comparison(spark, data_dir, str(tmp_path)))
    holdout_sql = statement("holdout_predictions")
    expected_bayes = fetch_sql_rows(
        data_dir, f"SELECT user_id, movie_id, liked, prediction FROM ({holdout_sql})"
    )
    assert [row[:4] for row in rows] == sorted(expected_bayes)
    liked, bayes_preds, als_preds = np.array(rows)[:, 2:].T
    accuracy = {
        "bayes": (bayes_preds == liked).mean(),
        "factors": (als_preds == liked).mean(),
    }
    assert accuracy["factors"] >= accuracy["bayes"]
    metrics = open_snapshot(spark, str(tmp_path)).table("metrics")
    assert dict(collect_tuples(metrics, "model", "accuracy")) == pytest.approx(accuracy)
