"""Test that calibration matches isotonic regression, improves the Brier score, and needs only the saved model."""

import math
import random
from itertools import groupby, pairwise
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastevote.operators import calibration
from tastevote.operators.calibration import (
    fit_calibration,
    min_score_for_probability,
    pool_adjacent_violators,
    with_calibrated_probability,
)
from tastevote.plans.calibrating import (
    calibrate_model,
    calibrate_saved_model,
    predict_calibrated,
    serve_calibrated,
)
from tastevote.plans.serving import serve_logins
from tastevote.plans.sql import statement
from tastevote.plans.training import fit_model
from tastevote.sources.models import ModelError
from tastevote.sources.store import open_snapshot
from tests.comparison import fetch_sql_rows
from tests.helpers import frame, collect_tuples

SCORED_SCHEMA = "user_id BIGINT, log_odds DOUBLE, liked INT"
INNER_SCORES_SQL = f"""
    WITH dataset AS (WITH {statement("shared/split")} SELECT user_id, movie_id, liked FROM train)
    FROM (WITH {statement("shared/sides")}, {statement("shared/served")} SELECT log_odds, liked FROM scored)
"""


def reference_isotonic_fit(examples):
    """Return a calibration function fitted by pooling adjacent violators one pair at a time."""
    pools = [
        list(group)
        for _, group in groupby(sorted(examples), lambda example: example[0])
    ]

    def positive_rate(pool):
        return fmean(liked for _, liked in pool)

    i = 0
    while i + 1 < len(pools):
        if positive_rate(pools[i]) > positive_rate(pools[i + 1]):
            pools[i : i + 2], i = [pools[i] + pools[i + 1]], max(i - 1, 0)
        else:
            i += 1
    knots = {
        score: rate
        for pool in pools
        for rate in [positive_rate(pool)]
        for score, _ in pool
    }
    return lambda scores: np.interp(scores, list(knots), list(knots.values()))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), min_size=1, max_size=14))
def test_pool_adjacent_violators_matches_minimax_solution(labels):
    steps = pool_adjacent_violators((i, i, 1, liked) for i, liked in enumerate(labels))
    assert [n_liked / n for _, _, n, n_liked in steps for _ in range(n)] == [
        max(
            min(fmean(labels[first : last + 1]) for last in range(i, len(labels)))
            for first in range(i + 1)
        )
        for i in range(len(labels))
    ]


def test_multilevel_distributed_fit_matches_reference(spark, set_conf, monkeypatch):
    set_conf("spark.tastevote.maxBroadcastRows", -1)
    monkeypatch.setattr(calibration, "_TREE_WIDTH", 3)
    monkeypatch.setattr(calibration, "_MAX_PIECES", 4)
    rng = random.Random(1)
    scores = [0.0] * 1000 + [round(rng.gauss(0, 9), 1) for _ in range(2000)]
    examples = [(score, int(rng.gauss(score, 12) > 0)) for score in scores]
    steps = fit_calibration(
        frame(
            spark,
            [(1, *example) for example in [*examples, (None, 1), (2.0, None)]],
            SCORED_SCHEMA,
        )
    )
    test_scores = [-1e9, 1e9, *scores[990:1200], *np.linspace(-40, 40, 999).tolist()]
    test_df = frame(
        spark,
        [(user_id, score, 0) for user_id, score in enumerate([*test_scores, None])],
        SCORED_SCHEMA,
    )
    *actual, null_result = (
        row[-1] for row in collect_tuples(with_calibrated_probability(test_df, steps))
    )
    curve = reference_isotonic_fit(examples)
    assert (
        steps.count() > 12
        and actual == pytest.approx(curve(test_scores), abs=1e-12)
        and null_result is None
    )
    for target_probability in (0.3, 0.53, 0.9):
        min_score = min_score_for_probability(steps, target_probability)
        assert curve(min_score - 1e-6) < target_probability <= curve(min_score + 1e-9)


def test_probability_defaults_to_one_half_without_examples(spark):
    steps = fit_calibration(frame(spark, [], SCORED_SCHEMA))
    assert collect_tuples(
        with_calibrated_probability(frame(spark, [(1, 7.0, 0)], SCORED_SCHEMA), steps)
    ) == [(1, 7.0, 0, 0.5)]
    assert (
        min_score_for_probability(steps, 0.5),
        min_score_for_probability(steps, 0.53),
    ) == (-math.inf, math.inf)
    flat_steps = fit_calibration(
        frame(spark, [(1, 1.0, 1), (1, 2.0, 0)], SCORED_SCHEMA)
    )
    assert (
        min_score_for_probability(flat_steps, 0.5),
        min_score_for_probability(flat_steps, 0.53),
    ) == (-math.inf, math.inf)


def test_holdout_calibration_uses_inner_split_and_improves_brier_score(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    rows = collect_tuples(
        calibrate_model(spark, data_dir, str(tmp_path / "model"), str(tmp_path / "out"))
    )
    *keys, scores, calibrated = zip(*rows)
    *expected_keys, _, expected_scores, _, _ = zip(
        *sorted(fetch_sql_rows(data_dir, statement("holdout_predictions")))
    )
    assert keys == expected_keys and scores == pytest.approx(
        expected_scores, abs=1.5e-9
    )
    assert calibrated == pytest.approx(
        reference_isotonic_fit(fetch_sql_rows(data_dir, INNER_SCORES_SQL))(scores),
        abs=1e-9,
    )
    brier = open_snapshot(spark, str(tmp_path / "out")).table("brier_scores").first()
    assert (
        brier.brier_before
        > brier.brier_after
        == pytest.approx(np.mean(np.subtract(calibrated, keys[2]) ** 2))
    )


def test_calibrates_and_serves_from_saved_model(spark, awkward_dir):
    model_dir = fit_model(spark, awkward_dir)
    curve = reference_isotonic_fit(fetch_sql_rows(awkward_dir, INNER_SCORES_SQL))
    requests, logins = (
        f"{awkward_dir}/{name}_requests.parquet" for name in ("score", "login")
    )
    with pytest.raises(ModelError, match="not calibrated"):
        predict_calibrated(spark, model_dir, requests)
    probabilities = [
        row.calibrated_probability
        for row in calibrate_saved_model(spark, model_dir).collect()
    ]
    assert all(lower < higher for lower, higher in pairwise(probabilities))
    *_, scores, _, calibrated = zip(
        *collect_tuples(predict_calibrated(spark, model_dir, requests))
    )
    assert calibrated == pytest.approx(curve(scores), abs=1e-9)

    columns = ["user_id", "rank", "movie_id"]
    threshold = fmean(probabilities[-2:])
    unfiltered_df = serve_calibrated(spark, model_dir, logins, min_probability=0.0)
    assert collect_tuples(unfiltered_df, *columns) == collect_tuples(
        serve_logins(spark, model_dir, logins, min_probability=0.0), *columns
    )
    filtered_df = serve_calibrated(spark, model_dir, logins, min_probability=threshold)
    assert (
        collect_tuples(filtered_df)
        == collect_tuples(unfiltered_df.filter(f"probability >= {threshold}D"))
        != collect_tuples(unfiltered_df)
    )
