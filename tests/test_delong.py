"""Paired AUC differences match the reference DeLong formula over all positive/negative pairs."""

import numpy as np
import pytest

from tastevote.operators.delong import compare_aucs
from tests.helpers import frame


def run_auc_comparison(spark, rows):
    return tuple(
        compare_aucs(
            frame(spark, rows, "liked INT, one DOUBLE, other DOUBLE"), "one", "other"
        ).first()
    )


@pytest.mark.parametrize("max_broadcast_rows", [-1, 1000])
def test_confidence_interval_matches_pairwise_reference(
    spark, set_conf, max_broadcast_rows
):
    set_conf("spark.tastevote.maxBroadcastRows", max_broadcast_rows)
    rng = np.random.default_rng(1)
    liked = rng.random(600) < 0.6
    scores_a = rng.normal(liked, 1).round(1) * (rng.random(600) < 0.67)
    scores_b = rng.normal(scores_a, 0.8).round(2)
    wins = np.array(
        [
            (1 + np.sign(scores[liked, None] - scores[~liked])) / 2
            for scores in (scores_a, scores_b)
        ]
    )
    covariance = (
        np.cov(wins.mean(axis=2)) / liked.sum()
        + np.cov(wins.mean(axis=1)) / (~liked).sum()
    )
    aucs = wins.mean(axis=(1, 2))
    std_error = np.sqrt(np.array([1, -1]) @ covariance @ np.array([1, -1]))
    auc_diff = aucs[0] - aucs[1]
    rows = [
        *zip(liked.astype(int).tolist(), scores_a.tolist(), scores_b.tolist()),
        (1, None, 0.0),
        (None, 0.0, 0.0),
    ]
    expected = (
        600,
        *aucs,
        auc_diff,
        std_error,
        auc_diff - 1.96 * std_error,
        auc_diff + 1.96 * std_error,
    )
    assert run_auc_comparison(spark, rows) == pytest.approx(expected, rel=1e-12)


def test_identical_rankings_have_zero_auc_difference(spark):
    rows = [(key % 3 % 2, float(key // 2), float(key // 2) ** 3) for key in range(30)]
    assert run_auc_comparison(spark, rows)[3:] == (0, 0, 0, 0)


def test_returns_nulls_for_too_few_rows(spark):
    assert run_auc_comparison(spark, [(1, 1.0, 2.0), (1, 2.0, 1.0)]) == (2, *[None] * 6)
    assert run_auc_comparison(spark, [(1, 1.0, 0.0), (1, 2.0, 1.0), (0, 0.0, 0.0)]) == (
        3,
        1,
        0.75,
        0.25,
        None,
        None,
        None,
    )
