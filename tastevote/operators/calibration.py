"""Calibrate scores into like probabilities with isotonic regression.

The scorer treats the movies in a history as independent evidence, so its raw probabilities are highly overconfident.
The calibration curve is the non-decreasing function of the score that minimizes squared error on held-out labels. It
consists of *steps*: score ranges with a constant probability, connected by linear interpolation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.scores import probability
from tastevote.operators.frames import (
    aggregate,
    join_skewed_lookup,
    get_shuffle_partitions,
)
from tastevote.workspace import materialize

_STEP_SCHEMA = "low DOUBLE, high DOUBLE, n BIGINT, n_liked BIGINT"
_STEP_TYPE = pa.struct(
    {"low": pa.float64(), "high": pa.float64(), "n": pa.int64(), "n_liked": pa.int64()}
)
_TREE_WIDTH = 64
_MAX_PIECES = 1 << 12

Step = tuple[float, float, int, int]


def fit_calibration(scored_df: DataFrame, score: str = "log_odds") -> DataFrame:
    """Fit `liked` against `score` and return the steps: score range `low` to `high`, row count `n` and `n_liked`.

    Rows are weighted equally and tied scores get the same value. Adjacent violators can be pooled in any order, so
    range partitions are pooled in parallel and then merged in a tree reduction. Steps have distinct like rates, and
    n rows can form only about n^(2/3) of those, so the output of each level is small.
    """
    steps = aggregate(
        scored_df.dropna(subset=[score, "liked"]),
        [score],
        n="count(*)",
        n_liked="sum(liked)",
    )
    steps = materialize(
        steps.selectExpr(
            f"double({score}) AS low", f"double({score}) AS high", "n", "n_liked"
        )
    )
    n_partitions = get_shuffle_partitions(scored_df)
    while True:
        sorted_steps = steps.repartitionByRange(
            n_partitions, "low"
        ).sortWithinPartitions("low")
        steps = materialize(sorted_steps.mapInArrow(_pool_partition, _STEP_SCHEMA))
        if n_partitions == 1:
            return steps
        n_partitions = math.ceil(n_partitions / _TREE_WIDTH)


def pool_adjacent_violators(steps: Iterable[Step]) -> list[Step]:
    """Merge adjacent steps until their like rates strictly increase. `steps` must be sorted by ascending score."""
    pooled: list[Step] = []
    for low, high, n, n_liked in steps:
        while pooled and pooled[-1][3] * n >= n_liked * pooled[-1][2]:
            low, _, prev_n, prev_n_liked = pooled.pop()
            n, n_liked = n + prev_n, n_liked + prev_n_liked
        pooled.append((low, high, n, n_liked))
    return pooled


def with_calibrated_probability(
    scored_df: DataFrame, steps: DataFrame, score: str = "log_odds"
) -> DataFrame:
    """Add `calibrated_probability` to rows with a `user_id` and a `score`.

    The value is constant outside the fitted range, 0.5 if there are no steps, and null for a null score. Scores are
    split into a bounded number of buckets, so each row is joined only to the few steps in its bucket.
    """
    n_steps = steps.count()
    segments = _build_interpolation_segments(steps).selectExpr(
        "*", f"int((number - 1) DIV {n_steps // _MAX_PIECES + 1}) AS _piece"
    )
    buckets = materialize(
        aggregate(segments, ["_piece"], _steps="sort_array(collect_list(step))")
    )
    boundaries = sorted(
        low
        for (low,) in buckets.filter("_piece > 0").selectExpr("_steps[0].low").collect()
    )
    # Add an extra upper split because Bucketizer requires at least two buckets.
    splits = [-math.inf, *boundaries, math.nextafter(math.inf, 0), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=score, outputCol="_piece", handleInvalid="keep"
    ).transform(scored_df)
    bucketed_df = bucketed_df.withColumn(
        "_piece", F.least("_piece", F.lit(len(boundaries))).cast("int")
    )

    step_sql = f"coalesce(try_element_at(filter(_steps, step -> step.low <= {score}), -1), _steps[0]) AS _step"
    interpolation_sql = f"_step.share + _step.slope * greatest(least({score}, _step.end) - _step.high, 0)"
    probability_sql = f"IF({score} IS NULL, NULL, coalesce({interpolation_sql}, 0.5D)) AS calibrated_probability"
    joined_df = join_skewed_lookup(bucketed_df, buckets, "_piece", "user_id", n_steps)
    return joined_df.selectExpr("*", step_sql).selectExpr(
        *scored_df.drop("calibrated_probability").columns, probability_sql
    )


def min_score_for_probability(steps: DataFrame, min_probability: float) -> float:
    """Return the lowest score calibrated to at least `min_probability`: -inf if all scores are, inf if none is."""
    crossing_sql = (
        f"step.high + try_divide({min_probability}D - step.share, step.slope)"
    )
    threshold_sql = f"IF(step.share >= {min_probability}D, IF(number = 1, double('-inf'), step.low), {crossing_sql})"
    scores = _build_interpolation_segments(steps).selectExpr(
        f"{threshold_sql} AS score", "step.end"
    )
    min_score, n_steps = scores.selectExpr(
        "min(score) FILTER (WHERE score <= end)", "count(*)"
    ).first()
    if n_steps == 0:
        return -math.inf if min_probability <= 0.5 else math.inf
    return math.inf if min_score is None else min_score


def brier_scores(calibrated_df: DataFrame) -> DataFrame:
    """Return the row count `n_test` and the raw and calibrated Brier scores, `brier_before` and `brier_after`."""
    metrics = {
        "brier_before": "avg(pow(raw - liked, 2))",
        "brier_after": "avg(pow(calibrated_probability - liked, 2))",
    }
    return aggregate(
        calibrated_df.withColumn("raw", probability()), [], n_test="count(*)", **metrics
    )


def _build_interpolation_segments(steps: DataFrame) -> DataFrame:
    """Return each `step` with its row `number` and the `slope` to the next step, which starts at `end`."""
    window_sql = "OVER (ORDER BY low)"
    lead_exprs = (
        f"lead({name}) {window_sql} AS next_{name}" for name in ("low", "share")
    )
    segments = steps.selectExpr(
        "*", "n_liked / n AS share", f"row_number() {window_sql} AS number"
    )
    segments = segments.selectExpr("*", *lead_exprs)
    slope = "coalesce((next_share - share) / (next_low - high), 0) AS slope"
    return segments.selectExpr(
        "number",
        f"struct(low, high, share, {slope}, coalesce(next_low, high) AS end) AS step",
    )


def _pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = (step for batch in batches for step in zip(*batch.to_pydict().values()))
    yield pa.RecordBatch.from_struct_array(
        pa.array(pool_adjacent_violators(steps), _STEP_TYPE)
    )
