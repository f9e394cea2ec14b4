"""Evaluation metrics for predictions and top-N recommendations. The positive class is `liked`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.scores import probability, safe_divide, round_score
from tastevote.operators.dataset import PAIR_KEYS
from tastevote.operators.frames import aggregate, fill_missing_groups
from tastevote.operators.ordering import (
    RANGE_BUCKET_COLUMN,
    with_running_sums,
    with_range_buckets,
)
from tastevote.workspace import materialize

METRICS = ["accuracy", "precision", "recall", "f1"]

CONFUSION_COUNT_EXPRS = {
    "tp": "count_if(liked = 1 AND prediction = 1)",
    "fp": "count_if(liked = 0 AND prediction = 1)",
    "fn": "count_if(liked = 1 AND prediction = 0)",
    "tn": "count_if(liked = 0 AND prediction = 0)",
}


def compute_classification_metrics(
    predictions: DataFrame,
    by: Sequence[str] | Mapping[str, Sequence] = (),
    auc_of: str | None = None,
) -> DataFrame:
    """Compute `n_test`, the confusion counts and `METRICS` from the `liked` and `prediction` columns.

    `by` names the grouping columns; as a mapping it also lists the values that get a row even without data.
    `auc_of` names a score column and adds its exact `auc`, which is null unless both classes are present.
    If the input has an `n_evidence` column, the result also includes `n_no_evidence`.
    """
    keys = list(by)
    count_exprs = dict(CONFUSION_COUNT_EXPRS)
    if "n_evidence" in predictions.columns:
        count_exprs["n_no_evidence"] = "count_if(n_evidence = 0)"
    if auc_of is None:
        totals = aggregate(predictions, keys, **count_exprs)
    else:
        score_counts = _count_by_score(predictions, auc_of, keys, count_exprs)
        totals = aggregate(
            with_running_sums(
                score_counts, "threshold DESC", {"liked_so_far": "tp + fn"}, keys
            ),
            keys,
            **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
            pairs_in_order="sum((fp + tn) * (liked_so_far - (tp + fn) / 2))",
        )
    if isinstance(by, Mapping):
        totals = fill_missing_groups(totals, **by)
    auc_columns = (
        {
            "auc": F.expr(
                "try_divide(pairs_in_order, CAST(tp + fn AS DOUBLE) * (fp + tn))"
            )
        }
        if auc_of
        else {}
    )
    return with_metrics(totals).withColumns(auc_columns).drop("pairs_in_order")


def with_metrics(totals: DataFrame) -> DataFrame:
    """Add `n_test` and `METRICS` to rows that have the counts in `CONFUSION_COUNT_EXPRS`."""
    metric_columns = {
        "n_test": F.expr("tp + fp + fn + tn"),
        "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
        "precision": safe_divide("tp", "tp + fp"),
        "recall": safe_divide("tp", "tp + fn"),
        "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    }
    return totals.withColumns(metric_columns)


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return all four cells of the confusion matrix, as `actual`, `predicted` and `n`."""
    outcomes = predictions.selectExpr("liked AS actual", "prediction AS predicted")
    cells = aggregate(outcomes, ["actual", "predicted"], n="count(*)")
    return fill_missing_groups(cells, actual=(0, 1), predicted=(0, 1))


def compute_roc_curve(predictions: DataFrame, score: str = "log_odds") -> DataFrame:
    """Compute the ROC curve: the origin, then one point per distinct score in descending order.

    An intermediate point is dropped if its incoming and outgoing steps are identical.
    """
    label_count_exprs = {
        "n_liked": "count_if(liked = 1)",
        "n_disliked": "count_if(liked = 0)",
    }
    steps = _count_by_score(predictions, score, [], label_count_exprs).selectExpr(
        "*", "struct(n_liked, n_disliked) AS step"
    )
    n_positives, n_negatives = steps.selectExpr(
        *(f"coalesce(sum({name}), 0)" for name in label_count_exprs)
    ).first()

    next_bucket_steps = aggregate(
        steps, [RANGE_BUCKET_COLUMN], step="max_by(step, threshold)"
    ).selectExpr(
        RANGE_BUCKET_COLUMN,
        f"lead(step) OVER (ORDER BY {RANGE_BUCKET_COLUMN}) AS step_after_slice",
    )
    next_step_expr = f"coalesce(lead(step) OVER (PARTITION BY {RANGE_BUCKET_COLUMN} ORDER BY threshold DESC), step_after_slice)"
    corner_points = materialize(
        with_running_sums(
            steps, "threshold DESC", {"tp": "n_liked", "fp": "n_disliked"}
        )
        .join(next_bucket_steps, RANGE_BUCKET_COLUMN)
        .selectExpr(
            "*",
            f"{next_step_expr} AS next_step",
            "tp + fp = n_liked + n_disliked AS is_first",
        )
        .filter("is_first OR next_step IS DISTINCT FROM step")
        .select(RANGE_BUCKET_COLUMN, "threshold", "tp", "fp")
    )
    origin = predictions.sparkSession.sql(
        "SELECT 0L AS point, CAST(NULL AS DOUBLE) AS threshold, 0L AS tp, 0L AS fp"
    )
    points = origin.unionByName(
        with_running_sums(corner_points, "threshold DESC", {"point": "1"}).drop(
            RANGE_BUCKET_COLUMN
        )
    )
    return points.selectExpr(
        "*",
        f"try_divide(tp, {n_positives}) AS tpr",
        f"try_divide(fp, {n_negatives}) AS fpr",
    )


def compute_precision_by_confidence(
    predictions: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute precision and recall at each probability threshold, reported as `min_probability`."""
    thresholds = [float(threshold) for threshold in thresholds]
    exploded_df = predictions.select(
        "liked",
        probability().alias("p"),
        F.explode(F.lit(thresholds)).alias("min_probability"),
    )
    counts = aggregate(
        exploded_df,
        ["min_probability"],
        n_selected="count_if(p >= min_probability)",
        n_liked="count_if(p >= min_probability AND liked = 1)",
        all_liked="sum(liked)",
    )
    metric_columns = {
        "precision": safe_divide("n_liked", "n_selected"),
        "recall": safe_divide("n_liked", "all_liked"),
    }
    return (
        fill_missing_groups(counts, min_probability=thresholds)
        .withColumns(metric_columns)
        .drop("all_liked")
    )


def calibration(predictions: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Compute the predicted and observed like rates and the Brier score per equal-width `probability` bucket."""
    bucket_expr = f"CAST(least(floor({n_buckets:d} * probability), {n_buckets - 1}) AS INT) AS bucket"
    return aggregate(
        predictions.selectExpr("liked", "probability", bucket_expr),
        ["bucket"],
        n="count(*)",
        mean_probability="avg(probability)",
        liked_share="avg(liked)",
        brier="avg(pow(probability - liked, 2))",
    )


def compute_ranking_metrics(
    recommendations: DataFrame, test: DataFrame, k: int
) -> DataFrame:
    """Compute precision, recall and NDCG of the top-`k` recommendations for each user who liked a held-out movie."""
    relevant = test.filter("liked = 1").join(recommendations, PAIR_KEYS, "left")
    user_stats = aggregate(
        relevant,
        ["user_id"],
        n_relevant="count(*)",
        hits="count(rank)",
        gain="sum(1 / log2(rank + 1))",
    )
    ideal_dcg = f"aggregate(sequence(1, least({k:d}, n_relevant)), 0D, (sum, r) -> sum + 1 / log2(r + 1))"
    return user_stats.selectExpr(
        "user_id",
        "n_relevant",
        "hits",
        f"hits / {k:d} AS precision",
        "hits / n_relevant AS recall",
        f"coalesce(gain, 0D) / {ideal_dcg} AS ndcg",
    )


def compute_movie_exposure(recommendations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute how often and at what rank each rated movie is recommended, along with its number of raters."""
    exposure = aggregate(
        recommendations,
        ["movie_id"],
        n_lists="count(*)",
        n_first="count_if(rank = 1)",
        mean_rank="avg(rank)",
    )
    rater_counts = aggregate(ratings, ["movie_id"], n_raters="count(*)")
    return rater_counts.join(exposure, "movie_id", "left").fillna(
        0, ["n_lists", "n_first"]
    )


def _count_by_score(
    predictions: DataFrame,
    score: str,
    keys: Sequence[str],
    count_exprs: Mapping[str, str],
) -> DataFrame:
    """Aggregate counts per distinct score. Ties collapse into one row before any sort, so they cause no skew."""
    score_counts = aggregate(
        predictions.withColumn("threshold", round_score(score)),
        [*keys, "threshold"],
        **count_exprs,
    )
    return with_range_buckets(materialize(score_counts), "-threshold")
