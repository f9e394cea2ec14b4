"""Compare two scorers' AUCs on the same rows with the DeLong test (DeLong, DeLong and Clarke-Pearson, 1988).

A row's *placement value* is the fraction of the opposite class that a scorer ranks correctly against it, with ties
counting as half. The AUC is the mean placement value, and its sampling variance follows from their variance. Placement
values are computed from midranks (Sun and Xu, 2014), using cumulative sums over the distinct scores. This avoids a
cross join of liked and disliked rows and handles any number of ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastevote.operators.frames import aggregate, join_skewed_lookup
from tastevote.operators.ordering import with_running_sums, with_range_buckets
from tastevote.workspace import map_concurrently, materialize

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def compare_aucs(
    scored_df: DataFrame, first_col: str, second_col: str, z: float = Z_95
) -> DataFrame:
    """Return one row with `n_test`, `auc_first` and `auc_second`, ignoring rows that lack `liked` or either score.

    The row also has the AUC `difference`, its paired `std_error`, and the confidence interval `ci_low` to `ci_high`
    (`z` standard errors on each side). The AUCs are null unless both classes are present, and the standard error is
    null unless each class has at least two rows.
    """
    valid_df = scored_df.selectExpr(
        "liked", f"{first_col} AS first", f"{second_col} AS second"
    ).dropna()
    counts_df = materialize(
        aggregate(valid_df, ["liked", "first", "second"], n="count(*)")
    )
    class_sizes = {0: 0, 1: 0} | dict(
        aggregate(counts_df, ["liked"], n="sum(n)").collect()
    )
    lookups = map_concurrently(
        valid_df.sparkSession,
        lambda score_col: _compute_placements(counts_df, score_col),
        ["first", "second"],
    )
    for lookup, score_col, salt_col in zip(
        lookups, ["first", "second"], ["second", "first"]
    ):
        counts_df = join_skewed_lookup(
            counts_df, lookup, score_col, salt_col, lookup.count()
        )

    # Win counts are doubled to keep them integers, so identical scorers differ by exactly 0.
    placement_sql = f"try_divide({{}}, 2 * IF(liked = 1, {class_sizes[0]}L, {class_sizes[1]}L))".format
    placements_df = materialize(
        counts_df.selectExpr(
            "liked",
            "n",
            f"{placement_sql('first_wins[liked]')} AS first",
            f"{placement_sql('second_wins[liked]')} AS second",
            f"{placement_sql('first_wins[liked] - second_wins[liked]')} AS gap",
        )
    )
    mean_diff = (
        placements_df.filter("liked = 1")
        .selectExpr("coalesce(sum(n * gap) / sum(n), 0)")
        .first()[0]
    )
    variances = (
        f"try_divide(sum(n * pow(gap - double('{mean_diff!r}'), 2)) FILTER (WHERE liked = {label}), {n * (n - 1)}D)"
        for label, n in class_sizes.items()
    )
    aucs = {
        f"auc_{name}": f"try_divide(sum(liked * n * {name}), {class_sizes[1]})"
        for name in ("first", "second")
    }
    return aggregate(
        placements_df, [], **aucs, std_error=f"sqrt({' + '.join(variances)})"
    ).selectExpr(
        f"{sum(class_sizes.values())}L AS n_test",
        *aucs,
        "auc_first - auc_second AS difference",
        "std_error",
        f"difference - {z}D * std_error AS ci_low",
        f"difference + {z}D * std_error AS ci_high",
    )


def _compute_placements(counts_df: DataFrame, score_col: str) -> DataFrame:
    """For each distinct score, return twice the number of correctly ranked opposite-class rows, indexed by label."""
    label_counts = materialize(
        aggregate(
            counts_df,
            [score_col],
            n_liked="sum(liked * n)",
            n_disliked="sum((1 - liked) * n)",
        )
    )
    total_liked = label_counts.selectExpr("coalesce(sum(n_liked), 0)").first()[0]
    running_sums = {"liked_so_far": "n_liked", "disliked_so_far": "n_disliked"}
    wins_sql = f"array(2 * ({total_liked}L - liked_so_far) + n_liked, 2 * disliked_so_far - n_disliked) AS {score_col}_wins"
    return materialize(
        with_running_sums(
            with_range_buckets(label_counts, score_col), score_col, running_sums
        ).selectExpr(score_col, wins_sql)
    )
