"""Bootstrap confidence intervals for evaluation metrics, resampling at the user level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastevote.operators.frames import aggregate
from tastevote.operators.metrics import METRICS, CONFUSION_COUNT_EXPRS, with_metrics
from tastevote.settings import SEED
from tastevote.workspace import materialize

N_RESAMPLES = 2000

_N_SHARDS = 32


def bootstrap_metric_intervals(
    scored: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return each `metric` with its point `estimate` and percentile bootstrap interval (`ci_low`, `ci_high`).

    Each resample draws n users with replacement, where n is the number of users. Users with identical confusion
    counts are interchangeable, so they are collapsed into one weighted row. Draws are allocated first across shards
    of those rows and then within each shard, which gives the exact multinomial distribution without collecting the
    users on one node.
    """
    if not 0 < confidence < 1 or n_resamples < 1:
        raise ValueError(
            "The confidence must lie strictly between 0 and 1, and there must be a resample."
        )
    count_cols = list(CONFUSION_COUNT_EXPRS)
    sum_exprs = {name: f"sum({name})" for name in CONFUSION_COUNT_EXPRS}
    user_groups = aggregate(
        aggregate(scored, ["user_id"], **CONFUSION_COUNT_EXPRS),
        count_cols,
        n_users="count(*)",
    )
    sharded_groups = materialize(
        user_groups.selectExpr(
            "*", f"pmod(hash({', '.join(count_cols)}), {_N_SHARDS}) AS shard"
        )
    )
    shard_sizes = dict(
        aggregate(sharded_groups, ["shard"], n_users="sum(n_users)").collect()
    )
    n_users = sum(shard_sizes.values())
    shard_probs = [
        shard_sizes.get(shard, 0) / max(n_users, 1) for shard in range(_N_SHARDS)
    ]
    shard_draws = np.random.default_rng(seed).multinomial(
        n_users, shard_probs, n_resamples
    )

    def resample_shard(table: pa.Table) -> pa.Table:
        table, shard = (
            table.sort_by([(name, "ascending") for name in count_cols]),
            table["shard"][0].as_py(),
        )
        weights = table["n_users"].to_numpy()
        counts = np.stack([table[name] for name in count_cols], axis=1)
        rng = np.random.default_rng([seed, shard + 1])
        resampled_counts = (
            rng.multinomial(n_draws, weights / weights.sum()) @ counts
            for n_draws in shard_draws[:, shard]
        )
        # Resample 0 is the original test set, used for the point estimate.
        sums = np.stack([weights @ counts, *resampled_counts], axis=1)
        return pa.table(
            {"resample": np.arange(n_resamples + 1), **dict(zip(count_cols, sums))}
        )

    partials = sharded_groups.groupBy("shard").applyInArrow(
        resample_shard,
        ", ".join(f"{name} BIGINT" for name in ["resample", *count_cols]),
    )
    zero_counts = scored.sparkSession.range(2).selectExpr(
        "id AS resample", *(f"0L AS {name}" for name in count_cols)
    )
    metrics_df = with_metrics(
        aggregate(partials.unionByName(zero_counts), ["resample"], **sum_exprs)
    )
    return aggregate(
        metrics_df.unpivot("resample", METRICS, "metric", "value"),
        ["metric"],
        estimate="max(value) FILTER (WHERE resample = 0)",
        ci_low=f"percentile(value, {(1 - confidence) / 2}D) FILTER (WHERE resample > 0)",
        ci_high=f"percentile(value, {(1 + confidence) / 2}D) FILTER (WHERE resample > 0)",
    )
