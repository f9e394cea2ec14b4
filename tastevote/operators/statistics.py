"""Descriptive statistics for the raw ratings and for the rows retained by the dataset build."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.attributes import display_title
from tastevote.functions.dates import utc_day, utc_month
from tastevote.functions.ratings import is_valid_rating, liked
from tastevote.operators.dataset import (
    PAIR_KEYS,
    RatingData,
    explode_genres,
    with_movie_support,
    with_user_support,
)
from tastevote.operators.frames import aggregate, union_with_label, fill_missing_groups
from tastevote.settings import DEFAULT_SETTINGS, MIN_SUPPORT, ModelSettings
from tastevote.workspace import materialize

DROP_OUTCOMES = (
    "invalid_rating",
    "superseded",
    "unknown_user",
    "unknown_movie",
    "sparse_user",
    "sparse_movie",
    "kept",
)

# 2^14 registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def compute_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts `n` of each `table_name`, as `section` 'rows' and 'columns'."""
    shapes = {
        name: table.selectExpr(
            f"stack(2, 'rows', count(*), 'columns', {len(table.columns)}L) AS (section, n)"
        )
        for name, table in tables.items()
    }
    return union_with_label(shapes, "table_name")


def compute_label_balance(ratings: DataFrame) -> DataFrame:
    """Return the row count `n` for `section` 'liked' and 'disliked'. Missing ratings count as disliked."""
    return ratings.select(liked().alias("liked")).selectExpr(
        "stack(2, 'liked', count_if(liked = 1), 'disliked', count_if(liked = 0)) AS (section, n)"
    )


def compute_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Return the row count `n` for each `rating`, treating NaN as null."""
    return aggregate(
        ratings.selectExpr("nanvl(rating, NULL) AS rating"), ["rating"], n="count(*)"
    )


def summarize_user_activity(
    ratings: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return each user's raw row count, plus the count, likes, mean and recency of their current ratings."""
    return aggregate(
        _summarize_pairs(ratings),
        ["user_id"],
        n_rows="sum(n_rows)",
        n_movies="count(rating)",
        n_liked="sum(liked)",
        mean_rating="avg(rating)",
        last_rated_at="max(rated_at)",
        supported=f"count(rating) >= {min_support:d}",
    )


def summarize_movie_activity(
    ratings: DataFrame, movies: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return each listed or rated movie's raw row count, plus the count, likes and mean of its current ratings."""
    count_exprs = {
        "n_rows": "sum(n_rows)",
        "n_raters": "count(rating)",
        "n_liked": "sum(liked)",
    }
    activity = aggregate(
        _summarize_pairs(ratings),
        ["movie_id"],
        **count_exprs,
        mean_rating="avg(rating)",
    )
    return (
        movies.select("movie_id", "title")
        .join(activity, "movie_id", "full")
        .fillna(0, list(count_exprs))
        .withColumns(
            {
                "title": display_title(),
                "supported": F.expr(f"n_raters >= {min_support:d}"),
            }
        )
    )


def count_drop_outcomes(
    data: RatingData, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the raw rows, users and movies for each of `DROP_OUTCOMES`. A row gets the first matching outcome."""
    flagged = data.ratings.select(*PAIR_KEYS, is_valid_rating().alias("valid"))
    pairs = materialize(
        aggregate(
            flagged,
            PAIR_KEYS,
            n_valid="count_if(valid)",
            n_invalid="count_if(NOT valid)",
        )
        .join(
            data.movies.selectExpr("movie_id", "true AS movie_listed"),
            "movie_id",
            "left",
        )
        .join(
            data.users.selectExpr("user_id", "true AS user_listed"), "user_id", "left"
        )
        .selectExpr("*", "n_valid > 0 AND user_listed AND movie_listed AS counts")
        .selectExpr("*", "count_if(counts) OVER (PARTITION BY user_id) AS user_support")
    )
    latest_outcome_sql = f"""
        CASE WHEN user_listed IS NULL THEN 'unknown_user'
             WHEN movie_listed IS NULL THEN 'unknown_movie'
             WHEN user_support < {settings.min_user_ratings:d} THEN 'sparse_user'
             WHEN movie_support < {settings.min_movie_ratings:d} THEN 'sparse_movie'
             ELSE 'kept'
        END"""
    stack_args = f"'invalid_rating', n_invalid, 'superseded', n_valid - 1, {latest_outcome_sql}, least(n_valid, 1)"
    outcomes = with_movie_support(pairs, pairs.filter("counts")).selectExpr(
        *PAIR_KEYS, f"stack(3, {stack_args}) AS (outcome, n)"
    )
    totals = aggregate(
        outcomes.filter("n > 0"),
        ["outcome"],
        n_rows="sum(n)",
        n_users="count(DISTINCT user_id)",
        n_movies="count(DISTINCT movie_id)",
    )
    return fill_missing_groups(totals, outcome=DROP_OUTCOMES)


def count_retained_by_threshold(
    pairs: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count what the support filter retains from distinct pairs for every user and movie combination of `thresholds`.

    Rows, users and movies are each counted once, under the strictest combination they pass. Only these small
    aggregates are then exploded across the less strict combinations.
    """

    def level_sql(support_col: str) -> str:
        when_clauses = " ".join(
            f"WHEN {support_col} >= {value:d} THEN {value:d}"
            for value in sorted(thresholds)[::-1]
        )
        return f"CASE {when_clauses} END"

    level_cols = ["user_level", "movie_level"]
    pairs_with_support = materialize(with_user_support(pairs))
    pair_levels = with_movie_support(pairs_with_support, pairs_with_support).selectExpr(
        *PAIR_KEYS,
        f"{level_sql('user_support')} AS user_level",
        f"{level_sql('movie_support')} AS movie_level",
    )
    max_level_exprs = {name: f"max({name})" for name in level_cols}
    levels_by_metric = {
        "n_rows": pair_levels.select(*level_cols),
        "n_users": aggregate(pair_levels, ["user_id"], **max_level_exprs).select(
            *level_cols
        ),
        "n_movies": aggregate(pair_levels, ["movie_id"], **max_level_exprs).select(
            *level_cols
        ),
    }
    retained_counts = (
        aggregate(
            union_with_label(levels_by_metric, "thing"),
            ["thing", *level_cols],
            n="count(*)",
        )
        .withColumn("min_user", F.explode(F.lit(list(thresholds))))
        .withColumn("min_movie", F.explode(F.lit(list(thresholds))))
        .filter("min_user <= user_level AND min_movie <= movie_level")
    )
    sum_exprs = {
        name: f"sum(n) FILTER (WHERE thing = '{name}')" for name in levels_by_metric
    }
    totals = aggregate(retained_counts, ["min_user", "min_movie"], **sum_exprs)
    return fill_missing_groups(
        totals, min_user=thresholds, min_movie=thresholds
    ).selectExpr(
        "*", "try_divide(n_rows, CAST(n_users AS DOUBLE) * n_movies) AS density"
    )


def compute_degrees(pairs: DataFrame) -> DataFrame:
    """Return the `degree` (row count) of each user and movie, keyed by `kind` and `entity_id`."""
    endpoints = pairs.selectExpr(
        "stack(2, 'user', user_id, 'movie', movie_id) AS (kind, entity_id)"
    )
    return aggregate(endpoints, ["kind", "entity_id"], degree="count(*)")


def estimate_degree_percentiles(
    pairs: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of the row count per user and per movie. Relative rank error is at most 1/`accuracy`."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates = aggregate(
        compute_degrees(pairs),
        ["kind"],
        found=f"percentile_approx(degree, array({fractions}), {accuracy:d})",
    )
    return estimates.select(
        "kind",
        F.inline(F.arrays_zip(F.lit(list(percentiles)), "found")).alias(
            "pct", "n_ratings"
        ),
    )


def compute_monthly_trends(ratings: DataFrame) -> DataFrame:
    """Aggregate labelled ratings per movie and month, with running totals and the month-over-month change."""
    ratings_with_month = ratings.select(
        "movie_id", "liked", F.trunc(utc_day("rated_at"), "month").alias("month")
    )
    monthly = aggregate(
        ratings_with_month,
        ["movie_id", "month"],
        n_ratings="count(*)",
        n_liked="sum(liked)",
        share="avg(liked)",
    )
    window_sql = "OVER (PARTITION BY movie_id ORDER BY month)"
    return monthly.selectExpr(
        "movie_id",
        "date_format(month, 'yyyy-MM') AS rating_month",
        "n_ratings",
        "share AS liked_share",
        f"sum(n_ratings) {window_sql} AS running_ratings",
        f"sum(n_liked) {window_sql} / sum(n_ratings) {window_sql} AS running_liked_share",
        f"IF(lag(month) {window_sql} = add_months(month, -1), share - lag(share) {window_sql}, NULL) AS share_change",
    )


def build_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the valid rating count and a mergeable HyperLogLog sketch of the raters, per genre and month."""
    valid_ratings = ratings.filter(is_valid_rating()).select(
        *PAIR_KEYS, utc_month("rated_at").alias("rating_month")
    )
    return aggregate(
        explode_genres(valid_ratings, movies),
        ["genre", "rating_month"],
        n_ratings="count(*)",
        raters=f"hll_sketch_agg(user_id, {_SKETCH_BITS})",
    )


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate each genre's distinct raters from the sketches, per month and across all months ('ALL')."""
    period_sketches = sketches.withColumn(
        "rating_month", F.expr("explode(array(rating_month, 'ALL'))")
    )
    return aggregate(
        period_sketches,
        ["genre", "rating_month"],
        n_ratings="sum(n_ratings)",
        approx_users="hll_sketch_estimate(hll_union_agg(raters))",
    )


def _summarize_pairs(ratings: DataFrame) -> DataFrame:
    """Return each user-movie pair's raw row count and latest valid rating, which is null if there is none."""
    candidates = ratings.withColumn(
        "entry", F.when(is_valid_rating(), F.expr("struct(rated_at, line_no, rating)"))
    )
    pairs = aggregate(candidates, PAIR_KEYS, n_rows="count(*)", latest="max(entry)")
    return pairs.select(
        *PAIR_KEYS, "n_rows", "latest.rating", "latest.rated_at"
    ).withColumn("liked", liked())
