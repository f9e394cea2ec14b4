"""Genre preference profiles and clustering. All `ratings` inputs must be current, labelled ratings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.attributes import GENRE_FLAGS, normalize_category
from tastevote.functions.scores import round_score, smoothed_proportion
from tastevote.functions.vectors import cosine, elementwise_sql
from tastevote.operators.dataset import explode_genres
from tastevote.operators.frames import aggregate
from tastevote.reporting import report
from tastevote.settings import MIN_SUPPORT, SEED, SMOOTHING
from tastevote.workspace import materialize

# K-means always converges, so the tolerance is the only effective stopping criterion.
_MAX_KMEANS_STEPS = 2**31 - 1
_KMEANS_TOLERANCE = 2e-3


def build_genre_profiles(
    ratings: DataFrame, movies: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Rank each user's genres by smoothed `like_rate`."""
    rank_sql = "row_number() OVER (PARTITION BY user_id ORDER BY like_rate DESC, n_ratings DESC, genre) AS rank"
    return (
        _count_by_user_and_genre(ratings, movies)
        .withColumn(
            "like_rate",
            round_score(smoothed_proportion("n_liked", "n_ratings", smoothing)),
        )
        .selectExpr("user_id", "genre", "n_ratings", "n_liked", "like_rate", rank_sql)
    )


def aggregate_genre_likes_by_group(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Aggregate each genre's ratings by gender and occupation. 'ALL' marks a subtotal.

    Pre-aggregating to one row per user and genre turns every distinct count into a plain count.
    """
    demographics = users.select(
        "user_id",
        normalize_category("gender").alias("gender"),
        normalize_category("occupation").alias("occupation"),
    )
    grouping_sets = [
        ["genre", "gender", "occupation"],
        ["genre", "gender"],
        ["genre", "occupation"],
        ["genre"],
    ]
    return (
        _count_by_user_and_genre(ratings, movies)
        .join(demographics, "user_id")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr("sum(n_ratings) AS n_ratings"),
            F.expr("count(*) AS n_users"),
            F.expr("sum(n_liked) / sum(n_ratings) AS liked_share"),
            F.expr("sum(stars) / sum(n_ratings) AS mean_rating"),
        )
        .fillna("ALL", ["gender", "occupation"])
    )


def compute_taste_drift(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_SUPPORT
) -> DataFrame:
    """Compare the earlier and later halves of each active user's ratings by like rate and liked-genre similarity."""
    position_sql = "row_number() OVER (PARTITION BY user_id ORDER BY rated_at, line_no)"
    genre_bitmask_sql = " + ".join(
        f"IF({flag} = 1, {1 << bit}, 0)" for bit, flag in enumerate(GENRE_FLAGS)
    )
    split_ratings = (
        ratings.join(
            movies.selectExpr("movie_id", f"{genre_bitmask_sql} AS genres"),
            "movie_id",
            "left",
        )
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY user_id) AS n_ratings",
            f"{position_sql} AS position",
        )
        .filter(f"n_ratings >= {min_ratings:d}")
        .selectExpr("*", "position <= n_ratings DIV 2 AS early")
    )
    user_stats = aggregate(
        split_ratings,
        ["user_id", "n_ratings"],
        early_liked_share="avg(liked) FILTER (WHERE early)",
        late_liked_share="avg(liked) FILTER (WHERE NOT early)",
        early_likes=elementwise_sql(
            "sum(IF(early, liked * bit_get(genres, {i}), 0D))", len(GENRE_FLAGS)
        ),
        late_likes=elementwise_sql(
            "sum(IF(early, 0D, liked * bit_get(genres, {i})))", len(GENRE_FLAGS)
        ),
    )
    return user_stats.withColumn(
        "genre_similarity", cosine("early_likes", "late_likes")
    ).drop("early_likes", "late_likes")


def build_taste_vectors(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_SUPPORT
) -> DataFrame:
    """Build each active user's `taste` vector: likes minus dislikes per genre, divided by `n_ratings`."""
    net_likes_sql = ", ".join(
        f"avg(IF({flag} = 1, 2 * liked - 1, 0))" for flag in GENRE_FLAGS
    )
    user_tastes = aggregate(
        ratings.join(movies, "movie_id"),
        ["user_id"],
        n_ratings="count(*)",
        taste=f"array({net_likes_sql})",
    )
    return user_tastes.filter(f"n_ratings >= {min_ratings:d}")


def cluster_tastes(tastes: DataFrame, n_clusters: int, seed: int = SEED) -> DataFrame:
    """Add a k-means `cluster_id` to the output of `build_taste_vectors`."""
    tastes = materialize(tastes)
    if tastes.isEmpty():
        return tastes.withColumn("cluster_id", F.lit(0))
    features = tastes.withColumn("features", array_to_vector("taste"))
    k_means = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=_MAX_KMEANS_STEPS,
        tol=_KMEANS_TOLERANCE,
        predictionCol="cluster_id",
    )
    model = k_means.fit(features)
    report("Taste clusters", {"steps until stable": model.summary.numIter})
    return model.transform(features).drop("features")


def summarize_clusters(clustered_tastes: DataFrame) -> DataFrame:
    """Return the size and mean taste vector of each cluster."""
    mean_taste_sql = elementwise_sql("avg(taste[{i}])", len(GENRE_FLAGS))
    return aggregate(
        clustered_tastes, ["cluster_id"], n_users="count(*)", mean_taste=mean_taste_sql
    )


def _count_by_user_and_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    genre_ratings = explode_genres(ratings, movies)
    return aggregate(
        genre_ratings,
        ["user_id", "genre"],
        n_ratings="count(*)",
        n_liked="sum(liked)",
        stars="sum(rating)",
    )
