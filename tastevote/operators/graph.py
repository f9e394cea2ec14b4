"""K-core and connected-component algorithms on the bipartite user-movie rating graph.

All algorithms take distinct user-movie pairs and iterate to a fixed point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastevote.operators.dataset import PAIR_KEYS, cache_by_user, with_user_support
from tastevote.operators.frames import aggregate, broadcast_if_small, union_with_label
from tastevote.settings import MIN_SUPPORT
from tastevote.workspace import iterate_to_fixed_point, materialize


def compute_k_core(
    ratings: DataFrame,
    min_user_ratings: int = MIN_SUPPORT,
    min_movie_ratings: int = MIN_SUPPORT,
) -> DataFrame:
    """Return the largest subset of ratings in which every user and movie meets its minimum rating count.

    The remaining movies determine the remaining users, so only the movies are carried between iterations.
    """
    ratings = materialize(ratings)

    def get_supported_movies(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("movie_id")
            .count()
            .filter(f"count >= {min_movie_ratings:d}")
            .select("movie_id")
        )

    def prune_edges(df: DataFrame, movies: DataFrame) -> DataFrame:
        support_df = with_user_support(df.join(movies, "movie_id", "left_semi"))
        return support_df.filter(f"user_support >= {min_user_ratings:d}").select(
            *df.columns
        )

    with cache_by_user(ratings.select(*PAIR_KEYS)) as edges:
        movies = iterate_to_fixed_point(
            lambda remaining: get_supported_movies(prune_edges(edges, remaining)),
            get_supported_movies(edges),
            "count(*)",
        )
    return prune_edges(ratings, movies)


def compute_core_numbers(pairs: DataFrame) -> DataFrame:
    """Compute each user's and movie's `degree` and `core_number`, the highest k whose k-core contains it.

    A node's core number is the h-index of its neighbours' core numbers. Iterating that rule, starting from the
    degrees, converges to it from above (Lü et al., 2016). This solves for all values of k at once, and
    only the movie estimates are carried between iterations.
    """
    pairs = materialize(pairs)
    initial_estimates = aggregate(
        pairs, ["movie_id"], degree="count(*)", core_number="count(*)"
    )
    n_movies = initial_estimates.count()

    def with_h_index_bound(edges: DataFrame, movies: DataFrame) -> DataFrame:
        """Add `reach`, a lower bound whose maximum over a user's edges is that user's h-index."""
        user_window = "PARTITION BY user_id ORDER BY core_number DESC"
        estimates = edges.join(broadcast_if_small(movies, n_movies), "movie_id", "left")
        return estimates.selectExpr(
            "*", f"least(core_number, row_number() OVER ({user_window})) AS reach"
        )

    def refine_estimates(edges: DataFrame, movies: DataFrame) -> DataFrame:
        # Pre-aggregate each movie's raters into a histogram of core numbers, so popular movies do not skew the window.
        level_expr = (
            "least(core_number, max(reach) OVER (PARTITION BY user_id)) AS level"
        )
        histogram = aggregate(
            with_h_index_bound(edges, movies).selectExpr("movie_id", level_expr),
            ["movie_id", "level"],
            n="count(*)",
        )
        cumulative_count = "sum(n) OVER (PARTITION BY movie_id ORDER BY level DESC ROWS UNBOUNDED PRECEDING)"
        bounds = histogram.selectExpr(
            "movie_id", "n", f"least(level, {cumulative_count}) AS reach"
        )
        return aggregate(
            bounds, ["movie_id"], degree="sum(n)", core_number="max(reach)"
        )

    with cache_by_user(pairs) as edges:
        # Two steps per iteration halve the number of states that are materialized and checked for convergence.
        movies = iterate_to_fixed_point(
            lambda estimates: refine_estimates(
                edges, refine_estimates(edges, estimates)
            ),
            initial_estimates,
            "sum(core_number)",
        )
    users = aggregate(
        with_h_index_bound(pairs, movies),
        ["user_id"],
        degree="count(*)",
        core_number="max(reach)",
    )
    return union_entities(users, movies)


def components(pairs: DataFrame) -> DataFrame:
    """Find each user's and movie's connected component and its size. `component_id` is its lowest movie id.

    User nodes are contracted first, by connecting each user's movies to the one with the lowest id. The
    remaining graph has only movies, so the cost of an iteration does not grow with the number of users.
    """
    anchored_pairs = materialize(
        pairs.selectExpr("*", "min(movie_id) OVER (PARTITION BY user_id) AS anchor")
    )
    movie_edges = (
        anchored_pairs.filter("movie_id != anchor")
        .selectExpr("movie_id AS high", "anchor AS low")
        .distinct()
    )
    star_edges = iterate_to_fixed_point(
        _contract_edges,
        movie_edges,
        "struct(count(*), sum(CAST(high AS DECIMAL(28)) + low))",
    )
    movies = (
        aggregate(
            anchored_pairs, ["movie_id"], n_anchored="count_if(movie_id = anchor)"
        )
        .join(star_edges.withColumnRenamed("high", "movie_id"), "movie_id", "left")
        .selectExpr("movie_id", "n_anchored", "coalesce(low, movie_id) AS component_id")
    )
    component_sizes = aggregate(
        movies, ["component_id"], n_users="sum(n_anchored)", n_movies="count(*)"
    )
    movies = materialize(
        movies.join(component_sizes, "component_id").select(
            "movie_id", *component_sizes.columns
        )
    )
    users = (
        anchored_pairs.filter("movie_id = anchor")
        .join(movies, "movie_id", "left")
        .select("user_id", *component_sizes.columns)
    )
    return union_entities(users, movies)


def union_entities(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union a user table and a movie table into one keyed by `kind` and `entity_id`."""
    tables = {"user": users, "movie": movies}
    renamed = {
        kind: df.withColumnRenamed(f"{kind}_id", "entity_id")
        for kind, df in tables.items()
    }
    return union_with_label(renamed, "kind")


def _contract_edges(links: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al., 2014) on edges from a `high` to a `low` id.

    A step only merges edges or moves their endpoints to lower ids, until each component is a star centred on
    its lowest id. A node has at most one edge per movie.
    """
    symmetric_edges = links.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    large_star_edges = (
        symmetric_edges.selectExpr(
            "*", "least(node, min(neighbour) OVER (PARTITION BY node)) AS lowest"
        )
        .filter("neighbour > node")
        .selectExpr("neighbour AS high", "lowest AS low")
    )
    return (
        large_star_edges.selectExpr("*", "min(low) OVER (PARTITION BY high) AS lowest")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )
