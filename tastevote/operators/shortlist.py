"""Approximate top-N recommendations from a shortlist of candidate movies.

Most of a catalogue is never recommended, because a movie's log-odds correlate with its overall like rate. Votes are
therefore counted only for the movies with the highest like rates, and every user is scored exactly on those candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.functions.scores import smoothed_proportion
from tastevote.operators.frames import aggregate, broadcast_if_small
from tastevote.operators.ranking import (
    DEFAULT_RANKING_CONFIG,
    LIKE_SHARE_SMOOTHING,
    RankingConfig,
    recommend,
)
from tastevote.operators.votes import VoteTableStats, count_votes_with_stats
from tastevote.reporting import report
from tastevote.workspace import map_concurrently, materialize

DEFAULT_RECALL = 0.92

_MOVIES_PER_LIST_ENTRY = 12
_GROWTH_FACTOR = 4


def recommend_from_shortlist(
    ratings: DataFrame,
    rules: RankingConfig = DEFAULT_RANKING_CONFIG,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Approximate `recommend` for every user in stored `ratings`, recovering roughly `recall` or more of the exact results.

    The shortlist grows until its top half alone fills that fraction of all recommendation slots. The bottom half
    then contributes little, and the excluded movies, with even lower like rates, would contribute less.
    """
    jobs = [
        lambda: materialize(
            aggregate(ratings, ["movie_id"], n="count(*)", n_liked="sum(liked)")
        ),
        lambda: ratings.selectExpr("count(*)", "count(DISTINCT user_id)").first(),
    ]
    movie_counts, (n_ratings, n_users) = map_concurrently(
        ratings.sparkSession, lambda job: job(), jobs
    )
    ranked_movies = movie_counts.orderBy(
        F.desc(smoothed_proportion("n_liked", "n", LIKE_SHARE_SMOOTHING)), "movie_id"
    )
    n_movies, size = movie_counts.count(), _MOVIES_PER_LIST_ENTRY * rules.length
    while True:
        size = min(size, n_movies)
        shortlist, top_half = (
            ranked_movies.limit(count).select("movie_id") for count in (size, size // 2)
        )
        stats = VoteTableStats(n_ratings, n_movies, size, shortlist, ratings)
        recommendations = materialize(
            recommend(count_votes_with_stats(stats, ratings), rules)
        )
        top_half_hits = recommendations.join(
            broadcast_if_small(top_half, size), "movie_id", "left_semi"
        )
        if size == n_movies or top_half_hits.count() >= recall * n_users * rules.length:
            report("Shortlist", {"movies scored": size, "of": n_movies})
            return recommendations
        size *= _GROWTH_FACTOR
