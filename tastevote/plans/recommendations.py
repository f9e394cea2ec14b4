"""Batch jobs that generate top-N recommendations for all users or movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastevote.operators.dataset import LABEL_COLUMNS, PAIR_KEYS, with_titles
from tastevote.operators.ranking import (
    RankingConfig,
    rank_audiences,
    recommend_follow_up_movies,
    recommend,
    recommend_per_genre,
)
from tastevote.operators.scoring import (
    make_top_evidence_filter,
    list_evidence,
    strongest_evidence,
    with_decay_weights,
)
from tastevote.operators.shortlist import DEFAULT_RECALL, recommend_from_shortlist
from tastevote.operators.votes import count_votes
from tastevote.plans.inputs import read_all_votes, read_split
from tastevote.settings import (
    DEFAULT_SETTINGS,
    HALF_LIFE_DAYS,
    RECOMMENDATION_COUNT,
    MIN_PROBABILITY,
    SMOOTHING,
    ModelSettings,
)
from tastevote.sources.store import publish
from tastevote.sources.tables import read_table
from tastevote.workspace import materialize, scratch_scope


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = RECOMMENDATION_COUNT,
    min_probability: float = MIN_PROBABILITY,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the top unseen movies for every user in the training set to the `lists` table."""
    with scratch_scope(spark):
        votes = count_votes(read_split(spark, data_dir, settings).train)
        recommendations = recommend(
            votes, RankingConfig(length, min_probability, settings.smoothing)
        )
        enriched = with_titles(recommendations, read_table(spark, data_dir, "movies"))
        columns = ["user_id", "rank", "movie_id", "title", "log_odds", "probability"]
        return publish(spark, output_dir, {"lists": enriched.select(*columns)}).table(
            "lists"
        )


def approx_recommendations(
    spark: SparkSession,
    data_dir: str,
    length: int = RECOMMENDATION_COUNT,
    min_probability: float = MIN_PROBABILITY,
    recall: float = DEFAULT_RECALL,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Approximate `recommend_all_users` by scoring only candidate movies that are likely to rank in the top N."""
    ranking_config = RankingConfig(length, min_probability, settings.smoothing)
    recommendations = recommend_from_shortlist(
        read_split(spark, data_dir, settings).train, ranking_config, recall
    )
    return recommendations.select(*PAIR_KEYS, "rank", "log_odds")


def time_decayed_recommendations(
    spark: SparkSession,
    data_dir: str,
    half_life_days: float = HALF_LIFE_DAYS,
    length: int = RECOMMENDATION_COUNT,
    min_probability: float = MIN_PROBABILITY,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each user's top unseen movies, down-weighting older ratings to reflect current preferences."""
    split = read_split(spark, data_dir, settings, [*LABEL_COLUMNS, "rated_at"])
    train = with_decay_weights(split.train, half_life_days)
    recommendations = recommend(
        count_votes(train, weight="weight"),
        RankingConfig(length, min_probability, settings.smoothing),
    )
    return recommendations.select(
        "user_id", "rank", "movie_id", "log_odds", "probability"
    )


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    length: int = RECOMMENDATION_COUNT,
    min_probability: float = MIN_PROBABILITY,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Explain each recommendation with the history movie that makes the largest positive contribution to it."""
    votes = count_votes(read_split(spark, data_dir, settings).train).materialized()
    recommendations = materialize(
        recommend(votes, RankingConfig(length, min_probability, settings.smoothing))
    )
    evidence = list_evidence(
        votes,
        recommendations,
        make_top_evidence_filter(1, settings.smoothing, only_in_favour=True),
    )
    reasons = strongest_evidence(evidence, 1, settings.smoothing, only_in_favour=True)
    explained = recommendations.join(
        reasons.drop("rank").hint("merge"), PAIR_KEYS, "left"
    )
    enriched = with_titles(
        explained,
        read_table(spark, data_dir, "movies"),
        "history_movie_id",
        "history_title",
    )
    return enriched.select(
        "user_id",
        "rank",
        "movie_id",
        "history_movie_id",
        "history_title",
        "history_liked",
        "weight",
    )


def recommend_by_genre(
    spark: SparkSession,
    data_dir: str,
    length: int = 3,
    min_probability: float = MIN_PROBABILITY,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each user's top unseen movies per genre."""
    votes = count_votes(read_split(spark, data_dir, settings).train)
    ranking_config = RankingConfig(length, min_probability, settings.smoothing)
    recommendations = recommend_per_genre(
        votes, read_table(spark, data_dir, "movies"), ranking_config
    )
    return recommendations.select(
        "user_id", "genre", "rank", "movie_id", "log_odds", "probability"
    )


def movie_audiences(
    spark: SparkSession,
    data_dir: str,
    length: int = 100,
    min_probability: float = MIN_PROBABILITY,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each movie's target audience: the users most likely to like it among those who have not rated it."""
    votes = count_votes(read_split(spark, data_dir, settings).train)
    audiences = rank_audiences(
        votes, RankingConfig(length, min_probability, settings.smoothing)
    )
    return audiences.select(
        "movie_id", "rank", "user_id", "log_odds", "probability", "n_candidates"
    )


def related_movies(
    spark: SparkSession,
    data_dir: str,
    length: int = RECOMMENDATION_COUNT,
    min_probability: float = MIN_PROBABILITY,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return item-to-item recommendations for cold-start users: movies also liked by those who liked each movie."""
    recommendations = recommend_follow_up_movies(
        read_all_votes(spark, data_dir),
        RankingConfig(length, min_probability, smoothing),
    )
    enriched = with_titles(
        recommendations, read_table(spark, data_dir, "movies"), "related_movie_id"
    )
    return enriched.select(
        "movie_id",
        "rank",
        "related_movie_id",
        "title",
        "n_high",
        "n_low",
        "probability",
    )
