"""Check that physical plans and partitioning scale to large, skewed data."""

import re

import pytest

from tastevote.operators.dataset import (
    get_latest_ratings,
    with_movie_support,
    with_titles,
)
from tastevote.operators.frames import (
    broadcast_if_small,
    semi_join_skewed,
    salted_left_join,
)
from tastevote.operators.ordering import with_row_numbers
from tastevote.operators.ranking import recommend
from tastevote.operators.scoring import score_pairs
from tastevote.operators.votes import count_votes
from tastevote.operators.witnesses import find_other_raters
from tastevote.plans.audience import user_genre_profiles
from tastevote.plans.evaluation import metrics_by_genre
from tastevote.plans.exploration import (
    approx_support_quantiles,
    dataset_drop_report,
    support_threshold_sweep,
)
from tastevote.plans.ingestion import build_dataset
from tastevote.plans.recommendations import related_movies
from tastevote.plans.serving import recommend_for_logins
from tastevote.sources.tables import read_table
from tastevote.workspace import materialize
from tests.comparison import assert_matches_sql
from tests.helpers import make_labelled_ratings, pairs, random_ratings, collect_tuples

N_ROWS = 30_000
JOBS_WITH_MOVIE_JOINS = (
    build_dataset,
    dataset_drop_report,
    support_threshold_sweep,
    user_genre_profiles,
    metrics_by_genre,
    related_movies,
    recommend_for_logins,
)


@pytest.fixture
def plan_of(capsys, set_conf):
    """Disable automatic broadcast joins and AQE, and return a function that captures a physical plan."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, plan_of):
    """Return a skewed DataFrame in which one user accounts for half of the rows."""
    return spark.range(N_ROWS).selectExpr("id", "IF(id % 2 = 0, 0, id) AS user_id")


def max_task_row_share(df):
    partition_counts = (
        materialize(df.selectExpr("*", "spark_partition_id() AS task"))
        .groupBy("task")
        .count()
    )
    return max(n for _, n in partition_counts.collect()) / N_ROWS


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(approx_support_quantiles(spark, awkward_dir))
    assert "GreaterThanOrEqual(rating,1.0), LessThanOrEqual(rating,5.0)" in plan
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<user_id:bigint,movie_id:bigint,rating:double>"
    ]


def test_ratings_are_partially_deduplicated_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(get_latest_ratings(read_table(spark, awkward_dir, "ratings")))
    assert plan.count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning\(user_id#\w+, movie_id.*\n.*WindowGroupLimit.*Partial",
        plan,
    )


def test_recommend_avoids_joins_and_aggregates_histories_once(spark, plan_of):
    plan = plan_of(
        recommend(
            count_votes(materialize(make_labelled_ratings(spark, random_ratings(1))))
        )
    )
    assert not re.search("Join|Cartesian|Broadcast|SinglePartition|EvalPython", plan)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_pair_scoring_aggregates_histories_once(spark, plan_of):
    ratings = materialize(make_labelled_ratings(spark, random_ratings(1)))
    plan = plan_of(score_pairs(count_votes(ratings), ratings))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)
    assert plan.count("partial_collect_list") == 1


def test_only_small_tables_are_broadcast(spark, plan_of):
    df = spark.range(10)
    assert "Broadcast" in plan_of(df.join(broadcast_if_small(df, 10), "id"))
    assert "Broadcast" not in plan_of(df.join(broadcast_if_small(df, 10**9), "id"))


def test_row_numbering_distributes_hot_user_across_partitions(skewed):
    assert (
        max_task_row_share(with_row_numbers(skewed, "id", ordinal=["user_id"])) < 0.25
    )


def test_salted_join_distributes_hot_user_across_partitions(skewed):
    counts = skewed.groupBy("user_id").count()
    assert max_task_row_share(salted_left_join(skewed, counts, "user_id", "id")) < 0.25


def test_hot_movie_is_distributed_when_catalog_is_too_large_to_broadcast(
    skewed, set_conf
):
    set_conf("spark.tastevote.maxBroadcastRows", 100)
    ratings = skewed.toDF("user_id", "movie_id")
    assert (
        max_task_row_share(
            semi_join_skewed(ratings, ratings, "movie_id", "user_id", N_ROWS)
        )
        < 0.25
    )
    assert max_task_row_share(with_movie_support(ratings, ratings)) < 0.25
    assert (
        max_task_row_share(
            with_titles(ratings, skewed.selectExpr("id AS movie_id", "'a' AS title"))
        )
        < 0.25
    )
    raters = find_other_raters(
        ratings.selectExpr("*", "1 AS liked"),
        skewed.selectExpr("-1L AS user_id", "id AS movie_id"),
    )
    assert raters.count() == N_ROWS and max_task_row_share(raters) < 0.25


@pytest.mark.parametrize("job", JOBS_WITH_MOVIE_JOINS)
def test_salted_movie_joins_match_sql(spark, awkward_dir, set_conf, job):
    set_conf("spark.tastevote.maxBroadcastRows", -1)
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, job.__name__)


def test_only_requested_columns_are_computed_for_large_user_history(spark):
    large_history = spark.range(N_ROWS).selectExpr(
        "1L AS user_id", "id AS movie_id", "1 AS liked"
    )
    ratings = materialize(
        large_history.unionByName(
            make_labelled_ratings(spark, [(2, 5, 5), (2, 6, 4)]).drop("rating")
        )
    )
    query_pairs = pairs(spark, [(2, 7), (1, 5)])
    votes = count_votes(ratings, targets=query_pairs)
    assert collect_tuples(votes.columns, "movie_id") == [(5,), (7,)]
    assert collect_tuples(
        score_pairs(votes, query_pairs), "user_id", "n_evidence", "prediction"
    ) == [(1, 2, 1), (2, 2, 1)]
