"""Tests for data skipping: with default settings, key lookups read only a small fraction of a large table."""

import random
import shutil
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest

from tastevote.operators import ranking
from tastevote.operators.ranking import RankingConfig, recommend
from tastevote.operators.votes import (
    count_votes,
    transpose_votes,
    votes_from_columns,
    explode_vote_columns,
)
from tastevote.plans import streams
from tastevote.settings import DEFAULT_SETTINGS
from tastevote.sources.models import (
    Model,
    SavedModel,
    load_model,
    save_model,
    build_vote_append,
)
from tastevote.sources.store import (
    Append,
    Rewrite,
    Upsert,
    open_snapshot,
    publish,
    sized_partition_expr,
)
from tastevote.streaming.monitoring import build_support_upsert
from tastevote.workspace import materialize_wide
from tests.awkward_data import FEED_START, table, write_tables
from tests.helpers import (
    corrupt_files,
    frame,
    make_labelled_ratings,
    random_ratings,
    collect_tuples,
)

N_USERS, N_RATED = 800_000, 20
USERS = random.Random(1).sample(range(0, 7 * N_USERS, 7), 100)


def measure_bytes_read(spark, action):
    """Return the action's result and the bytes read by the Spark JVM. A warm-up run excludes class loading."""
    if not (
        io_stats_path := Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/io")
    ).exists():
        pytest.skip("The system does not count the reads of a process")
    action()
    bytes_before = int(io_stats_path.read_text().split()[1])
    result = action()
    return result, int(io_stats_path.read_text().split()[1]) - bytes_before


def table_size_bytes(location, name):
    return sum(
        path.stat().st_size for path in Path(location, "data", name).rglob("*.parquet")
    )


@pytest.fixture(scope="module")
def large_model_dir(spark, tmp_path_factory):
    ratings = spark.range(N_USERS * N_RATED).selectExpr(
        f"id DIV {N_RATED} * 7 AS user_id",
        f"IF(id = 0, 99, id % {N_RATED} * 3 + pmod(hash(id), 3)) AS movie_id",
        "double(pmod(xxhash64(id), 5) + 1) AS rating",
        "pmod(xxhash64(id, 1), 60000000) + 1670000000 AS rated_at",
        "int(rating >= 4) AS liked",
    )
    movies = frame(spark, [], "movie_id BIGINT, title STRING")
    # Append most users without counting their votes to keep setup fast.
    base_model, extra_model = (
        Model.from_training(ratings.filter(f"user_id {op} 700"), movies)
        for op in ("<", ">=")
    )
    return (
        save_model(base_model, str(tmp_path_factory.mktemp("large")))
        .commit({"ratings": Append(extra_model.ratings)})
        .location
    )


def test_user_lookup_reads_under_ten_percent_of_ratings(spark, large_model_dir):
    model = load_model(spark, large_model_dir)
    users = frame(spark, [(user,) for user in USERS], "user_id BIGINT")
    actual, n_bytes = measure_bytes_read(
        spark, lambda: collect_tuples(model.ratings_of(users))
    )
    assert (
        actual == collect_tuples(model.ratings.join(users, "user_id"))
        and len(actual) == len(USERS) * N_RATED
    )
    assert n_bytes < 0.1 * table_size_bytes(large_model_dir, "ratings")


def test_bloom_filters_exclude_unknown_users(large_model_dir):
    probe = f"FROM parquet_bloom_probe('{large_model_dir}/data/ratings/**/*.parquet', 'user_id', ?::BIGINT)"
    row_group_counts = [
        duckdb.execute(
            f"SELECT count_if(NOT bloom_filter_excludes) {probe}", [key]
        ).fetchall()
        for key in (7, 8)
    ]
    assert row_group_counts == [[(1,)], [(0,)]]


@pytest.mark.parametrize(
    "job", [streams.stream_score_requests, streams.stream_login_recommendations]
)
def test_request_batch_reads_under_ten_percent_of_ratings(
    spark, large_model_dir, tmp_path, job
):
    feeds = {
        "score_requests": table(
            "score_requests", [(user, user, 99, FEED_START) for user in USERS]
        ),
        "login_requests": table(
            "login_requests", [(user, str(user), FEED_START) for user in USERS]
        ),
    }
    data_dir = write_tables(tmp_path, feeds)
    n_responses, n_bytes = measure_bytes_read(
        spark, lambda: job(spark, data_dir, large_model_dir).count()
    )
    assert n_responses == len(USERS) and n_bytes < 0.1 * table_size_bytes(
        large_model_dir, "ratings"
    )


def test_answer_batch_reads_under_ten_percent_of_questions(spark, tmp_path):
    questions = spark.range(3 * 7 * N_USERS // 2).selectExpr(
        "id DIV 3 AS user_id",
        "xxhash64(id) AS movie_id",
        "1L AS n_rejected",
        "false AS settled",
        "double(NULL) AS rating",
        "int(NULL) AS liked",
    )
    snapshot = publish(
        spark,
        None,
        {"questions": Upsert(questions, ["user_id", "movie_id"], sorted_by="user_id")},
    )
    locations = [
        str(shutil.copytree(snapshot.location, tmp_path / "copy")),
        snapshot.location,
    ]
    answers = table(
        "survey_answers", [(user, user // 2, 5, "4", FEED_START) for user in USERS]
    )
    data_dir = write_tables(tmp_path, {"survey_answers": answers})
    profiles, n_bytes = measure_bytes_read(
        spark, lambda: streams.stream_survey_profiles(spark, data_dir, locations.pop())
    )
    assert collect_tuples(profiles, "n_rejected", "liked_movies") == [(3, [5])] * len(
        USERS
    )
    # A stateful stream has megabytes of read overhead, even if nothing has been stored yet.
    _, overhead_bytes = measure_bytes_read(
        spark, lambda: streams.stream_survey_profiles(spark, data_dir)
    )
    assert n_bytes - overhead_bytes < 0.1 * table_size_bytes(
        snapshot.location, "questions"
    )


def test_event_batch_reads_under_ten_percent_of_support_table(spark, tmp_path):
    partner_expr = (
        "named_struct('event_id', bigint(NULL), 'partner_id', xxhash64(id, no))"
    )
    support = spark.range(2 * N_USERS).selectExpr(
        "'user' AS kind",
        "id AS entity_id",
        "19L AS n_stored",
        f"transform(sequence(1, 19), no -> {partner_expr}) AS earliest",
        "0L AS n_added",
    )
    snapshot = publish(
        spark, None, {"support": build_support_upsert(support, 19 * 2 * N_USERS)}
    )
    locations = [
        str(shutil.copytree(snapshot.location, tmp_path / "copy")),
        snapshot.location,
    ]
    events = table(
        "rating_events", [(user, user // 4, 5, 4.0, 0, FEED_START) for user in USERS]
    )
    data_dir = write_tables(
        tmp_path, {"rating_events": events, "ratings": table("ratings", [])}
    )
    milestones, n_bytes = measure_bytes_read(
        spark,
        lambda: streams.stream_support_milestones(spark, data_dir, locations.pop()),
    )
    user_milestones = [("user", user // 4, 19, 20, user) for user in sorted(USERS)]
    assert collect_tuples(milestones) == [
        ("movie", 5, 0, len(USERS), sorted(USERS)[19]),
        *user_milestones,
    ]
    assert n_bytes < 0.1 * table_size_bytes(snapshot.location, "support")


def test_single_user_recommendation_reads_under_ten_percent_of_votes(spark):
    def build_counts_expr(liked):
        index_expr = f"2 * id + {liked}"
        return f"transform(opinions, other -> double(pmod(hash(least(other, {index_expr}), greatest(other, {index_expr})), 1 << 30)))"

    vote_columns = (
        spark.range(2000)
        .selectExpr("id", "sequence(0L, 3999L) AS opinions")
        .selectExpr(
            "id AS movie_id",
            "transform(opinions, other -> other DIV 2) AS history_ids",
            "transform(opinions, other -> tinyint(other % 2)) AS history_liked",
            f"{build_counts_expr(1)} AS high",
            f"{build_counts_expr(0)} AS low",
        )
    )
    profile = make_labelled_ratings(
        spark, [(1, movie, movie % 5 + 1) for movie in range(3, 2000, 101)]
    )
    snapshot = publish(
        spark,
        None,
        {"votes": build_vote_append(votes_from_columns(vote_columns, profile))},
    )
    model = SavedModel(
        profile, profile.limit(0), DEFAULT_SETTINGS, snapshot.table("votes"), snapshot
    )
    actual, n_bytes = measure_bytes_read(
        spark, lambda: collect_tuples(recommend(model.votes_for(profile)))
    )
    assert (
        actual
        == collect_tuples(recommend(votes_from_columns(model.vote_columns, profile)))
        and len(actual) == 10
    )
    assert n_bytes < 0.1 * table_size_bytes(snapshot.location, "votes")


@pytest.mark.parametrize("is_large", [False, True])
def test_transposed_votes_preserve_cells_and_recommendations(
    spark, monkeypatch, is_large
):
    # Movie 999 shares no rater with the others, and movie 888 is not in the model.
    vote_columns = (
        count_votes(make_labelled_ratings(spark, [*random_ratings(5), (777, 999, 5)]))
        .materialized()
        .columns
    )
    profiles = make_labelled_ratings(
        spark, [(1, 3, 5), (1, -(2**63), 1), (2, 3, 2), (2, 888, 4), (3, 888, 1)]
    )
    all_votes = votes_from_columns(vote_columns, profiles)
    in_clause = f"IN (3, {-(2**63)}L, 888)"
    transposed = transpose_votes(
        all_votes, vote_columns.filter(f"movie_id {in_clause}"), 3
    )
    config = RankingConfig(30, min_probability=0)
    assert collect_tuples(explode_vote_columns(transposed.columns)) == collect_tuples(
        explode_vote_columns(vote_columns).filter(f"history_movie_id {in_clause}")
    )
    expected = collect_tuples(recommend(all_votes, config))
    monkeypatch.setattr(ranking, "_ENTRIES_WORTH_FLOORS", 0 if is_large else 100)
    assert (
        collect_tuples(recommend(transposed, config)) == expected
        and len(expected) == 23 + 24 + 25
    )


def test_wide_rows_are_written_in_small_row_groups(spark):
    df = spark.range(0, 200, 1, 1).selectExpr(
        "transform(sequence(1, 8000), no -> xxhash64(id, no)) AS cells"
    )
    (file,) = materialize_wide(df).inputFiles()
    metadata = pq.read_metadata(urlparse(file).path)
    assert (
        metadata.num_rows == 200
        and max(metadata.row_group(i).num_rows for i in range(metadata.num_row_groups))
        < 20
    )


@pytest.mark.parametrize("max_keys", [2, 1000])
@pytest.mark.parametrize("partition", [None, "pmod(key, 3)"])
def test_lookup_returns_latest_row_per_key(
    spark, tmp_path, set_conf, max_keys, partition
):
    set_conf("spark.tastevote.maxLookupKeys", max_keys)
    keys = [-(2**63), 2**63 - 1, *range(0, 1600, 2)]
    snapshot = open_snapshot(spark, str(tmp_path))
    for version, upsert_keys in enumerate([keys, keys[::5]]):
        df = frame(
            spark, [(version, key) for key in upsert_keys], "version INT, key BIGINT"
        )
        snapshot = snapshot.commit({"latest": Upsert(df, ["key"], partition, "key")})
    lookup_keys = [None, -(2**63), 2**63 - 1, 6, 6, *range(500, 1200)]
    keys_df = frame(spark, [(key,) for key in lookup_keys], "key BIGINT")
    expected = sorted((int(key in keys[::5]), key) for key in {*keys} & {*lookup_keys})
    assert collect_tuples(snapshot.lookup("latest", "key", keys_df)) == expected
    assert snapshot.lookup("latest", "key", keys_df.filter("key IS NULL")).isEmpty()


def test_page_skipping_keeps_long_array_columns_aligned(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "id",
        "sequence(id, id + pmod(hash(id), 6000)) AS wide",
        "transform(wide, value -> tinyint(value % 2)) AS narrow",
    )
    snapshot = publish(spark, str(tmp_path), {"columns": Append(df, "id % 2", "id")})
    keys_df = spark.range(3, 300, 17)
    hash_expr = "xxhash64(id, wide, narrow)"
    result_df = snapshot.lookup("columns", "id", keys_df)
    assert collect_tuples(result_df.selectExpr(hash_expr)) == collect_tuples(
        df.join(keys_df, "id").selectExpr(hash_expr)
    )


def test_large_table_is_bucketed_and_lookup_prunes_buckets(spark, tmp_path, set_conf):
    assert sized_partition_expr(spark, "id", 10**7) is None and sized_partition_expr(
        spark, "id", 10**13
    ).endswith(" 4096)")
    set_conf("spark.tastevote.rowsPerBucket", 100)
    snapshot = publish(
        spark,
        str(tmp_path),
        {
            "ids": Append(
                spark.range(1000), sized_partition_expr(spark, "id", 1000), "id"
            )
        },
    )
    target_file = (
        snapshot.table("ids")
        .filter("id = 7")
        .selectExpr("input_file_name()")
        .first()[0]
    )
    assert (
        corrupt_files(
            path
            for path in tmp_path.rglob("*.parquet")
            if f"/{path.parent.name}/" not in target_file
        )
        == 9
    )
    assert collect_tuples(snapshot.lookup("ids", "id", spark.range(7, 8))) == [(7,)]


@pytest.mark.parametrize("partition", [None, "id % 4"])
def test_rewrite_replaces_all_versions_of_affected_partitions(
    spark, tmp_path, partition
):
    snapshot = publish(
        spark, str(tmp_path), {"ids": Upsert(spark.range(8), ["id"], partition, "id")}
    )
    snapshot = snapshot.commit({"ids": Upsert(spark.range(4, 10), ["id"])})
    rewritten = snapshot.commit(
        {
            "ids": Rewrite(
                spark.range(1, 3), lambda df: df.filter("id % 4 != 1 AND id != 6")
            )
        }
    )
    assert collect_tuples(rewritten.table("ids")) == [
        (0,),
        (2,),
        (3,),
        (4,),
        (7,),
        (8,),
    ]
    assert len(rewritten.used_folders & snapshot.used_folders) == (
        4 if partition else 0
    )
