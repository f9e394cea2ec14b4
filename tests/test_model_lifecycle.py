"""Tests for saving, loading, serving and incrementally updating a model."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tastevote.operators import votes
from tastevote.operators.votes import count_votes, explode_vote_columns
from tastevote.plans import lookups, streams
from tastevote.plans.retraining import retrain_and_promote_model
from tastevote.plans.serving import (
    onboard_newcomer,
    onboard_newcomers,
    serve_logins,
    serve_newcomers,
    survey_movies,
)
from tastevote.plans.training import (
    append_survey_ratings,
    evaluate_saved_model,
    fit_model,
)
from tastevote.settings import ModelSettings
from tastevote.sources.models import (
    Model,
    ModelError,
    add_survey_ratings,
    load_model,
    save_model,
)
from tastevote.sources.store import open_snapshot, publish
from tastevote.workspace import map_concurrently
from tests.awkward_data import FEED_START, table, write_tables
from tests.helpers import (
    SMALL_RATINGS,
    corrupt_files,
    frame,
    make_labelled_ratings,
    random_ratings,
    collect_tuples,
)

# Synthetic survey answers as (respondent, movie, text), in input order.
ANSWERS = [
    (100, 10, "six"),
    (100, 10, "5"),
    (100, 10, "1"),
    (100, 70, "5"),
    (101, 10, "0"),
    (1, 30, "4"),
    (102, 40, "5"),
]


@pytest.fixture
def model(spark):
    train = make_labelled_ratings(spark, SMALL_RATINGS).selectExpr(
        "*", "0L AS rated_at"
    )
    movies = frame(
        spark,
        [(30, " Café "), (50, None), (99, "Unrated")],
        "movie_id BIGINT, title STRING",
    )
    return Model.from_training(train, movies, ModelSettings(seed=3))


@pytest.fixture
def model_dir(model, tmp_path):
    return save_model(model, str(tmp_path / "model")).location


@pytest.fixture
def visitors_dir(tmp_path):
    answers = [(index, *answer, FEED_START) for index, answer in enumerate(ANSWERS)]
    logins = [
        (index, text, FEED_START)
        for index, text in enumerate(["1", " +01", "6", "99", "x"])
    ]
    tables = {
        "survey_answers": table("survey_answers", answers),
        "login_requests": table("login_requests", logins),
    }
    tables["score_requests"] = table("score_requests", [(0, 1, 30, FEED_START)])
    return write_tables(tmp_path / "visitors", tables)


def assert_votes_match_recount(model):
    assert collect_tuples(explode_vote_columns(model.vote_columns)) == collect_tuples(
        explode_vote_columns(count_votes(model.ratings).columns)
    )


def test_model_save_load_round_trip(spark, model, model_dir):
    save_model(model, model_dir)
    loaded = load_model(spark, model_dir)
    assert collect_tuples(loaded.ratings) == collect_tuples(model.ratings)
    assert (collect_tuples(loaded.titles), loaded.settings) == (
        [(30, " Café "), (50, None)],
        ModelSettings(seed=3),
    )


def test_rejects_duplicate_user_movie_pair(spark, model, model_dir):
    with pytest.raises(ModelError, match="user 6 rates movie 70"):
        save_model(
            replace(
                model, ratings=model.ratings.union(model.ratings.filter("user_id = 6"))
            ),
            model_dir,
        )
    with pytest.raises(ModelError, match="user 1 rates movie 10"):
        add_survey_ratings(
            open_snapshot(spark, model_dir), make_labelled_ratings(spark, [(1, 10, 1)])
        )
    assert load_model(spark, model_dir).ratings.count() == len(SMALL_RATINGS)


def test_load_distinguishes_missing_incomplete_and_wrong_schema_models(
    spark, model, tmp_path
):
    model_path = str(tmp_path)
    with pytest.raises(ModelError, match="No model has been saved"):
        load_model(spark, model_path)
    snapshot = publish(spark, model_path, {"ratings": model.ratings})
    with pytest.raises(ModelError, match="settings are missing"):
        load_model(spark, model_path)
    snapshot = snapshot.commit({}, {"settings": {}})
    with pytest.raises(ModelError, match="titles are missing"):
        load_model(spark, model_path)
    snapshot.commit({"titles": spark.range(1)})
    with pytest.raises(ModelError, match="titles with columns"):
        load_model(spark, model_path)


def test_serves_logins_and_reports_rejected_and_unserved(
    spark, model_dir, visitors_dir, tmp_path
):
    recs = serve_logins(
        spark,
        model_dir,
        f"{visitors_dir}/login_requests.parquet",
        str(tmp_path / "out"),
    )
    snapshot = open_snapshot(spark, str(tmp_path / "out"))
    assert collect_tuples(recs, "user_id", "rank", "title") == [(1, 1, " Café ")]
    assert collect_tuples(snapshot.table("refused_logins"), "user_input", "status") == [
        ("99", "unknown"),
        ("x", "malformed"),
    ]
    assert collect_tuples(snapshot.table("unserved_users")) == [
        (6, "nothing_qualifies")
    ]


def test_serves_new_users_and_reports_rejected_and_unserved(
    spark, model_dir, visitors_dir, tmp_path
):
    assert [
        row[1] for row in collect_tuples(survey_movies(spark, visitors_dir, model_dir))
    ] == [10, 20, 30, 50, 40]
    recs = serve_newcomers(
        spark,
        model_dir,
        f"{visitors_dir}/survey_answers.parquet",
        str(tmp_path / "out"),
    )
    snapshot = open_snapshot(spark, str(tmp_path / "out"))
    assert collect_tuples(recs, "user_id", "rank", "title") == [
        (100, 1, "Movie 50"),
        (100, 2, " Café "),
    ]
    assert recs.filter("rank = 1").first().confidence == "91.67%"
    assert collect_tuples(snapshot.table("rejected_answers"), "answer", "status") == [
        ("six", "not_a_number")
    ]
    assert collect_tuples(snapshot.table("unserved_users")) == [
        (1, "already_in_model"),
        (101, "no_usable_answer"),
        (102, "nothing_qualifies"),
    ]


def test_recommend_for_user_returns_top_or_all_unseen_movies(spark, model_dir):
    assert [
        row.movie_id
        for row in lookups.recommend_for_user(spark, model_dir, 1).collect()
    ] == [30]
    all_unseen = lookups.recommend_for_user(
        spark, model_dir, 1, length=99, min_probability=0
    )
    assert [row.movie_id for row in all_unseen.collect()] == [30, 50, 60, 70, 40]
    with pytest.raises(ValueError, match="no ratings of user 99"):
        lookups.recommend_for_user(spark, model_dir, 99)


def test_recommends_for_single_new_user(spark, model_dir):
    recs = lookups.recommend_for_newcomer(spark, model_dir, ["5", "0", "0", "0", "0"])
    assert [row.movie_id for row in recs.collect()] == [50, 30]
    assert lookups.recommend_for_newcomer(spark, model_dir, ["0"]).isEmpty()
    with pytest.raises(ValueError, match="Answer 2 is '6'"):
        lookups.recommend_for_newcomer(spark, model_dir, ["5", "6"])


def test_single_pair_prediction_and_nearest_raters(spark, model_dir):
    prediction = lookups.predict_pair(spark, model_dir, 1, 30)
    assert collect_tuples(prediction, "title", "probability", "prediction") == [
        (" Café ", 0.65625, 1)
    ]
    nearest_raters = lookups.list_witnesses(spark, model_dir, 1, 30).collect()
    assert [tuple(row)[2:] for row in nearest_raters] == [
        (2, 2, 2, 1),
        (4, 2, 2, 0),
        (3, 2, 1, 1),
    ]


def test_append_survey_ratings_is_idempotent(spark, model_dir, visitors_dir):
    for _ in range(2):
        updated_ratings = append_survey_ratings(spark, visitors_dir, model_dir)
        survey_ratings = updated_ratings.filter("source = 'survey'")
        assert collect_tuples(
            survey_ratings, "user_id", "movie_id", "rating", "rated_at"
        ) == [(100, 10, 5, None), (102, 40, 5, None)]
    assert load_model(spark, model_dir).ratings.count() == len(SMALL_RATINGS) + 2
    add_survey_ratings(
        open_snapshot(spark, model_dir),
        make_labelled_ratings(spark, [(100, 20, 1), (100, 80, 5)]),
    )
    assert_votes_match_recount(load_model(spark, model_dir))


def test_serving_does_not_recompute_votes(spark, model_dir, visitors_dir, monkeypatch):
    monkeypatch.delattr(votes, "_tally")
    serving_jobs = [
        lambda: serve_logins(
            spark, model_dir, f"{visitors_dir}/login_requests.parquet"
        ),
        lambda: serve_newcomers(
            spark, model_dir, f"{visitors_dir}/survey_answers.parquet"
        ),
        lambda: lookups.recommend_for_user(spark, model_dir, 1),
        lambda: lookups.recommend_for_newcomer(spark, model_dir, ["5"]),
        lambda: lookups.predict_pair(spark, model_dir, 1, 30),
        lambda: streams.stream_score_requests(spark, visitors_dir, model_dir),
        lambda: streams.stream_login_recommendations(spark, visitors_dir, model_dir),
    ]
    assert all(map_concurrently(spark, lambda job: job().count(), serving_jobs))


def find_files_without_value(model_dir, table_name, column, value):
    files = Path(model_dir, "data", table_name).rglob("*.parquet")
    return [
        path
        for path in files
        if value not in pq.read_table(path, partitioning=None)[column].to_pylist()
    ]


def test_predict_pair_reads_one_partition_per_table(spark, model, tmp_path, set_conf):
    set_conf("spark.tastevote.rowsPerBucket", 2)
    model_dir = save_model(model, str(tmp_path)).location
    assert (
        corrupt_files(find_files_without_value(model_dir, "ratings", "user_id", 1)) > 1
    )
    assert (
        corrupt_files(find_files_without_value(model_dir, "votes", "movie_id", 30)) > 1
    )
    assert collect_tuples(
        lookups.predict_pair(spark, model_dir, 1, 30), "probability"
    ) == [(0.65625,)]


def test_append_rewrites_only_affected_vote_partitions(spark, model, tmp_path):
    ratings = make_labelled_ratings(spark, random_ratings(1, n_movies=100)).selectExpr(
        "*", "0L AS rated_at"
    )
    before = save_model(Model.from_training(ratings, model.titles), str(tmp_path))
    old_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    after = add_survey_ratings(
        before, make_labelled_ratings(spark, [(500, 1, 5), (500, 2, 1)])
    )
    old_dirs = set(before.folders("votes"))
    new_dirs = set(after.folders("votes"))
    assert len(old_dirs) == len(new_dirs) == 16 and 1 <= len(new_dirs - old_dirs) <= 2
    assert old_mtimes == {path: path.stat().st_mtime_ns for path in old_mtimes}
    assert len(
        set(tmp_path.glob("data/votes/**/*.parquet")) - old_mtimes.keys()
    ) == len(new_dirs - old_dirs)
    assert_votes_match_recount(load_model(spark, str(tmp_path)))


def test_onboarded_users_get_same_recommendations_on_login(
    spark, model_dir, visitors_dir
):
    first_run, second_run = (
        collect_tuples(onboard_newcomers(spark, visitors_dir, model_dir))
        for _ in range(2)
    )
    expected_new_users = [
        (100, "joined", 1, [50, 30]),
        (101, "no_ratings", 0, []),
        (102, "joined", 1, []),
    ]
    assert first_run == second_run == [(1, "member", 2, [30]), *expected_new_users]
    assert [
        row.movie_id
        for row in lookups.recommend_for_user(spark, model_dir, 100).collect()
    ] == [50, 30]
    assert collect_tuples(onboard_newcomer(spark, model_dir, 200, ["4", "x", "0"])) == [
        (200, "joined", 1, [50, 30])
    ]
    assert_votes_match_recount(load_model(spark, model_dir))


def test_retraining_serves_better_model_and_retains_both(spark, awkward_dir, tmp_path):
    results = retrain_and_promote_model(
        spark, awkward_dir, model_dir=str(tmp_path)
    ).collect()
    served_ratings = collect_tuples(load_model(spark, str(tmp_path)).ratings)
    for row in results:
        model_ratings = collect_tuples(
            load_model(spark, str(tmp_path / row.model)).ratings
        )
        assert (
            len(model_ratings) == row.n_train
            and (model_ratings == served_ratings) == row.served
        )


def test_evaluation_rebuilds_split_from_saved_settings(spark, awkward_dir, tmp_path):
    model_dir = fit_model(
        spark,
        awkward_dir,
        str(tmp_path / "model"),
        ModelSettings(seed=9, test_fraction=0.4),
    )
    metrics = evaluate_saved_model(
        spark, awkward_dir, model_dir, str(tmp_path / "report"), n_rows=120
    ).first()
    snapshot = open_snapshot(spark, str(tmp_path / "report"))
    counts = [n for _, _, n in collect_tuples(snapshot.table("confusion_matrix"))]
    assert (
        counts == [metrics.tn, metrics.fp, metrics.fn, metrics.tp]
        and sum(counts) == 120
    )
    assert collect_tuples(snapshot.table("roc_curve"), "tpr", "fpr")[-1] == (1, 1)

    open_snapshot(spark, model_dir).commit({}, {"settings": {"seed": 10}})
    with pytest.raises(ModelError, match="trained on rows of this test side"):
        evaluate_saved_model(spark, awkward_dir, model_dir)
