"""Account erasure matches a rebuild without those accounts, and a run only ever deletes its own files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tastevote.operators.votes import explode_vote_columns
from tastevote.plans.erasure import (
    erase_accounts,
    erase_closed_accounts,
    list_superseded,
)
from tastevote.sources import store
from tastevote.sources.models import Model, load_model, read_model, save_model
from tests.awkward_data import table, write_tables
from tests.helpers import (
    SMALL_RATINGS,
    corrupt_files,
    frame,
    make_labelled_ratings,
    collect_tuples,
)

RETAINED_USER_IDS = [1, 3, 4, 7]


def save_and_read_model(spark, ratings, model_dir):
    ratings_df = make_labelled_ratings(spark, ratings).selectExpr("*", "0L AS rated_at")
    movies_df = frame(
        spark, [(10, "Ten"), (70, "Seventy")], "movie_id BIGINT, title STRING"
    )
    return read_model(
        save_model(
            Model.from_training(ratings_df, movies_df),
            str(model_dir),
            {"report": ratings_df.select("user_id")},
        )
    )


def collect_model_tables(model):
    tables = (
        model.ratings,
        explode_vote_columns(model.vote_columns),
        model.rater_counts,
        model.titles,
    )
    return [collect_tuples(df) for df in (*tables, model.snapshot.table("report"))]


def read_user_ids(files):
    tables = (pq.read_table(path, partitioning=None) for path in files)
    return {
        user
        for rows in tables
        if "user_id" in rows.column_names
        for user in rows["user_id"].to_pylist()
    }


@pytest.fixture
def data_dir(tmp_path):
    ratings = table(
        "ratings", [(line, *rating, 0) for line, rating in enumerate(SMALL_RATINGS)]
    )
    users = table(
        "users", [(user, None, None, None, None) for user in RETAINED_USER_IDS]
    )
    return write_tables(tmp_path / "data", {"ratings": ratings, "users": users})


@pytest.mark.parametrize("rows_per_bucket", [3, 1000])
def test_new_store_files_contain_no_erased_ratings(
    spark, data_dir, tmp_path, set_conf, caplog, rows_per_bucket
):
    set_conf("spark.tastevote.rowsPerBucket", rows_per_bucket)
    movies_df = erase_closed_accounts(spark, data_dir, str(tmp_path / "store"))
    assert (70, 1, 0, 0, 0, 0) in collect_tuples(
        movies_df
    ) and "may still hold" not in caplog.text
    assert read_user_ids((tmp_path / "store").rglob("*.parquet")) == set(
        RETAINED_USER_IDS
    )


def test_erasure_matches_rebuild_after_failure_and_retry(
    spark, data_dir, tmp_path, monkeypatch
):
    model = save_and_read_model(spark, SMALL_RATINGS, tmp_path / "model")
    users_path = f"{data_dir}/users.parquet"
    before = collect_model_tables(model)
    location = model.snapshot.location

    def failing_rename(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(store.FileSystem, "rename", failing_rename)
        erase_accounts(spark, location, users_path)
    assert collect_model_tables(load_model(spark, location)) == before

    rebuilt = collect_model_tables(
        save_and_read_model(
            spark,
            [row for row in SMALL_RATINGS if row[0] in RETAINED_USER_IDS],
            tmp_path / "rebuilt",
        )
    )
    for n_erased in (7, 0):
        assert (
            sum(
                row.n_erased
                for row in erase_accounts(spark, location, users_path).collect()
            )
            == n_erased
        )
        assert collect_model_tables(load_model(spark, location)) == rebuilt

    # Files from other runs remain. They are listed as superseded, and the current version does not depend on them.
    assert collect_model_tables(model) == before
    superseded_dirs = [
        Path(row.folder) for row in list_superseded(spark, location).collect()
    ]
    superseded_files = {
        path for folder in superseded_dirs for path in folder.rglob("*.parquet")
    }
    assert read_user_ids(
        set(Path(location).rglob("*.parquet")) - superseded_files
    ) == set(RETAINED_USER_IDS)
    assert (
        corrupt_files(superseded_files)
        and collect_model_tables(load_model(spark, location)) == rebuilt
    )


def test_list_superseded_raises_for_non_store_directory(spark, tmp_path):
    (tmp_path / "data" / "notes").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        list_superseded(spark, str(tmp_path))


def test_list_superseded_excludes_directories_referenced_by_parent_store(
    spark, tmp_path
):
    first = store.publish(spark, f"{tmp_path}/inner", {"ids": spark.range(1)})
    store.republish(first, str(tmp_path), {})
    second, _ = (
        store.publish(spark, first.location, {"ids": spark.range(1)}) for _ in range(2)
    )
    assert collect_tuples(list_superseded(spark, first.location)) == [
        tuple(second.folders("ids"))
    ]
