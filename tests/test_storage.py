"""Tests for published snapshots and scratch tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tastevote.sources import store
from tastevote.sources.store import Append, Upsert, open_snapshot, publish
from tastevote.workspace import (
    iterate_to_fixed_point,
    map_concurrently,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.helpers import corrupt_files, frame, collect_tuples


def first_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file:"))


def test_rerun_replaces_output_without_affecting_existing_readers(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    first = publish(
        spark, str(tmp_path), {"a": spark.range(2), "b": spark.range(1)}, {"run": 1}
    )
    publish(spark, str(tmp_path), {"a": spark.range(3)})
    latest = open_snapshot(spark, str(tmp_path))
    assert (list(latest.tables), latest.properties, latest.table("a").count()) == (
        ["a"],
        {},
        3,
    )
    assert first.table("a").count() == 2 and (tmp_path / "notes.txt").exists()


def test_failed_run_publishes_no_tables(spark, tmp_path):
    publish(spark, str(tmp_path), {"a": spark.range(2)})
    failing_df = spark.range(1).selectExpr("CAST(raise_error('stopped') AS INT) AS id")
    with pytest.raises(PySparkException, match="stopped"):
        publish(spark, str(tmp_path), {"a": spark.range(5), "b": failing_df})
    assert open_snapshot(spark, str(tmp_path)).table("a").count() == 2
    assert publish(spark, str(tmp_path), {"a": spark.range(7)}).table("a").count() == 7


def test_rejects_commit_from_stale_snapshot(spark, tmp_path):
    snapshot = open_snapshot(spark, str(tmp_path))
    snapshot.commit({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        snapshot.commit({"a": spark.range(2)})
    assert open_snapshot(spark, str(tmp_path)).table("a").count() == 1


def test_compaction_preserves_appends_and_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "_COMPACT_AFTER", 3)
    snapshot = open_snapshot(spark, str(tmp_path))
    for step in range(1, 6):
        df = frame(spark, [(0, step), (step, None)], "key INT, value INT")
        snapshot = snapshot.commit({"log": Append(df), "latest": Upsert(df, ["key"])})
    assert snapshot.table("log").count() == 10
    assert collect_tuples(snapshot.table("latest")) == [
        (0, 5),
        *((step, None) for step in range(1, 6)),
    ]
    assert len(snapshot.folders("latest")) <= 3


def test_small_changes_read_and_compact_only_affected_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "_COMPACT_AFTER", 2)
    snapshot, unaffected_dirs = open_snapshot(spark, str(tmp_path)), None
    for step in range(9):
        df = frame(
            spark,
            [(key, step) for key in ([5] if step else range(8))],
            "key INT, value INT",
        )
        snapshot = snapshot.commit(
            {"log": Append(df, "key % 4"), "latest": Upsert(df, ["key"], "key % 4")}
        )
        unaffected_dirs = unaffected_dirs or {
            folder for folder in snapshot.folders("latest") if not folder.endswith("=1")
        }
    assert collect_tuples(snapshot.table("latest")) == [
        (key, 8 if key == 5 else 0) for key in range(8)
    ]
    assert (
        snapshot.table("log").count() == 16
        and len(snapshot.folders("log")) == len(snapshot.folders("latest")) == 5
    )
    assert corrupt_files(tmp_path.glob("data/**/*=[023]/*.parquet")) >= 6
    assert collect_tuples(snapshot.table("latest", touched_by=df)) == [(1, 0), (5, 8)]
    assert (
        unaffected_dirs < set(snapshot.folders("latest"))
        and snapshot.table("log", touched_by=df.limit(0)).isEmpty()
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'ratings'"):
        open_snapshot(spark, str(tmp_path / "nowhere")).table("ratings")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        files = [
            first_input_file(df)
            for df in map_concurrently(
                spark, materialize, [spark.range(1), spark.range(2)]
            )
        ]
        assert all(
            file.exists()
            and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert (
        not any(file.exists() for file in files) and first_input_file(outer_df).exists()
    )


def test_fixed_point_iteration_keeps_only_final_state(spark):
    with scratch_scope(spark):
        result = iterate_to_fixed_point(
            lambda df: df.selectExpr("id DIV 2 AS id"), spark.range(5, 6), "sum(id)"
        )
        assert collect_tuples(result) == [(0,)]
        assert len(list(first_input_file(result).parent.parent.iterdir())) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
