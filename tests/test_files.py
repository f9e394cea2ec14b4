"""Tests for reading delimited files from disk. All data is synthetic, and malformed lines are intentional."""

import gzip
from pathlib import Path

import pytest

from tastevote.plans.ingestion import (
    assemble_dataset,
    load_data_folder,
    load_files,
    load_with_inferred_types,
)
from tastevote.plans.splitting import split_files
from tastevote.plans.training import (
    evaluate_model_from_files,
    fit_model,
    train_model_from_files,
)
from tastevote.sources.delimited import (
    LAYOUTS,
    RATING_FILE,
    USER_FILE,
    select_valid_rows,
    read_lines,
    select_rejected_lines,
)
from tastevote.sources.inference import parse_with_inferred_schema
from tastevote.sources.models import load_model
from tastevote.sources.store import open_snapshot
from tests import awkward_data
from tests.comparison import assert_matches_sql
from tests.helpers import collect_tuples


@pytest.fixture(scope="module")
def raw_folders(tmp_path_factory):
    """Write the edge-case line tables as raw files and return the directory for each source."""
    tables, folders = awkward_data.tables(), {}
    for kind, layout in LAYOUTS.items():
        folder = tmp_path_factory.mktemp(kind)
        for row in tables[layout.line_table].sort_by("line_id").to_pylist():
            with open(folder / row["file_name"], "ab") as file:
                file.write(
                    (row["line"] if kind == "movies" else row["line"].encode()) + b"\n"
                )
        folders[kind] = str(folder)
    return folders


@pytest.mark.parametrize("kind", LAYOUTS)
def test_raw_file_load_matches_line_table_load(spark, raw_folders, awkward_dir, kind):
    assert_matches_sql(
        load_files(spark, kind, raw_folders[kind]), awkward_dir, f"load_{kind}"
    )


def test_dataset_and_model_from_raw_files(spark, raw_folders, awkward_dir, tmp_path):
    dataset = assemble_dataset(spark, *raw_folders.values(), str(tmp_path / "dataset"))
    assert_matches_sql(dataset, awkward_dir, "build_dataset_from_files")
    rejected_df = open_snapshot(spark, str(tmp_path / "dataset")).table("rejected")
    assert {row.source for row in rejected_df.collect()} == set(LAYOUTS)

    split_sizes = train_model_from_files(
        spark, *raw_folders.values(), str(tmp_path / "model")
    ).first()
    assert split_sizes.n_train + split_sizes.n_test == dataset.count()
    ratings_from_files = collect_tuples(
        load_model(spark, str(tmp_path / "model")).ratings
    )
    assert len(ratings_from_files) == split_sizes.n_train

    typed_dir = load_data_folder(spark, *raw_folders.values(), str(tmp_path / "typed"))
    assert (
        collect_tuples(load_model(spark, fit_model(spark, typed_dir)).ratings)
        == ratings_from_files
    )
    predictions = evaluate_model_from_files(
        spark, *raw_folders.values(), str(tmp_path / "model")
    )
    assert_matches_sql(predictions, awkward_dir, "train_and_evaluate_from_files")


def test_split_files_can_be_reloaded(spark, raw_folders, awkward_dir, tmp_path):
    split_files(spark, [raw_folders["ratings"]], str(tmp_path))
    (splits_dir,) = open_snapshot(spark, str(tmp_path)).folders("sets")
    assert_matches_sql(
        load_files(spark, "ratings", f"{splits_dir}/u2.*"), awkward_dir, "load_ratings"
    )


def test_raw_lines_are_split_in_input_order_and_written_unchanged(spark, tmp_path):
    (tmp_path / "z").write_bytes(b"10\t2\t4\t9\r\n\xff broken\n9\t30\t1\t9\n")
    (tmp_path / "a").write_bytes(b"\n9\t4\t5\t9\n9\t4\t5\t9\n")
    split_files(
        spark,
        [str(tmp_path / "z"), str(tmp_path / "a")],
        str(tmp_path / "out"),
        n_folds=2,
    )
    (splits_dir,) = open_snapshot(spark, str(tmp_path / "out")).folders("sets")

    def read_split(name):
        return b"".join(
            part.read_bytes() for part in sorted(Path(splits_dir, name).glob("part-*"))
        )

    assert (
        read_split("u1.test")
        == read_split("u2.base")
        == b"\xff broken\n9\t30\t1\t9\n10\t2\t4\t9\r\n"
    )
    assert (
        read_split("u2.test") == read_split("u1.base") == b"\n9\t4\t5\t9\n9\t4\t5\t9\n"
    )
    assert (
        read_split("ua.test") == read_split("ub.base") != read_split("ua.base") == b""
    )


def test_bad_lines_are_quarantined_with_file_and_reason(spark, tmp_path):
    lines = b"1\t2\t4\t9\r\n\n  \n1\t2\t4\nx\t2\t4\t9\n1\t2\t6\t9\n1\t\xff\t4\t9\n 3 \t4\t3.5\t0"
    (tmp_path / "a.tsv").write_bytes(lines)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        loaded_df = load_files(spark, "ratings", str(tmp_path / "a.tsv"), output_dir)
    assert collect_tuples(loaded_df) == [(1, 2, 4.0, 9, 1), (3, 4, 3.5, 0, 0)]
    assert collect_tuples(open_snapshot(spark, output_dir).table("rejected")) == [
        ("a.tsv", "1\t2\t4", "expected 4 fields, found 3"),
        ("a.tsv", "1\t2\t6\t9", "bad rating"),
        ("a.tsv", "1\t�\t4\t9", "bad movie_id"),
        ("a.tsv", "x\t2\t4\t9", "bad user_id"),
    ]


def test_read_lines_preserves_file_and_line_order_across_partitions(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 700)
    set_conf("spark.sql.files.openCostInBytes", 1)
    lines = [str(number * 7919 % 1000) for number in range(1000)]
    (tmp_path / "z").write_text("\n".join(lines[:900]))
    (tmp_path / "m.gz").write_bytes(gzip.compress("\n".join(lines[900:950]).encode()))
    (tmp_path / "a").write_text("\n".join(lines[950:]))
    lines_df = read_lines(
        spark, [str(tmp_path / name) for name in ("z", "m.gz", "a")], RATING_FILE
    )
    assert [line for _, line in collect_tuples(lines_df, "line_id", "line")] == lines


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "users").write_text("1|2.5|00420|\n2|3|A1B2C|\nbroken\n\n")
    lines_df = read_lines(spark, str(tmp_path / "users"), USER_FILE, ordered=False)
    parsed_df = parse_with_inferred_schema(
        lines_df, "|", ["id", "score", "zip_code", "note"]
    )
    assert collect_tuples(select_rejected_lines(parsed_df)) == [
        ("users", "broken", "expected 4 fields, found 1")
    ]
    valid_df = select_valid_rows(parsed_df)
    assert valid_df.dtypes == [
        ("id", "bigint"),
        ("score", "double"),
        ("zip_code", "string"),
        ("note", "string"),
    ]
    assert collect_tuples(valid_df) == [
        (1, 2.5, "00420", None),
        (2, 3.0, "A1B2C", None),
    ]
    with pytest.raises(ValueError, match="4 fields"):
        parse_with_inferred_schema(lines_df, "|", ["id"])


def test_load_with_inferred_types_reconciles_line_counts(spark, awkward_dir, tmp_path):
    loaded_df = load_with_inferred_types(spark, awkward_dir, output_dir=str(tmp_path))
    lines = [
        line.removesuffix(b"\r")
        for line in awkward_data.tables()["movie_lines"]["line"].to_pylist()
    ]
    snapshot = open_snapshot(spark, str(tmp_path))
    counts = dict(collect_tuples(snapshot.table("line_counts")))
    assert (
        counts["good"]
        == loaded_df.count()
        == sum(line.count(b"|") == 23 for line in lines)
    )
    assert counts["rejected"] == snapshot.table("rejected").count() and counts.get(
        "blank", 0
    ) == lines.count(b"")
    assert sum(counts.values()) == len(lines) and len(loaded_df.columns) == 24
