"""Ingestion jobs that parse raw files into typed tables and build the dataset from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastevote.functions.ratings import liked
from tastevote.operators.dataset import build_wide_dataset
from tastevote.operators.frames import aggregate, union_with_label
from tastevote.operators.ordering import with_row_numbers
from tastevote.plans.inputs import (
    get_raw_input_paths,
    read_rating_data,
    read_rating_files,
)
from tastevote.reporting import log_rows
from tastevote.settings import DEFAULT_SETTINGS, ModelSettings
from tastevote.sources.delimited import (
    LAYOUTS,
    RATING_FILE,
    FileLayout,
    select_valid_rows,
    read_and_parse_files,
    read_lines,
    select_rejected_lines,
)
from tastevote.sources.inference import parse_with_inferred_schema, profile_fields
from tastevote.sources.store import publish
from tastevote.sources.tables import table_path
from tastevote.workspace import materialize, scratch_scope


def load_files(
    spark: SparkSession, kind: str, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw files of one kind ('ratings', 'users' or 'movies') into a typed table of the same name.

    Every valid line produces a row, including duplicates, and `line_no` records the input order in the stored table.
    Malformed lines go to the `rejected` table and do not fail the job.
    """
    with scratch_scope(spark):
        parsed = read_and_parse_files(spark, input_path, _get_layout(kind))
        valid_rows = select_valid_rows(parsed).withColumnRenamed("line_id", "line_no")
        if kind == "ratings":
            valid_rows = valid_rows.withColumn("liked", liked())
        return (
            publish(
                spark,
                output_dir,
                {kind: valid_rows, "rejected": select_rejected_lines(parsed)},
            )
            .table(kind)
            .drop("line_no")
        )


def load_data_folder(
    spark: SparkSession,
    ratings_path: str,
    users_path: str,
    movies_path: str,
    output_dir: str,
) -> str:
    """Load raw rating, user and movie files into typed tables, and return a location usable as `data_dir`."""
    with scratch_scope(spark):
        data, rejected = read_rating_files(spark, ratings_path, users_path, movies_path)
        return publish(spark, output_dir, {**vars(data), "rejected": rejected}).location


def load_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw tab-separated rating lines, and add the binary `liked` label."""
    return load_files(
        spark, "ratings", table_path(data_dir, "rating_lines"), output_dir
    )


def load_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw pipe-separated user lines. Zip codes are kept as strings."""
    return load_files(spark, "users", table_path(data_dir, "user_lines"), output_dir)


def load_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw Latin-1 movie catalogue lines with their 19 genre flags."""
    return load_files(spark, "movies", table_path(data_dir, "movie_lines"), output_dir)


def infer_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and data types of each kind of raw file from its values alone."""
    field_profiles = {
        kind: profile_fields(
            read_lines(spark, table_path(data_dir, layout.line_table), layout),
            layout.separator,
        )
        for kind, layout in LAYOUTS.items()
    }
    return union_with_label(field_profiles, "source")


def load_with_inferred_types(
    spark: SparkSession,
    data_dir: str,
    kind: str = "movies",
    output_dir: str | None = None,
) -> DataFrame:
    """Load the raw lines of one kind using an inferred schema instead of a declared one.

    Lines with the usual field count go to `rows`, and the rest to `rejected`. `line_counts` counts all lines by status.
    """
    layout = _get_layout(kind)
    with scratch_scope(spark):
        lines = read_lines(spark, table_path(data_dir, layout.line_table), layout).drop(
            "line_id"
        )
        parsed = materialize(parse_with_inferred_schema(lines, layout.separator))
        status_counts = aggregate(parsed, ["status"], n_lines="count(*)")
        tables = {
            "rows": select_valid_rows(parsed),
            "rejected": select_rejected_lines(parsed),
            "line_counts": status_counts,
        }
        snapshot = publish(spark, output_dir, tables)
    log_rows("Lines", snapshot.table("line_counts"))
    return snapshot.table("rows")


def number_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the raw rating lines globally, per file, and per user token (the line's first token)."""
    lines = read_lines(spark, table_path(data_dir, "rating_lines"), RATING_FILE)
    tokens = lines.selectExpr(
        "line_id", "file_name", r"regexp_extract(line, r'\S+', 0) AS user_token"
    )
    numbered = with_row_numbers(
        tokens,
        "line_id",
        line_position=[],
        file_position=["file_name"],
        user_ordinal=["user_token"],
    )
    return numbered.select(
        "line_id",
        "file_name",
        "line_position",
        "file_position",
        "user_token",
        "user_ordinal",
    )


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the current ratings of users and movies that meet the support thresholds as a denormalized `dataset`."""
    with scratch_scope(spark):
        dataset = build_wide_dataset(read_rating_data(spark, data_dir), settings)
        return publish(spark, output_dir, {"dataset": dataset}).table("dataset")


def assemble_dataset(
    spark: SparkSession,
    ratings_path: str,
    users_path: str,
    movies_path: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the `dataset` directly from raw rating, user and movie files, and publish it with the `rejected` lines."""
    with scratch_scope(spark):
        data, rejected = read_rating_files(spark, ratings_path, users_path, movies_path)
        tables = {"dataset": build_wide_dataset(data, settings), "rejected": rejected}
        return publish(spark, output_dir, tables).table("dataset")


def build_dataset_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and publish the dataset from the raw rating, user and movie lines in `data_dir`."""
    return assemble_dataset(spark, *get_raw_input_paths(data_dir), output_dir, settings)


def _get_layout(kind: str) -> FileLayout:
    if kind not in LAYOUTS:
        raise ValueError(f"kind must be one of {list(LAYOUTS)}, got {kind!r}")
    return LAYOUTS[kind]
