"""Schemas and readers for the service's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastevote.filesystem import FileSystem
from tastevote.functions.attributes import GENRE_FLAGS
from tastevote.sources.store import open_snapshot

SCHEMAS = {
    "ratings": "line_no BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT",
    "users": "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING",
    "movies": (
        "movie_id BIGINT, title STRING, release_date STRING, video_release_date STRING, imdb_url STRING, "
        + ", ".join(f"{flag} INT" for flag in GENRE_FLAGS)
    ),
    "movie_content": "movie_id BIGINT, synopsis STRING, embedding ARRAY<FLOAT>",
    "rating_events": (
        "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT, "
        "arrived_at TIMESTAMP_NTZ"
    ),
    "score_requests": "request_id BIGINT, user_id BIGINT, movie_id BIGINT, requested_at TIMESTAMP_NTZ",
    "login_requests": "request_id BIGINT, user_input STRING, requested_at TIMESTAMP_NTZ",
    "survey_answers": (
        "answer_id BIGINT, user_id BIGINT, movie_id BIGINT, answer STRING, answered_at TIMESTAMP_NTZ"
    ),
    "rating_lines": "line_id BIGINT, file_name STRING, line STRING",
    "user_lines": "line_id BIGINT, file_name STRING, line STRING",
    "movie_lines": "line_id BIGINT, file_name STRING, line BINARY",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`. It may point to a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data at `path` using the schema of table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, falling back to the table of that name published there by a load job."""
    path = table_path(data_dir, name)
    if (
        not FileSystem(spark, path).exists(path)
        and name in (snapshot := open_snapshot(spark, data_dir)).tables
    ):
        return snapshot.table(name).select(
            *(column.split()[0] for column in SCHEMAS[name].split(","))
        )
    return read_path(spark, path, name)


def stream_path(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive at `path`, using the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts folders and glob patterns, so match a single file with a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from `data_dir` as a stream."""
    return stream_path(spark, table_path(data_dir, name), name, files_per_batch)
