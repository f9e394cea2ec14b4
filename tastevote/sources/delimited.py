"""Read and parse headerless delimited files of ratings, users and movies.

Quotes are literal characters in these files, and malformed lines must be retained with a rejection reason, so
lines are read as text and parsed with column expressions rather than with the CSV reader.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastevote.functions.attributes import GENRE_FLAGS
from tastevote.functions.parsing import (
    age_field,
    flag_field,
    long_field,
    rating_field,
    text_field,
)
from tastevote.operators.frames import (
    ROW_COUNTER_BITS,
    ROW_INDEX_IN_PARTITION,
    union_all,
)
from tastevote.sources.tables import read_path, stream_path
from tastevote.workspace import materialize


@dataclass(frozen=True)
class Field:
    """A column in a delimited file. A line is rejected if a required field fails to parse."""

    name: str
    parse: Callable[[str], Column] = text_field
    required: bool = False


@dataclass(frozen=True)
class FileLayout:
    """The format and schema of a file type. `line_table` names the table that archives its raw lines."""

    separator: str
    encoding: str
    line_table: str
    fields: tuple[Field, ...]


RATING_FILE = FileLayout(
    separator="\t",
    encoding="UTF-8",
    line_table="rating_lines",
    fields=(
        Field("user_id", long_field, required=True),
        Field("movie_id", long_field, required=True),
        Field("rating", rating_field, required=True),
        Field("rated_at", long_field, required=True),
    ),
)
USER_FILE = FileLayout(
    separator="|",
    encoding="UTF-8",
    line_table="user_lines",
    fields=(
        Field("user_id", long_field, required=True),
        Field("age", age_field),
        Field("gender"),
        Field("occupation"),
        Field("zip_code"),
    ),
)
MOVIE_FILE = FileLayout(
    separator="|",
    encoding="ISO-8859-1",
    line_table="movie_lines",
    fields=(
        Field("movie_id", long_field, required=True),
        Field("title"),
        Field("release_date"),
        Field("video_release_date"),
        Field("imdb_url"),
        *(Field(flag, flag_field) for flag in GENRE_FLAGS),
    ),
)
LAYOUTS = {"ratings": RATING_FILE, "users": USER_FILE, "movies": MOVIE_FILE}


def read_lines(
    spark: SparkSession,
    location: str | Sequence[str],
    layout: FileLayout,
    ordered: bool = True,
) -> DataFrame:
    """Read decoded lines as `file_name`, `line` and, if `ordered`, a `line_id` that increases in read order.

    `location` is a raw file, folder or glob pattern, a sequence of these to read in order, or a table of
    archived lines if it ends in '.parquet'. Ordering raw files requires an extra scan.
    """
    return _decode(read_raw_lines(spark, location, layout, ordered), layout)


def read_raw_lines(
    spark: SparkSession,
    location: str | Sequence[str],
    layout: FileLayout,
    ordered: bool = True,
) -> DataFrame:
    """Read lines like `read_lines`, but preserve the original bytes instead of decoding them."""
    locations = [location] if isinstance(location, str) else list(location)
    if len(locations) == 1 and _is_line_table(locations[0]):
        return read_path(spark, locations[0], layout.line_table)
    return (
        _read_with_line_ids(spark, locations)
        if ordered
        else _select_lines_with_file_name(spark.read.text(locations, lineSep="\n"))
    )


def stream_lines(
    spark: SparkSession,
    location: str,
    layout: FileLayout,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream decoded lines from a folder of raw files or from a table of archived lines."""
    if _is_line_table(location):
        return _decode(
            stream_path(spark, location, layout.line_table, files_per_batch), layout
        )
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _decode(
        _select_lines_with_file_name(reader.text(location, lineSep="\n")), layout
    )


def split_fields(lines: DataFrame, separator: str) -> DataFrame:
    """Split each line into a `fields` array column, after stripping the carriage return of a CRLF line ending."""
    stripped_line = F.expr(
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    # Wrapping the split in a generator stops the optimizer from re-evaluating it for every field check.
    return lines.withColumn(
        "fields", F.explode(F.array(F.split(stripped_line, re.escape(separator))))
    )


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Add the typed columns, a `status` of 'good', 'rejected' or 'blank', and the rejection `reason`."""
    n_fields = len(layout.fields)
    typed_columns = {
        field.name: field.parse(f"get(fields, {index})")
        for index, field in enumerate(layout.fields)
    }
    field_checks = " ".join(
        f"WHEN {field.name} IS NULL THEN 'bad {field.name}'"
        for field in layout.fields
        if field.required
    )
    reason_expr = f"""
        CASE WHEN size(fields) = 1 AND trim(fields[0]) = '' THEN 'blank'
             WHEN size(fields) != {n_fields} THEN concat('expected {n_fields} fields, found ', size(fields))
             {field_checks}
        END"""
    validated_df = (
        split_fields(lines, layout.separator)
        .withColumns(typed_columns)
        .withColumn("reason", F.expr(reason_expr))
    )
    return with_status(validated_df).drop("fields")


def with_status(validated_df: DataFrame) -> DataFrame:
    """Add a `status` column derived from each line's `reason`."""
    status_expr = "CASE WHEN reason IS NULL THEN 'good' WHEN reason = 'blank' THEN 'blank' ELSE 'rejected' END"
    return validated_df.withColumn("status", F.expr(status_expr))


def read_and_parse_files(
    spark: SparkSession, location: str | Sequence[str], layout: FileLayout
) -> DataFrame:
    """Parse and materialize lines for callers that need both valid and rejected rows. Only the latter keep raw text."""
    parsed_df = parse_lines(read_lines(spark, location, layout), layout)
    return materialize(
        parsed_df.withColumn("line", F.expr("IF(status = 'rejected', line, NULL)"))
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of the valid lines, including `line_id` if present."""
    return parsed_df.filter("reason IS NULL").drop(
        "file_name", "line", "status", "reason"
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name and rejection reason."""
    return parsed_df.filter("reason != 'blank'").select("file_name", "line", "reason")


def _is_line_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _select_lines_with_file_name(text_df: DataFrame, *extra_exprs: str) -> DataFrame:
    return text_df.selectExpr("_metadata.file_name", "value AS line", *extra_exprs)


def _decode(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Decode lines using the layout's encoding. This works because the text reader passes bytes through unvalidated."""
    if layout.encoding == "UTF-8":
        return lines.withColumn("line", F.expr("make_valid_utf8(line)"))
    return lines.withColumn(
        "line", F.expr(f"decode(CAST(line AS BINARY), '{layout.encoding}')")
    )


def _read_with_line_ids(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read lines and assign monotonically increasing IDs, ranking only the file blocks to avoid a global sort.

    Each block is read sequentially by a single task, so the row index in the partition orders lines within a block.
    """
    scans = [
        _select_lines_with_file_name(
            spark.read.text(location, lineSep="\n"),
            f"{index} AS location_no",
            "_metadata.file_path",
            "_metadata.file_block_start",
            f"{ROW_INDEX_IN_PARTITION} AS row_no",
        )
        for index, location in enumerate(locations)
    ]
    lines = union_all(scans)
    block_keys = ["location_no", "file_path", "file_block_start"]
    block_no_expr = f"CAST(row_number() OVER (ORDER BY {', '.join(block_keys)}) AS BIGINT) AS block_no"
    blocks = materialize(
        lines.select(*block_keys).distinct().selectExpr(*block_keys, block_no_expr)
    )
    return lines.join(blocks, block_keys, "left").selectExpr(
        f"shiftleft(block_no, {ROW_COUNTER_BITS}) + row_no AS line_id",
        "file_name",
        "line",
    )
