"""Infer the schema of a delimited file that has no header or declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastevote.sources.delimited import split_fields, with_status

_VALUE_KINDS = ("empty", "integer", "decimal", "text")
_VALUE_KIND_SQL = r"""
    CASE WHEN trim(value) = '' THEN 'empty'
         WHEN trim(value) RLIKE r'^[+-]?[0-9]{1,18}\z' THEN 'integer'
         WHEN trim(value) RLIKE r'^[+-]?[0-9]+(\.[0-9]+)?\z' THEN 'decimal'
         ELSE 'text'
    END"""
_INFERRED_TYPE_SQL = """
    CASE WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string'
         WHEN n_decimal > 0 THEN 'double'
         ELSE 'bigint'
    END"""


def profile_fields(lines: DataFrame, separator: str) -> DataFrame:
    """Return one row per field with the narrowest type that fits all its values and the value count per kind.

    Only lines with the most common field count are profiled, so malformed lines cannot misalign the columns.
    All of those lines are scanned, without sampling.
    """
    split_lines = _split_non_empty_lines(lines, separator)
    most_common_width = (
        split_lines.groupBy("width")
        .count()
        .orderBy(F.desc("count"), F.desc("width"))
        .limit(1)
    )
    return (
        split_lines.join(most_common_width, "width", "left_semi")
        .selectExpr("posexplode(fields) AS (index, value)")
        .selectExpr("index + 1 AS field_no", f"{_VALUE_KIND_SQL} AS kind")
        .groupBy("field_no")
        .agg(
            *(F.expr(f"count_if(kind = '{kind}') AS n_{kind}") for kind in _VALUE_KINDS)
        )
        .selectExpr(
            "field_no",
            f"{_INFERRED_TYPE_SQL} AS inferred_type",
            *(f"n_{kind}" for kind in _VALUE_KINDS),
        )
    )


def parse_with_inferred_schema(
    lines: DataFrame, separator: str, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Parse lines like `parse_lines`, using inferred types. `column_names` defaults to `field_1`, `field_2`, etc.

    No lines are dropped. Non-blank lines without the most common field count get the status 'rejected'.
    """
    fields = profile_fields(lines, separator).orderBy("field_no").collect()
    types = [field.inferred_type for field in fields] or ["string"]
    column_names = column_names or [f"field_{index + 1}" for index in range(len(types))]
    if len(column_names) != len(types):
        raise ValueError(
            f"Got {len(column_names)} column names for a file with {len(types)} fields."
        )
    columns = [
        F.expr(f"try_cast(nullif(get(fields, {index}), '') AS {sql_type})").alias(name)
        for index, (name, sql_type) in enumerate(zip(column_names, types))
    ]
    reason_sql = f"""
        CASE WHEN fields = array('') THEN 'blank'
             WHEN size(fields) != {len(types)} THEN concat('expected {len(types)} fields, found ', size(fields))
        END AS reason"""
    return with_status(
        split_fields(lines, separator).select(
            *lines.columns, *columns, F.expr(reason_sql)
        )
    )


def _split_non_empty_lines(lines: DataFrame, separator: str) -> DataFrame:
    split_lines = split_fields(lines, separator).selectExpr(
        "fields", "size(fields) AS width"
    )
    return split_lines.filter("width > 1 OR fields[0] != ''")
