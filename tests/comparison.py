"""Compare Spark results with DuckDB's."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastevote.plans.sql import statement
from tastevote.sources.tables import SCHEMAS

# Floating-point sums may round differently in the ninth decimal place.
TOLERANCE = 1.5e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables present in `data_dir`."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query and return its rows as tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def fetch_shared_rows(data_dir: str, cte_name: str, columns: str) -> list[tuple]:
    """Return the rows of a shared CTE, such as 'kept' or 'listed'."""
    return fetch_sql_rows(
        data_dir,
        f"WITH {statement(f'shared/{cte_name}')} SELECT {columns} FROM {cte_name}",
    )


def assert_matches_sql(result: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that `result` has the same columns, types and rows as the named SQL query."""
    assert_tables_equal(result.toArrow(), run_sql(data_dir, statement(query_name)))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _schema_signature(actual) == _schema_signature(expected)
    assert len(actual) == len(expected)
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=0,
                atol=TOLERANCE,
                err_msg=field.name,
            )
        elif pa.types.is_list(field.type):
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {field.name}"
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def _schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]
