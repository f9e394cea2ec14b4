"""Test that jobs match their SQL statements on the sample data plus synthetic edge-case rows."""

import math

import duckdb
import pytest

from tastevote.llm import queries, statements
from tests.comparison import assert_tables_equal
from tests.helpers import frame

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [1.0, None],
    [math.nan],
    [-math.inf],
    [-0.3, 9.0],
    *[[2.0] * 8] * 25,
]
EDGE_CASE_ROWS = {
    "embeddings": [
        (-20 * i, vector, None) for i, vector in enumerate(EDGE_CASE_VECTORS, 1)
    ],
    "documents": [
        (-1, None, None, None, None),
        (-2, "", "xx", "one", 0),
        (-3, "rare", "xx", "é", 4),
        *[(-4, "Ünï_İx A1b", "", "😀", 10)] * 10,
    ],
}


@pytest.mark.parametrize(
    ("table", "job", "statement"),
    [
        pytest.param(
            "embeddings",
            queries.compress_embeddings,
            statements.VECTOR_CODES_SQL,
            id="codes",
        ),
        pytest.param(
            "embeddings",
            queries.search_embeddings,
            statements.NEAREST_VECTORS_SQL,
            id="neighbours",
        ),
        pytest.param(
            "documents",
            queries.audit_sources,
            statements.SOURCE_DIVERGENCES_SQL,
            id="divergences",
        ),
    ],
)
def test_job_matches_its_sql(spark, sample_dir, tmp_path, table, job, statement):
    edge_case_df = frame(spark, EDGE_CASE_ROWS[table], queries.SCHEMAS[table])
    queries.read_corpus_table(spark, sample_dir, table).union(
        edge_case_df
    ).write.parquet(f"{tmp_path}/{table}.parquet")
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{tmp_path}/{table}.parquet/*.parquet')"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert len(expected) > 100
    assert_tables_equal(job(spark, str(tmp_path)).toArrow(), expected)
