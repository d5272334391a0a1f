"""Check that corpus queries expressible in SQL match their DuckDB reference queries."""

from __future__ import annotations

import duckdb
import pytest

from ordermill.llm import duckdb_sql, queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, duckdb_sql.LINE_DEDUP),
        (queries.exact_dedup, duckdb_sql.EXACT_DEDUP),
    ],
    ids=["line_dedup", "exact_dedup"],
)
def test_query_matches_duckdb_reference(spark, sample_data, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(query(spark, sample_data).toArrow(), expected)
