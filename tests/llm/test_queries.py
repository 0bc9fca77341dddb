"""Tests that corpus queries with a SQL equivalent match its results in DuckDB."""

import pytest

from headcount.llm import queries
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpus import connect_duckdb

CASES = [
    (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
    (queries.embedding_components, queries.EMBEDDING_COMPONENTS_SQL),
    (queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL),
]


@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql_on_sample_data(
    spark, sample_tables, query, statement
):
    result_df = query(spark, sample_tables)
    expected = connect_duckdb(sample_tables).sql(statement)
    assert result_df.columns == expected.columns
    assert (
        collect_multiset(result_df)
        == to_multiset(*expected.fetchall())
        != to_multiset()
    )


@pytest.mark.parametrize("query", [queries.license_notices, queries.benchmark_leaks])
def test_text_scans_avoid_python_udfs_and_cross_joins(
    spark, sample_tables, plans_run, query
):
    query(spark, sample_tables).collect()
    assert not plans_run() & {"python", "cross join"}
