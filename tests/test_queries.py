"""Tests that queries with reference SQL match its results and use scalable execution plans."""

import inspect
import sys

import pytest

from headcount.plans.catalog import all_queries
from tests.builders import assert_matches_sql

# These queries read stored documents in chunks, which Spark's built-in readers don't support.
READ_FILES_IN_PYTHON = {"state_report", "topic_report", "report_document_publish"}


def queries_with_sql():
    """Pair each SQL constant with the query that is defined right before it."""
    queries = all_queries()
    for module_name in sorted({query.__module__ for query in queries.values()}):
        query = None
        for name, value in vars(sys.modules[module_name]).items():
            if inspect.isfunction(value) and queries.get(name) is value:
                query = value
            elif name.endswith("_SQL") and query:
                yield pytest.param(query, value, id=query.__name__)


CASES = list(queries_with_sql())


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_sample_data(spark, sample_tables, plans_run, query, statement):
    assert_matches_sql(query(spark, sample_tables), sample_tables, statement)
    assert plans_run() == (
        {"python"} if query.__name__ in READ_FILES_IN_PYTHON else set()
    )


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_tables, as_if_large, query, statement
):
    assert_matches_sql(query(spark, awkward_tables), awkward_tables, statement)


def test_only_estimates_and_models_lack_reference_sql():
    queries_without_sql = {
        q
        for name, q in all_queries().items()
        if name not in {case.id for case in CASES}
    }
    modules = {query.__module__.rpartition(".")[2] for query in queries_without_sql}
    assert modules == {"estimates", "predictions", "topics"}
