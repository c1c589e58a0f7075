"""Tests that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from shelfwatch.queries import (
    get_query_registry,
    files_sql,
    listings_sql,
    models_sql,
    offers_sql,
    pages_sql,
    streams_sql,
    vacancies_sql,
)
from tests.support import assert_same_rows, run_sql

QUERIES = get_query_registry()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        pages_sql,
        files_sql,
        listings_sql,
        offers_sql,
        vacancies_sql,
        models_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


def assert_matches_sql(spark, data_dir: str, query_name: str) -> None:
    result_df = QUERIES[query_name](spark, data_dir)
    expected = run_sql(data_dir, STATEMENTS[query_name])
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in STATEMENTS:
        assert_matches_sql(spark, empty_dir, name)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
