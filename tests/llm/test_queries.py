"""Test invariants of all corpus queries and compare selected ones with their SQL definitions."""

from __future__ import annotations

import inspect
from collections import Counter

import duckdb
import pytest

from menagerie.llm import queries
from menagerie.llm.definitions import get_query_sql
from tests.llm.corpora import rows, write_corpus

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_corpus(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.near_duplicate_components]
)
def test_query_matches_sql_definition_on_sample_corpus(spark, sample_snapshot, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_snapshot}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(get_query_sql(query)).fetchall()
    assert rows(query(spark, sample_snapshot)) == Counter(expected)
