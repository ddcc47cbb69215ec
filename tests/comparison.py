"""Compare query results with their reference SQL, run by DuckDB on the same snapshot."""

from __future__ import annotations

import json
import math

import duckdb
from pyspark.sql import DataFrame

from menagerie.queries.definitions import build_definition_sql
from menagerie.sources.inputs import INPUT_SCHEMAS, input_path


def run_duckdb_query(statement: str, data_dir: str) -> list[dict]:
    """Run a DuckDB statement against a snapshot's tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    return run_duckdb_query(build_definition_sql(name), data_dir)


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(actual_rows: list[dict], expected_rows: list[dict]) -> None:
    """Assert that columns and rows match, including duplicates but ignoring row order."""
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual, expected in zip(_sort_rows(actual_rows), _sort_rows(expected_rows)):
        assert list(actual) == list(
            expected
        ), f"columns {list(actual)} instead of {list(expected)}"
        mismatched = [
            name for name in actual if not _values_match(actual[name], expected[name])
        ]
        assert not mismatched, f"{mismatched} differ:\n{actual}\ninstead of\n{expected}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    def normalize_value(name: str, value):
        is_json = name.endswith("_array") and value is not None
        return json.loads(value) if is_json else value

    rows = [
        {name: normalize_value(name, value) for name, value in row.items()}
        for row in rows
    ]
    return sorted(
        rows,
        key=lambda row: [repr(v) for v in row.values() if not isinstance(v, float)],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
