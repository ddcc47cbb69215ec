"""Tests for the CLI commands, run in sequence on a synthetic crawl."""

from __future__ import annotations

import pytest

from menagerie.cli import main
from menagerie.streaming.ingest import request_queue
from menagerie.streaming.registry import STREAMS
from tests.builders import (
    build_ability,
    build_creature,
    day,
    lake_file_path,
    add_row_ids,
    write_lake_file,
    build_response_row,
    collect_sorted_rows,
    text,
    build_type,
    url,
    version,
    write_table,
)


@pytest.fixture
def data(tmp_path) -> list[str]:
    """Write the input tables as directories so they also work as streaming sources."""
    documents = {
        "creatures": build_creature(1),
        "types": build_type(1),
        "abilities": build_ability(1),
    }
    tables = {
        "api_listing": [(url("creatures", 1), None, day(128))],
        "api_responses": add_row_ids(
            build_response_row(entity, 1, doc) for entity, doc in documents.items()
        ),
        "lake_lines": [
            (lake_file_path("creatures", "waiting"), 1, text(build_creature(2)))
        ],
        "raw_creatures": [version(build_creature(3))],
        "raw_types": [],
        "raw_abilities": [],
    }
    for name, rows in tables.items():
        write_table(tmp_path / f"data/{name}.parquet/part.parquet", name, rows)
    return ["--data", str(tmp_path / "data")]


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.root.uri])


def test_each_stage_runs_as_separate_command(warehouse, data, run, capsys):
    assert run("extract", *data) == 0
    assert run("load", "--at", "2025-05-15T04:00+02:00") == 0
    assert [run(stage) for stage in ("transform", "test", "analyze")] == [0, 0, 0]
    assert (
        "| creature-1 | 69 | type-1 |"
        in (warehouse.reports / "analytics_report.md").read_text()
    )
    assert [
        run("monitor", "--at", as_of) for as_of in ("2025-05-16", "2025-05-19")
    ] == [0, 3]

    query = """
        SELECT concat_ws('/', d.creature_name, s.weight, r.loaded_at)
        FROM marts.dim_creature AS d
        JOIN staging.creatures AS s USING (creature_id)
        JOIN raw.creatures AS r ON r.id = creature_id
    """
    assert run("sql", query) == 0
    assert "creature-1/69/2025-05-15 02:00:00" in capsys.readouterr().out


def test_invalid_data_returns_dedicated_exit_code(warehouse, run):
    write_lake_file(
        warehouse, lake_file_path("creatures", "a"), build_creature(1), "made-up junk"
    )
    assert [run("load", "--strict"), run("load"), run("transform")] == [3, 0, 3]


def test_data_tests_raise_on_missing_warehouse(run):
    with pytest.raises(FileNotFoundError):
        run("test")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_available_data_and_terminates(warehouse, data, run, name):
    write_lake_file(warehouse, lake_file_path("types", "a"), build_type(1))
    assert run("stream", name, *data) == 0
    assert (warehouse.streams / f"{name}/commits/0").exists()


def test_named_query_writes_result(spark, data, tmp_path):
    output_path = str(tmp_path / "result")
    assert main(["query", "new_creature_ids", *data, "--output", output_path]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path), "creature_id") == [(1,)]
