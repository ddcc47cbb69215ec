"""Tests for writing and reading data lake files."""

from __future__ import annotations

from datetime import date, datetime
from unittest.mock import Mock

import pytest

from menagerie.operators.frames import create_local_dataframe
from menagerie.sources import files
from menagerie.sources.inputs import LAKE_LINE_SCHEMA
from tests.builders import (
    lake_file_path,
    local_path,
    write_lake_file,
    collect_sorted_rows,
)

LAST_SECOND_OF_MARCH_9 = datetime(2025, 3, 9, 23, 59, 59)


@pytest.fixture
def documents(spark):
    def build(*pairs: tuple[str, str]):
        rows = [(entity, LAST_SECOND_OF_MARCH_9, body) for entity, body in pairs]
        return create_local_dataframe(
            spark, rows, "entity string, fetched_at timestamp_ntz, body string"
        )

    return build


def read_lake_files(warehouse) -> dict[str, str]:
    root = local_path(warehouse.lake.root)
    return {
        str(path.relative_to(root)): path.read_text("utf-8")
        for path in root.rglob("*.jsonl")
    }


def test_append_preserves_document_as_single_line_in_date_partition(
    warehouse, documents
):
    warehouse.lake.append(documents(("types", '{"z": 1.50,\r\n "a": "é\\n\\u00e9"}')))
    [(path, content)] = read_lake_files(warehouse).items()
    assert path.startswith("types/year=2025/month=03/day=09/")
    assert content == '{"z": 1.50, "a": "é\\n\\u00e9"}\n'


def test_append_adds_files_only_for_non_empty_batches(warehouse, documents):
    batches = [documents(("types", "{}")), documents(), documents(("types", "{}"))]
    assert [warehouse.lake.append(batch_df) for batch_df in batches] == [1, 0, 1]
    assert list(read_lake_files(warehouse).values()) == ["{}\n", "{}\n"]


def test_interrupted_named_batch_resumes_idempotently(
    warehouse, documents, monkeypatch
):
    batch_df = documents(("creatures", '{"id": 1}'), ("types", '{"id": 2}'))
    original_move = files.move_files

    def fail_on_creatures(root, folders, target) -> int:
        if "=creatures/" in folders[0]:
            raise InterruptedError
        return original_move(root, folders, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_files", fail_on_creatures)
        warehouse.lake.append(batch_df, "seven")
    assert list(read_lake_files(warehouse).values()) == ['{"id": 2}\n']

    assert [warehouse.lake.append(batch_df, "seven") for _ in range(2)] == [1, 0]
    assert sorted(read_lake_files(warehouse).values()) == ['{"id": 1}\n', '{"id": 2}\n']


def test_preserves_special_file_names_and_ignores_unexpected_paths(spark, warehouse):
    special_names = ("a b", "50%20+é", "[1]{2}*?#", "k=v", "_a", ".b", "", "10:00")
    paths = sorted(lake_file_path("types", name) for name in special_names)
    ignored_paths = [
        "types/x.jsonl",
        paths[0] + ".tmp",
        "moves/a/b/c/x.jsonl",
        "types/a/b/c/d/x.jsonl",
    ]
    lines = [
        (path, line_no, f"line {line_no}")
        for path in paths + ignored_paths
        for line_no in (2, 1)
    ]
    warehouse.lake.restore(create_local_dataframe(spark, lines, LAKE_LINE_SCHEMA))

    assert read_lake_files(warehouse)[paths[0]] == "line 1\nline 2\n"
    assert collect_sorted_rows(warehouse.lake.files()) == [
        ("types", path, 14) for path in paths
    ]
    actual = collect_sorted_rows(
        warehouse.lake.read_files(warehouse.lake.files(), 14 * len(paths))
    )
    assert actual == [(path, f"line {line_no}") for path in paths for line_no in (1, 2)]


@pytest.mark.parametrize(
    ("source_file", "error"),
    [("../outside.jsonl", ValueError), ("kept.jsonl", FileExistsError)],
)
def test_restore_rejects_path_traversal_and_overwrites(
    spark, warehouse, source_file, error
):
    write_lake_file(warehouse, "kept.jsonl", "old")
    with pytest.raises(error):
        warehouse.lake.restore(
            create_local_dataframe(spark, [(source_file, 1, "new")], LAKE_LINE_SCHEMA)
        )
    assert read_lake_files(warehouse) == {"kept.jsonl": "old\n"}


def test_read_days_prunes_partitions_outside_date_range(warehouse, monkeypatch):
    monkeypatch.setattr(
        files, "list_files", list_files_spy := Mock(wraps=files.list_files)
    )
    for day_of_may in (1, 2, 3, 4, 32):
        write_lake_file(
            warehouse, lake_file_path("types", "x", day_of_may), "line", " \t", ""
        )
    lines_df = warehouse.lake.read_days(date(2025, 5, 2), date(2025, 5, 3))
    assert collect_sorted_rows(lines_df, "lake_day") == [
        (date(2025, 5, 2),),
        (date(2025, 5, 3),),
    ]
    assert len(list_files_spy.call_args.args[1]) == 2


def test_completed_stream_batches_leave_single_marker(warehouse, documents):
    for batch_id in range(2):
        warehouse.lake.append(documents(("types", "{}")), f"stream-{batch_id}")
    assert warehouse.lake.root.glob("_landing/*") == ["_landing/completed-stream"]


def test_each_line_is_read_once_across_split_boundaries(warehouse, monkeypatch):
    monkeypatch.setattr(files, "SPLIT_BYTES", 7)
    lines = [f"{index}{'é' * (index % 9)}" for index in range(60)]
    write_lake_file(
        warehouse, lake_file_path("types", "x"), *lines[:30], "\r\n".join(lines[30:])
    )
    lines_df = warehouse.lake.read_days(date.min, date.max)
    assert collect_sorted_rows(lines_df, "line_text") == sorted(zip(lines))
