"""Tests for table and ledger writes, including failures and concurrent writers."""

from __future__ import annotations

import shutil
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, raise_error

from menagerie.operators.frames import create_local_dataframe
from menagerie.sources.commits import CommitLog
from menagerie.sources.ledger import Load
from menagerie.sources.table import Table
from tests.builders import count_row_occurrences, local_path, collect_sorted_rows

SCHEMA = "a int, b string, value int"


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.audit("things", SCHEMA)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, SCHEMA).coalesce(1)


def test_missing_table_reads_as_empty_only_with_declared_schema(warehouse, table):
    assert not table.exists() and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.audit("undeclared").read()


def test_upsert_replaces_matched_inserts_new_and_keeps_unmatched_rows(table, frame):
    table.upsert(frame((1, "x", 0), (1, "y", 0), (2, "x", 0), (None, "x", 0)), ["a"])
    inserted_count = table.upsert(
        frame((1, None, 1), (3, "x", 1), (3, "x", 1), (None, "x", 1)), ["a"]
    )
    assert inserted_count == 4
    expected = [(None, 0), (None, 1), (1, 1), (2, 0), (3, 1), (3, 1)]
    assert collect_sorted_rows(table.read(), "a", "value") == expected


def test_random_write_sequence_matches_reference_model(spark, table, frame):
    rng = Random(2)
    expected = [(a, b, -1) for a in range(40) for b in "xy"]
    table.overwrite(frame(*expected))

    def generate_rows(step: int) -> list[tuple]:
        row_count = rng.randint(0, 3)
        return [
            (rng.choice([None, *range(6)]), rng.choice("xy"), step)
            for _ in range(row_count)
        ]

    for step in range(16):
        rows, key_length = generate_rows(step), 1 if step < 11 else 2
        deletes = [[], rows, rows, generate_rows(step)][step % 4]
        if step % 4 == 0:
            table.append(frame(*rows))
        else:
            table.upsert(
                frame(*rows),
                ["a", "b"][:key_length],
                None if deletes is rows else frame(*deletes),
            )
        table.compact(above=5)
        deleted_keys = {
            row[:key_length] for row in deletes if None not in row[:key_length]
        }
        expected = [
            row for row in expected if row[:key_length] not in deleted_keys
        ] + rows
        assert count_row_occurrences(table.read()) == Counter(
            expected
        ), f"after step {step}"

    assert count_row_occurrences(spark.sql(table.select_statement())) == Counter(
        expected
    )
    table.compact()
    assert count_row_occurrences(table.read_with_replaced()) == Counter(expected)


def test_failed_write_leaves_rows_and_metadata_unchanged(table, frame):
    table.append(frame((1, "x", 0)), {"progress": "one"})
    failing_df = frame((1, "x", 1)).withColumn("value", raise_error("lost").cast("int"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, ["a"], notes={"progress": "two"})
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert (collect_sorted_rows(table.read()), table.note("progress")) == (
        [(1, "x", 0)],
        "one",
    )


def test_overwrite_preserves_reader_snapshot_and_reports_unused_folders(table, frame):
    table.overwrite(frame((1, "x", 0)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", col("value") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "x", 0)],
        [(1, "x", 1)],
    )
    [unused_folder] = table.unused_folders()
    assert all(
        unused_folder.rsplit("/", 1)[1] in file for file in snapshot_df.inputFiles()
    )


def test_append_rejects_schema_mismatch(table, frame):
    with pytest.raises(ValueError, match="holds"):
        table.append(frame((1, "x", 0)).drop("b"))


def test_copied_table_reads_its_own_files(warehouse, table, frame):
    table.append(frame((1, "x", 0)))
    copied_table = warehouse.audit("copy")
    shutil.copytree(local_path(table.folder), local_path(copied_table.folder))
    assert collect_sorted_rows(copied_table.read()) == [(1, "x", 0)]
    assert all("/copy/" in file for file in copied_table.read().inputFiles())


def test_commit_log_returns_latest_commit(warehouse):
    log = CommitLog(warehouse.root)
    assert log.latest() == (0, {})
    for version in range(1, 19):
        log.publish({"number": version}, after=version - 1)
        assert log.latest() == (version, {"number": version})


def test_concurrent_ledger_append_fails_on_commit_conflict(warehouse):
    first_writer = warehouse.ledger("types")
    second_writer = warehouse.ledger("types")
    first_writer.append(Load("data/a", "data/a"))
    with pytest.raises(FileExistsError):
        second_writer.append(Load("data/b", "data/b"))
    assert warehouse.ledger("types").loads == first_writer.loads
