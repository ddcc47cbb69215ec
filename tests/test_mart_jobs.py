"""Tests for the transform job, data quality checks, report and monitor on synthetic documents."""

from __future__ import annotations

import pytest

from menagerie.jobs import analyze, transform
from menagerie.jobs.load import load
from menagerie.jobs.monitor import monitor
from menagerie.plans.marts import AGGREGATE
from menagerie.plans.quality import DATA_TESTS
from tests.builders import (
    build_ability,
    build_creature,
    day,
    lake_file_path,
    local_path,
    write_lake_file,
    collect_sorted_rows,
    build_type,
    version,
    write_snapshot,
)


def load_documents_on_day(warehouse, load_day: int, **documents: list[dict]) -> None:
    for entity, lines in documents.items():
        write_lake_file(warehouse, lake_file_path(entity, str(load_day)), *lines)
    load(warehouse, day(load_day))


@pytest.fixture
def loaded(warehouse):
    creatures = [
        build_creature(1, [10, 101, 200, 1, 1, 1], [1, 2], weight=5),
        build_creature(2, [11, 100, 1, 1, 1, 255], [1], name="a|b", weight=70),
    ]
    types = [build_type(1), build_type(2), build_type(3)]
    load_documents_on_day(
        warehouse, 1, creatures=creatures, types=types, abilities=[build_ability(1)]
    )
    return warehouse


def test_valid_documents_pass_data_tests_and_refresh_is_idempotent(spark, loaded):
    first_run = transform.transform(loaded)
    assert (
        first_run.tests.passed
        and first_run.tests.results.count() == len(DATA_TESTS) == 27
    )
    assert collect_sorted_rows(loaded.mart(AGGREGATE).read()) == [
        ("type-1", 2, 10.5, 100.5, 100.5, 128.0),
        ("type-2", 1, 10.0, 101.0, 200.0, 1.0),
        ("type-3", 0, None, None, None, None),
    ]
    assert spark.table("staging_types").count() == 3
    assert set(transform.refresh_marts(loaded).values()) == {0}


def test_analyze_overwrites_previous_report(loaded):
    report_path = local_path(loaded.reports) / analyze.REPORT_FILE
    analyze.analyze(loaded)
    assert report_path.read_text("utf-8").count("\n_No data available._\n") == 3

    load_documents_on_day(
        loaded, 2, creatures=[build_creature(3, [1, 150], [2], name="é", weight=None)]
    )
    transform.transform(loaded, hold_back=False)
    attack_table, weight_table, attack_defense_table = analyze.analyze(loaded)
    assert attack_table == [
        "| Type | Total Creatures | Average Attack |",
        "| --- | --- | --- |",
        "| type-2 | 2 | 125.50 |",
    ]
    assert weight_table[2:] == [
        "| a|b | 70 | type-1 |",
        "| creature-1 | 5 | type-1 |",
        "| é | NULL | type-2 |",
    ]
    assert attack_defense_table[2:] == [
        "| creature-1 | type-1 | 101 | 200 | 0.51 |",
        "| é | type-2 | 150 | 0 | NULL |",
    ]
    title, note, heading, description, table, *_ = report_path.read_text("utf-8").split(
        "\n\n"
    )
    assert (title[:2], note[:2], heading[:6], description[0]) == (
        "# ",
        "> ",
        "## 1. ",
        "*",
    )
    assert table.split("\n") == attack_table


def test_monitor_alerts_on_stale_ledger_and_low_daily_volume(warehouse, tmp_path):
    snapshot = write_snapshot(
        tmp_path / "snapshot",
        raw_creatures=[version({}, load_day) for load_day in [*range(1, 9)] * 3 + [9]],
        raw_types=[version({}, load_day) for load_day in range(1, 10)],
    )
    warehouse.adopt_ledgers(snapshot)
    assert monitor(warehouse, day(11)) == [
        "abilities: last load never",
        "creatures: 1 rows on 2025-01-09, usually 3",
    ]
    statuses = collect_sorted_rows(
        warehouse.audit("source_freshness").read(), "entity", "status"
    )
    assert statuses == [
        ("abilities", "error"),
        ("creatures", "warn"),
        ("types", "warn"),
    ]
