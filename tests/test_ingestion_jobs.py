"""Tests for extract, load and compaction on synthetic documents, some deliberately invalid."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr, format_string

from menagerie.jobs import extract, transform, upkeep
from menagerie.jobs.load import MalformedLineError, load, get_quarantine_table
from menagerie.jobs.validate import screen_responses
from menagerie.operators.frames import create_local_dataframe
from menagerie.sources.crawl_log import CrawlLog
from menagerie.sources.inputs import LISTING_SCHEMA
from menagerie.sources.ledger import Ledger
from menagerie.streaming.ingest import start_loading
from tests.builders import (
    build_ability,
    build_creature,
    day,
    lake_file_path,
    write_lake_file,
    build_request_log,
    build_response_row,
    collect_sorted_rows,
    text,
    build_type,
    url,
)


def build_crawl_log(spark, listed_ids: list[int], *responses: tuple) -> CrawlLog:
    listing_rows = [
        (url("creatures", creature_id), None, day(128)) for creature_id in listed_ids
    ]
    return CrawlLog(
        create_local_dataframe(spark, listing_rows, LISTING_SCHEMA),
        build_request_log(spark, *responses),
    )


def ids(warehouse, entity: str) -> list[int | None]:
    return [
        entity_id
        for (entity_id,) in collect_sorted_rows(warehouse.ledger(entity).read(), "id")
    ]


def test_extract_lands_new_creatures_and_their_dependencies(spark, warehouse):
    write_lake_file(warehouse, lake_file_path("creatures", "old"), build_creature(1))
    write_lake_file(warehouse, lake_file_path("types", "old"), build_type(1))
    load(warehouse, day(1))
    crawl_log = build_crawl_log(
        spark,
        [1, 2, 2, 3, 5],
        build_response_row("creatures", 1, build_creature(1)),
        build_response_row("creatures", 2, None, status=503),
        build_response_row(
            "creatures",
            2,
            build_creature(2, type_ids=[1, 2], ability_ids=[7, 8]),
            second=1,
        ),
        build_response_row(
            "creatures", 3, build_creature(3, type_ids=[3], height="tall")
        ),
        build_response_row("creatures", 3, build_creature(3), second=1),
        build_response_row("creatures", 4, build_creature(4)),
        *(
            build_response_row("types", type_id, build_type(type_id))
            for type_id in (1, 2, 3)
        ),
        build_response_row("abilities", 7, build_ability(7)),
        build_response_row("abilities", 8, "<html>"),
    )
    landed_df = extract.extract(warehouse, crawl_log)

    assert collect_sorted_rows(landed_df, "entity", "id") == [
        ("abilities", 7),
        ("creatures", 2),
        ("types", 2),
    ]
    rejected_df = warehouse.audit(extract.REJECTED_RESPONSES_TABLE).read()
    assert collect_sorted_rows(
        rejected_df, "url", "verdict", "violations.field_path"
    ) == [
        (url("abilities", 8), "malformed", None),
        (url("creatures", 3), "invalid", ["$.height"]),
    ]
    load(warehouse, day(2))
    assert extract.extract(warehouse, crawl_log).isEmpty()
    assert warehouse.audit(extract.REJECTED_RESPONSES_TABLE).read().count() == 2


@pytest.mark.parametrize("streamed", [False, True])
def test_loads_hidden_files_and_paths_with_colons(warehouse, streamed):
    hidden_paths = [
        lake_file_path("types", "_a"),
        lake_file_path("types", ".b"),
        "types/x/y/_late/d.jsonl",
    ]
    paths = [
        lake_file_path("types", "extract_10:00"),
        "types/x/y:z/w/c.jsonl",
        *hidden_paths,
    ]
    for batch in (paths[:2], hidden_paths):
        for path in batch:
            write_lake_file(warehouse, path, "\ufeff{}", build_type(1))
        (
            start_loading(warehouse).awaitTermination()
            if streamed
            else load(warehouse, day(len(batch)))
        )
    assert collect_sorted_rows(
        warehouse.ledger("types").read(), "source_file"
    ) == sorted(zip(paths))
    assert (
        collect_sorted_rows(get_quarantine_table(warehouse).read(), "raw_payload")
        == [("\ufeff{}",)] * 5
    )


def test_driver_avoids_per_file_py4j_calls(spark, warehouse, monkeypatch):
    path_col = format_string(lake_file_path("types", "%d"), "id").alias("source_file")
    lines_df = spark.range(3000).select(
        path_col, expr("1 AS line_no"), expr("'{}' AS line_text")
    )
    gateway = spark.sparkContext._gateway._gateway_client
    monkeypatch.setattr(
        gateway, "send_command", send_command_spy := Mock(wraps=gateway.send_command)
    )
    warehouse.lake.restore(lines_df)
    assert load(warehouse, day(1))[1].rows_appended == 3000
    assert (
        sum(".jsonl" in call.args[0] for call in send_command_spy.call_args_list) < 10
    )


def test_repair_lands_latest_valid_document_and_records_missing_dependencies(
    spark, warehouse
):
    write_lake_file(
        warehouse,
        lake_file_path("creatures", "a"),
        build_creature(1, type_ids=[4], ability_ids=[9]),
    )
    load(warehouse, day(1))
    bodies = [build_type(4), build_type(4) | {"name": "newer"}, "{}"]
    log_df = build_request_log(
        spark,
        *(
            build_response_row("types", 4, body, second)
            for second, body in enumerate(bodies)
        ),
    )
    extract.repair_dependencies(warehouse, log_df)
    load(warehouse, day(2))
    assert collect_sorted_rows(warehouse.ledger("types").read(), "raw_payload") == [
        (text(bodies[1]),)
    ]
    assert collect_sorted_rows(
        warehouse.audit(extract.MISSING_DEPENDENCIES_TABLE).read(), "entity", "id"
    ) == [("abilities", 9)]


def test_response_validation_preserves_bodies_and_is_idempotent(spark, warehouse):
    body = text(build_type(1)).replace("{", '{\n "odds": 1.50, ', 1)
    log_df = build_request_log(
        spark,
        build_response_row("types", 1, body),
        build_response_row("types", 2, "[]"),
    )
    screen_responses(warehouse, log_df)
    accepted, rejected = screen_responses(warehouse, log_df)
    assert collect_sorted_rows(accepted.read(), "body") == [(body,)]
    assert collect_sorted_rows(rejected.read(), "verdict", "body") == [
        ("malformed", "[]")
    ]


def test_each_file_is_loaded_once_even_if_rewritten(warehouse):
    first_path = lake_file_path("types", "a b")
    write_lake_file(
        warehouse,
        first_path,
        '{"id": " 1 "}',
        "",
        '{"id": 2, "id": 9}',
        '{"x": {"id": 9}}',
    )
    assert [result.status for result in load(warehouse, day(1))] == [
        "no_source",
        "appended",
        "no_source",
    ]

    write_lake_file(warehouse, first_path, '{"id": 9}')
    write_lake_file(warehouse, lake_file_path("types", "b"), '{"id": 3}', '{"id": 3}')
    assert load(warehouse, day(2))[1].rows_appended == 2
    assert load(warehouse, day(3))[1].status == "up_to_date"
    assert ids(warehouse, "types") == [None, 1, 2, 3, 3]
    assert warehouse.ledger("types").loaded_files().count() == 2


def test_missing_ledger_is_empty_but_missing_snapshot_raises(warehouse, tmp_path):
    warehouse.adopt_ledgers(str(tmp_path))
    assert ids(warehouse, "creatures") == []
    with pytest.raises(FileNotFoundError):
        warehouse.adopt_ledgers(str(tmp_path / "mistyped"))


def test_large_fully_malformed_file_is_quarantined_once(warehouse):
    write_lake_file(warehouse, lake_file_path("types", "a"), *["junk"] * 200_000)
    for load_day in (1, 2):
        assert load(warehouse, day(load_day))[1].malformed_lines == 200_000
    assert get_quarantine_table(warehouse).read().count() == 200_000


def test_missing_lake_logs_warning(warehouse, caplog):
    assert {result.status for result in load(warehouse, day(1))} == {"no_source"}
    assert "no files for abilities" in caplog.text


def test_interrupted_load_commits_no_rows_and_retry_quarantines_once(
    warehouse, monkeypatch
):
    def interrupt(*_args):
        raise InterruptedError

    write_lake_file(
        warehouse, lake_file_path("types", "a"), build_type(1), '{"id": 2, "na'
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "append", interrupt)
        load(warehouse, day(1))
    assert ids(warehouse, "types") == []
    assert len(warehouse.ledger("types").unused_folders()) == 1

    load(warehouse, day(2))
    assert ids(warehouse, "types") == [1]
    quarantined = collect_sorted_rows(
        get_quarantine_table(warehouse).read(), "source_file", "raw_payload"
    )
    assert quarantined == [(lake_file_path("types", "a"), '{"id": 2, "na')]


def test_strict_load_failure_keeps_earlier_entities_and_skips_remaining(warehouse):
    write_lake_file(warehouse, lake_file_path("creatures", "a"), build_creature(1))
    write_lake_file(warehouse, lake_file_path("abilities", "a"), build_ability(1))
    for name, line in (("a", build_type(1)), ("c", "junk"), ("b", "[]")):
        write_lake_file(warehouse, lake_file_path("types", name), line)
    with pytest.raises(MalformedLineError) as exc_info:
        load(warehouse, day(1), strict=True)
    assert exc_info.value.source_file == lake_file_path("types", "b")
    assert [
        ids(warehouse, entity) for entity in ("creatures", "types", "abilities")
    ] == [[1], [], []]
    assert not get_quarantine_table(warehouse).exists()


def test_incremental_read_prunes_files_from_earlier_loads(warehouse):
    for load_day in (1, 2, 3):
        write_lake_file(
            warehouse, lake_file_path("types", str(load_day)), build_type(load_day)
        )
        load(warehouse, day(load_day))
    incremental_df = warehouse.ledger("types").read(after=day(2))
    assert (
        collect_sorted_rows(incremental_df, "id"),
        len(incremental_df.inputFiles()),
    ) == ([(3,)], 1)


def test_compaction_preserves_ledger_and_records_all_source_files(warehouse):
    for name in "ab":
        write_lake_file(warehouse, lake_file_path("creatures", name), build_creature(1))
    load(warehouse, day(1))
    original_rows = collect_sorted_rows(warehouse.ledger("creatures").read())
    compacted_df = upkeep.compact_ledger(warehouse, "creatures")

    assert collect_sorted_rows(compacted_df, "source_file", "copies") == [
        (lake_file_path("creatures", "b"), 2)
    ]
    assert collect_sorted_rows(warehouse.ledger("creatures").read()) == original_rows
    assert warehouse.audit("compacted_creatures_files").read().count() == 2
    assert load(warehouse, day(2))[0].status == "up_to_date"
