"""Scalability tests checking that per-row cost and task memory stay low as ledgers and marts grow."""

from __future__ import annotations

import io
import re
from contextlib import ExitStack, redirect_stdout
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from menagerie.jobs.daily import ingest
from menagerie.jobs.transform import refresh_marts
from menagerie.operators.data_tests import Unique, count_failures, not_null
from menagerie.operators.frames import count_rows
from menagerie.operators.versions import (
    earliest_per_key,
    earliest_wide_per_key,
    latest_per_key,
    latest_wide_per_key,
)
from menagerie.plans import discovery, staging
from menagerie.queries import streams
from menagerie.session import unsorted_writes
from menagerie.sources.crawl_log import CrawlLog
from menagerie.sources.inputs import read_ledger, read_ledgers
from menagerie.sources.scratch import materialize
from menagerie.sources.table import Table
from menagerie.streaming.replay import WAVES, TableFeed
from tests.builders import (
    count_row_occurrences,
    build_creature,
    day,
    add_row_ids,
    build_response_row,
    collect_sorted_rows,
    build_type,
    url,
    version,
    write_snapshot,
)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def test_count_rows_avoids_hash_partitioning(spark, monkeypatch):
    dfs = {"none": spark.range(0), "some": spark.range(5), "more": spark.range(9)}
    df_class, plans = type(dfs["some"]), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_query_plan(df)) or original_collect(df),
    )
    assert count_rows(dfs) == {"none": 0, "some": 5, "more": 9}
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]


def test_count_failures_omits_table_and_test_names_from_exploded_rows(spark):
    df = spark.range(5).selectExpr("nullif(id DIV 2, 2) AS code")
    tests = [Unique("things", "code"), not_null("things", "code")]
    results_df = count_failures({"things": df}, tests)
    generate_node = re.findall("Generate .*", get_query_plan(results_df))[-1]
    assert "things" not in generate_node and "not_null" not in generate_node
    assert [row.failures for row in results_df.collect()] == [2, 1]


def sorts_scanned_payloads(df: DataFrame) -> bool:
    """Return whether the plan sorts scanned payloads before a shuffle or join reduces the rows."""
    plan_segments = re.split(
        r"FileScan parquet \[[^]]*raw_payload", get_query_plan(df)
    )[:-1]
    assert plan_segments
    return any(
        "Sort" in re.split("Exchange|Join", segment)[-1] for segment in plan_segments
    )


@pytest.fixture(scope="module")
def bulky_snapshot(tmp_path_factory) -> str:
    # Add a test-only field of random padding so the file does not compress well.
    documents = (
        build_creature(n % 150, padding=Random(n).randbytes(100_000).hex())
        for n in range(200)
    )
    versions = [version(document, loaded_on=n) for n, document in enumerate(documents)]
    return write_snapshot(
        tmp_path_factory.mktemp("bulky") / "50% full", raw_creatures=versions
    )


def test_large_ledger_is_staged_without_sorting_payloads(spark, bulky_snapshot):
    current_df = staging.current_versions(
        read_ledger(spark, bulky_snapshot, "creatures")
    )
    assert not sorts_scanned_payloads(current_df)
    assert current_df.count() == 150


@pytest.mark.parametrize("keys, order", [("a", "bcd"), ("ab", "cd")])
def test_latest_wide_matches_latest_per_key_with_nulls_ties_and_duplicates(
    spark, keys, order
):
    rng = Random(3)
    column_values = [
        [None, *range(60)],
        [None, 1, 2],
        [None, "f", "g"],
        [None, "x", "y", "é"],
    ]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(300)]
    df = spark.createDataFrame(rows + rows[:50], "a int, b int, c string, d string")
    keys, order = list(keys), list(order)
    assert count_row_occurrences(
        latest_wide_per_key(df, keys, order)
    ) == count_row_occurrences(latest_per_key(df, keys, order))


def test_table_feed_uses_concurrent_writers_to_avoid_sort(unaided, monkeypatch):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy_write(writer, path):
        writer_limits.append(int(unaided.conf.get(config_key)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    feed = TableFeed(unaided.range(100))
    for batch_index in range(WAVES):
        feed.release(batch_index)
    assert min(writer_limits) > WAVES and unaided.conf.get(config_key) == "0"
    assert sorted(row.id for row in feed.table.read().collect()) == list(range(100))


def test_current_versions_avoids_grouping_by_source_file(spark, bulky_snapshot):
    current_df = staging.current_versions(
        read_ledger(spark, bulky_snapshot, "creatures")
    )
    assert not re.search(
        r"Aggregate\(keys?=\[[^]]*source_file", get_query_plan(current_df)
    )


@pytest.mark.parametrize("keys, order", [("a", "bc"), ("ab", "c")])
def test_earliest_wide_matches_earliest_per_key_with_nulls_ties_and_duplicates(
    spark, keys, order
):
    rng = Random(4)
    column_values = [
        [None, *range(60)],
        [None, 1, 2],
        [None, "f", "g"],
        [None, "x", "y", "é"],
    ]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(300)]
    base_df = spark.createDataFrame(rows, "a int, b int, c string, d string")
    df = base_df.union(base_df.filter("a % 2 = 0"))
    keys = list(keys)
    order = list(order)
    assert count_row_occurrences(
        earliest_wide_per_key(df, keys, order)
    ) == count_row_occurrences(earliest_per_key(df, keys, order))


def test_candidate_responses_avoids_sorting_bodies_of_large_log(spark, tmp_path):
    # Add a test-only field of random padding so the file does not compress well.
    documents = (
        build_creature(n % 150, padding=Random(n).randbytes(100_000).hex())
        for n in range(200)
    )
    responses = [
        build_response_row("creatures", doc["id"], doc, second=-n)
        for n, doc in enumerate(documents)
    ]
    log_rows = add_row_ids(
        [
            *responses,
            build_response_row("types", 1, build_type(1)),
            build_response_row("types", 2, build_type(2)),
        ]
    )
    snapshot = write_snapshot(
        tmp_path,
        api_responses=log_rows + log_rows[160:170],
        api_listing=[(url("creature", n), None, day(128)) for n in range(140)] * 2,
        raw_creatures=[version(build_creature(n)) for n in (0, 1, 145)],
        raw_types=[version(build_type(2))],
    )
    crawl_log = CrawlLog.read(spark, snapshot)
    ledgers = read_ledgers(spark, snapshot)
    candidates_df = discovery.candidate_responses(crawl_log, ledgers)
    plan_segments = re.split(
        r"FileScan parquet \[[^]]*body", get_query_plan(candidates_df)
    )[:-1]
    assert plan_segments and not any(
        "Sort" in re.split("Join", segment)[-1] for segment in plan_segments
    )
    assert "Broadcast" not in get_query_plan(candidates_df)
    assert collect_sorted_rows(candidates_df, "entity", "id", "response_id") == [
        *(("creatures", n, n + 150 if n < 50 else n) for n in range(2, 140)),
        ("types", 1, 200),
    ]


def test_required_responses_avoids_sort(unaided, odd_snapshot):
    crawl_log = CrawlLog.read(unaided, odd_snapshot)
    ledgers = read_ledgers(unaided, odd_snapshot)
    candidates_df = materialize(discovery.candidate_responses(crawl_log, ledgers))
    assert "Sort" not in get_query_plan(discovery.required_responses(candidates_df))


@pytest.mark.parametrize(
    "file_format, folder", [("text", "/_landing/"), ("parquet", "/raw/")]
)
def test_ingest_uses_concurrent_writers_to_avoid_partition_sort(
    spark, warehouse, odd_snapshot, monkeypatch, file_format, folder
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = getattr(DataFrameWriter, file_format)
    writer_limits = []

    def spy_write(writer, path, **options):
        if folder in path:
            writer_limits.append(int(spark.conf.get(config_key)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, file_format, spy_write)
    list(ingest(warehouse, CrawlLog.read(spark, odd_snapshot), day(135)))
    assert min(writer_limits) > 2 and spark.conf.get(config_key) == "0"


def test_unsorted_writes_restores_config_after_last_overlapping_context_exits(unaided):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first_context:
        first_context.enter_context(unsorted_writes(unaided))
        with unsorted_writes(unaided):
            first_context.close()
            assert int(unaided.conf.get(config_key)) > WAVES
    assert unaided.conf.get(config_key) == "0"
