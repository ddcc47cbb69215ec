"""Tests for stream crash recovery, including the two streams with no exact SQL reference."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from menagerie.queries import streams
from menagerie.sources.table import Table
from menagerie.streaming import crawl, ingest, marts, runner
from tests.builders import build_creature, lake_file_path, write_lake_file
from tests.comparison import assert_same_rows, run_reference_query, collect_as_dicts

EXACT_STREAMS = [
    streams.stream_validate_to_lake,
    streams.stream_mart_upsert,
    streams.stream_type_stats,
    streams.stream_lake_to_marts,
    streams.stream_fetch_health,
    streams.stream_retry_bursts,
    streams.stream_listing_fetch_lag,
]


@pytest.fixture(scope="module")
def replayed(spark, odd_snapshot) -> dict:
    """Return a future per stream, forcing replays by crashing between batch write and commit."""

    def crash_and_restart(warehouse, name, stream_df, apply_batch, *args):
        def apply_batch_and_crash(batch_df, batch_name):
            apply_batch(batch_df, batch_name)
            raise InterruptedError("crash for the test")

        with pytest.raises(StreamingQueryException, match="crash for the test"):
            runner.start_stream(
                warehouse, name, stream_df, apply_batch_and_crash, *args
            ).awaitTermination()
        return runner.start_stream(warehouse, name, stream_df, apply_batch, *args)

    def run_query(query) -> list[dict]:
        return collect_as_dicts(query(spark, odd_snapshot))

    queries = [
        *EXACT_STREAMS,
        streams.stream_lake_to_ledger,
        streams.stream_dependency_discovery,
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(queries)
    ) as pool:
        patch.setattr(runner, "SEGMENTS_BEFORE_COMPACTION", 2)
        for module in (crawl, ingest, marts):
            patch.setattr(module, "start_stream", crash_and_restart)
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.mark.parametrize("query", EXACT_STREAMS)
def test_batch_replay_is_idempotent(replayed, odd_snapshot, query):
    assert_same_rows(
        replayed[query].result(), run_reference_query(query.__name__, odd_snapshot)
    )


def test_streaming_load_matches_batch_load(replayed, odd_snapshot):
    rows = replayed[streams.stream_lake_to_ledger].result()
    load_times = {(row["source_file"], row["loaded_at"]) for row in rows}
    assert len(load_times) == len(dict(load_times)) and all(
        loaded_at for _, loaded_at in load_times
    )

    def mask_load_times(rows: list[dict]) -> list[dict]:
        return [row | {"loaded_at": None} for row in rows]

    assert_same_rows(
        mask_load_times(rows),
        mask_load_times(run_reference_query("load_lake_to_ledger", odd_snapshot)),
    )


def test_each_unknown_link_is_requested_once_using_one_of_its_urls(
    replayed, odd_snapshot
):
    requests = [
        tuple(row.values())
        for row in replayed[streams.stream_dependency_discovery].result()
    ]
    links = {
        tuple(row.values())
        for row in run_reference_query("unknown_dependency_links", odd_snapshot)
    }
    assert sorted(request[:2] for request in requests) == sorted(
        {link[:2] for link in links}
    )
    assert set(requests) <= links


def test_running_stream_ingests_new_files(warehouse):
    query = ingest.start_loading(warehouse, interval="100 milliseconds")
    try:
        for creature_id in (1, 2):
            file_path = lake_file_path("creatures", str(creature_id))
            write_lake_file(warehouse, f"{file_path}.tmp", build_creature(creature_id))
            (warehouse.lake.root / f"{file_path}.tmp").move_to(
                warehouse.lake.root / file_path
            )
            # The first call may return after a listing that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert warehouse.ledger("creatures").read().count() == creature_id
    finally:
        query.stop()
