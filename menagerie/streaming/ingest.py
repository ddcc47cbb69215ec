"""Streaming ingestion: write API responses to the lake and load lake files into the ledgers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.streaming import StreamingQuery

from menagerie.functions.times import utc_now
from menagerie.jobs.load import LoadResult, load_files
from menagerie.operators.frames import with_document
from menagerie.plans import discovery
from menagerie.plans.responses import is_valid, validate_responses
from menagerie.session import run_concurrently
from menagerie.sources.scratch import cached
from menagerie.sources.table import Table
from menagerie.sources.warehouse import Warehouse
from menagerie.streaming.runner import start_stream

FILES_PER_BATCH = 10_000


def start_validation(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append valid responses to the lake and quarantine invalid ones, each exactly once."""
    quarantine = response_quarantine(warehouse)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        def quarantine_invalid() -> None:
            if quarantine.note("batch") != batch_name:
                quarantine.append(
                    cached_batch.filter(~is_valid()), {"batch": batch_name}
                )

        with cached(batch) as cached_batch:
            write_valid = partial(
                warehouse.lake.append, cached_batch.filter(is_valid()), batch_name
            )
            run_concurrently(warehouse.spark, write_valid, quarantine_invalid)

    validated = validate_responses(responses).select(quarantine.read().columns)
    return start_stream(
        warehouse, "validation", validated, process_batch, interval, [quarantine]
    )


def response_quarantine(warehouse: Warehouse) -> Table:
    """Return the table of responses rejected by ``start_validation``."""
    return warehouse.audit(
        "rejected_on_arrival",
        "response_id bigint, entity string, url string, fetched_at timestamp_ntz, "
        "verdict string, body string",
    )


def start_loading(warehouse: Warehouse, interval: str | None = None) -> StreamingQuery:
    """Watch the lake and append each new file to its ledger exactly once."""
    files = warehouse.lake.watch(FILES_PER_BATCH, warehouse.streams / "loading_starts")
    return start_stream(
        warehouse, "loading", files, partial(load_batch, warehouse), interval
    )


def load_batch(
    warehouse: Warehouse, files: DataFrame, batch_name: str
) -> list[LoadResult]:
    """Load a batch's files, skipping those already in the ledgers so replays are idempotent."""
    files = warehouse.lake.with_hidden(files)
    return list(load_files(warehouse, files, utc_now(), batch_name=batch_name))


def follow_loads(
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
    interval: str | None,
    tables: Sequence[Table],
) -> StreamingQuery:
    """Call ``process_batch`` with the rows appended to the warehouse's creature ledger.

    The stream reads the ledger's commits rather than its data files, so it sees each load
    atomically and ignores interrupted loads. Loads are delivered at least once.
    """

    def process_commits(commits: DataFrame, batch_name: str) -> None:
        positions = {position for (position,) in commits.collect()}
        process_batch(
            warehouse.ledger("creatures").versions_at(sorted(positions)), batch_name
        )

    commits = warehouse.ledger("creatures").watch()
    return start_stream(
        warehouse, f"{name}_on_loads", commits, process_commits, interval, tables
    )


def start_discovery(
    warehouse: Warehouse,
    creatures: DataFrame | None = None,
    ledgers: Mapping[str, DataFrame] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Queue a request the first time a creature ledger row links to an unknown type or ability.

    ``creatures`` and ``ledgers`` default to the warehouse's ledgers as of each batch.
    Requests are deduplicated against the queue table. Spark's streaming deduplication would
    shuffle every link to a common type to one task, whereas a batch's links are pre-aggregated.
    """
    queue = request_queue(warehouse)

    def process_batch(batch: DataFrame, _batch_name: str) -> None:
        links = with_document(batch, "raw_payload").select(
            inline(discovery.dependency_links())
        )
        loaded = discovery.known_documents(ledgers or warehouse.read_ledgers())
        loaded_or_queued = loaded.unionByName(queue.read().drop("url"))
        queue.append(discovery.unknown_dependencies(links, loaded_or_queued))

    if creatures is None:
        return follow_loads(warehouse, "discovery", process_batch, interval, [queue])
    return start_stream(
        warehouse, "discovery", creatures, process_batch, interval, [queue]
    )


def request_queue(warehouse: Warehouse) -> Table:
    """Return the table of fetch requests queued by ``start_discovery``."""
    return warehouse.audit("fetch_requests", "entity string, id bigint, url string")
