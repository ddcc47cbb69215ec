"""Streaming jobs that incrementally update marts from versions that may arrive out of order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from menagerie.jobs.transform import apply_versions
from menagerie.operators.versions import latest_per_key, top_per_key_with_ties
from menagerie.plans import marts, staging
from menagerie.plans.marts import AGGREGATE, KEYED_MARTS, TYPE_TOTALS
from menagerie.session import map_concurrently, run_concurrently
from menagerie.shapes import ENTITIES
from menagerie.sources.inputs import GrowingTable
from menagerie.sources.scratch import WorkingTables, cached
from menagerie.sources.table import Table
from menagerie.sources.warehouse import Warehouse
from menagerie.streaming.ingest import FILES_PER_BATCH, follow_loads, load_batch
from menagerie.streaming.runner import start_stream

TOTALS_SCHEMA = ", ".join(
    ["type_name string", *(f"{name} bigint" for name in TYPE_TOTALS)]
)


def start_creature_upserts(
    warehouse: Warehouse,
    ledger: GrowingTable | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each creature into the dimension and fact tables.

    ``ledger`` defaults to the warehouse's creature ledger.
    """
    target_marts = [KEYED_MARTS["dim_creature"], KEYED_MARTS["fact_creature_stats"]]
    return _follow_versions(
        warehouse,
        "creature_upserts",
        ledger,
        lambda versions, _batch_name: apply_versions(warehouse, target_marts, versions),
        interval,
        [warehouse.mart(mart.name) for mart in target_marts],
    )


def start_type_stats(
    warehouse: Warehouse,
    ledger: GrowingTable | None = None,
    types: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the aggregate mart for the type names in ``types``.

    ``ledger`` and ``types`` default to the warehouse's data as of each batch.
    Per-creature contributions are persisted, so each batch can subtract its creatures' previous
    contributions from the running totals and add the new ones.
    """
    totals = warehouse.state("type_totals", TOTALS_SCHEMA)
    contributions = warehouse.state(
        "type_contributions", f"creature_id bigint, {TOTALS_SCHEMA}"
    )

    def write_averages() -> None:
        type_names = types
        if type_names is None:
            type_names = staging.staging_view(
                "types", warehouse.ledger("types").versions()
            )
        warehouse.mart(AGGREGATE).overwrite(
            marts.type_averages(type_names, totals.read())
        )

    def update_stats(versions: DataFrame, batch_name: str) -> None:
        with cached(staging.creature_records(versions, ["stats", "types"])) as records:
            changed_ids = records.select("creature_id")
            added = marts.type_contributions(marts.type_members(records))
            # Update the totals exactly once, before the previous contributions are overwritten.
            if totals.note("batch") != batch_name:
                retracted = contributions.read().join(
                    changed_ids, "creature_id", "left_semi"
                )
                retracted = retracted.withColumns(
                    {name: -col(name) for name in TYPE_TOTALS}
                )
                terms = (
                    retracted.unionByName(added)
                    .drop("creature_id")
                    .unionByName(totals.read())
                )
                totals.overwrite(marts.sum_type_totals(terms), {"batch": batch_name})
            run_concurrently(
                warehouse.spark,
                lambda: contributions.upsert(
                    added, ["creature_id"], replaces=changed_ids
                ),
                write_averages,
            )

    if not warehouse.mart(AGGREGATE).exists():
        write_averages()
    return _follow_versions(
        warehouse, "type_stats", ledger, update_stats, interval, [contributions]
    )


def start_lake_to_marts(
    warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Load new lake files into the ledgers and upsert them into the six keyed marts.

    Streamed versions take precedence over pre-existing mart rows. Among streamed versions, the
    one with the greatest file path replaces all rows for its ID, regardless of arrival order.
    """

    def process_batch(files: DataFrame, batch_name: str) -> None:
        load_batch(warehouse, files, batch_name)
        map_concurrently(
            warehouse.spark,
            partial(_resume_interrupted_batch, warehouse, batch_name),
            ENTITIES,
        )

    files = warehouse.lake.watch(
        FILES_PER_BATCH, warehouse.streams / "lake_to_marts_starts"
    )
    tables = [
        *map(warehouse.mart, KEYED_MARTS),
        *(_latest_files_table(warehouse, entity) for entity in ENTITIES),
    ]
    return start_stream(
        warehouse, "lake_to_marts", files, process_batch, interval, tables
    )


def _follow_versions(
    warehouse: Warehouse,
    name: str,
    ledger: GrowingTable | None,
    process_versions: Callable[[DataFrame, str], object],
    interval: str | None,
    tables: Sequence[Table],
) -> StreamingQuery:
    """Call ``process_versions`` with each batch's versions that are now the latest for their ID.

    The state store holds each ID's latest load time and file, with hashes instead of payloads.
    Full payloads are looked up in the ledger only when different payloads tie on both columns.
    """
    if ledger is None:
        return _follow_own_versions(warehouse, name, process_versions, interval, tables)
    version_keys = ["id", *staging.VERSION_ORDER[:-1]]

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with WorkingTables(batch.sparkSession) as temp_tables:
            batch = temp_tables.store(batch)
            incoming = batch.filter("is_tied IS NULL").drop("is_tied")
            latest_keys = batch.filter("is_tied IS NOT NULL").drop("raw_payload")
            # A hash join streams the payloads, so each task sorts only its own matched rows.
            matched = incoming.join(latest_keys.hint("shuffle_hash"), version_keys)
            latest, tie_count = temp_tables.store_and_measure(
                latest_per_key(matched, version_keys, ["raw_payload"]),
                count_if("is_tied"),
            )
            versions = latest.filter("NOT is_tied").drop("is_tied")
            if tie_count:
                resolved = staging.resolve_ties(ledger.read(), latest.filter("is_tied"))
                versions = temp_tables.store(versions.unionByName(resolved))
            process_versions(versions, batch_name)

    rows = staging.filter_non_null_ids(ledger.stream())
    digests = rows.select(*version_keys, xxhash64("raw_payload").alias("digest"))
    latest_keys = top_per_key_with_ties(digests, ["id"], version_keys[1:], "digest")
    combined = rows.unionByName(latest_keys, allowMissingColumns=True)
    return start_stream(warehouse, name, combined, process_batch, interval, tables)


def _follow_own_versions(
    warehouse: Warehouse,
    name: str,
    process_versions: Callable[[DataFrame, str], object],
    interval: str | None,
    tables: Sequence[Table],
) -> StreamingQuery:
    """Stream the latest versions from the warehouse's creature ledger to ``process_versions``.

    A file never spans loads, so later batches only need to compare load time and file path.
    """
    state = warehouse.state(
        f"{name}_leaders", "id bigint, loaded_at timestamp_ntz, source_file string"
    )
    order_cols = staging.VERSION_ORDER[:-1]

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        previous = state.read().select("id", struct(*order_cols).alias("leader"))
        incoming = staging.current_versions(staging.filter_non_null_ids(batch)).join(
            previous, "id", "left"
        )
        is_latest = col("leader").isNull() | (struct(*order_cols) >= col("leader"))
        with WorkingTables(warehouse.spark) as temp_tables:
            versions = temp_tables.store(incoming.filter(is_latest).drop("leader"))
            process_versions(versions, batch_name)
            state.upsert(versions.select("id", *order_cols), ["id"])

    return follow_loads(warehouse, name, process_batch, interval, [*tables, state])


def _latest_files_table(warehouse: Warehouse, entity: str) -> Table:
    return warehouse.state(f"streamed_{entity}", "id bigint, source_file string")


def _resume_interrupted_batch(
    warehouse: Warehouse, batch_name: str, entity: str
) -> None:
    """Upsert the rows loaded by a batch into an entity's marts.

    Rows are read from the ledger, so a replay recovers from a failure between the ledger commit
    and the mart writes.
    """
    ledger = warehouse.ledger(entity)
    loads = [load for load in ledger.loads if load.batch == batch_name]
    if not loads:
        return
    versions = staging.current_versions(
        staging.filter_non_null_ids(ledger.read_loads(loads))
    )
    # A file never spans batches, so later batches only need to compare file paths.
    latest_files = _latest_files_table(warehouse, entity)
    updates = versions.join(
        latest_files.read().toDF("id", "best_file"), "id", "left"
    ).filter(col("best_file").isNull() | (col("source_file") >= col("best_file")))
    with cached(updates):
        run_concurrently(
            warehouse.spark,
            lambda: apply_versions(
                warehouse, marts.marts_by_entity(KEYED_MARTS)[entity], updates
            ),
            lambda: latest_files.upsert(updates.select("id", "source_file"), ["id"]),
        )
