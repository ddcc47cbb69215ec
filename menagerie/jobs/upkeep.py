"""Maintenance jobs that reduce warehouse storage and speed up reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menagerie.operators.sketches import BloomFilter
from menagerie.plans import history
from menagerie.session import map_concurrently, run_concurrently
from menagerie.shapes import ENTITIES
from menagerie.sources.table import Table
from menagerie.sources.warehouse import TABLE_LAYERS, Warehouse


def compact_ledger(warehouse: Warehouse, entity: str) -> DataFrame:
    """Write and return a copy of a ledger with consecutive duplicates removed.

    The ledger is unchanged because history and volume queries need every row. A manifest of all
    loaded files is written too, since some of them may have no rows left in the copy.
    """
    ledger = warehouse.ledger(entity)
    compacted_table = warehouse.audit(f"compacted_{entity}")
    files_table = warehouse.audit(f"compacted_{entity}_files")
    run_concurrently(
        warehouse.spark,
        lambda: compacted_table.overwrite(history.compacted(ledger.read())),
        lambda: files_table.overwrite(ledger.loaded_files().distinct()),
    )
    return compacted_table.read()


def compact_tables(warehouse: Warehouse) -> None:
    """Compact each table that upserts have fragmented into multiple segments."""
    map_concurrently(warehouse.spark, Table.compact, _list_tables(warehouse))


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List folders that no table references. They are safe to delete once no job is running."""
    stores = [*map(warehouse.ledger, ENTITIES), *_list_tables(warehouse)]
    return [folder for store in stores for folder in store.unused_folders()]


def store_id_filter(warehouse: Warehouse, entity: str) -> None:
    """Store a Bloom filter of a ledger's ids (under two bytes per id) for crawler lookups."""
    bloom = BloomFilter.build(warehouse.ledger(entity).read(), "id")
    metadata = {"block_count": str(bloom.block_count)}
    warehouse.state(f"{entity}_id_filter").overwrite(bloom.blocks, metadata)


def read_id_filter(warehouse: Warehouse, entity: str) -> BloomFilter:
    """Read the Bloom filter written by ``store_id_filter``. Lookups do not read the ledger."""
    table = warehouse.state(f"{entity}_id_filter")
    return BloomFilter(table.read(), int(table.note("block_count")))


def _list_tables(warehouse: Warehouse) -> list[Table]:
    return [
        table for layer in TABLE_LAYERS for table in warehouse.tables(layer).values()
    ]
