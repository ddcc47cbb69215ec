"""Query setup helpers that build scratch warehouses and marts from a snapshot."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from menagerie.jobs.transform import rebuild_aggregate, refresh_marts
from menagerie.operators.frames import repartition_small_scan, union_tagged
from menagerie.plans import marts, staging
from menagerie.shapes import ENTITIES
from menagerie.sources.inputs import read_input, read_ledger
from menagerie.sources.scratch import materialize, scratch_folder
from menagerie.sources.warehouse import Warehouse


def scratch_warehouse(
    spark: SparkSession, data_dir: str, entities: Iterable[str] = ENTITIES
) -> Warehouse:
    """Create a warehouse with the entities' snapshot ledgers, an empty lake and no marts."""
    warehouse = empty_warehouse(spark)
    warehouse.adopt_ledgers(data_dir, entities)
    return warehouse


def warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a ``scratch_warehouse`` and build all seven marts."""
    warehouse = scratch_warehouse(spark, data_dir)
    refresh_marts(warehouse)
    rebuild_aggregate(warehouse)
    return warehouse


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared cluster storage for the lifetime of the application."""
    return Warehouse(spark, scratch_folder(spark, "warehouse").uri)


def appended_rows(warehouse: Warehouse) -> DataFrame:
    """Return a scratch warehouse's ledger rows appended since the snapshot, tagged by entity."""

    def read_appended(entity: str) -> DataFrame:
        ledger = warehouse.ledger(entity)
        return ledger.read_loads(load for load in ledger.loads if not load.is_adopted)

    return union_tagged(
        {entity: read_appended(entity) for entity in ENTITIES}, "entity"
    )


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log with enough partitions to run validation on every core."""
    return repartition_small_scan(read_input(spark, data_dir, "api_responses"))


def lake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the snapshot's lake files."""
    return read_input(spark, data_dir, "lake_lines")


def creatures(spark: SparkSession, data_dir: str, *lists: str) -> DataFrame:
    """Return the current record per non-null creature id, including the given array fields."""
    return staging.current_creatures(read_ledger(spark, data_dir, "creatures"), *lists)


def derived_marts(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Compute a full build of the named keyed marts (default: all six) without writing them."""
    mart_dfs = {}
    for entity, entity_marts in marts.marts_by_entity(
        names or marts.KEYED_MARTS
    ).items():
        versions = staging.current_versions(read_ledger(spark, data_dir, entity))
        records = marts.records_for_marts(entity_marts, versions)
        if len(entity_marts) > 1:
            records = materialize(records)
        mart_dfs.update({mart.name: mart.build(records) for mart in entity_marts})
    return mart_dfs


def write_and_read_mart(name: str, df: DataFrame) -> DataFrame:
    """Write a DataFrame to the marts layer of a scratch warehouse and read it back."""
    table = empty_warehouse(df.sparkSession).mart(name)
    table.overwrite(df)
    return table.read()
