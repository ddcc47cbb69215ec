"""Queries for incremental mart refreshes and ledger version history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from menagerie.jobs.amend import promote_fields, rollback_loads
from menagerie.jobs.transform import (
    get_high_water_marks,
    refresh_by_parent,
    refresh_marts,
)
from menagerie.jobs.upkeep import compact_ledger
from menagerie.operators.frames import union_tagged
from menagerie.plans import history, quality
from menagerie.plans.marts import KEYED_MARTS
from menagerie.queries.snapshot import (
    warehouse_with_marts,
    derived_marts,
    scratch_warehouse,
    write_and_read_mart,
)
from menagerie.sources.inputs import read_ledger

# Each run reads the ledger rows loaded before its cutoff; None means no cutoff.
Cutoffs = Sequence[datetime | None]
RUN_CUTOFFS = (datetime(2025, 3, 1), datetime(2025, 4, 1), None)


def high_water_mark_batch(
    spark: SparkSession, data_dir: str, built_before: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Return the pending upsert changes for a creature dimension built at an earlier cutoff."""
    warehouse = scratch_warehouse(spark, data_dir, ["creatures"])
    refresh_marts(warehouse, ["dim_creature"], built_before)
    return history.pending_changes(
        warehouse.mart("dim_creature").read(),
        warehouse.ledger("creatures").read(),
        get_high_water_marks(warehouse, ["dim_creature"])["dim_creature"],
    )


def dim_creature_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = RUN_CUTOFFS
) -> DataFrame:
    """Return the creature dimension after upserting by id at each cutoff."""
    return _build_mart_with_upserts(spark, data_dir, "dim_creature", cutoffs)


def fact_stats_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = RUN_CUTOFFS
) -> DataFrame:
    """Return the fact table after upserting by id at each cutoff."""
    return _build_mart_with_upserts(spark, data_dir, "fact_creature_stats", cutoffs)


def bridge_type_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = RUN_CUTOFFS
) -> DataFrame:
    """Upsert the type bridge by id and name at each cutoff, and flag stale rows in the result."""
    bridge = _build_mart_with_upserts(spark, data_dir, "bridge_creature_type", cutoffs)
    ledger = read_ledger(spark, data_dir, "creatures")
    latest_loads = ledger.groupBy("id").agg(F.max("loaded_at").alias("newest"))
    return bridge.join(latest_loads, col("creature_id").eqNullSafe(col("id"))).select(
        *bridge.columns, (col("ingested_at") < col("newest")).alias("is_stale")
    )


def bridge_ability_replace_children(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = RUN_CUTOFFS
) -> DataFrame:
    """Return the ability bridge after replacing all rows of changed creatures at each cutoff."""
    warehouse = scratch_warehouse(spark, data_dir, ["creatures"])
    for cutoff in cutoffs:
        refresh_by_parent(warehouse, "bridge_creature_ability", cutoff)
    return warehouse.mart("bridge_creature_ability").read()


def upsert_drift(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = RUN_CUTOFFS
) -> DataFrame:
    """Compare upserted marts with a full build to help decide when a full refresh is due."""
    warehouse = scratch_warehouse(spark, data_dir)
    for cutoff in cutoffs:
        refresh_marts(warehouse, loaded_before=cutoff)
    return quality.diff_marts(
        warehouse.read_marts(KEYED_MARTS), derived_marts(spark, data_dir)
    )


def roll_back_load(
    spark: SparkSession, data_dir: str, day: date = date(2025, 4, 28)
) -> DataFrame:
    """Roll back a day's loads and return before/after row counts per mart and affected id."""
    warehouse = warehouse_with_marts(spark, data_dir)
    marts_before = warehouse.read_marts(KEYED_MARTS)
    affected_ids = rollback_loads(warehouse, day)

    def build_comparison_rows(name: str) -> DataFrame:
        mart = KEYED_MARTS[name]
        columns = (col(mart.id_column).alias("entity_id"), "ingested_at")
        entity_ids = affected_ids.filter(col("entity") == mart.entity)
        sides = {
            "affected": entity_ids.selectExpr("id AS entity_id", "NULL AS ingested_at"),
            "before": marts_before[name].select(*columns),
            "after": warehouse.mart(name).read().select(*columns),
        }
        return union_tagged(sides, "side")

    return (
        union_tagged(
            {name: build_comparison_rows(name) for name in KEYED_MARTS}, "mart"
        )
        .groupBy("mart", "entity_id")
        .agg(
            expr("count_if(side = 'before') AS rows_before"),
            expr("count_if(side = 'after') AS rows_after"),
            expr("max(if(side = 'after', ingested_at, NULL)) AS ingested_at"),
            expr("bool_or(side = 'affected') AS is_affected"),
        )
        .filter("is_affected")
        .drop("is_affected")
    )


def promote_payload_fields(
    spark: SparkSession, data_dir: str, built_before: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Promote three payload fields to columns between two refreshes and return ``dim_creature``."""
    warehouse = scratch_warehouse(spark, data_dir, ["creatures"])
    refresh_by_parent(warehouse, "dim_creature", built_before)
    promote_fields(warehouse)
    refresh_by_parent(warehouse, "dim_creature")
    return warehouse.mart("dim_creature").read()


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the creature ledger with consecutive duplicates removed."""
    return compact_ledger(
        scratch_warehouse(spark, data_dir, ["creatures"]), "creatures"
    )


def creature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 creature dimension, with one validity period per change."""
    periods = history.creature_history(read_ledger(spark, data_dir, "creatures"))
    return write_and_read_mart("creature_history", periods)


def type_stats_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of the aggregate mart."""
    ledgers = (
        read_ledger(spark, data_dir, entity) for entity in ("creatures", "types")
    )
    return history.monthly_type_stats(*ledgers)


def _build_mart_with_upserts(
    spark: SparkSession, data_dir: str, name: str, cutoffs: Cutoffs
) -> DataFrame:
    warehouse = scratch_warehouse(spark, data_dir, ["creatures"])
    for cutoff in cutoffs:
        refresh_marts(warehouse, [name], cutoff)
    return warehouse.mart(name).read()
