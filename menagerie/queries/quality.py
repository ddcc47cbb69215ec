"""Queries for data test failures and ledger monitoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from menagerie.operators.frames import repartition_small_scan
from menagerie.plans import drift, link_graph, monitors, quality
from menagerie.plans.marts import DIMENSIONS
from menagerie.plans.staging import CREATURE_LISTS
from menagerie.queries.snapshot import creatures, derived_marts
from menagerie.sources.inputs import read_ledger, read_ledgers


def unique_key_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail a uniqueness test."""
    marts = derived_marts(spark, data_dir, *DIMENSIONS.values(), "fact_creature_stats")
    return quality.duplicate_values(marts)


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows that fail a not-null test."""
    return quality.null_cells(derived_marts(spark, data_dir))


def relationship_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in the fact and bridge tables with no matching dimension row."""
    return quality.orphan_values(derived_marts(spark, data_dir))


def misnamed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links whose name does not match the type or ability referenced by their id."""
    return link_graph.misnamed_links(read_ledgers(spark, data_dir))


def stat_bounds_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with a stat outside the range 1 to 255."""
    fact = derived_marts(spark, data_dir, "fact_creature_stats")["fact_creature_stats"]
    return quality.stats_out_of_bounds(fact)


def mart_grain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creatures that reports silently drop or double-count."""
    return quality.grain_violations(creatures(spark, data_dir, *CREATURE_LISTS))


def version_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids whose current version is determined only by the tiebreaker."""
    return monitors.tie_conflicts(read_ledgers(spark, data_dir))


def late_file_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creatures for which a late-arriving file currently overrides a newer extract."""
    overwrites = monitors.late_file_overwrites(
        read_ledger(spark, data_dir, "creatures")
    )
    return overwrites.withColumnRenamed("id", "creature_id")


def source_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Return each ledger's time since its last load and its freshness status."""
    return monitors.freshness(read_ledgers(spark, data_dir), checked_at)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts per ledger, flagging those below half the week's average."""
    return monitors.volume_anomalies(
        monitors.daily_volumes(read_ledgers(spark, data_dir))
    )


def schema_drift_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field path and JSON type in the ledgers, and when each was observed."""
    ledgers = read_ledgers(spark, data_dir)
    return drift.field_inventory(
        {entity: repartition_small_scan(df) for entity, df in ledgers.items()}
    )
