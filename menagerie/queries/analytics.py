"""Additional marts and analytical queries on creatures, types, abilities and their links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menagerie.plans import analytics, damage, link_graph
from menagerie.plans.staging import CREATURE_LISTS
from menagerie.queries.snapshot import creatures, derived_marts, write_and_read_mart
from menagerie.sources.inputs import read_ledger, read_ledgers


def creature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a denormalized mart with one row per creature."""
    profiles = analytics.creature_profiles(creatures(spark, data_dir, *CREATURE_LISTS))
    return write_and_read_mart("creature_profiles", profiles)


def agg_ability_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a mart with the creature count and average strength per ability."""
    creatures_df = creatures(spark, data_dir, "stats", "abilities")
    abilities_df = derived_marts(spark, data_dir, "dim_ability")["dim_ability"]
    return write_and_read_mart(
        "agg_ability_stats", analytics.ability_stats(creatures_df, abilities_df)
    )


def type_pair_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average attack and defense by primary and secondary type, with subtotals and a total."""
    return analytics.type_pair_rollup(creatures(spark, data_dir, "stats", "types"))


def top_creatures_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five strongest creatures of each type."""
    return analytics.strongest_per_type(creatures(spark, data_dir, "stats", "types"))


def type_ability_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift (observed over expected co-occurrence) of each type and ability pair."""
    return analytics.type_ability_affinity(
        creatures(spark, data_dir, "types", "abilities")
    )


def ability_texts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ability's effect and flavor text per language."""
    return analytics.ability_texts(read_ledger(spark, data_dir, "abilities"))


def damage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the damage multiplier per attacking and defending type, as declared by each side."""
    return damage.damage_matrix(read_ledger(spark, data_dir, "types"))


def creature_weaknesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each creature's weaknesses, resistances and immunities."""
    ledgers = (
        read_ledger(spark, data_dir, entity) for entity in ("creatures", "types")
    )
    return damage.creature_weaknesses(*ledgers)


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ability's creature list with the creatures that reference the ability."""
    ledgers = (
        read_ledger(spark, data_dir, entity) for entity in ("creatures", "abilities")
    )
    return link_graph.roster_reconciliation(*ledgers)


def dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents that the latest load transitively depends on, loaded or not."""
    return link_graph.dependency_closure(read_ledgers(spark, data_dir))


def ability_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of creatures linked by shared abilities."""
    return link_graph.ability_families(creatures(spark, data_dir, "abilities"))


def link_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's centrality in the link graph, to prioritize refreshes."""
    return link_graph.link_centrality(read_ledgers(spark, data_dir))
