"""Star schema marts: three dimensions, one fact table, two bridge tables and one aggregate."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit

from menagerie.functions.numbers import rounded_quotient
from menagerie.plans import staging
from menagerie.plans.promotions import PROMOTABLE_FIELDS, with_promoted_fields
from menagerie.plans.staging import CREATURE_ATTRIBUTES, STAT_COLUMNS

AVERAGED_STATS = ("hp", "attack", "defense", "speed")
# These per-type measures are additive across creatures, so they can be maintained incrementally.
TYPE_TOTALS = (
    "total_creatures",
    "rated_rows",
    *(f"sum_{stat}" for stat in AVERAGED_STATS),
)


def dim_creature(records: DataFrame) -> DataFrame:
    """Build one row per creature, including incomplete ones, with any promoted fields."""
    promoted_columns = [name for name in records.columns if name in PROMOTABLE_FIELDS]
    return records.select(
        "creature_id", *CREATURE_ATTRIBUTES, "ingested_at", *promoted_columns
    )


def dim_type(records: DataFrame) -> DataFrame:
    """Build one row per type. Types are not hard-coded, so new ones are picked up automatically."""
    return records.select("type_id", "type_name", "ingested_at")


def dim_ability(records: DataFrame) -> DataFrame:
    """Build one row per ability."""
    return records.select("ability_id", "ability_name", "is_main_series", "ingested_at")


def fact_creature_stats(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Build one row per creature with stats. Missing stats are 0 and duplicates are summed.

    With ``keep_empty``, creatures without stats are also included, with every stat set to 0.
    """
    stats_df = records.fillna(0, list(STAT_COLUMNS)) if keep_empty else records
    return stats_df.filter(staging.has_stats()).select(
        "creature_id", *STAT_COLUMNS, "ingested_at"
    )


def bridge_creature_type(records: DataFrame) -> DataFrame:
    """Build one row per entry in a creature's types; slot 1 is the primary type."""
    columns = ("creature_id", "type_name", "type_slot", "is_primary", "ingested_at")
    return type_members(records).select(*columns)


def bridge_creature_ability(records: DataFrame) -> DataFrame:
    """Build one row per entry in a creature's abilities."""
    return records.select("creature_id", inline("abilities"), "ingested_at")


def type_members(records: DataFrame) -> DataFrame:
    """Explode ``types`` into bridge rows, denormalized with all other creature columns."""
    members = records.select("*", inline("types")).drop("types")
    return members.withColumn("is_primary", col("type_slot") == 1)


@dataclass(frozen=True)
class Mart:
    """A mart maintained by upserts, with its source entity, keys and required creature arrays."""

    build: Callable[[DataFrame], DataFrame]
    entity: str
    keys: tuple[str, ...]
    lists: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The mart name, taken from its build function."""
        return self.build.__name__

    @property
    def id_column(self) -> str:
        """The column that holds the source document's id."""
        return self.keys[0]


KEYED_MARTS = {
    mart.name: mart
    for mart in (
        Mart(dim_creature, "creatures", ("creature_id",)),
        Mart(dim_type, "types", ("type_id",)),
        Mart(dim_ability, "abilities", ("ability_id",)),
        Mart(fact_creature_stats, "creatures", ("creature_id",), ("stats",)),
        Mart(
            bridge_creature_type, "creatures", ("creature_id", "type_name"), ("types",)
        ),
        Mart(
            bridge_creature_ability,
            "creatures",
            ("creature_id", "ability_name"),
            ("abilities",),
        ),
    )
}
DIMENSIONS = {
    "creatures": "dim_creature",
    "types": "dim_type",
    "abilities": "dim_ability",
}
AGGREGATE = "agg_type_stats"
AGGREGATE_PARENTS = ("dim_type", "bridge_creature_type", "fact_creature_stats")


def marts_by_entity(names: Iterable[str]) -> dict[str, list[Mart]]:
    """Group the named marts by source entity."""
    groups: dict[str, list[Mart]] = {}
    for name in names:
        groups.setdefault(KEYED_MARTS[name].entity, []).append(KEYED_MARTS[name])
    return groups


def records_for_marts(
    marts: Sequence[Mart], versions: DataFrame, promoted: Sequence[str] = ()
) -> DataFrame:
    """Parse one entity's versions into only the columns that the given marts require."""
    entity = marts[0].entity
    if entity == "creatures":
        lists = [name for mart in marts for name in mart.lists]
        return staging.creature_records(
            with_promoted_fields(versions, promoted), lists, promoted
        )
    return {"types": staging.type_records, "abilities": staging.ability_records}[
        entity
    ](versions)


def agg_type_stats(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Build the aggregate mart from its three upstream marts; see ``type_averages``."""
    fact = marts["fact_creature_stats"].drop("ingested_at")
    members = marts["bridge_creature_type"].join(fact, "creature_id", "left")
    return type_averages(
        marts["dim_type"], sum_type_totals(type_contributions(members))
    )


def type_contributions(members: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute each creature's contribution to the totals of its types, regardless of slot.

    A creature that lists a type twice is counted once but weighted twice in the averages.
    """
    return (
        members.filter(col("creature_id").isNotNull() & col("type_name").isNotNull())
        .groupBy(*group_by, "creature_id", "type_name")
        .agg(
            count("stat_hp").alias("rated_rows"),
            *(
                _sum_or_zero(f"stat_{stat}").alias(f"sum_{stat}")
                for stat in AVERAGED_STATS
            ),
        )
        .withColumn("total_creatures", lit(1).cast("bigint"))
    )


def sum_type_totals(
    contributions: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Sum per-creature contributions or partial totals by type."""
    return contributions.groupBy(*group_by, "type_name").agg(
        *(_sum_or_zero(c).alias(c) for c in TYPE_TOTALS)
    )


def type_averages(
    types: DataFrame, totals: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each distinct type's creature count and four stat averages (null if no creatures)."""
    group_keys = [*group_by, "type_name"]
    averages = (
        rounded_quotient(col(f"sum_{stat}"), col("rated_rows")).alias(f"avg_{stat}")
        for stat in AVERAGED_STATS
    )
    return (
        types.select(*group_keys)
        .distinct()
        .join(totals, group_keys, "left")
        .select(
            *group_keys,
            coalesce("total_creatures", lit(0)).alias("total_creatures"),
            *averages,
        )
    )


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
