"""Damage multipliers between types, and the resulting weaknesses of each creature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    least,
    lit,
    pmod,
    product,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from menagerie.functions.json_values import elements
from menagerie.functions.links import extract_link_id
from menagerie.operators.skew import join_weighted
from menagerie.plans.discovery import known_ids, links
from menagerie.plans.staging import current_documents, filter_non_null_ids
from menagerie.session import shuffle_partitions
from menagerie.sources.scratch import materialize, materialize_and_measure

# The multiplier for each damage list. If a type appears in several, the lowest applies.
MULTIPLIERS = {"no_damage": 0.0, "half_damage": 0.5, "double_damage": 2.0}

PAIR = ["attacker_id", "defender_id"]


def damage_matrix(types: DataFrame) -> DataFrame:
    """Return every attacker-defender pair of current types, with the multiplier each declares.

    Defenders are hashed into buckets and attackers are replicated to every bucket, which
    distributes the cross join across tasks.
    """
    num_buckets = shuffle_partitions(types.sparkSession)
    ids = known_ids(types)
    attackers = ids.select("id", explode(sequence(lit(0), lit(num_buckets - 1))))
    defenders = ids.select("id", pmod(F.hash("id"), lit(num_buckets)))
    return (
        attackers.toDF("attacker_id", "block")
        .join(defenders.toDF("defender_id", "block"), "block")
        .join(
            _declared_multipliers(types, "to").toDF(*PAIR, "multiplier"), PAIR, "left"
        )
        .join(
            _declared_multipliers(types, "from").toDF(*PAIR[::-1], "mirror_multiplier"),
            PAIR,
            "left",
        )
        .drop("block")
        .fillna(1.0, ["multiplier", "mirror_multiplier"])
        .withColumn("is_consistent", col("multiplier") == col("mirror_multiplier"))
    )


def creature_weaknesses(creatures: DataFrame, types: DataFrame) -> DataFrame:
    """Count the weaknesses, resistances and immunities of each creature with a known type.

    An attacker's factor is the product of its multipliers against the creature's types. It is
    computed once per set of types, and only for attackers that list one of them.
    """
    type_set = sort_array(array_distinct(links("types")["id"])).alias("type_set")
    creature_types = materialize(
        current_documents(filter_non_null_ids(creatures)).select(
            col("id").alias("creature_id"), type_set
        )
    )
    factor = col("factor")
    set_stats, max_listed = materialize_and_measure(
        creature_types.groupBy("type_set")
        .count()
        .withColumn("defender_id", explode("type_set"))
        .join(known_ids(types).toDF("defender_id"), "defender_id")
        .join(
            _declared_multipliers(types, "to").toDF(*PAIR, "multiplier"),
            "defender_id",
            "left",
        )
        .groupBy("type_set", "count", "attacker_id")
        .agg(product("multiplier").alias("factor"))
        .groupBy("type_set", "count")
        .agg(
            count_if(factor > 1).cast("int").alias("weak_count"),
            count_if((factor > 0) & (factor < 1)).cast("int").alias("resist_count"),
            count_if(factor == 0).cast("int").alias("immune_count"),
            F.min(_threat_sort_key(factor, col("attacker_id"))).alias("worst"),
            collect_list("attacker_id").alias("named"),
        ),
        coalesce(F.max(size("named")), lit(0)),
    )
    # All other attackers have factor 1. Their lowest id is among the max_listed + 1 lowest ids.
    lowest_ids = (
        known_ids(types).orderBy("id").limit(max_listed + 1).agg(collect_list("id"))
    )
    neutral_id = array_min(array_except(lowest_ids.scalar(), "named"))
    worst = least("worst", _threat_sort_key(lit(1.0), neutral_id))
    summaries = set_stats.withColumns(
        {
            "worst_factor": F.abs(worst["negated_factor"]),
            "worst_attacker_id": worst["attacker_id"],
        }
    ).drop("worst", "named")
    joined = join_weighted(
        creature_types, summaries, ["type_set"], "count", weights=set_stats
    )
    return joined.drop("type_set", "count")


def _threat_sort_key(factor: Column, attacker_id: Column) -> Column:
    """Build a key that sorts by descending factor, then attacker id; null if the id is null."""
    sort_key = struct(
        (-factor).alias("negated_factor"), attacker_id.alias("attacker_id")
    )
    return when(attacker_id.isNotNull(), sort_key)


def _declared_multipliers(types: DataFrame, direction: str) -> DataFrame:
    """Return (id, other, multiplier) from the current documents' damage lists in one direction."""

    def parse_entries(kind: str) -> Column:
        urls = elements(
            col("document"), f"damage_relations.{kind}_{direction}", "url string"
        )
        multiplier = lit(MULTIPLIERS[kind]).alias("multiplier")
        return transform(
            urls["url"],
            lambda url: struct(extract_link_id(url).alias("other"), multiplier),
        )

    entries = inline(concat(*map(parse_entries, MULTIPLIERS)))
    declared = current_documents(filter_non_null_ids(types)).select("id", entries)
    return declared.groupBy("id", "other").agg(F.min("multiplier"))
