"""Analytical marts and queries. ``creatures`` are the nested records of ``current_creatures``.

Per-creature values are computed within each row. Only the final grouping shuffles, and
partial aggregation keeps very common types and abilities from causing skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_union,
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from menagerie.functions.json_values import elements, get_field
from menagerie.functions.numbers import rounded_quotient
from menagerie.operators.frames import create_local_dataframe, with_computed_column
from menagerie.operators.ranking import top_per_group
from menagerie.plans.staging import (
    current_documents,
    distinct_names,
    has_stats,
    filter_non_null_ids,
    stat_total,
    type_in_slot,
)
from menagerie.sources.scratch import materialize_and_measure


def creature_profiles(creatures: DataFrame) -> DataFrame:
    """Return one wide row per creature, with its types and abilities as arrays in slot order."""
    hidden_abilities = F.filter("abilities", lambda entry: entry["is_hidden"])
    return creatures.select(
        "creature_id",
        "creature_name",
        "height",
        "weight",
        stat_total().alias("stat_total"),
        _names_by_slot("types", "type_name", "type_slot").alias("type_names"),
        _names_by_slot("abilities", "ability_name", "ability_slot").alias(
            "ability_names"
        ),
        size(hidden_abilities).cast("bigint").alias("hidden_abilities"),
    )


def ability_stats(creatures: DataFrame, abilities: DataFrame) -> DataFrame:
    """Return total and hidden creature counts and the average stat total per ability name."""
    creature_abilities = (
        creatures.select(
            "creature_id", stat_total().alias("stat_total"), inline("abilities")
        )
        .groupBy("creature_id", "stat_total", "ability_name")
        .agg(bool_or("is_hidden").alias("is_hidden"))
    )
    stats_by_name = creature_abilities.groupBy("ability_name").agg(
        count("*").alias("total_creatures"),
        count_if("is_hidden").alias("hidden_creatures"),
        _exact_mean("stat_total").alias("avg_stat_total"),
    )
    names = abilities.select("ability_name").dropna().distinct()
    count_cols = ["total_creatures", "hidden_creatures"]
    return names.join(stats_by_name, "ability_name", "left").fillna(0, count_cols)


def type_pair_rollup(creatures: DataFrame) -> DataFrame:
    """Return average attack and defense per pair of types, per primary type and overall."""
    typed = creatures.select(
        type_in_slot(1).alias("primary_type"),
        type_in_slot(2).alias("secondary_type"),
        "stat_attack",
        "stat_defense",
    ).dropna(subset=["primary_type", "stat_attack"])
    # An empty rollup has no grand total. This null row ensures one without affecting aggregates.
    null_row = create_local_dataframe(
        typed.sparkSession, [[None] * 4], typed.schema.toDDL()
    )
    grain = lit(["pair", "primary", None, "all"])[grouping_id().cast("int")]
    return (
        typed.unionByName(null_row)
        .rollup("primary_type", "secondary_type")
        .agg(
            grain.alias("grain"),
            count("stat_attack").alias("creature_count"),
            _exact_mean("stat_attack").alias("avg_attack"),
            _exact_mean("stat_defense").alias("avg_defense"),
        )
        .filter(col("primary_type").isNotNull() | (col("grain") == "all"))
        .select(
            "grain",
            "primary_type",
            "secondary_type",
            "creature_count",
            "avg_attack",
            "avg_defense",
        )
    )


def strongest_per_type(creatures: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` creatures by stat total for each type, in any slot."""
    candidates = creatures.filter(has_stats()).select(
        explode(distinct_names("types.type_name")).alias("type_name"),
        "creature_id",
        "creature_name",
        stat_total().alias("stat_total"),
    )
    order_by = [desc("stat_total"), asc("creature_id")]
    return top_per_group(candidates, ["type_name"], order_by, top_n).select(
        "type_name", "rank_no", "creature_id", "creature_name", "stat_total"
    )


def type_ability_affinity(creatures: DataFrame, min_support: int = 3) -> DataFrame:
    """Compute the lift of each type-ability pair shared by at least ``min_support`` creatures."""
    population = creatures.select(
        distinct_names("types.type_name").alias("types"),
        distinct_names("abilities.ability_name").alias("abilities"),
    ).filter((size("types") > 0) & (size("abilities") > 0))
    # A null name is a wildcard, so one pass counts the pairs, both marginals and the grand total.
    wildcard = lit(None).cast("string")
    counts, population_size = materialize_and_measure(
        population.withColumn("type_name", explode(array_append("types", wildcard)))
        .withColumn("ability_name", explode(array_append("abilities", wildcard)))
        .groupBy("type_name", "ability_name")
        .agg(count("*").alias("pair_count"))
        .filter(col("pair_count") >= min_support),
        F.max("pair_count"),
    )
    pairs = counts.dropna()
    for side, other in (("type", "ability"), ("ability", "type")):
        marginal = counts.filter(col(f"{other}_name").isNull())
        marginal = marginal.select(
            f"{side}_name", col("pair_count").alias(f"{side}_count")
        )
        pairs = pairs.join(marginal, f"{side}_name")
    marginal_product = col("type_count").cast("double") * col("ability_count")
    lift = col("pair_count").cast("double") * lit(population_size) / marginal_product
    return pairs.select(
        "type_name",
        "ability_name",
        "pair_count",
        "type_count",
        "ability_count",
        lift.alias("lift"),
    )


def ability_texts(ledger: DataFrame) -> DataFrame:
    """Return first effect, last flavor text and flavor count per current ability and language."""
    document = col("document")

    def parse_entries(path: str, fields_ddl: str) -> Column:
        return elements(document, path, f"language struct<name string>, {fields_ddl}")

    def filter_by_language(name: str) -> Column:
        return F.filter(
            name, lambda entry: entry["language"]["name"] == col("language_name")
        )

    texts = struct(
        get_field(document, "generation.name").alias("generation_name"),
        parse_entries("effect_entries", "effect string, short_effect string").alias(
            "effects"
        ),
        parse_entries("flavor_text_entries", "flavor_text string").alias("flavors"),
    )
    languages = array_compact(
        array_union("effects.language.name", "flavors.language.name")
    )
    return (
        with_computed_column(
            current_documents(filter_non_null_ids(ledger)), "texts", texts
        )
        .select(col("id").alias("ability_id"), "texts.*")
        .withColumn("language_name", explode(languages))
        .withColumns(
            {name: filter_by_language(name) for name in ("effects", "flavors")}
        )
        .select(
            "ability_id",
            "language_name",
            "generation_name",
            get("effects", 0)["effect"].alias("effect"),
            get("effects", 0)["short_effect"].alias("short_effect"),
            try_element_at("flavors", lit(-1))["flavor_text"].alias("flavor_text"),
            size("flavors").alias("flavor_count"),
        )
    )


def _exact_mean(column: str) -> Column:
    return rounded_quotient(F.sum(column), count(column))


def _names_by_slot(array_col: str, name_field: str, slot_field: str) -> Column:
    sortable = transform(
        array_col,
        lambda entry: struct(
            entry[slot_field].isNull(),
            entry[slot_field],
            entry[name_field].alias("name"),
        ),
    )
    return array_compact(sort_array(sortable)["name"])
