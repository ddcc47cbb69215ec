"""The graph of links between current documents, and of abilities shared between creatures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from menagerie.functions.json_values import elements, get_field
from menagerie.functions.links import MAX_LINK_ID, extract_link_id
from menagerie.operators import graph
from menagerie.operators.frames import union_tagged
from menagerie.operators.skew import join_salted
from menagerie.plans.discovery import DEPENDENCIES, LINK_FIELDS, links
from menagerie.plans.staging import (
    current_documents,
    distinct_names,
    filter_non_null_ids,
)
from menagerie.shapes import ENTITIES
from menagerie.sources.scratch import materialize

# The entities to which each entity's documents link.
LINK_TARGETS = {
    "creatures": DEPENDENCIES,
    "types": ("creatures",),
    "abilities": ("creatures",),
}


def linked_documents(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Materialize one row (entity, id, loaded_at, node, targets) per current document.

    Each node is encoded as a single integer, which iterative algorithms hash, sort and shuffle
    much faster than an (entity, id) pair.
    """

    def build_adjacency_list(entity: str) -> DataFrame:
        outgoing_links = links(*LINK_TARGETS[entity])
        targets = transform(
            outgoing_links, lambda link: _node(link["entity"], link["id"])
        )
        documents = current_documents(filter_non_null_ids(ledgers[entity]))
        return documents.select(
            "id", "loaded_at", array_distinct(targets).alias("targets")
        )

    # No link can reference an out-of-range id, so its node id only needs to be unique.
    node = when(col("id").between(0, MAX_LINK_ID), _node(col("entity"), col("id")))
    node = node.otherwise(-1 - monotonically_increasing_id())
    documents = union_tagged(
        {entity: build_adjacency_list(entity) for entity in ledgers}, "entity"
    )
    return materialize(documents.withColumn("node", node))


def dependency_closure(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Return every node reachable from the creatures of the latest load, with its hop distance."""
    documents = linked_documents(ledgers)
    is_latest_load = (
        col("loaded_at") == ledgers["creatures"].agg(F.max("loaded_at")).scalar()
    )
    seeds = documents.filter((col("entity") == "creatures") & is_latest_load)
    return _decode_nodes(
        graph.hop_distances(documents.select("node", "targets"), seeds), documents
    )


def link_centrality(
    ledgers: Mapping[str, DataFrame], iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every loaded or linked document."""
    documents = linked_documents(ledgers)
    scores = graph.pagerank(documents.select("node", "targets"), iterations, damping)
    return _decode_nodes(scores, documents).drop("is_loaded")


def ability_families(creatures: DataFrame) -> DataFrame:
    """Group creatures into families: the connected components formed by shared abilities.

    To avoid a self-join of creatures, components are computed on the much smaller graph of
    abilities. Each creature adds edges from one of its abilities, its anchor, to the others.
    """
    names = distinct_names("abilities.ability_name")
    creature_abilities = materialize(
        creatures.select(
            "creature_id", array_min(names).alias("anchor"), names.alias("names")
        )
    )
    edges = creature_abilities.select(
        col("anchor").alias("src"), explode("names").alias("dst")
    )
    components = graph.connected_components(edges).withColumnRenamed("node", "anchor")
    creature_anchors = creature_abilities.select("creature_id", "anchor").dropna()
    members = materialize(
        join_salted(creature_anchors, components, "anchor", "left").select(
            "creature_id", coalesce("component", "anchor").alias("component")
        )
    )
    families = members.groupBy("component").agg(
        F.min("creature_id").alias("family_id"), count("*").alias("family_size")
    )
    singletons = creature_abilities.filter(col("anchor").isNull()).select(
        "creature_id",
        col("creature_id").alias("family_id"),
        lit(1).alias("family_size"),
    )
    return (
        join_salted(members, families, "component")
        .drop("component")
        .unionByName(singletons)
    )


def roster_reconciliation(creatures: DataFrame, abilities: DataFrame) -> DataFrame:
    """Reconcile each ability's own list of creatures with the creatures that link to it."""

    def get_linked_ids(ledger: DataFrame, target: str, *output_cols: str) -> DataFrame:
        documents = current_documents(filter_non_null_ids(ledger))
        return documents.select("id", array_distinct(links(target)["id"])).toDF(
            *output_cols
        )

    creature_links = materialize(
        get_linked_ids(creatures, "abilities", "creature_id", "claimed")
    )
    linked_abilities = creature_links.select(explode("claimed").alias("ability_id"))
    creature_counts = linked_abilities.groupBy("ability_id").count()
    is_reciprocal = array_contains("claimed", col("ability_id"))
    rosters = materialize(
        get_linked_ids(abilities, "creatures", "ability_id", "roster")
    )
    roster_entries = rosters.select(
        "ability_id", explode("roster").alias("creature_id")
    )
    match_counts = (
        join_salted(roster_entries, creature_links, "creature_id", "left")
        .groupBy("ability_id")
        .agg(
            count_if(is_reciprocal).alias("agreed"),
            count_if(~is_reciprocal).alias("roster_only"),
            (count("creature_id") - count("claimed")).alias("not_loaded"),
        )
    )
    claimed_only = (col("count") - col("agreed")).alias("claimed_only")
    return (
        rosters.join(match_counts, "ability_id", "left")
        .join(creature_counts, "ability_id", "left")
        .fillna(0)
        .select("ability_id", "agreed", claimed_only, "roster_only", "not_loaded")
    )


def misnamed_links(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Find creature links whose name differs from the loaded type's or ability's current name.

    Extraction follows a link's id whereas the bridge tables join on its name, so such a link
    matches either no dimension row or the wrong one.
    """

    def extract_named_links(entity: str) -> Column:
        field = LINK_FIELDS[entity]
        return transform(
            elements(
                col("document"), entity, f"{field} struct<name string, url string>"
            )[field],
            lambda link: struct(
                lit(entity).alias("entity"),
                extract_link_id(link["url"]).alias("id"),
                link["name"].alias("linked_name"),
            ),
        )

    documents = {
        entity: current_documents(filter_non_null_ids(ledger))
        for entity, ledger in ledgers.items()
    }
    current_name = get_field(col("document"), "name").alias("current_name")
    current_names = union_tagged(
        {
            entity: documents[entity].select("id", current_name)
            for entity in DEPENDENCIES
        },
        "entity",
    )
    return (
        documents["creatures"]
        .select(inline(array_distinct(concat(*map(extract_named_links, DEPENDENCIES)))))
        .groupBy("entity", "id", "linked_name")
        .agg(count("*").alias("creature_count"))
        .join(current_names, ["entity", "id"])
        .filter(~col("linked_name").eqNullSafe(col("current_name")))
        .select("entity", "id", "current_name", "linked_name", "creature_count")
    )


def _node(entity: Column, number: Column) -> Column:
    return number * len(ENTITIES) + array_position(lit(list(ENTITIES)), entity) - 1


def _decode_nodes(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Replace ``node`` with its entity and id, and flag whether its document is loaded."""
    entity = lit(list(ENTITIES))[(col("node") % len(ENTITIES)).cast("int")]
    return nodes.join(documents, "node", "left").select(
        coalesce("entity", entity).alias("entity"),
        coalesce("id", expr(f"node div {len(ENTITIES)}")).alias("id"),
        *nodes.drop("node").columns,
        col("id").isNotNull().alias("is_loaded"),
    )
