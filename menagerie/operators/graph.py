"""Graph algorithms on DataFrames. Node ids can be of any type that Spark can group by.

Each iteration is materialized to a scratch table. This truncates lineage, lets jobs survive
executor loss, and gives Spark accurate sizes for choosing join strategies and handling skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from menagerie.operators.frames import union_all
from menagerie.operators.skew import join_salted, join_weighted
from menagerie.session import partitions_for
from menagerie.sources.scratch import WorkingTables, cached, materialize_and_measure

HOPS_PER_ITERATION = 4


def hop_distances(adjacency: DataFrame, start: DataFrame) -> DataFrame:
    """Return the shortest distance (node, hops) from any ``start`` node to each reachable node.

    Uses breadth-first search. ``adjacency`` has one (node, targets) row per node with out-edges.
    """
    frontier, frontier_size = materialize_and_measure(
        start.select("node", lit(0).alias("hops")).distinct(), count("*")
    )
    visited, depth = [frontier], 0
    with _prepartition_adjacency(adjacency, adjacency.count()) as graph:
        while frontier_size > 0:
            distances = frontier
            for _ in range(HOPS_PER_ITERATION):
                distances = _expand_one_hop(distances, graph, depth)
                depth += 1
            on_frontier = col("hops") == depth
            discovered, frontier_size = materialize_and_measure(
                distances.join(union_all(visited), "node", "left_anti"),
                count_if(on_frontier),
            )
            visited.append(discovered)
            frontier = discovered.filter(on_frontier)
    return union_all(visited)


def pagerank(adjacency: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank (node, score) for every source and target in ``adjacency`` (node, targets).

    The scores of dangling nodes are redistributed across all nodes, so the scores sum to 1.
    """
    node_ids = adjacency.select(
        explode(array_append("targets", col("node"))).alias("node")
    )
    has_targets = coalesce(size("targets") > 0, lit(False))
    all_nodes = node_ids.distinct().join(adjacency, "node", "left")
    with (
        _prepartition_adjacency(all_nodes, adjacency.count()) as nodes,
        WorkingTables(adjacency.sparkSession) as tables,
    ):
        node_count = max(nodes.count(), 1)
        scores, stale_tables = nodes.withColumn("score", lit(1 / node_count)), []
        for _ in range(iterations):
            contributions = scores.filter(has_targets).select(
                (damping * col("score") / size("targets")).alias("share"), "targets"
            )
            incoming, propagated_mass = tables.store_and_measure(
                contributions.select(explode("targets").alias("node"), "share")
                .groupBy("node")
                .agg(F.sum("share").alias("received")),
                coalesce(F.sum("received"), lit(0.0)),
            )
            tables.drop(*stale_tables)
            stale_tables = [incoming]
            # Distribute the remaining mass (teleportation and dangling nodes) uniformly.
            score = coalesce("received", lit(0.0)) + (1 - propagated_mass) / node_count
            scores = nodes.join(incoming, "node", "left").withColumn("score", score)
        return tables.keep(scores.select("node", "score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another by an edge (src, dst).

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): nodes are merged when they share
    the same minimum-hash node within two hops. A star contracts in one iteration, and even a long
    chain needs only a logarithmic number of progressively cheaper iterations. Each component is
    labelled with its minimum node id.
    """
    with WorkingTables(edges.sparkSession) as tables:
        current_edges, edge_count = tables.store_and_measure(
            _symmetrize_edges(edges), count("*")
        )
        if edge_count == 0:
            return tables.keep(current_edges.toDF("node", "component"))
        contractions = []
        while edge_count > 0:
            contractions.append(
                _merge_by_lowest_hash(tables, current_edges, seed=len(contractions))
            )
            contracted, previous_edges = current_edges, current_edges
            for endpoint in ("src", "dst"):
                labels = contractions[-1].toDF(endpoint, f"new_{endpoint}", "degree")
                contracted = join_weighted(
                    contracted, labels, [endpoint], "degree"
                ).drop("degree")
            contracted = contracted.select("new_src", "new_dst").toDF("src", "dst")
            current_edges, edge_count = tables.store_and_measure(
                _symmetrize_edges(contracted), count("*")
            )
            tables.drop(previous_edges)

        labels = contractions.pop()
        for contraction in reversed(contractions):
            label_mapping = labels.select(
                col("node").alias("component"), col("component").alias("to")
            )
            labels = tables.store(
                join_salted(contraction, label_mapping, "component", "left").select(
                    "node", coalesce("to", "component").alias("component")
                )
            )
        min_nodes = tables.store(
            labels.groupBy("component").agg(
                F.min("node").alias("to"), count("*").alias("size")
            )
        )
        relabelled = join_weighted(labels, min_nodes, ["component"], "size")
        return tables.keep(relabelled.select("node", col("to").alias("component")))


@contextmanager
def _prepartition_adjacency(
    adjacency: DataFrame, node_count: int
) -> Iterator[DataFrame]:
    """Cache the graph partitioned and sorted by node, to avoid shuffling it on every iteration."""
    partition_count = partitions_for(adjacency.sparkSession, node_count)
    with cached(
        adjacency.repartition(partition_count, "node").sortWithinPartitions("node")
    ) as graph:
        yield graph


def _expand_one_hop(
    distances: DataFrame, adjacency: DataFrame, depth: int
) -> DataFrame:
    frontier_targets = coalesce(when(col("hops") == depth, col("targets")), array())
    expanded = distances.join(adjacency, "node", "left").select(
        "hops",
        posexplode(concat(array("node"), frontier_targets)).alias("position", "node"),
    )
    hops = col("hops") + (col("position") > 0).cast("int")
    return expanded.groupBy("node").agg(F.min(hops).alias("hops"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    without_self_loops = edges.filter(col("src") != col("dst"))
    return without_self_loops.select(
        inline(array(struct("src", "dst"), reverse_edge))
    ).distinct()


def _merge_by_lowest_hash(
    tables: WorkingTables, edges: DataFrame, seed: int
) -> DataFrame:
    """Return each node's degree and, as ``component``, the minimum-hash node within two hops."""

    def hash_node(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
        )

    degree = count("*").alias("degree")
    min_hash_node = F.min(least(hash_node("src"), hash_node("dst"))).alias("lowest")
    one_hop = tables.store(edges.groupBy("dst").agg(min_hash_node, degree))
    two_hops = tables.store(
        join_weighted(edges, one_hop, ["dst"], "degree")
        .groupBy(col("src").alias("node"))
        .agg(F.min("lowest")["node"].alias("component"), degree)
    )
    tables.drop(one_hop)
    return two_hops
