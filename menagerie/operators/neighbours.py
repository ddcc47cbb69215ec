"""Exact k-nearest neighbours for all points, with up to seven one-byte coordinates.

A k-d tree partitions the space into regions with roughly equal point counts. Searching a point's
own region gives an upper bound on its neighbour distance, so it is then sent only to the other
regions within that radius. Within each task, a local k-d tree avoids a quadratic search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pandas_udf,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from menagerie.operators.ranking import top_per_group
from menagerie.operators.skew import join_salted
from menagerie.session import register_pickle_by_value
from menagerie.sources.scratch import materialize, materialize_and_measure

POINTS_PER_REGION = 20_000
# These two cap the sample size, and so the tree sent to every task, regardless of input size.
MAX_REGIONS = 65_536
SAMPLE_PER_REGION = 32
POINTS_PER_LEAF = 256

# Each vector is packed into one integer, a byte per coordinate, for cheap grouping and sorting.
MAX_COORDINATES = 7
SHIFTS = 8 * np.arange(MAX_COORDINATES)

CANDIDATE_SCHEMA = "vector bigint, region int, squared double, neighbour bigint"


class KDTreeNode(NamedTuple):
    """A k-d tree split along one axis. Each child is another node or a leaf id."""

    axis: int
    threshold: float
    below: KDTreeNode | int
    above: KDTreeNode | int


def nearest_neighbours(
    df: DataFrame, key: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Find the ``k`` other rows nearest to each row by Euclidean distance.

    Ties are broken by the integer key. Coordinates must be integers from 0 to 255. Returns id,
    rank_no, neighbour and distance.
    """
    if len(coordinates) > MAX_COORDINATES:
        raise ValueError(f"a point has at most {MAX_COORDINATES} coordinates")
    vector = sum(
        col(name).cast("bigint") * 256**axis for axis, name in enumerate(coordinates)
    )
    points = materialize(df.select(col(key).alias("id"), vector.alias("vector")))
    # Each point also matches itself. Among duplicate vectors only the smallest ids can be
    # neighbours, so a hot vector is searched once and causes no skew.
    search_k = k + 1
    ref_points, ref_count = materialize_and_measure(
        top_per_group(points, ["vector"], [col("id")], search_k).drop("rank_no"),
        F.count("*"),
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    region_count = min(
        max(math.ceil(ref_count / POINTS_PER_REGION), parallelism), MAX_REGIONS
    )
    sample_fraction = region_count * SAMPLE_PER_REGION / max(ref_count, 1)
    region_tree = _partition_into_regions(ref_points, sample_fraction, search_k)
    candidates = _search_regions(ref_points, region_tree, region_count, search_k)
    nearest = materialize(
        top_per_group(
            candidates, ["vector"], [col("squared"), col("neighbour")], search_k
        )
        .groupBy("vector")
        .agg(sort_array(collect_list(struct("squared", "neighbour"))).alias("nearest"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != col("id")), 1, k
    )
    return (
        join_salted(points, nearest, "vector")
        .select("id", posexplode(neighbours).alias("position", "found"))
        .select(
            "id",
            (col("position") + 1).alias("rank_no"),
            "found.neighbour",
            sqrt("found.squared").alias("distance"),
        )
    )


def _partition_into_regions(
    ref_points: DataFrame, fraction: float, k: int
) -> KDTreeNode | int:
    """Build the region k-d tree from a sample. Sampling affects load balance, never the result."""
    sample = [
        row.vector
        for row in ref_points.select("vector").sample(min(fraction, 1.0), 0).collect()
    ]
    return _build_kd_tree(_unpack_vectors(sample), SAMPLE_PER_REGION, k, count())


def _search_regions(
    ref_points: DataFrame, region_tree: KDTreeNode | int, partition_count: int, k: int
) -> DataFrame:
    """Find each distinct vector's nearest candidates in every region that may hold a neighbour."""
    register_pickle_by_value(__name__)

    @pandas_udf("int")
    def assign_region(vector: pd.Series) -> pd.Series:
        region = np.zeros(len(vector), dtype=np.int32)
        for leaf, rows in _leaves_within(region_tree, _unpack_vectors(vector)):
            region[rows] = leaf
        return pd.Series(region)

    def search_local_region(region_points: pd.DataFrame) -> pd.DataFrame:
        """Return local candidates, plus queries for other regions as rows with a null neighbour."""
        vectors = _unpack_vectors(region_points["vector"].unique())
        candidates = _search_region(region_points, vectors, None, k)
        sq_radii = candidates.groupby("row")["squared"].max().to_numpy()
        remote_queries = [
            pd.DataFrame({"row": rows, "region": region, "squared": sq_radii[rows]})
            for region, rows in _leaves_within(region_tree, vectors, sq_radii)
            if region != region_points["region"].iloc[0]
        ]
        return _with_vectors(pd.concat([candidates, *remote_queries]), vectors)

    def search_remote_region(
        queries: pd.DataFrame, region_points: pd.DataFrame
    ) -> pd.DataFrame:
        if queries.empty:
            return pd.DataFrame()
        vectors = _unpack_vectors(queries["vector"])
        candidates = _search_region(
            region_points, vectors, queries["squared"].to_numpy(), k
        )
        return _with_vectors(candidates, vectors)

    def group_by_region(df: DataFrame) -> GroupedData:
        # Repartition explicitly, or Spark would coalesce these narrow rows into very few tasks.
        return df.repartition(partition_count, "region").groupBy("region")

    region_points = group_by_region(
        ref_points.withColumn("region", assign_region("vector"))
    )
    local_results = materialize(
        region_points.applyInPandas(search_local_region, CANDIDATE_SCHEMA)
    )
    is_remote_query = col("neighbour").isNull()
    remote_queries = group_by_region(
        local_results.where(is_remote_query).drop("neighbour")
    )
    remote_results = remote_queries.cogroup(region_points).applyInPandas(
        search_remote_region, CANDIDATE_SCHEMA
    )
    return local_results.where(~is_remote_query).unionByName(remote_results)


def _search_region(
    region_points: pd.DataFrame,
    vectors: np.ndarray,
    sq_radii: np.ndarray | None,
    k: int,
) -> pd.DataFrame:
    """Find each vector's ``k`` nearest points in one region, within its squared search radius."""
    ref_vectors = _unpack_vectors(region_points["vector"])
    tree = _build_kd_tree(ref_vectors, POINTS_PER_LEAF, k, count())
    leaf_members = dict(_leaves_within(tree, ref_vectors))
    if sq_radii is None:
        sq_radii = np.empty(len(vectors))
        for leaf, rows in _leaves_within(tree, vectors):
            sq_distances = _squared_distances(
                vectors[rows], ref_vectors[leaf_members[leaf]]
            )
            kth = min(k, sq_distances.shape[1]) - 1
            sq_radii[rows] = np.partition(sq_distances, kth, axis=1)[:, kth]

    pairs = []
    for leaf, rows in _leaves_within(tree, vectors, sq_radii):
        sq_distances = _squared_distances(
            vectors[rows], ref_vectors[leaf_members[leaf]]
        )
        matches = np.nonzero(sq_distances <= sq_radii[rows, None])
        pairs.append(
            (rows[matches[0]], leaf_members[leaf][matches[1]], sq_distances[matches])
        )
    query_indices, ref_indices, sq_distances = map(np.concatenate, zip(*pairs))
    candidates = pd.DataFrame(
        {
            "row": query_indices,
            "region": region_points["region"].iloc[0],
            "squared": sq_distances,
            "neighbour": pd.array(
                region_points["id"].to_numpy()[ref_indices], dtype="Int64"
            ),
        }
    )
    return candidates.sort_values(["squared", "neighbour"]).groupby("row").head(k)


def _build_kd_tree(
    points: np.ndarray, leaf_size: int, min_leaf_size: int, leaf_ids: Iterator[int]
) -> KDTreeNode | int:
    """Build a k-d tree by splitting near the median of the highest-variance splittable axis.

    Splitting stops at ``leaf_size``, or when no split leaves ``min_leaf_size`` points on each side.
    """
    if len(points) > leaf_size:
        for axis in np.argsort(-points.var(axis=0)):
            values, counts = np.unique(points[:, axis], return_counts=True)
            smaller_side = np.minimum(counts.cumsum(), len(points) - counts.cumsum())
            if smaller_side.max() >= min_leaf_size:
                threshold = values[smaller_side.argmax()] + 0.5
                is_below = points[:, axis] < threshold
                below = _build_kd_tree(
                    points[is_below], leaf_size, min_leaf_size, leaf_ids
                )
                above = _build_kd_tree(
                    points[~is_below], leaf_size, min_leaf_size, leaf_ids
                )
                return KDTreeNode(int(axis), float(threshold), below, above)
    return next(leaf_ids)


def _leaves_within(
    tree: KDTreeNode | int, vectors: np.ndarray, sq_radii: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf id with the indices of vectors inside it or within search radius of it."""
    sq_radii = np.zeros(len(vectors)) if sq_radii is None else sq_radii
    stack = [(tree, np.arange(len(vectors)), np.zeros(vectors.shape))]
    while stack:
        node, rows, axis_distances = stack.pop()
        if not isinstance(node, KDTreeNode):
            yield node, rows
            continue
        offset = vectors[rows, node.axis] - node.threshold
        for child, split_distance in ((node.below, offset), (node.above, -offset)):
            child_distances = axis_distances.copy()
            child_distances[:, node.axis] = np.maximum(
                axis_distances[:, node.axis], split_distance
            )
            within_radius = (child_distances**2).sum(axis=1) <= sq_radii[rows]
            if within_radius.any():
                stack.append(
                    (child, rows[within_radius], child_distances[within_radius])
                )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    dot_products = np.einsum("ik,jk->ij", left, right)
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * dot_products


def _unpack_vectors(vectors: Sequence[int]) -> np.ndarray:
    return ((np.asarray(vectors, np.int64)[:, None] >> SHIFTS) & 255).astype(np.float64)


def _with_vectors(candidates: pd.DataFrame, vectors: np.ndarray) -> pd.DataFrame:
    packed = (vectors.astype(np.int64) << SHIFTS).sum(axis=1)
    return candidates.drop(columns="row").assign(
        vector=packed[candidates["row"].to_numpy()]
    )
