"""Test generic functions and operators against brute-force references, with hot keys and nulls."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from menagerie.functions.links import extract_link_id
from menagerie.operators import graph, neighbours, streaks, timelines
from menagerie.operators.data_tests import (
    Relationship,
    Unique,
    count_failures,
    not_null,
)
from menagerie.operators.frames import create_local_dataframe
from menagerie.operators.sketches import BloomFilter, frequent_values
from menagerie.operators.skew import join_salted, join_weighted
from tests.builders import (
    count_row_occurrences,
    day,
    largest_partition_share,
    collect_sorted_rows,
)


def at(offset_seconds: float):
    return day(1) + timedelta(seconds=offset_seconds)


def test_extract_link_id(spark):
    expected = {
        "https://api.example/v2/type/12/": 12,
        "x/0012//": 12,
        "12": 12,
        "x/" + "9" * 18: int("9" * 18),
        **dict.fromkeys(
            [None, "", "/", "x/-1", "x/1a", "x/1 ", "x/1\n", "x/١٢", "x/" + "0" * 19]
        ),
    }
    urls_df = create_local_dataframe(spark, [[url] for url in expected], "url string")
    assert (
        dict(urls_df.select("url", extract_link_id(col("url"))).collect()) == expected
    )


def test_count_failures_counts_values_or_rows_and_ignores_null_keys(spark):
    def build_names_df(*names):
        return create_local_dataframe(spark, [[name] for name in names], "name string")

    tables = {
        "parent": build_names_df("a", "a", "a", "", "", "A", None, None),
        "child": build_names_df("a", "a ", "a ", "b", None),
    }
    tests = [
        Unique("parent", "name"),
        not_null("parent", "name"),
        not_null("child", "name"),
    ]
    result_df = count_failures(
        tables, [*tests, Relationship("child", "name", "parent")]
    )
    assert [row.failures for row in result_df.collect()] == [2, 2, 1, 3]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, how):
    keys = [7] * 500 + [None] * 100 + list(range(600))
    df = create_local_dataframe(spark, enumerate(keys), "id int, key int")
    lookup_df = create_local_dataframe(
        spark, [(n, str(n)) for n in (None, *range(300))], "key int, name string"
    )
    assert count_row_occurrences(
        join_salted(df, lookup_df, "key", how)
    ) == count_row_occurrences(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("how", "hot_rows"), [("inner", 5000), ("left", 5000), ("left", 0)]
)
def test_weighted_join_matches_standard_join_and_mitigates_skew(unaided, how, hot_rows):
    keys = [7] * hot_rows + [None] * 100 + list(range(600))
    df = create_local_dataframe(unaided, enumerate(keys), "id int, key int")
    lookup_df = df.filter("key < 300").groupBy("key").count()
    joined_df = join_weighted(df, lookup_df, ["key"], "count", how)
    assert count_row_occurrences(joined_df) == count_row_occurrences(
        df.join(lookup_df, "key", how)
    )
    assert largest_partition_share(joined_df) < 0.4


def test_assign_run_numbers(spark):
    rng, expected = Random(0), []
    for key, run_count in enumerate([1, 3, 60, 2]):
        run_lengths = [rng.choice([1, 1, 2, 150]) for _ in range(run_count)]
        run_numbers = [
            number
            for number, length in enumerate(run_lengths, 1)
            for _ in range(length)
        ]
        expected += [
            (key, time, number % 2, number) for time, number in enumerate(run_numbers)
        ]
    df = create_local_dataframe(
        spark, [row[:3] for row in expected], "key int, time int, value int"
    )
    assert (
        collect_sorted_rows(streaks.assign_run_numbers(df, "key", ["time"], "value"))
        == expected
    )


def test_collapse_streaks(spark):
    rng = Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2, 3]), rng.randint(0, 90), rng.choice("aaaaabc"))
        for _ in range(600)
    ]
    expected = Counter()
    sorted_rows = sorted(rows, key=lambda row: (row[0] or 0, *row[1:]))
    for (key, text), run in groupby(sorted_rows, key=lambda row: (row[0], row[2])):
        times = [time for _, time, _ in run]
        expected[key, text, times[0], times[-1], len(times)] += 1
    df = create_local_dataframe(spark, rows, "key int, time int, text string")
    result_df = streaks.collapse_streaks(df, "key", ["time"], "text")
    assert (
        count_row_occurrences(
            result_df.select("key", "text", "first.time", "time", "copies")
        )
        == expected
    )


def test_validity_period_starts_when_value_changes_or_reverts(spark):
    rows = [(1, time, value) for time, value in enumerate([None, None, "a", "a", None])]
    df = create_local_dataframe(spark, rows, "key int, time int, value string")
    periods = collect_sorted_rows(
        streaks.validity_periods(df, "key", "time", ["value"])
    )
    assert periods == [(1, 1, None, 0, 2), (1, 2, "a", 2, 4), (1, 3, None, 4, None)]


@pytest.mark.parametrize(
    "unit", [1, 300, 2000], ids=["in a day", "over days", "longer than days"]
)
def test_merge_intervals(spark, unit):
    rng, max_gap = Random(2), 20 * unit
    starts = [(rng.choice("aab"), 5 * unit * rng.randint(0, 1500)) for _ in range(400)]
    intervals = [
        (key, start, start + unit * rng.choice([0, 0, 0, 70])) for key, start in starts
    ]
    merged = []
    for key, start, end in sorted(intervals):
        if merged and merged[-1][0] == key and start - merged[-1][2] <= max_gap:
            merged[-1] = (
                key,
                merged[-1][1],
                max(merged[-1][2], end),
                merged[-1][3] + 1,
            )
        else:
            merged.append((key, start, end, 1))
    df = create_local_dataframe(
        spark,
        [(key, at(start), at(end), 1) for key, start, end in intervals],
        "key string, started_at timestamp_ntz, ended_at timestamp_ntz, size bigint",
    )
    result_df = timelines.merge_intervals(
        df, ["key"], max_gap, [F.sum("size").alias("size")]
    )
    assert collect_sorted_rows(result_df) == [
        (key, at(start), at(end), size) for key, start, end, size in merged
    ]


def test_first_event_within_time_window(spark):
    rng = Random(3)
    anchors = [
        (rng.choice([1, 1, 2, 3]), at(rng.randint(0, 900) / 2)) for _ in range(400)
    ]
    events = [(rng.choice([1, 1, 2]), at(rng.randint(0, 450)), n) for n in range(90)]

    def find_first_event(key, start):
        candidates = [
            e[1:]
            for e in events
            if e[0] == key and 0 <= (e[1] - start).total_seconds() <= 10
        ]
        return min(candidates, default=None)

    rows = events + [(*anchor, None) for anchor in anchors]
    df = create_local_dataframe(spark, rows, "key int, at timestamp_ntz, event_id int")
    result_df = timelines.first_event_within(df, "key", 10)
    assert collect_sorted_rows(result_df) == [
        (*anchor, find_first_event(*anchor)) for anchor in sorted(set(anchors))
    ]


@pytest.fixture(scope="module")
def links() -> dict[int, list[int]]:
    """Return a random adjacency list with a hub, sink nodes, self-loops and an outgoing chain."""
    rng = Random(4)
    targets = [0] * 30 + list(range(70))
    adjacency = {node: sorted(set(rng.sample(targets, node % 4))) for node in range(60)}
    return adjacency | {0: [0, 100]} | {node: [node + 1] for node in range(100, 110)}


def build_adjacency_df(spark, adjacency):
    return create_local_dataframe(
        spark, adjacency.items(), "node int, targets array<int>"
    )


def test_hop_distances(spark, links):
    hops, queue = {3: 0, 7: 0}, [3, 7]
    for node in queue:
        for target in links.get(node, []):
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    sources_df = create_local_dataframe(spark, [[3], [7], [7]], "node int")
    assert collect_sorted_rows(
        graph.hop_distances(build_adjacency_df(spark, links), sources_df)
    ) == sorted(hops.items())


def test_pagerank(spark, links):
    nodes = {*links, *(target for targets in links.values() for target in targets)}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        next_scores = dict.fromkeys(nodes, 0.15 / len(nodes))
        for node, score in scores.items():
            for target in (targets := links.get(node) or nodes):
                next_scores[target] += 0.85 * score / len(targets)
        scores = next_scores
    result_df = graph.pagerank(build_adjacency_df(spark, links), 7, 0.85)
    assert dict(result_df.collect()) == pytest.approx(scores, rel=1e-9)


def test_connected_components(spark):
    rng = Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [(node, node + 1) for node in range(1000, 1100)] + [(500, 500)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)

    actual: dict[int, set[int]] = {}
    labels_df = graph.connected_components(
        create_local_dataframe(spark, edges, "src int, dst int")
    )
    for node, label in labels_df.collect():
        actual.setdefault(label, set()).add(node)
    expected = {
        frozenset(component) for component in components.values() if len(component) > 1
    }
    assert set(map(frozenset, actual.values())) == expected


@pytest.mark.parametrize("count", [1, 4, 3000])
def test_nearest_neighbours_are_exact(spark, count):
    vectors = np.random.default_rng(6).integers(1, 40, (count, 6))
    vectors[: count // 3] = vectors[0]
    points_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<int>"
    )
    points_df = points_df.withColumns(
        {name: points_df.vector[axis] for axis, name in enumerate("abcdef")}
    )
    expected = []
    for point_id, vector in enumerate(vectors):
        squared_distances = ((vectors - vector) ** 2).sum(axis=1)
        neighbour_ids = [
            i for i in np.argsort(squared_distances, kind="stable")[:6] if i != point_id
        ][:5]
        expected += [
            (point_id, rank, i, math.sqrt(squared_distances[i]))
            for rank, i in enumerate(neighbour_ids, 1)
        ]
    assert (
        collect_sorted_rows(neighbours.nearest_neighbours(points_df, "id", "abcdef", 5))
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.build(spark.range(0, 100_000, 2), "id")
    matched_df = bloom.screen(spark.range(100_000), "id", "passes").filter("passes")
    counts_by_parity = dict(matched_df.groupBy(col("id") % 2).count().collect())
    assert counts_by_parity[0] == 50_000 and counts_by_parity[1] < 250
    assert bloom.block_count * 64 < 2 * 50_000


def test_frequent_values_are_detected_regardless_of_position(spark):
    values = [-1] * 100 + list(range(9700)) + [-2] * 99 + [-3] * 101 + [None] * 5000
    result_df = frequent_values(
        create_local_dataframe(spark, [[value] for value in values], "id bigint"),
        "id",
        0.01,
    )
    assert collect_sorted_rows(result_df) == [(-3, 101, 10_000), (-1, 100, 10_000)]
