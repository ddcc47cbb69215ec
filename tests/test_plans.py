"""Tests for the physical plan properties that let queries scale to large, skewed input."""

from __future__ import annotations

import re
from datetime import datetime
from types import SimpleNamespace

import pytest

from menagerie.operators import graph
from menagerie.operators.timelines import merge_intervals
from menagerie.plans import damage, link_graph, responses, staging
from menagerie.queries.registry import QUERIES
from menagerie.sources.inputs import read_input
from menagerie.sources.location import Location
from menagerie.sources.scratch import WorkingTables, materialize, shared_folder
from tests.builders import (
    build_ability,
    build_creature,
    largest_partition_share,
    ledger,
    collect_sorted_rows,
    build_type,
    version,
)

SINGLE_PLAN_QUERIES = [
    "lax_value_audit",
    "typed_creature_documents",
    "lake_file_status",
    "new_creature_ids",
    "dependency_frontier",
    "listing_outcomes",
    "misnamed_links",
    "mart_grain_gaps",
    "version_tie_conflicts",
    "daily_volume_anomalies",
    "schema_drift_fields",
    "type_pair_rollup",
    "type_stats_as_of",
    "damage_matrix",
]


@pytest.fixture
def plan_of(spark, odd_snapshot, capsys):
    """Provide the physical plan of a DataFrame or named query, with the final operator first."""

    def get_query_plan(query) -> str:
        (
            QUERIES[query](spark, odd_snapshot) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return get_query_plan


@pytest.fixture
def join_balance(monkeypatch):
    """Spy on a module's join, recording the largest partition share of results over 1,000 rows."""

    def spy_on_join(module, function_name: str) -> list[float]:
        original_join = getattr(module, function_name)
        partition_shares = []

        def join_spy(*args, **kwargs):
            joined_df = original_join(*args, **kwargs)
            if joined_df.count() > 1000:
                partition_shares.append(largest_partition_share(joined_df))
            return joined_df

        monkeypatch.setattr(module, function_name, join_spy)
        return partition_shares

    return spy_on_join


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_udfs_or_keyless_joins(plan_of, name):
    assert not re.search("EvalPython|InPandas|Cartesian|NestedLoop", plan_of(name))


def test_validation_does_not_shuffle(spark, odd_snapshot, plan_of):
    plan = plan_of(
        responses.validate_responses(read_input(spark, odd_snapshot, "api_responses"))
    )
    assert "Exchange" not in plan and "EqualNullSafe(http_status,200)" in plan


def test_versions_are_preaggregated_before_single_shuffle_and_parsed_after(plan_of):
    post_shuffle, pre_shuffle = plan_of("stat_bounds_failures").split("Exchange")
    assert (
        "partial_max" in pre_shuffle
        and "Generate" not in pre_shuffle
        and "Generate" in post_shuffle
    )


def test_high_water_mark_filter_is_pushed_down(warehouse, odd_snapshot, plan_of):
    warehouse.adopt_ledgers(odd_snapshot)
    incremental_df = warehouse.ledger("creatures").read(after=datetime(2025, 4, 1))
    plan = plan_of(staging.current_versions(incremental_df))
    assert re.search(r"PushedFilters: .*GreaterThan\(loaded_at", plan)


@pytest.mark.parametrize(
    "name",
    [
        "new_creature_ids",
        "source_freshness",
        "daily_volume_anomalies",
        "approx_distinct_ids",
    ],
)
def test_metadata_queries_prune_payload_column(plan_of, name):
    assert "raw_payload" not in plan_of(name)


def test_large_ability_family_does_not_skew_partitions(unaided, join_balance):
    creatures_df = unaided.range(20_000, numPartitions=4).selectExpr(
        "id AS creature_id",
        "transform(array(string(id), if(id < 99, NULL, 'hub')),"
        " it -> named_struct('ability_name', it)) AS abilities",
    )
    partition_shares = join_balance(graph, "join_weighted")
    families_df = link_graph.ability_families(creatures_df).where("family_size = 19901")
    assert (
        families_df.count() == 19_901 and largest_partition_share(families_df) < 1 / 3
    )
    assert partition_shares and max(partition_shares) < 1 / 3


def test_empty_rosters_and_hot_creature_key_do_not_skew_partitions(
    unaided, join_balance
):
    abilities_df = ledger(
        unaided, *(version(build_ability(n, [7] * (n % 2))) for n in range(4000))
    )
    partition_shares = join_balance(link_graph, "join_salted")
    result_df = link_graph.roster_reconciliation(
        ledger(unaided, version(build_creature(7))), abilities_df
    )
    assert (
        result_df.where("roster_only = 1").count() == 1999
        and max(partition_shares) < 1 / 3
    )


def test_hot_url_bursts_do_not_skew_partitions(unaided):
    timestamp_expr = "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 10 MINUTES"
    attempts_df = unaided.range(5000).selectExpr("'u'", timestamp_expr, timestamp_expr)
    bursts_df = merge_intervals(
        attempts_df.toDF("url", "started_at", "ended_at"), ["url"], 20, []
    )
    assert bursts_df.count() == 5000 and largest_partition_share(bursts_df) < 1 / 3


def test_tied_rows_are_aggregated_before_join(unaided, odd_snapshot, plan_of):
    plan = plan_of(QUERIES["version_tie_conflicts"](unaided, odd_snapshot))
    post_join, pre_join = plan.split("SortMergeJoin")
    assert "Aggregate" not in post_join and "sha2" in pre_join


def test_weaknesses_do_not_require_full_type_matrix(spark):
    type_versions = [version({"id": type_id}) for type_id in range(10_000)]
    type_versions.append(version(build_type(10_000, double_damage_to=[1])))
    result_df = damage.creature_weaknesses(
        ledger(spark, version(build_creature(5))), ledger(spark, *type_versions)
    )
    assert collect_sorted_rows(result_df) == [(5, 1, 0, 0, 2.0, 10_000)]


def test_working_tables_are_deleted_on_context_exit(spark):
    with WorkingTables(spark) as tables:
        intermediate_df = tables.store(spark.range(3))
        retained_df = tables.keep(intermediate_df)
        files = intermediate_df.inputFiles()
    assert retained_df.count() == 3 and not any(
        Location(spark, file).exists() for file in files
    )


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
