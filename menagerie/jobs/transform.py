"""Transform: refresh the marts from the ledgers and run their data tests."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from menagerie.functions.times import is_between
from menagerie.jobs.catalog import create_staging_view
from menagerie.operators.data_tests import DataTest, tables_of
from menagerie.operators.frames import union_tagged
from menagerie.plans import marts, quality, staging
from menagerie.plans.marts import AGGREGATE, AGGREGATE_PARENTS, KEYED_MARTS, Mart
from menagerie.plans.promotions import PROMOTABLE_FIELDS
from menagerie.session import map_concurrently, run_concurrently
from menagerie.shapes import ENTITIES
from menagerie.sources.scratch import cached
from menagerie.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DATA_TEST_RESULTS_TABLE = "data_test_results"
RECORDS_PER_FILE = 250_000


@dataclass(frozen=True)
class DataTestRun:
    """The stored results of all data tests, and the tests that failed."""

    results: DataFrame
    failed: Sequence[DataTest]

    @property
    def passed(self) -> bool:
        """Whether all tests passed."""
        return not self.failed


@dataclass(frozen=True)
class TransformResult:
    """Inserted row counts for each mart that was built, and the data test results."""

    rows_inserted: Mapping[str, int]
    tests: DataTestRun


def transform(
    warehouse: Warehouse, full_refresh: bool = False, hold_back: bool = True
) -> TransformResult:
    """Refresh the six keyed marts, test them, and rebuild the aggregate.

    With ``hold_back``, skip the rebuild if a test involving only the aggregate's parents fails.
    """
    warehouse.create_layers()

    def create_views() -> None:
        for entity in ENTITIES:
            create_staging_view(entity, warehouse.ledger(entity).versions())

    refresh = partial(refresh_marts, warehouse, full_refresh=full_refresh)
    rows_inserted, _ = run_concurrently(warehouse.spark, refresh, create_views)
    run_tests = partial(run_data_tests, warehouse)
    rebuild = partial(rebuild_aggregate, warehouse)
    if not hold_back:
        test_run, rows_inserted[AGGREGATE] = run_concurrently(
            warehouse.spark, run_tests, rebuild
        )
        return TransformResult(rows_inserted, test_run)
    test_run = run_tests()
    if any(tables_of(test) <= set(AGGREGATE_PARENTS) for test in test_run.failed):
        logger.warning(
            "transform: %s is held back by failed tests of its parents", AGGREGATE
        )
    else:
        rows_inserted[AGGREGATE] = rebuild()
    return TransformResult(rows_inserted, test_run)


def refresh_marts(
    warehouse: Warehouse,
    names: Iterable[str] = tuple(KEYED_MARTS),
    loaded_before: datetime | None = None,
    full_refresh: bool = False,
) -> dict[str, int]:
    """Upsert records loaded after each mart's high-water mark; return the inserted row counts.

    Each ledger is scanned and parsed once for all its marts, from their earliest high-water mark.
    An upsert only replaces keys present in the batch, so a type removed from a creature leaves a
    stale bridge row until ``refresh_by_parent`` or a ``full_refresh`` deletes it.
    """
    names = list(names)
    high_water_marks = (
        dict.fromkeys(names) if full_refresh else get_high_water_marks(warehouse, names)
    )

    def write_mart(mart: Mart, records: DataFrame) -> int:
        table = warehouse.mart(mart.name)
        batch = mart.build(
            records.filter(is_between("ingested_at", high_water_marks[mart.name]))
        )
        return (
            table.overwrite(batch) if full_refresh else table.upsert(batch, mart.keys)
        )

    def refresh_group(group: Sequence[Mart]) -> dict[str, int]:
        group_marks = [high_water_marks[mart.name] for mart in group]
        loaded_after = None if None in group_marks else min(group_marks)
        # An id's current version comes from its latest load, so filter older rows before staging.
        new_versions = warehouse.ledger(group[0].entity).versions(
            loaded_after, loaded_before
        )
        latest_versions = staging.current_versions(new_versions)
        parsed = build_mart_records(warehouse, group, latest_versions)
        with (
            cached(parsed, RECORDS_PER_FILE) if len(group) > 1 else nullcontext(parsed)
        ) as records:
            counts = map_concurrently(
                warehouse.spark, lambda mart: write_mart(mart, records), group
            )
        return {mart.name: count for mart, count in zip(group, counts)}

    entity_counts = map_concurrently(
        warehouse.spark, refresh_group, marts.marts_by_entity(names).values()
    )
    rows_inserted = {
        name: count for counts in entity_counts for name, count in counts.items()
    }
    logger.info("transform: inserted %s", rows_inserted)
    return rows_inserted


def refresh_by_parent(
    warehouse: Warehouse, name: str, loaded_before: datetime | None = None
) -> int:
    """Replace all mart rows for each id loaded since the last call; return the inserted row count.

    The result matches a full refresh without null ids. An updated id may produce no rows, so the
    high-water mark is stored in the table's metadata rather than derived from its rows.
    """
    mart = KEYED_MARTS[name]
    table = warehouse.mart(name)
    high_water_mark = table.note("seen_until")
    loaded_after = datetime.fromisoformat(high_water_mark) if high_water_mark else None
    new_versions = staging.filter_non_null_ids(
        warehouse.ledger(mart.entity).versions(loaded_after, loaded_before)
    )
    max_loaded_at = new_versions.agg(F.max("loaded_at")).first()[0]
    return table.upsert(
        mart.build(
            build_mart_records(
                warehouse, [mart], staging.current_versions(new_versions)
            )
        ),
        [mart.id_column],
        replaces=new_versions.select(col("id").alias(mart.id_column)).distinct(),
        notes={"seen_until": max_loaded_at.isoformat()} if max_loaded_at else None,
    )


def apply_versions(
    warehouse: Warehouse, group: Sequence[Mart], versions: DataFrame
) -> None:
    """Upsert the given version of each id into one entity's marts, replacing any existing one."""

    def upsert_mart(mart: Mart) -> int:
        # A dimension has a row for each id; the fact and bridge tables may have none.
        ids_to_replace = records.select(mart.id_column) if mart.lists else None
        return warehouse.mart(mart.name).upsert(
            mart.build(records), [mart.id_column], ids_to_replace
        )

    with cached(
        build_mart_records(warehouse, group, versions), RECORDS_PER_FILE
    ) as records:
        map_concurrently(warehouse.spark, upsert_mart, group)


def build_mart_records(
    warehouse: Warehouse, group: Sequence[Mart], versions: DataFrame
) -> DataFrame:
    """Build the input records for a group of marts, including fields promoted to columns."""
    has_dim_creature = KEYED_MARTS["dim_creature"] in group
    dim_columns = warehouse.mart("dim_creature").columns() if has_dim_creature else ()
    return marts.records_for_marts(
        group, versions, [name for name in dim_columns if name in PROMOTABLE_FIELDS]
    )


def rebuild_aggregate(warehouse: Warehouse) -> int:
    """Rebuild the aggregate mart from its stored parent marts and return its row count."""
    parents = warehouse.read_marts(AGGREGATE_PARENTS)
    return warehouse.mart(AGGREGATE).overwrite(marts.agg_type_stats(parents))


def run_data_tests(warehouse: Warehouse) -> DataTestRun:
    """Run all declared data tests on the stored marts and write the results to the audit layer."""
    table = warehouse.audit(DATA_TEST_RESULTS_TABLE)
    rows = table.overwrite_and_collect(
        quality.data_test_results(warehouse.read_marts(KEYED_MARTS))
    )
    failure_counts = {
        (row.mart, row.column_name, row.test_name): row.failures for row in rows
    }
    failed_tests = []
    for test in quality.DATA_TESTS:
        if count := failure_counts[test.table, test.column, test.name]:
            logger.warning(
                "test: %s.%s fails %s: %d", test.table, test.column, test.name, count
            )
            failed_tests.append(test)
    return DataTestRun(table.read(), failed_tests)


def get_high_water_marks(
    warehouse: Warehouse, names: Sequence[str]
) -> dict[str, datetime | None]:
    """Return each mart's maximum ``ingested_at``, or None if it is empty or does not exist.

    Rows are only replaced by newer ones, so superseded rows do not need to be filtered out.
    """
    high_water_marks = dict.fromkeys(names)
    timestamps_by_mart = {
        name: table.read_with_replaced().select("ingested_at")
        for name in names
        if (table := warehouse.mart(name)).exists()
    }
    if timestamps_by_mart:
        latest = (
            union_tagged(timestamps_by_mart, "mart")
            .groupBy("mart")
            .agg(F.max("ingested_at"))
        )
        high_water_marks.update(latest.collect())
    return high_water_marks
