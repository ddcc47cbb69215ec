"""Data quality tests for the warehouse, and reports on the rows and values that fail them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from menagerie.functions.binding import let
from menagerie.operators.data_tests import (
    DataTest,
    Relationship,
    RowTest,
    Unique,
    count_failures,
    not_null,
)
from menagerie.operators.frames import union_all, union_tagged
from menagerie.plans.marts import AGGREGATE, AVERAGED_STATS, KEYED_MARTS
from menagerie.plans.staging import STAT_COLUMNS, has_stats
from menagerie.shapes import STAT_BOUNDS

STATS_WITHIN_BOUNDS = RowTest(
    "fact_creature_stats",
    "stats",
    "stats_within_bounds",
    " OR ".join(
        "{} NOT BETWEEN {} AND {}".format(stat, *STAT_BOUNDS) for stat in STAT_COLUMNS
    ),
)

# The 27 star schema tests, by mart and column.
DATA_TESTS = (
    Unique("dim_creature", "creature_id"),
    not_null("dim_creature", "creature_id"),
    Unique("dim_creature", "creature_name"),
    not_null("dim_creature", "creature_name"),
    not_null("dim_creature", "height"),
    not_null("dim_creature", "weight"),
    Unique("dim_type", "type_id"),
    not_null("dim_type", "type_id"),
    Unique("dim_type", "type_name"),
    not_null("dim_type", "type_name"),
    Unique("dim_ability", "ability_id"),
    not_null("dim_ability", "ability_id"),
    Unique("dim_ability", "ability_name"),
    not_null("dim_ability", "ability_name"),
    Unique("fact_creature_stats", "creature_id"),
    not_null("fact_creature_stats", "creature_id"),
    Relationship("fact_creature_stats", "creature_id", parent="dim_creature"),
    not_null("fact_creature_stats", "stat_hp"),
    STATS_WITHIN_BOUNDS,
    not_null("bridge_creature_type", "creature_id"),
    Relationship("bridge_creature_type", "creature_id", parent="dim_creature"),
    not_null("bridge_creature_type", "type_name"),
    Relationship("bridge_creature_type", "type_name", parent="dim_type"),
    not_null("bridge_creature_ability", "creature_id"),
    Relationship("bridge_creature_ability", "creature_id", parent="dim_creature"),
    not_null("bridge_creature_ability", "ability_name"),
    Relationship("bridge_creature_ability", "ability_name", parent="dim_ability"),
)

# Aggregate mart tests. If no creature of a type has stats, its averages are null and pass.
AGGREGATE_TESTS = (
    Unique(AGGREGATE, "type_name"),
    not_null(AGGREGATE, "type_name"),
    Relationship(AGGREGATE, "type_name", parent="dim_type"),
    not_null(AGGREGATE, "total_creatures"),
    RowTest(
        AGGREGATE,
        "averages",
        "averages_within_bounds",
        " OR ".join(
            "avg_{} NOT BETWEEN {} AND {}".format(s, *STAT_BOUNDS)
            for s in AVERAGED_STATS
        ),
    ),
)


def data_test_results(
    marts: Mapping[str, DataFrame], tests: Sequence[DataTest] = DATA_TESTS
) -> DataFrame:
    """One row per declared test: mart, column_name, test_name, failures and passed."""
    return count_failures(marts, tests).withColumnRenamed("table_name", "mart")


def duplicate_values(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the values that fail a uniqueness test, with their row count and smallest id."""
    return (
        _tested_cells(marts, "unique")
        .filter(col("value").isNotNull())
        .groupBy("mart", "column_name", col("value").alias("repeated_value"))
        .agg(F.count("*").alias("row_count"), F.min("entity_id").alias("smallest_id"))
        .filter(col("row_count") > 1)
    )


def null_cells(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mart row and column that fails a not-null test."""
    cells = _tested_cells(marts, "not_null").filter(col("value").isNull())
    return cells.select("mart", "column_name", "entity_id", "ingested_at")


def orphan_values(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return orphaned foreign key values, with their row count and first ingestion time."""
    tests = [test for test in DATA_TESTS if isinstance(test, Relationship)]

    def select_key_values(table: str, test: Relationship) -> DataFrame:
        return marts[table].select(
            lit(table).alias("mart"),
            lit(test.parent).alias("parent"),
            lit(test.column).alias("column_name"),
            col(test.column).cast("string").alias("missing_value"),
            "ingested_at",
        )

    join_keys = ["parent", "column_name", "missing_value"]
    parents = {
        (test.parent, test.column): select_key_values(test.parent, test)
        for test in tests
    }
    return (
        union_all(select_key_values(test.table, test) for test in tests)
        .filter(col("missing_value").isNotNull())
        .groupBy("mart", *join_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
        .join(
            union_all(parents.values()).select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        .select(
            "mart", "column_name", "missing_value", "row_count", "first_ingested_at"
        )
    )


def stats_out_of_bounds(fact: DataFrame) -> DataFrame:
    """Return the fact rows that fail the bounds test, with the out-of-range columns and values."""
    stats = (
        struct(lit(c).alias("column"), col(c).alias("value")) for c in STAT_COLUMNS
    )
    invalid_stats = F.filter(
        array(*stats), lambda stat: ~stat["value"].between(*STAT_BOUNDS)
    )
    return fact.filter(STATS_WITHIN_BOUNDS.is_bad).select(
        "creature_id",
        invalid_stats["column"].alias("bad_columns"),
        invalid_stats["value"].alias("bad_values"),
    )


def grain_violations(creatures: DataFrame) -> DataFrame:
    """Find grain violations that make star schema joins drop or duplicate a creature.

    The data tests miss these, as they only check references from the fact and bridge tables to
    the dimensions.
    """
    primary_count = size(F.filter("types", lambda entry: entry["type_slot"] == 1))
    row_counts = {
        "no_stats": when(~has_stats(), 0),
        "no_types": when(size("types") == 0, 0),
        "no_abilities": when(size("abilities") == 0, 0),
        "no_primary_type": when((size("types") > 0) & (primary_count == 0), 0),
        "several_primary_types": when(primary_count > 1, primary_count),
        "repeated_type": _count_duplicate_name_entries("types.type_name"),
        "repeated_ability": _count_duplicate_name_entries("abilities.ability_name"),
    }
    checks = (
        struct(
            lit(problem).alias("problem"), row_count.cast("bigint").alias("row_count")
        )
        for problem, row_count in row_counts.items()
    )
    check_results = creatures.select("creature_id", inline(array(*checks)))
    return check_results.filter(col("row_count").isNotNull())


def diff_marts(
    stored: Mapping[str, DataFrame], rebuilt: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each stored mart with its rebuild, counting stored, stale and missing rows."""

    def diff_mart(name: str) -> DataFrame:
        combined = union_tagged(
            {"stored": stored[name], "rebuilt": rebuilt[name]}, "side"
        )
        row_counts = combined.groupBy(stored[name].columns).agg(
            expr("count_if(side = 'stored') AS held"),
            expr("count_if(side = 'rebuilt') AS due"),
        )
        return row_counts.selectExpr(
            "coalesce(sum(held), 0) AS stored_rows",
            "coalesce(sum(greatest(held - due, 0)), 0) AS stale_rows",
            "coalesce(sum(greatest(due - held, 0)), 0) AS missing_rows",
        )

    return union_tagged({name: diff_mart(name) for name in stored}, "mart")


def _tested_cells(marts: Mapping[str, DataFrame], test_name: str) -> DataFrame:
    """Unpivot the columns covered by the named test to one row per cell, in one scan per mart."""
    cells: dict[str, list[Column]] = {}
    for test in DATA_TESTS:
        if test.name == test_name:
            value = col(test.column).cast("string").alias("value")
            cell = struct(lit(test.column).alias("column_name"), value)
            cells.setdefault(test.table, []).append(cell)
    return union_tagged(
        {
            name: marts[name].select(
                col(KEYED_MARTS[name].id_column).alias("entity_id"),
                "ingested_at",
                inline(array(*cells[name])),
            )
            for name in cells
        },
        "mart",
    )


def _count_duplicate_name_entries(names_column: str) -> Column:
    """Count the entries that share their name with another entry; null if there are none."""

    def count_duplicates(sorted_names: Column) -> Column:
        duplicates = F.filter(
            sorted_names,
            lambda name, i: (name == get(sorted_names, i - 1))
            | (name == get(sorted_names, i + 1)),
        )
        return let(size(duplicates), lambda count: when(count > 0, count))

    return let(sort_array(names_column), count_duplicates)
