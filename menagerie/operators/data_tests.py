"""Declarative data quality tests, evaluated together with one scan per table and one shuffle.

Each test provides SQL for the values to count (``probes``) and for deriving its failure count
from those counts (``failures``). The counts have one row per topic and value, and one column per
table. Referential integrity tests therefore need no join, and hot values are partially aggregated
before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from menagerie.operators.frames import union_all

# (table, topic) -> SQL expression whose values are counted under that topic. Nulls are ignored.
Probes = dict[tuple[str, str], str]


@dataclass(frozen=True)
class Unique:
    """Uniqueness test. Counts one failure per duplicated non-null value."""

    table: str
    column: str
    name: ClassVar[str] = "unique"

    def probes(self) -> Probes:
        return {(self.table, self.column): self.column}

    def failures(self) -> str:
        return f"count_if(_topic = '{self.column}' AND {self.table} > 1)"


@dataclass(frozen=True)
class Relationship:
    """Referential integrity test.

    Counts one failure per row whose non-null value is missing from the parent's same-named column.
    """

    table: str
    column: str
    parent: str
    name: ClassVar[str] = "relationships"

    def probes(self) -> Probes:
        return {
            (table, self.column): self.column for table in (self.table, self.parent)
        }

    def failures(self) -> str:
        return (
            f"sum(if(_topic = '{self.column}' AND {self.parent} = 0, {self.table}, 0))"
        )


@dataclass(frozen=True)
class RowTest:
    """Row-level test. Counts one failure per row matching the SQL predicate ``is_bad``."""

    table: str
    column: str
    name: str
    is_bad: str

    def probes(self) -> Probes:
        return {
            (
                self.table,
                f"{self.column} {self.name}",
            ): f"if({self.is_bad}, 'bad', NULL)"
        }

    def failures(self) -> str:
        return f"sum(if(_topic = '{self.column} {self.name}', {self.table}, 0))"


DataTest = Unique | Relationship | RowTest


def not_null(table: str, column: str) -> RowTest:
    """Build a test that fails for each row where the column is null."""
    return RowTest(table, column, "not_null", f"{column} IS NULL")


def tables_of(test: DataTest) -> set[str]:
    """Return the names of the tables a test reads."""
    return {table for table, _ in test.probes()}


def count_failures(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """One row per test: table_name, column_name, test_name, failures and passed."""
    value_counts = _count_probe_values(
        tables, {key: expr for test in tests for key, expr in test.probes().items()}
    )
    failure_counts = value_counts.selectExpr(
        *(f"{test.failures()} AS _{i}" for i, test in enumerate(tests))
    )
    result_exprs = [
        f"('{test.table}', '{test.column}', '{test.name}', coalesce(_{i}, 0))"
        for i, test in enumerate(tests)
    ]
    results = failure_counts.selectExpr(
        _inline_rows_sql(result_exprs, "table_name, column_name, test_name, failures")
    )
    return results.withColumn("passed", col("failures") == 0)


def _count_probe_values(tables: Mapping[str, DataFrame], probes: Probes) -> DataFrame:
    """Count the occurrences of each (topic, value) in each table.

    Tables and topics are encoded as integers for the aggregation, as strings are slow to hash.
    """
    topics = list(dict.fromkeys(topic for _, topic in probes))
    exprs_by_table: dict[str, list[str]] = defaultdict(list)
    for (table, topic), expr in probes.items():
        # Most values are bigint ids, so avoid casting them to strings.
        is_id = (expr, "bigint") in tables[table].dtypes
        id_expr, text_expr = (expr, "NULL") if is_id else ("NULL", expr)
        exprs_by_table[table].append(
            f"({topics.index(topic)}, bigint({id_expr}), string({text_expr}))"
        )
    values = union_all(
        tables[table].selectExpr(
            f"{i} AS _table",
            _inline_rows_sql(exprs_by_table[table], "_topic, _id, _text"),
        )
        for i, table in enumerate(exprs_by_table)
    )
    return (
        values.filter("_id IS NOT NULL OR _text IS NOT NULL")
        .groupBy("_topic", "_id", "_text")
        .agg(
            *(
                F.expr(f"count_if(_table = {i}) AS {table}")
                for i, table in enumerate(exprs_by_table)
            )
        )
        .withColumn("_topic", lit(topics)[col("_topic")])
    )


def _inline_rows_sql(tuples: Iterable[str], columns: str) -> str:
    return f"inline(array({', '.join(tuples)})) AS ({columns})"
