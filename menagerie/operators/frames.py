"""Small DataFrame helpers for building query plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from menagerie.functions.json_values import parse_json, parse_object


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``tag_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single job."""
    tagged = union_all(
        df.select(lit(i).alias("frame")) for i, df in enumerate(dfs.values())
    )
    [counts] = tagged.selectExpr(
        *(f"count_if(frame = {i})" for i in range(len(dfs)))
    ).collect()
    return dict(zip(dfs, counts))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of run results, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid a column name collision."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression only once per row.

    Predicate pushdown inlines a projected expression into every filter that references it.
    Wrapping it in a generator blocks this, while filters on other columns are still pushed down.
    """
    return df.withColumn(name, explode(array(expr)))


def with_document(df: DataFrame, json_col: str) -> DataFrame:
    """Add a ``document`` column by parsing the well-formed JSON in ``json_col`` once per row."""
    return with_computed_column(df, "document", _parse_column(parse_json, json_col))


def with_checked_document(df: DataFrame, json_col: str) -> DataFrame:
    """Like ``with_document``, for untrusted input: anything but a JSON object parses to null."""
    return with_computed_column(df, "document", _parse_column(parse_object, json_col))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that would use at most half the cores. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


@cache
def _parse_column(parse: Callable[[Column], Column], json_col: str) -> Column:
    return parse(col(json_col))
