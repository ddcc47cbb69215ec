"""Helpers for reading documents and joining small annotations without shuffling every text."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, struct

from menagerie.operators.frames import get_unused_column_name
from menagerie.operators.sieve import split_by_bloom_filter
from menagerie.sources.location import Location

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus directory."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").pattern)


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null IDs and treating null text as empty."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def text_hash() -> Column:
    """Hash the text for use as a join key, so positions are never applied to a different text."""
    return F.hash(text_or_empty()).alias("edition")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_name = get_unused_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    columns = {
        field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names
    }
    return df.withColumns(columns).drop(temp_name)


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    join_keys: Mapping[str, Column],
    build_fields: Callable[[Column], Column],
    sparse: bool = False,
) -> DataFrame:
    """Left join ``annotations`` and expand the struct ``build_fields(annotation)`` into columns.

    ``annotations`` must be unique on ``doc_id`` plus ``join_keys``. Unmatched documents get a null
    annotation. With ``sparse``, documents are scanned twice but most are never shuffled.
    """
    temp_name = get_unused_column_name(docs, "note")
    annotation = col(temp_name)
    conditions = [
        annotation[key] == value
        for key, value in {"doc_id": col("doc_id"), **join_keys}.items()
    ]
    nested = annotations.select(struct("*").alias(temp_name)).hint("merge")
    if sparse:
        candidates, unmatched = split_by_bloom_filter(docs, annotations, ["doc_id"])
        unannotated = unmatched.withColumn(
            temp_name, lit(None).cast(annotations.schema)
        )
        joined = candidates.join(nested, conditions, "left").union(unannotated)
    else:
        joined = docs.join(nested, conditions, "left")
    return with_fields(joined, build_fields(annotation)).drop(temp_name)


def deduplicate_by_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop all but one row of each duplicate group, preserving all columns.

    ``groups`` (doc_id, keep_id) lists the members of every group of two or more rows, including
    repeated rows with the same ``doc_id``.
    """
    candidates, unmatched = split_by_bloom_filter(
        drop_null_ids(docs), groups, ["doc_id"]
    )
    duplicate_ids = groups.filter(col("doc_id") != col("keep_id")).select("doc_id")
    retained_docs = candidates.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
    return unmatched.unionByName(retained_docs.dropDuplicates(["doc_id", "text"]))
