"""Removal of boilerplate lines, such as menus and footers, that recur across a host's documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from menagerie.functions.binding import let
from menagerie.llm.corpus import (
    text_hash,
    drop_null_ids,
    collapse_whitespace,
    text_or_empty,
    join_annotations,
)
from menagerie.operators.frames import with_computed_column
from menagerie.operators.skew import join_weighted
from menagerie.sources.scratch import WorkingTables


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing frequent lines and flagging documents as depleted.

    A line is removed if it appears in more than ``host_share`` of a host's documents, with that
    cutoff clamped between ``least_docs`` and ``most_docs``. A document is depleted if it retains
    less than ``kept_share`` of the characters in its normalised lines.
    """

    host_share: float = 0.002
    least_docs: int = 10
    most_docs: int = 1000
    kept_share: float = 0.3


def normalise_line(line: Column) -> Column:
    """Lowercase a line, replace each run of digits with 0, and collapse and trim whitespace."""
    return trim(collapse_whitespace(regexp_replace(lower(line), "[0-9]+", "0")))


def remove_frequent_lines(
    docs: DataFrame, host_col: str = "source", limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Remove frequent lines, adding ``clean_text``, ``n_lines_removed`` and ``depleted`` columns.

    A line counts once per distinct ``doc_id``, so repeats within a text and duplicate rows do not
    raise its frequency. Blank lines are neither counted nor removed. Null hosts are treated as one
    host. A document with no lines removed is never depleted, even if its text is null or empty,
    and a count equal to a limit is allowed.

    Long texts are not truncated, and rows with a null ``doc_id`` are dropped. Existing columns are
    preserved unless they share a name with an added column. Empty input produces empty output.
    """
    docs = drop_null_ids(docs)
    host_key = xxhash64(col(host_col).isNull(), host_col)
    with WorkingTables(docs.sparkSession) as tables:
        lines = tables.store(_hash_lines(docs, host_key))
        frequent_lines = tables.store(_find_frequent_lines(tables, lines, limits))
        is_frequent = col("docs").isNotNull()
        removals = tables.keep(
            join_weighted(lines, frequent_lines, ["host", "line"], "docs", "left")
            .groupBy("doc_id", "edition", "host")
            .agg(
                collect_set(when(is_frequent, col("number"))).alias("numbers"),
                (
                    F.sum(when(is_frequent, 0).otherwise(col("chars"))) / F.sum("chars")
                ).alias("left"),
            )
            .filter(size("numbers") > 0)
        )

    def build_fields(removal: Column) -> Column:
        return struct(
            coalesce(
                _remove_lines(text_or_empty(), removal["numbers"]), text_or_empty()
            ).alias("clean_text"),
            coalesce(array_size(removal["numbers"]), lit(0)).alias("n_lines_removed"),
            coalesce(removal["left"] < limits.kept_share, lit(False)).alias("depleted"),
        )

    return join_annotations(
        docs, removals, {"edition": text_hash(), "host": host_key}, build_fields
    )


def _hash_lines(docs: DataFrame, host_key: Column) -> DataFrame:
    keyed_docs = docs.select("doc_id", text_hash(), host_key.alias("host"), "text")
    keys = ["doc_id", "edition", "host"]
    lines = keyed_docs.select(
        *keys, posexplode(split("text", "\n")).alias("number", "line")
    )
    return (
        with_computed_column(lines, "line", normalise_line(col("line")))
        .filter(col("line") != "")
        .select(
            *keys,
            "number",
            length("line").alias("chars"),
            xxhash64("line").alias("line"),
        )
    )


def _find_frequent_lines(
    tables: WorkingTables, lines: DataFrame, limits: LineThresholds
) -> DataFrame:
    doc_count = count_distinct("doc_id")
    host_counts = tables.store(lines.groupBy("host").agg(doc_count.alias("host_docs")))
    recurring_lines = (
        lines.groupBy("host", "line")
        .agg(doc_count.alias("docs"))
        .filter(col("docs") > limits.least_docs)
    )
    max_doc_count = least(col("host_docs") * limits.host_share, lit(limits.most_docs))
    return (
        join_weighted(recurring_lines, host_counts, ["host"], "host_docs")
        .filter(col("docs") > max_doc_count)
        .select("host", "line", "docs")
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_indices.isNotNull(), let(split(text, "\n"), join_remaining_lines))
