"""Schema drift detection: the fields and JSON types observed in documents over time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    flatten,
    inline,
    lit,
    map_entries,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from menagerie.functions.binding import let
from menagerie.functions.json_values import (
    JSON_STRING_PATTERN,
    DUPLICATE_KEY_MARKER_PATTERN,
    json_kind,
)
from menagerie.operators.frames import union_tagged, with_document
from menagerie.shapes import SHAPES, declared_paths

# Matches everything up to and including the next string or number member value. The
# second group captures a string's opening quote.
UP_TO_SCALAR = (
    rf'\G((?:[^":]*+(?:{JSON_STRING_PATTERN}|:(?!\s*+["0-9-])))*+\s*+:)'
    rf'\s*+(?:(?=(")){JSON_STRING_PATTERN}|[0-9.eE+-]++)'
)
FLAT_OBJECT = rf'\{{(?:[^"{{}}]++|{JSON_STRING_PATTERN})*+\}}'
# Matches a string, which is preserved, or an array element followed by duplicates of itself.
REPEATED_ELEMENT = rf'({JSON_STRING_PATTERN})|(\{{(?:[^"{{}}]++|{JSON_STRING_PATTERN}|{FLAT_OBJECT})*+\}})(?:, ?\2)++'


def field_inventory(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Return row count, load time range and ``is_declared`` per entity, field path and JSON type.

    Payloads that differ only in their strings and numbers have the same fields. Those values
    are masked and the resulting skeletons are grouped and counted, so each is traversed once.
    """
    skeletons = (
        union_tagged(ledgers, "entity")
        .groupBy("entity", _mask_scalar_values(col("raw_payload")).alias("skeleton"))
        .agg(
            count("*").alias("rows"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    # Skeletons compress so well that Spark would run the expensive traversal in very few tasks.
    skeletons = skeletons.repartition(
        skeletons.sparkSession.sparkContext.defaultParallelism
    )
    skeletons = skeletons.withColumn(
        "skeleton", _collapse_repeated_elements(col("skeleton"))
    )
    declared = [
        path for name in ledgers for path, _ in declared_paths(SHAPES[name], f"{name}$")
    ]
    return (
        with_document(skeletons, "skeleton")
        .select("*", inline(_extract_fields(col("document"), col("skeleton"))))
        .groupBy("entity", "field_path", "json_kind")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
        .withColumn("is_declared", concat("entity", "field_path").isin(declared))
    )


def _mask_scalar_values(payload: Column) -> Column:
    """Replace each numeric member value with 0 and each string member value with "0"."""
    return regexp_replace(payload, UP_TO_SCALAR, r"$1$2\0$2")


def _collapse_repeated_elements(skeleton: Column) -> Column:
    return regexp_replace(skeleton, REPEATED_ELEMENT, "$1$2")


def _extract_fields(document: Column, json_text: Column) -> Column:
    """Collect the distinct (field_path, json_kind) below the document root, breadth-first."""
    root = _parse_node(struct(lit("$").alias("path"), document.alias("value")))
    # The number of opening brackets is an upper bound on nesting depth; extra levels are empty.
    levels = sequence(lit(0), regexp_count(json_text, lit(r"[\[{]")))
    empty_fields = array().cast("array<struct<field_path: string, json_kind: string>>")

    def visit_level(acc: Column, _level: Column) -> Column:
        return when(size(acc["values"]) == 0, acc).otherwise(
            let(
                transform(acc["values"], _parse_node),
                lambda nodes: struct(
                    flatten(transform(nodes, _children)).alias("values"),
                    concat(acc["found"], transform(nodes, _describe_field)).alias(
                        "found"
                    ),
                ),
            )
        )

    initial_state = struct(_children(root).alias("values"), empty_fields.alias("found"))
    return array_distinct(aggregate(levels, initial_state, visit_level)["found"])


def _parse_node(entry: Column) -> Column:
    value = entry["value"]
    return struct(
        entry["path"].alias("path"),
        value.alias("value"),
        value.try_cast("map<string, variant>").alias("members"),
        value.try_cast("array<variant>").alias("items"),
    )


def _children(node: Column) -> Column:
    def make_child(value: Column, *path_parts: Column) -> Column:
        return struct(
            concat(node["path"], *path_parts).alias("path"), value.alias("value")
        )

    return coalesce(
        transform(
            map_entries(node["members"]),
            lambda entry: make_child(entry["value"], lit("."), entry["key"]),
        ),
        transform(node["items"], lambda item: make_child(item, lit("[]"))),
        array(),
    )


def _describe_field(node: Column) -> Column:
    kind = (
        when(node["members"].isNotNull(), "object")
        .when(node["items"].isNotNull(), "array")
        .otherwise(json_kind(node["value"]))
    )
    path = regexp_replace(node["path"], DUPLICATE_KEY_MARKER_PATTERN, "")
    return struct(path.alias("field_path"), kind.alias("json_kind"))
