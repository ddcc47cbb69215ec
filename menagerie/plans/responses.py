"""Validation of API responses before they are written to the data lake."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_distinct,
    inline,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    sort_array,
    when,
)

from menagerie.functions.json_values import is_json_whitespace
from menagerie.functions.typed_json import read_json
from menagerie.functions.validation import (
    accepted_boolean,
    accepted_integer,
    findings,
    is_violation,
)
from menagerie.operators.frames import with_computed_column
from menagerie.shapes import CREATURE, SHAPES
from menagerie.sources.crawl_log import is_successful

TYPED_CREATURE = """
    id bigint, name string, height bigint, weight bigint, base_experience bigint,
    stats array<struct<stat struct<name string>, base_stat bigint, effort bigint>>,
    types array<struct<type struct<name string>, slot bigint>>,
    abilities array<struct<ability struct<name string>, is_hidden boolean, slot bigint>>
"""


def is_valid() -> Column:
    """Return whether a response passed validation and can be written to the lake."""
    return col("verdict") == "valid"


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return the successful responses with ``findings``, ``violations`` and ``verdict`` columns.

    The verdict is ``empty``, ``malformed`` (not a JSON object), ``invalid`` (violates its
    entity's schema) or ``valid``.
    """
    findings_df = with_computed_column(
        responses.filter(is_successful()), "findings", _findings_in_body()
    )
    return findings_df.withColumns(_verdict_columns())


def valid_responses(responses: DataFrame, *entities: str) -> DataFrame:
    """Return the responses that contain a valid document for one of the given entities."""
    return validate_responses(responses.filter(col("entity").isin(*entities))).filter(
        is_valid()
    )


def violations(responses: DataFrame) -> DataFrame:
    """Return one row per rule violation in each response, with its field path."""
    violations_df = validate_responses(responses).select(
        "response_id", "entity", inline("violations")
    )
    return violations_df.select("response_id", "entity", "field_path", "rule_name")


def coerced_value_counts(responses: DataFrame) -> DataFrame:
    """Count type coercions per field in valid responses, such as ``"12"`` accepted as 12."""
    return (
        validate_responses(responses)
        .filter(is_valid())
        .select("response_id", "entity", inline("findings"))
        .withColumn("field_path", regexp_replace("field_path", r"\[[0-9]+\]", "[]"))
        .groupBy("entity", "field_path", "found_kind", "declared_kind")
        .agg(
            count("*").alias("value_count"),
            count_distinct("response_id").alias("response_count"),
        )
    )


def typed_creatures(responses: DataFrame) -> DataFrame:
    """Parse each valid creature into typed, nested columns and list its undeclared fields."""
    extra_fields = array_except(json_object_keys("body"), lit(list(CREATURE.fields)))
    return (
        with_computed_column(
            valid_responses(responses, "creatures"), "fields", _typed_fields()
        )
        .select(
            "response_id", "fields.*", sort_array(extra_fields).alias("extra_fields")
        )
        .selectExpr(
            "response_id",
            "id AS creature_id",
            "name AS creature_name",
            "height",
            "weight",
            "base_experience",
            "transform(stats, it -> struct(it.stat.name, it.base_stat, it.effort)) AS stats",
            "transform(types, it -> struct(it.type.name, it.slot)) AS type_slots",
            "transform(abilities, it -> struct(it.ability.name, it.is_hidden, it.slot))"
            " AS ability_slots",
            "extra_fields",
        )
    )


@cache
def _findings_in_body() -> Column:
    return findings(col("body"), col("entity"), SHAPES)


@cache
def _verdict_columns() -> dict[str, Column]:
    rule_violations = F.filter("findings", is_violation)
    has_content = ~is_json_whitespace(col("body"))
    verdict = (
        when(
            col("findings").isNull(), when(has_content, "malformed").otherwise("empty")
        )
        .when(size(rule_violations) > 0, "invalid")
        .otherwise("valid")
    )
    return {"violations": rule_violations, "verdict": verdict}


@cache
def _typed_fields() -> Column:
    parsers = {"bigint": accepted_integer, "boolean": accepted_boolean}
    return read_json(col("body"), TYPED_CREATURE, parsers)
