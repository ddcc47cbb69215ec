"""Column expressions for validating documents against declared schemas.

Type coercion is allowed where it preserves meaning: ``"12"``, ``12.0`` and ``true`` are valid
integers and ``"yes"`` is a valid boolean, but ``12.5`` is not an integer and ``5`` is not a string.

The schemas are embedded in the query plan as one constant map from path to rule, so the plan stays
small regardless of how many fields they declare.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    flatten,
    from_json,
    lit,
    octet_length,
    schema_of_variant,
    sequence,
    struct,
    transform,
    when,
)

from menagerie.functions.binding import let
from menagerie.functions.json_values import (
    FALSE_STRINGS,
    MAX_DOCUMENT_BYTES,
    TRUE_STRINGS,
    as_boolean,
    as_integer,
    is_missing_or_null,
    json_kind,
    parse_object,
)
from menagerie.functions.patterns import build_document_pattern
from menagerie.shapes import Record, Scalar, declared_paths

INTEGER_PATTERN = r"^ *[+-]?[0-9]+(?:\.0+)? *\z"
# Validation accepts "on" and "off" in addition to the boolean strings that staging accepts.
ACCEPTED_AS_TRUE = (*TRUE_STRINGS, "on")
ACCEPTED_AS_FALSE = (*FALSE_STRINGS, "off")

# Spark type of each scalar kind when the value needs no coercion.
PRIMITIVE_SQL_TYPES = {"int": "BIGINT", "str": "STRING", "bool": "BOOLEAN"}
RULE_SCHEMA = (
    "key string, kind string, plain_type string, optional boolean, bounds array<bigint>, "
    "fields array<string>"
)


def findings(text: Column, entity: Column, schemas: Mapping[str, Record]) -> Column:
    """Validate text against its entity's schema; null unless the text is exactly one JSON object.

    Returns an array of (field_path, rule_name, declared_kind, found_kind), with paths such as
    ``$.stats[2].stat.name``. The rule is ``required``, ``type`` or ``range`` for a violation, whose
    nested fields are not reported, and ``lax`` for a value that is valid only after coercion.
    """
    matches_fast_path = coalesce(
        *(
            when(entity == name, text.rlike(build_document_pattern(schema)))
            for name, schema in schemas.items()
        )
    )
    full_validation = let(
        parse_object(text),
        lambda document: validate_document(document, entity, schemas),
    )
    is_within_size_limit = octet_length(text) <= MAX_DOCUMENT_BYTES
    return when(is_within_size_limit & matches_fast_path, array()).otherwise(
        full_validation
    )


def validate_document(
    document: Column, entity: Column, schemas: Mapping[str, Record]
) -> Column:
    """Return the ``findings`` for a parsed document by traversing every path in its schema."""
    rules = _build_rule_map(schemas)
    paths = [path for schema in schemas.values() for path, _ in declared_paths(schema)]
    max_depth = max(path.count(".") + path.count("[") for path in paths)
    nodes = aggregate(
        sequence(lit(1), lit(max_depth)),
        array(_make_node(rules[entity], lit("$"), document)),
        lambda acc, _level: flatten(transform(acc, partial(_expand_node, rules))),
    )
    return when(
        document.isNotNull(), transform(F.filter(nodes, _needs_finding), _build_finding)
    )


def is_violation(finding: Column) -> Column:
    """Check whether a finding makes its document invalid."""
    return finding["rule_name"] != "lax"


def accepted_integer(text: Column) -> Column:
    """Coerce the text of a validated value to a 64-bit integer; null on overflow."""
    return (
        when(text == "true", 1)
        .when(text == "false", 0)
        .otherwise(as_integer(text, "bigint"))
    )


def accepted_boolean(value: Column) -> Column:
    """Coerce a variant to a boolean; null if validation does not accept it as one."""
    return as_boolean(value, ACCEPTED_AS_TRUE, ACCEPTED_AS_FALSE)


def _build_rule_map(schemas: Mapping[str, Record]) -> Column:
    """Build a map from schema paths, such as ``creatures.stats[].effort``, to validation rules."""
    rules = {
        key: {
            "key": key,
            "kind": schema.kind,
            "plain_type": PRIMITIVE_SQL_TYPES.get(schema.kind),
            "optional": schema.optional,
            "bounds": schema.bounds if isinstance(schema, Scalar) else None,
            "fields": list(schema.fields) if isinstance(schema, Record) else None,
        }
        for entity, root in schemas.items()
        for key, schema in declared_paths(root, entity)
    }
    return from_json(lit(json.dumps(rules)), f"map<string, struct<{RULE_SCHEMA}>>")


def _make_node(rule: Column, path: Column, value: Column) -> Column:
    return struct(rule.alias("rule"), path.alias("path"), value.alias("value"))


def _expand_node(rules: Column, place: Column) -> Column:
    """Return the children of a correctly typed array or object node, otherwise the node itself."""
    rule, value = place["rule"], place["value"]

    def make_child_node(
        key_suffix: Column, path_suffix: Column, child_value: Column
    ) -> Column:
        child_rule = rules[concat(rule["key"], key_suffix)]
        return _make_node(child_rule, concat(place["path"], path_suffix), child_value)

    def make_element_node(element: Column, index: Column) -> Column:
        return make_child_node(lit("[]"), concat(lit("["), index, lit("]")), element)

    def expand_fields(members: Column) -> Column:
        def make_field_node(name: Column) -> Column:
            suffix = concat(lit("."), name)
            return make_child_node(suffix, suffix, members[name])

        return when(members.isNotNull(), transform(rule["fields"], make_field_node))

    return coalesce(
        when(
            rule["kind"] == "list",
            transform(value.try_cast("array<variant>"), make_element_node),
        ),
        when(
            rule["kind"] == "object",
            let(value.try_cast("map<string, variant>"), expand_fields),
        ),
        array(place),
    )


def _needs_finding(place: Column) -> Column:
    """Check whether a leaf node violates its rule or needs coercion."""
    rule, value = place["rule"], place["value"]
    has_declared_type = (
        schema_of_variant(value) == rule["plain_type"]
    ) | _is_oversized_integer(place)
    return when(has_declared_type, ~_is_in_bounds(place)).otherwise(
        ~(rule["optional"] & is_missing_or_null(value))
    )


def _build_finding(place: Column) -> Column:
    rule_name = (
        when(is_missing_or_null(place["value"]), "required")
        .when(~_is_coercible(place), "type")
        .when(~_is_in_bounds(place), "range")
        .otherwise("lax")
    )
    return struct(
        place["path"].alias("field_path"),
        rule_name.alias("rule_name"),
        place["rule"]["kind"].alias("declared_kind"),
        json_kind(place["value"]).alias("found_kind"),
    )


def _is_coercible(place: Column) -> Column:
    """Check whether a value can be coerced to its declared type (integers and booleans only)."""
    kind = place["rule"]["kind"]
    value = place["value"]
    spark_type = schema_of_variant(value)
    is_integer = when(
        spark_type.isin("DOUBLE", "BOOLEAN"), value.try_cast("double") % 1 == 0
    )
    return (
        when(
            kind == "int",
            is_integer.otherwise(value.try_cast("string").rlike(INTEGER_PATTERN)),
        )
        .when(kind == "bool", accepted_boolean(value).isNotNull())
        .otherwise(False)
    )


def _is_in_bounds(place: Column) -> Column:
    bounds = place["rule"]["bounds"]
    is_in_range = let(
        place["value"].try_cast("double"), lambda x: x.between(bounds[0], bounds[1])
    )
    return bounds.isNull() | is_in_range


def _is_oversized_integer(place: Column) -> Column:
    """Check for an integer that exceeds 64 bits, which Spark parses as a decimal or a double."""
    value = place["value"]
    overflows_bigint = (json_kind(value) == "number") & value.try_cast(
        "bigint"
    ).isNull()
    return (place["rule"]["kind"] == "int") & overflows_bigint & _is_coercible(place)
