"""Pure Python reference implementation of per-document validation, staging and field inventory."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

from menagerie.shapes import ListOf, Record, Shape
from tests.builders import STATS

BOOLEAN_STRINGS = {
    "0",
    "1",
    "t",
    "f",
    "y",
    "n",
    "true",
    "false",
    "yes",
    "no",
    "on",
    "off",
}
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def parse_strict_json(text: str) -> object:
    """Parse strict JSON with exact decimals, keeping the first value of each duplicate key."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def deduplicate_keys(pairs: list[tuple]) -> dict:
        return dict(reversed(pairs))

    return json.loads(
        text,
        parse_float=Decimal,
        parse_constant=reject_constant,
        object_pairs_hook=deduplicate_keys,
    )


def get_json_type(value: object) -> str:
    return JSON_TYPE_NAMES.get(type(value), "number")


def findings(text: str | None, schema: Record) -> set[tuple[str, str]] | None:
    """Return validation findings as (path, rule) pairs, or None if the text is not a JSON object."""
    try:
        document = parse_strict_json(text or "")
    except ValueError:
        return None
    return (
        set(_find_violations(document, schema, "$"))
        if isinstance(document, dict)
        else None
    )


def parse_creature_record(text: str) -> tuple:
    """Extract the name, height, weight, base experience, six stats, types and abilities."""
    document = parse_strict_json(text)
    stat_entries = _get_array(document, "stats")
    stats = [
        sum(
            _to_integer(_get_nested(e, "base_stat")) or 0
            for e in stat_entries
            if _get_nested(e, "stat", "name") == name
        )
        for name in STATS
    ]
    return (
        _get_nested(document, "name"),
        *(
            _to_integer(_get_nested(document, name))
            for name in ("height", "weight", "base_experience")
        ),
        *(stats if stat_entries else [None] * 6),
        [
            (_get_nested(e, "type", "name"), _to_integer(_get_nested(e, "slot")))
            for e in _get_array(document, "types")
        ],
        [
            (
                _get_nested(e, "ability", "name"),
                _to_boolean(_get_nested(e, "is_hidden")),
                _to_integer(_get_nested(e, "slot")),
            )
            for e in _get_array(document, "abilities")
        ],
    )


def fields(value: object, path: str = "$") -> set[tuple[str, str]]:
    """Return (path, JSON type) pairs for all nested fields and array elements."""
    if isinstance(value, dict):
        children = [(f"{path}.{key}", child) for key, child in value.items()]
    else:
        children = (
            [(f"{path}[]", child) for child in value] if isinstance(value, list) else []
        )
    return {
        field
        for subpath, child in children
        for field in {(subpath, get_json_type(child))} | fields(child, subpath)
    }


def _find_violations(
    value: object, schema: Shape, path: str
) -> Iterator[tuple[str, str]]:
    if value is None:
        if not schema.optional:
            yield path, "required"
    elif isinstance(schema, Record) and isinstance(value, dict):
        for name, field in schema.fields.items():
            yield from _find_violations(value.get(name), field, f"{path}.{name}")
    elif isinstance(schema, ListOf) and isinstance(value, list):
        for index, element in enumerate(value):
            yield from _find_violations(element, schema.element, f"{path}[{index}]")
    elif not _is_accepted(value, schema.kind):
        yield path, "type"
    elif schema.bounds and not schema.bounds[0] <= Decimal(value) <= schema.bounds[1]:
        yield path, "range"
    elif type(value).__name__ != schema.kind:
        yield path, "lax"


def _is_accepted(value: object, expected_type: str) -> bool:
    match expected_type, get_json_type(value):
        case ("str", "string") | ("int" | "bool", "boolean"):
            return True
        case "int", "number":
            return value == int(value)
        case "int", "string":
            return bool(re.fullmatch(r" *[+-]?[0-9]+(\.0+)? *", value))
        case "bool", "number":
            return value in (0, 1)
        case "bool", "string":
            return value.lower() in BOOLEAN_STRINGS
    return False


def _get_nested(value: object, *keys: str) -> object:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _get_array(document: object, name: str) -> list:
    return value if isinstance(value := _get_nested(document, name), list) else []


def _to_integer(value: object) -> int | None:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    if get_json_type(value) not in ("number", "string") or not re.fullmatch(
        number_pattern, str(value)
    ):
        return None
    rounded = int(Decimal(value).to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**31) <= rounded < 2**31 else None


def _to_boolean(value: object) -> bool | None:
    if isinstance(value, str):
        true_values = dict.fromkeys(["true", "t", "yes", "y", "1"], True)
        return (true_values | dict.fromkeys(["false", "f", "no", "n", "0"], False)).get(
            value.lower()
        )
    return bool(value) if value in (0, 1) else None
