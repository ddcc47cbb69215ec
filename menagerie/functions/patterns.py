"""Regex fast path for validating documents that follow their schema in canonical form.

Nearly all documents do, and matching is cheaper than parsing. The pattern has no false positives:
a match is well formed, valid and needs no coercion. False negatives are possible, so text that
does not match must go through full validation.
"""

from __future__ import annotations

from itertools import groupby

from menagerie.shapes import ListOf, Record, Shape

SPACE = r"[ \t\r\n]*"
UNESCAPED = r'[^"\\\x00-\x1f]*'
STRING = rf'"{UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){UNESCAPED})*+"'
INTEGER = r"-?(?:0|[1-9][0-9]{0,17})"
NUMBER = rf"{INTEGER}(?:\.[0-9]{{1,20}})?"
TYPE_PATTERNS = {"str": STRING, "int": INTEGER, "bool": "true|false"}

# Maximum nesting depth of arrays and objects in the value of an unknown field.
MAX_UNKNOWN_FIELD_DEPTH = 3


def build_document_pattern(schema: Record) -> str:
    """Build the regex for a schema. Only the top level allows reordered or unknown fields."""
    # An empty capture group after each declared field records that the field is present.
    members = [
        rf"{_member_pattern(name, field)}()" for name, field in schema.fields.items()
    ]
    unknown_key = rf'"(?!(?:{"|".join(schema.fields)})")\w+"'
    members.append(
        rf"{unknown_key}:{SPACE}{_any_value_pattern(MAX_UNKNOWN_FIELD_DEPTH)}"
    )
    required_backrefs = "".join(
        rf"\{group}"
        for group, field in enumerate(schema.fields.values(), 1)
        if not field.optional
    )
    return rf"\A{SPACE}{_container_pattern('|'.join(members), '{}')}{required_backrefs}{SPACE}\z"


def _member_pattern(name: str, schema: Shape) -> str:
    return rf'"{name}":{SPACE}(?:{_value_pattern(schema)}{"|null" if schema.optional else ""})'


def _value_pattern(schema: Shape) -> str:
    if isinstance(schema, ListOf):
        return _container_pattern(_value_pattern(schema.element), "[]")
    if isinstance(schema, Record):
        members = (
            f"(?:{_member_pattern(name, field)}{_separator_pattern('}')}){'?' if field.optional else ''}"
            for name, field in schema.fields.items()
        )
        return rf"\{{{SPACE}{''.join(members)}\}}"
    return (
        _integer_range_pattern(*schema.bounds)
        if schema.bounds
        else TYPE_PATTERNS[schema.kind]
    )


def _any_value_pattern(depth: int) -> str:
    alternatives = [STRING, NUMBER, "true|false|null"]
    if depth:
        inner = _any_value_pattern(depth - 1)
        alternatives += [
            _container_pattern(inner, "[]"),
            _container_pattern(f"{STRING}:{SPACE}{inner}", "{}"),
        ]
    return f"(?:{'|'.join(alternatives)})"


def _integer_range_pattern(low: int, high: int) -> str:
    """Build one alternative per ten integers. Values over three digits need full validation."""
    numbers = map(str, range(max(low, -999), min(high, 999) + 1))
    by_prefix = groupby(numbers, key=lambda number: number[:-1])
    alternatives = [
        f"{prefix}[{''.join(number[-1] for number in group)}]"
        for prefix, group in by_prefix
    ]
    return "|".join(alternatives) or "(?!)"


def _container_pattern(item_pattern: str, brackets: str) -> str:
    """Build an array or object regex, possessive to avoid backtracking and stack growth."""
    opening, closing = brackets
    return rf"\{opening}{SPACE}(?:(?:{item_pattern}){_separator_pattern(closing)})*+\{closing}"


def _separator_pattern(closing: str) -> str:
    """Build a regex that requires a comma between items and rejects a trailing comma."""
    return rf"{SPACE}(?:,{SPACE}(?!\{closing})|(?=\{closing}))"
