"""JSON parsing helpers that return null instead of failing the job.

Text is parsed once into a *document*, a Spark variant. Fields are then extracted by path, so a
query only pays for those it uses. A value that is missing or cannot be cast to the requested type
becomes null without affecting other fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    is_variant_null,
    lit,
    octet_length,
    overlay,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from menagerie.functions.binding import let

# Boolean strings accepted in stored documents (case-insensitive).
TRUE_STRINGS = ("true", "t", "yes", "y", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "0")

DIGITS_PATTERN = r"^[0-9]++\z"
DECIMAL_PATTERN = (
    r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})? *\z"
)
JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Tokenizes arbitrary text. Group 1 captures object keys and braces.
JSON_TOKEN_PATTERN = (
    rf'(?s)({JSON_STRING_PATTERN}(?=\s*+:)|[{{}}])|{JSON_STRING_PATTERN}|[^"{{}}]++|".*'
)

# Spark's default limits are a depth of 1,000, 1,000 digits and 20 million characters. Text that
# exceeds even these raised limits fails validation as malformed and is quarantined on load.
MAX_DOCUMENT_BYTES = 100 << 20
PARSER_LIMITS = {
    "maxNestingDepth": 3000,
    "maxNumLen": 100_000,
    "maxStringLen": MAX_DOCUMENT_BYTES,
}
STRICT_PARSER_OPTIONS = {"allowNonNumericNumbers": False, "allowSingleQuotes": False}

# Matches the prefix that ``parse_json`` adds to duplicate keys within an object.
DUPLICATE_KEY_MARKER_PATTERN = r"\x00[0-9]+\x00"
# Sentinel key that ``parse_object`` appends to a document.
END_SENTINEL = "__end_of_document__"


def parse_json(text: Column) -> Column:
    """Parse well-formed JSON into a variant. For duplicate keys, the first value is used."""
    # Wrap in an array because the parser only honors custom limits there.
    wrapped = concat(lit("["), let(text, _mark_duplicate_keys), lit("]"))
    fallback = get(
        from_json(wrapped, "array<variant>", PARSER_LIMITS | STRICT_PARSER_OPTIONS), 0
    )
    return coalesce(try_parse_json(text), fallback)


def parse_object(text: Column) -> Column:
    """Parse untrusted text into a variant, returning null unless it is exactly one JSON object.

    Spark stops parsing after the first value, so it would accept concatenated documents. To detect
    trailing content, a sentinel field is inserted before the last closing brace and must be
    present in the parsed document.
    """
    checksum = xxhash64(text)
    tail = substring_index(text, "}", -1)
    # Slicing bytes is much faster than slicing characters.
    head = substring(
        text.cast("binary"), 1, octet_length(text) - octet_length(tail) - 1
    )
    key = when(text.rlike(r"^\s*\{\s*\}"), f'"{END_SENTINEL}":').otherwise(
        f',"{END_SENTINEL}":'
    )
    is_candidate = is_json_whitespace(tail) & (octet_length(text) <= MAX_DOCUMENT_BYTES)
    with_sentinel = when(
        is_candidate, concat(head.cast("string"), key, checksum, lit("}"))
    )
    return let(
        parse_json(with_sentinel),
        lambda doc: when(get_field(doc, END_SENTINEL, "bigint") == checksum, doc),
    )


def is_json_whitespace(text: Column) -> Column:
    """Check whether the text contains only JSON whitespace."""
    return ~text.rlike(r"[^ \t\r\n]")


def get_field(document: Column, path: str, data_type: str = "string") -> Column:
    """Extract the value at a dotted path, by default as a string (JSON text for non-strings)."""
    return try_variant_get(document, f"$.{path}", data_type)


def elements(document: Column, path: str, element_schema: str) -> Column:
    """Extract the array at a path as structs, or an empty array if the value is not an array."""
    return coalesce(
        get_field(document, path, f"array<struct<{element_schema}>>"), array()
    )


def is_missing_or_null(value: Column) -> Column:
    """Check whether a variant is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string, the only JSON type that can be cast to binary."""
    return value.try_cast("binary").isNotNull()


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, number, boolean or null."""
    return let(
        schema_of_variant(value),
        lambda spark_type: when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type != "VOID", "number")
        .otherwise("null"),
    )


def as_integer(text: Column, integer_type: str = "int") -> Column:
    """Cast numeric text to an integer, rounding half away from zero; other text becomes null."""
    rounded = text.try_cast("decimal(38, 0)").try_cast(integer_type)
    return when(text.rlike(DIGITS_PATTERN), text.try_cast(integer_type)).when(
        text.rlike(DECIMAL_PATTERN), rounded
    )


def as_boolean(
    value: Column,
    true_strings: Sequence[str] = TRUE_STRINGS,
    false_strings: Sequence[str] = FALSE_STRINGS,
) -> Column:
    """Coerce a variant to a boolean; null unless it is a boolean, 1, 0 or an accepted string."""

    def parse_boolean(text: Column) -> Column:
        return (
            when(_is_any_of(text, false_strings), False).when(
                _is_any_of(text, true_strings), True
            )
            # Only numbers written in exponent notation are rendered with a fractional part.
            .when(text.isin("1.0", "0.0", "-0.0") & ~is_string(value), text == "1.0")
        )

    return let(value.try_cast("string"), parse_boolean)


def _is_any_of(text: Column, choices: Sequence[str]) -> Column:
    return text.rlike(rf"(?i)^(?:{'|'.join(choices)})\z")


def _mark_duplicate_keys(text: Column) -> Column:
    """Rename duplicate keys within each object, since Spark would otherwise reject the text."""

    def normalize_token(token: Column, position: Column) -> Column:
        key = when(token.startswith('"'), to_json(try_parse_json(token)))
        return struct(coalesce(key, token).alias("text"), position.alias("position"))

    def scan_token(acc: Column, token: Column) -> Column:
        """Track duplicates. ``passed`` is a stack of open objects' braces and keys, top first."""
        stack, text = acc["passed"], token["text"]
        object_start = array_position(stack, "{")
        is_duplicate = array_position(stack, text).between(1, object_start - 1)
        return struct(
            when(text == "}", F.slice(stack, object_start + 1, size(stack)))
            .otherwise(array_prepend(stack, text))
            .alias("passed"),
            when(is_duplicate, array_append(acc["repeats"], token["position"]))
            .otherwise(acc["repeats"])
            .alias("repeats"),
        )

    def rebuild_text(acc: Column) -> Column:
        def mark_if_duplicate(token: Column, position: Column) -> Column:
            renamed = overlay(token, format_string(r'"\u0000%d\u0000', position), 1, 1)
            return when(array_contains(acc["repeats"], position), renamed).otherwise(
                token
            )

        return array_join(
            transform(
                regexp_extract_all(text, lit(JSON_TOKEN_PATTERN), 0), mark_if_duplicate
            ),
            "",
        )

    tokens = transform(
        regexp_extract_all(text, lit(JSON_TOKEN_PATTERN), 1), normalize_token
    )
    initial_state = struct(
        array().cast("array<string>").alias("passed"),
        array().cast("array<int>").alias("repeats"),
    )
    return aggregate(
        F.filter(tokens, lambda token: token["text"] != ""),
        initial_state,
        scan_token,
        rebuild_text,
    )
