"""A lenient ``from_json`` for documents whose values may need coercion or have the wrong type."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from menagerie.functions.binding import let
from menagerie.functions.json_values import parse_json

# Maps a Spark type name to its converter, which takes a string (or a variant, for booleans).
Readers = Mapping[str, Callable[[Column], Column]]


def read_json(text: Column, schema: str, converters: Readers) -> Column:
    """Parse well-formed JSON into a struct, nulling only the values that do not fit the schema.

    Per-value conversion is slow for schemas with multiple arrays, so those try Spark's strict
    parser first, falling back on a type mismatch or duplicate keys (where it would keep the last).
    """
    struct_type = StructType.fromDDL(schema)
    raw_struct = parse_json(text).try_cast(_raw_type(struct_type))
    lenient_result = let(
        raw_struct, lambda document: _convert_value(document, struct_type, converters)
    )
    if sum(isinstance(field.dataType, ArrayType) for field in struct_type) < 2:
        return lenient_result

    def accept_if_valid(parsed: Column) -> Column:
        has_unique_keys = try_parse_json(text).isNotNull()
        return when(
            parsed["_misfit"].isNull() & has_unique_keys, parsed.dropFields("_misfit")
        )

    options = {"columnNameOfCorruptRecord": "_misfit"}
    strict_result = from_json(text, f"{schema}, _misfit string", options)
    return coalesce(let(strict_result, accept_if_valid), lenient_result)


def _raw_type(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'`{field.name}` {_raw_type(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_raw_type(data_type.elementType)}>"
    return "variant" if isinstance(data_type, BooleanType) else "string"


def _convert_value(value: Column, data_type: DataType, converters: Readers) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _convert_value(value[field.name], field.dataType, converters).alias(
                field.name
            )
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _convert_value(item, data_type.elementType, converters)
        )
    type_name = data_type.simpleString()
    return value if type_name == "string" else converters[type_name](value)
