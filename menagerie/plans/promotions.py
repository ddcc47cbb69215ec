"""Undeclared payload fields that can be promoted to columns of the creature dimension."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from menagerie.functions.json_values import as_boolean, get_field, is_string, json_kind
from menagerie.operators.frames import with_document


def is_default(document: Column) -> Column:
    """Return whether this is the creature's default form."""
    return as_boolean(get_field(document, "is_default", "variant"))


def sprite_path(document: Column) -> Column:
    """Extract the sprite path from the API's legacy string format or its newer object format."""
    values = (
        get_field(document, path, "variant") for path in ("sprite", "sprite.front")
    )
    return coalesce(*(when(is_string(value), value.cast("string")) for value in values))


def catch_odds(document: Column) -> Column:
    """Extract the catch probability, or null if it is not a JSON number."""
    value = get_field(document, "catch_odds", "variant")
    return when(json_kind(value) == "number", value.try_cast("double"))


PROMOTABLE_FIELDS: dict[str, Callable[[Column], Column]] = {
    extractor.__name__: extractor for extractor in (is_default, sprite_path, catch_odds)
}


def with_promoted_fields(versions: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add the named payload fields to the ledger rows as columns."""
    columns = {name: PROMOTABLE_FIELDS[name](col("document")) for name in names}
    return (
        with_document(versions, "raw_payload").withColumns(columns)
        if columns
        else versions
    )
