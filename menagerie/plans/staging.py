"""Staging layer: the current version of every document, parsed into typed columns.

Versions are deduplicated before any JSON is parsed, and each payload is parsed once for all the
columns derived from it.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    from_json,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from menagerie.functions.binding import let
from menagerie.functions.json_values import as_boolean, as_integer, get_field
from menagerie.functions.typed_json import read_json
from menagerie.operators.frames import with_computed_column, with_document
from menagerie.operators.sieve import split_by_bloom_filter
from menagerie.operators.versions import latest_per_key, latest_wide_per_key
from menagerie.sources.parquet import SORTABLE_BYTES, is_small_scan

# The latest load takes precedence. Rows in a load share a timestamp; file and payload break ties.
VERSION_ORDER = ("loaded_at", "source_file", "raw_payload")

# The six stat names as they appear in source documents.
STAT_NAMES = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")
STAT_COLUMNS = tuple(f"stat_{name.replace('-', '_')}" for name in STAT_NAMES)

CREATURE_ATTRIBUTES = ("creature_name", "height", "weight", "base_experience")
CREATURE_SCALARS = "name string, height int, weight int, base_experience int"
# Element schemas of a creature's arrays, pruned to the fields that the marts need.
CREATURE_LISTS = {
    "stats": "base_stat int, stat struct<name string>",
    "types": "slot int, type struct<name string>",
    "abilities": "slot int, is_hidden boolean, ability struct<name string>",
}


def filter_non_null_ids(ledger: DataFrame) -> DataFrame:
    """Keep the rows whose document has a parseable id."""
    return ledger.filter(col("id").isNotNull())


def current_versions(ledger: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per id, or per combination of id and the ``per`` columns.

    If ``Ledger.versions`` flags a run's own extract, it takes precedence over the other files in
    the same load.
    """
    order_by = [name for name in _version_order_columns(ledger) if name not in per]
    deduplicate = (
        latest_per_key if is_small_scan(ledger, SORTABLE_BYTES) else latest_wide_per_key
    )
    return deduplicate(ledger, ["id", *per], order_by).drop("is_own")


def resolve_ties(ledger: DataFrame, tied_keys: DataFrame) -> DataFrame:
    """Return the row with the greatest payload for a small set of (id, loaded_at, source_file)."""
    key_columns = ["id", *VERSION_ORDER[:-1]]
    candidates, _ = split_by_bloom_filter(ledger, tied_keys, key_columns)
    # Compare the join key as a struct so that null ids also match.
    is_tied = struct(*key_columns) == col("place")
    deduplicated = latest_per_key(candidates, key_columns, ["raw_payload"])
    return deduplicated.join(
        tied_keys.select(struct(*key_columns).alias("place")), is_tied, "left_semi"
    )


def current_documents(ledger: DataFrame) -> DataFrame:
    """Return the latest row per id with its parsed ``document``."""
    return with_document(current_versions(ledger), "raw_payload")


def creature_records(
    versions: DataFrame,
    lists: Sequence[str] = tuple(CREATURE_LISTS),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each creature version into a typed row with the named arrays and ``keep`` columns.

    ``stats`` is pivoted into the six stat columns, which are all null if the creature has no
    stats. ``types`` and ``abilities`` become arrays of structs with their bridge table's columns.
    """
    schema = [
        CREATURE_SCALARS,
        *(f"{name} array<struct<{CREATURE_LISTS[name]}>>" for name in lists),
    ]
    records = _with_fields(versions, ", ".join(schema))
    if "stats" in lists:
        records = with_computed_column(records, "stats", _pivot_stats())
    return records.select(
        col("id").alias("creature_id"),
        *_creature_attributes(),
        *("stats.*" if name == "stats" else _bridge_entries()[name] for name in lists),
        col("loaded_at").alias("ingested_at"),
        *keep,
    )


def type_records(versions: DataFrame) -> DataFrame:
    """Parse each type version into a typed row."""
    return _with_fields(versions, "name string").selectExpr(
        "id AS type_id", "fields.name AS type_name", "loaded_at AS ingested_at"
    )


def ability_records(versions: DataFrame) -> DataFrame:
    """Parse each ability version into a typed row."""
    return _with_fields(versions, "name string, is_main_series boolean").selectExpr(
        "id AS ability_id",
        "fields.name AS ability_name",
        "fields.is_main_series",
        "loaded_at AS ingested_at",
    )


def current_creatures(ledger: DataFrame, *lists: str) -> DataFrame:
    """Return the latest record of each creature with a non-null id, with only the named arrays.

    Per-creature queries can use these rows directly without joining any marts.
    """
    return creature_records(current_versions(filter_non_null_ids(ledger)), lists)


def staging_view(entity: str, ledger: DataFrame) -> DataFrame:
    """Build an entity's analyst-facing staging view; a creature's arrays remain JSON text."""
    versions = current_versions(ledger)
    if entity != "creatures":
        return {"types": type_records, "abilities": ability_records}[entity](versions)
    name_column, *int_fields = CREATURE_ATTRIBUTES
    return with_document(versions, "raw_payload").select(
        col("id").alias("creature_id"),
        get_field(col("document"), "name").alias(name_column),
        *(
            as_integer(get_field(col("document"), field)).alias(field)
            for field in int_fields
        ),
        *(_json_text(field).alias(f"{field}_array") for field in CREATURE_LISTS),
        col("loaded_at").alias("ingested_at"),
    )


def has_stats() -> Column:
    """Return whether a creature record has stats, and therefore a row in the fact table."""
    return col("stat_hp").isNotNull()


def stat_total() -> Column:
    """Return the sum of the six stats."""
    return reduce(operator.add, map(col, STAT_COLUMNS))


def distinct_names(names_column: str) -> Column:
    """Return the distinct non-null values of an array such as ``types.type_name``."""
    return array_distinct(array_compact(names_column))


def type_in_slot(slot: int) -> Column:
    """Return a creature's type in the given slot, taking the smallest name if there are several."""
    slot_entries = F.filter("types", lambda entry: entry["type_slot"] == slot)
    return array_min(slot_entries["type_name"])


def _version_order_columns(ledger: DataFrame) -> list[str]:
    load_time_column, *tie_breakers = VERSION_ORDER
    return [load_time_column, *{"is_own"}.intersection(ledger.columns), *tie_breakers]


def _with_fields(versions: DataFrame, schema: str) -> DataFrame:
    return with_computed_column(versions, "fields", _parse_fields(schema))


@cache
def _parse_fields(schema: str) -> Column:
    return read_json(
        col("raw_payload"), schema, {"int": as_integer, "boolean": as_boolean}
    )


def _creature_attributes() -> list[Column | str]:
    name_column, *int_fields = CREATURE_ATTRIBUTES
    return [
        col("fields.name").alias(name_column),
        *(f"fields.{field}" for field in int_fields),
    ]


@cache
def _pivot_stats() -> Column:
    """Pivot a creature's stats into a struct within the row, avoiding an explode and a shuffle."""
    entries = col("fields.stats")
    names = lit(list(STAT_NAMES))
    zero = lit(0).cast("bigint")

    def sum_stat(name: Column) -> Column:
        matches = F.filter(entries, lambda entry: entry["stat"]["name"] == name)
        return aggregate(
            array_compact(matches["base_stat"]), zero, lambda acc, x: acc + x
        )

    def to_stats_struct(totals: Column) -> Column:
        stats = (
            coalesce(totals[i], zero).alias(name) for i, name in enumerate(STAT_COLUMNS)
        )
        return when(size(entries) > 0, struct(*stats))

    is_canonical_order = entries["stat"]["name"] == names
    totals = when(is_canonical_order, entries["base_stat"]).otherwise(
        transform(names, sum_stat)
    )
    return let(totals, to_stats_struct)


@cache
def _bridge_entries() -> dict[str, Column]:
    def to_type_struct(entry: Column) -> Column:
        return struct(
            entry["type"]["name"].alias("type_name"), entry["slot"].alias("type_slot")
        )

    def to_ability_struct(entry: Column) -> Column:
        return struct(
            entry["ability"]["name"].alias("ability_name"),
            entry["is_hidden"].alias("is_hidden"),
            entry["slot"].alias("ability_slot"),
        )

    return {
        name: coalesce(transform(f"fields.{name}", to_struct), array()).alias(name)
        for name, to_struct in (
            ("types", to_type_struct),
            ("abilities", to_ability_struct),
        )
    }


def _json_text(field: str) -> Column:
    """Return a payload field as JSON text, keeping the string quotes that a map lookup strips."""
    document = col("document")
    is_string = get_field(document, field, "binary").isNotNull()
    text = from_json("raw_payload", "map<string, string>")[field]
    return when(text.isNull() | ~is_string, text).otherwise(
        to_json(get_field(document, field, "variant"))
    )
