"""Builders for small synthetic documents, tables and lake files used in tests."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from menagerie.operators.frames import create_local_dataframe
from menagerie.sources.inputs import (
    INPUT_SCHEMAS,
    LEDGER_SCHEMA,
    RESPONSE_SCHEMA,
    input_path,
)
from menagerie.sources.location import Location
from menagerie.sources.warehouse import Warehouse

STATS = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")
DAMAGE_LISTS = [
    f"{k}_damage_{side}" for side in ("to", "from") for k in ("no", "half", "double")
]
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: float) -> datetime:
    """Return the timestamp for a day of 2025, where 1 is midnight on January 1."""
    return datetime(2024, 12, 31) + timedelta(days=number)


def url(resource: str, number: int) -> str:
    return f"https://api.example/v2/{resource}/{number}/"


def link(resource: str, number: int) -> dict:
    return {"name": f"{resource}-{number}", "url": url(resource, number)}


def stat(name: str, value: object) -> dict:
    return {
        "base_stat": value,
        "effort": 0,
        "stat": {"name": name, "url": url("stat", 1)},
    }


def build_creature(
    number: int,
    stat_values: Sequence = (10, 20, 30, 40, 50, 60),
    type_ids: Sequence[int] = (1,),
    ability_ids: Sequence[int] = (1,),
    **overrides: object,
) -> dict:
    return {
        "id": number,
        "name": f"creature-{number}",
        "height": 7,
        "weight": 69,
        "base_experience": 64,
        "abilities": [
            {"ability": link("ability", id_), "is_hidden": slot > 1, "slot": slot}
            for slot, id_ in enumerate(ability_ids, 1)
        ],
        "stats": [stat(name, value) for name, value in zip(STATS, stat_values)],
        "types": [
            {"slot": slot, "type": link("type", id_)}
            for slot, id_ in enumerate(type_ids, 1)
        ],
    } | overrides


def build_type(
    number: int, creature_ids: Sequence[int] = (), **damage: Sequence[int]
) -> dict:
    return {
        "id": number,
        "name": f"type-{number}",
        "damage_relations": {
            name: [link("type", id_) for id_ in damage.get(name, ())]
            for name in DAMAGE_LISTS
        },
        "creatures": [
            {"slot": 1, "creature": link("creature", id_)} for id_ in creature_ids
        ],
    }


def build_ability(
    number: int, creature_ids: Sequence[int] = (), **overrides: object
) -> dict:
    language = link("language", number % 2)
    return {
        "id": number,
        "name": f"ability-{number}",
        "is_main_series": number % 3 > 0,
        "generation": link("generation", 1),
        "effect_entries": [
            {"effect": "Glows.\n", "language": language, "short_effect": "Glow"}
        ],
        "flavor_text_entries": [
            {
                "flavor_text": text,
                "language": link("language", 1),
                "version_group": link("set", 1),
            }
            for text in ("Old\ftext", "Nouveau é")
        ],
        "creatures": [
            {"is_hidden": False, "slot": 1, "creature": link("creature", id_)}
            for id_ in creature_ids
        ],
    } | overrides


def text(document: dict | str | None) -> str | None:
    return json.dumps(document) if isinstance(document, dict) else document


def version(document: dict, loaded_on: float = 1, file: str = "f") -> tuple:
    """Build a ledger row for a document."""
    return document.get("id"), text(document), file, day(loaded_on)


def ledger(spark: SparkSession, *versions: tuple) -> DataFrame:
    return create_local_dataframe(spark, versions, LEDGER_SCHEMA)


def build_response_row(
    entity: str,
    number: int,
    body: dict | str | None,
    second: float = 0,
    status: int | None = 200,
) -> tuple:
    """Build a request log row without its ``response_id``."""
    return (
        entity,
        url(entity, number),
        day(128) + timedelta(seconds=second),
        status,
        text(body),
    )


def add_row_ids(rows: Iterable[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def build_request_log(spark: SparkSession, *responses: tuple) -> DataFrame:
    return create_local_dataframe(spark, add_row_ids(responses), RESPONSE_SCHEMA)


def local_path(location: Location) -> Path:
    return Path(location.uri.removeprefix("file:"))


def lake_file_path(entity: str, name: str, day_of_may: int = 1) -> str:
    return f"{entity}/year=2025/month=05/day={day_of_may:02d}/{name}.jsonl"


def write_lake_file(warehouse: Warehouse, source_file: str, *lines: dict | str) -> None:
    path = local_path(warehouse.lake.root) / source_file
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text(line)}\n" for line in lines), "utf-8")


def write_table(path: Path | str, name: str, rows: Iterable[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the named input table."""
    columns = [column.split() for column in INPUT_SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_snapshot(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a snapshot of all input tables, leaving unspecified tables empty."""
    for name in INPUT_SCHEMAS:
        write_table(input_path(str(data_dir), name), name, tables.get(name, ()))
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_row_occurrences(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
