"""Generate a synthetic snapshot and deliberately corrupted documents with frequent edge cases."""

from __future__ import annotations

import copy
import json
from collections.abc import Iterator, Sequence
from datetime import timedelta
from random import Random

from tests.builders import (
    DAMAGE_LISTS,
    build_ability,
    build_creature,
    day,
    add_row_ids,
    build_type,
    url,
)

EDGE_CASE_VALUES = [
    *(None, True, False, 0, 1, 2, -3, 255, 256, 12.0, 12.5, 2**40),
    *("", "12", " 12 ", "12.0", "yes", "FALSE", "on", "maybe", "HP", "a|b", 'é "😀"'),
    *([], {}, [None], "https://api.example/v2/x/", "https://api.example/v2/x/003//"),
]
INVALID_PAYLOADS = [
    "",
    " \t",
    "{}",
    "[]",
    "null",
    "<html>",
    '{"id": 1, "na',
    '{"id": 1}{"id": 2}',
]
LAKE_FILE_NAMES = [
    "extract_1.jsonl",
    "a b.jsonl",
    "50%+é#[1].jsonl",
    "z.jsonl.tmp",
    "deep/x.jsonl",
]
ID_RANGES = {"creatures": 60, "types": 7, "abilities": 30}


def corrupt_document(
    document: dict, rng: Random, values: Sequence = tuple(EDGE_CASE_VALUES)
) -> dict:
    """Return a copy with one value replaced, removed, duplicated, reordered or added."""
    document = copy.deepcopy(document)
    container = rng.choice([document, *_iter_containers(document)])
    keys = list(container) if isinstance(container, dict) else range(len(container))
    if not keys:
        return document
    key = rng.choice(keys)
    value = copy.deepcopy(rng.choice(values))
    draw = rng.random()
    if draw < 0.6:
        container[key] = value
    elif draw < 0.75:
        del container[key]
    elif isinstance(container, list):
        container.insert(0, container[key])
    elif draw < 0.9:
        container[key] = container.pop(key)
    else:
        container["extra"] = {"id": value, "name": [value]}
    return document


def generate_valid_document(entity: str, entity_id: int, rng: Random) -> dict:
    def random_ids(linked_entity: str, max_count: int) -> list[int]:
        return [
            rng.randint(1, ID_RANGES[linked_entity] + 4)
            for _ in range(rng.randint(0, max_count))
        ]

    if entity == "types":
        return build_type(
            entity_id,
            random_ids("creatures", 2),
            **{name: random_ids("types", 2) for name in DAMAGE_LISTS},
        )
    if entity == "abilities":
        return build_ability(entity_id, random_ids("creatures", 3))
    stat_values = [
        rng.choice([1, 50, 100, 101, 255]) for _ in range(rng.choice([6, 6, 6, 2, 0]))
    ]
    weight = rng.choice([5, 900])
    return build_creature(
        entity_id,
        stat_values,
        random_ids("types", 3),
        random_ids("abilities", 2),
        weight=weight,
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables with key skew, null ids, tied load times, duplicates and unexpected files."""
    rng = Random(seed)

    def skewed_id(entity: str, extra_range: int = 0) -> int:
        return (
            3
            if rng.random() < 1 / 3
            else rng.randint(1, ID_RANGES[entity] + extra_range)
        )

    def build_payload(entity: str, entity_id: int, **json_options: object) -> str:
        document = generate_valid_document(
            entity, entity_id, Random(entity_id * rng.randint(1, 3))
        )
        while rng.random() < 0.4:
            document = corrupt_document(document, rng)
        return json.dumps(document, ensure_ascii=rng.random() < 0.5, **json_options)

    def random_ledger_row(entity: str) -> tuple:
        entity_id = skewed_id(entity)
        loaded_on = rng.choice([1, 2, 12, 59.5, 60, 75, 91, 91.5, 120])
        source_file = (
            f"{entity}/year=2025/month=04/day=30/extract_{rng.randint(1, 3)}.jsonl"
        )
        ledger_id = None if rng.random() < 0.05 else entity_id
        loaded_on = min(loaded_on, 118) if entity_id % 3 else loaded_on
        return ledger_id, build_payload(entity, entity_id), source_file, day(loaded_on)

    def random_url(entity: str, entity_id: int) -> str:
        return rng.choice(
            [url(entity, entity_id)] * 6 + [f"x/00{entity_id}//", f"x/{entity_id}a"]
        )

    def random_timestamp():
        return day(130) + timedelta(
            seconds=rng.choice([10, 20, 3600]) * rng.randint(0, 50)
        )

    def random_response_row() -> tuple:
        entity = rng.choice(["creatures", "creatures", "types", "abilities"])
        entity_id = skewed_id(entity, extra_range=ID_RANGES[entity])
        body = build_payload(entity, entity_id, indent=rng.choice([None, None, 1]))
        body = rng.choice([None, *INVALID_PAYLOADS]) if rng.random() < 0.1 else body
        status = rng.choice([200] * 5 + [500, None])
        return entity, random_url(entity, entity_id), random_timestamp(), status, body

    def random_listing_row() -> tuple:
        listed_url = random_url("creatures", skewed_id("creatures", extra_range=60))
        return None if rng.random() < 0.05 else listed_url, None, random_timestamp()

    def generate_lake_rows(folder: str, entity: str) -> Iterator[tuple]:
        for partition in ("month=04/day=30", "month=05/day=06", "month=04/day=31"):
            for name in rng.sample(LAKE_FILE_NAMES, 3):
                for line_no in range(1, rng.randint(2, 6)):
                    is_invalid = (
                        partition.endswith("06")
                        and entity != "creatures"
                        and line_no % 2 == 0
                    )
                    line = build_payload(entity, skewed_id(entity, extra_range=5))
                    line = rng.choice(INVALID_PAYLOADS) if is_invalid else line
                    yield f"{folder}/year=2025/{partition}/{name}", line_no, line

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 10)

    entity_by_folder = {**{entity: entity for entity in ID_RANGES}, "moves": "types"}
    return {
        "api_listing": add_duplicates([random_listing_row() for _ in range(200)]),
        "api_responses": add_row_ids(
            add_duplicates([random_response_row() for _ in range(500)])
        ),
        "lake_lines": [
            row
            for pair in entity_by_folder.items()
            for row in generate_lake_rows(*pair)
        ],
        **{
            f"raw_{entity}": add_duplicates(
                [random_ledger_row(entity) for _ in range(4 * count)]
            )
            for entity, count in ID_RANGES.items()
        },
    }


def _iter_containers(value: object) -> Iterator[dict | list]:
    if isinstance(value, dict | list):
        yield value
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_containers(child)
