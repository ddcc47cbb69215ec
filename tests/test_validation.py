"""Tests for response validation. Documents are synthetic and often deliberately corrupt."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql.functions import col

from menagerie.functions.patterns import build_document_pattern
from menagerie.plans import responses as gate
from menagerie.plans.staging import current_creatures
from menagerie.shapes import CREATURE, SHAPES
from tests import plain_model
from tests.builders import (
    build_ability,
    build_creature,
    day,
    ledger,
    build_request_log,
    build_response_row,
    collect_sorted_rows,
    stat,
    text,
    build_type,
)
from tests.odd_data import corrupt_document, generate_valid_document


def serialize_with_raw_json(document: dict, raw_json: str) -> str:
    """Serialize a document, replacing the ``"@"`` placeholder with ``raw_json``."""
    return text(document).replace('"@"', raw_json)


def verdicts(spark, entity: str, bodies: list) -> list[str]:
    log_df = build_request_log(
        spark, *(build_response_row(entity, 1, body) for body in bodies)
    )
    return [
        verdict
        for _, verdict in collect_sorted_rows(
            gate.validate_responses(log_df), "response_id", "verdict"
        )
    ]


@pytest.mark.parametrize(
    ("entity", "document", "accepted", "rejected"),
    [
        (
            "creatures",
            build_creature(1, weight="@"),
            [
                "12",
                '"12"',
                '" 12 "',
                "12.0",
                '"12.0"',
                '"+12"',
                "-4",
                "true",
                "1e2",
                "9" * 30,
            ],
            [
                "12.5",
                '"12.5"',
                "1e-2",
                '"1e2"',
                '""',
                '"twelve"',
                '"12\\n"',
                "null",
                "[12]",
                "{}",
            ],
        ),
        (
            "creatures",
            build_creature(1, stats=[stat("hp", "@")]),
            ["1", "9", "10", "99", "250", "255", '"255"', "255.0", "true"],
            ["0", "256", "260", "1000", "-1", '"256"', "false", "9" * 30],
        ),
        (
            "creatures",
            build_creature(1, name="@"),
            ['""', '"5"', '"\\u00e9"'],
            ["5", "true", "null"],
        ),
        (
            "creatures",
            build_creature(1, types="@"),
            ["[]", "[ ]"],
            ["{}", "null", "[null]", '"[]"'],
        ),
        (
            "creatures",
            build_creature(1, base_experience="@"),
            ["null", '"3"'],
            ['"many"', "[]"],
        ),
        (
            "abilities",
            build_ability(1, is_main_series="@"),
            [
                "true",
                "0",
                "1",
                "1.0",
                "1e0",
                '"yes"',
                '"FALSE"',
                '"On"',
                '"off"',
                '"t"',
                '"0"',
            ],
            ["2", "0.5", '"maybe"', '"1.0"', '" yes"', '""', "null"],
        ),
    ],
    ids=["integer", "stat", "string", "list", "optional", "boolean"],
)
def test_accepted_and_rejected_json_literals(
    spark, entity, document, accepted, rejected
):
    literals = accepted + rejected
    actual = verdicts(
        spark,
        entity,
        [serialize_with_raw_json(document, literal) for literal in literals],
    )
    expected = dict.fromkeys(accepted, "valid") | dict.fromkeys(rejected, "invalid")
    assert dict(zip(literals, actual)) == expected


def test_body_must_be_single_json_object(spark):
    valid_body = text(build_creature(1))
    expected = {
        None: "empty",
        " \r\n\t": "empty",
        "null": "malformed",
        f"[{valid_body}]": "malformed",
        valid_body[:-1]: "malformed",
        valid_body[:-1] + ",}": "malformed",
        valid_body + valid_body: "malformed",
        valid_body + " é": "malformed",
        valid_body + "}": "malformed",
        "{}{}": "malformed",
        valid_body + ", 1]": "malformed",
        valid_body.replace("69", "NaN"): "malformed",
        valid_body.replace("69", "069"): "malformed",
        valid_body.replace("creature-1", "line\nbreak"): "malformed",
        "{}": "invalid",
        f"\n {json.dumps(build_creature(1), indent=2)}\r\n": "valid",
    }
    assert dict(zip(expected, verdicts(spark, "creatures", list(expected)))) == expected


def test_validation_uses_first_occurrence_of_duplicate_key(spark):
    valid_body = text(build_creature(1))
    members = valid_body[1:-1]
    duplicate_key_cases = [
        f'{members}, "id": "x"',
        f'"id": "x", {members}',
        f'"\\u0069d": [], {members}',
    ]
    bodies = [f"{{{case}}}" for case in duplicate_key_cases]
    assert verdicts(spark, "creatures", bodies) == ["valid", "invalid", "invalid"]


def test_validation_uses_entity_schema_and_excludes_failed_requests(spark):
    log_df = build_request_log(
        spark,
        build_response_row("types", 1, build_type(1)),
        build_response_row("abilities", 1, build_type(1)),
        build_response_row("types", 1, build_type(1), status=500),
        build_response_row("types", 1, build_type(1), status=None),
    )
    assert collect_sorted_rows(
        gate.validate_responses(log_df), "response_id", "verdict"
    ) == [(0, "valid"), (1, "invalid")]


def test_violations_report_invalid_paths_without_descendants(spark):
    stats = [stat("hp", 0), None, {"base_stat": 1, "effort": "x", "stat": 5}]
    log_df = build_request_log(
        spark,
        build_response_row("creatures", 1, build_creature(1, stats=stats, types={})),
    )
    assert collect_sorted_rows(gate.violations(log_df), "field_path", "rule_name") == [
        ("$.stats[0].base_stat", "range"),
        ("$.stats[1]", "required"),
        ("$.stats[2].effort", "type"),
        ("$.stats[2].stat", "type"),
        ("$.types", "type"),
    ]


def test_typed_columns_follow_validation_coercion_rules(spark):
    ability_slot = {
        "ability": {"name": "a", "url": ""},
        "is_hidden": "On",
        "slot": True,
    }
    document = build_creature(
        1, [" 12 "], [], height=10**30, abilities=[ability_slot], z=None, B=1
    )
    [typed_row] = gate.typed_creatures(
        build_request_log(spark, build_response_row("creatures", 1, document))
    ).collect()
    assert (typed_row.height, typed_row.stats, typed_row.type_slots) == (
        None,
        [("hp", 12, 0)],
        [],
    )
    assert (typed_row.ability_slots, typed_row.extra_fields) == (
        [("a", True, 1)],
        ["B", "z"],
    )


def test_typical_documents_match_fast_path_regex_regardless_of_size(spark):
    moves = [{"move": {"name": "x\\y" * 3, "url": ""}, "odds": 0.5}] * 20_000
    bodies = [
        build_creature(1),
        build_creature(1, name="\n" * 100_000, moves=moves, ability_ids=range(20_000)),
        dict(reversed(build_creature(1).items())),
        json.dumps(build_creature(1), separators=(",", ":")),
    ]
    log_df = build_request_log(
        spark, *(build_response_row("creatures", 1, body) for body in bodies)
    )
    assert log_df.filter(~col("body").rlike(build_document_pattern(CREATURE))).isEmpty()


def test_findings_match_reference_model_on_corrupt_documents(spark):
    rng, cases = Random(5), []
    for i in range(6000):
        entity = rng.choice(list(SHAPES))
        document = generate_valid_document(entity, i, rng)
        for _ in range(rng.randint(0, 3)):
            document = corrupt_document(document, rng)
        body = json.dumps(document, ensure_ascii=False)
        if i % 2:
            offset = rng.randrange(len(body))
            body = (
                body[:offset]
                + rng.choice(["", *'"\\,:{}[] 0.-e'])
                + body[offset + i % 4 // 2 :]
            )
        cases.append((entity, body))

    validated_df = gate.validate_responses(
        build_request_log(spark, *(build_response_row(e, 1, body) for e, body in cases))
    )
    for row in validated_df.select("entity", "body", "findings").collect():
        actual = (
            None if row.findings is None else {finding[:2] for finding in row.findings}
        )
        assert actual == plain_model.findings(row.body, SHAPES[row.entity]), row.body


def test_oversized_unknown_fields_do_not_affect_validation_or_staging(spark):
    # Synthetic fields that exceed the default limits of Spark's JSON parser.
    oversized_values = ["[" * 1100 + "]" * 1100, "9" * 1100, f'"{"x" * (21 << 20)}"']
    bodies = [
        f'{text(build_creature(1))[:-1]}, "extra": {value}}}'
        for value in oversized_values
    ]
    log_df = build_request_log(
        spark, *(build_response_row("creatures", 1, body) for body in bodies)
    )
    assert (
        collect_sorted_rows(gate.validate_responses(log_df), "verdict")
        == [("valid",)] * 3
    )
    ledger_df = ledger(
        spark,
        *((creature_id, body, "f", day(1)) for creature_id, body in enumerate(bodies)),
    )
    records_df = current_creatures(ledger_df, "stats", "types")
    assert (
        collect_sorted_rows(records_df, "creature_name", "stat_hp")
        == [("creature-1", 10)] * 3
    )
