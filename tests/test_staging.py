"""Tests for version selection and parsing. Payloads are synthetic and often deliberately corrupt."""

from __future__ import annotations

import json
from collections import Counter
from random import Random

from menagerie.plans import drift, marts, staging
from menagerie.plans.staging import CREATURE_ATTRIBUTES, STAT_COLUMNS
from tests import plain_model
from tests.builders import (
    build_ability,
    build_creature,
    day,
    ledger,
    collect_sorted_rows,
    stat,
    text,
    version,
)
from tests.odd_data import EDGE_CASE_VALUES, corrupt_document, generate_valid_document

EDGE_CASE_PAYLOADS = [
    "[]",
    "7",
    "null",
    '"text"',
    '[{"name": "in a list"}, [1e3, [true]]]',
    '{"name": "first", "name": "second", "height": null, "height": 3}',
    '{"meta": {"name": "nested", "height": 1}, "weight": "+7"}',
    '{"n\\u0061me": "escaped", "name": "plain", "Height": 4}',
    '{"stats": [{"base_stat": 1, "base_stat": 2, "stat": {"name": "hp", "name": "speed"}}]}',
    '{"name": "{\\"name\\": 1, \\"name\\": 2}", "a.b": {"": "}"}, "x": 1, "x": 1}',
    '{"types": [5, "a", null, [], {"type": "{\\"name\\": \\"fake\\"}", "slot": 1}]}',
    '{"stats": "[]", "abilities": {"ability": {"name": "a"}}, "12": -0.5, "a\\"3": "4\\\\"}',
]


def build_payloads_df(spark, payloads):
    return ledger(
        spark,
        *(
            (entity_id, payload, "f", day(1))
            for entity_id, payload in enumerate(payloads)
        ),
    )


def generate_corrupt_creatures(count: int) -> list[str]:
    rng, payloads = Random(9), []
    values = [
        *EDGE_CASE_VALUES,
        -12.5,
        "-0.5",
        "1e2",
        "0x10",
        "1d",
        "NaN",
        2**31 - 1,
        2**31,
        1.0,
        "1.0",
    ]
    for creature_id in range(count):
        document = generate_valid_document("creatures", creature_id, rng)
        for _ in range(4):
            document = corrupt_document(document, rng, values)
        payloads.append(json.dumps(document))
    return payloads


def test_latest_version_is_selected_by_load_time_then_file_then_payload(spark):
    ledger_df = ledger(
        spark,
        version(build_creature(1, name="z"), 1, "z"),
        version(build_creature(1, name="a"), 2, "a"),
        version(build_creature(2, name="z"), 1, "a"),
        version(build_creature(2, name="b"), 1, "b"),
        version(build_creature(3, name="c"), 1),
        version(build_creature(3, name="C"), 1),
        version(build_creature(3, name="c"), 1),
        version({"name": "old"}, 1),
        version({"name": "new"}, 2),
    )
    staged_rows = collect_sorted_rows(
        staging.staging_view("creatures", ledger_df), "creature_id", "creature_name"
    )
    assert staged_rows == [(None, "new"), (1, "a"), (2, "b"), (3, "c")]


def test_missing_fields_are_not_filled_from_older_versions(spark):
    ledger_df = ledger(spark, version(build_creature(1), 1), version({"id": 1}, 2))
    assert collect_sorted_rows(staging.staging_view("creatures", ledger_df)) == [
        (1, *[None] * 7, day(2))
    ]


def test_staging_view_preserves_array_fields_as_json_regardless_of_type(spark):
    values = [[{"b": 1.5, "a": "é"}], {}, "text", 5, [], None]
    ledger_df = build_payloads_df(spark, [text({"stats": value}) for value in values])
    staged_rows = collect_sorted_rows(
        staging.staging_view("creatures", ledger_df), "creature_id", "stats_array"
    )
    assert [
        stats_json and json.loads(stats_json) for _, stats_json in staged_rows
    ] == values


def test_creature_records_match_reference_model(spark):
    payloads = EDGE_CASE_PAYLOADS + generate_corrupt_creatures(3000)
    columns = ("creature_id", *CREATURE_ATTRIBUTES, *STAT_COLUMNS, "types", "abilities")
    records = (
        staging.creature_records(build_payloads_df(spark, payloads))
        .select(*columns)
        .collect()
    )
    assert len(records) == len(payloads)
    for creature_id, *scalars, types, abilities in records:
        *expected_scalars, expected_types, expected_abilities = (
            plain_model.parse_creature_record(payloads[creature_id])
        )
        actual = [scalars, *types, *abilities]
        expected = [expected_scalars, *expected_types, *expected_abilities]
        assert len(types) == len(expected_types), payloads[creature_id]
        for (name, *values), (expected_name, *expected_values) in zip(
            actual, expected, strict=True
        ):
            # Non-string names are returned as JSON text.
            is_string_or_null = expected_name is None or isinstance(expected_name, str)
            assert (
                name if is_string_or_null else plain_model.parse_strict_json(name)
            ) == expected_name, payloads[creature_id]
            assert values == expected_values, payloads[creature_id]


def test_stats_are_summed_by_exact_name(spark):
    edge_case_stats = [
        stat("speed", 5),
        stat("hp", 200),
        stat("hp", "100"),
        stat("HP", 1),
        stat("attack", "x"),
    ]
    ledger_df = ledger(
        spark,
        version(build_creature(1, stats=edge_case_stats)),
        version(build_creature(2, stats=[stat("luck", 9)])),
        version(build_creature(3, stats=[])),
    )
    fact_df = marts.fact_creature_stats(staging.current_creatures(ledger_df, "stats"))
    assert collect_sorted_rows(fact_df.drop("ingested_at")) == [
        (1, 300, 0, 0, 0, 0, 5),
        (2, 0, 0, 0, 0, 0, 0),
    ]


def test_staging_accepts_fewer_boolean_literals_than_validation(spark):
    cases = [
        ("Y", True),
        (1.0, True),
        ("0", False),
        ("on", None),
        (2, None),
        ("1.0", None),
    ]
    ledger_df = build_payloads_df(
        spark, [text(build_ability(1, is_main_series=value)) for value, _ in cases]
    )
    staged_rows = collect_sorted_rows(
        staging.staging_view("abilities", ledger_df), "ability_id", "is_main_series"
    )
    assert [flag for _, flag in staged_rows] == [expected for _, expected in cases]


def test_field_inventory_matches_reference_model(spark):
    nested_payload = "[" * 40 + '{"a": null}' + "]" * 40
    payloads = [
        *EDGE_CASE_PAYLOADS[:5],
        *EDGE_CASE_PAYLOADS[6:],
        nested_payload,
        *generate_corrupt_creatures(500),
    ]
    expected = Counter(
        field
        for payload in payloads
        for field in plain_model.fields(plain_model.parse_strict_json(payload))
    )
    inventory = drift.field_inventory(
        {"creatures": build_payloads_df(spark, payloads)}
    ).collect()
    assert {
        (row.field_path, row.json_kind): row.row_count for row in inventory
    } == expected
    is_declared = {row.field_path: row.is_declared for row in inventory}
    assert (
        is_declared["$.types[]"]
        and is_declared["$.stats[].stat.url"]
        and not is_declared["$.extra.id"]
    )


def test_field_inventory_includes_both_values_of_duplicate_key(spark):
    inventory_df = drift.field_inventory(
        {"types": build_payloads_df(spark, ['{"a": 1, "a": {"b": ""}}'])}
    )
    expected = [("$.a", "number"), ("$.a", "object"), ("$.a.b", "string")]
    assert collect_sorted_rows(inventory_df, "field_path", "json_kind") == expected
