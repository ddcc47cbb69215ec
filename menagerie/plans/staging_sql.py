"""SQL definitions of the staging views, since a catalog can only store views as SQL text."""

from __future__ import annotations

from collections.abc import Sequence

from menagerie.functions.json_values import (
    DECIMAL_PATTERN,
    FALSE_STRINGS,
    PARSER_LIMITS,
    TRUE_STRINGS,
)
from menagerie.plans.staging import CREATURE_ATTRIBUTES, CREATURE_LISTS
from menagerie.sources.lake import LANDED_FILE


def staging_statement(
    entity: str, ledger_sql: str, own_labels: Sequence[str] = ()
) -> str:
    """Build the SQL equivalent of ``staging_view`` over the subquery ``ledger_sql``."""
    name_column, *int_fields = CREATURE_ATTRIBUTES
    columns = {
        "creatures": [
            "id AS creature_id",
            f"members['name'] AS {name_column}",
            *map(_integer_sql, int_fields),
            *map(_json_text_sql, CREATURE_LISTS),
        ],
        "types": ["id AS type_id", "members['name'] AS type_name"],
        "abilities": [
            "id AS ability_id",
            "members['name'] AS ability_name",
            _boolean_sql("is_main_series"),
        ],
    }[entity]
    label = f"regexp_extract(source_file, r'{LANDED_FILE}', 2)"
    is_own = f"array_contains({_array(own_labels)}, {label})"
    limits = ", ".join(
        f"'{option}', '{limit}'" for option, limit in PARSER_LIMITS.items()
    )
    return f"""
        SELECT {", ".join(columns)}, loaded_at AS ingested_at
        FROM (SELECT id, newest.loaded_at, newest.raw_payload,
                     from_json(newest.raw_payload, 'map<string, string>', map({limits})) AS members
              FROM (SELECT id, max(struct(loaded_at, {is_own}, source_file, raw_payload)) AS newest
                    FROM ({ledger_sql})
                    GROUP BY id))
    """


def _integer_sql(field: str) -> str:
    text = f"members['{field}']"
    rounded = f"try_cast(try_cast({text} AS decimal(38, 0)) AS int)"
    return f"if({text} RLIKE r'{DECIMAL_PATTERN}', {rounded}, NULL) AS {field}"


def _boolean_sql(field: str) -> str:
    text = f"lower(members['{field}'])"
    number = f"try_cast(members['{field}'] AS double)"
    return f"""
        CASE WHEN array_contains({_array(TRUE_STRINGS)}, {text}) THEN true
             WHEN array_contains({_array(FALSE_STRINGS)}, {text}) THEN false
             WHEN {number} IN (0, 1) AND NOT {_is_string_sql(field)} THEN {number} = 1
        END AS {field}"""


def _json_text_sql(field: str) -> str:
    quoted = f"to_json(CAST(members['{field}'] AS variant))"
    return f"if({_is_string_sql(field)}, {quoted}, members['{field}']) AS {field}_array"


def _is_string_sql(field: str) -> str:
    return f"isnotnull(try_variant_get(try_parse_json(raw_payload), '$.{field}', 'binary'))"


def _array(values: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(repr, values))}) AS array<string>)"
