"""Document schemas (shapes) for each entity.

A schema declares only the fields that the warehouse relies on. Documents may contain additional
fields, which are written to the lake and the ledgers unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Scalar:
    """A scalar value of type ``int``, ``str`` or ``bool``; bounds are inclusive."""

    kind: str
    optional: bool = False
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class ListOf:
    """A JSON array, possibly empty, whose elements share the same schema."""

    element: Shape
    kind = "list"
    optional = False


class Record:
    """A JSON object with at least the given fields."""

    kind = "object"
    optional = False

    def __init__(self, **fields: Shape) -> None:
        self.fields = fields


Shape = Scalar | ListOf | Record


def declared_paths(shape: Shape, path: str = "$") -> Iterator[tuple[str, Shape]]:
    """Yield ``(path, shape)`` for every node in a schema, with paths like ``$.types[].slot``."""
    yield path, shape
    if isinstance(shape, ListOf):
        yield from declared_paths(shape.element, f"{path}[]")
    elif isinstance(shape, Record):
        for name, field in shape.fields.items():
            yield from declared_paths(field, f"{path}.{name}")


# Inclusive minimum and maximum of a valid stat.
STAT_BOUNDS = (1, 255)

INT = Scalar("int")
STR = Scalar("str")
BOOL = Scalar("bool")
LINK = Record(name=STR, url=STR)

# The API's data contract for each of its three document types.
CREATURE = Record(
    id=INT,
    name=STR,
    height=INT,
    weight=INT,
    base_experience=Scalar("int", optional=True),
    abilities=ListOf(Record(ability=LINK, is_hidden=BOOL, slot=INT)),
    stats=ListOf(
        Record(base_stat=Scalar("int", bounds=STAT_BOUNDS), effort=INT, stat=LINK)
    ),
    types=ListOf(Record(slot=INT, type=LINK)),
)

TYPE = Record(
    id=INT,
    name=STR,
    damage_relations=Record(
        no_damage_to=ListOf(LINK),
        half_damage_to=ListOf(LINK),
        double_damage_to=ListOf(LINK),
        no_damage_from=ListOf(LINK),
        half_damage_from=ListOf(LINK),
        double_damage_from=ListOf(LINK),
    ),
    creatures=ListOf(Record(slot=INT, creature=LINK)),
)

ABILITY = Record(
    id=INT,
    name=STR,
    is_main_series=BOOL,
    generation=LINK,
    effect_entries=ListOf(
        Record(effect=STR, language=LINK, short_effect=Scalar("str", optional=True))
    ),
    flavor_text_entries=ListOf(
        Record(flavor_text=STR, language=LINK, version_group=LINK)
    ),
    creatures=ListOf(Record(is_hidden=BOOL, slot=INT, creature=LINK)),
)

SHAPES = {"creatures": CREATURE, "types": TYPE, "abilities": ABILITY}

# Entities in load order.
ENTITIES = tuple(SHAPES)
