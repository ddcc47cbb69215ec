"""Detection of direct identifiers (PII): email addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from menagerie.functions.binding import let
from menagerie.llm.spans import find_spans

# One regex per identifier kind. The lookbehinds and possessive quantifiers do not change the
# matches. They keep search time linear and stack depth constant on long runs of letters or digits.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)


def find_identifiers(text: Column) -> Column:
    """Return all identifier spans (start, rank, end, kind, value), sorted by start, then kind rank.

    Each kind is searched independently, and a match that fails validation is not retried.
    ``value`` is the normalised identifier.
    """

    def find_by_kind(kind: str, may_match: Column) -> Column:
        matches = find_spans(when(may_match, text).otherwise(""), PATTERNS[kind])
        return transform(
            F.filter(matches, lambda match: _is_valid(kind, match["value"])),
            lambda match: struct(
                match["start"].alias("start"),
                lit(KINDS.index(kind)).alias("rank"),
                match["end"].alias("end"),
                lit(kind).alias("kind"),
                _normalise_identifier(kind, match["value"]).alias("value"),
            ),
        )

    def find_all_kinds(has_digit: Column) -> Column:
        spans = (
            find_by_kind(kind, text.contains("@") if kind == "email" else has_digit)
            for kind in KINDS
        )
        return sort_array(concat(*spans))

    return let(text.rlike("[0-9]"), find_all_kinds)


def _is_valid(kind: str, value: Column) -> Column:
    match kind:
        case "ip":
            return forall(
                split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
            )
        case "card":
            has_valid_length = length(_digits(value)).between(12, 19)
            return when(has_valid_length, let(_digits(value), _passes_luhn))
        case "phone":
            return length(_digits(value)).between(9, 15)
    return lit(True)


def _normalise_identifier(kind: str, value: Column) -> Column:
    return _digits(value) if kind in ("card", "phone") else lower(value)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        digit = F.ascii(substring(digits, -position, 1)) - ord("0")
        weighted = digit * (2 - position % 2)
        return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0
