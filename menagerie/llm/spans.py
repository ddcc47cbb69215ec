"""Find and replace text spans using only native column expressions.

A span is a struct with ``start`` (inclusive) and ``end`` (exclusive) code point offsets. The cost
per row is near-linear regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from menagerie.functions.binding import let

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_spans(text: Column, pattern: str) -> Column:
    """Return the spans (start, end, value) of a pattern's leftmost non-overlapping matches."""

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern)).otherwise(matches)
        offset_deltas = let(
            gaps,
            lambda gaps: transform(matches, lambda x, i: length(gaps[i]) + length(x)),
        )
        return zip_with(
            matches,
            cumulative_scan(offset_deltas, operator.add),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement_fn(span, width)``. Spans must be sorted by start.

    ``width`` is the span's length excluding overlap with earlier spans. Spans fully covered by
    earlier ones are skipped.
    """

    def rebuild_text(code_points: Column, spans: Column, max_ends: Column) -> Column:
        def build_fragment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            start = greatest(span["start"], previous_end)
            gap = slice_code_points(code_points, previous_end, start)
            width = span["end"] - start
            return when(width > 0, concat(gap, replacement_fn(span, width)))

        tail = slice_code_points(code_points, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_fragment), ""), tail)

    def apply_replacements(spans: Column) -> Column:
        max_ends = cumulative_scan(spans["end"], greatest)
        new_text = let(
            to_code_points(text),
            lambda encoded: let(
                max_ends, lambda ends: rebuild_text(encoded, spans, ends)
            ),
        )
        return when(array_size(spans) > 0, new_text).otherwise(text)

    return let(spans, apply_replacements)


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so ``slice_code_points`` need not scan from the start."""
    return encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Slice the output of ``to_code_points`` to ``[start, end)`` and decode it as text."""
    encoded_slice = substring(code_points, 4 * start + 1, 4 * (end - start))
    # The decoder strips one leading BOM, so prepend one to preserve a BOM in the text itself.
    return decode(concat(lit(_BYTE_ORDER_MARK), encoded_slice), "UTF-32")


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of a non-negative integer array with a Hillis-Steele scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        last_level = floor(log2(greatest(size(values), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_level), values, scan_step)

    return let(values, scan)
