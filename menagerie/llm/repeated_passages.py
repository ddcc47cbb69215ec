"""Exact substring deduplication: use suffix arrays to remove all repeated passages in a corpus.

A *window* is a fixed-length byte substring of one document. Spark groups segments that may contain
identical windows by anchor, and deduplicates those that also share a 64-bit digest. A suffix array
over each group then makes identical windows adjacent. Only *unique* windows are emitted, so a
passage with a million copies costs one row.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from menagerie.functions.binding import let
from menagerie.llm.anchors import SEGMENT_SCHEMA, cut_at_anchors
from menagerie.llm.batches import (
    Batches,
    blocks,
    get_string_buffers,
    map_batches,
    concat_ranges,
)
from menagerie.llm.corpus import (
    text_hash,
    drop_null_ids,
    text_or_empty,
    select_texts,
    join_annotations,
)
from menagerie.llm.suffix_array import suffix_arrays
from menagerie.operators.frames import union_all
from menagerie.operators.sieve import selective_join
from menagerie.operators.skew import join_weighted
from menagerie.sources.scratch import WorkingTables

WINDOW_BYTES = 400
# Keys with more distinct segments than this are split using longer anchors.
GROUP_SIZE = 16

_NARROWING_FACTOR = 8
_SORT_BLOCK_BYTES = 1 << 20
_COMPARE_BLOCK_BYTES = 4 << 20
_DOCUMENT_KEYS = ["doc_id", "edition"]
_WINDOW_RUN_COLUMNS = [*_DOCUMENT_KEYS, "first", "windows"]
_WINDOW_RUN_SCHEMA = "doc_id long, edition int, first int, windows int"


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_BYTES, max_group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove repeated passages, adding the ``removed`` and ``kept`` columns.

    ``removed`` holds the maximal byte spans (start, end) covered by repeated windows. ``kept``
    holds the remaining UTF-8 bytes; it is binary because a span may split a multi-byte character.

    Every occurrence is removed, including overlapping ones and those within a single text or in
    duplicate rows. Null or empty texts and texts shorter than a window are left intact, and long
    texts are searched in full. Rows with a null ``doc_id`` are dropped. Existing columns with the
    output names are replaced and all others are preserved; empty input gives empty output.
    """
    docs = drop_null_ids(docs)
    corpus = select_texts(docs).select(
        "doc_id", text_hash(), col("text").cast("binary")
    )
    with WorkingTables(docs.sparkSession) as tables:
        unique_runs = _find_unique_windows(tables, corpus, window_size, max_group_size)
        end_sentinels = corpus.select(
            *_DOCUMENT_KEYS, length("text") - window_size + 1, lit(0)
        ).toDF(*_WINDOW_RUN_COLUMNS)
        runs = sort_array(collect_list(struct("first", "windows")))
        removed_spans = tables.keep(
            unique_runs.union(end_sentinels)
            .groupBy(_DOCUMENT_KEYS)
            .agg(let(runs, partial(_covered_spans, window_size)).alias("removed"))
            .filter(size("removed") > 0)
        )

    def build_output(annotation: Column) -> Column:
        removed = coalesce(
            annotation["removed"], array().cast("array<struct<start:int, end:int>>")
        )
        remaining_bytes = let(
            text_or_empty().cast("binary"), lambda data: _remove_spans(data, removed)
        )
        return struct(removed.alias("removed"), remaining_bytes.alias("kept"))

    return join_annotations(
        docs, removed_spans, {"edition": text_hash()}, build_output, sparse=True
    )


def _find_unique_windows(
    tables: WorkingTables, corpus: DataFrame, window_size: int, max_group_size: int
) -> DataFrame:
    """Return runs (doc_id, edition, first, windows) of all windows that occur exactly once."""
    segments = map_batches(corpus, partial(cut_at_anchors, window_size), SEGMENT_SCHEMA)
    deduplicated = _deduplicate_segments(
        tables, segments.withColumn("copies", lit(1)), "digest"
    )
    unique_run_dfs = [deduplicated.filter("rivals IS NULL").select(_WINDOW_RUN_COLUMNS)]
    candidates = _with_segment_bytes(
        tables, corpus, deduplicated.filter("rivals IS NOT NULL"), window_size
    )

    sortable_dfs, max_windows = [], window_size
    while (
        max_windows > 1
        and not (skewed := candidates.filter(col("rivals") > max_group_size)).isEmpty()
    ):
        sortable_dfs.append(candidates.filter(col("rivals") <= max_group_size))
        max_windows = max(max_windows // _NARROWING_FACTOR, 1)
        deduplicated = _deduplicate_segments(
            tables, _split_segments(skewed, window_size, max_windows), "bytes"
        )
        unique_run_dfs.append(
            deduplicated.filter("rivals IS NULL").select(_WINDOW_RUN_COLUMNS)
        )
        candidates = deduplicated.filter("rivals IS NOT NULL")

    groups = (
        union_all([*sortable_dfs, candidates])
        .groupBy("key")
        .agg(
            collect_list(struct(*_WINDOW_RUN_COLUMNS, "copies", "bytes")).alias(
                "segments"
            ),
            F.sum(length("bytes")).alias("size"),
        )
        .sortWithinPartitions("size")
    )
    suffix_array_runs = tables.store(
        map_batches(groups, partial(_sort_groups, window_size), _WINDOW_RUN_SCHEMA)
    )
    return union_all([*unique_run_dfs, suffix_array_runs])


def _deduplicate_segments(
    tables: WorkingTables, segments: DataFrame, content_col: str
) -> DataFrame:
    """Deduplicate segments and add ``rivals``, the distinct segment count per key (null if one).

    Keys whose segments all have duplicates contain no unique windows and are dropped.
    """
    # An arbitrary location is fine, since it is only reported if the segment occurs once.
    location_aggs = [F.first(column).alias(column) for column in _WINDOW_RUN_COLUMNS]
    distinct_segments = tables.store(
        segments.groupBy("key", "anchor", content_col).agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
    )
    shared_keys = tables.store(
        distinct_segments.groupBy("key")
        .agg(count("*").alias("rivals"), F.min("copies").alias("fewest"))
        .filter("rivals > 1")
    )
    deduplicated = join_weighted(
        distinct_segments.drop("digest"), shared_keys, ["key"], "rivals", "left"
    )
    deduplicated = tables.store(
        deduplicated.filter(coalesce("fewest", "copies") == 1).drop("fewest")
    )
    tables.drop(distinct_segments, shared_keys)
    return deduplicated


def _with_segment_bytes(
    tables: WorkingTables, corpus: DataFrame, segments: DataFrame, window_size: int
) -> DataFrame:
    segment_cols = [
        column for column in segments.columns if column not in _DOCUMENT_KEYS
    ]
    segments_by_doc = segments.groupBy(_DOCUMENT_KEYS).agg(
        collect_list(struct(*segment_cols)).alias("segments")
    )

    def attach_bytes(data: Column) -> Column:
        def slice_segment(segment: Column) -> Column:
            return substring(
                data, segment["first"] + 1, segment["windows"] + window_size - 1
            )

        return transform(
            "segments",
            lambda segment: segment.withField("bytes", slice_segment(segment)),
        )

    source_docs = selective_join(
        corpus, tables.store(segments_by_doc), _DOCUMENT_KEYS
    ).dropDuplicates(_DOCUMENT_KEYS)
    return tables.store(
        source_docs.select(*_DOCUMENT_KEYS, inline(let(col("text"), attach_bytes)))
    )


def _split_segments(
    segments: DataFrame, window_size: int, max_windows: int
) -> DataFrame:
    """Split segments into chunks of at most ``max_windows`` windows, aligned on the anchor.

    The bytes common to all windows in a chunk's offset range become its new, longer anchor.
    """
    anchor = col("anchor")
    n_windows = col("windows")
    steps = sequence(
        floor((anchor - n_windows + 1) / max_windows), floor(anchor / max_windows)
    )
    new_anchor = (anchor - col("step") * max_windows).cast("int")
    first = greatest(new_anchor - max_windows + 1, lit(0))
    last = least(new_anchor, n_windows - 1)
    return segments.withColumn("step", explode(steps)).select(
        xxhash64(
            lit(max_windows),
            substring("bytes", new_anchor + 1, window_size - max_windows + 1),
        ).alias("key"),
        substring("bytes", first + 1, last - first + window_size).alias("bytes"),
        *_DOCUMENT_KEYS,
        (col("first") + first).alias("first"),
        (last - first + 1).alias("windows"),
        (new_anchor - first).alias("anchor"),
        "copies",
    )


def _sort_groups(window_size: int, batches: Batches) -> Batches:
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for rows in blocks(sizes, _SORT_BLOCK_BYTES):
            segments = pa.RecordBatch.from_struct_array(
                batch["segments"][rows].flatten()
            )
            data, offsets = get_string_buffers(segments["bytes"])
            starts = offsets[:-1]
            window_counts = segments["windows"].to_numpy()
            is_unique = np.zeros(len(data) + 1, bool)
            is_unique[concat_ranges(starts, window_counts)] = True
            sorted_starts = suffix_arrays(data, sizes[rows])
            is_unique[
                _find_adjacent_duplicates(
                    data, sorted_starts[is_unique[sorted_starts]], window_size
                )
            ] = False
            is_duplicate = pc.greater(segments["copies"], 1).to_numpy(
                zero_copy_only=False
            )
            is_unique[
                concat_ranges(starts[is_duplicate], window_counts[is_duplicate])
            ] = False

            boundaries = np.union1d(np.flatnonzero(np.diff(is_unique)) + 1, offsets)
            runs = np.flatnonzero(is_unique[boundaries])
            segment_indices = offsets.searchsorted(boundaries[runs], "right") - 1
            run_starts = (
                segments["first"].to_numpy()[segment_indices]
                + boundaries[runs]
                - starts[segment_indices]
            )
            yield (
                segments.select(_DOCUMENT_KEYS)
                .take(segment_indices)
                .append_column("first", pa.array(run_starts, pa.int32()))
                .append_column(
                    "windows",
                    pa.array(boundaries[runs + 1] - boundaries[runs], pa.int32()),
                )
            )


def _find_adjacent_duplicates(
    data: np.ndarray, sorted_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the start offsets of windows that equal an adjacent window in sorted order."""
    windows = np.ndarray(
        len(data) - window_size + 1, f"S{window_size}", data, strides=1
    )
    candidates = np.flatnonzero(np.diff(data[sorted_starts + window_size - 1]) == 0)
    chunks = np.array_split(
        candidates, len(candidates) * window_size // _COMPARE_BLOCK_BYTES + 1
    )
    matches = np.concatenate(
        [
            idx[windows[sorted_starts[idx]] == windows[sorted_starts[idx + 1]]]
            for idx in chunks
        ]
    )
    return np.concatenate([sorted_starts[matches], sorted_starts[matches + 1]])


def _covered_spans(window_size: int, runs: Column) -> Column:
    """Return the maximal spans covered by repeated windows, given sorted runs of unique ones."""

    def get_preceding_gap(run: Column, index: Column) -> Column:
        previous = get(runs, index - 1)
        start = coalesce(previous["first"] + previous["windows"], lit(0))
        span = struct(
            start.alias("start"), (run["first"] + window_size - 1).alias("end")
        )
        return when(run["first"] > start, span)

    def merge_spans(spans: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            left = get(spans, index)
            right = get(spans, index + 1)
            return coalesce(left["end"] < right["start"], lit(True))

        first_spans = F.filter(spans, lambda _, index: has_gap_after(index - 1))
        last_spans = F.filter(spans, lambda _, index: has_gap_after(index))
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    return let(array_compact(transform(runs, get_preceding_gap)), merge_spans)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    parts = zip_with(
        starts, ends, lambda start, end: substring(data, start + 1, end - start)
    )
    return array_join(parts.cast("array<string>"), "").cast("binary")
