"""Content-defined chunking that places identical windows in segments with the same key.

A window's *anchor* is its minimizer: the leftmost quarter-length substring with the lowest hash.
It depends only on the window's bytes, so identical windows have the same anchor at the same offset.
A *segment* is a run of consecutive windows that share an anchor, keyed by the anchor's hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from menagerie.llm.batches import Batches, blocks, get_string_buffers

SEGMENT_SCHEMA = "key long, digest long, doc_id long, edition int, first int, windows int, anchor int"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Hash in tiles small enough to fit in the CPU cache.
_TILE_SIZE = 1 << 15


def cut_at_anchors(window_size: int, batches: Batches) -> Batches:
    """Split documents (doc_id, edition, text) into segments matching ``SEGMENT_SCHEMA``.

    ``first`` is the segment's byte offset in the text, ``windows`` is its window count, and
    ``anchor`` is the anchor's byte offset within the segment.
    """
    for batch in batches:
        for row_slice in blocks(pc.binary_length(batch["text"]).to_numpy()):
            block = batch[row_slice]
            data, offsets = get_string_buffers(block["text"])
            if len(data) >= window_size:
                yield _build_segments(block, data, offsets, window_size)


def _build_segments(
    block: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, window_size: int
) -> pa.RecordBatch:
    anchor_size = max(window_size // 4, 1)
    num_windows = len(data) - window_size + 1
    anchors = np.concatenate(
        [
            pos
            + _find_minimizers(
                data[pos : pos + _TILE_SIZE + window_size - 1], anchor_size, window_size
            )
            for pos in range(0, num_windows, _TILE_SIZE)
        ]
    )
    is_boundary = np.ones(num_windows + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[np.clip([offsets, offsets - window_size + 1], 0, num_windows)] = True
    boundaries = np.flatnonzero(is_boundary)
    doc_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + window_size <= offsets[doc_indices + 1]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    doc_indices = doc_indices[in_bounds]

    def hash_ranges(range_starts: np.ndarray, range_ends: np.ndarray) -> np.ndarray:
        buffer = memoryview(data)
        chunks = (
            buffer[start:end]
            for start, end in zip(range_starts.tolist(), range_ends.tolist())
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64).view(
            np.int64
        )

    return pa.record_batch(
        {
            "key": hash_ranges(anchors[starts], anchors[starts] + anchor_size),
            "digest": hash_ranges(starts, ends + window_size - 1),
            "doc_id": block["doc_id"].take(doc_indices),
            "edition": block["edition"].take(doc_indices),
            "first": (starts - offsets[doc_indices]).astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
            "anchor": (anchors[starts] - starts).astype(np.int32),
        }
    )


def _find_minimizers(
    data: np.ndarray, anchor_size: int, window_size: int
) -> np.ndarray:
    """Return each window's anchor position, computing hashes and sliding minima by doubling."""
    hashes = data.astype(np.uint32)
    for level, stride in enumerate(_doubling_strides(anchor_size), 1):
        hashes = (
            hashes[:-stride] * np.uint32(pow(_HASH_MULTIPLIER, 2**level, 2**32))
            + hashes[stride:]
        )
    hashes *= np.uint32(_HASH_MULTIPLIER >> 32)
    sort_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    for stride in _doubling_strides(window_size - anchor_size + 1):
        sort_keys = np.minimum(sort_keys[:-stride], sort_keys[stride:])
    return (sort_keys & (1 << 31) - 1).astype(np.int32)


def _doubling_strides(length: int) -> list[int]:
    """Return the strides that grow a span from 1 to ``length``, at most doubling it per step."""
    return [
        min(2**level, length - 2**level) for level in range((length - 1).bit_length())
    ]
