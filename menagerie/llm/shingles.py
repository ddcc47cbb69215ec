"""Word shingle sets. Text is split on ASCII whitespace, and only A-Z is lowercased.

A text with fewer words than the shingle width yields one shingle; a text with no words yields none.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array

from menagerie.llm.batches import (
    list_array,
    map_blocks,
    sizes_to_offsets,
    find_run_starts,
    sizes_to_starts,
    struct_array,
)
from menagerie.llm.text_stats import Words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PAIRS_PER_BLOCK = 64


def hash_shingles(text: Column, width: int, keep: Callable[[int], int] = int) -> Column:
    """Return a shingle set's ``size``, ``digest`` and ``keep(size)`` lowest hashes (``tokens``)."""
    schema = "size long, digest binary, tokens array<long>"
    return map_blocks(partial(_hash_shingle_sets, width, keep), text, schema)


def shingle_overlap(left: Column, right: Column, width: int) -> Column:
    """Return exact shingle intersection (``common``) and union (``united``) sizes for two texts."""
    kernel = partial(_count_overlap, width)
    schema = "common long, united long"
    return map_blocks(kernel, array(left, right), schema, 2 * _PAIRS_PER_BLOCK)


def _hash_shingle_sets(
    width: int, keep: Callable[[int], int], texts: pa.Array
) -> pa.StructArray:
    words = Words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    length = len(words.codes) + width * len(texts)
    padded = np.zeros(length + width, np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = word_hashes[
        words.codes
    ]
    hashes = np.zeros(length, np.uint64)
    for offset in range(width):
        hashes = (hashes + padded[offset : offset + length]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32

    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingle_sets = []
    for start, count in zip(
        sizes_to_starts(words.counts + width).tolist(), shingle_counts.tolist()
    ):
        sorted_hashes = np.sort(hashes[start : start + count].view(np.int64))
        shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    prefixes = [tokens[: keep(len(tokens))] for tokens in shingle_sets]
    return struct_array(
        size=np.array(list(map(len, shingle_sets))),
        digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        tokens=list_array(
            np.concatenate(prefixes), sizes_to_offsets(list(map(len, prefixes)))
        ),
    )


def _count_overlap(width: int, pairs: pa.ListArray) -> pa.StructArray:
    @lru_cache(maxsize=4)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))

    texts = pairs.flatten().cast(pa.binary()).to_pylist()
    intersection_sizes, union_sizes = [], []
    for left, right in zip(
        map(get_shingles, texts[::2]), map(get_shingles, texts[1::2])
    ):
        intersection_sizes.append(len(left & right))
        union_sizes.append(len(left) + len(right) - intersection_sizes[-1])
    return struct_array(
        common=np.array(intersection_sizes), united=np.array(union_sizes)
    )
