"""Token counting with a compiled transducer, vectorized across all chunks of all texts.

Texts are split into fixed-size chunks, possibly mid-word, so a chunk's entry state is unknown.
Each chunk is instead summarized by a *state map* from every entry state to an exit state and a
count. All entry states converge at the chunk's first reset, so four numbers describe the map: the
start and end of the *head* (the chunk up to that reset), and the count and exit state of the
remainder. Maps compose associatively, so a parallel prefix scan over them gives the number of
tokens before every chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from menagerie.llm.batches import (
    get_string_buffers,
    map_blocks,
    sizes_to_offsets,
    concat_ranges,
)
from menagerie.llm.corpus import drop_null_ids, text_or_empty
from menagerie.llm.transducer import END_SYMBOL, START_STATE, CountingTransducer

CHUNK_SIZE = 128
# A worker clears its compiled arc cache once it exceeds this size, to bound memory usage.
MAX_ARCS = 1_000_000

_HEAD_START, _HEAD_END, _COUNT, _EXIT = range(4)
# Placeholder exit state for a map with no reset, whose head spans its entire range.
_OPEN = -1


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Add ``n_tokens``, exactly matching the ``tokenizers`` library's count, without a shuffle.

    A special token in the text counts as one token, and no special tokens are added. Null and
    empty texts have 0 tokens, and long texts are not truncated. Duplicate rows get the same count,
    and rows with a null ``doc_id`` are dropped. Other columns pass through, except that an existing
    ``n_tokens`` is overwritten. Empty input produces empty output.
    """
    counts = map_blocks(
        partial(count_block, tokenizer_path, chunk_size), text_or_empty(), "long"
    )
    return drop_null_ids(docs).withColumn("n_tokens", counts)


def count_block(tokenizer_path: str, chunk_size: int, texts: pa.Array) -> pa.Array:
    """Return the token count of each text."""
    transducer = _load_transducer(tokenizer_path)
    if len(transducer.arcs) > MAX_ARCS:
        transducer.forget()
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer(
        str(get_string_buffers(texts)[0], "utf-8").encode("utf-32-le"), "<i4"
    )
    symbols = np.insert(code_points, sizes_to_offsets(lengths)[1:], END_SYMBOL)

    n_chunks = lengths // chunk_size + 1
    starts = sizes_to_offsets(lengths + 1)[:-1].repeat(
        n_chunks
    ) + chunk_size * concat_ranges(0, n_chunks)
    maps = _build_state_maps(
        transducer, symbols, starts, np.append(starts[1:], len(symbols))
    )
    maps = np.column_stack([[0, 0, 0, START_STATE], maps])
    cumulative_counts = prefix_scan(
        maps, partial(_compose_state_maps, transducer, symbols)
    )[_COUNT]
    return pa.array(np.diff(cumulative_counts[sizes_to_offsets(n_chunks)]))


def prefix_scan(
    columns: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute an inclusive prefix scan over the columns, in logarithmic depth and linear work."""
    if columns.shape[1] < 2:
        return columns
    scanned = columns.copy()
    scanned[:, 1::2] = prefix_scan(
        combine(columns[:, :-1:2], columns[:, 1::2]), combine
    )
    scanned[:, 2::2] = combine(scanned[:, 1:-1:2], columns[:, 2::2])
    return scanned


def _build_state_maps(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    resets = transducer.resets(symbols)
    first_reset = np.minimum(resets[resets.searchsorted(starts)], ends)
    exit_states, counts = transducer.run(
        symbols, np.full(len(starts), START_STATE), first_reset, ends
    )
    exit_states[first_reset == ends] = _OPEN
    return np.stack([starts, np.minimum(first_reset + 1, ends), counts, exit_states])


def _compose_state_maps(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compose each ``left`` state map with the ``right`` map of the text span that follows it."""
    composed = np.vstack([left[:_HEAD_END], right[_HEAD_END:]])
    has_reset = left[_EXIT] != _OPEN
    left = left[:, has_reset]
    right = right[:, has_reset]
    states, counts = transducer.run(
        symbols, left[_EXIT], right[_HEAD_START], right[_HEAD_END]
    )
    composed[_HEAD_END, has_reset] = left[_HEAD_END]
    composed[_COUNT, has_reset] = left[_COUNT] + counts + right[_COUNT]
    composed[_EXIT, has_reset] = np.where(right[_EXIT] == _OPEN, states, right[_EXIT])
    return composed


@lru_cache(maxsize=1)
def _load_transducer(tokenizer_path: str) -> CountingTransducer:
    return CountingTransducer(tokenizer_path)
