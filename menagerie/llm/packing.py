"""Sequence packing for training examples, modelled as vector bin packing.

Each sequence has three capacity limits: tokens, segments and loss tokens (the answer tokens, in
instruction data). Sequences are filled using the dot-product heuristic (Panigrahy, Talwar, Uyeda
and Wieder, 2011).
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from menagerie.llm.batches import map_groups
from menagerie.llm.corpus import drop_null_ids, text_or_empty
from menagerie.llm.token_ids import (
    END_ID,
    ID_BYTES,
    count_ids,
    token_id_literal,
    token_ids,
)
from menagerie.sources.scratch import materialize_and_measure

# Approximate number of pieces per packing pool. Each pool leaves one sequence partially filled.
POOL_SIZE = 2048


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"limits must be positive: {self}")


def tokenize_examples(
    docs: DataFrame,
    tokenizer_path: str,
    prompt: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents into examples (doc_id, ids, prompt_tokens), appending ``end_id`` to each.

    For instruction data, ``prompt`` names a column whose tokens are prepended and excluded from the
    loss. A null or empty text contributes only ``end_id``, long texts are not truncated, and
    duplicate rows produce duplicate examples. Rows with a null ``doc_id`` and all other columns are
    dropped. Empty input produces empty output.
    """
    prompt_ids = (
        token_ids(text_or_empty(prompt), tokenizer_path) if prompt else lit(b"")
    )
    tokenized = drop_null_ids(docs).select(
        "doc_id",
        prompt_ids.alias("prompt"),
        token_ids(text_or_empty(), tokenizer_path).alias("answer"),
    )
    return tokenized.select(
        "doc_id",
        concat("prompt", "answer", token_id_literal(end_id)).alias("ids"),
        count_ids("prompt").alias("prompt_tokens"),
    )


def split_into_pieces(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split examples into pieces that each fit in a sequence.

    The output columns are (doc_id, start, length, loss_tokens, doc_tokens, ids). Only examples that
    exceed a limit are split. The last ``loss_tokens`` tokens of a piece contribute to the loss.
    """
    total_tokens = count_ids("ids")
    prompt_tokens = col("prompt_tokens")
    start = col("start")
    max_length = when(
        total_tokens - prompt_tokens <= limits.loss_tokens, limits.tokens
    ).otherwise(min(limits.tokens, limits.loss_tokens))
    length = least(max_length, total_tokens - start)
    starts = sequence(lit(0), total_tokens - 1, max_length.cast("long"))
    return examples.withColumn("start", explode(starts)).select(
        "doc_id",
        "start",
        length.alias("length"),
        greatest(least(length, start + length - prompt_tokens), lit(0)).alias(
            "loss_tokens"
        ),
        total_tokens.alias("doc_tokens"),
        substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
    )


def pack(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, preserving other columns.

    Pieces are bucketed into pools by a hash of (doc_id, start), which avoids skew by source or
    length and makes the result independent of partitioning. Ties are broken by the smallest
    (doc_id, start). Sequence IDs are unique but not consecutive. Each task sorts its pools,
    spilling to disk if needed, and holds one pool in memory at a time.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized, piece_count = materialize_and_measure(pieces, count("*"))
    pool_id = pmod(xxhash64("doc_id", "start"), lit(piece_count // pool_size + 1))
    pooled = materialized.withColumn("sequence_id", shiftleft(pool_id, 32))
    schema = pooled.withColumn("offset", col("sequence_id")).schema
    return map_groups(pooled, "sequence_id", partial(_pack_pool, limits), schema)


def build_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build each sequence's padded ``ids`` and the ``segments`` for attention and loss masks."""
    segment = struct("offset", "length", "loss_tokens", "doc_id", "start").alias(
        "segment"
    )
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(segment, "ids"))).alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return grouped.select(
        "sequence_id",
        rpad(ids, limits.tokens * ID_BYTES, token_id_literal(pad_id)).alias("ids"),
        col("pieces.segment").alias("segments"),
    )


def place_by_dot_product(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return the bin index and first-dimension offset for each item (column of ``demands``).

    Among the items that fit, the current bin takes the one whose demand has the largest dot product
    with the remaining capacity. Each dimension is weighted by how many bins it alone would fill.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("a piece exceeds the limits of a sequence; cut it first")
    weights = demands.sum(axis=1) / capacity.astype(float) ** 3
    weighted_demands = demands * weights[:, None]
    assignments = np.zeros((2, demands.shape[1]), np.int64)
    unassigned = np.ones(demands.shape[1], bool)
    bin_index, remaining = 0, capacity
    for _ in range(len(unassigned)):
        feasible = unassigned & (demands <= remaining[:, None]).all(axis=0)
        if not feasible.any():
            bin_index = bin_index + 1
            remaining = capacity
            feasible = unassigned
        item = np.where(
            feasible, (weighted_demands * remaining[:, None]).sum(axis=0), -1
        ).argmax()
        assignments[:, item] = bin_index, capacity[0] - remaining[0]
        remaining = remaining - demands[:, item]
        unassigned[item] = False
    return assignments


def _pack_pool(limits: SequenceLimits, pool: pa.Table) -> pa.Table:
    """Pack one pool of pieces. On input, ``sequence_id`` holds the pool's first sequence ID."""
    pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    lengths, loss_tokens, base_ids = (
        pool[name].to_numpy() for name in ("length", "loss_tokens", "sequence_id")
    )
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens])
    bins, offsets = place_by_dot_product(demands, np.array(astuple(limits)))
    return (
        pool.drop_columns("sequence_id")
        .append_column("sequence_id", pa.array(base_ids + bins))
        .append_column("offset", pa.array(offsets))
    )
