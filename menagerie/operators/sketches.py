"""Sketches for large datasets: Bloom filters and heavy hitters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 1 in 500.
BITS_PER_KEY = 14


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter stored as a DataFrame of (block, words).

    All bits for a key fall in one block of eight 64-bit words. The filter is therefore built with
    an aggregation and probed with a join, and need not fit in a single machine's memory.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column's non-null values, sized by approximate distinct count."""
        keys = df.filter(col(column).isNotNull())
        key_count = keys.agg(approx_count_distinct(column)).first()[0]
        block_count = max(
            1, math.ceil(key_count * BITS_PER_KEY / (64 * WORDS_PER_BLOCK))
        )
        blocks = keys.groupBy(_block_index(column, block_count).alias("block")).agg(
            array(*map(bit_or, _bit_masks(column))).alias("words")
        )
        return cls(blocks, block_count)

    def screen(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add the membership flag ``flag_col``, with rare false positives and no false negatives."""
        is_set = [
            col("words")[word_index].bitwiseAND(mask) != 0
            for word_index, mask in enumerate(_bit_masks(column))
        ]
        probes = df.withColumn("block", _block_index(column, self.block_count))
        return probes.join(self.blocks, "block", "left").select(
            *df.columns, coalesce(least(*is_set), lit(False)).alias(flag_col)
        )


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find the values that occur in at least a ``min_support`` fraction of the non-null rows.

    The first pass builds a Misra-Gries summary with ``2 / min_support`` counters, which has no
    false negatives. The second pass computes exact counts for those candidates only. Returns
    value, row_count and total_rows.
    """
    values = df.select(col(column).alias("value")).filter(col("value").isNotNull())
    candidates = values.stat.freqItems(["value"], min_support / 2).first()[0]
    counts = values.groupBy(
        when(col("value").isin(candidates), col("value")).alias("value")
    ).agg(count("*").alias("row_count"))
    return (
        counts.agg(
            collect_list(struct("value", "row_count")).alias("candidates"),
            F.sum("row_count").alias("total_rows"),
        )
        .select(inline("candidates"), "total_rows")
        .filter(
            col("value").isNotNull()
            & (col("row_count") / col("total_rows") >= min_support)
        )
    )


def _block_index(column: str, block_count: int) -> Column:
    return pmod(xxhash64(column), lit(block_count))


def _bit_masks(column: str) -> list[Column]:
    """Return a single-bit mask per word, each derived from six bits of a second hash."""
    second_hash = xxhash64(lit(1), column)
    return [
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(second_hash, 6 * word_index).bitwiseAND(63).cast("int"),
        )
        for word_index in range(WORDS_PER_BLOCK)
    ]
