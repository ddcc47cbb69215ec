"""Bloom filter prefiltering, to select a few wide rows without shuffling the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from menagerie.operators.frames import get_unused_column_name

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 19


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``lookup`` and non-matches.

    Uses a blocked Bloom filter of bounded size. The false positive rate grows with the number of
    keys, so an exact join must follow.
    """
    dtypes = dict(lookup.dtypes)
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in keys))
    one = lit(1).cast("long")
    first_bit, second_bit = (
        call_function("shiftleft", one, _extract_bits(key_hash, shift, 64))
        for shift in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)
    word_index = _extract_bits(key_hash, 12, BLOOM_FILTER_WORDS)

    word_col = get_unused_column_name(df, "sieve_word")
    bits_col = get_unused_column_name(df, "sieve_bits")
    bloom_filter = broadcast(
        lookup.groupBy(word_index.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    )
    might_contain = (word_index == col(word_col)) & (
        col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def selective_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter wide rows, then inner join a materialized ``lookup`` that matches few of them."""
    return split_by_bloom_filter(df, lookup, keys)[0].join(
        lookup.hint("merge"), list(keys)
    )


def _extract_bits(key_hash: Column, shift: int, modulus: int) -> Column:
    return shiftrightunsigned(key_hash, shift).bitwiseAND(modulus - 1).cast("int")
