"""Salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from menagerie.session import shuffle_partitions

# Keys with at least this fraction of the rows are salted, so at most 200 are inlined in the plan.
HOT_KEY_SHARE = 0.005
# Lower bound on the target number of rows per salt bucket.
LEAST_PART = 64


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join with a ``lookup`` that may be too large to broadcast.

    A hot key's rows are spread across all partitions, and its lookup row is replicated to each.
    Spark's built-in skew handling cannot split a key produced by a single task, which happens when
    one skewed join follows another. ``df`` is scanned twice, so it should be materialized.
    """
    hot_salt_count = 4 * shuffle_partitions(df.sparkSession)
    hot_keys = df.select(key).dropna().stat.freqItems([key], HOT_KEY_SHARE).first()[0]
    salt_count = when(
        col(key).isin(hot_keys) | col(key).isNull(), hot_salt_count
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), salt_count))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def join_weighted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    how: str = "inner",
    weights: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_salted``, but use precomputed row counts per key to save a scan of ``df``.

    Counts come from ``weight_col`` in ``weights``, a materialized table with one row per key that
    defaults to ``lookup``. The salt bucket size is twice the mean weight of the top N keys, where
    N is four times the shuffle partition count. Only some of those keys can exceed the bucket
    size, which bounds the data collected and broadcast.
    """
    weights = (lookup if weights is None else weights).select(*keys, weight_col)
    sorted_weights = weights.select(weight_col).orderBy(desc(weight_col))
    top_n = 4 * shuffle_partitions(df.sparkSession)
    top_weights = [value for (value,) in sorted_weights.take(top_n)]
    bucket_size = max(2 * sum(top_weights) / top_n, LEAST_PART)
    if max(top_weights, default=0) <= bucket_size:
        return df.join(lookup.hint("merge"), list(keys), how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    hot_salt_count = ceil(col(weight_col) / bucket_size).alias("_salts")
    hot_keys = broadcast(
        weights.filter(col(weight_col) > bucket_size).select(*keys, hot_salt_count)
    )
    salt_count = coalesce("_salts", lit(1))
    salted = add_salt(df, pmod(xxhash64(*df.columns), salt_count))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
