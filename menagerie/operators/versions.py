"""Deduplication operators for tables that hold many versions of each key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, monotonically_increasing_id, struct

AggregateFunction = Callable[[Column], Column]


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key; null keys form one group.

    Uses an aggregate rather than a window, so each task emits one row per key however
    many versions a key has. This also works on streaming DataFrames.
    """
    return _extreme_per_key(rows, keys, order_by, F.max)


def latest_wide_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like ``latest_per_key``, for stored rows whose last ``order_by`` column is too wide to sort.

    Finds each key's greatest values of the narrow columns, then streams the rows through a hash
    join against them. Only rows that tie on those values are buffered and compared in full.
    """
    top_values = _top_order_values(rows, keys, order_by[:-1], F.max)
    return _select_top_rows(top_values, rows, keys, order_by, F.max)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values per key; see ``latest_per_key``."""
    return _extreme_per_key(rows, keys, order_by, F.min)


def earliest_wide_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Like ``earliest_per_key``, for stored rows whose other columns are too wide to sort.

    ``key_filter`` filters a DataFrame by its keys. It is applied before the wide columns are read.
    """
    top_values = key_filter(_top_order_values(rows, keys, order_by, F.min))
    return _select_top_rows(top_values, rows, keys, order_by, F.min)


def top_per_key_with_ties(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    digest_col: str,
    agg_fn: AggregateFunction = F.max,
) -> DataFrame:
    """Like ``latest_per_key``, adding ``is_tied``: whether tied top rows differ in ``digest_col``.

    ``digest_col`` must be an integer column. Pass ``F.min`` as ``agg_fn`` for the earliest row.
    """
    other_cols = [
        name for name in rows.columns if name not in (*keys, *order_by, digest_col)
    ]
    top_rows = rows.groupBy(*keys).agg(
        agg_fn(struct(*order_by, digest_col, *other_cols)).alias("_row"),
        agg_fn(struct(*order_by, bitwise_not(digest_col).alias(digest_col))).alias(
            "_mirrored"
        ),
    )
    is_tied = col("_row")[digest_col] != bitwise_not(col("_mirrored")[digest_col])
    return top_rows.select(*keys, "_row.*", is_tied.alias("is_tied")).drop(digest_col)


def _top_order_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: AggregateFunction,
) -> DataFrame:
    """Return each key's top ``order_by`` values, with ``is_tied`` if several rows share them."""
    # The ids only distinguish rows, so their nondeterministic assignment cannot affect the result.
    numbered = rows.select(*keys, *order_by).withColumn(
        "_number", monotonically_increasing_id()
    )
    return top_per_key_with_ties(numbered, keys, order_by, "_number", agg_fn)


def _select_top_rows(
    top_values: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: AggregateFunction,
) -> DataFrame:
    """Return one full row for each result of ``_top_order_values``."""
    # Joining on a struct makes the comparison null-safe.
    join_key = struct(*top_values.drop("is_tied").columns)

    def get_matching_rows(condition: str) -> DataFrame:
        top_keys = (
            top_values.filter(condition)
            .select(join_key.alias("_place"))
            .hint("shuffle_hash")
        )
        return rows.join(top_keys, join_key == col("_place"), "left_semi")

    resolved_ties = _extreme_per_key(
        get_matching_rows("is_tied"), keys, order_by, agg_fn
    )
    return resolved_ties.unionByName(get_matching_rows("NOT is_tied"))


def _extreme_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: AggregateFunction,
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    top_rows = rows.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *other_cols)).alias("_row")
    )
    return top_rows.select(*keys, "_row.*")
