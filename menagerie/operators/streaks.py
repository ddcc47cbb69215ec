"""Detect runs of consecutive equal values per key (gaps and islands), even for very large keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from menagerie.session import shuffle_partitions
from menagerie.sources.scratch import materialize


def assign_run_numbers(
    df: DataFrame, key: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``run_no``, which starts at 1 for each key and increments when ``value_col`` changes.

    Keys and values must be non-null, and ``order_cols`` must be unique within a key. Rows are
    range-partitioned into evenly sized chunks and numbered independently; the offsets between
    chunks are then computed from one summary row per key and chunk.
    """
    chunk_count = shuffle_partitions(df.sparkSession)
    chunked = materialize(df).repartitionByRange(chunk_count, key, *order_cols)
    chunked = chunked.withColumn("_chunk", spark_partition_id())
    numbered = materialize(
        _number_runs_in_partition(chunked, [key, "_chunk"], order_cols, value_col)
    )
    return (
        numbered.join(_chunk_offsets(numbered, key, value_col), [key, "_chunk"], "left")
        .withColumn("run_no", col("run_no") + coalesce("_offset", lit(0)))
        .drop("_chunk", "_offset")
    )


def validity_periods(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per change in ``tracked_cols``.

    Adds version_no, valid_from and valid_to. ``df`` must have at most one row per key and time.
    """
    states = df.select(key, time_col, struct(*tracked_cols).alias("state"))
    # Each row is used twice: for its own period, and to derive the previous period's valid_to.
    is_own_period = col("periods_back") == 0
    return (
        assign_run_numbers(states, key, [time_col], "state")
        .withColumn("periods_back", explode(lit([0, 1])))
        .groupBy(
            key, (col("run_no") - col("periods_back")).cast("int").alias("version_no")
        )
        .agg(
            any_value(when(is_own_period, col("state")), True).alias("state"),
            F.min(time_col).alias("valid_from"),
            F.min(when(~is_own_period, col(time_col))).alias("valid_to"),
        )
        .filter(col("version_no") > 0)
        .select(key, "version_no", "state.*", "valid_from", "valid_to")
    )


def collapse_streaks(
    df: DataFrame, key: str, order_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Deduplicate each key's consecutive rows with equal ``text_col``, keeping the last of each run.

    Rows are ordered by (order_cols, text_col). Adds ``first``, a struct of the order columns of
    the run's first row, and ``copies``, the run's row count.

    Rows with the same key and order values form a block, where equal texts are adjacent and can
    simply be grouped. Only a block's boundary texts, its minimum and maximum, can continue a run
    in another block. Runs are therefore detected on their digests, keeping text out of the window.
    """
    payload_cols = [name for name in df.columns if name not in (key, *order_cols)]
    # Wrapping the join keys in structs makes the joins below null-safe.
    join_keys = {
        "owner": struct(key),
        "block": struct(*order_cols),
        "digest": sha2(text_col, 256),
    }
    texts = materialize(
        df.groupBy(*(column.alias(name) for name, column in join_keys.items())).agg(
            *(F.max(name).alias(name) for name in payload_cols),
            count("*").alias("copies"),
        )
    )
    boundaries = assign_run_numbers(
        _block_boundary_texts(texts, text_col), "owner", ["block", "side"], "digest"
    )
    runs = boundaries.groupBy("owner", "run_no", "digest").agg(
        F.min("block").alias("run_start"),
        F.max("block").alias("block"),
        F.sum("copies").alias("run_copies"),
    )
    return (
        texts.join(boundaries.select(*join_keys, "side"), list(join_keys), "left")
        .join(runs, list(join_keys), "left")
        .filter(col("side").isNull() | col("run_no").isNotNull())
        .select(
            "owner.*",
            "block.*",
            *payload_cols,
            coalesce("run_start", "block").alias("first"),
            coalesce("run_copies", "copies").alias("copies"),
        )
    )


def _number_runs_in_partition(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    flagged = df.withColumn(
        "_starts", ~col(value_col).eqNullSafe(lag(value_col).over(window))
    )
    return flagged.withColumn("run_no", count_if("_starts").over(window)).drop(
        "_starts"
    )


def _chunk_offsets(numbered: DataFrame, key: str, value_col: str) -> DataFrame:
    """Count each key's runs that end before each chunk, allowing for runs that span chunks."""
    chunks = numbered.groupBy(key, "_chunk").agg(
        min_by(value_col, "run_no").alias("opening"),
        max_by(value_col, "run_no").alias("closing"),
        F.max("run_no").alias("runs"),
    )
    window = Window.partitionBy(key).orderBy("_chunk")
    continues_run = col("opening").eqNullSafe(lag("closing").over(window))
    return (
        chunks.withColumn("started", col("runs") - continues_run.cast("int"))
        .select(
            key,
            "_chunk",
            (F.sum("started").over(window) - col("runs")).alias("_offset"),
        )
        .filter(col("_offset") > 0)
    )


def _block_boundary_texts(texts: DataFrame, text_col: str) -> DataFrame:
    sort_key = struct(text_col, "digest", "copies")
    boundaries = array(
        F.min(sort_key).dropFields(text_col), F.max(sort_key).dropFields(text_col)
    )
    return (
        texts.groupBy("owner", "block")
        .agg(array_distinct(boundaries).alias("rims"))
        .select("owner", "block", posexplode("rims").alias("side", "rim"))
        .select("owner", "block", "side", "rim.*")
    )
