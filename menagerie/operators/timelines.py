"""Skew-resistant operators on timestamped events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    desc_nulls_first,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from menagerie.functions.times import seconds_between, time_bucket


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int, aggs: Sequence[Column]
) -> DataFrame:
    """Merge each key's intervals (started_at, ended_at) that are at most ``gap_seconds`` apart.

    ``aggs`` must be able to re-aggregate their own output, such as a sum aliased to its input
    column. Intervals that start in the same ``gap_seconds`` bucket always merge, so they are
    pre-aggregated. Each day is then merged independently, and only its first and last intervals
    are merged with those of the key's other days.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *aggs,
    ]

    def merge_partition(
        df: DataFrame, partition_cols: Sequence[str], carried_end: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("started_at")
        previous_end = greatest(
            F.max("ended_at").over(_preceding_rows_window(window)), carried_end
        )
        starts_new_interval = (
            seconds_between(previous_end, col("started_at")) > gap_seconds
        )
        return (
            df.withColumn("_opens", starts_new_interval)
            .withColumn("_number", count_if("_opens").over(window))
            .groupBy(*partition_cols, "_number")
            .agg(*agg_exprs)
        )

    day_keys = ["_key", "_day"]
    buckets = intervals.groupBy(
        struct(*keys).alias("_key"),
        col("started_at").cast("date").alias("_day"),
        time_bucket(col("started_at"), gap_seconds).alias("_slot"),
    ).agg(*agg_exprs)
    prior_days = _preceding_rows_window(Window.partitionBy("_key").orderBy("_day"))
    prior_ends = buckets.groupBy(day_keys).agg(
        F.max(F.max("ended_at")).over(prior_days).alias("_reach")
    )
    daily = merge_partition(buckets.join(prior_ends, day_keys), day_keys, col("_reach"))
    daily = daily.withColumn(
        "_last", F.max("_number").over(Window.partitionBy(day_keys))
    )
    is_boundary = (col("_number") == 0) | (col("_number") == col("_last"))
    # Interior intervals are already fully merged, so each gets its own group.
    grouped = daily.withColumn("_group", when(~is_boundary, col("started_at")))
    merged = merge_partition(grouped, ["_key", "_group"], lit(None))
    return merged.select("_key.*", "*").drop("_key", "_group", "_number")


def first_event_within(df: DataFrame, key: str, tolerance_seconds: int) -> DataFrame:
    """Run a forward as-of join on rows (key, at, event_id); rows with a null id are probes.

    Returns one row (key, at, event) per distinct probe. ``event`` is the key's smallest
    (at, event_id) from the probe time through ``tolerance_seconds`` later, or null.

    To avoid a range join, time is split into buckets of ``tolerance_seconds``. A probe matches
    the next event in its bucket or else the first of the following bucket, so events are also
    replicated to the end of the previous bucket.
    """
    is_event = col("event_id").isNotNull()
    bucket = time_bucket(col("at"), tolerance_seconds)
    position = struct(bucket.alias("slot"), col("at").alias("place"))
    prev_bucket_end = struct((bucket - 1).alias("slot"), lit(None).alias("place"))
    positions = when(is_event, array(position, prev_bucket_end)).otherwise(
        array(position)
    )
    event = when(is_event, struct("at", "event_id"))

    lookahead_window = Window.partitionBy(key, "slot").orderBy(
        desc_nulls_first("place")
    )
    in_tolerance = seconds_between(col("place"), col("next.at")) <= tolerance_seconds
    return (
        df.select(key, event.alias("event"), inline(positions))
        .groupBy(key, "slot", "place")
        .agg(
            F.min("event").alias("first"), bool_or(col("event").isNull()).alias("asks")
        )
        .withColumn("next", F.min("first").over(lookahead_window))
        .filter("asks")
        .select(
            key,
            col("place").alias("at"),
            when(in_tolerance, col("next")).alias("event"),
        )
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
