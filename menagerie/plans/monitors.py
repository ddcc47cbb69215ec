"""Monitoring checks that detect silent failures in the ledgers and the data lake."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    floor,
    lead,
    lit,
    max_by,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from menagerie.functions.times import seconds_between, timestamp_literal
from menagerie.operators.frames import union_all, union_tagged
from menagerie.operators.sieve import split_by_bloom_filter
from menagerie.operators.versions import latest_per_key
from menagerie.plans.staging import VERSION_ORDER, filter_non_null_ids
from menagerie.sources.lake import extraction_second, is_blank, is_lake_file


def freshness(
    ledgers: Mapping[str, DataFrame],
    checked_at: datetime,
    warn_after: timedelta = timedelta(hours=24),
    error_after: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Report each ledger's last load, its age and a pass/warn/error status (error if empty)."""
    last_loads = {
        entity: ledger.groupBy("loaded_at")
        .count()
        .agg(
            F.max("loaded_at").alias("last_loaded_at"),
            coalesce(max_by("count", "loaded_at"), lit(0)).alias("last_load_rows"),
        )
        for entity, ledger in ledgers.items()
    }
    age = floor(seconds_between(col("last_loaded_at"), timestamp_literal(checked_at)))
    status = (
        when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return union_tagged(last_loads, "entity").withColumns(
        {"age_seconds": age.cast("bigint"), "status": status}
    )


def daily_volumes(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows loaded per entity and day, from its first load to the last load of any ledger.

    Days without a load are filled in with 0, so an entity has one row per calendar day.
    """
    daily_counts = (
        union_tagged(ledgers, "entity")
        .groupBy("entity", col("loaded_at").cast("date").alias("day"))
        .count()
    )
    next_day = lead("day").over(Window.partitionBy("entity").orderBy("day"))
    gap_end = coalesce(date_sub("next_day", 1), daily_counts.agg(F.max("day")).scalar())
    row_count = when(col("load_day") == col("day"), col("count")).otherwise(0)
    return (
        daily_counts.withColumn("next_day", next_day)
        .withColumn("quiet_until", gap_end)
        .withColumn("load_day", explode(sequence("day", "quiet_until")))
        .select("entity", "load_day", row_count.alias("row_count"))
    )


def volume_anomalies(
    volumes: DataFrame, days: int = 7, threshold: float = 0.5
) -> DataFrame:
    """Flag ``daily_volumes`` rows below ``threshold`` times the preceding days' moving average."""
    window = Window.partitionBy("entity").orderBy("load_day").rowsBetween(-days, -1)
    moving_avg = when(count("*").over(window) == days, avg("row_count").over(window))
    is_low = col("row_count") < col("moving_avg") * threshold
    return volumes.withColumn("moving_avg", moving_avg).withColumn(
        "is_anomaly", is_low.eqNullSafe(True)
    )


def tie_conflicts(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Find ids whose latest load contains conflicting payloads that require a tie-break."""
    versions = filter_non_null_ids(union_tagged(ledgers, "entity"))
    load_keys = ["entity", "id", "loaded_at"]
    # Few ids are duplicated in their latest load, and they can be found without reading payloads.
    latest_loads = latest_per_key(
        versions.groupBy(load_keys).count(), ["entity", "id"], ["loaded_at"]
    )
    tied_loads = latest_loads.filter(col("count") > 1)
    candidates, _ = split_by_bloom_filter(versions, tied_loads, load_keys)
    # Pre-aggregate the candidates to one row per id and load to avoid skew in the join.
    return (
        candidates.groupBy(
            *load_keys, "source_file", sha2("raw_payload", 256).alias("digest")
        )
        .count()
        .groupBy(load_keys)
        .agg(
            F.sum("count").alias("tied_rows"),
            count_distinct("digest").alias("payload_count"),
            count_distinct("source_file").alias("file_count"),
            F.max("source_file").alias("winning_file"),
        )
        .filter(col("payload_count") > 1)
        .join(tied_loads.select(load_keys), load_keys)
    )


def late_file_overwrites(ledger: DataFrame) -> DataFrame:
    """Find ids whose current version was loaded later, but extracted earlier, than another."""
    versions = filter_non_null_ids(ledger).withColumn(
        "extracted", extraction_second(col("source_file"))
    )
    by_id = versions.groupBy("id").agg(
        F.max(struct(*VERSION_ORDER, "extracted")).alias("current"),
        F.max(struct("extracted", *VERSION_ORDER)).alias("freshest"),
    )
    return by_id.select(
        "id",
        col("current.source_file").alias("current_file"),
        col("freshest.source_file").alias("freshest_file"),
        (col("freshest.extracted") - col("current.extracted")).alias("seconds_behind"),
        (col("freshest.raw_payload") != col("current.raw_payload")).alias(
            "payload_differs"
        ),
    ).filter(col("seconds_behind") > 0)


def file_status(lake_lines: DataFrame, ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each file in the lake or a ledger as gone, ignored, waiting, loaded or rewritten.

    The two sides are reconciled with a checksum of summed line hashes, 128 bits in total. It is
    order-independent, sensitive to duplicates and aggregated map-side, so no line is shuffled.
    """
    lake_df = lake_lines.select(
        "source_file",
        when(~is_blank(col("line_text")), col("line_text")).alias("text"),
        lit(1).alias("side"),
    )
    ledger_df = union_all(ledgers.values()).select(
        "source_file", col("raw_payload").alias("text"), lit(-1).alias("side")
    )

    def checksums_match(seed: int) -> Column:
        line_hash = when(col("text").isNotNull(), xxhash64(lit(seed), "text"))
        return F.sum(line_hash.cast("decimal(20, 0)") * col("side")) == 0

    files = (
        lake_df.unionByName(ledger_df)
        .groupBy("source_file")
        .agg(
            (F.max("side") == 1).alias("is_in_lake"),
            count(when(col("side") == 1, col("text"))).alias("lake_rows"),
            count_if(col("side") == -1).alias("ledger_rows"),
            (checksums_match(0) & checksums_match(1)).alias("is_same"),
        )
    )
    status = (
        when(~col("is_in_lake"), "gone")
        .when(~is_lake_file(col("source_file")), "ignored")
        .when(col("ledger_rows") == 0, "waiting")
        .when(col("is_same"), "loaded")
        .otherwise("rewritten")
    )
    return files.select(
        "source_file", status.alias("status"), "lake_rows", "ledger_rows"
    )
