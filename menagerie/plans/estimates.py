"""Approximate aggregations that use mergeable sketches to minimize shuffle size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
)

from menagerie.operators.frames import union_tagged
from menagerie.operators.sketches import frequent_values
from menagerie.plans.staging import STAT_COLUMNS, distinct_names, has_stats

# 2 ** 14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_ids(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct ids per ledger for each day, each month and ``all``.

    Only daily sketches are built from rows; longer periods are unions of the daily sketches.
    """
    daily_sketches = (
        union_tagged(ledgers, "entity")
        .groupBy("entity", col("loaded_at").cast("date").alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id", HLL_PRECISION).alias("ids"),
        )
    )
    day = col("day").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("entity", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_ids"),
        )
    )


def stat_percentiles(creatures: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of each stat among each type's creature records."""
    members = creatures.filter(has_stats()).select(
        explode(distinct_names("types.type_name")).alias("type_name"), *STAT_COLUMNS
    )
    quantiles = list(PERCENTILES.values())
    per_type = members.groupBy("type_name").agg(
        count("*").alias("creature_count"),
        *(
            percentile_approx(c, quantiles, PERCENTILE_ACCURACY).alias(c)
            for c in STAT_COLUMNS
        ),
    )
    return per_type.unpivot(
        ["type_name", "creature_count"], STAT_COLUMNS, "stat_column", "values"
    ).select(
        "type_name",
        "stat_column",
        "creature_count",
        *(col("values")[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def hot_ids(ledger: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Return the ids in at least ``min_fraction`` of a ledger's rows, ignoring null ids."""
    return frequent_values(ledger, "id", min_fraction).toDF(
        "id", "approx_rows", "total_rows"
    )
