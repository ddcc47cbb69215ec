"""Queries that replay the full snapshot in batches, restarting the streaming jobs in between."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from menagerie.jobs.transform import refresh_marts
from menagerie.operators.frames import repartition_small_scan, union_tagged
from menagerie.plans.discovery import DEPENDENCIES
from menagerie.plans.marts import AGGREGATE
from menagerie.plans.staging import CREATURE_ATTRIBUTES, STAT_COLUMNS
from menagerie.queries.snapshot import (
    appended_rows,
    derived_marts,
    empty_warehouse,
    lake_lines,
    responses,
    scratch_warehouse,
)
from menagerie.sources.inputs import read_input, read_ledger
from menagerie.streaming import crawl, ingest, marts
from menagerie.streaming.replay import LakeFeed, TableFeed, replay


def stream_validate_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the response stream and return daily landed and quarantined counts per entity."""
    warehouse = empty_warehouse(spark)
    feed = TableFeed(responses(spark, data_dir))
    replay([feed], lambda: ingest.start_validation(warehouse, feed.stream))

    landed = warehouse.lake.read_days(date.min, date.max)
    rejected = ingest.response_quarantine(warehouse).read()
    rejected = rejected.withColumn("lake_day", col("fetched_at").cast("date"))
    return (
        landed.unionByName(rejected, allowMissingColumns=True)
        .groupBy("entity", "lake_day")
        .agg(
            count("line_text").alias("landed"),
            coalesce(F.sum(octet_length("line_text")), lit(0)).alias("landed_bytes"),
            count("verdict").alias("quarantined"),
        )
    )


def stream_lake_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lake files as they arrive and return the rows appended to the ledgers."""
    warehouse = scratch_warehouse(spark, data_dir)
    feed = LakeFeed(lake_lines(spark, data_dir), warehouse.lake)
    replay([feed], lambda: ingest.start_loading(warehouse))
    return appended_rows(warehouse)


def stream_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream upserts into the creature dimension and fact table, and return the two joined."""
    warehouse = empty_warehouse(spark)
    feed = TableFeed(read_ledger(spark, data_dir, "creatures"))
    replay([feed], lambda: marts.start_creature_upserts(warehouse, feed.table))

    fact = warehouse.mart("fact_creature_stats").read().drop("ingested_at")
    joined = warehouse.mart("dim_creature").read().join(fact, "creature_id", "left")
    return joined.select(
        "creature_id", *CREATURE_ATTRIBUTES, *STAT_COLUMNS, "ingested_at"
    )


def stream_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the aggregate mart as creature versions arrive and return the result."""
    warehouse = empty_warehouse(spark)
    feed = TableFeed(read_ledger(spark, data_dir, "creatures"))
    dim_type = derived_marts(spark, data_dir, "dim_type")["dim_type"]
    replay([feed], lambda: marts.start_type_stats(warehouse, feed.table, dim_type))
    return warehouse.mart(AGGREGATE).read()


def stream_lake_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lake files through the ledgers into the marts and return both bridge tables."""
    warehouse = scratch_warehouse(spark, data_dir)
    refresh_marts(warehouse)
    feed = LakeFeed(lake_lines(spark, data_dir), warehouse.lake)
    replay([feed], lambda: marts.start_lake_to_marts(warehouse))

    bridges = {
        kind: warehouse.mart(f"bridge_creature_{kind}")
        .read()
        .select("creature_id", f"{kind}_name", f"{kind}_slot")
        .toDF("creature_id", "link_name", "link_slot")
        for kind in ("type", "ability")
    }
    links = union_tagged(bridges, "link_kind").filter(col("creature_id").isNotNull())
    return links.select("creature_id", "link_kind", "link_name", "link_slot")


def stream_dependency_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each unknown type and ability on first reference and return the request queue."""
    warehouse = empty_warehouse(spark)
    feed = TableFeed(repartition_small_scan(read_ledger(spark, data_dir, "creatures")))
    ledgers = {entity: read_ledger(spark, data_dir, entity) for entity in DEPENDENCIES}
    replay([feed], lambda: ingest.start_discovery(warehouse, feed.stream, ledgers))
    return ingest.request_queue(warehouse).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly crawl metrics for failed responses and successful but empty ones."""
    warehouse = empty_warehouse(spark)
    feed = TableFeed(read_input(spark, data_dir, "api_responses"))
    replay([feed], lambda: crawl.start_fetch_health(warehouse, feed.stream))
    return crawl.fetch_health(warehouse).read()


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming requests into retry bursts per URL to detect fetches that never succeeded."""
    warehouse = empty_warehouse(spark)
    feed = TableFeed(read_input(spark, data_dir, "api_responses").drop("body"))
    replay([feed], lambda: crawl.start_retry_bursts(warehouse, feed.stream))
    return crawl.retry_bursts(warehouse).read()


def stream_listing_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join new creature listings to responses to identify fetch lags of over an hour."""
    warehouse = empty_warehouse(spark)
    ledger = read_ledger(spark, data_dir, "creatures")
    listing_feed = TableFeed(read_input(spark, data_dir, "api_listing"))
    fetch_feed = TableFeed(read_input(spark, data_dir, "api_responses").drop("body"))
    replay(
        [listing_feed, fetch_feed],
        lambda: crawl.start_fetch_lags(
            warehouse, listing_feed.stream, fetch_feed.stream, ledger
        ),
    )
    return crawl.fetch_lags(warehouse).read()
