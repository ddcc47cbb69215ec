"""Queries for document validation, lake files and pending fetches."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from menagerie.functions.times import timestamp_literal
from menagerie.jobs.extract import repair_dependencies
from menagerie.jobs.validate import log_violations, screen_responses
from menagerie.operators.frames import with_checked_document
from menagerie.plans import discovery, monitors
from menagerie.plans import responses as gate
from menagerie.queries.snapshot import (
    empty_warehouse,
    lake_lines,
    responses,
    scratch_warehouse,
)
from menagerie.sources.crawl_log import CrawlLog, is_successful
from menagerie.sources.inputs import read_input, read_ledger, read_ledgers


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected responses to separate tables and return each verdict."""
    accepted, rejected = screen_responses(
        empty_warehouse(spark), responses(spark, data_dir)
    )
    return (
        accepted.read()
        .unionByName(rejected.read())
        .select("response_id", "entity", "verdict")
    )


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return all data contract violations in the fetched documents."""
    return log_violations(empty_warehouse(spark), responses(spark, data_dir)).read()


def lax_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields whose values pass validation only through JSON type coercion."""
    return gate.coerced_value_counts(responses(spark, data_dir))


def typed_creature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted creature documents into typed, nested columns."""
    return gate.typed_creatures(responses(spark, data_dir))


def lake_write_and_read_back(
    spark: SparkSession, data_dir: str, split_at: datetime = datetime(2025, 5, 11, 12)
) -> DataFrame:
    """Append all fetched JSON objects to a lake in three batches, one empty, and read it back."""
    lake = empty_warehouse(spark).lake
    parsed = with_checked_document(
        responses(spark, data_dir).filter(is_successful()), "body"
    )
    documents = parsed.filter(col("document").isNotNull())
    is_before_split = col("fetched_at") < timestamp_literal(split_at)
    for batch_filter in (is_before_split, lit(False), ~is_before_split):
        lake.append(documents.filter(batch_filter))
    return lake.read_days(date.min, date.max).select(
        substring_index("source_file", "/", 4).alias("partition_dir"),
        col("line_text").alias("payload"),
    )


def lake_scan_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 4, 29),
    last_day: date = date(2025, 5, 5),
) -> DataFrame:
    """Return the lake lines in a date range with their source files and an ``is_document`` flag."""
    lake = empty_warehouse(spark).lake
    lake.restore(lake_lines(spark, data_dir))
    lines = with_checked_document(lake.read_days(first_day, last_day), "line_text")
    return lines.withColumn("is_document", col("document").isNotNull()).drop("document")


def lake_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lake files as loaded, pending, ignored, missing or rewritten after loading."""
    return monitors.file_status(
        lake_lines(spark, data_dir), read_ledgers(spark, data_dir)
    )


def new_creature_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed creatures that still need to be fetched."""
    ledger = (
        scratch_warehouse(spark, data_dir, ["creatures"]).ledger("creatures").read()
    )
    new_creatures = discovery.new_creatures(
        read_input(spark, data_dir, "api_listing"), ledger
    )
    return new_creatures.withColumnRenamed("id", "creature_id")


def dependency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown types and abilities referenced by newly fetched creatures."""
    return discovery.dependency_frontier(
        responses(spark, data_dir), read_ledgers(spark, data_dir)
    )


def missing_dependency_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing types and abilities, and return each with its repair response id."""
    missing = repair_dependencies(
        scratch_warehouse(spark, data_dir), responses(spark, data_dir)
    )
    repair_response_id = col("response_id").alias("repair_response_id")
    return missing.select(
        "entity", "id", "creature_count", "waiting_since", repair_response_id
    )


def listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request, response and validation status of each new listed creature."""
    ledger = read_ledger(spark, data_dir, "creatures")
    outcomes = discovery.listing_outcomes(CrawlLog.read(spark, data_dir), ledger)
    return outcomes.withColumnRenamed("id", "creature_id")
