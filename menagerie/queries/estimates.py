"""Queries backed by probabilistic sketches and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from menagerie.jobs.upkeep import read_id_filter, store_id_filter
from menagerie.learning import creatures as models
from menagerie.learning.outliers import score_outliers
from menagerie.learning.volumes import detect_volume_anomalies
from menagerie.plans import estimates
from menagerie.plans.monitors import daily_volumes
from menagerie.queries.snapshot import creatures, scratch_warehouse
from menagerie.sources.crawl_log import with_link_id
from menagerie.sources.inputs import read_input, read_ledger, read_ledgers


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ids each ledger received per day, per month and overall."""
    return estimates.distinct_ids(read_ledgers(spark, data_dir))


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each stat per type."""
    return estimates.stat_percentiles(creatures(spark, data_dir, "stats", "types"))


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ledger's hot keys: the most frequently re-extracted creature ids."""
    hot_ids = estimates.hot_ids(read_ledger(spark, data_dir, "creatures"))
    return hot_ids.withColumnRenamed("id", "creature_id")


def approx_known_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a membership filter of the loaded creature ids and check the API listing against it."""
    warehouse = scratch_warehouse(spark, data_dir, ["creatures"])
    store_id_filter(warehouse, "creatures")
    listing = with_link_id(read_input(spark, data_dir, "api_listing"))
    listing_counts = listing.groupBy("id").agg(count("*").alias("listings"))
    flagged_df = read_id_filter(warehouse, "creatures").screen(
        listing_counts, "id", "maybe_known"
    )
    return flagged_df.withColumnRenamed("id", "creature_id")


def approx_similar_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each creature's five approximate nearest neighbors by stats."""
    return models.find_similar_creatures(creatures(spark, data_dir, "stats"))


def impute_base_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each creature's base experience from its stats, including where it is missing."""
    return models.impute_base_experience(
        creatures(spark, data_dir, "stats")
    ).predictions


def predict_primary_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each creature's primary type from its stats, including where it is missing."""
    return models.predict_primary_type(
        creatures(spark, data_dir, "stats", "types")
    ).predictions


def stat_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creatures into eight groups by stat profile."""
    return models.cluster_by_stat_profile(creatures(spark, data_dir, "stats"))


def learned_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ledger's daily row count with its forecast and flag anomalous drops."""
    return detect_volume_anomalies(daily_volumes(read_ledgers(spark, data_dir)))


def payload_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier score and most anomalous value of each valid current creature document."""
    return score_outliers(read_ledger(spark, data_dir, "creatures"))
