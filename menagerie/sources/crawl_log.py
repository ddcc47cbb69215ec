"""Crawler log of the API: the creature listing and the HTTP responses."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from menagerie.functions.links import extract_link_id
from menagerie.functions.times import is_between, timestamp_literal
from menagerie.operators.versions import earliest_per_key, earliest_wide_per_key
from menagerie.sources.inputs import read_input
from menagerie.sources.parquet import SORTABLE_BYTES, is_small_scan

HTTP_OK = 200


def is_successful() -> Column:
    """Check for HTTP 200, regardless of the response body. Timeouts have a null status."""
    return col("http_status").eqNullSafe(HTTP_OK)


def with_link_id(df: DataFrame) -> DataFrame:
    """Add an ``id`` column parsed from ``url``, dropping rows whose URL has no id."""
    return df.withColumn("id", extract_link_id(col("url"))).filter(
        col("id").isNotNull()
    )


@dataclass(frozen=True)
class CrawlLog:
    """Creature listing entries (url, listed_at) and responses (one row per request)."""

    listing: DataFrame
    responses: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> CrawlLog:
        """Read the log from the ``api_listing`` and ``api_responses`` tables in ``data_dir``."""
        return cls(
            *(read_input(spark, data_dir, n) for n in ("api_listing", "api_responses"))
        )

    def as_seen(self, as_of: datetime, since: datetime | None = None) -> CrawlLog:
        """Return the entries logged before ``as_of``, excluding responses older than ``since``."""
        responses = self.responses.filter(is_between("fetched_at", None, as_of))
        if since:
            responses = responses.filter(col("fetched_at") >= timestamp_literal(since))
        return CrawlLog(
            self.listing.filter(is_between("listed_at", None, as_of)), responses
        )

    def first_answers(
        self,
        entities: Sequence[str],
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the earliest successful response per (entity, id) for the given entities.

        ``key_filter`` filters a DataFrame by (entity, id). For large logs it is applied without
        the response bodies, which keeps them out of its joins.
        """
        successes = self.responses.filter(
            is_successful() & col("entity").isin(*entities)
        )
        keys = ["entity", "id"]
        order_by = ["fetched_at", "response_id"]
        if is_small_scan(successes, SORTABLE_BYTES):
            return key_filter(earliest_per_key(with_link_id(successes), keys, order_by))
        return earliest_wide_per_key(
            with_link_id(successes), keys, order_by, key_filter
        )
