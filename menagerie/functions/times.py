"""Helpers for naive UTC timestamps. None of them depend on the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit

EPOCH = datetime(1970, 1, 1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert to naive UTC, the warehouse's storage format. Naive input is assumed to be UTC."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would use the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(timestamp).isoformat()}'")


def is_between(
    timestamp_col: str, after: datetime | None, before: datetime | None = None
) -> Column:
    """Check whether a timestamp column is strictly between two bounds; None means unbounded."""
    is_after_start = (
        lit(True) if after is None else col(timestamp_col) > timestamp_literal(after)
    )
    is_before_end = (
        lit(True) if before is None else col(timestamp_col) < timestamp_literal(before)
    )
    return is_after_start & is_before_end


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return floor(
        seconds_between(timestamp_literal(EPOCH), timestamp) / bucket_seconds
    ).cast("bigint")
