"""Streaming crawl monitors. No watermark is set, so late-arriving rows are always included."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    translate,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from menagerie.functions.times import (
    is_between,
    seconds_between,
    timestamp_literal,
    time_bucket,
)
from menagerie.operators.timelines import first_event_within, merge_intervals
from menagerie.plans.discovery import known_ids
from menagerie.sources.crawl_log import is_successful, with_link_id
from menagerie.sources.scratch import materialize
from menagerie.sources.table import Table
from menagerie.sources.warehouse import Warehouse
from menagerie.streaming.runner import start_stream

# The crawler tries a URL up to five times, at most one timeout plus the maximum backoff apart.
MAX_TRIES = 5
RETRY_GAP_SECONDS = 20
FETCH_DEADLINE_SECONDS = 3600

# Response bodies treated as empty after removing whitespace.
EMPTY_BODIES = ("", "{}", "[]", "null")


def fetch_health(warehouse: Warehouse) -> Table:
    """Return the table of hourly total, failed and empty responses and error rate per entity."""
    return warehouse.audit(
        "fetch_health",
        "entity string, window_start timestamp_ntz, responses bigint, failed bigint, "
        "silent_empty bigint, bad_share double",
    )


def retry_bursts(warehouse: Warehouse) -> Table:
    """Return the table of retry bursts per URL, flagging those that exhausted their retries."""
    return warehouse.audit(
        "retry_bursts",
        "entity string, url string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "attempts bigint, succeeded boolean, exhausted boolean",
    )


def fetch_lags(warehouse: Warehouse) -> Table:
    """Return the table of new creature listings and their first response within an hour, if any."""
    return warehouse.audit(
        "fetch_lags",
        "creature_id bigint, listed_at timestamp_ntz, response_id bigint, lag_seconds bigint",
    )


def start_fetch_health(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts hourly response metrics into ``fetch_health``."""
    hourly_metrics = (
        responses.groupBy(
            "entity", window("fetched_at", "1 hour")["start"].alias("window_start")
        )
        .agg(
            count("*").alias("responses"),
            count_if(~is_successful()).alias("failed"),
            count_if(is_successful() & _is_empty_body(col("body"))).alias(
                "silent_empty"
            ),
        )
        .withColumn(
            "bad_share", (col("failed") + col("silent_empty")) / col("responses")
        )
    )

    def process_batch(batch: DataFrame, _batch_name: str) -> None:
        fetch_health(warehouse).upsert(batch, ["entity", "window_start"])

    tables = [fetch_health(warehouse)]
    return start_stream(
        warehouse, "fetch_health", hourly_metrics, process_batch, interval, tables
    )


def start_retry_bursts(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that sessionizes request attempts into ``retry_bursts``.

    Spark's session windows either drop late rows or re-emit every session in each batch, so the
    output table holds the state. Each batch is merged only with the stored bursts it can affect.
    """
    table = retry_bursts(warehouse)
    keys = ["entity", "url"]
    aggregates = [
        F.sum("attempts").alias("attempts"),
        bool_or("succeeded").alias("succeeded"),
    ]
    is_exhausted = ~col("succeeded") & (col("attempts") >= MAX_TRIES)
    gap = timedelta(seconds=RETRY_GAP_SECONDS)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        min_ts, max_ts = batch.agg(F.min("started_at"), F.max("ended_at")).first()
        if min_ts is None or table.note("batch") == batch_name:
            return
        lower_bound = timestamp_literal(min_ts - gap)
        upper_bound = timestamp_literal(max_ts + gap)
        affected = (
            table.read()
            .filter(
                (col("ended_at") >= lower_bound) & (col("started_at") <= upper_bound)
            )
            .join(batch.select(keys).distinct(), keys, "left_semi")
            .drop("exhausted")
        )
        bursts = merge_intervals(
            affected.unionByName(batch), keys, RETRY_GAP_SECONDS, aggregates
        )
        bursts = bursts.withColumn("exhausted", is_exhausted)
        table.upsert(bursts, [*keys, "started_at"], affected, {"batch": batch_name})

    attempts = responses.select(
        *keys,
        col("fetched_at").alias("started_at"),
        col("fetched_at").alias("ended_at"),
        lit(1).alias("attempts"),
        is_successful().alias("succeeded"),
    )
    return start_stream(
        warehouse, "retry_bursts", attempts, process_batch, interval, [table]
    )


def start_fetch_lags(
    warehouse: Warehouse,
    listings: DataFrame,
    responses: DataFrame,
    ledger: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``fetch_lags`` for listed creatures missing from ``ledger``.

    A stream-stream join would pair each listing with every response in the following hour.
    Instead, both sides are persisted and each batch rematches only the listings it can affect.
    """
    state = warehouse.state(
        "listings_and_fetches", "id bigint, at timestamp_ntz, event_id bigint"
    )
    existing_ids = materialize(known_ids(ledger))
    margin = timedelta(seconds=2 * FETCH_DEADLINE_SECONDS)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        min_ts, max_ts = batch.agg(F.min("at"), F.max("at")).first()
        if min_ts is None:
            return
        if state.note("batch") != batch_name:
            deduplicated = batch.groupBy("id", "at", isnull("event_id")).agg(
                F.min("event_id").alias("event_id")
            )
            new_events = deduplicated.select(batch.columns).join(
                existing_ids, "id", "left_anti"
            )
            state.append(new_events, {"batch": batch_name})
        # Literal bounds let the scan skip files outside the time range.
        recent = state.read().filter(is_between("at", min_ts - margin, max_ts + margin))
        matches = first_event_within(
            _get_affected_events(recent, batch), "id", FETCH_DEADLINE_SECONDS
        )
        fetch_lags(warehouse).upsert(
            _to_fetch_lags(matches), ["creature_id", "listed_at"]
        )

    successes = responses.filter(is_successful() & (col("entity") == "creatures"))
    fetched = with_link_id(successes).selectExpr(
        "id", "fetched_at AS at", "response_id AS event_id"
    )
    listed = with_link_id(listings).selectExpr(
        "id", "listed_at AS at", "NULL AS event_id"
    )
    events = fetched.unionByName(listed)
    tables = [state, fetch_lags(warehouse)]
    return start_stream(
        warehouse, "fetch_lags", events, process_batch, interval, tables
    )


def _get_affected_events(events: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the listings a batch may affect and all their candidate responses.

    Affected listings fall in a batch row's hourly bucket or the previous one, and their responses
    up to an hour later. Including the hour in the join key also reduces skew from hot IDs.
    """
    hour = time_bucket(col("at"), FETCH_DEADLINE_SECONDS)
    buckets = (
        batch.withColumn("shift", explode(lit([-1, 0, 1])))
        .groupBy("id", (hour + col("shift")).alias("hour"))
        .agg((F.min("shift") <= 0).alias("may_change"))
    )
    candidates = events.withColumn("hour", hour).join(buckets, ["id", "hour"])
    return candidates.filter(col("may_change") | col("event_id").isNotNull())


def _to_fetch_lags(matches: DataFrame) -> DataFrame:
    lag = seconds_between(col("at"), col("event.at"))
    return matches.select(
        col("id").alias("creature_id"),
        col("at").alias("listed_at"),
        col("event.event_id").alias("response_id"),
        floor(lag).cast("bigint").alias("lag_seconds"),
    )


def _is_empty_body(body: Column) -> Column:
    # Short-circuit on longer bodies to avoid copying every document just to remove whitespace.
    is_short = ~body.rlike(r"^(?:[ \t\r\n]*+[^ \t\r\n]){5}")
    return body.isNull() | (
        is_short & translate(body, " \t\r\n", "").isin(*EMPTY_BODIES)
    )
