"""Validate: check a full request log against the declared schemas without writing to the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menagerie.plans.responses import is_valid, validate_responses, violations
from menagerie.session import run_concurrently
from menagerie.sources.scratch import cached
from menagerie.sources.table import Table
from menagerie.sources.warehouse import Warehouse


def screen_responses(warehouse: Warehouse, responses: DataFrame) -> tuple[Table, Table]:
    """Split successful responses into accepted and quarantine tables, leaving bodies unchanged."""
    accepted, rejected = map(
        warehouse.audit, ("accepted_responses", "rejected_responses")
    )
    results = validate_responses(responses).select(
        "response_id", "entity", "url", "verdict", "body"
    )
    with cached(results) as cached_results:
        run_concurrently(
            warehouse.spark,
            lambda: accepted.upsert(cached_results.filter(is_valid()), ["response_id"]),
            lambda: rejected.upsert(
                cached_results.filter(~is_valid()), ["response_id"]
            ),
        )
    return accepted, rejected


def log_violations(warehouse: Warehouse, responses: DataFrame) -> Table:
    """Record each response's rule violations. Revalidating a response creates no duplicates."""
    table = warehouse.audit("violations")
    table.upsert(violations(responses), ["response_id"])
    return table
