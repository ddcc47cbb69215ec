"""The daily pipeline: extract, load, check freshness, transform, test and report.

Steps do not pass data in memory. Each reads its input from the persisted lake, ledgers
and marts, so a run that failed at any step can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime, timedelta

from menagerie.functions.times import timestamp_literal
from menagerie.jobs.analyze import analyze
from menagerie.jobs.extract import extract
from menagerie.jobs.load import load_by_entity
from menagerie.jobs.monitor import FRESHNESS_TABLE, check_freshness
from menagerie.jobs.transform import DATA_TEST_RESULTS_TABLE, TransformResult, transform
from menagerie.sources.crawl_log import CrawlLog
from menagerie.sources.lake import new_run_label
from menagerie.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_daily(
    warehouse: Warehouse, crawl: CrawlLog, loaded_at: datetime
) -> TransformResult:
    """Run all steps in order. Exceptions abort the run; stale ledgers and failed tests do not."""
    for step in ingest(warehouse, crawl, loaded_at):
        logger.info("run: finished %s", step)
    check_freshness(warehouse, loaded_at)
    result = transform(warehouse, hold_back=False)
    analyze(warehouse)
    return result


def run_backfill(
    warehouse: Warehouse, crawl: CrawlLog, start: datetime, days: int
) -> Iterator[tuple[datetime, TransformResult]]:
    """Backfill a range of days, yielding each run's timestamp and result as it completes.

    Each run reads the listings before its timestamp and the responses since the previous run. Its
    freshness and test results are also upserted by ``run_at`` into the ``*_by_run`` audit tables.
    """
    previous_run_at = None
    for run_at in (start + timedelta(days=offset) for offset in range(days)):
        result = run_daily(
            warehouse, crawl.as_seen(run_at, since=previous_run_at), run_at
        )
        for name in (FRESHNESS_TABLE, DATA_TEST_RESULTS_TABLE):
            audit_df = (
                warehouse.audit(name)
                .read()
                .withColumn("run_at", timestamp_literal(run_at))
            )
            warehouse.audit(f"{name}_by_run").upsert(audit_df, ["run_at"])
        yield run_at, result
        previous_run_at = run_at


def ingest(warehouse: Warehouse, crawl: CrawlLog, loaded_at: datetime) -> Iterator[str]:
    """Ingest the crawl into the ledgers, yielding each step's name once its output is persisted."""
    run_label = new_run_label()
    extract(warehouse, crawl, run_label)
    yield "extract"
    for result in load_by_entity(warehouse, loaded_at, own_label=run_label):
        yield f"load {result.entity}"
