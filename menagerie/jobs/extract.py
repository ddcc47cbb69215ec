"""Extract: write the documents of new creatures and their dependencies to the lake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from menagerie.plans import discovery
from menagerie.plans.responses import is_valid
from menagerie.session import run_concurrently
from menagerie.sources.crawl_log import CrawlLog
from menagerie.sources.scratch import materialize
from menagerie.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REJECTED_RESPONSES_TABLE = "rejected_answers"
MISSING_DEPENDENCIES_TABLE = "missing_dependencies"


def extract(
    warehouse: Warehouse, crawl: CrawlLog, run_label: str | None = None
) -> DataFrame:
    """Write valid responses to the lake, record rejected ones, and return the written documents.

    New documents are identified against the ledgers only. Rerunning before a load writes the
    same documents again, and staging deduplicates them.
    """
    candidates = materialize(
        discovery.candidate_responses(crawl, warehouse.read_ledgers())
    )
    responses = discovery.required_responses(candidates)
    accepted = responses.filter(is_valid()).select("entity", "id", "fetched_at", "body")
    rejected = responses.filter(~is_valid())
    file_count, rejected_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.lake.append(accepted, label=run_label),
        lambda: warehouse.audit(REJECTED_RESPONSES_TABLE).upsert(
            rejected, ["response_id"]
        ),
    )
    logger.info(
        "extract: wrote %d files, rejected %d answers", file_count, rejected_count
    )
    return accepted


def repair_dependencies(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Write fetched missing dependencies to the lake, record the rest, and return all gaps.

    Extraction only follows links from new creatures, so it never retries a type or an
    ability whose fetch failed.
    """
    gaps = materialize(discovery.dependency_gaps(responses, warehouse.read_ledgers()))
    has_response = col("response_id").isNotNull()
    to_fetch = gaps.filter(~has_response).drop("response_id", "fetched_at", "body")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.lake.append(gaps.filter(has_response)),
        lambda: warehouse.audit(MISSING_DEPENDENCIES_TABLE).overwrite(to_fetch),
    )
    return gaps
