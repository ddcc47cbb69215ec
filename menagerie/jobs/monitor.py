"""Monitor: detect silent failures and write the results to the audit layer."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from menagerie.plans import monitors
from menagerie.shapes import ENTITIES
from menagerie.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FRESHNESS_TABLE = "source_freshness"


def monitor(warehouse: Warehouse, checked_at: datetime) -> list[str]:
    """Record ledger freshness and daily volumes, and return alert messages.

    A ledger alerts if its freshness status is ``error`` or its volume is low on the last load day.
    """
    alerts = check_freshness(warehouse, checked_at)
    table = warehouse.audit("daily_volumes")
    table.overwrite(
        monitors.volume_anomalies(monitors.daily_volumes(warehouse.read_ledgers()))
    )
    volumes = table.read()
    is_last_day = col("load_day") == volumes.agg(F.max("load_day")).scalar()
    for row in volumes.filter(is_last_day & col("is_anomaly")).collect():
        expected_rows = round(row.moving_avg)
        message = f"{row.entity}: {row.row_count} rows on {row.load_day}, usually {expected_rows}"
        logger.warning("monitor: %s", message)
        alerts.append(message)
    return sorted(alerts)


def check_freshness(warehouse: Warehouse, checked_at: datetime) -> list[str]:
    """Record freshness, log stale ledgers, and return alerts for those with ``error`` status."""

    def read_latest_load(entity: str) -> DataFrame:
        ledger = warehouse.ledger(entity)
        last_loaded_at = ledger.last_load_time()
        return ledger.read(
            after=last_loaded_at and last_loaded_at - timedelta.resolution
        )

    freshness = monitors.freshness(
        {entity: read_latest_load(entity) for entity in ENTITIES}, checked_at
    )
    alerts = []
    for row in warehouse.audit(FRESHNESS_TABLE).overwrite_and_collect(freshness):
        message = f"{row.entity}: last load {row.last_loaded_at or 'never'}"
        if row.status != "pass":
            logger.warning("monitor: %s", message)
        if row.status == "error":
            alerts.append(message)
    return alerts
