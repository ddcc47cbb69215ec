"""Rollbacks and column backfills: mart changes that incremental upserts cannot make."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from menagerie.functions.times import timestamp_literal
from menagerie.jobs.transform import (
    get_high_water_marks,
    rebuild_aggregate,
    build_mart_records,
)
from menagerie.operators.frames import union_tagged
from menagerie.operators.sieve import split_by_bloom_filter
from menagerie.plans import marts, staging
from menagerie.plans.marts import KEYED_MARTS, Mart
from menagerie.plans.promotions import PROMOTABLE_FIELDS, with_promoted_fields
from menagerie.session import map_concurrently
from menagerie.shapes import ENTITIES
from menagerie.sources.scratch import materialize, materialize_and_measure
from menagerie.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ROLLED_BACK_ROWS_TABLE = "withdrawn_rows"


def rollback_loads(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Roll back one day's loads from the ledgers and restore the versions they superseded.

    Returns the (entity, id) pairs whose current version was rolled back; only their mart rows
    change. Removed rows are kept in the audit layer. Idempotent, so safe to rerun if interrupted.
    """
    rolled_back = {
        entity: warehouse.ledger(entity).withdraw(load_date) for entity in ENTITIES
    }
    audit_df = union_tagged(rolled_back, "entity")
    key_columns = ["entity", "loaded_at"]
    warehouse.audit(ROLLED_BACK_ROWS_TABLE).upsert(
        audit_df, key_columns, audit_df.select(key_columns).distinct()
    )

    def repair_entity(entity: str) -> DataFrame:
        return _repair_marts(warehouse, entity, rolled_back[entity])

    affected_ids = dict(
        zip(ENTITIES, map_concurrently(warehouse.spark, repair_entity, ENTITIES))
    )
    rebuild_aggregate(warehouse)
    logger.info("withdraw: the loads of %s are out of the marts", load_date)
    return union_tagged(affected_ids, "entity")


def promote_fields(
    warehouse: Warehouse, field_names: Iterable[str] = tuple(PROMOTABLE_FIELDS)
) -> None:
    """Promote payload fields to columns of the creature dimension and backfill existing rows.

    Later refreshes preserve the columns. Fields that are already columns are skipped.
    """
    table = warehouse.mart("dim_creature")
    if not (
        field_names := [name for name in field_names if name not in table.columns()]
    ):
        return
    [high_water_mark] = get_high_water_marks(warehouse, ["dim_creature"]).values()
    ledger_df = warehouse.ledger("creatures").versions()
    processed_df = (
        ledger_df.filter(col("loaded_at") <= timestamp_literal(high_water_mark))
        if high_water_mark
        else ledger_df.limit(0)
    )
    promoted_df = with_promoted_fields(
        staging.current_versions(processed_df), field_names
    ).select("id", *field_names)
    table.overwrite(
        table.read().join(promoted_df, expr("creature_id <=> id"), "left").drop("id")
    )


def _repair_marts(
    warehouse: Warehouse, entity: str, rolled_back_df: DataFrame
) -> DataFrame:
    latest_removed_df = materialize(
        rolled_back_df.groupBy("id").agg(F.max("loaded_at").alias("loaded_at"))
    )
    remaining_df, _ = split_by_bloom_filter(
        warehouse.ledger(entity).versions(), latest_removed_df, ["id"]
    )
    affected_df, has_null_id = materialize_and_measure(
        latest_removed_df.toDF("lost_id", "lost_at")
        .join(staging.current_versions(remaining_df), expr("lost_id <=> id"), "left")
        .filter("loaded_at IS NULL OR loaded_at < lost_at"),
        bool_or(col("lost_id").isNull()),
    )
    entity_marts = marts.marts_by_entity(KEYED_MARTS)[entity]
    restored_df = affected_df.filter("loaded_at IS NOT NULL")
    records = materialize(build_mart_records(warehouse, entity_marts, restored_df))
    ids = affected_df.select("lost_id")
    replace_rows = partial(_replace_mart_rows, warehouse, ids, has_null_id, records)
    map_concurrently(warehouse.spark, replace_rows, entity_marts)
    return ids.toDF("id")


def _replace_mart_rows(
    warehouse: Warehouse,
    ids: DataFrame,
    has_null_id: bool,
    records: DataFrame,
    mart: Mart,
) -> None:
    table = warehouse.mart(mart.name)
    replacement_df = mart.build(records)
    if has_null_id:
        # Overwrite the table because an upsert never deletes rows with a null key.
        unaffected_df = table.read().join(
            ids, expr(f"{mart.id_column} <=> lost_id"), "left_anti"
        )
        table.overwrite(unaffected_df.unionByName(replacement_df))
    else:
        table.upsert(replacement_df, [mart.id_column], ids.toDF(mart.id_column))
