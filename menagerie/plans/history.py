"""History, snapshots and pending changes derived from the append-only ledgers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lead,
    lit,
    size,
    struct,
    trunc,
    when,
)

from menagerie.functions.times import is_between, timestamp_literal
from menagerie.operators.streaks import collapse_streaks, validity_periods
from menagerie.plans import marts, staging
from menagerie.plans.staging import CREATURE_ATTRIBUTES, VERSION_ORDER

# The high-water mark of an empty mart.
HISTORY_START = datetime(1900, 1, 1)


def creature_history(ledger: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period of unchanged creature attributes."""
    per_load = staging.current_versions(
        staging.filter_non_null_ids(ledger), per=["loaded_at"]
    )
    records = staging.creature_records(per_load, lists=())
    return validity_periods(records, "creature_id", "ingested_at", CREATURE_ATTRIBUTES)


def compacted(ledger: DataFrame) -> DataFrame:
    """Remove consecutive duplicate payloads from a ledger, preserving each id's current version."""
    *order_by, payload_col = VERSION_ORDER
    streaks = collapse_streaks(ledger, "id", order_by, payload_col)
    return streaks.select(
        *ledger.columns, col("first.loaded_at").alias("first_loaded_at"), "copies"
    )


def pending_changes(
    dimension: DataFrame, ledger: DataFrame, high_water_mark: datetime | None
) -> DataFrame:
    """Classify each row of the next creature dimension upsert as insert, update or same."""
    high_water_mark = high_water_mark or HISTORY_START
    batch = staging.current_versions(
        ledger.filter(is_between("loaded_at", high_water_mark))
    )
    stored = dimension.select(
        "creature_id", struct(*CREATURE_ATTRIBUTES).alias("stored")
    )
    is_stored = col("stored").isNotNull()
    diff_exprs = (
        when(is_stored & ~col(name).eqNullSafe(col("stored")[name]), name)
        for name in CREATURE_ATTRIBUTES
    )
    changed_cols = array_compact(array(*diff_exprs))
    kind = (
        when(~is_stored, "insert")
        .when(size(changed_cols) > 0, "update")
        .otherwise("same")
    )
    return (
        staging.creature_records(batch, lists=())
        .join(stored, "creature_id", "left")
        .select(
            "creature_id",
            "ingested_at",
            timestamp_literal(high_water_mark).alias("high_water_mark"),
            kind.alias("change_kind"),
            changed_cols.alias("changed_columns"),
        )
    )


def monthly_type_stats(creatures: DataFrame, types: DataFrame) -> DataFrame:
    """Return a month-end snapshot of the aggregate mart for each month with creature loads.

    The ledgers are not replayed per month. Each id's last version of a month is read once and
    is valid until its next one. Versions are aggregated by validity period, then exploded into
    the months of that period.
    """
    months = [row[0] for row in creatures.select(_load_month()).distinct().collect()]
    period_cols = ("month", "replaced_in")
    records = staging.creature_records(
        _month_end_versions(staging.filter_non_null_ids(creatures)),
        ["stats", "types"],
        keep=["month"],
    )
    members = marts.type_members(_with_replacement_month(records, "creature_id"))
    by_period = marts.sum_type_totals(
        marts.type_contributions(members, period_cols), period_cols
    )
    totals = marts.sum_type_totals(
        _explode_snapshot_months(by_period, months), ["snapshot_month"]
    )

    type_versions = staging.type_records(_month_end_versions(types))
    type_versions = type_versions.withColumn("month", _load_month("ingested_at"))
    type_names = _explode_snapshot_months(
        _with_replacement_month(type_versions, "type_id"), months
    )
    return marts.type_averages(type_names, totals, ["snapshot_month"])


def _load_month(timestamp_col: str = "loaded_at") -> Column:
    return trunc(col(timestamp_col).cast("date"), "month")


def _month_end_versions(ledger: DataFrame) -> DataFrame:
    return staging.current_versions(
        ledger.withColumn("month", _load_month()), per=["month"]
    )


def _with_replacement_month(versions: DataFrame, key: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy("month")
    return versions.withColumn("replaced_in", lead("month").over(window))


def _explode_snapshot_months(periods: DataFrame, months: Sequence[date]) -> DataFrame:
    end_month = col("replaced_in")
    covered_months = F.filter(
        lit(months).cast("array<date>"),
        lambda month: (month >= col("month"))
        & (end_month.isNull() | (month < end_month)),
    )
    return periods.withColumn("snapshot_month", explode(covered_months))
