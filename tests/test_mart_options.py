"""Tests for retaining creatures without stats in the fact table."""

from __future__ import annotations

from menagerie.operators.frames import create_local_dataframe
from menagerie.plans import marts, quality
from menagerie.plans.staging import STAT_COLUMNS
from tests.builders import collect_sorted_rows


def test_keep_empty_retains_creatures_without_stats(spark):
    stats_schema = ", ".join(f"{name} bigint" for name in STAT_COLUMNS)
    rows = [(1, *[50] * 6, None), (2, *[None] * 6, None)]
    records_df = create_local_dataframe(
        spark, rows, f"creature_id bigint, {stats_schema}, ingested_at timestamp_ntz"
    )
    assert collect_sorted_rows(
        marts.fact_creature_stats(records_df), "creature_id"
    ) == [(1,)]
    fact_df = marts.fact_creature_stats(records_df, keep_empty=True)
    assert collect_sorted_rows(fact_df, "creature_id", *STAT_COLUMNS) == [
        (1, *[50] * 6),
        (2, *[0] * 6),
    ]
