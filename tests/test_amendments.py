"""Tests for load rollback, field promotion and the layers published to the catalog."""

from __future__ import annotations

import pytest

from menagerie.jobs import catalog
from menagerie.jobs.load import load
from menagerie.jobs.transform import refresh_marts
from menagerie.plans.staging import staging_view
from menagerie.shapes import ENTITIES
from tests.builders import day
from tests.comparison import assert_same_rows, collect_as_dicts


def test_catalog_staging_views_match_library_views(spark, warehouse, odd_snapshot):
    warehouse.adopt_ledgers(odd_snapshot)
    catalog.publish(warehouse, ["staging"], "odd_")
    for entity in ENTITIES:
        expected_df = staging_view(entity, warehouse.ledger(entity).read())
        assert_same_rows(
            collect_as_dicts(spark.table(f"ODD_Staging.{entity}")),
            collect_as_dicts(expected_df),
        )
