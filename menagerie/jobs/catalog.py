"""Register the warehouse layers as views in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from menagerie.plans.staging import staging_view
from menagerie.plans.staging_sql import staging_statement
from menagerie.session import map_concurrently
from menagerie.shapes import ENTITIES
from menagerie.sources.warehouse import LAYERS, Warehouse


def create_staging_view(entity: str, ledger_df: DataFrame) -> DataFrame:
    """Create the non-materialized temp view ``staging_ENTITY`` and return its DataFrame."""
    staging_df = staging_view(entity, ledger_df)
    staging_df.createOrReplaceTempView(f"staging_{entity}")
    return staging_df


def publish(
    warehouse: Warehouse, layers: Iterable[str] = LAYERS, prefix: str = ""
) -> None:
    """Create a ``LAYER.TABLE`` catalog view over the current state of each table and staging view.

    With a metastore, the views persist across sessions and other tools can query them. ``prefix``
    is prepended to the database names so that multiple warehouses can share one catalog.
    """
    spark = warehouse.spark
    statements = []
    for layer in layers:
        # Dropping a database deletes its location, so it must not be the layer's data directory.
        location = (warehouse.root / f"_catalog/{layer}").uri.replace("'", r"\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}` LOCATION '{location}'"
        )
        statements += [
            f"CREATE OR REPLACE VIEW `{prefix}{layer}`.`{name}` AS {query}"
            for name, query in _get_layer_views(warehouse, layer).items()
        ]
    map_concurrently(spark, spark.sql, statements)


def _get_layer_views(warehouse: Warehouse, layer: str) -> dict[str, str]:
    if layer not in ("raw", "staging"):
        return {
            name: table.select_statement()
            for name, table in warehouse.tables(layer).items()
        }
    views = {}
    for entity in ENTITIES:
        ledger = warehouse.ledger(entity)
        views[entity] = ledger.select_statement()
        if layer == "staging":
            views[entity] = staging_statement(
                entity, views[entity], ledger.own_labels()
            )
    return views
