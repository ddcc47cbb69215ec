"""Warehouse layout: the lake, table layers, reports and stream checkpoints under one root."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from menagerie.shapes import ENTITIES
from menagerie.sources.inputs import input_path
from menagerie.sources.lake import Lake
from menagerie.sources.ledger import Ledger
from menagerie.sources.location import Location
from menagerie.sources.table import Table

LAYERS = ("raw", "staging", "marts", "audit")
TABLE_LAYERS = ("marts", "audit", "state")

STAR_SCHEMA = {
    "dim_creature": (
        "creature_id bigint, creature_name string, height int, weight int, base_experience int, "
        "ingested_at timestamp_ntz"
    ),
    "dim_type": "type_id bigint, type_name string, ingested_at timestamp_ntz",
    "dim_ability": (
        "ability_id bigint, ability_name string, is_main_series boolean, ingested_at timestamp_ntz"
    ),
    "fact_creature_stats": (
        "creature_id bigint, stat_hp bigint, stat_attack bigint, stat_defense bigint, "
        "stat_special_attack bigint, stat_special_defense bigint, stat_speed bigint, "
        "ingested_at timestamp_ntz"
    ),
    "bridge_creature_type": (
        "creature_id bigint, type_name string, type_slot int, is_primary boolean, "
        "ingested_at timestamp_ntz"
    ),
    "bridge_creature_ability": (
        "creature_id bigint, ability_name string, is_hidden boolean, ability_slot int, "
        "ingested_at timestamp_ntz"
    ),
    "agg_type_stats": (
        "type_name string, total_creatures bigint, avg_hp double, avg_attack double, "
        "avg_defense double, avg_speed double"
    ),
}


class Warehouse:
    """Resolves paths and tables under a root. Stateless, so any process can resume a job."""

    def __init__(
        self, spark: SparkSession, root: str, lake_root: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.lake = Lake(
            Location(spark, lake_root) if lake_root else self.root / "lake"
        )
        self.reports = self.root / "reports"
        self.streams = self.root / "streams"

    def create_layers(self) -> None:
        """Create the layer directories and the three ledgers if they do not exist."""
        for layer in LAYERS:
            (self.root / layer).make_folder()
        for entity in ENTITIES:
            self.ledger(entity).create()

    def adopt_ledgers(self, data_dir: str, entities: Iterable[str] = ENTITIES) -> None:
        """Initialize the ledgers from a snapshot, read in place. Missing ledgers count as empty."""
        for entity in entities:
            snapshot_location = Location(
                self.spark, input_path(data_dir, f"raw_{entity}")
            )
            if snapshot_location.exists():
                self.ledger(entity).adopt(snapshot_location)
            elif not Location(self.spark, str(data_dir)).exists():
                raise FileNotFoundError(data_dir)

    def ledger(self, entity: str) -> Ledger:
        """Return an entity's current ledger, which reads as empty if it does not exist yet."""
        return Ledger(self.root / f"raw/{entity}")

    def read_ledgers(self) -> dict[str, DataFrame]:
        """Read the three ledgers, keyed by entity. These are the inputs to all transformations."""
        return {entity: self.ledger(entity).read() for entity in ENTITIES}

    def mart(self, name: str) -> Table:
        """Return a mart table. Star schema tables read as empty until they are built."""
        return Table(self.root / f"marts/{name}", STAR_SCHEMA.get(name))

    def read_marts(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the given marts, keyed by name."""
        return {name: self.mart(name).read() for name in names}

    def audit(self, name: str, schema: str | None = None) -> Table:
        """Return a quarantine, log or monitoring table from the audit layer."""
        return Table(self.root / f"audit/{name}", schema)

    def state(self, name: str, schema: str | None = None) -> Table:
        """Return a table that persists a job's state between runs."""
        return Table(self.root / f"state/{name}", schema)

    def tables(self, layer: str) -> dict[str, Table]:
        """Return the existing tables in one of ``TABLE_LAYERS``, keyed by name."""
        layer_dir = self.root / layer
        tables = {name: Table(layer_dir / name) for name in layer_dir.glob("*")}
        return {name: table for name, table in tables.items() if table.exists()}
