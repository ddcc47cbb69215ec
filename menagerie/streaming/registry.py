"""Registry of streaming jobs by name, each wired to its input sources."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from menagerie.sources.inputs import GrowingTable, growing_input
from menagerie.sources.warehouse import Warehouse
from menagerie.streaming import crawl, ingest, marts


@dataclass(frozen=True)
class StreamInputs:
    """The warehouse, optional input directory and optional trigger interval for a stream."""

    warehouse: Warehouse
    data_dir: str | None = None
    interval: str | None = None

    def growing(self, table: str) -> GrowingTable:
        """Return an append-only input table from ``data_dir``."""
        if self.data_dir is None:
            raise ValueError(f"this stream needs the folder that holds {table}")
        return growing_input(self.warehouse.spark, self.data_dir, table)

    def arriving(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over the files added to an input table's directory."""
        return self.growing(table).stream()

    @property
    def exported_creatures(self) -> GrowingTable | None:
        """The creature ledger in ``data_dir``, if set. Otherwise jobs use the warehouse ledger."""
        return self.growing("raw_creatures") if self.data_dir else None

    def start(
        self, job: Callable[..., StreamingQuery], *inputs: object
    ) -> StreamingQuery:
        """Start a job on the warehouse with the given inputs."""
        return job(self.warehouse, *inputs, interval=self.interval)


STREAMS: dict[str, Callable[[StreamInputs], StreamingQuery]] = {
    "validation": lambda ctx: ctx.start(
        ingest.start_validation, ctx.arriving("api_responses")
    ),
    "loading": lambda ctx: ctx.start(ingest.start_loading),
    "discovery": lambda ctx: ctx.start(
        ingest.start_discovery, ctx.arriving("raw_creatures") if ctx.data_dir else None
    ),
    "lake_to_marts": lambda ctx: ctx.start(marts.start_lake_to_marts),
    "creature_upserts": lambda ctx: ctx.start(
        marts.start_creature_upserts, ctx.exported_creatures
    ),
    "type_stats": lambda ctx: ctx.start(marts.start_type_stats, ctx.exported_creatures),
    "fetch_health": lambda ctx: ctx.start(
        crawl.start_fetch_health, ctx.arriving("api_responses")
    ),
    "retry_bursts": lambda ctx: ctx.start(
        crawl.start_retry_bursts, ctx.arriving("api_responses")
    ),
    "fetch_lags": lambda ctx: ctx.start(
        crawl.start_fetch_lags,
        ctx.arriving("api_listing"),
        ctx.arriving("api_responses"),
        ctx.warehouse.ledger("creatures").read(),
    ),
}
