"""Materialize intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from menagerie.session import settings_applied
from menagerie.sources.location import Location

# Upstream shuffle files are no longer needed once a table has been written.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every machine of a cluster can reach.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="menagerie-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    return Location(spark, shared_folder(spark)).temporary_folder(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    Downstream plans get column pruning and accurate size statistics, so Spark broadcasts the
    table only if it is small and can otherwise apply skew join optimization.
    """
    spark = df.sparkSession
    location = scratch_folder(spark, "table") / "rows"
    df.write.parquet(location.uri)
    return spark.read.schema(df.schema).parquet(location.pattern)


def materialize_and_measure(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of an aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


class WorkingTables(ExitStack):
    """Context manager for the scratch tables of a multi-step job, which are deleted on exit.

    Each step also cleans up its shuffle files, so peak disk usage is that of the largest step
    rather than the sum of all steps. Use ``keep`` for results that must outlive the context.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        self._shared = Location(spark, shared_folder(spark))
        self._removals: dict[DataFrame, ExitStack] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
        cleanup = self.enter_context(ExitStack())
        location = cleanup.enter_context(self._shared.working_folder("step")) / "rows"
        with settings_applied(df.sparkSession, RELEASE_SHUFFLES):
            df.write.parquet(location.uri, compression="zstd")
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(
            location.pattern
        )
        self._removals[materialized_df] = cleanup
        return materialized_df

    def store_and_measure(
        self, df: DataFrame, aggregate: Column
    ) -> tuple[DataFrame, Any]:
        """Store ``df`` and return it with the value of an aggregate observed during the write."""
        observation = Observation()
        materialized_df = self.store(df.observe(observation, aggregate.alias("value")))
        return materialized_df, observation.get["value"]

    def drop(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables before the context exits."""
        for table in tables:
            self._removals.pop(table).close()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a table that outlives the context."""
        with settings_applied(df.sparkSession, RELEASE_SHUFFLES):
            return materialize(df)


@contextmanager
def cached(df: DataFrame, rows_per_task: int | None = None) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed.

    A narrow projection of wide rows leaves many tiny partitions. Set ``rows_per_task`` to
    coalesce them and avoid small files in downstream writes.
    """
    df.persist()
    try:
        row_count = df.count()
        yield df.coalesce(row_count // rows_per_task + 1) if rows_per_task else df
    finally:
        df.unpersist()
