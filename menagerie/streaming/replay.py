"""Replay stored tables through a streaming job in waves, for backfills and recovery tests."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from menagerie.session import partitions_for, unsorted_writes
from menagerie.sources.inputs import GrowingTable
from menagerie.sources.lake import Lake
from menagerie.sources.scratch import scratch_folder

WAVES = 3


class TableFeed:
    """Replays a table as a file stream, hash-partitioned into waves regardless of event order."""

    def __init__(self, rows: DataFrame) -> None:
        self._folder = scratch_folder(rows.sparkSession, "feed")
        write_metrics = Observation()
        waves = rows.withColumn("wave", pmod(xxhash64(*rows.columns), lit(WAVES)))
        writer = waves.observe(
            write_metrics, count("*").alias("rows")
        ).write.partitionBy("wave")
        with unsorted_writes(rows.sparkSession):
            writer.parquet((self._folder / "held").uri)

        # A stream's state partition count cannot change later, so set it in a dedicated session.
        session = rows.sparkSession.newSession()
        num_partitions = partitions_for(rows.sparkSession, write_metrics.get["rows"])
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        released_glob = f"{self._folder.pattern}/released/*"
        self.table = GrowingTable(session, released_glob, rows.schema.toDDL())
        self.stream: DataFrame = self.table.stream()

    def release(self, wave: int) -> None:
        """Move one wave's files into the stream's source directory."""
        pending_dir = self._folder / f"held/wave={wave}"
        if pending_dir.exists():
            pending_dir.move_to(self._folder / f"released/{wave}")


class LakeFeed:
    """Restores lake files from a DataFrame of lines, in waves that each span all dates."""

    def __init__(self, lines: DataFrame, lake: Lake) -> None:
        self._lake = lake
        self._lines = lines

    def release(self, wave: int) -> None:
        """Write one wave's files to the lake."""
        in_wave = pmod(xxhash64("source_file"), lit(WAVES)) == wave
        self._lake.restore(self._lines.filter(in_wave))


def replay(
    feeds: Sequence[TableFeed | LakeFeed], start: Callable[[], StreamingQuery]
) -> None:
    """Release each wave, restart the query from its checkpoint, and wait for it to finish."""
    for wave in range(WAVES):
        for feed in feeds:
            feed.release(wave)
        query = start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
