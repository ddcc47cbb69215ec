"""Start streaming queries that write to the warehouse through ``foreachBatch``."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from menagerie.session import set_defaults
from menagerie.sources.table import Table
from menagerie.sources.warehouse import Warehouse

SEGMENTS_BEFORE_COMPACTION = 64

# State never expires, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    interval: str | None,
    tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Call ``process_batch(batch, batch_name)`` per micro-batch, checkpointing to the warehouse.

    For aggregations, a batch contains only the updated groups. After a restart, the last batch
    may be replayed with the same rows and name. With a trigger ``interval`` such as "1 minute",
    the query runs until stopped; otherwise it ends after processing the available data. The
    output ``tables`` are compacted when they exceed ``SEGMENTS_BEFORE_COMPACTION`` segments.
    """
    set_defaults(rows.sparkSession, STATE_DEFAULTS)
    checkpoint_dir = warehouse.streams / name

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads((checkpoint_dir / "metadata").read_text())["id"]
        process_batch(batch, f"{stream_id}-{batch_id}")
        for table in tables:
            table.compact(above=SEGMENTS_BEFORE_COMPACTION)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_and_compact)
        .option("checkpointLocation", checkpoint_dir.uri)
        .trigger(**trigger)
        .start()
    )
