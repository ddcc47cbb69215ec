"""Exact deduplication as a stateful streaming query, using built-in Spark operators.

Two texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
For each digest, RocksDB permanently stores a reference document (the *witness*): the id of the
first document with that digest, and the file and row of its text. A later document with the same
digest is a duplicate of it only if their bytes match, so hash collisions never drop a document.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    lit,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from menagerie.llm.corpus import (
    collapse_whitespace,
    deduplicate_by_groups,
    select_texts,
)
from menagerie.operators.sieve import selective_join
from menagerie.operators.skew import join_weighted
from menagerie.session import settings_applied
from menagerie.sources.location import Location
from menagerie.sources.parquet import read_folders
from menagerie.sources.scratch import WorkingTables, shared_folder

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}

_CONTENT_SCHEMA = "doc_id long, digest binary, content string"
# ``rival`` is empty if a text matches its reference document, or "!" + text on a hash collision.
_OCCURRENCE_SCHEMA = (
    "digest binary, witness_id long, rival string, doc_id long, file string, row long"
)
_DUPLICATE_GROUP_KEYS = ["digest", "witness_id", "rival"]
_ROW_LOCATION_COLUMNS = ["file", "row"]


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes."""
    return unhex(sha2(content, 256))


class DedupStream:
    """Incremental deduplication, persisted in a shared folder across batches and restarts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._digest = digest
        self._folder = Location(spark, folder)
        self._content = self._folder / "content"
        self._sightings = self._folder / "sightings"

    def deliver(self, docs: DataFrame, name: str | int) -> None:
        """Atomically add a batch of documents to the stream, unless ``name`` was already ingested.

        To consume another stream, pass this method to its ``foreachBatch``.
        """
        if not re.fullmatch(r"[A-Za-z0-9_-]+", str(name)):
            raise ValueError(
                f"a delivery's name may hold letters, digits, - and _: {name!r}"
            )
        normalized = select_texts(docs).select(
            "doc_id", collapse_whitespace(col("text")).alias("content")
        )
        hashed = normalized.withColumn("digest", self._digest(col("content")))
        self._write_once(hashed, self._content / f"delivery-{name}")

    def start(
        self, interval: str | None = None, files_per_batch: int = 10_000
    ) -> StreamingQuery:
        """Start a query that processes available input and stops, or runs every ``interval``."""
        self._content.make_folder()
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self._spark.readStream.schema(_CONTENT_SCHEMA).options(**options)
        new_docs = _select_with_row_location(
            reader.parquet(f"{self._content.pattern}/*"), "digest", "doc_id"
        )
        # ``seen_at`` is the micro-batch timestamp, so a reference document is never replaced.
        first_seen = F.min(struct("seen_at", "doc_id", *_ROW_LOCATION_COLUMNS))
        references = (
            new_docs.withColumn("seen_at", current_timestamp())
            .groupBy("digest")
            .agg(first_seen.alias("first"), count("*").alias("seen"))
            .select("digest", "first.doc_id", "first.file", "first.row", "seen")
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with settings_applied(self._spark, ROCKSDB_STATE_CONFIG):
            return (
                references.unionByName(new_docs, allowMissingColumns=True)
                .writeStream.outputMode("update")
                .option("checkpointLocation", (self._folder / "state").uri)
                .foreachBatch(self._judge)
                .trigger(**trigger)
                .start()
            )

    def verdicts(self) -> DataFrame:
        """Return one (doc_id, keep_id, group_size, kept, digest) row per processed document.

        Each duplicate group keeps its lowest ``doc_id``, regardless of arrival order. If that id
        occurs more than once in the group, only one of its rows is kept.
        """
        occurrences = read_folders(self._sightings, [], _OCCURRENCE_SCHEMA)
        if self._sightings.exists():
            occurrences = self._spark.read.schema(_OCCURRENCE_SCHEMA).parquet(
                f"{self._sightings.pattern}/*"
            )
        row_key = struct("doc_id", *_ROW_LOCATION_COLUMNS)
        with WorkingTables(self._spark) as tables:
            groups = occurrences.groupBy(_DUPLICATE_GROUP_KEYS).agg(
                F.min(row_key).alias("keeper"), count("*").alias("group_size")
            )
            return tables.keep(
                join_weighted(
                    occurrences,
                    tables.store(groups),
                    _DUPLICATE_GROUP_KEYS,
                    "group_size",
                ).select(
                    "doc_id",
                    col("keeper.doc_id").alias("keep_id"),
                    "group_size",
                    (row_key == col("keeper")).alias("kept"),
                    "digest",
                )
            )

    def _judge(self, batch: DataFrame, batch_id: int) -> None:
        """Record each new document with its reference document. Idempotent on batch replay."""
        with WorkingTables(batch.sparkSession) as tables:
            batch = tables.store(batch)
            is_reference = col("seen").isNotNull()
            references = batch.filter(is_reference)
            new_docs = batch.filter(~is_reference).drop("seen")
            repeated = references.filter("seen > 1")
            matches = join_weighted(
                new_docs, repeated.select("digest", "seen"), ["digest"], "seen"
            )
            candidates = tables.store(
                repeated.unionByName(matches.withColumn("seen", lit(None)))
            )
            with_content = tables.store(
                selective_join(
                    self._contents_for(candidates), candidates, _ROW_LOCATION_COLUMNS
                )
            )

            reference_texts = with_content.filter(is_reference).select(
                "digest",
                col("doc_id").alias("witness_id"),
                col("content").alias("original"),
            )
            pairs = join_weighted(
                with_content.filter(~is_reference),
                reference_texts,
                ["digest"],
                "seen",
                weights=repeated,
            )
            is_collision = col("content") != col("original")
            collision_key = when(is_collision, concat(lit("!"), "content")).otherwise(
                ""
            )
            singletons = references.filter("seen = 1").withColumns(
                {"witness_id": col("doc_id"), "rival": lit("")}
            )
            columns = [*_DUPLICATE_GROUP_KEYS, "doc_id", *_ROW_LOCATION_COLUMNS]
            verified = pairs.withColumn("rival", collision_key).select(columns)
            occurrences = verified.union(singletons.select(columns))
            self._write_once(occurrences, self._sightings / f"batch-{batch_id}")

    def _write_once(self, df: DataFrame, target: Location) -> None:
        """Atomically write ``df`` to the target folder, unless it already exists."""
        if not target.exists():
            with self._folder.working_folder("incoming") as staging:
                df.write.parquet((staging / "rows").uri, compression="zstd")
                (staging / "rows").move_to(target)

    def _contents_for(self, row_locations: DataFrame) -> DataFrame:
        """Scan only the ingested files that ``row_locations`` refers to."""
        files = [file for (file,) in row_locations.select("file").distinct().collect()]
        content_dir = Location(row_locations.sparkSession, self._content.uri)
        if not files:
            return read_folders(
                content_dir, [], "content string, file string, row long"
            )
        return _select_with_row_location(
            read_folders(content_dir, files, _CONTENT_SCHEMA), "content"
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run ``docs`` through a new ``DedupStream`` and return its deduplication results.

    Null and empty texts are treated as equal, and long texts are compared in full. Only one copy
    of a repeated row is marked as kept. Rows with a null ``doc_id`` and any extra columns are
    dropped. Empty input produces empty output.
    """
    spark = docs.sparkSession
    with Location(spark, shared_folder(spark)).working_folder("dedup") as folder:
        stream = DedupStream(spark, folder.uri)
        stream.deliver(docs, "all")
        stream.start().awaitTermination()
        return stream.verdicts()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` for each text, with all columns unchanged."""
    return deduplicate_by_groups(
        docs, find_exact_duplicates(docs).filter("group_size > 1")
    )


def _select_with_row_location(scan: DataFrame, *columns: str) -> DataFrame:
    file = substring_index("_metadata.file_path", "/", -2)
    return scan.select(
        *columns, file.alias("file"), col("_metadata.row_index").alias("row")
    )
