"""Append-only data lake of JSON Lines files under ``ENTITY/year=YYYY/month=MM/day=DD/``.

Each file is identified by ``source_file``, its path relative to the lake root. The driver only
handles directory names; files are listed, read and moved on the executors.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
)

from menagerie.session import unsorted_writes
from menagerie.shapes import ENTITIES
from menagerie.sources import files
from menagerie.sources.inputs import MAX_FILE_AGE
from menagerie.sources.location import Location
from menagerie.sources.scratch import materialize_and_measure

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Files at other depths, in other directories or with other extensions are not part of the lake.
LAKE_FILE = rf"^(?:{'|'.join(ENTITIES)})(?:/[^/]*){{4}}\.jsonl\z"
DAY_FOLDER = r"^[^/]+/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})"
# File names written by Lake.append: landing time in epoch microseconds, run label and part number.
LANDED_FILE = r"/landed_([0-9]{10})[0-9]{6}_([0-9a-f]{8})_[0-9]+\.jsonl\z"
# File names written by the standalone crawler: write time in epoch seconds.
CRAWLER_FILE = r"/extract_([0-9]{1,10})\.jsonl\z"


def is_lake_file(source_file: Column) -> Column:
    """Check whether a path matches ``ENTITY/*/*/*/*.jsonl``."""
    return source_file.rlike(LAKE_FILE)


def is_blank(line_text: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return ~line_text.rlike(r"[^ \t]")


def to_json_line(body: Column) -> Column:
    """Strip line breaks from a document. This is lossless: JSON only allows them between tokens."""
    return replace(replace(body, lit("\r")), lit("\n"))


def new_run_label() -> str:
    """Generate a label that identifies the files landed by one run."""
    return uuid.uuid4().hex[:8]


def has_label(source_file: Column, labels: Sequence[str]) -> Column:
    """Check whether a file name contains one of the given run labels."""
    return regexp_extract(source_file, LANDED_FILE, 2).isin(*labels)


def extraction_second(source_file: Column) -> Column:
    """Parse the extraction time, in epoch seconds, from a file name; null if it has none."""
    return coalesce(
        regexp_extract(source_file, CRAWLER_FILE, 1).try_cast("bigint"),
        regexp_extract(source_file, LANDED_FILE, 1).try_cast("bigint"),
    )


class Lake:
    """Reads and writes the files under a lake root."""

    def __init__(self, root: Location) -> None:
        self.root = root
        self.spark = root.spark
        self._landing = root / "_landing"

    def append(
        self,
        documents: DataFrame,
        batch_name: str | None = None,
        label: str | None = None,
    ) -> int:
        """Append documents (entity, fetched_at, body) as new files and return the file count.

        Each body becomes one line, partitioned by entity and fetch date. Each file is published
        atomically, and an empty batch writes none. Streaming batches are named SERIES-NUMBER;
        retrying the latest batch of a series is idempotent and only completes unfinished work.
        """
        label = label or new_run_label()
        if batch_name is None:
            with self._landing.working_folder("batch") as staging_dir:
                return self._move_in(_stage_documents(documents, staging_dir), label)

        commit_marker = self._landing / f"completed-{batch_name.rpartition('-')[0]}"
        if commit_marker.exists() and commit_marker.read_text() == batch_name:
            return 0
        with self._landing.working_folder(
            batch_name, keep_on_error=True
        ) as staging_dir:
            if staged_markers := self._landing.glob(f"{batch_name}-*/_written"):
                num_files = self._move_in(
                    self._landing / staged_markers[0].split("/")[0], label
                )
            else:
                num_files = self._move_in(
                    _stage_documents(documents, staging_dir), label
                )
            commit_marker.write_text(batch_name)
        return num_files

    def restore(self, lines: DataFrame) -> None:
        """Recreate files from (source_file, line_no, line_text) rows without overwriting any."""
        self.root.make_folder()
        selected_df = lines.select("source_file", "line_no", "line_text")
        files.write_lines(self.root, selected_df.toDF("path", "number", "line"))

    def files(self) -> DataFrame:
        """List all lake files as (entity, source_file, size) rows without opening them."""
        return _lake_files(files.list_files(self.root, self._day_folders()))

    def watch(self, files_per_batch: int, trigger_dir: Location) -> DataFrame:
        """Stream the ``files`` listing regardless of file age. Pass each batch to ``with_hidden``.

        Spark's file source skips hidden files, so they are added to the next micro-batch. To force
        a batch, each call writes a marker file to ``trigger_dir``, which the stream also watches.
        """
        reader = self.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        # Recursive lookup disables partition discovery, which fails on unexpected directories.
        scan = reader.load(
            f"{self.root.pattern}/{{{','.join(ENTITIES)}}}",
            recursiveFileLookup=True,
            pathGlobFilter="*.jsonl",
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=MAX_FILE_AGE,
        )
        root_depth = len(re.findall("[^/]+", self.root.uri))
        relative_path = regexp_replace("path", f"^(?:[^/]+/+){{{root_depth}}}", "")
        (trigger_dir / uuid.uuid4().hex).write_text("")
        trigger_stream = self.spark.readStream.text(trigger_dir.pattern).select(
            "value", lit(0)
        )
        return _lake_files(scan.select(relative_path, "length").union(trigger_stream))

    def with_hidden(self, batch_df: DataFrame) -> DataFrame:
        """Add hidden files (a path component starts with ``_`` or ``.``) to a ``watch`` batch."""
        is_hidden = col("source_file").rlike("/[_.]")
        return batch_df.filter(~is_hidden).union(self.files().filter(is_hidden))

    def read_files(self, files_df: DataFrame, total_bytes: int) -> DataFrame:
        """Read the non-blank lines (source_file, line_text) of a subset of ``files``."""
        file_sizes = files_df.select(col("source_file").alias("path"), "size")
        lines = files.read_lines(self.root, file_sizes, total_bytes).toDF(
            "source_file", "line_text"
        )
        return lines.filter(~is_blank(col("line_text")))

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the non-blank lines in an inclusive date range, with their entity and ``lake_day``.

        Partitions are pruned before files are listed, so the cost does not grow with the lake.
        """
        partition_dirs = [
            directory
            for directory in self._day_folders()
            if (day := _parse_partition_date(directory))
            and start_date <= day <= end_date
        ]
        files_df = _lake_files(files.list_files(self.root, partition_dirs))
        files_df, total_bytes = materialize_and_measure(files_df, F.sum("size"))
        day_parts = (
            regexp_extract("source_file", DAY_FOLDER, n).cast("int") for n in (1, 2, 3)
        )
        return self.read_files(files_df, total_bytes or 0).select(
            _entity_from_path(),
            make_date(*day_parts).alias("lake_day"),
            "source_file",
            "line_text",
        )

    def _day_folders(self) -> list[str]:
        return files.subfolders(self.root, ENTITIES, depth=3)

    def _move_in(self, staging_dir: Location, label: str) -> int:
        prefix = f"landed_{time.time_ns() // 1000:016d}_{label}"

        def get_target(path: str) -> str | None:
            match = re.search(
                r"/entity=(.+)/part-([0-9]+)-[^/]+\.c([0-9]+)\.txt$", path
            )
            return match and f"{match[1]}/{prefix}_{match[2]}{match[3]}.jsonl"

        def move_entities(*entities: str) -> int:
            dirs = [
                f"{staging_dir.uri[len(self.root.uri) + 1 :]}/entity={e}"
                for e in entities
            ]
            return files.move_files(
                self.root, files.subfolders(self.root, dirs, depth=3), get_target
            )

        # Move creatures last: once they are loaded, later extractions do not revisit their links.
        return move_entities(*ENTITIES[1:]) + move_entities(ENTITIES[0])


def _stage_documents(documents: DataFrame, staging_dir: Location) -> Location:
    """Stage documents as text files, rebalanced to a few per day. Loads ignore this directory."""
    part_cols = ("entity", "year", "month", "day")
    writer = (
        _dated_lines(documents)
        .hint("rebalance", *part_cols)
        .write.partitionBy(*part_cols)
    )
    with unsorted_writes(documents.sparkSession):
        writer.mode("append").text(staging_dir.uri, compression="none")
    (staging_dir / "_written").write_text("")
    return staging_dir


def _lake_files(files_df: DataFrame) -> DataFrame:
    lake_files_df = files_df.toDF("source_file", "size").filter(
        is_lake_file(col("source_file"))
    )
    return lake_files_df.select(_entity_from_path(), "source_file", "size")


def _entity_from_path() -> Column:
    return substring_index("source_file", "/", 1).alias("entity")


def _dated_lines(documents: DataFrame) -> DataFrame:
    fetch_date = col("fetched_at").cast("date")
    return documents.select(
        "entity",
        date_format(fetch_date, "yyyy").alias("year"),
        date_format(fetch_date, "MM").alias("month"),
        date_format(fetch_date, "dd").alias("day"),
        to_json_line(col("body")).alias("line_text"),
    )


def _parse_partition_date(partition_dir: str) -> date | None:
    match = re.fullmatch(DAY_FOLDER, partition_dir)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None
