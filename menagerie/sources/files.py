"""List, read, write and move line-delimited files on the executors.

Spark's built-in file source holds all paths on the driver, skips names starting with an underscore
or a dot, fails on names containing a colon and gives no control over output file names. This module
represents files as DataFrame rows and uses Arrow file systems for I/O instead. Paths are relative
to a root directory.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from menagerie.operators.frames import create_local_dataframe
from menagerie.session import register_pickle_by_value
from menagerie.sources.location import Location

register_pickle_by_value(__name__)

# Each task reads about SPLIT_BYTES, and at least MIN_TASK_BYTES unless there is only one task.
SPLIT_BYTES = 64 << 20
MIN_TASK_BYTES = 1 << 20

_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def file_system(root_uri: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a Hadoop URI (which is not percent-encoded)."""
    uri = quote(re.sub("^s3[an]:", "s3:", root_uri), safe=":/@")
    arrow_fs, path = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(path, arrow_fs)


def subfolders(root: Location, dirs: Iterable[str], depth: int) -> list[str]:
    """List the subdirectories ``depth`` levels below ``dirs``, ignoring missing directories."""
    arrow_fs = file_system(root.uri)
    for _ in range(depth):
        dirs = [
            info.path
            for d in dirs
            for info in _list_entries(arrow_fs, d)
            if not info.is_file
        ]
    return sorted(dirs)


def list_files(root: Location, dirs: Sequence[str]) -> DataFrame:
    """List the files in ``dirs`` as (path, size) rows, without recursing."""
    uri = root.uri
    schema = pa.schema({"path": pa.string(), "size": pa.int64()})

    def list_partition(batches: Batches) -> Batches:
        arrow_fs = file_system(uri)
        for (directory,) in _rows(batches):
            files = [
                info for info in _list_entries(arrow_fs, directory) if info.is_file
            ]
            yield pa.record_batch(
                [[f.path for f in files], [f.size for f in files]], schema
            )

    return _folders_to_dataframe(root, dirs).mapInArrow(
        list_partition, "path string, size bigint"
    )


def read_lines(root: Location, files: DataFrame, total_bytes: int) -> DataFrame:
    """Read ``files`` (path, size) into (path, line) rows, splitting large files across tasks."""
    uri = root.uri

    def read_partition(batches: Batches) -> Batches:
        arrow_fs = file_system(uri)
        for path, start in _rows(batches):
            for lines in _read_split_lines(arrow_fs, path, start):
                yield pa.record_batch(
                    {"path": pa.repeat(path, len(lines)), "line": lines}
                )

    cores = root.spark.sparkContext.defaultParallelism
    num_tasks = max(
        total_bytes // SPLIT_BYTES + 1, min(total_bytes // MIN_TASK_BYTES, cores)
    )
    offsets = sequence(lit(0).cast("bigint"), "size", lit(SPLIT_BYTES).cast("bigint"))
    splits = files.select("path", explode(offsets)).repartition(num_tasks)
    lines = splits.mapInArrow(read_partition, "path string, line binary")
    return lines.withColumn("line", col("line").cast("string"))


def write_lines(root: Location, lines: DataFrame) -> None:
    """Write (path, number, line) rows to files. Each file is written atomically by one task.

    Existing files are never overwritten. Their content must be identical, as after a task retry.
    """
    uri = root.uri

    def write_files(batches: Batches) -> Batches:
        arrow_fs = file_system(uri)
        for path, rows in groupby(_rows(batches), key=lambda row: row[0]):
            if _escapes_root(path) or not _create_file(
                arrow_fs, path, (line for _, line in rows)
            ):
                yield pa.record_batch({"path": [path]})

    by_file = lines.repartition("path").sortWithinPartitions("path", "number")
    failed = by_file.select("path", col("line").cast("binary")).mapInArrow(
        write_files, "path string"
    )
    for (path,) in failed.orderBy("path").take(1):
        if _escapes_root(path):
            raise ValueError(f"not a path below {root}: {path!r}")
        raise FileExistsError(f"{root}/{path}")


def move_files(
    root: Location, dirs: Sequence[str], get_target: Callable[[str], str | None]
) -> int:
    """Move each file in ``dirs`` to its ``get_target`` path, if any; return the number moved."""
    uri = root.uri

    def move_partition(batches: Batches) -> Batches:
        arrow_fs, num_moved = file_system(uri), 0
        for (directory,) in _rows(batches):
            for file in _list_entries(arrow_fs, directory):
                if path := get_target(file.path):
                    arrow_fs.create_dir(posixpath.dirname(path))
                    arrow_fs.move(file.path, path)
                    num_moved += 1
        yield pa.record_batch({"moved": [num_moved]})

    if not dirs:
        return 0
    task_counts = _folders_to_dataframe(root, dirs).mapInArrow(
        move_partition, "moved bigint"
    )
    return sum(num_moved for (num_moved,) in task_counts.collect())


def _folders_to_dataframe(root: Location, dirs: Sequence[str]) -> DataFrame:
    return create_local_dataframe(root.spark, zip(dirs), "folder string")


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _list_entries(arrow_fs: fs.FileSystem, directory: str) -> list[fs.FileInfo]:
    return arrow_fs.get_file_info(fs.FileSelector(directory, allow_not_found=True))


def _read_split_lines(
    arrow_fs: fs.FileSystem, path: str, start: int
) -> Iterator[list[bytes]]:
    """Yield a split's lines in batches. A line spanning two splits belongs to the earlier one."""
    with io.BufferedReader(arrow_fs.open_input_file(path)) as file:
        if file.seek(start):
            file.readline()
        while (remaining_bytes := start + SPLIT_BYTES - file.tell()) >= 0:
            if not (
                chunk := file.read(min(remaining_bytes, _BATCH_BYTES)) + file.readline()
            ):
                break
            yield chunk.splitlines()


def _escapes_root(path: str) -> bool:
    return not {"", ".", ".."}.isdisjoint(path.split("/"))


def _create_file(arrow_fs: fs.FileSystem, path: str, lines: Iterable[bytes]) -> bool:
    def compute_checksum(path: str) -> bytes:
        with arrow_fs.open_input_file(path) as file:
            return hashlib.file_digest(file, "sha256").digest()

    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f"{uuid.uuid4().hex}.tmp")
    if parent_dir:
        arrow_fs.create_dir(parent_dir)
    with arrow_fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as file:
        file.writelines(line + b"\n" for line in lines)
    if arrow_fs.get_file_info(path).type == fs.FileType.NotFound:
        arrow_fs.move(temp_path, path)
        return True
    is_identical = compute_checksum(temp_path) == compute_checksum(path)
    arrow_fs.delete_file(temp_path)
    return is_identical
