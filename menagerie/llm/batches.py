"""Helpers for running NumPy and Arrow code on bounded-size blocks inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from menagerie.session import set_defaults
from menagerie.sources.scratch import scratch_folder

BLOCK_BYTES = 2 << 20
# Limit memory use: a worker holds several copies of a batch, and Spark's default allows batches
# of long texts to reach 64 MB.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

Batches = Iterator[pa.RecordBatch]


def map_blocks(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    block_size: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` block by block to a string or array column, which must not contain nulls."""
    _prepare_session(SparkSession.active())

    @arrow_udf(return_type)
    def apply_kernel(batch: pa.Array) -> pa.Array:
        length_func = (
            pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        )
        row_slices = blocks(length_func(batch).to_numpy(), block_size)
        return pa.concat_arrays([kernel(batch[row_slice]) for row_slice in row_slices])

    return apply_kernel(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after making this library importable on executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    group_key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call ``applyInArrow`` after making this library importable on executors.

    Each group must be of bounded size.
    """
    _prepare_session(df.sparkSession)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(group_key).applyInArrow(apply_to_group, schema)


def blocks(sizes: np.ndarray, block_size: int = BLOCK_BYTES) -> list[slice]:
    """Split items into contiguous slices that exceed ``block_size`` by at most their last item."""
    bounds = [
        *find_run_starts(sizes_to_starts(sizes) // block_size).tolist(),
        len(sizes),
    ]
    return [slice(start, end) for start, end in pairwise(bounds)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items."""
    return sizes_to_offsets(sizes)[:-1]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return (starts - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1])


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and the offsets into that view."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``data``. Offsets are in elements, not bytes."""
    byte_offsets = pa.array(
        offsets.astype(np.int64) * data.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _prepare_session(spark: SparkSession) -> None:
    set_defaults(spark, BATCH_DEFAULTS)
    _ship_library(spark.sparkContext.applicationId)


@cache
def _ship_library(application_id: str) -> None:
    """Make the library importable on executors, so Python workers can cache what they load."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files("menagerie"), "menagerie")
    spark = SparkSession.active()
    zip_path = scratch_folder(spark, "code") / f"menagerie-{application_id}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, archive_dir: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{archive_dir}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_dir}/{entry.name}", entry.read_bytes())
