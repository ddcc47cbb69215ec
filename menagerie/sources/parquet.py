"""Read zero or more Parquet directories as a single table."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from menagerie.sources.location import Location

# File sizes are fetched one at a time, so a scan with more files is never considered small.
SMALL_SCAN_MAX_FILES = 64
# Maximum on-disk size at which payloads are sorted; they are many times larger in memory.
SORTABLE_BYTES = 16 << 20


def read_folders(base: Location, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet directories as one DataFrame. Paths are full URIs or relative to ``base``."""
    if not paths:
        return base.spark.sql(select_from_folders(base, paths, schema))
    return base.spark.read.schema(schema).parquet(
        *(base.resolve(path).pattern for path in paths)
    )


def is_small_scan(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` reads a small number of files totaling at most ``max_bytes``."""
    files = df.inputFiles()
    sizes = (Location(df.sparkSession, unquote(uri)).size() for uri in files)
    return 0 < len(files) <= SMALL_SCAN_MAX_FILES and sum(sizes) <= max_bytes


def select_from_folders(base: Location, paths: Sequence[str], schema: str) -> str:
    """Build the SQL equivalent of ``read_folders``."""
    fields = StructType.fromDDL(schema).fields
    if not paths:
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    columns = ", ".join(f"`{f.name}`" for f in fields)
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.`{base.resolve(path).pattern}`"
        for path in paths
    )
