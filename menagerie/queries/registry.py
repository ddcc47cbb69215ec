"""Registry of the public functions in this package's query modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from menagerie.queries import (
    analytics,
    estimates,
    incremental,
    ingestion,
    quality,
    runs,
    streams,
)

MODULES = (runs, ingestion, incremental, quality, analytics, streams, estimates)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
