"""Spark session configuration for the CLI, and helpers for running Spark jobs concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 16
ROWS_PER_PARTITION = 10_000

# Read at application startup; these cannot be changed on a running session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A daily run generates more classes than the default cache size of 100; compiling is slow.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With an isolated class loader, each stream would recompile all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site per column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Otherwise a small daily batch is cached in as many partitions as a full rebuild.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # JSON compresses about 10x, so an input split takes more work than its size suggests.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "200k",
}

# A task keeps one writer open per partition directory and falls back to sorting above this limit.
UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "33"}

_restores: WeakKeyDictionary[SparkSession, list[ExitStack]] = WeakKeyDictionary()
_restores_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the warehouse; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("menagerie")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default SQL setting unless the cluster or user has already set it."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow tasks to write to multiple partition directories without sorting.

    A write planned without a sort fails if the setting is reverted before it runs. When contexts
    overlap across threads, only the last one to exit therefore restores the original value.
    """
    with _restores_lock:
        exit_stack = ExitStack()
        exit_stack.enter_context(settings_applied(spark, UNSORTED_WRITE))
        _restores.setdefault(spark, []).append(exit_stack)
    try:
        yield
    finally:
        with _restores_lock:
            _restores[spark].pop().close()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for ``row_count`` rows when Spark cannot coalesce automatically."""
    return min(row_count // ROWS_PER_PARTITION + 1, shuffle_partitions(spark))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's helpers with the UDFs that call them, so executors need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool and return results in input order.

    Overlapping one job's final tasks with the next job's first tasks improves cluster utilization.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
