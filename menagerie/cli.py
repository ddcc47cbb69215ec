"""Command-line interface with one subcommand per job. Exits with 3 on a data quality failure."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from menagerie.functions.times import utc_now
from menagerie.jobs import (
    amend,
    analyze,
    catalog,
    daily,
    extract,
    load,
    monitor,
    transform,
    upkeep,
)
from menagerie.plans.promotions import PROMOTABLE_FIELDS
from menagerie.queries.registry import QUERIES
from menagerie.session import build_session
from menagerie.shapes import ENTITIES
from menagerie.sources.crawl_log import CrawlLog
from menagerie.sources.inputs import read_input
from menagerie.sources.warehouse import Warehouse
from menagerie.streaming.registry import STREAMS, StreamInputs

logger = logging.getLogger(__name__)

# Distinct from 1 (a crash, which may succeed on retry) and 2 (a usage error).
DATA_ERROR_EXIT_CODE = 3

# A command returns True if it found a data quality issue that needs manual review.
Command = Callable[[SparkSession, Namespace], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return DATA_ERROR_EXIT_CODE if args.command(build_session(), args) else 0


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Initialize a new warehouse from a snapshot's lake and ledgers."""
    warehouse = _get_warehouse(spark, args)
    warehouse.adopt_ledgers(args.data)
    warehouse.lake.restore(read_input(spark, args.data, "lake_lines"))


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid documents for new creatures and their linked entities into the lake."""
    extract.extract(_get_warehouse(spark, args), CrawlLog.read(spark, args.data))


def _load(spark: SparkSession, args: Namespace) -> bool:
    """Append new lake files to the ledgers."""
    try:
        load.load(_get_warehouse(spark, args), args.at, args.strict)
    except load.MalformedLineError as error:
        logger.error("%s", error)
        return True
    return False


def _transform(spark: SparkSession, args: Namespace) -> bool:
    """Refresh the marts and run the data tests."""
    warehouse = _get_warehouse(spark, args)
    gate_on_tests = not args.no_hold_back
    return not transform.transform(
        warehouse, args.full_refresh, gate_on_tests
    ).tests.passed


def _test(spark: SparkSession, args: Namespace) -> bool:
    """Run the data tests on the stored marts."""
    return not transform.run_data_tests(_get_existing_warehouse(spark, args)).passed


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Write the Markdown report."""
    analyze.analyze(_get_existing_warehouse(spark, args))


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Extract, load, check freshness, transform, test and report."""
    crawl_log = CrawlLog.read(spark, args.data)
    return not daily.run_daily(
        _get_warehouse(spark, args), crawl_log, args.at
    ).tests.passed


def _backfill(spark: SparkSession, args: Namespace) -> bool:
    """Backfill the daily job over a date range, using the crawl log as of each run."""
    warehouse = _get_warehouse(spark, args)
    crawl_log = CrawlLog.read(spark, args.data)
    runs = list(daily.run_backfill(warehouse, crawl_log, args.first, args.days))
    return not all(result.tests.passed for _, result in runs)


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back one day's loads from the ledgers and repair the marts."""
    amend.rollback_loads(_get_existing_warehouse(spark, args), args.day)


def _promote(spark: SparkSession, args: Namespace) -> None:
    """Promote payload fields to columns of the creature dimension."""
    amend.promote_fields(_get_existing_warehouse(spark, args), args.fields)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Ingest missing types and abilities, and list those still to be fetched."""
    responses = read_input(spark, args.data, "api_responses")
    extract.repair_dependencies(_get_warehouse(spark, args), responses)


def _monitor(spark: SparkSession, args: Namespace) -> bool:
    """Check the ledgers for freshness and row count anomalies."""
    return bool(monitor.monitor(_get_existing_warehouse(spark, args), args.at))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the upserted tables and print the unreferenced directories."""
    warehouse = _get_existing_warehouse(spark, args)
    for entity in args.ledger:
        upkeep.compact_ledger(warehouse, entity)
    upkeep.compact_tables(warehouse)
    for folder in upkeep.unused_folders(warehouse):
        print(folder)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against raw.*, staging.*, marts.* and audit.*."""
    catalog.publish(_get_existing_warehouse(spark, args))
    _write_or_show(spark.sql(args.statement), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    inputs = StreamInputs(_get_warehouse(spark, args), args.data, args.interval)
    STREAMS[args.name](inputs).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a snapshot without accessing a warehouse."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.lake)


def _get_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Require an existing warehouse, as a mistyped root would read as empty and pass every test."""
    warehouse = _get_warehouse(spark, args)
    if not warehouse.root.exists():
        raise FileNotFoundError(f"there is no warehouse at {warehouse.root}")
    return warehouse


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    warehouse_args, input_args, time_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse_args.add_argument(
        "--lake", help="the lake's root folder (default: lake/ in the warehouse)"
    )
    input_args.add_argument(
        "--data", required=True, help="the folder of the input Parquet tables"
    )
    time_args.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="the run's time (default: now)",
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="otherwise, print this many rows"
    )

    parser = ArgumentParser(prog="menagerie", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("restore", _restore, warehouse_args, input_args)
    add_command("run", _run, warehouse_args, input_args, time_args)
    backfill_parser = add_command("catch-up", _backfill, warehouse_args, input_args)
    backfill_parser.add_argument(
        "first", type=datetime.fromisoformat, help="the first run's time"
    )
    backfill_parser.add_argument("days", type=int)
    add_command("extract", _extract, warehouse_args, input_args)
    load_parser = add_command("load", _load, warehouse_args, time_args)
    load_parser.add_argument(
        "--strict", action="store_true", help="stop at a malformed line"
    )
    transform_parser = add_command("transform", _transform, warehouse_args)
    transform_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all loads"
    )
    transform_parser.add_argument(
        "--no-hold-back",
        action="store_true",
        help="build the aggregate despite failed tests",
    )
    add_command("test", _test, warehouse_args)
    add_command("analyze", _analyze, warehouse_args)
    add_command("repair", _repair, warehouse_args, input_args)
    add_command("withdraw", _rollback, warehouse_args).add_argument(
        "day", type=date.fromisoformat
    )
    add_command("promote", _promote, warehouse_args).add_argument(
        "fields", nargs="+", choices=PROMOTABLE_FIELDS
    )
    add_command("monitor", _monitor, warehouse_args, time_args)
    add_command("compact", _compact, warehouse_args).add_argument(
        "--ledger",
        nargs="*",
        choices=ENTITIES,
        default=[],
        help="also copy these without repeats",
    )
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    stream_parser = add_command("stream", _stream, warehouse_args)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--data", help="the folder whose Parquet tables grow by new files"
    )
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or so'
    )
    add_command("query", _query, input_args, output_args).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    return parser
