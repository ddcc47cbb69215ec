"""End-to-end batch job runs, including recovery from interruptions and invalid input."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    md5,
    regexp_replace,
    sort_array,
    struct,
)

from menagerie.jobs import daily, transform
from menagerie.jobs.analyze import analyze
from menagerie.jobs.extract import REJECTED_RESPONSES_TABLE, extract
from menagerie.jobs.load import (
    MalformedLineError,
    load,
    load_by_entity,
    get_quarantine_table,
)
from menagerie.jobs.monitor import FRESHNESS_TABLE
from menagerie.operators.frames import count_rows, create_local_dataframe, union_tagged
from menagerie.plans.discovery import known_ids
from menagerie.plans.marts import AGGREGATE, AGGREGATE_PARENTS, DIMENSIONS, KEYED_MARTS
from menagerie.plans.staging import filter_non_null_ids
from menagerie.queries.incremental import RUN_CUTOFFS
from menagerie.queries.snapshot import (
    appended_rows,
    warehouse_with_marts,
    empty_warehouse,
    lake_lines,
    scratch_warehouse,
)
from menagerie.session import run_concurrently
from menagerie.shapes import ENTITIES
from menagerie.sources.crawl_log import CrawlLog
from menagerie.sources.inputs import read_ledgers
from menagerie.sources.lake import to_json_line
from menagerie.sources.warehouse import Warehouse

LOAD_TIME = datetime(2025, 5, 15, 2)


def extract_new_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job and return each document as read back from the lake."""
    warehouse = scratch_warehouse(spark, data_dir)
    accepted = extract(warehouse, CrawlLog.read(spark, data_dir)).select(
        "entity",
        "id",
        col("fetched_at").cast("date").alias("lake_day"),
        md5(to_json_line(col("body"))).alias("digest"),
    )
    # Lake lines do not record the requested id, and several ids may share the same body.
    lines = warehouse.lake.read_days(date.min, date.max).select(
        "entity", "lake_day", "line_text"
    )
    hashed_lines = lines.distinct().withColumn("digest", md5("line_text"))
    return hashed_lines.join(accepted, ["entity", "lake_day", "digest"], "left").select(
        "entity", "id", "lake_day", col("line_text").alias("payload")
    )


def extract_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job and return each rejected response with its invalid field paths."""
    warehouse = scratch_warehouse(spark, data_dir)
    extract(warehouse, CrawlLog.read(spark, data_dir))
    paths = sort_array(coalesce("violations.field_path", array())).alias("field_paths")
    rejected = warehouse.audit(REJECTED_RESPONSES_TABLE).read()
    return rejected.select("entity", "id", "url", "response_id", "verdict", paths)


def load_lake_to_ledger(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Run the load job and return the rows appended to the ledgers."""
    warehouse = scratch_warehouse(spark, data_dir)
    warehouse.lake.restore(lake_lines(spark, data_dir))
    load(warehouse, loaded_at)
    return appended_rows(warehouse)


def load_quarantine(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Run the load job and return the quarantined malformed lines with their source files."""
    warehouse = scratch_warehouse(spark, data_dir)
    warehouse.lake.restore(lake_lines(spark, data_dir))
    load(warehouse, loaded_at)
    return get_quarantine_table(warehouse).read()


def load_counts_missing_source(
    spark: SparkSession, data_dir: str, late_entity: str = "abilities"
) -> DataFrame:
    """Count rows appended by three loads: without one entity's directory, with it, and a rerun."""
    warehouse = scratch_warehouse(spark, data_dir)
    lines = lake_lines(spark, data_dir)
    is_late = col("source_file").startswith(f"{late_entity}/")
    rows = []
    for run_no, batch_filter in enumerate([~is_late, is_late, None], start=1):
        if batch_filter is not None:
            warehouse.lake.restore(lines.filter(batch_filter))
        results = load(warehouse, LOAD_TIME + timedelta(hours=run_no - 1))
        counts = count_rows(warehouse.read_ledgers())
        for res in results:
            rows.append(
                (run_no, res.entity, res.status, res.rows_appended, counts[res.entity])
            )
    return create_local_dataframe(
        spark,
        rows,
        "run_no int, entity string, status string, rows_appended bigint, ledger_rows bigint",
    )


def load_strict_abort(
    spark: SparkSession,
    data_dir: str,
    second_run_from: str = "year=2025/month=05/day=04",
) -> DataFrame:
    """Return per-entity results of two strict loads: the earlier lake files, then all files."""
    warehouse = scratch_warehouse(spark, data_dir)
    lines = lake_lines(spark, data_dir)
    is_early = regexp_replace("source_file", "^[^/]*/", "") < second_run_from
    rows = []
    for run_no, batch_filter in enumerate([is_early, ~is_early], start=1):
        warehouse.lake.restore(lines.filter(batch_filter))
        loaded_at = LOAD_TIME + timedelta(hours=run_no - 1)
        results = dict.fromkeys(ENTITIES, ("not_attempted", 0, None))
        try:
            for load_result in load_by_entity(warehouse, loaded_at, strict=True):
                results[load_result.entity] = (
                    "loaded",
                    load_result.rows_appended,
                    None,
                )
        except MalformedLineError as exc:
            results[exc.entity] = ("failed", 0, exc.source_file)
        counts = count_rows(warehouse.read_ledgers())
        rows += [
            (run_no, entity, *result, counts[entity])
            for entity, result in results.items()
        ]
    return create_local_dataframe(
        spark,
        rows,
        "run_no int, entity string, status string, rows_appended bigint, first_bad_file string, "
        "ledger_rows bigint",
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial transform and return each mart's status and failed test count."""
    warehouse = scratch_warehouse(spark, data_dir)
    result = transform.transform(warehouse)
    failures = Counter(test.table for test in result.tests.failed)
    high_water_marks = transform.get_high_water_marks(warehouse, list(KEYED_MARTS))
    rows = []
    for mart in (*KEYED_MARTS, AGGREGATE):
        row_count = result.rows_inserted.get(mart)
        status = (
            "skipped"
            if row_count is None
            else "failed_tests" if failures[mart] else "ok"
        )
        rows.append(
            (mart, status, failures[mart], row_count, high_water_marks.get(mart))
        )
    return create_local_dataframe(
        spark,
        rows,
        "mart string, status string, failed_tests int, row_count bigint, "
        "max_ingested_at timestamp_ntz",
    )


def refresh_star_schema(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None] = (*RUN_CUTOFFS, None),
) -> DataFrame:
    """Refresh all marts at each cutoff; return deleted, inserted and total row counts per run."""
    warehouse = scratch_warehouse(spark, data_dir)
    rows, prev_counts = [], Counter()
    for run_no, cutoff in enumerate(cutoffs, start=1):
        inserted = transform.refresh_marts(warehouse, loaded_before=cutoff)
        counts, aggregate_count = run_concurrently(
            spark,
            partial(count_rows, warehouse.read_marts(KEYED_MARTS)),
            partial(transform.rebuild_aggregate, warehouse),
        )
        inserted[AGGREGATE] = counts[AGGREGATE] = aggregate_count
        rows += [
            (
                run_no,
                mart,
                prev_counts[mart] + inserted[mart] - count,
                inserted[mart],
                count,
            )
            for mart, count in counts.items()
        ]
        prev_counts = counts
    return create_local_dataframe(
        spark,
        rows,
        "run_no int, mart string, rows_deleted bigint, rows_inserted bigint, row_count bigint",
    )


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, run all data tests on them, and return each test's failures."""
    warehouse = scratch_warehouse(spark, data_dir)
    transform.refresh_marts(warehouse)
    return transform.run_data_tests(warehouse).results


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the required marts, write the report, and return the lines of its tables."""
    warehouse = scratch_warehouse(spark, data_dir, ["creatures", "types"])
    transform.refresh_marts(warehouse, ["dim_creature", *AGGREGATE_PARENTS])
    transform.rebuild_aggregate(warehouse)
    rows = [
        (section_no, line_no, line)
        for section_no, lines in enumerate(analyze(warehouse), start=1)
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "section_no int, line_no int, line_text string"
    )


def end_to_end_run(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Run the full daily pipeline on the snapshot and return the resulting aggregate mart."""
    warehouse = scratch_warehouse(spark, data_dir)
    warehouse.lake.restore(lake_lines(spark, data_dir))
    daily.run_daily(warehouse, CrawlLog.read(spark, data_dir), loaded_at)
    return warehouse.mart(AGGREGATE).read()


def scheduled_daily_runs(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Backfill daily runs on a populated warehouse and return metrics per run and table."""
    warehouse = warehouse_with_marts(spark, data_dir)
    warehouse.lake.restore(lake_lines(spark, data_dir))

    def count_table_rows() -> dict[str, int]:
        ledgers = {
            f"raw_{entity}": df for entity, df in warehouse.read_ledgers().items()
        }
        return count_rows(ledgers | warehouse.read_marts([*KEYED_MARTS, AGGREGATE]))

    rows, prev_counts = [], count_table_rows()
    crawl_log = CrawlLog.read(spark, data_dir)
    first_run_at = LOAD_TIME - timedelta(days=days - 1)
    for run_at, result in daily.run_backfill(warehouse, crawl_log, first_run_at, days):
        counts = count_table_rows()
        inserted = {
            name: counts[name] - prev_counts[name] for name in counts
        } | result.rows_inserted
        rows += [
            (run_at, name, inserted[name], count) for name, count in counts.items()
        ]
        prev_counts = counts
    freshness = warehouse.audit(f"{FRESHNESS_TABLE}_by_run").read()
    freshness = freshness.selectExpr(
        "run_at", "'raw_' || entity AS table_name", "status AS freshness"
    )
    schema = "run_at timestamp_ntz, table_name string, rows_inserted bigint, row_count bigint"
    return create_local_dataframe(spark, rows, schema).join(
        freshness, ["run_at", "table_name"], "left"
    )


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run after extraction and again mid-load, complete it, and return the dimensions.

    Each attempt restarts from the beginning and shares state only through the warehouse.
    """
    root = scratch_warehouse(spark, data_dir).root.uri
    for hour_offset, stop_after in enumerate(
        ["extract", "load creatures", None], start=-1
    ):
        warehouse = Warehouse(spark, root)
        loaded_at = LOAD_TIME + timedelta(hours=hour_offset)
        for step in daily.ingest(warehouse, CrawlLog.read(spark, data_dir), loaded_at):
            if step == stop_after:
                break
    transform.refresh_marts(warehouse, DIMENSIONS.values())

    ledgers = read_ledgers(spark, data_dir)
    existing = union_tagged(
        {entity: known_ids(ledgers[entity]) for entity in ENTITIES}, "entity"
    )
    return (
        filter_non_null_ids(_dimension_names(warehouse))
        .join(
            existing.withColumn("is_new", lit(False)).hint("merge"),
            ["entity", "id"],
            "left",
        )
        .fillna(True, ["is_new"])
    )


def rebuild_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from the lake alone and return each id with its name and lineage."""
    warehouse = empty_warehouse(spark)
    warehouse.lake.restore(lake_lines(spark, data_dir))
    load(warehouse, LOAD_TIME)
    transform.refresh_marts(warehouse, DIMENSIONS.values())

    # Use a struct as the join key so that null ids also match.
    join_key = struct("entity", "id").alias("key")
    lineage = (
        union_tagged(warehouse.read_ledgers(), "entity")
        .groupBy(join_key)
        .agg(
            F.max("source_file").alias("source_file"), F.count("*").alias("ledger_rows")
        )
    )
    names = _dimension_names(warehouse).select(join_key, "entity_name")
    return names.join(lineage, "key").select(
        "key.*", "entity_name", "source_file", "ledger_rows"
    )


def _dimension_names(warehouse: Warehouse) -> DataFrame:
    """Return (entity, id, entity_name) for all dimensions, whose first columns are id and name."""

    def read_id_and_name(dimension: str) -> DataFrame:
        df = warehouse.mart(dimension).read()
        return df.select(df.columns[:2]).toDF("id", "entity_name")

    return union_tagged(
        {entity: read_id_and_name(name) for entity, name in DIMENSIONS.items()},
        "entity",
    )
