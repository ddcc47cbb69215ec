"""Load: incrementally append the lines of new lake files to the ledgers."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from menagerie.functions.json_values import as_integer, get_field
from menagerie.functions.times import as_utc, timestamp_literal
from menagerie.operators.frames import union_tagged, with_checked_document
from menagerie.session import map_concurrently, unsorted_writes
from menagerie.shapes import ENTITIES
from menagerie.sources.inputs import LEDGER_SCHEMA
from menagerie.sources.ledger import Ledger, Load
from menagerie.sources.parquet import read_folders
from menagerie.sources.scratch import WorkingTables
from menagerie.sources.table import Table
from menagerie.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Row counts and status of one entity's load."""

    entity: str
    rows_appended: int = 0
    malformed_lines: int = 0
    has_source: bool = True

    @property
    def status(self) -> str:
        """``no_source``, ``appended`` or ``up_to_date``."""
        if not self.has_source:
            return "no_source"
        return "appended" if self.rows_appended else "up_to_date"


class MalformedLineError(ValueError):
    """Raised in strict mode if a line is not a JSON object. Nothing is appended for the entity."""

    def __init__(self, entity: str, source_file: str) -> None:
        super().__init__(f"cannot load {entity}: malformed line in {source_file}")
        self.entity = entity
        self.source_file = source_file


@dataclass(frozen=True)
class _StagedLoad:
    """An entity's new lines, written and partitioned by validity but not yet visible to readers."""

    outcome: LoadResult
    documents: Load | None = None
    malformed: DataFrame | None = None
    first_bad_file: str | None = None


def load(
    warehouse: Warehouse, loaded_at: datetime, strict: bool = False
) -> list[LoadResult]:
    """Load all new files, committing one entity at a time, atomically.

    Malformed lines are quarantined. A ``strict`` load raises ``MalformedLineError`` instead,
    without rolling back entities that are already committed.
    """
    return list(load_by_entity(warehouse, loaded_at, strict))


def load_by_entity(
    warehouse: Warehouse,
    loaded_at: datetime,
    strict: bool = False,
    own_label: str | None = None,
) -> Iterator[LoadResult]:
    """Like ``load``, but yield each entity's result as soon as its rows are committed.

    Within this load, files written under ``own_label`` take precedence over the others.
    """
    warehouse.create_layers()
    files = warehouse.lake.files()
    for result in load_files(warehouse, files, loaded_at, strict, own_label=own_label):
        if not result.has_source:
            logger.warning(
                "load: no files for %s in %s", result.entity, warehouse.lake.root
            )
        yield result


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    loaded_at: datetime,
    strict: bool = False,
    batch_name: str | None = None,
    own_label: str | None = None,
) -> Iterator[LoadResult]:
    """Load the lake ``files``, skipping any already in a ledger, even if rewritten since."""
    ledgers = {entity: warehouse.ledger(entity) for entity in ENTITIES}
    load_template = Load(
        "", "", as_utc(loaded_at).isoformat(), batch_name, own_label=own_label
    )

    def stage_entity(entity: str) -> _StagedLoad:
        if not new_bytes[entity]:
            return _StagedLoad(
                LoadResult(entity, has_source=new_bytes[entity] is not None)
            )
        lines = warehouse.lake.read_files(
            new_files.filter(new_files.entity == entity), new_bytes[entity]
        )
        return _stage(entity, ledgers[entity], lines, load_template)

    with WorkingTables(warehouse.spark) as tables:
        new_files, new_bytes = _find_new_files(tables, files, ledgers)
        with unsorted_writes(new_files.sparkSession):
            if strict:
                staged_loads = list(_stop_after_malformed(map(stage_entity, ENTITIES)))
            else:
                staged_loads = map_concurrently(warehouse.spark, stage_entity, ENTITIES)
    if not strict:
        # Quarantine before committing: a file recorded in a ledger is never read again.
        _add_to_quarantine(warehouse, staged_loads)
    for staged in staged_loads:
        if strict and staged.first_bad_file:
            raise MalformedLineError(staged.outcome.entity, staged.first_bad_file)
        if staged.documents:
            ledgers[staged.outcome.entity].append(staged.documents)
        logger.info("load: %s", staged.outcome)
        yield staged.outcome


def get_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the audit table for lake file lines that are not JSON objects."""
    return warehouse.audit(
        "malformed_lines",
        "entity string, raw_payload string, source_file string, loaded_at timestamp_ntz",
    )


def _find_new_files(
    tables: WorkingTables, files: DataFrame, ledgers: Mapping[str, Ledger]
) -> tuple[DataFrame, Row]:
    """Return the materialized list of new files and new bytes per entity (None if it has no source)."""
    loaded = union_tagged(
        {entity: ledger.loaded_files() for entity, ledger in ledgers.items()}, "entity"
    )
    loaded = loaded.distinct().withColumn("is_loaded", lit(True))
    size = when(col("is_loaded"), 0).otherwise(col("size"))
    joined, new_bytes = tables.store_and_measure(
        files.join(loaded, ["entity", "source_file"], "left"),
        struct(
            *(F.sum(when(col("entity") == name, size)).alias(name) for name in ENTITIES)
        ),
    )
    return joined.filter("is_loaded IS NULL"), new_bytes


def _stage(
    entity: str, ledger: Ledger, lines: DataFrame, load_template: Load
) -> _StagedLoad:
    """Write valid documents and malformed lines to separate partitions in a single pass.

    Also write a manifest of source files, so later runs can list them without scanning the data.
    """
    loaded_at = datetime.fromisoformat(load_template.newest)
    if (last_loaded_at := ledger.last_load_time()) and last_loaded_at >= loaded_at:
        logger.warning(
            "load: %s has a load of %s, so upserts may skip this one",
            entity,
            last_loaded_at,
        )
    path = ledger.new_data_path()
    metrics = Observation()
    parsed = with_checked_document(lines, "line_text").select(
        as_integer(get_field(col("document"), "id"), "bigint").alias("id"),
        col("line_text").alias("raw_payload"),
        "source_file",
        timestamp_literal(loaded_at).alias("loaded_at"),
        col("document").isNull().alias("is_malformed"),
    )
    parsed.observe(
        metrics,
        expr("count_if(NOT is_malformed) AS documents"),
        expr("count_if(is_malformed) AS malformed"),
        expr("min(if(is_malformed, source_file, NULL)) AS first_bad_file"),
    ).write.partitionBy("is_malformed").parquet((ledger.folder / path).uri)

    result = LoadResult(entity, metrics.get["documents"], metrics.get["malformed"])
    documents = malformed = None
    if result.rows_appended:
        documents = replace(
            load_template, rows=f"{path}/is_malformed=false", files=f"{path}/files"
        )
        files = ledger.read_loads([documents]).select("source_file").distinct()
        files.write.parquet((ledger.folder / documents.files).uri)
    if result.malformed_lines:
        malformed = read_folders(
            ledger.folder, [f"{path}/is_malformed=true"], LEDGER_SCHEMA
        )
    return _StagedLoad(result, documents, malformed, metrics.get["first_bad_file"])


def _stop_after_malformed(staged_loads: Iterable[_StagedLoad]) -> Iterator[_StagedLoad]:
    for staged in staged_loads:
        yield staged
        if staged.first_bad_file:
            return


def _add_to_quarantine(
    warehouse: Warehouse, staged_loads: Sequence[_StagedLoad]
) -> None:
    """Upsert malformed lines by source file, so retrying a file does not create duplicates."""
    malformed = {
        staged.outcome.entity: staged.malformed
        for staged in staged_loads
        if staged.first_bad_file
    }
    if malformed:
        lines = union_tagged(malformed, "entity").drop("id")
        get_quarantine_table(warehouse).upsert(
            lines, ["source_file"], lines.select("source_file").distinct()
        )
