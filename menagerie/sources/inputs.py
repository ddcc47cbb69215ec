"""Input Parquet tables holding a point-in-time snapshot of a crawler, its lake and its ledgers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from menagerie.shapes import ENTITIES

LISTING_SCHEMA = "url string, listed_name string, listed_at timestamp_ntz"
RESPONSE_SCHEMA = (
    "response_id bigint, entity string, url string, fetched_at timestamp_ntz, "
    "http_status int, body string"
)
LAKE_LINE_SCHEMA = "source_file string, line_no bigint, line_text string"
LEDGER_SCHEMA = (
    "id bigint, raw_payload string, source_file string, loaded_at timestamp_ntz"
)

INPUT_SCHEMAS = {
    "api_listing": LISTING_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "lake_lines": LAKE_LINE_SCHEMA,
    **{f"raw_{entity}": LEDGER_SCHEMA for entity in ENTITIES},
}

# File streams ignore files older than maxFileAge, so set it high enough that none are skipped.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class GrowingTable:
    """An append-only table made up of the Parquet files matching a glob pattern."""

    spark: SparkSession
    pattern: str
    schema: str

    def stream(self) -> DataFrame:
        """Read the table as a stream, processing each file once regardless of its age."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", MAX_FILE_AGE
        )
        return reader.parquet(self.pattern)

    def read(self) -> DataFrame:
        """Read the table's current files as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.pattern)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``, either a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def growing_input(spark: SparkSession, data_dir: str, name: str) -> GrowingTable:
    """Return a ``GrowingTable`` for an input directory that receives new files over time."""
    return GrowingTable(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def read_ledger(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read an entity's ledger. It has one row per loaded line, so an id can have many versions."""
    return read_input(spark, data_dir, f"raw_{entity}")


def read_ledgers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all three ledgers, keyed by entity."""
    return {entity: read_ledger(spark, data_dir, entity) for entity in ENTITIES}
