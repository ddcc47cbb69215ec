"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory, and processes the
full output of the previous stage. All stages but the last preserve the document schema. In every
stage, null text is treated as empty, long text is not truncated, rows with a null ``doc_id`` are
dropped, extra columns have no effect regardless of name, and empty input gives empty output. The
two deduplication stages collapse duplicate rows; the others process each duplicate identically.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from menagerie.llm import packing, quality
from menagerie.llm.corpus import read_table
from menagerie.llm.jaccard_join import drop_near_duplicates
from menagerie.llm.sanitisation import sanitise
from menagerie.llm.streaming_dedup import drop_exact_duplicates
from menagerie.llm.token_ids import WORD_TOKENIZER, resolve_tokenizer_path
from menagerie.session import build_session
from menagerie.sources.scratch import WorkingTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels, if there are any."""
    return quality.drop_low_quality(
        docs, quality.train(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest ``doc_id``."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and terms that reveal them, and recompute ``n_chars`` for changed rows."""
    sanitised_df = sanitise(docs.select("doc_id", "text", struct("*").alias("row")))
    columns = {name: col("row")[name] for name in docs.columns}
    columns["text"] = col("sanitised_text")
    if "n_chars" in columns:
        sanitised_length = when(size("spans") > 0, length("sanitised_text"))
        columns["n_chars"] = sanitised_length.otherwise(columns["n_chars"])
    return sanitised_df.select([column.alias(name) for name, column in columns.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    examples = packing.tokenize_examples(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return packing.pack(packing.split_into_pieces(examples)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with WorkingTables(spark) as tables:
        for _, stage in cleaning_stages:
            docs = tables.store(stage(spark, docs, sf_dir))
            tables.drop(*previous_outputs)
            previous_outputs = [docs]
        return tables.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the padded sequences")
    args = parser.parse_args()
    packing.build_sequences(run(build_session(), args.corpus)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
