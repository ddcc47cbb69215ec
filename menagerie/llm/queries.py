"""Queries that run each operator on a corpus directory, reporting hashes instead of full text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from menagerie.llm import packing, quality, records, unigram
from menagerie.llm.corpus import read_table, text_or_empty
from menagerie.llm.identifiers import KINDS
from menagerie.llm.jaccard_join import SimilarityConfig, find_similar_components
from menagerie.llm.line_frequency import remove_frequent_lines
from menagerie.llm.repeated_passages import remove_repeated_passages
from menagerie.llm.sanitisation import sanitise
from menagerie.llm.streaming_dedup import find_exact_duplicates
from menagerie.llm.text_stats import fails_basic_rules, text_stats
from menagerie.llm.token_counts import count_tokens
from menagerie.llm.token_ids import WORD_TOKENIZER, count_ids, resolve_tokenizer_path
from menagerie.sources.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    docs = _read_documents(spark, data_dir)
    examples = packing.tokenize_examples(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    pieces = (
        packing.split_into_pieces(examples)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.pack(pieces).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    return unigram.encode_and_decode(
        _read_documents(spark, data_dir), model_path
    ).select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stats and whether it passes the basic and line-frequency filters."""
    docs_with_stats = _read_documents(spark, data_dir).withColumn(
        "stats", text_stats(text_or_empty())
    )
    failed = fails_basic_rules(col("stats"))
    return remove_frequent_lines(docs_with_stats).select(
        "doc_id",
        "stats.*",
        failed.alias("base_failed"),
        (~failed & ~col("depleted")).alias("kept"),
        col("n_lines_removed").cast("long"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and summarise the result for each document."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token id records, then read back and summarise each record."""
    output_dir = scratch_folder(spark, "records").uri
    records.write_records(
        _read_documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
    )
    return records.read_records(
        records.read_index(spark, output_dir), output_dir
    ).select(
        "doc_id",
        "start",
        count_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over 1,024 tokens."""
    return count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all spans replaced by sanitisation."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels outside the holdout set and score every document."""
    docs = _read_documents(spark, data_dir)
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.with_scores(docs, model).select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 4-word shingle Jaccard similarity >= 85%."""
    return find_similar_components(
        _read_documents(spark, data_dir), SimilarityConfig(width=4, percent=85)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
