"""Test that each pipeline stage is applied and clean documents pass through unchanged."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from menagerie.llm.corpus import read_table
from tests.llm.corpora import (
    normalize_documents,
    id_bytes,
    reference_token_ids,
    build_edge_case_documents,
    generate_text,
    rows,
    write_corpus,
)


def test_removes_low_quality_documents_duplicates_and_personal_data(spark, tmp_path):
    clean_docs = {n: generate_text(Random(n), 100 + n) for n in range(80)}
    # The low-quality text and the email address are synthetic.
    low_quality_docs = {
        n: generate_text(Random(n), n).replace(" ", "$$$ ") for n in range(100, 140)
    }
    injected_docs = {
        200: clean_docs[1].replace(" ", "  "),
        201: clean_docs[2].replace(" ", " kalo ", 1),
        202: f"{generate_text(Random(202), 140)} kalo@mail.example",
    }
    labels = [(n, 1) for n in clean_docs] + [(n, 0) for n in low_quality_docs]
    corpus_dir = write_corpus(
        tmp_path,
        list((clean_docs | low_quality_docs | injected_docs).items()),
        labels=labels,
    )

    expected = clean_docs | {
        202: injected_docs[202].replace("kalo@mail.example", "[EMAIL]")
    }
    expected_ids = map(id_bytes, reference_token_ids(expected.values()))
    assert rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids") == Counter(
        zip(expected, expected_ids)
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality", []),
        ("exact_dedup", [9001, 9005, 9006]),
        ("near_dedup", [9004, 9005, 9006]),
        ("personal_data", []),
    ],
)
def test_stage_preserves_schema_and_drops_expected_edge_case_documents(
    spark, tmp_path, name, dropped
):
    corpus_dir = write_corpus(tmp_path, build_edge_case_documents())
    docs_df = read_table(spark, corpus_dir, "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    output_rows = rows(result)
    assert result.dtypes == docs_df.dtypes and output_rows <= rows(docs_df)
    assert sorted([row[0] for row in output_rows.elements()] + dropped) == sorted(
        doc_id for doc_id, _ in normalize_documents(build_edge_case_documents())
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
