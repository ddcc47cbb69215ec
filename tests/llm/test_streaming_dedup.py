"""Test streaming deduplication across restarts and with hash collisions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import length

from menagerie.llm import queries
from menagerie.llm.streaming_dedup import DedupStream
from menagerie.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    normalize_documents,
    build_edge_case_documents,
    rows,
    write_corpus,
)


def reference_dedup_results(documents: list):
    doc_ids_by_text = defaultdict(list)
    for doc_id, text in sorted(normalize_documents(documents)):
        doc_ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    for text, doc_ids in doc_ids_by_text.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
            for rank, doc_id in enumerate(doc_ids)
        )


def test_deduplication_handles_whitespace_runs_hot_keys_and_edge_cases(spark, tmp_path):
    texts = [
        "a b",
        "a \t\n b",
        "a\x0bb",
        "A b",
        "a\xa0b",
        " a b",
        "\na  b",
        " ",
        *["hot"] * 400,
    ]
    documents = [*enumerate(texts), *build_edge_case_documents()]
    result = queries.exact_duplicate_groups(spark, write_corpus(tmp_path, documents))
    assert rows(result) == Counter(reference_dedup_results(documents))


def test_state_persists_across_restarts_and_hash_collisions_cause_no_data_loss(
    spark, tmp_path
):
    def hash_by_length_parity(content):
        return (length(content) % 2).cast("string").cast("binary")

    batches = {
        "first": [(10, "ab"), (11, "cd"), (12, "x")],
        "second": [(3, "cd"), (13, "ab"), (14, ""), (15, None), (2, "y"), (1, "x")],
    }
    for batch_name, documents in batches.items():
        stream = DedupStream(spark, str(tmp_path / "de dup"), hash_by_length_parity)
        for _ in range(2):
            stream.deliver(
                create_local_dataframe(spark, documents, "doc_id long, text string"),
                batch_name,
            )
        query = stream.start()
        query.awaitTermination()

    state_metrics = query.lastProgress.stateOperators[0]
    assert (
        state_metrics.numRowsTotal == 2
        and "rocksdbSstFileSize" in state_metrics.customMetrics
    )
    expected = reference_dedup_results(sum(batches.values(), []))
    assert rows(stream.verdicts().drop("digest")) == Counter(
        row[:4] for row in expected
    )
