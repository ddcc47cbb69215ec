"""Test the additive model and the quality classifier using held-out accuracy."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from menagerie.llm import additive_model, quality, queries
from menagerie.llm.corpus import read_table
from tests.llm.corpora import (
    normalize_documents,
    build_edge_case_documents,
    generate_text,
    rows,
    write_corpus,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_on_sample_corpus(spark, sample_snapshot):
    scores_df = queries.quality_scores(spark, sample_snapshot).filter("held_out")
    labelled_rows = scores_df.join(
        read_table(spark, sample_snapshot, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in labelled_rows
                    if row.quality == label
                ]
            )
            > 0.9
        )


def test_pairwise_interaction_terms_learn_xor():
    features = np.random.default_rng(1).random((6000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(int)

    def evaluate_accuracy(pairs: int) -> float:
        params = additive_model.BoostingParams(pairs=pairs)
        model = additive_model.fit(features[:4000], labels[:4000], params)
        assert [term for term in model.tables if len(term) == 2] == [(1, 3)] * pairs
        return np.mean((model.score(features[4000:]) > 0.5) == labels[4000:])

    assert evaluate_accuracy(pairs=0) < 0.6 and evaluate_accuracy(pairs=1) > 0.95


def test_scores_ignore_held_out_labels_and_cover_edge_case_documents(spark, tmp_path):
    # Deliberately corrupt every third text.
    texts = [
        generate_text(Random(n), 60).replace(" ", " " if n % 3 else "### ")
        for n in range(150)
    ]
    documents = [*enumerate(texts), *build_edge_case_documents()]
    results = []
    for flip_held_out in (False, True):
        labels = [
            (n, int((n % 3 > 0) != (flip_held_out and is_held_out(n))))
            for n in range(150)
        ]
        labels += [(9001, None), (777, 0), labels[1]]
        corpus_dir = write_corpus(
            tmp_path / str(flip_held_out), documents, labels=labels
        )
        results.append(rows(queries.quality_scores(spark, corpus_dir)))

    assert results[0] == results[1]
    scored_rows = sorted(results[0].elements())
    assert [row[0] for row in scored_rows] == sorted(
        doc_id for doc_id, _ in normalize_documents(documents)
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )
        assert predicted == (doc_id % 3 > 0) or doc_id not in range(150)


def test_all_documents_pass_without_labels(spark, tmp_path):
    scored_rows = queries.quality_scores(
        spark, write_corpus(tmp_path, build_edge_case_documents())
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [0.75] * len(normalize_documents(build_edge_case_documents()))
    )


def test_training_respects_max_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, list(enumerate("a" * 99)), labels=enumerate([1] * 99)
    )
    tables = (read_table(spark, corpus_dir, name) for name in ("documents", "labels"))
    assert quality.train(*tables, max_rows=7).intercept == pytest.approx(np.log(3 + 7))
