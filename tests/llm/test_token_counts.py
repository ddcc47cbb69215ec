"""Test that the compiled transducer's counts match the tokenizers library for any chunk size."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from menagerie.llm import queries, token_counts
from menagerie.llm.token_ids import WORD_TOKENIZER, resolve_tokenizer_path
from menagerie.llm.transducer import CountingTransducer
from tests.llm.corpora import (
    normalize_documents,
    reference_token_ids,
    build_edge_case_documents,
    generate_text,
    rows,
    write_corpus,
)

EDGE_CASE_FRAGMENTS = [
    *"' s re ll r l the a aaaa ==== ! 1 ٣ é 漢 😀 <|endoftext|> <|end < |>".split(),
    *"  \n\t\xa0\x1c\x85\u3000\ufeff\0",
]


def reference_token_counts(texts) -> list[int]:
    return [len(ids) - 1 for ids in reference_token_ids(texts, queries.BYTE_TOKENIZER)]


def actual_token_counts(texts: list[str], chunk_size: int) -> list[int]:
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    return token_counts.count_block(
        tokenizer_path, chunk_size, pa.array(texts)
    ).to_pylist()


@pytest.mark.parametrize("chunk_size", [1, 3, 128])
def test_counts_are_independent_of_chunk_size(chunk_size):
    rng = Random(chunk_size)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 15)) for n in range(3000)]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(20)) for _ in range(100)
    ]
    texts += ["a" * 5000, " " * 3000, "=" * 4001, generate_text(rng, 2000)]
    assert actual_token_counts(texts, chunk_size) == reference_token_counts(texts)


def test_transducer_reset_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_ARCS", 10)
    for seed in range(3):
        texts = [generate_text(Random(seed), 50)]
        assert actual_token_counts(texts, 16) == reference_token_counts(texts)


def test_counts_match_reference_for_edge_case_documents(spark, tmp_path):
    documents = [*build_edge_case_documents(), (1, " a" * 1024), (2, " a" * 1025)]
    doc_ids, texts = zip(*normalize_documents(documents))
    assert rows(
        queries.token_counts(spark, write_corpus(tmp_path, documents))
    ) == Counter(
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(doc_ids, texts, reference_token_counts(texts))
    )


@pytest.mark.parametrize("size", range(10))
def test_prefix_scan_preserves_operand_order(size):
    letters = np.array([list("abcdefghi"[:size])], object)
    prefixes = ["abcdefghi"[: end + 1] for end in range(size)]
    assert token_counts.prefix_scan(letters, np.add).tolist() == [prefixes]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CountingTransducer(resolve_tokenizer_path(WORD_TOKENIZER))
