"""Test suffix arrays and repeated-passage removal against brute-force references."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import accumulate, compress
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from menagerie.llm import queries
from menagerie.llm.repeated_passages import remove_repeated_passages
from menagerie.llm.suffix_array import suffix_arrays
from tests.llm.corpora import (
    create_corpus_df,
    normalize_documents,
    apply_random_edits,
    build_edge_case_documents,
    generate_text,
    rows,
    write_corpus,
)


def reference_passage_removal(documents: list, window: int):
    """Yield each document's ID, original bytes, removed spans and retained bytes."""
    encoded_docs = [
        (doc_id, text.encode()) for doc_id, text in normalize_documents(documents)
    ]
    window_counts = Counter(
        text[start : start + window]
        for _, text in encoded_docs
        for start in range(len(text) - window + 1)
    )
    for doc_id, text in encoded_docs:
        keep_mask = bytearray([1] * len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                keep_mask[start : start + window] = bytes(window)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, text, spans, bytes(compress(text, keep_mask))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 1, 1, 255]), max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    lengths = list(map(len, texts))
    suffix_order = suffix_arrays(np.array(sum(texts, []), np.uint8), np.array(lengths))
    assert suffix_order.tolist() == [
        start + offset
        for start, text in zip(accumulate(lengths, initial=0), texts)
        for _, offset in sorted((text[offset:], offset) for offset in range(len(text)))
    ]


def test_removal_matches_reference_for_duplicates_shared_passages_and_edge_cases(
    spark, tmp_path
):
    rng = Random(1)
    base_text = generate_text(rng, 500)
    passage = generate_text(rng, 80)
    window_text = "".join(rng.choices("xyz", k=400))
    texts = [apply_random_edits(rng, base_text, n % 6) for n in range(25)]
    texts += [
        f"{generate_text(rng, n)} {passage} {generate_text(rng, 40 - n)}"
        for n in range(40)
    ]
    texts += [
        f"1{window_text}2",
        f"3{window_text}4",
        f"5{window_text[:399]}6",
        window_text[:200],
        window_text[200:],
        "ab" * 201,
    ]
    documents = [*enumerate(texts), *build_edge_case_documents()]

    result = queries.repeated_passage_removal(spark, write_corpus(tmp_path, documents))
    assert rows(result) == Counter(
        (
            doc_id,
            len(text),
            len(text) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, text, spans, retained_bytes in reference_passage_removal(
            documents, 400
        )
    )


@pytest.mark.parametrize("window, group_size", [(17, 2), (9, 1000)])
def test_removed_spans_match_reference_regardless_of_group_size(
    spark, tmp_path, window, group_size
):
    rng = Random(window)
    alphabet = "aé" if window > 10 else "abé"
    documents = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(90)))) for n in range(60)
    ]
    result = remove_repeated_passages(
        create_corpus_df(spark, tmp_path, documents), window, group_size
    )
    assert sorted(
        map(tuple, result.select("doc_id", "removed", "kept", "key").collect())
    ) == [
        (doc_id, spans, retained_bytes, "other")
        for doc_id, _, spans, retained_bytes in reference_passage_removal(
            documents, window
        )
    ]
