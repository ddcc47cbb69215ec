"""Test the grouped prefix-filter join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from menagerie.llm import queries
from menagerie.llm.jaccard_join import (
    SimilarityConfig,
    find_similar_components,
    find_similar_pairs,
)
from tests.llm.corpora import (
    create_corpus_df,
    normalize_documents,
    apply_random_edits,
    build_edge_case_documents,
    generate_text,
    rows,
    write_corpus,
)


def reference_components(documents: list, width: int, percent: int) -> Counter:
    shingles = {}
    for doc_id, text in normalize_documents(documents):
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return Counter(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]))
        for doc_id, _ in normalize_documents(documents)
    )


def test_components_match_reference_for_clusters_chains_and_edge_cases(spark, tmp_path):
    rng = Random(1)
    texts = []
    for size, cluster_size in ((150, 120), (40, 30), (900, 20), (8, 10)):
        base_text = generate_text(rng, size)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 2 + size // 30))
            for _ in range(cluster_size)
        ]
    for _ in range(25):
        texts.append(
            apply_random_edits(
                rng, texts[-1] if len(texts) > 180 else generate_text(rng, 120), 2
            )
        )
    passage = generate_text(rng, 60)
    words = [f"w{n}" for n in range(200)]
    texts += [f"{generate_text(rng, n)} {passage}" for n in range(0, 60, 2)]
    # Threshold boundary: sharing 85 of 100 shingles is a match, but 84 is not.
    texts += map(" ".join, (words[:103], words[:88], words[97:], words[97:184]))
    rng.shuffle(texts)
    documents = [*enumerate(texts), *build_edge_case_documents()]

    result = queries.near_duplicate_components(spark, write_corpus(tmp_path, documents))
    assert rows(result) == reference_components(documents, 4, 85)


@pytest.mark.parametrize("width, percent", [(1, 70), (2, 50)])
def test_components_match_reference_for_small_sets_of_frequent_shingles(
    spark, tmp_path, width, percent
):
    rng = Random(width)
    vocabulary = "abcdefghijklmnopqrstuvwx"[: 24 // width**2]
    documents = [(n, " ".join(rng.choices(vocabulary, k=n % 23))) for n in range(250)]
    result = find_similar_components(
        create_corpus_df(spark, tmp_path, documents), SimilarityConfig(width, percent)
    )
    assert rows(result) == reference_components(documents, width, percent)


def test_returns_all_similar_pairs_within_a_component(spark, tmp_path):
    rng = Random(1)
    base_words = [f"w{n}" for n in range(20)]
    word_lists = [[*base_words, f"own{n}"] for n in range(12)] * 2
    word_lists += [rng.choices("abcdefghijklmnop", k=n % 23) for n in range(150)]
    docs_df = create_corpus_df(
        spark, tmp_path, list(enumerate(map(" ".join, word_lists)))
    )
    pairs_df, membership_df = find_similar_pairs(
        docs_df, SimilarityConfig(width=1, percent=70)
    )

    word_sets = list(map(set, word_lists))
    set_ids = [
        word_sets.index(word_set) if word_set else doc_id
        for doc_id, word_set in enumerate(word_sets)
    ]
    assert rows(membership_df) == Counter(enumerate(set_ids))
    assert rows(pairs_df) == Counter(
        (src, dst)
        for src, dst in combinations(sorted(set(set_ids)), 2)
        if word_sets[src]
        and 100 * len(word_sets[src] & word_sets[dst])
        >= 70 * len(word_sets[src] | word_sets[dst])
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
