"""Test per-document counts against brute force, and frequent-line removal per host."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from menagerie.llm import queries
from menagerie.llm.line_frequency import LineThresholds, remove_frequent_lines
from tests.llm.corpora import (
    create_corpus_df,
    normalize_documents,
    build_edge_case_documents,
    generate_text,
    rows,
    write_corpus,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_and_only_failed_or_depleted_documents_are_dropped(
    spark, tmp_path
):
    rng = Random(1)
    fragments, boilerplate = [
        "a ",
        "a ",
        "a ",
        "a ",
        "b#\t",
        "\n",
        "é<\r\n",
    ], generate_text(rng, 26)
    documents = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(80)
    ] + build_edge_case_documents()
    hosts = [f"host {doc_id}" for doc_id, _ in documents] + ["shop"] * 12
    documents += [
        (100 + n, f"{boilerplate}\n{generate_text(rng, 3 if n == 0 else 60)}")
        for n in range(12)
    ]

    result = queries.line_frequency_verdicts(
        spark, write_corpus(tmp_path, documents, hosts)
    )
    assert rows(result) == Counter(
        (doc_id, *counts, not counts[-1] and doc_id != 100, int(100 <= doc_id < 112))
        for doc_id, text in normalize_documents(documents)
        for counts in [reference_counts(text)]
    )


def test_line_frequency_counts_distinct_documents_per_host(spark, tmp_path):
    cases = [
        (1, "a", "Page 1  of 9\nthe first story", "the first story", False),
        (
            2,
            "a",
            "a second story\n\n page 22 OF 9\r\npage 3 of 9",
            "a second story\n",
            False,
        ),
        (3, "a", "page 3 of 9\nx", "x", True),
        (4, "b", "page 4 of 9\npage 5 of 9\npage 6 of 9", None, False),
        (5, "b", "page 5 of 9", None, False),
        (5, "b", "page 5 of 9", None, False),
        (6, None, "home", "", True),
        (7, None, "home\n\nseven", "\nseven", False),
        (8, None, "HOME\n\neight", "\neight", False),
        (9, "", "home", None, False),
        (10, "a", "", None, False),
    ]
    docs_df = create_corpus_df(
        spark,
        tmp_path,
        [(case[0], case[2]) for case in cases],
        sources=[case[1] for case in cases],
    )
    result = remove_frequent_lines(docs_df, limits=LineThresholds(least_docs=2))
    assert rows(result, "doc_id", "clean_text", "depleted", "host") == Counter(
        (doc_id, text if clean_text is None else clean_text, depleted, "other")
        for doc_id, _, text, clean_text, depleted in cases
    )


def test_frequency_threshold_scales_with_host_size_up_to_cap(spark, tmp_path):
    host_counts = {"small": (10, 3), "medium": (20, 3), "large": (60, 6)}
    hosts = [host for host, (n_docs, _) in host_counts.items() for _ in range(n_docs)]
    texts = [
        "menu\n" * (n < n_with_menu) + "x" * (n + 1)
        for n_docs, n_with_menu in host_counts.values()
        for n in range(n_docs)
    ]
    docs_df = create_corpus_df(spark, tmp_path, list(enumerate(texts)), sources=hosts)
    result = remove_frequent_lines(
        docs_df, limits=LineThresholds(0.2, least_docs=1, most_docs=5)
    )
    removed_by_host = dict(result.groupBy("source").sum("n_lines_removed").collect())
    assert removed_by_host == {"small": 3, "medium": 0, "large": 6}
