"""Test identifier detection against reference regexes, and term redaction by disclosure risk.

All names, addresses and numbers in these tests are synthetic.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import product
from math import log
from random import Random

import pytest

from corpus_pipeline import remove_personal_data
from menagerie.llm import queries
from menagerie.llm.corpus import read_table
from menagerie.llm.sanitisation import DisclosurePolicy, sanitise
from tests.llm.corpora import (
    create_corpus_df,
    normalize_documents,
    build_edge_case_documents,
    rows,
    write_corpus,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_report(text: str) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    formatted_spans = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    kind_counts = Counter(kind for kind, _, _ in spans)
    return (
        *(kind_counts[kind] for kind in REFERENCE_PATTERNS),
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
    )


def reference_sanitised_texts(texts: list[str], threshold: float) -> list[str]:
    """Sanitise texts by scoring all (email, term) pairs. Emails must be the only identifiers."""

    def generalise(term: str) -> str:
        return f"{term[:3]}*" if len(term) > 3 else term

    entity_doc_freq = Counter()
    term_doc_freq = Counter()
    pair_doc_freq = Counter()
    for text in texts:
        entities = {word for word in text.split() if "@" in word}
        terms = {
            term
            for word in set(text.split()) - entities
            for term in (word, generalise(word))
        }
        entity_doc_freq.update(entities)
        term_doc_freq.update(terms)
        pair_doc_freq.update(product(entities, terms))
    risky_terms = {
        term
        for (entity, term), cooccurrences in pair_doc_freq.items()
        if cooccurrences >= 3
        and 1
        + log(cooccurrences / term_doc_freq[term])
        / log(len(texts) / entity_doc_freq[entity])
        > threshold
    }

    def sanitise_word(word: str) -> str:
        if word in risky_terms:
            return "[REDACTED]" if generalise(word) in risky_terms else generalise(word)
        return "[EMAIL]" if "@" in word else word

    return [" ".join(map(sanitise_word, text.split())) for text in texts]


def test_detected_identifiers_match_reference_patterns(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *"a@b.example 10.0.0.255 1.2.3.256 0001.2.3.4 4111-1111-1111-1111 4111111111111112".split(),
        *("+1 (555) 010-0199", "+123456789015", "000000", *"@.+_-1 😀\nx\ufeff"),
    ]
    texts = ["".join(rng.choices(fragments, k=n % 12)) for n in range(400)]
    texts += [
        "1 " * 50_000,
        "a" * 9000 + " @",
        "a@b" + ".c" * 30_000,
        "é a@b.example " * 3000,
    ]
    documents = [*enumerate(texts), *build_edge_case_documents()]

    result = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents)
    ).collect()
    assert Counter(row[:6] for row in result) == Counter(
        (doc_id, *reference_report(text))
        for doc_id, text in normalize_documents(documents)
    )
    for row in result:
        identifier_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("term")
        )
        assert hashlib.sha256(identifier_spans.encode()).hexdigest() == row.base_sha256


def test_risky_terms_are_generalised_or_redacted(spark, tmp_path):
    prefix, redacted_prefix = (word + " the" * 80 for word in ("Farword", "[REDACTED]"))
    cases = [
        *[("the quiet river", None)] * 60,
        ("😀 Quillfeather, zyx: qf@mail.example", "😀 qui*, [REDACTED]: [EMAIL]"),
        (
            f"{prefix} zyx QF@mail.example quillfeather",
            f"{redacted_prefix} [REDACTED] [EMAIL] qui*",
        ),
        (f"{prefix} qf@mail.example once", f"{redacted_prefix} [EMAIL] once"),
        (
            f"{prefix} quillfeather qf@mail.example zyx",
            f"{redacted_prefix} qui* [EMAIL] [REDACTED]",
        ),
        ("zyx the river", "[REDACTED] the river"),
        (
            "\ufeff+1 555.010.01.99 or +123456789015\ufeff",
            "\ufeff[PHONE] or [PHONE]\ufeff",
        ),
        (None, None),
    ]
    documents = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    docs_df = create_corpus_df(spark, tmp_path, [*documents, documents[65]])
    result = sanitise(docs_df, DisclosurePolicy(threshold=0.85))
    expected = [
        (doc_id, sanitised or text, "other")
        for doc_id, (text, sanitised) in enumerate(cases)
    ]
    assert rows(result, "doc_id", "sanitised_text", "term") == Counter(
        [*expected, expected[65]]
    )


def test_risky_terms_are_sanitised_in_documents_without_identifiers(spark, tmp_path):
    texts = [
        "ask Quillfeather",
        *["Quillfeather qf@mail.example"] * 3,
        *["a quiet river"] * 96,
    ]
    corpus_dir = write_corpus(tmp_path, list(enumerate(texts)))

    expected_spans = ["term:4:16", *["term:0:12,email:13:28"] * 3, *[""] * 96]
    report_df = queries.personal_data_spans(spark, corpus_dir)
    assert rows(report_df, "doc_id", "spans") == Counter(enumerate(expected_spans))

    expected_texts = ["ask qui*", *["qui* [EMAIL]"] * 3, *texts[4:]]
    sanitised_df = remove_personal_data(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert rows(sanitised_df, "doc_id", "text") == Counter(enumerate(expected_texts))


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_sanitisation_matches_all_pairs_reference_at_any_term_distance(
    spark, tmp_path, threshold
):
    rng, texts = Random(1), ["the river"] * 100
    for person_id in range(40):
        name = f"n{person_id // 3:02d}name{person_id}"
        for _ in range(1 + person_id % 9):
            header = [name] * (rng.random() < 0.8)
            body = [f"w{rng.randrange(150)}" for _ in range(4)] + ["the"] * 100
            footer = [f"{name}@mail.example"] * 2 + ["desk@mail.example"] * (
                rng.random() < 0.2
            )
            texts.append(" ".join(header + body + footer))
        texts += [f"ask {name}"] * (person_id % 7)
    texts += ["ask zyx", *[f"zyx{' the' * 100} qf@mail.example"] * 4]

    docs_df = create_corpus_df(spark, tmp_path, list(enumerate(texts)))
    expected = reference_sanitised_texts(texts, threshold)
    assert "ask [REDACTED]" in expected
    result = sanitise(docs_df, DisclosurePolicy(threshold=threshold))
    assert rows(result, "doc_id", "sanitised_text") == Counter(enumerate(expected))
