"""Test that token IDs match the tokenizers library without a full encode call per new word."""

from __future__ import annotations

from itertools import product
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from menagerie.llm import token_ids
from menagerie.llm.token_ids import (
    WORD_TOKENIZER,
    CachedWordEncoder,
    encode_block,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    SYLLABLES,
    normalize_documents,
    id_bytes,
    build_edge_case_documents,
    generate_text,
)


def reference_id_bytes(path: str, texts: list[str]) -> list[bytes]:
    tokenizer = Tokenizer.from_file(path)
    return [
        id_bytes(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]


def test_model_is_called_once_per_uncached_pre_token(monkeypatch, tmp_path):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    tokenizer_spy = Mock(wraps=Tokenizer.from_file(path))
    monkeypatch.setattr(token_ids, "Tokenizer", Mock(from_file=lambda _: tokenizer_spy))
    words = sorted(set(map("".join, product(SYLLABLES, repeat=2))))

    # Encoders are cached by path, so a new path gives an encoder with an empty word cache.
    for texts in (
        [f"{word}, {word}." for word in words],
        [f"{word.title()}." for word in words],
    ):
        ids = encode_block(str(tmp_path / WORD_TOKENIZER), pa.array(texts))
        assert ids.to_pylist() == reference_id_bytes(path, texts)
    assert tokenizer_spy.encode_batch_fast.call_count == 0
    assert tokenizer_spy.model.tokenize.call_count == len([*words, ",", "."])


def test_ids_match_library_for_code_points_below_u2200():
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    texts = [
        f"{char} A{char}b 1{char}{char}2 .{char}'S {char}\u0301"
        for char in map(chr, range(0x2200))
    ]
    assert encode_block(path, pa.array(texts)).to_pylist() == reference_id_bytes(
        path, texts
    )


def test_preserves_word_order_in_mixed_ascii_and_unicode_text():
    rng = Random(1)
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    # Fragments for generating synthetic garbled text.
    fragments = [
        *"aZ7's.é漢Σİ’  \t\n\x00\x1c\x85\xa0\u0301\u2028",
        "'LL",
        "<|endoftext|>",
    ]
    garbled_texts = ["".join(rng.choices(fragments, k=n)) for n in range(300)]
    edge_case_texts = [
        text for _, text in normalize_documents(build_edge_case_documents())
    ]
    for texts in (
        ["漢字"],
        [""],
        ["<|ENDOFTEXT|>"],
        garbled_texts,
        edge_case_texts,
        garbled_texts,
    ):
        assert encode_block(path, pa.array(texts)).to_pylist() == reference_id_bytes(
            path, texts
        )


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", None),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFKD()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.Whitespace()
        ),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("kalo", normalized=True)]),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("ré.", normalized=False)]),
    ],
)
def test_ids_match_library_for_custom_tokenizer_configs(tmp_path, change):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    change(tokenizer)
    tokenizer.save(path := str(tmp_path / "changed.json"))
    texts = [generate_text(Random(2), 300), "KALOmi It's 2024, miré."]
    assert encode_block(path, pa.array(texts)).to_pylist() == reference_id_bytes(
        path, texts
    )


def test_encodes_only_uncached_words():
    encode_calls = []

    def encode_as_bytes(words):
        encode_calls.append(words.to_pylist())
        return pa.array(map(list, encode_calls[-1]), pa.list_(pa.int32()))

    encoder = CachedWordEncoder(encode_as_bytes, capacity=2)
    for text in (b"", b"a b b c c", b"c b", b"", b"d c a b"):
        ids = encoder.encode(pa.array([text.split()], pa.list_(pa.binary())))
        assert ids.to_pylist() == [list(text.replace(b" ", b""))]
    assert encode_calls == [[b"a", b"b", b"c"], [b"d", b"a"]]
