"""Test Unigram encoding against SentencePiece and brute force, and encode/decode round trips."""

from __future__ import annotations

import hashlib
import struct
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from menagerie.llm import queries, unigram
from menagerie.llm.double_array import DoubleArrayTrie
from menagerie.llm.token_ids import resolve_tokenizer_path
from menagerie.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    create_corpus_df,
    normalize_documents,
    build_edge_case_documents,
    generate_text,
    rows,
    write_corpus,
)

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def build_unigram_model(
    piece_scores: dict[str, float], byte_fallback: bool, remove_extra_whitespaces: bool
) -> bytes:
    """Build a synthetic Unigram model in SentencePiece's protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    entries = [
        encode_piece("<unk>", 0, UNKNOWN),
        encode_piece("<s>", 0, CONTROL),
        encode_piece("</s>", 0, CONTROL),
    ]
    entries += [
        encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)
    ]
    entries += [
        encode_piece(text, score, NORMAL) for text, score in piece_scores.items()
    ]
    trainer_spec = encode_field(2, bytes([0x18, 1, 0x98, 0x02, byte_fallback]))
    return (
        b"".join(entries)
        + trainer_spec
        + encode_field(
            3, encode_field(1, b"identity") + bytes([0x20, remove_extra_whitespaces])
        )
    )


@pytest.mark.parametrize(
    "byte_fallback, squeeze, inner_marker",
    [(True, False, ""), (True, True, "▁"), (False, False, "")],
)
def test_ids_match_sentencepiece_for_unigram_model(
    tmp_path, byte_fallback, squeeze, inner_marker
):
    rng = Random(1)
    piece_texts = (
        rng.choice(("", "▁")) + "".join(rng.choices(f"abé{inner_marker}", k=size % 5))
        for size in range(300)
    )
    piece_scores = {text: -rng.uniform(1, 9) for text in piece_texts if text}
    path = tmp_path / "made_up.model"
    path.write_bytes(build_unigram_model(piece_scores, byte_fallback, squeeze))
    reference = SentencePieceProcessor(model_file=str(path))
    model = unigram.UnigramModel(str(path))

    texts = ["".join(rng.choices("aabbé  😀", k=rng.randrange(15))) for _ in range(500)]
    encoded = model.encode(pa.array(texts))
    # SentencePiece sums in single precision, so piece order may differ when total scores tie.
    assert list(map(sorted, encoded.to_pylist())) == list(
        map(sorted, reference.encode(texts))
    )
    assert [
        text_bytes.decode() for text_bytes in model.decode(encoded).to_pylist()
    ] == [reference.decode(ids) if ids else "" for ids in encoded.to_pylist()]


def test_selects_highest_scoring_segmentation():
    path = resolve_tokenizer_path(queries.PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=path)
    piece_scores = {
        reference.id_to_piece(piece_id): reference.get_score(piece_id)
        for piece_id in range(259, len(reference))
    }
    texts = [generate_text(Random(seed), 12) for seed in range(40)]
    for text, ids in zip(
        texts, unigram.UnigramModel(path).encode(pa.array(texts)).to_pylist()
    ):
        escaped_text, best_scores = f" {text}".replace(" ", "▁"), [0.0]
        for end in range(1, len(escaped_text) + 1):
            best_scores.append(
                max(
                    best_scores[start]
                    + piece_scores.get(escaped_text[start:end], -np.inf)
                    for start in range(end)
                )
            )
        assert sum(map(reference.get_score, ids)) == best_scores[-1]
        assert reference.decode(ids) == text


def test_edge_case_documents_round_trip_exactly(spark, tmp_path):
    result = queries.sentence_pieces(
        spark, write_corpus(tmp_path, build_edge_case_documents())
    )
    assert rows(
        result, "doc_id", "decoded_sha256", "round_trip", result.n_pieces > 0
    ) == Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest(), True, text != "")
        for doc_id, text in normalize_documents(build_edge_case_documents())
    )


def test_separate_encode_and_decode_calls_round_trip(spark, tmp_path):
    path = resolve_tokenizer_path(queries.PIECE_MODEL)
    encoded_df = unigram.encode(
        create_corpus_df(spark, tmp_path, build_edge_case_documents()), path
    )
    decoded_col = unigram.decode(col("piece_ids"), path)
    assert rows(encoded_df, "doc_id", decoded_col) == Counter(
        normalize_documents(build_edge_case_documents())
    )


def test_decode_drops_control_pieces_and_replaces_invalid_utf8(spark):
    ids_df = create_local_dataframe(
        spark, [([1, 264, 2],), ([3 + 0xFF],), (None,)], "ids array<int>"
    )
    decoded_df = ids_df.select(
        unigram.decode(col("ids"), resolve_tokenizer_path(queries.PIECE_MODEL))
    )
    assert [text for (text,) in decoded_df.collect()] == ["a", "�", ""]


def test_trie_finds_every_key_at_every_position():
    rng = Random(2)
    key_to_id = {
        bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 5))): n for n in range(200)
    }
    data = bytes(rng.choices(b"\x00abc\xff", k=300))
    starts = np.arange(len(data))
    limits = np.minimum(starts + 4, len(data))
    matches = DoubleArrayTrie(key_to_id).find_all(
        np.frombuffer(data, np.uint8), starts, limits
    )
    assert sorted(matches.T.tolist()) == [
        [start, end, key_to_id[data[start:end]]]
        for start in starts
        for end in range(start + 1, limits[start] + 1)
        if data[start:end] in key_to_id
    ]
