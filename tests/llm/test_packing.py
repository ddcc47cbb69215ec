"""Test that packing assigns each token to one piece, respects limits and needs little padding."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from menagerie.llm import packing, queries
from menagerie.llm.token_ids import (
    WORD_TOKENIZER,
    CachedWordEncoder,
    resolve_tokenizer_path,
)
from menagerie.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    normalize_documents,
    id_bytes,
    reference_token_ids,
    build_edge_case_documents,
    generate_text,
    rows,
    write_corpus,
)


def test_pieces_cover_each_document_and_fill_sequences_without_gaps(spark, tmp_path):
    rng = Random(1)
    documents = [
        (n, generate_text(rng, rng.randrange(900))) for n in range(300)
    ] + build_edge_case_documents()
    pieces = queries.packed_pieces(spark, write_corpus(tmp_path, documents)).collect()

    doc_ids, texts = zip(*normalize_documents(documents))
    expected = Counter(
        (doc_id, start, len(chunk), zlib.crc32(id_bytes(chunk)), len(ids))
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
        for start in range(0, len(ids), 4096)
        for chunk in [ids[start : start + 4096]]
    )
    assert Counter(piece[:5] for piece in pieces) == expected

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096
    assert sum(sequence_lengths.values()) / (4096 * len(sequence_lengths)) > 0.98


def test_instruction_packing_respects_token_segment_and_loss_token_limits(spark):
    rng = Random(2)
    limits = packing.SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    # Synthetic prompt-response pairs.
    pairs = [
        (n, generate_text(rng, n % 50), generate_text(rng, rng.randrange(25)))
        for n in range(150)
    ]
    docs_df = create_local_dataframe(
        spark, [*pairs, (150, None, None)], "doc_id long, ask string, text string"
    )
    examples_df = packing.tokenize_examples(
        docs_df, resolve_tokenizer_path(WORD_TOKENIZER), prompt="ask"
    )
    packed_df = packing.pack(
        packing.split_into_pieces(examples_df, limits), limits, pool_size=64
    )

    pieces_by_doc = defaultdict(dict)
    loss_tokens = Counter()
    for sequence in packing.build_sequences(packed_df, limits, pad_id=7).collect():
        segments, ids = sequence.segments, np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == 128 and len(segments) <= 4
        assert sum(segment.loss_tokens for segment in segments) <= 48
        assert set(ids[sum(segment.length for segment in segments) :]) <= {7}
        for segment in segments:
            pieces_by_doc[segment.doc_id][segment.start] = ids[
                segment.offset : segment.offset + segment.length
            ]
            loss_tokens[segment.doc_id] += segment.loss_tokens
    _, prompts, responses = zip(*pairs, (150, "", ""))
    for doc_id, (prompt_ids, response_ids) in enumerate(
        zip(reference_token_ids(prompts), reference_token_ids(responses))
    ):
        assert (
            sum((ids for _, ids in sorted(pieces_by_doc[doc_id].items())), [])
            == prompt_ids[:-1] + response_ids
        )
        assert loss_tokens[doc_id] == len(response_ids)


def test_dot_product_placement_pairs_complementary_items():
    demands = np.array([[6, 6, 4, 4], [1, 1, 1, 1], [1, 6, 4, 1]])
    bins, offsets = packing.place_by_dot_product(demands, np.array([10, 9, 7]))
    assert bins.tolist() == [1, 0, 1, 0]
    assert offsets.tolist() == [4, 0, 0, 6]


def test_rejects_piece_exceeding_sequence_limits():
    with pytest.raises(ValueError, match="exceeds"):
        packing.place_by_dot_product(np.array([[5], [1], [5]]), np.array([9, 9, 4]))


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0L AS start", "1000 + id % 2 AS length", "9L AS loss_tokens"
    )
    single_partition_df, multi_partition_df = (
        packing.pack(pieces_df.repartition(n), pool_size=100) for n in (1, 5)
    )
    assert rows(single_partition_df) == rows(multi_partition_df)


def test_pack_avoids_collect_list_and_preserves_extra_columns(spark):
    pieces_df = spark.range(300).selectExpr(
        "id AS doc_id",
        "0L AS start",
        "id + 1 AS length",
        "1L AS loss_tokens",
        "nullif(id % 3, 0) AS pool",
        "array(string(id)) AS row",
        "'stale' AS offset",
    )
    packed_df = packing.pack(pieces_df, pool_size=50)
    assert (
        "collect_list" not in packed_df._jdf.queryExecution().executedPlan().toString()
    )
    assert packed_df.dtypes[-2:] == [("sequence_id", "bigint"), ("offset", "bigint")]
    passthrough_df = packed_df.drop("sequence_id", "offset")
    assert sorted(passthrough_df.collect()) == sorted(
        pieces_df.drop("offset").collect()
    )


def test_cache_eviction_does_not_change_token_ids():
    def encode_as_bytes(words):
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    rng = Random(3)
    encoder = CachedWordEncoder(encode_as_bytes, capacity=5)
    for _ in range(20):
        word_lists = [
            generate_text(rng, rng.randrange(6)).encode().split() for _ in range(4)
        ]
        ids = encoder.encode(pa.array(word_lists, pa.list_(pa.binary())))
        assert ids.to_pylist() == [list(b"".join(words)) for words in word_lists]
