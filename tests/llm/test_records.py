"""Test the record file format, random-access round trips and corruption detection."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.errors import PythonException

from menagerie.llm import queries, records
from menagerie.llm.checksums import crc32c
from menagerie.llm.token_ids import resolve_tokenizer_path
from tests.llm.corpora import (
    create_corpus_df,
    normalize_documents,
    id_bytes,
    reference_token_ids,
    build_edge_case_documents,
    generate_text,
    rows,
    write_corpus,
)


def plain_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def append_checksum(message: bytes) -> bytes:
    crc = plain_crc32c(message)
    return message + struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def test_crc32c_matches_bitwise_reference():
    messages = [
        Random(size).randbytes(size) for size in (0, 1, 251, 252, 253, 256, 508, 3000)
    ]
    assert crc32c(messages).tolist() == list(map(plain_crc32c, messages))
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


def test_documents_are_read_back_in_id_order(spark, tmp_path):
    documents = [
        (n * 7 % 50, generate_text(Random(n), n)) for n in range(50)
    ] + build_edge_case_documents()
    doc_ids, texts = zip(*sorted(normalize_documents(documents)))
    expected_ids = reference_token_ids(texts)
    lengths = list(map(len, expected_ids))
    checksums = [zlib.crc32(id_bytes(ids)) for ids in expected_ids]
    result = queries.token_records(spark, write_corpus(tmp_path, documents))
    assert rows(result) == Counter(
        zip(doc_ids, accumulate(lengths, initial=0), lengths, checksums)
    )


@pytest.mark.parametrize("end_id, code", [(2, "H"), (70_000, "I")])
def test_framed_records_support_random_access_and_detect_corruption(
    spark, tmp_path, end_id, code
):
    texts = [generate_text(Random(n), n) for n in range(30)]
    output_dir = tmp_path / "out put"
    docs_df = create_corpus_df(spark, tmp_path, list(enumerate(texts)))
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    records.write_records(docs_df, str(output_dir), tokenizer_path, end_id, shards=3)

    expected_ids = [
        [*ids[:-1], end_id]
        for ids in reference_token_ids(texts, queries.BYTE_TOKENIZER)
    ]
    id_width = struct.calcsize(code)
    payloads = [
        struct.pack(f"<qB{len(ids)}{code}", doc_id, id_width, *ids)
        for doc_id, ids in enumerate(expected_ids)
    ]
    shards = sorted(output_dir.glob("shard-*"))
    assert b"".join(shard.read_bytes() for shard in shards) == b"".join(
        append_checksum(struct.pack("<Q", len(payload))) + append_checksum(payload)
        for payload in payloads
    )

    index_df = records.read_index(spark, str(output_dir))
    shuffled_rows = records.read_records(
        records.shuffle_index(index_df, seed=1), str(output_dir)
    ).collect()
    actual = [(row.doc_id, row.ids) for row in shuffled_rows]
    assert actual != sorted(actual) == list(enumerate(map(id_bytes, expected_ids)))
    with pytest.raises(FileExistsError):
        records.write_records(docs_df, str(output_dir), tokenizer_path)

    # Flip one bit to simulate corruption.
    corrupted = bytearray(shards[1].read_bytes())
    corrupted[25] ^= 1
    shards[1].write_bytes(corrupted)
    with pytest.raises(PythonException, match="CorruptRecordError"):
        records.read_records(index_df, str(output_dir)).collect()
