"""Read and write token ids as length-delimited records, with an index for random access.

All numbers are little-endian, and records use TFRecord framing::

    record  = uint64 payload length, uint32 length checksum, payload, uint32 payload checksum
    payload = int64 doc_id, uint8 bytes per id (2 or 4), ids

Checksums are masked CRC-32C. Records are sorted by ``doc_id`` across ``shard-NNNNNN.records``
files. The Parquet table ``index`` stores each record's doc_id, shard, byte offset, size,
``n_tokens`` and global token offset (``start``). It is written last and marks the output complete.
"""

from __future__ import annotations

import struct
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from menagerie.llm.batches import Batches, blocks, map_batches, sizes_to_starts
from menagerie.llm.checksums import masked_crc32c
from menagerie.llm.corpus import select_texts
from menagerie.llm.token_ids import END_ID, ID_BYTES, CACHE_BLOCK_BYTES, encode_block
from menagerie.session import shuffle_partitions
from menagerie.sources.files import file_system
from menagerie.sources.location import Location
from menagerie.sources.scratch import WorkingTables

INDEX_SCHEMA = (
    "doc_id long, shard long, offset long, size long, n_tokens long, start long"
)

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<qB")


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def write_records(
    docs: DataFrame,
    records_dir: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shards: int | None = None,
) -> None:
    """Write one record per document to a new or empty directory shared by all executors.

    Null or empty text is encoded as just ``end_id``, long texts are not split, and duplicate rows
    each get a record. Rows with a null ``doc_id`` are dropped and extra columns are ignored; empty
    input gives an empty index. ``shards`` defaults to the number of shuffle partitions. Each task
    writes to a unique temporary file and then renames it, so retries are idempotent.
    """
    spark = docs.sparkSession
    target = Location(spark, records_dir)
    if target.glob("*"):
        raise FileExistsError(f"{target} is not empty")
    target.make_folder()
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(shards or shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_partition = partial(_write_shard, target.uri, tokenizer_path, end_id)
    with WorkingTables(spark) as tables:
        entries = tables.store(map_batches(sorted_docs, write_partition, INDEX_SCHEMA))
        # One row per shard, so both the unpartitioned window and the broadcast stay small.
        shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
        token_offset = F.sum("total").over(Window.orderBy("shard")) - col("total")
        shard_offsets = broadcast(
            shard_totals.select("shard", token_offset.alias("base"))
        )
        index = entries.join(shard_offsets, "shard").withColumn(
            "start", col("start") + col("base")
        )
        index.select(entries.columns).write.parquet((target / "index").uri)


def read_index(spark: SparkSession, records_dir: str) -> DataFrame:
    """Read the Parquet index of a records directory."""
    return spark.read.schema(INDEX_SCHEMA).parquet(
        (Location(spark, records_dir) / "index").pattern
    )


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Return index rows in a seeded pseudo-random order for one epoch, without moving records."""
    sort_key = xxhash64(lit(seed), "start")
    n_partitions = shuffle_partitions(index.sparkSession)
    return index.repartitionByRange(n_partitions, sort_key).sortWithinPartitions(
        sort_key, "start"
    )


def read_records(index: DataFrame, records_dir: str) -> DataFrame:
    """Read the records (doc_id, start, ids) referenced by ``index``, preserving its row order.

    ``ids`` are little-endian 32-bit integers. A corrupt record fails the read.
    """
    read_partition = partial(
        _read_entries, Location(index.sparkSession, records_dir).uri
    )
    entries = index.select("shard", "offset", "size", "start")
    return map_batches(entries, read_partition, "doc_id long, start long, ids binary")


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Wrap each payload in a TFRecord frame with a length prefix and checksums."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    parts = zip(lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads))
    return [
        length + _CHECKSUM.pack(length_crc) + payload + _CHECKSUM.pack(payload_crc)
        for length, length_crc, payload, payload_crc in parts
    ]


def _write_shard(
    records_dir: str, tokenizer_path: str, end_id: int, batches: Batches
) -> Batches:
    shard = TaskContext.get().partitionId()
    fs = file_system(records_dir)
    path = _shard_filename(shard)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    token_offset = 0
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    with fs.open_output_stream(temp_path) as file:
        for batch in batches:
            for rows in blocks(
                pc.binary_length(batch["text"]).to_numpy(), CACHE_BLOCK_BYTES
            ):
                block = batch[rows]
                ids = [
                    encoded + end_bytes
                    for encoded in encode_block(
                        tokenizer_path, block["text"]
                    ).to_pylist()
                ]
                records = frame_records(
                    list(map(_serialize, block["doc_id"].to_pylist(), ids))
                )
                sizes = np.array(list(map(len, records)))
                token_counts = np.array(list(map(len, ids))) // ID_BYTES
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "shard": np.full(len(sizes), shard),
                        "offset": file.tell() + sizes_to_starts(sizes),
                        "size": sizes,
                        "n_tokens": token_counts,
                        "start": token_offset + sizes_to_starts(token_counts),
                    }
                )
                file.write(b"".join(records))
                token_offset += token_counts.sum()
    fs.move(temp_path, path)


def _read_entries(records_dir: str, batches: Batches) -> Batches:
    fs = file_system(records_dir)
    for batch in batches:
        for rows in blocks(batch["size"].to_numpy()):
            shards, offsets, sizes, starts = (
                column.to_numpy() for column in batch[rows].columns
            )
            records = np.empty(len(shards), object)
            for shard in np.unique(shards):
                with fs.open_input_file(_shard_filename(shard)) as file:
                    for i in np.flatnonzero(shards == shard):
                        records[i] = file.read_at(sizes[i], offsets[i])

            payloads = [
                record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
                for record in records
            ]
            for record, expected, shard, offset in zip(
                records, frame_records(payloads), shards, offsets
            ):
                if record != expected:
                    raise CorruptRecordError(
                        f"shard {shard} of {records_dir}, at byte {offset}"
                    )
            doc_ids, ids = zip(*map(_deserialize, payloads))
            yield pa.record_batch({"doc_id": doc_ids, "start": starts, "ids": ids})


def _serialize(doc_id: int, ids: bytes) -> bytes:
    token_ids = np.frombuffer(ids, "<u4")
    bytes_per_id = 2 if token_ids.max() < 1 << 16 else 4
    return (
        _PAYLOAD_HEADER.pack(doc_id, bytes_per_id)
        + token_ids.astype(f"<u{bytes_per_id}").tobytes()
    )


def _deserialize(payload: bytes) -> tuple[int, bytes]:
    doc_id, bytes_per_id = _PAYLOAD_HEADER.unpack_from(payload)
    token_ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_PAYLOAD_HEADER.size)
    return doc_id, token_ids.astype("<u4").tobytes()


def _shard_filename(shard: int) -> str:
    return f"shard-{shard:06d}.records"
