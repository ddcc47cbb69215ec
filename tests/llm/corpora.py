"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from menagerie.llm.corpus import read_table
from menagerie.llm.token_ids import END_ID, WORD_TOKENIZER, resolve_tokenizer_path

Document = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ter an ous ré ñu ble sch in the".split()

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "Kept anchor clean_text content count digest edition fields file first group host ids key "
    "keep_id label length line n_tokens note offset piece_ids pool removed row score sequence_id "
    "sieve_word size spans start stats term token _salt"
).split()


def generate_text(rng: Random, num_words: int) -> str:
    """Generate multiline text with sentences of random synthetic words."""
    parts = []
    for index in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 3, 4))))
        parts.append(word.capitalize() if index % 9 == 0 else word)
        parts.append(".\n" if index % 27 == 26 else ". " if index % 9 == 8 else " ")
    return "".join(parts).rstrip()


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        replacement = [generate_text(rng, 1) + "x"] * rng.randrange(2)
        words[index : index + rng.randrange(2)] = replacement
    return " ".join(words)


def build_edge_case_documents() -> list[Document]:
    """Build documents with nulls, empty, blank and long texts, ties, duplicates and extreme IDs."""
    rng = Random(0)
    duplicate_text = generate_text(rng, 90)
    return [
        (None, generate_text(rng, 30)),
        (-5, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "one"),
        (9004, "ONE "),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, duplicate_text),
        (9007, "\ufeffé😀 漢字\u00a0e\u0301 İΣ it's \x1c\x00 <|endoftext|> ▁ a\u2028b"),
        (9008, "z" * 3000),
        (2**62, generate_text(rng, 30_000)),
    ]


def write_corpus(
    corpus_dir: Path,
    documents: Sequence[Document],
    sources: Sequence[str | None] | None = None,
    labels: Iterable[tuple[int, int | None]] = (),
) -> str:
    """Write a corpus whose documents also include all-null columns and ``CLASHING_COLUMNS``."""
    num_docs, labels = len(documents), list(labels)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
        "lang": pa.nulls(num_docs, pa.string()),
        "source": pa.array(sources or [None] * num_docs, pa.string()),
        "n_chars": pa.nulls(num_docs, pa.int64()),
        **dict.fromkeys(CLASHING_COLUMNS, pa.array(["other"] * num_docs, pa.string())),
    }
    (corpus_dir / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        table = pa.table(columns).take(pa.array(range(part, num_docs, 3), pa.int64()))
        pq.write_table(table, corpus_dir / f"documents.parquet/{part}.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, label)) for label in labels], schema
    )
    pq.write_table(table, corpus_dir / "labels.parquet")
    return str(corpus_dir)


def create_corpus_df(
    spark: SparkSession, corpus_dir: Path, documents: Sequence[Document], **kwargs
) -> DataFrame:
    """Write a corpus with ``write_corpus`` and read back its documents table."""
    return read_table(spark, write_corpus(corpus_dir, documents, **kwargs), "documents")


def normalize_documents(documents: Iterable[Document]) -> list[tuple[int, str]]:
    """Drop null IDs and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in documents if doc_id is not None]


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def reference_token_ids(
    texts: Iterable[str], name: str = WORD_TOKENIZER
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append ``END_ID``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for text in texts
    ]


def id_bytes(ids: Iterable[int]) -> bytes:
    """Serialize token IDs as little-endian 32-bit integers."""
    return b"".join(token_id.to_bytes(4, "little") for token_id in ids)
