"""Token ids from a ``tokenizers`` vocabulary file, as compact binary columns."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer, normalizers

from menagerie.llm.batches import binary_array, blocks, list_array, map_blocks

WORD_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4
END_ID = 2
WORD_CACHE_SIZE = 400_000
# Large enough that looking the remembered words up again costs little per block.
CACHE_BLOCK_BYTES = 4 << 20

_TOKENIZER_BLOCK_BYTES = 64 << 10
_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The steps before the model, as a vocabulary file states them, that can take many words at once.
_PIECE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Greek, Cyrillic and punctuation: no white space, and classes that regex engines agree on.
_PLAIN_WORD_PATTERN = r"^[!-~\x{A1}-\x{52F}\x{2010}-\x{2027}]+$"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file that every executor can open; TOKENIZER_DIR by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column, tokenizer_path: str) -> Column:
    """The ids of a text without added special tokens, as little-endian 32-bit integers."""
    return map_blocks(
        partial(encode_block, tokenizer_path), text, "binary", CACHE_BLOCK_BYTES
    )


def token_id_literal(token_id: int) -> Column:
    """A single id in the form of ``token_ids``."""
    return lit(token_id.to_bytes(ID_BYTES, "little"))


def count_ids(ids: Column | str) -> Column:
    """How many ids a column of ``token_ids`` holds."""
    return (length(ids) / ID_BYTES).cast("long")


class CachedWordEncoder:
    """Encodes texts word by word, remembering the ids of the words that it meets most often."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int = WORD_CACHE_SIZE,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """The ids of each text, which is given as its list of words."""
        known = len(self._words)
        words, codes = self._coded(texts.values.cast(pa.binary()))
        ids = self._ids
        if len(words) > known:
            ids = pa.concat_arrays([ids, self._encode_words(words[known:])])

        uses = np.bincount(codes, minlength=len(words))
        uses[:known] += self._uses
        kept = np.argsort(-uses, kind="stable")[: self._capacity]
        self._words, self._ids, self._uses = (
            words.take(kept),
            ids.take(kept),
            uses[kept],
        )

        by_word = ids.take(codes)
        return list_array(
            by_word.values, by_word.offsets.take(texts.offsets).to_numpy()
        )

    def _coded(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The remembered words followed by the new ones, and the place of each word among them.

        Remembered words only probe the block's, since a hash table of them all is slow to build.
        """
        coded = words.dictionary_encode()
        matches = pc.index_in(self._words, coded.dictionary)
        places = np.full(len(coded.dictionary), -1, np.int32)
        places[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        listed = pa.concat_arrays([self._words, coded.dictionary.take(new)])
        return listed, places.take(coded.indices.to_numpy())


def encode_block(tokenizer_path: str, texts: pa.Array) -> pa.Array:
    """``token_ids`` for code that runs within a task already."""
    ids = _load_encoder(tokenizer_path)(texts)
    return binary_array(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy())


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_path: str) -> Callable[[pa.Array], pa.ListArray]:
    # A task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_each = partial(_encode_each, tokenizer)
    if not _splits_on_whitespace(tokenizer):
        return encode_each
    if _uses_piece_steps(tokenizer):
        pieces = CachedWordEncoder(partial(_encode_pieces, tokenizer))
        memo = CachedWordEncoder(partial(_encode_by_pieces, tokenizer, pieces))
    else:
        memo = CachedWordEncoder(encode_each)
    return lambda texts: memo.encode(pc.ascii_split_whitespace(texts))


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer splits at all ASCII white space and drops it."""
    probe = " a b\tc\nd\x0be\x0cf\rg  . , "
    if tokenizer.pre_tokenizer is None:
        return False
    text = tokenizer.normalizer.normalize_str(probe) if tokenizer.normalizer else probe
    return [
        word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ] == probe.split()


def _uses_piece_steps(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer finds its added tokens first and then takes ``_PIECE_STEPS``."""
    file = json.loads(tokenizer.to_str())
    steps = (file["normalizer"] or {}).get("normalizers", [])
    steps += file["pre_tokenizer"].get("pretokenizers", [])
    return steps == _PIECE_STEPS and not any(
        it["normalized"] for it in file["added_tokens"]
    )


def _encode_by_pieces(
    tokenizer: Tokenizer, pieces: CachedWordEncoder, words: pa.Array
) -> pa.ListArray:
    """The ids of each word, without an encoding for each, which costs far more than its merges.

    Plain words are normalised and cut together, and the model sees only the pieces that are new.
    Other words, and those that hold an added token, go through the whole tokenizer.
    """
    words = words.cast(pa.string())
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    if added := [
        re.escape(it.content) for it in tokenizer.get_added_tokens_decoder().values()
    ]:
        is_plain = pc.and_not(
            is_plain, pc.match_substring_regex(words, "|".join(added))
        )
    plain = np.flatnonzero(is_plain)
    others = np.flatnonzero(pc.invert(is_plain))

    normal = pa.array(_normalised(tokenizer.normalizer, words.take(plain)), pa.string())
    spaced = pc.ascii_ltrim_whitespace(
        pc.replace_substring_regex(normal, _PIECE_PATTERN, r" \0")
    )
    ids = pieces.encode(pc.ascii_split_whitespace(spaced))
    if len(others):
        ids = pa.concat_arrays([ids, _encode_each(tokenizer, words.take(others))])
    return ids.take(np.concatenate([plain, others]).argsort())


def _encode_pieces(tokenizer: Tokenizer, pieces: pa.Array) -> pa.ListArray:
    tokenize = tokenizer.model.tokenize
    spelled = _normalised(normalizers.ByteLevel(), pieces.cast(pa.string()))
    return pa.array(
        [[token.id for token in tokenize(it)] for it in spelled], pa.list_(pa.int32())
    )


def _normalised(normalizer: normalizers.Normalizer, words: pa.Array) -> list[str]:
    """Words without white space, each as the normalizer leaves it."""
    blank, result = normalizer.normalize_str(" "), []
    for rows in blocks(pc.binary_length(words).to_numpy(), _TOKENIZER_BLOCK_BYTES):
        result += normalizer.normalize_str(" ".join(words[rows].to_pylist())).split(
            blank
        )
    return result


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    parts = []
    for rows in blocks(pc.binary_length(texts).to_numpy(), _TOKENIZER_BLOCK_BYTES):
        strings = texts[rows].cast(pa.string()).to_pylist()
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        parts.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )
    return pa.concat_arrays(parts)
