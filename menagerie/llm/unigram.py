"""SentencePiece Unigram encoding (Viterbi segmentation) and decoding.

Text is segmented into the pieces with the highest total log score. Characters not covered by any
piece use byte fallback. Pieces and scores are loaded from a ``.model`` file. A BPE model stores
ranks as scores; these are used as is, so the ids differ from those its merges would produce.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from menagerie.llm.batches import (
    binary_array,
    blocks,
    get_string_buffers,
    list_array,
    map_blocks,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    struct_array,
)
from menagerie.llm.corpus import drop_null_ids, text_or_empty, with_fields
from menagerie.llm.double_array import DoubleArrayTrie
from menagerie.llm.token_ids import CACHE_BLOCK_BYTES, CachedWordEncoder

# SentencePiece's whitespace marker, and the unknown-character penalty relative to the lowest score.
MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_LATTICE_BLOCK_BYTES = 128 << 10


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Add a ``piece_ids`` column, which is an empty array for null or empty text.

    Ties between segmentations go to the longer final piece. With byte fallback and no
    normalisation, ``decode`` restores the text exactly, at any length and even if it contains the
    whitespace marker. Duplicate rows are encoded identically and rows with a null ``doc_id`` are
    dropped. An existing ``piece_ids`` column is replaced and other columns are preserved. Empty
    input produces empty output.
    """
    ids = map_blocks(
        lambda texts: _load_model(model_path).encode(texts),
        text_or_empty(),
        "array<int>",
        CACHE_BLOCK_BYTES,
    )
    return drop_null_ids(docs).withColumn("piece_ids", ids)


def decode(piece_ids: Column, model_path: str) -> Column:
    """Decode piece ids to text, dropping control pieces and replacing invalid UTF-8 with U+FFFD."""
    ids = coalesce(piece_ids, array().cast("array<int>"))
    raw_bytes = map_blocks(
        lambda block: _load_model(model_path).decode(block), ids, "binary"
    )
    return _to_valid_utf8(raw_bytes)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Like ``encode``, but also add ``decoded``. Doing both in one worker halves memory use."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = _load_model(model_path).encode(texts)
        return struct_array(piece_ids=ids, decoded=_load_model(model_path).decode(ids))

    schema = "piece_ids array<int>, decoded binary"
    result = map_blocks(round_trip, text_or_empty(), schema, CACHE_BLOCK_BYTES)
    return with_fields(drop_null_ids(docs), result).withColumn(
        "decoded", _to_valid_utf8(col("decoded"))
    )


class UnigramModel:
    """Unigram tokenizer loaded from a model file. Uses literal spaces instead of the marker."""

    def __init__(self, path: str) -> None:
        self._file = processor = SentencePieceProcessor(model_file=path)
        self._unknown = processor.unk_id()
        self._byte_ids = np.full(256, self._unknown, np.int32)
        vocab, surfaces = {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            surface = b""
            if processor.is_byte(piece_id):
                surface = bytes([int(piece[1:-1], 16)])
                self._byte_ids[surface[0]] = piece_id
            elif piece_id == self._unknown:
                surface = processor.decode([piece_id]).encode()
            elif not (processor.is_control(piece_id) or processor.is_unused(piece_id)):
                surface = piece.replace(MARKER, " ").encode()
                vocab[surface] = piece_id
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._trie = DoubleArrayTrie(vocab)
        self._scores = np.array([processor.get_score(i) for i in range(len(surfaces))])
        self._scores[self._unknown] = self._scores.min() - UNKNOWN_PENALTY
        self._has_bytes = self._unknown not in self._byte_ids
        self._spans_words = any(re.search(rb"[^ ] ", piece) for piece in vocab)

        probe = "ﬁ  A\t"
        self._prefix = " " if processor.normalize("a").startswith(MARKER) else ""
        self._keeps_text = (
            processor.normalize(probe).replace(MARKER, " ") == self._prefix + probe
        )
        self._memo = CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        data, offsets = get_string_buffers(self._normalised(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._memo.encode(
            list_array(binary_array(data, boundaries), boundaries.searchsorted(offsets))
        )
        return ids if self._has_bytes else self._with_unknowns_joined(ids)

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        data, offsets = get_string_buffers(self._surfaces.take(piece_ids.flatten()))
        texts = binary_array(
            data, offsets[sizes_to_offsets(piece_ids.value_lengths().to_numpy())]
        )
        if not self._prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_slice(texts, 1, 2**31), texts
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if not self._keeps_text:
            return pa.array(
                self._file.normalize(text.as_py()).replace(MARKER, " ")
                for text in texts
            )
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def _with_unknowns_joined(self, piece_ids: pa.ListArray) -> pa.ListArray:
        """Merge consecutive unknown ids into one, for models without byte fallback."""
        ids = piece_ids.values.to_numpy()
        offsets = piece_ids.offsets.to_numpy()
        repeats = (
            np.flatnonzero((ids[1:] == self._unknown) & (ids[:-1] == self._unknown)) + 1
        )
        repeats = np.setdiff1d(repeats, offsets)
        return list_array(
            np.delete(ids, repeats), offsets - repeats.searchsorted(offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        batches = blocks(pc.binary_length(words).to_numpy(), _LATTICE_BLOCK_BYTES)
        return pa.concat_arrays(
            [self._segment(*get_string_buffers(words[batch])) for batch in batches]
        )

    def _segment(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        word_ends = offsets[offsets.searchsorted(char_starts, "right")]
        unknown_edges = [
            char_starts,
            np.append(char_starts[1:], len(data)),
            [self._unknown],
        ]
        vocab_edges = self._trie.find_all(data, char_starts, word_ends)
        edges = np.concatenate(
            [vocab_edges, np.broadcast_arrays(*unknown_edges)], axis=1
        )
        starts, ends, ids = edges[
            :, _viterbi_best_path(*edges[:2], self._scores[edges[2]])
        ]

        is_fallback = (ids == self._unknown) & self._has_bytes
        widths = np.where(is_fallback, ends - starts, 1)
        positions = concat_ranges(starts, widths)
        ids = np.where(
            is_fallback.repeat(widths),
            self._byte_ids[data[positions]],
            ids.repeat(widths),
        )
        return list_array(ids.astype(np.int32), positions.searchsorted(offsets))


def _viterbi_best_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the edge indices, in order, of the highest-scoring path through a lattice.

    The lattice splits into independent segments at positions that no edge spans. The search is
    vectorised across segments and advances one position at a time.
    """
    size = ends.max() + 1
    span_counts = (np.bincount(starts + 1, minlength=size) - np.bincount(ends)).cumsum()
    boundaries = np.flatnonzero(span_counts == 0)
    depths = (
        starts
        - np.maximum.accumulate(np.where(span_counts == 0, np.arange(size), 0))[starts]
    )
    order = np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")

    best_scores = np.full(size, -np.inf)
    backpointers = np.zeros(size, np.int64)
    for step, edges in enumerate(np.split(order, find_run_starts(depths[order])[1:])):
        path_scores = scores[edges] + (best_scores[starts[edges]] if step else 0)
        targets = ends[edges]
        previous_best = best_scores[targets]
        np.maximum.at(best_scores, targets, path_scores)
        is_new_best = (path_scores > previous_best) & (
            path_scores == best_scores[targets]
        )
        backpointers[targets[is_new_best]] = edges[is_new_best]

    on_path = np.zeros(size, bool)
    positions = boundaries[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[span_counts[positions] > 0]
    return backpointers[on_path]


def _to_valid_utf8(raw_bytes: Column) -> Column:
    return make_valid_utf8(raw_bytes.cast("string"))


@lru_cache(maxsize=1)
def _load_model(path: str) -> UnigramModel:
    return UnigramModel(path)
