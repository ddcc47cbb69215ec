"""Per-text word, symbol and repetition statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from menagerie.llm.batches import map_blocks, struct_array

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_stats(text: Column) -> Column:
    """Return a struct of counts for each text. All counts are 0 for an empty text.

    ``word_chars`` counts code points. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by 8-grams that occur more than once.
    """
    return map_blocks(_compute_stats, text, _STATS_SCHEMA)


def fails_basic_rules(stats: Column) -> Column:
    """Return whether a text is too short or too repetitive, based on its ``text_stats``."""
    n_words = stats["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


class Words:
    """The dictionary-encoded words of a block of texts, split on ASCII whitespace.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        split = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(split.values), 0)
        encoded = split.values.dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.filter(is_word).to_numpy()
        self.owners: np.ndarray = (
            pc.list_parent_indices(split).filter(is_word).to_numpy()
        )
        self.counts: np.ndarray = np.bincount(self.owners, minlength=len(texts))

    def total(self, values: pa.Array) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        weights = values.to_numpy(zero_copy_only=False)[self.codes]
        return np.bincount(self.owners, weights, len(self.counts)).astype(np.int64)

    def names(self) -> np.ndarray:
        """Return an id for each word, shared only by equal words within the same text."""
        return pd.factorize(self.owners * len(self.vocabulary) + self.codes)[0]

    def in_repeated_windows(self) -> np.ndarray:
        """Count the words in each text that are covered by an n-gram repeated within that text.

        The n-gram width doubles on each pass. An n-gram can repeat only if both halves do, so
        most candidates are pruned early.
        """
        size, ends = len(self.codes), self.counts.cumsum()
        starts = np.arange(size)
        ngram_ids = self.names()
        width = 1
        while True:
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
            if width == REPEAT_WINDOW:
                break
            id_by_start = np.full(size + width, -1)
            id_by_start[starts] = ngram_ids
            midpoints = starts + width
            starts = starts[
                (id_by_start[midpoints] >= 0) & (midpoints < ends[self.owners[starts]])
            ]
            ngram_ids = pd.factorize(
                id_by_start[starts] * size + id_by_start[starts + width]
            )[0]
            width *= 2
        covered = np.minimum(np.diff(starts, append=size), REPEAT_WINDOW)
        return np.bincount(self.owners[starts], covered, len(self.counts)).astype(
            np.int64
        )


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    split = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(split.values, r"[^\x20\x09-\x0D]")
    codes = split.values.dictionary_encode().indices.filter(has_word).to_numpy()
    text_idx = pc.list_parent_indices(split).filter(has_word).to_numpy()
    is_dup = pd.Index(text_idx * len(split.values) + codes).duplicated()
    return tuple(
        np.bincount(idx, minlength=len(texts)) for idx in (text_idx, text_idx[is_dup])
    )


def _compute_stats(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    return struct_array(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.vocabulary)),
        n_symbols=words.total(
            pc.count_substring_regex(words.vocabulary, f"[{SYMBOLS}]")
        ),
        n_dup_lines=count_lines(texts)[1],
        n_repeat_words=words.in_repeated_windows(),
    )
