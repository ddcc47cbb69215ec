"""Text quality classifier: an additive model over language-agnostic surface features."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from menagerie.llm.additive_model import AdditiveModel, BoostingParams, fit
from menagerie.llm.batches import get_string_buffers, list_array, map_blocks
from menagerie.llm.corpus import drop_null_ids, text_or_empty, select_texts
from menagerie.llm.text_stats import SYMBOLS, Words, count_lines
from menagerie.operators.frames import with_computed_column
from menagerie.sources.scratch import WorkingTables

THRESHOLD = 0.7
TRAINING_ROWS = 50_000

# Character classes whose relative frequency in a text is used as a feature.
CHARACTER_KINDS = {
    "symbols": SYMBOLS,
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "stops": ".,;:",
    "exclamations": "!?",
}
FEATURES = (
    "log_words",
    "word_length",
    "short_words",
    "letterless_words",
    "distinct_words",
    "top_word",
    "repeated_windows",
    "repeated_lines",
    "log_words_per_line",
    *CHARACTER_KINDS,
)


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model to ``labels`` (doc_id, quality), excluding the holdout set.

    Samples at most ``max_rows`` labelled documents by id hash and collects their features, not
    their text, to the driver. Null labels and labels with no matching document are ignored,
    duplicate rows count once, and conflicting labels resolve to the minimum. If there are no
    labels, every text scores 0.75 and passes.
    """
    docs = select_texts(docs)
    training_labels = labels.filter(col("quality").isin(0, 1) & ~is_held_out())
    sample = (
        training_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(docs.select("doc_id").distinct().hint("merge"), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    with WorkingTables(docs.sparkSession) as tables:
        features_col = map_blocks(
            _extract_feature_lists, col("text"), "array<double>"
        ).alias("features")
        examples = docs.join(broadcast(tables.store(sample)), "doc_id")
        rows = (
            examples.select("doc_id", "label", features_col)
            .distinct()
            .toArrow()
            .sort_by("doc_id")
        )
    features = pc.list_flatten(rows["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit(features, rows["label"].to_numpy(), boosting_params)


def score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability that a text is high quality. Empty text has all-zero features."""
    return map_blocks(partial(_scores, model), text, "double")


def with_scores(
    docs: DataFrame, model: AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Add the quality score as ``output_col``, replacing any existing column with that name.

    The score depends only on the full text, so duplicate rows get the same score. Null text is
    treated as empty. Rows with a null ``doc_id`` are dropped; empty input gives empty output.
    """
    return with_computed_column(
        drop_null_ids(docs), output_col, score(text_or_empty(), model)
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with all columns unchanged."""
    return drop_null_ids(docs).filter(score(text_or_empty(), model) >= threshold)


def extract_features(block: pa.Array) -> np.ndarray:
    """Build a feature matrix with one row per text and columns in ``FEATURES`` order."""
    words = Words(block)
    word_lengths = pc.utf8_length(words.vocabulary)
    term_ids = words.names()
    term_counts = np.bincount(term_ids)[term_ids]
    top_word_counts = np.zeros(len(block), np.int64)
    np.maximum.at(top_word_counts, words.owners, term_counts)
    term_doc_indices = np.zeros(term_ids.max(initial=-1) + 1, np.int64)
    term_doc_indices[term_ids] = words.owners
    word_stats = [
        words.total(word_lengths),
        words.total(pc.less_equal(word_lengths, 3)),
        words.total(pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))),
        np.bincount(term_doc_indices, minlength=len(block)),
        top_word_counts,
        words.in_repeated_windows(),
    ]
    line_counts, repeated_line_counts = count_lines(block)
    return np.column_stack(
        [
            np.log1p(words.counts),
            *(word_stats / np.maximum(words.counts, 1)),
            repeated_line_counts / np.maximum(line_counts, 1),
            np.log1p(words.counts / np.maximum(line_counts, 1)),
            *(_count_characters(block) / np.maximum(word_stats[0], 1)),
        ]
    )


def _count_characters(block: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_KINDS.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = get_string_buffers(block)
    class_ids = byte_to_class[data]
    positions_by_class = [
        np.flatnonzero(class_ids == i + 1) for i in range(len(CHARACTER_KINDS))
    ]
    return np.stack(
        [np.diff(positions.searchsorted(offsets)) for positions in positions_by_class]
    )


def _extract_feature_lists(block: pa.Array) -> pa.ListArray:
    return list_array(
        extract_features(block).ravel(), np.arange(len(block) + 1) * len(FEATURES)
    )


def _scores(model: AdditiveModel, block: pa.Array) -> pa.Array:
    return pa.array(model.score(extract_features(block)))
