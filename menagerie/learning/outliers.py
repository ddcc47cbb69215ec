"""Outlier detection for creature documents that pass validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from menagerie.functions.validation import findings, is_violation
from menagerie.learning.creatures import predict_linear, filter_valid_stats
from menagerie.plans import staging
from menagerie.shapes import SHAPES
from menagerie.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Deviations are on a log scale, so this floor treats anything within about 1% as noise.
MIN_SPREAD = 0.01


def score_outliers(ledger: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Compute outlier scores for current creatures that pass validation and the stat bounds.

    Weight is regressed on height and stat total, and base experience on stat total. Height and
    stat total are compared with the population. Each deviation becomes a robust z-score (``*_z``).
    ``score`` is the largest absolute z-score, and ``reason`` names its attribute.
    """
    versions = staging.current_versions(staging.filter_non_null_ids(ledger))
    issues = findings(col("raw_payload"), lit("creatures"), SHAPES)
    records = staging.creature_records(
        versions.filter(~exists(issues, is_violation)), ["stats"]
    )
    stat_total = staging.stat_total().alias("stat_total")
    columns = ("creature_id", *staging.CREATURE_ATTRIBUTES, stat_total)
    df = materialize(filter_valid_stats(records).select(*columns))
    # Sizes scale multiplicatively, so compare logs. Clip non-positive values to a small minimum.
    log_values = {
        name: when(col(name).isNotNull(), log(greatest(col(name), lit(0.01))))
        for name in ("weight", "base_experience", "height", "stat_total")
    }
    expected_log_weight = _robust_fit(
        df,
        log_values["weight"],
        [log_values["height"], log_values["stat_total"]],
        threshold,
    )
    expected_log_experience = _robust_fit(
        df, log_values["base_experience"], [log_values["stat_total"]], threshold
    )
    deviations = log_values | {
        "weight": log_values["weight"] - expected_log_weight,
        "base_experience": log_values["base_experience"] - expected_log_experience,
    }

    z_scores = dict(
        zip((f"{name}_z" for name in deviations), _z_scores(df, *deviations.values()))
    )
    max_deviation = greatest(
        *(
            struct(F.abs(f"{n}_z").alias("score"), lit(n).alias("reason"))
            for n in deviations
        )
    )
    return df.withColumns(
        {"expected_weight": exp(expected_log_weight), **z_scores}
    ).select(
        "*",
        max_deviation["score"].alias("score"),
        max_deviation["reason"].alias("reason"),
        (max_deviation["score"] > threshold).eqNullSafe(True).alias("is_outlier"),
    )


def _robust_fit(
    df: DataFrame, label: Column, features: Sequence[Column], threshold: float
) -> Column:
    """Predict ``label`` by least squares, refitting without rows whose residuals are outliers."""
    [residual_z] = _z_scores(df, label - predict_linear(df, label, features))
    return predict_linear(df.filter(F.abs(residual_z) <= threshold), label, features)


def _z_scores(df: DataFrame, *columns: Column) -> list[Column]:
    """Return a robust z-score for each column, based on its median and interquartile range."""
    quartiles = df.agg(
        *(percentile_approx(c, [0.25, 0.5, 0.75]) for c in columns)
    ).first()
    scores = []
    for column, column_quartiles in zip(columns, quartiles):
        q1, median, q3 = column_quartiles or (0.0, 0.0, 0.0)
        scores.append((column - median) / max((q3 - q1) / NORMAL_IQR, MIN_SPREAD))
    return scores
