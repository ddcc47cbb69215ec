"""Daily load volume alerts, adjusted for each ledger's trend and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lit,
    shiftright,
    size,
    sort_array,
    sqrt,
    when,
)

from menagerie.functions.binding import let

DAYS_PER_WEEK = 7
HISTORY_DAYS = 8 * DAYS_PER_WEEK
# Converts a median absolute error to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Standard deviation of Poisson noise after ``_anscombe_transform``.
POISSON_NOISE = 1.0


def detect_volume_anomalies(volumes: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Add expected_rows, lower_bound, z_score and is_alert to ``daily_volumes``.

    Each day is scored on a trailing eight-week window with no lookahead, as in production. The
    forecast is the previous week's level times that weekday's typical ratio, capturing seasonality
    and trend; past forecast errors set the tolerance. All estimates are medians, so they are robust
    to past outages and spikes. No alerts are raised during the initial warm-up weeks.
    """
    entity_window = Window.partitionBy("entity").orderBy("load_day")
    history_window = entity_window.rowsBetween(-HISTORY_DAYS, -1)
    level = col("level")
    forecast = col("forecast")
    spread = col("spread")
    last_week = collect_list(level).over(entity_window.rowsBetween(-DAYS_PER_WEEK, -1))
    weekday_ratios = (
        lag(level / col("recent"), days).over(entity_window)
        for days in range(DAYS_PER_WEEK, HISTORY_DAYS + 1, DAYS_PER_WEEK)
    )
    error_sigma = MAD_TO_SIGMA * _median(col("errors"))
    has_history = size("errors") >= DAYS_PER_WEEK
    z_score = (level - forecast) / spread
    return (
        volumes.withColumn("level", _anscombe_transform(col("row_count")))
        .withColumn("last_week", last_week)
        .withColumn(
            "recent",
            when(size("last_week") == DAYS_PER_WEEK, _median(col("last_week"))),
        )
        .withColumn("ratios", array(*weekday_ratios))
        .withColumn("forecast", col("recent") * _median(array_compact("ratios")))
        .withColumn(
            "errors", collect_list(F.abs(level - forecast)).over(history_window)
        )
        .withColumn(
            "spread", when(has_history, greatest(error_sigma, lit(POISSON_NOISE)))
        )
        .select(
            *volumes.columns,
            _inverse_anscombe_transform(forecast).alias("expected_rows"),
            _inverse_anscombe_transform(forecast - threshold * spread).alias(
                "lower_bound"
            ),
            z_score.alias("z_score"),
            (z_score < -threshold).eqNullSafe(True).alias("is_alert"),
        )
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform to stabilise the variance of Poisson counts."""
    return 2 * sqrt(count + 3 / 8)


def _inverse_anscombe_transform(level: Column) -> Column:
    return when(level < _anscombe_transform(lit(0)), 0.0).otherwise(
        (level / 2) ** 2 - 3 / 8
    )


def _median(values: Column) -> Column:
    def median_of_sorted(sorted_values: Column) -> Column:
        lower, upper = (
            shiftright(size(sorted_values) - offset, 1) for offset in (1, 0)
        )
        return (get(sorted_values, lower) + get(sorted_values, upper)) / 2

    return let(sort_array(values), median_of_sorted)
