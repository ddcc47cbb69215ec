"""Models based on creature stats. ``creatures`` is the output of ``current_creatures``."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    exists,
    expr,
    from_json,
    get,
    greatest,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from menagerie.operators.neighbours import nearest_neighbours
from menagerie.plans.staging import STAT_COLUMNS, stat_total, type_in_slot
from menagerie.shapes import STAT_BOUNDS
from menagerie.sources.scratch import materialize, materialize_and_measure

logger = logging.getLogger(__name__)

# Ids divisible by this are held out, which keeps the train/test split stable across runs.
HOLDOUT_MODULUS = 5
# Spark's k-means requires an iteration limit; this one effectively lets it run to convergence.
MAX_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class FitResult:
    """A model's predictions, its test score, and the test score of a constant baseline."""

    predictions: DataFrame
    score: float | None
    baseline: float | None


def filter_valid_stats(creatures: DataFrame) -> DataFrame:
    """Return the creatures whose six stats are all within bounds."""
    low, high = STAT_BOUNDS
    return creatures.filter(
        (least(*STAT_COLUMNS) >= low) & (greatest(*STAT_COLUMNS) <= high)
    )


def stat_profile() -> Column:
    """Normalise the six stats by their sum, so the profile is independent of overall strength."""
    return array(*(col(name) / stat_total() for name in STAT_COLUMNS))


def predict_linear(df: DataFrame, label: Column, features: Sequence[Column]) -> Column:
    """Predict ``label`` by linear regression, fitted on rows with no null label or features."""
    train_df = df.select(
        label.cast("double").alias("label"), array(*features).alias("inputs")
    )
    train_df = train_df.filter(col("label").isNotNull() & ~exists("inputs", isnull))
    if train_df.isEmpty():
        return lit(0.0)
    # A small ridge penalty avoids a singular matrix when a feature is constant or duplicated.
    model = LinearRegression(solver="normal", regParam=1e-6).fit(
        train_df.select("label", array_to_vector(col("inputs")).alias("features"))
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(model.intercept))


def impute_base_experience(creatures: DataFrame) -> FitResult:
    """Estimate base experience from the stats. The score is the root mean squared error."""
    actual = col("base_experience")
    df, training_mean = materialize_and_measure(
        filter_valid_stats(creatures).select(
            "creature_id", actual, _split(actual), *STAT_COLUMNS
        ),
        avg(when(_is_in_split("train"), actual)),
    )
    estimate = predict_linear(
        df.filter(_is_in_split("train")), actual, [col(c) for c in STAT_COLUMNS]
    )
    predictions = df.select(
        "creature_id", actual, "split_name", estimate.alias("predicted")
    )

    def rmse(predicted: Column) -> Column:
        return sqrt(avg((predicted - actual) ** 2))

    return _build_fit_result(
        "error", predictions, rmse(col("predicted")), rmse(lit(training_mean))
    )


def predict_primary_type(creatures: DataFrame) -> FitResult:
    """Predict the primary type by Gaussian naive Bayes on the stat profile; scored by accuracy."""
    actual = col("primary_type")
    df = materialize(
        filter_valid_stats(creatures)
        .withColumn("primary_type", type_in_slot(1))
        .select("creature_id", actual, _split(actual), *STAT_COLUMNS)
    ).withColumn("features", array_to_vector(stat_profile()))
    train_df = df.filter(_is_in_split("train"))
    class_counts = train_df.groupBy(actual).count().orderBy(desc("count"), actual)
    class_names = [row.primary_type for row in class_counts.collect()]
    classes = from_json(lit(json.dumps(class_names)), "array<string>")

    if len(class_names) > 1:
        labelled = train_df.withColumn("label", array_position(classes, actual) - 1)
        model = NaiveBayes(modelType="gaussian").fit(labelled)
        df = model.transform(df)
    else:
        df = df.withColumn("prediction", lit(0))
    predicted_type = get(classes, col("prediction").cast("int")).alias("predicted_type")
    predictions = df.select("creature_id", actual, "split_name", predicted_type)

    def accuracy(predicted: Column) -> Column:
        return avg((predicted == actual).cast("double"))

    return _build_fit_result(
        "accuracy",
        predictions,
        accuracy(col("predicted_type")),
        accuracy(get(classes, 0)),
    )


def cluster_by_stat_profile(creatures: DataFrame, k: int = 8) -> DataFrame:
    """Run k-means on stat profiles; return each creature's archetype, centroid and distance."""
    profiles, row_count = materialize_and_measure(
        filter_valid_stats(creatures).select(
            "creature_id", stat_profile().alias("profile")
        ),
        count("*"),
    )
    centroids = []
    if row_count:
        features = profiles.select(array_to_vector(col("profile")).alias("features"))
        # The block solver fails if there are fewer distinct profiles than clusters.
        model = KMeans(k=k, seed=0, maxIter=MAX_ITERATIONS, solver="row").fit(features)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # Spark's k-means may leave empty clusters; reseed with the profile farthest from its centroid.
    while centroids:
        farthest_per_cluster = (
            _with_nearest_centroid(profiles, centroids)
            .groupBy("archetype")
            .agg(F.max(struct("distance", "profile")).alias("worst"))
            .select("archetype", "worst.*")
            .collect()
        )
        centroids = sorted(centroids[row.archetype] for row in farthest_per_cluster)
        farthest = max(farthest_per_cluster, key=lambda row: row.distance)
        if len(centroids) == k or farthest.distance < 1e-9:
            break
        centroids.append(farthest.profile)
    return _with_nearest_centroid(profiles, centroids).drop("profile")


def find_similar_creatures(creatures: DataFrame, k: int = 5) -> DataFrame:
    """Return each creature's ``k`` nearest neighbours by Euclidean distance between stats."""
    neighbours = nearest_neighbours(
        filter_valid_stats(creatures), "creature_id", STAT_COLUMNS, k
    )
    return neighbours.toDF("creature_id", "rank_no", "neighbor_id", "distance")


def _split(label: Column) -> Column:
    is_held_out = col("creature_id") % HOLDOUT_MODULUS == 0
    split = when(label.isNull(), "missing").when(is_held_out, "test").otherwise("train")
    return split.alias("split_name")


def _is_in_split(split: str) -> Column:
    return col("split_name") == split


def _build_fit_result(
    metric: str, predictions: DataFrame, score: Column, baseline: Column
) -> FitResult:
    """Compute test scores and add them to the last column's metadata, which Parquet preserves."""
    test_score, baseline_score = (
        predictions.filter(_is_in_split("test")).agg(score, baseline).first()
    )
    logger.info(
        "test %s: %s, against %s for a constant answer",
        metric,
        test_score,
        baseline_score,
    )
    metadata = {
        f"test_{metric}": test_score,
        f"constant_answer_{metric}": baseline_score,
    }
    return FitResult(
        predictions.withMetadata(predictions.columns[-1], metadata),
        test_score,
        baseline_score,
    )


def _with_nearest_centroid(df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(profile[{axis}] - {coord!r}D, 2)"
            for axis, coord in enumerate(centroid)
        )

    squared_distances = expr(
        f"CAST(array({', '.join(map(squared_distance, centroids))}) AS array<double>)"
    )
    cluster_id = (array_position("squares", array_min("squares")) - 1).cast("int")
    return df.withColumn("squares", squared_distances).select(
        *df.columns,
        cluster_id.alias("archetype"),
        lit(centroids).cast("array<array<double>>")[cluster_id].alias("centre"),
        sqrt(array_min("squares")).alias("distance"),
    )
