"""Tests comparing sketches with exact counts and checking model accuracy on held-out rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from menagerie.learning import creatures as models
from menagerie.learning.outliers import score_outliers
from menagerie.learning.volumes import detect_volume_anomalies
from menagerie.operators.frames import create_local_dataframe
from menagerie.plans.staging import current_creatures
from menagerie.queries import estimates
from tests.builders import (
    build_creature,
    day,
    ledger,
    collect_sorted_rows,
    stat,
    version,
)
from tests.comparison import run_reference_query


@pytest.fixture(params=["sample_snapshot", "odd_snapshot"])
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_ids_within_tolerance(spark, snapshot):
    ids_by_group = defaultdict(list)
    for row in run_reference_query("ledger_rows", snapshot):
        for period in (
            f"{row['loaded_at']:%Y-%m-%d}",
            f"{row['loaded_at']:%Y-%m}",
            "all",
        ):
            ids_by_group[row["entity"], period].append(row["id"])
    actual = estimates.approx_distinct_ids(spark, snapshot).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(ids)) for key, ids in ids_by_group.items()
    )
    for row in actual:
        assert row.approx_ids == pytest.approx(
            len(set(ids_by_group[row[:2]]) - {None}), rel=0.03
        )


def test_approx_hot_ids_match_exact_counts(spark, snapshot):
    rows = run_reference_query("ledger_rows", snapshot)
    counts = Counter(row["id"] for row in rows if row["entity"] == "creatures")
    del counts[None]
    total = counts.total()
    expected = sorted(
        (creature_id, n, total) for creature_id, n in counts.items() if n * 200 >= total
    )
    assert collect_sorted_rows(estimates.approx_hot_ids(spark, snapshot)) == expected


def test_known_id_filter_has_no_false_negatives_and_few_false_positives(
    spark, snapshot
):
    listing_counts = Counter(
        row["creature_id"] for row in run_reference_query("listed_creatures", snapshot)
    )
    new_ids = {
        row["creature_id"] for row in run_reference_query("new_creature_ids", snapshot)
    }
    actual = estimates.approx_known_id_filter(spark, snapshot).collect()
    assert sorted(row[:2] for row in actual) == sorted(listing_counts.items())
    assert all(row.maybe_known for row in actual if row.creature_id not in new_ids)
    assert (
        sum(row.maybe_known for row in actual if row.creature_id in new_ids)
        <= 0.01 * len(new_ids) + 1
    )


def test_primary_type_classifier_beats_majority_class_baseline(spark, sample_snapshot):
    rows = estimates.predict_primary_type(spark, sample_snapshot).collect()
    train_label_counts = Counter(
        row.primary_type for row in rows if row.split_name == "train"
    )
    assert {row.predicted_type for row in rows} <= set(train_label_counts)
    test_rows = [row for row in rows if row.split_name == "test"]
    accuracy = np.mean([row.predicted_type == row.primary_type for row in test_rows])
    baseline = np.mean(
        [
            train_label_counts.most_common()[0][0] == row.primary_type
            for row in test_rows
        ]
    )
    assert accuracy > baseline + 0.2


def test_held_out_rows_do_not_leak_into_training(spark):
    def build_document(creature_id: int) -> dict:
        stat_values = [creature_id, 50, 50, 50, 50, 50]
        if creature_id % 5 == 0:
            return build_creature(creature_id, stat_values, [9], base_experience=-1000)
        return build_creature(
            creature_id,
            stat_values,
            [1 + (creature_id > 50)],
            base_experience=2 * creature_id,
        )

    ledger_df = ledger(
        spark, *(version(build_document(creature_id)) for creature_id in range(1, 101))
    )
    creatures_df = current_creatures(ledger_df, "stats", "types")
    experience_fit = models.impute_base_experience(creatures_df)
    type_fit = models.predict_primary_type(creatures_df)
    for creature_id, predicted in collect_sorted_rows(
        experience_fit.predictions, "creature_id", "predicted"
    ):
        assert predicted == pytest.approx(2 * creature_id, abs=0.01)
    predicted_types = dict(
        collect_sorted_rows(type_fit.predictions, "creature_id", "predicted_type")
    )
    assert (predicted_types[5], predicted_types[95], type_fit.score) == (
        "type-1",
        "type-2",
        0.0,
    )


def test_cluster_count_does_not_exceed_distinct_stat_profiles(spark):
    stat_vectors = [
        [1] * 6,
        [200] * 6,
        [1, 2, 3, 4, 5, 6],
        [2, 4, 6, 8, 10, 12],
        [9, 1, 1, 1, 1, 1],
    ]
    ledger_df = ledger(
        spark,
        *(version(build_creature(n, values)) for n, values in enumerate(stat_vectors)),
    )
    clusters_df = models.cluster_by_stat_profile(current_creatures(ledger_df, "stats"))
    actual = collect_sorted_rows(clusters_df, "archetype", "distance")
    assert {cluster_id for cluster_id, _ in actual} == {0, 1, 2} and max(
        d for _, d in actual
    ) < 1e-9


def test_volume_alerts_account_for_weekly_seasonality_and_trend(spark):
    rng, outage_date = Random(1), day(72).date()

    def simulate_volume(date) -> int:
        baseline = (1000 + 20 * date.timetuple().tm_yday) * (
            0.3 if date.weekday() > 4 else 1
        )
        return round(
            baseline * rng.uniform(0.98, 1.02) * (0.6 if date == outage_date else 1)
        )

    daily_counts = [
        ("types", day(n).date(), simulate_volume(day(n).date())) for n in range(1, 100)
    ]
    volumes_df = create_local_dataframe(
        spark, daily_counts, "entity string, load_day date, row_count bigint"
    )
    assert collect_sorted_rows(
        detect_volume_anomalies(volumes_df).filter("is_alert"), "load_day"
    ) == [(outage_date,)]


def test_detects_injected_outliers_despite_documents_without_known_stats(spark):
    rng = Random(2)

    def build_inlier(creature_id: int) -> dict:
        height = rng.randint(5, 50)
        base_stat = rng.randint(40, 120)
        weight = round(height**2 * rng.uniform(0.8, 1.25))
        experience = round(2 * base_stat * rng.uniform(0.9, 1.1))
        attributes = {"height": height, "weight": weight, "base_experience": experience}
        return build_creature(creature_id, [base_stat] * 6, **attributes)

    documents = [build_inlier(creature_id) for creature_id in range(300)]
    documents[7] |= {"height": 6, "weight": 2000}
    documents[8] |= {"weight": "not valid"}
    for creature_id in (11, 12, 13):
        documents[creature_id]["base_experience"] *= 2
    documents += [
        build_creature(creature_id, stats=[stat("luck", 9)])
        for creature_id in range(300, 310)
    ]
    scores_df = score_outliers(ledger(spark, *map(version, documents)))
    assert scores_df.count() == 299
    expected = [
        (7, "weight"),
        *((creature_id, "base_experience") for creature_id in (11, 12, 13)),
    ]
    assert (
        collect_sorted_rows(scores_df.filter("is_outlier"), "creature_id", "reason")
        == expected
    )


def test_classifier_handles_high_cardinality_labels(spark):
    rng = Random(3)
    stat_vectors = [[rng.randint(1, 255) for _ in range(6)] for _ in range(1001)]
    documents = [
        build_creature(n, stat_vectors[n // 5], [n // 5])
        for n in range(5005)
        if n % 5 < 3
    ]
    creatures_df = current_creatures(
        ledger(spark, *map(version, documents)), "stats", "types"
    )
    fit = models.predict_primary_type(creatures_df)
    assert (
        fit.score
        == fit.predictions.schema["predicted_type"].metadata["test_accuracy"]
        == 1
    )
