"""Tests that the models outperform simple baselines on held-out data, without data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import product
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starload.models.expense_types import predict_expense_type, classify_expenses
from starload.models.forecast import forecast_branch_spend, forecast_spend
from starload.models.segments import branch_spend_segments, segment_branches
from starload.models.stockouts import predict_stockouts, estimate_stockout_probabilities
from tests import brute_force
from tests.comparing import assert_same_rows, sort_rows, collect_sorted
from tests.samples import RUN, RUNS, sheet, table


def test_expense_classifier_beats_majority_class_baseline(spark, medium_dir):
    raw_rows = brute_force.read(medium_dir, "expense_rows")
    holdout_start = sorted({row[2] for row in raw_rows})[-4]
    rows_with_description = [row for row in raw_rows if row[7] is not None]
    rows = [
        (*row[:2], (row[4] or "").strip().title() or None, row[2] < holdout_start)
        for row in rows_with_description
    ]
    train_label_counts = Counter(
        label for *_, label, before_holdout in rows if label and before_holdout
    )
    predictions = collect_sorted(predict_expense_type(spark, medium_dir))
    assert [row[:3] for row in predictions] == sort_rows(
        row[:3] for row in rows if not (row[2] and row[3])
    )
    assert all(
        predicted in train_label_counts and 0 <= confidence <= 1
        for *_, predicted, confidence in predictions
    )
    label_pairs = [
        (actual, predicted) for _, _, actual, predicted, _ in predictions if actual
    ]
    majority_class = train_label_counts.most_common(1)[0][0]
    assert (
        mean(actual == predicted for actual, predicted in label_pairs)
        >= mean(a == majority_class for a, _ in label_pairs) + 0.3
    )


def test_expense_classifier_does_not_train_on_held_out_labels(spark):
    train_rows = sheet(
        [("fuel", None, None, "diesel for van")] * 3
        + [("rent", None, None, "shop lease")] * 4
    )
    cells = [
        ("secret", None, None, "diesel"),
        ("secret", None, None, "unheard of"),
        (" ", None, None, ""),
    ]
    held_out_rows = sheet(cells, 2, RUNS[1])
    raw_df = table(
        spark,
        "expense_rows",
        train_rows + held_out_rows + sheet([("fuel",)], 3, RUNS[1]),
    )
    predictions = collect_sorted(
        classify_expenses(raw_df, held_out_runs=1),
        "row_no",
        "actual_type",
        "predicted_type",
    )
    assert predictions == [
        (2, "Secret", "Fuel"),
        (3, "Secret", "Rent"),
        (4, None, "Rent"),
    ]
    assert set(
        collect_sorted(
            classify_expenses(raw_df, held_out_runs=2), "predicted_type", "confidence"
        )
    ) == {(None, None)}


def test_large_input_is_scored_in_multiple_tasks_despite_one_shuffle_partition(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    # A synthetic description of 125 distinct words gives the 5,000 unlabelled rows over a million features in total.
    words = " ".join(map("".join, product("abcde", repeat=3)))
    raw_df = table(
        spark,
        "expense_rows",
        sheet([("fuel", None, None, words)] * 2 + [(None, None, None, words)] * 5000),
    )
    predictions = collect_sorted(
        classify_expenses(raw_df, held_out_runs=0).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [row[:5] for row in predictions] == [
        (1, row_no, None, "Fuel", 0.5) for row_no in range(4, 5004)
    ]
    assert max(Counter(task for *_, task in predictions).values()) < 2000


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    totals = Counter()
    for day, branch, _, amount in brute_force.read(medium_dir, "stored_expense_facts"):
        totals[branch, day.replace(day=1)] += amount
    months = sorted({month for _, month in totals})[-3:]
    branches = {branch for branch, month in totals if month < months[0]}
    expected = [
        (
            branch,
            month,
            float(totals[branch, month]),
            float(totals[branch, month.replace(month.year - 1)]),
        )
        for branch, month in product(branches, months)
    ]
    rows = collect_sorted(forecast_branch_spend(spark, medium_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < float("inf") for row in rows)
    assert mean(abs(row[4] - row[2]) for row in rows) <= 0.95 * mean(
        abs(row[3] - row[2]) for row in rows
    )


def test_forecast_ignores_held_out_months_and_predicts_zero_for_closed_branches(spark):
    constant_facts = [(date(2023, month, 9), 1, 1, 100.0) for month in range(1, 10)]
    extra_facts = [
        (date(1970, 1, 1), 2, 1, 5.0),
        (date(2023, 12, 9), 1, 1, 1e6),
        (date(2023, 12, 9), 3, 1, 5.0),
    ]
    forecast_df = forecast_spend(
        table(spark, "stored_expense_facts", constant_facts + extra_facts)
    )
    assert (
        collect_sorted(forecast_df, "branch_id", "forecast_spent")
        == [(1, 100.0)] * 3 + [(2, 0.0)] * 3
    )
    next_month_df = forecast_spend(
        table(spark, "stored_expense_facts", constant_facts), horizon=1, hold_out=False
    )
    assert collect_sorted(next_month_df) == [(1, date(2023, 10, 1), 0.0, 0.0, 100.0)]


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    facts_pdf = pd.read_parquet(f"{data_dir}/stored_expense_facts.parquet")
    points = pd.crosstab(
        facts_pdf.branch_id, facts_pdf.expense_type_id, normalize="index"
    ).to_numpy()
    segments_pdf = (
        branch_spend_segments(spark, data_dir).orderBy("branch_id").toPandas()
    )
    labels = segments_pdf.segment_id.to_numpy()
    segment_ids = sorted(set(segments_pdf.segment_id))
    assert len(segment_ids) == 4 and segment_ids == sorted(
        segments_pdf.groupby("segment_id").branch_id.min()
    )
    assert (
        segments_pdf.n_facts.tolist() == facts_pdf.groupby("branch_id").size().tolist()
    )
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == segment_id].mean(axis=0), axis=1)
            for segment_id in segment_ids
        ]
    )
    assert segments_pdf.centre_distance.tolist() == pytest.approx(distances.min(axis=0))

    rng, restart_costs = np.random.default_rng(0), []
    for _ in range(200):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(10):
            assignments = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
                axis=1
            )
            centroids = np.stack(
                [
                    points[assignments == label].mean(axis=0)
                    for label in set(assignments)
                ]
            )
        restart_costs.append(within_cluster_sum_of_squares(points, assignments))
    assert within_cluster_sum_of_squares(points, labels) <= 1.2 * min(restart_costs)


@pytest.mark.parametrize("n_profiles", [1, 3, 4])
def test_each_profile_gets_own_segment_with_at_most_k_profiles(spark, n_profiles):
    profiles = [(1, 2), (1, 1, 2), (3,), (1,) * 50 + (2,) * 51][:n_profiles] + [
        (1, 2, 1, 2)
    ] * 40
    facts = [
        (RUN, branch, type_id, 1.0)
        for branch, profile in enumerate(profiles)
        for type_id in profile
    ]
    segments = (
        segment_branches(table(spark, "stored_expense_facts", facts))
        .orderBy("branch_id")
        .collect()
    )
    assert [row.segment_id for row in segments] == [*range(n_profiles), *[0] * 40]
    assert max(row.centre_distance for row in segments) < 1e-12


def test_stockout_model_beats_base_rate_brier_score(spark, medium_dir):
    levels = {
        fact[:3]: fact[3]
        for fact in sorted(brute_force.read(medium_dir, "stored_inventory_facts"))
    }
    snapshots = sorted({(branch, day) for day, branch, _ in levels})
    next_dates = {
        current: following[1]
        for current, following in zip(snapshots, snapshots[1:])
        if current[0] == following[0]
    }
    holdout_start = sorted({day for day, *_ in levels})[-4]
    train_rows, held_out_rows = [], []
    for (day, branch, product_id), level in levels.items():
        if (next_key := (next_dates.get((branch, day)), branch, product_id)) in levels:
            (train_rows if next_key[0] < holdout_start else held_out_rows).append(
                (branch, product_id, day, level, levels[next_key] == 0)
            )
    rows = collect_sorted(predict_stockouts(spark, medium_dir))
    assert [row[:5] for row in rows] == sorted(held_out_rows) and all(
        0 <= row[5] <= 1 for row in rows
    )
    base_rate = mean(example[4] for example in train_rows)
    assert mean((row[5] - row[4]) ** 2 for row in rows) <= 0.9 * mean(
        (base_rate - row[4]) ** 2 for row in rows
    )


def test_stockout_model_does_not_leak_future_data(spark):
    def predict_probability(last_level: int) -> float:
        facts = [
            (run, 1, 1, level) for run, level in zip(RUNS, (8, 4, 0, 8, 4, last_level))
        ]
        return (
            estimate_stockout_probabilities(
                table(spark, "stored_inventory_facts", facts), held_out_dates=1
            )
            .first()
            .probability
        )

    assert predict_probability(0) == predict_probability(50)
