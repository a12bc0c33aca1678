from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from dimwright.learning import queries
from dimwright.learning.income import HELD_OUT, suggest_income_category
from dimwright.learning.segments import learn_segments
from dimwright.model.customer import DIM_CUSTOMER, SOURCE_CUSTOMER
from dimwright.sources.tables import read_table
from tests.support import assert_rows_equal, make_df, read_stored_rows

NOW = datetime(2026, 2, 28)


def test_income_model_beats_majority_class_baseline_on_test_set(spark, data_root):
    result = suggest_income_category(
        read_table(spark, data_root / "sf0.1", SOURCE_CUSTOMER), NOW
    )
    test_rows = result.predictions.filter("subset = 'test'").collect()
    correct_count = sum(
        row.actual_category == row.predicted_category for row in test_rows
    )
    assert len(test_rows) > 1000
    assert result.test_accuracy == pytest.approx(correct_count / len(test_rows))
    assert result.test_accuracy > result.baseline_accuracy + 0.1


def test_held_out_incomes_do_not_leak_into_training(spark, small_dir):
    masked_df = read_table(spark, small_dir, SOURCE_CUSTOMER).withColumn(
        "annual_income", expr(f"IF({HELD_OUT}, annual_income * 0, annual_income)")
    )
    assert_rows_equal(
        suggest_income_category(masked_df, NOW).predictions.drop("actual_category"),
        queries.learn_income_category(spark, small_dir)
        .drop("actual_category")
        .collect(),
    )


@pytest.mark.parametrize(
    ("known", "suggested"), [([], "Low"), ([Decimal(80_000)], "High")]
)
def test_income_model_predicts_with_insufficient_labels(spark, known, suggested):
    rows = [{"customer_id": "1", "annual_income": income} for income in [*known, None]]
    result = suggest_income_category(make_df(spark, SOURCE_CUSTOMER, rows), NOW)
    assert_rows_equal(result.predictions, [("1", "unknown", None, suggested)])
    assert result.test_accuracy is None


def test_clusters_converge_with_inertia_no_higher_than_fixed_bands(spark, data_dir):
    feature_columns = ("annual_income", "total_purchase_amount", "age")
    features_by_key = {
        row["customer_key"]: [float(row[name]) for name in feature_columns]
        for row in read_stored_rows(data_dir, DIM_CUSTOMER)
        if all(row[name] is not None and row[name] >= 0 for name in feature_columns)
    }
    assignments = dict(queries.learn_customer_segments(spark, data_dir).collect())
    assert assignments.keys() == features_by_key.keys()

    raw_features = np.array(list(features_by_key.values()))
    features = np.column_stack([np.log1p(raw_features[:, :2]), raw_features[:, 2]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = np.array([assignments[key] - 1 for key in features_by_key])
    bands = np.digitize(raw_features[:, 1], [1_000, 10_000, 50_000])

    def compute_centroids(labels):
        return np.array([features[labels == label].mean(axis=0) for label in range(4)])

    nearest_clusters = np.linalg.norm(
        features[:, None] - compute_centroids(clusters), axis=2
    ).argmin(axis=1)
    assert (nearest_clusters == clusters).mean() >= 0.97
    assert (np.diff(compute_centroids(clusters)[:, 1]) > 0).all()
    cluster_inertia, band_inertia = (
        ((features - compute_centroids(labels)[labels]) ** 2).sum()
        for labels in (clusters, bands)
    )
    assert cluster_inertia <= band_inertia


@pytest.mark.parametrize(
    ("ages", "sizes"),
    [([], []), ([30, 30, 40], [1, 2]), ([20] * 200 + [21, 22, 90], [1, 1, 1, 200])],
)
def test_cluster_sizes_for_customers_in_single_band(spark, ages, sizes):
    amounts = {"annual_income": Decimal(50_000), "total_purchase_amount": Decimal(5)}
    rows = [
        {"customer_key": key, "age": age, **amounts} for key, age in enumerate(ages)
    ]
    result = learn_segments(make_df(spark, DIM_CUSTOMER, rows))
    assert sorted(cluster.size for cluster in result.clusters) == sizes
    assert_rows_equal(
        result.assignments.groupBy("cluster_no").count(),
        enumerate((cluster.size for cluster in result.clusters), start=1),
    )
