"""Predict an income category for customers whose income is unknown."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.functions.sql import Sql, literal
from dimwright.functions.text import normalize_text
from dimwright.model.customer import CUSTOMER, INCOME_BANDS
from dimwright.sources.scratch import materialize_measured

HELD_OUT = "right(rtrim(customer_id), 1) IN ('0', '5')"
"""Predicate that selects the labelled customers held out of training as the test set."""

_HASHED_FEATURES = 2**11
_CATEGORIES = ("country", "state_province", "account_status", "marital_status")


class IncomeSuggestions(NamedTuple):
    """Predictions for unlabelled and held-out customers, with accuracy on the held-out set.

    The baseline always predicts the most frequent training label. Both accuracies are None if no
    customer is held out.
    """

    predictions: DataFrame
    test_accuracy: float | None
    baseline_accuracy: float | None


def _feature_expressions(as_of: datetime) -> dict[str, Sql]:
    """Build categorical features, binning numbers to handle non-linearity, nulls and outliers."""
    bins = {
        "purchase_bin": "floor(2 * log1p(total_purchase_amount))",
        "age_bin": f"({CUSTOMER.derived['age'].sql(as_of)}) DIV 5",
    }
    features = bins | {f"{name}_bin": normalize_text(name) for name in _CATEGORIES}
    return {
        name: f"coalesce(CAST({expr} AS STRING), '')" for name, expr in features.items()
    }


def suggest_income_category(
    source: DataFrame, as_of: datetime, held_out: Sql = HELD_OUT
) -> IncomeSuggestions:
    """Train a multinomial logistic regression and score unlabelled and held-out customers.

    Feature hashing avoids collecting a vocabulary, even for high-cardinality location columns.
    """
    labels = literal(INCOME_BANDS.labels)
    features = _feature_expressions(as_of)
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    customers = source.selectExpr(
        "customer_id",
        f"CASE WHEN annual_income IS NULL THEN 'unknown' WHEN {held_out} THEN 'test'"
        " ELSE 'train' END AS subset",
        f"nvl2(annual_income, {INCOME_BANDS.label('annual_income')}, NULL) AS actual_category",
        *(f"{expr} AS {name}" for name, expr in features.items()),
    )

    # Aggregate customers with identical features and label into one weighted training row.
    training_data, label_counts = materialize_measured(
        customers.filter("subset = 'train'")
        .groupBy(*features, "actual_category")
        .agg(F.count("*").alias("weight"))
        .withColumn("label", F.expr(f"array_position({labels}, actual_category) - 1")),
        **{
            label: F.expr(
                f"coalesce(sum(IF(actual_category = {literal(label)}, weight, 0)), 0)"
            )
            for label in INCOME_BANDS.labels
        },
    )
    majority_label = max(INCOME_BANDS.labels, key=label_counts.get)

    scored = customers.filter("subset <> 'train'")
    prediction_expr = literal(majority_label)
    if sum(count > 0 for count in label_counts.values()) > 1:
        model = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=0.01,
            maxIter=30,
            tol=1e-3,
        ).fit(hasher.transform(training_data))
        scored = model.transform(hasher.transform(scored))
        prediction_expr = f"{labels}[CAST(prediction AS INT)]"

    predictions, accuracy = materialize_measured(
        scored.selectExpr(
            "customer_id",
            "subset",
            "actual_category",
            f"{prediction_expr} AS predicted_category",
        ),
        model=F.expr("avg(CAST(actual_category = predicted_category AS INT))"),
        baseline=F.expr(
            f"avg(CAST(actual_category = {literal(majority_label)} AS INT))"
        ),
    )
    return IncomeSuggestions(predictions, accuracy["model"], accuracy["baseline"])
