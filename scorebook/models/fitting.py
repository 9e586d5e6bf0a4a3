"""Fit Spark ML models on the full training set, without sampling.

Features, labels and fitted models are all SQL expressions. Scoring therefore runs in Spark's generated
code, and a model can be logged or stored as a formula.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from scorebook.functions.measures import safe_divide, total
from scorebook.operators.lookup import Lookup
from scorebook.operators.prefix import aggregate_higher

# Huber loss is quadratic up to HUBER_WIDTH times the 80th percentile of the labels' nonzero absolute deviations
# from the median, then linear. HUBER_PASSES rounds of iteratively reweighted least squares approximate its minimum.
HUBER_WIDTH, HUBER_PASSES = 4, 2

# When a stat line is used as a feature, points or seconds played above these limits are treated as data entry errors.
MOST_POINTS, MOST_SECONDS = 150, 6000


class FitResult(NamedTuple):
    """A model's per-row predictions and a small table of evaluation metrics."""

    predictions: DataFrame
    report: DataFrame


def null_outside_range(value: str, low: float, high: float) -> str:
    """Return SQL that replaces out-of-range values with null, so that data entry errors cannot distort a model."""
    return f"CASE WHEN {value} >= {low} AND {value} <= {high} THEN {value} END"


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the features into a Spark ML vector column. Features must not be null."""
    return array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    ).alias("features")


def build_training_table(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Select the ``features`` and ``label`` columns that Spark ML estimators expect."""
    return examples.select(feature_vector(features), expr(f"double({label}) AS label"))


def linear_score(
    features: Sequence[str], weights: Iterable[float], intercept: float
) -> str:
    """Return SQL for the intercept plus the weighted sum of the features."""
    terms = [
        f"{weight}D * ({feature})"
        for feature, weight in zip(features, weights, strict=True)
    ]
    return f"({' + '.join([f'{intercept}D', *terms])})"


def fit_regression(
    examples: DataFrame, features: Sequence[str], label: str, shrinkage: float = 1e-3
) -> str:
    """Fit a ridge regression with Huber loss and return its prediction as SQL, or 0 if there are no examples.

    No examples are dropped, but Huber loss caps the influence of outliers such as mistyped labels.
    """
    labelled_df = examples.selectExpr("*", f"double({label}) AS _label")
    median, has_variance = labelled_df.selectExpr(
        "percentile_approx(_label, 0.5)", "min(_label) < max(_label)"
    ).first()
    prediction = f"{median or 0.0}D"
    if not has_variance:
        return prediction
    huber_delta = (
        HUBER_WIDTH
        * labelled_df.selectExpr(
            f"percentile_approx(nullif(abs(_label - {prediction}), 0), 0.8)"
        ).first()[0]
    )
    for _ in range(HUBER_PASSES):
        weight = expr(
            f"{huber_delta}D / greatest(abs(_label - {prediction}), {huber_delta}D) AS weight"
        )
        weighted_df = labelled_df.select(
            feature_vector(features), col("_label").alias("label"), weight
        )
        model = LinearRegression(
            solver="normal", regParam=shrinkage, weightCol="weight"
        ).fit(weighted_df)
        prediction = linear_score(
            features, model.coefficients.toArray(), model.intercept
        )
    return prediction


def fit_probability(
    examples: DataFrame, features: Sequence[str], label: str, shrinkage: float = 1e-3
) -> str:
    """Fit a logistic regression to a boolean label and return the positive-class probability as SQL."""
    count, positives = examples.selectExpr("count(*)", f"count_if({label})").first()
    if positives in (0, count):
        return f"{(positives + 0.5) / (count + 1)}D"
    model = LogisticRegression(regParam=shrinkage, maxIter=50, tol=1e-4).fit(
        build_training_table(examples, features, label)
    )
    return f"(1 / (1 + exp(-{linear_score(features, model.coefficients.toArray(), model.intercept)})))"


def root_mean_squared_error(prediction: str, actual: str) -> Column:
    """Compute the RMSE over the rows where the actual value is not null."""
    return expr(f"sqrt(avg(pow(double({prediction}) - {actual}, 2)))")


def roc_area(
    predictions: DataFrame, score_col: str, label: str, group_col: str
) -> DataFrame:
    """Compute ROC AUC per group: the probability that a positive scores above a negative, with ties counting half."""
    counts = predictions.groupBy(group_col, score_col).agg(
        expr(f"count_if({label}) AS positives"),
        expr(f"count_if(NOT {label}) AS negatives"),
    )
    histogram = Lookup.computed(counts, [group_col, score_col])
    cumulative_counts = aggregate_higher(
        histogram.table,
        [group_col],
        score_col,
        {"above": (F.sum, "positives")},
        histogram.small,
    )
    auc = safe_divide(
        "sum((coalesce(above, 0) + positives / 2) * negatives)",
        "double(sum(positives)) * sum(negatives)",
    )
    return cumulative_counts.groupBy(group_col).agg(
        total("positives"), total("negatives"), auc.alias("roc_area")
    )
