"""Train, apply and evaluate logistic regression models over a small set of numeric features."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallygram import files
from tallygram.workspace import materialize

_L2_PENALTY = 1e-3
_PROBABILITY_BINS = 10_000


def _cast_to_doubles(expressions: Iterable[str]) -> list[str]:
    return [f"coalesce(double({expression}), 0D)" for expression in expressions]


def fit(
    examples: DataFrame, features: Mapping[str, str], label_column: str, path: str
) -> None:
    """Fit a model of the boolean ``label_column`` on named SQL feature expressions and save its weights as JSON."""
    grouped = examples.groupBy(
        expr(f"array({', '.join(_cast_to_doubles(features.values()))})"),
        expr(f"double({label_column})"),
    )
    # One low-weight, all-zero example per class keeps the fit well defined when either or both classes are missing.
    labels = examples.sparkSession.range(2, numPartitions=1)
    prior = labels.selectExpr(f"array_repeat(0D, {len(features)})", "id", "0.1D")
    weighted = materialize(
        grouped.count().union(prior).toDF("features", "label", "weight")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=_L2_PENALTY, tol=1e-2
    )
    model = estimator.fit(
        weighted.withColumn("features", array_to_vector(col("features")))
    )
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    files.write_text(
        examples.sparkSession,
        path,
        json.dumps({"intercept": model.intercept, "weights": weights}),
    )


def predict(df: DataFrame, features: Mapping[str, str], path: str) -> DataFrame:
    """Add the positive-class ``probability`` using the saved model weights."""
    model = json.loads(files.read_text(df.sparkSession, path))
    if set(model["weights"]) != set(features):
        raise ValueError(f"the model {path} was trained on other features")
    terms = (
        f"{model['weights'][name]!r}D * {value}"
        for name, value in zip(features, _cast_to_doubles(features.values()))
    )
    return df.withColumn(
        "probability",
        expr(f"1 / (1 + exp(-({model['intercept']!r}D + {' + '.join(terms)})))"),
    )


@dataclass(frozen=True)
class ClassificationMetrics:
    """Class counts and ROC AUC for a binary classifier. The AUC is ``None`` unless both classes are present."""

    positives: int
    negatives: int
    area_under_roc: float | None

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_text(spark, path, json.dumps(asdict(self)))


def evaluate_predictions(
    predictions: DataFrame, label_column: str
) -> ClassificationMetrics:
    """Compute the ROC AUC of ``probability`` from a fixed-size histogram, ignoring rows with null labels."""
    histogram = predictions.groupBy(
        expr(f"floor(probability * {_PROBABILITY_BINS})")
    ).agg(expr(f"count_if({label_column})"), expr(f"count_if(NOT {label_column})"))
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    total_pairs = positives * negatives
    return ClassificationMetrics(
        positives, negatives, concordant_pairs / total_pairs if total_pairs else None
    )
