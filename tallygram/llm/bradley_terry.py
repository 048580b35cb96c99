"""Learn a scoring model from pairwise preferences (Bradley and Terry, 1952).

An item's utility is a weighted sum of its features. The probability that it is preferred to another item is the logistic
function of their utility difference. The weights minimise the logistic loss over the feature differences of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, xxhash64

from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows
from tallygram.workspace import materialize, materialize_with_stats

_PAIRS_PER_TASK = 20_000
_MAX_ITERATIONS = 40

# The fit has converged when the predicted relative loss reduction of the next step is below this threshold.
_TOLERANCE = 1e-3


def preferences_from_labels(
    labels: DataFrame, label_col: str, pairs_per_doc: int = 2
) -> DataFrame:
    """Build pairs of a ``winner`` (``label_col`` is 1) and a ``loser`` (``label_col`` is 0) from rows with a ``doc_id``.

    Each majority-class document gets ``pairs_per_doc`` pairs, with minority-class documents assigned round-robin, so
    every label is used and the pair count grows linearly. Null ids and other label values are ignored, and a document
    with several labels uses the minimum. The result is empty unless both labels occur.
    """
    valid_labels = labels.where(col(label_col).isin(0, 1) & isnotnull("doc_id"))
    doc_labels = materialize_with_stats(
        valid_labels.groupBy("doc_id").agg(F.min(label_col).alias("label")),
        winners="count_if(label = 1)",
    )
    minority_label = int(2 * doc_labels.totals["winners"] < doc_labels.count)
    minority_count = max(
        1,
        min(
            doc_labels.totals["winners"],
            doc_labels.count - doc_labels.totals["winners"],
        ),
    )
    # Number the minority-class documents first.
    ranked = number_rows(
        doc_labels.rows, [col("label") != minority_label, xxhash64("doc_id"), "doc_id"]
    ).rows
    offset_expr = (
        f"pmod(xxhash64(turn, (position - 1) DIV {minority_count}), {minority_count})"
    )
    majority_df = (
        ranked.where(f"label <> {minority_label}")
        .selectExpr("*", f"explode(sequence(1, {pairs_per_doc})) AS turn")
        .selectExpr(
            "doc_id", f"(position + {offset_expr}) % {minority_count} + 1 AS position"
        )
    )
    minority_df = ranked.where(f"label = {minority_label}").selectExpr(
        "position", "doc_id AS opponent", "1L AS load"
    )
    winner_col, loser_col = (
        ("opponent", "doc_id") if minority_label else ("doc_id", "opponent")
    )
    return lookup(majority_df, minority_df, "position", weight="load").selectExpr(
        f"{winner_col} AS winner", f"{loser_col} AS loser"
    )


def fit_utilities(
    items: DataFrame, preferences: DataFrame, n_features: int, ridge: float
) -> np.ndarray:
    """Fit weights for the ``features`` of items keyed by ``doc_id``, given ``winner`` and ``loser`` pairs.

    Uses Newton's method: each iteration aggregates the loss and its derivatives over all pairs in Spark and collects
    only the sums. The L2 penalty is ``ridge`` times half the squared norm of the weights. Pairs with an unknown or null
    id are ignored, duplicate pairs each count, and an id with several rows uses the minimum feature vector. Returns
    zeros if there are no pairs.
    """
    differences = _compute_feature_differences(items, preferences)
    weights = np.zeros(n_features)
    step = np.zeros(n_features)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights - step
        loss, gradient, hessian = _aggregate_loss(differences, trial_weights)
        loss = loss + ridge * trial_weights @ trial_weights / 2
        gradient = gradient + ridge * trial_weights
        if loss > best_loss:
            step = step / 2
            continue
        weights, best_loss = trial_weights, loss
        step = np.linalg.solve(hessian + ridge * np.eye(n_features), gradient)
        if gradient @ step <= 2 * _TOLERANCE * loss:
            return weights - step
    return weights


def _compute_feature_differences(items: DataFrame, preferences: DataFrame) -> DataFrame:
    pairs = materialize_with_stats(preferences.select("winner", "loser"))
    pair_counts = (
        pairs.rows.selectExpr("explode(array(winner, loser)) AS doc_id")
        .groupBy("doc_id")
        .count()
    )
    doc_features = materialize_with_stats(
        lookup(items.select("doc_id", "features"), pair_counts, "doc_id")
        .groupBy("doc_id", "count")
        .agg(F.min("features").alias("features"))
    )
    joined = pairs.rows
    for side in ("winner", "loser"):
        features = doc_features.project(
            f"doc_id AS {side}", f"features AS {side}_features", "count"
        )
        joined = lookup(joined, features, side, weight="count").drop("count")
    differences = joined.selectExpr(
        "zip_with(winner_features, loser_features, (a, b) -> a - b) AS difference"
    )
    return materialize(differences.repartition(pairs.count // _PAIRS_PER_TASK + 1))


def _aggregate_loss(
    differences: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    n_features = len(weights)
    partial_sums = differences.mapInArrow(
        partial(_compute_partition_loss, weights=weights), "slot BIGINT, value DOUBLE"
    )
    sums = partial_sums.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    totals = np.bincount(
        sums["slot"].to_numpy(),
        sums["value"].to_numpy(),
        1 + n_features + n_features * n_features,
    )
    return (
        totals[0],
        totals[1 : 1 + n_features],
        totals[1 + n_features :].reshape(n_features, n_features),
    )


def _compute_partition_loss(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's loss, gradient and Hessian, concatenated into a flat vector."""
    totals = np.zeros(1 + len(weights) + len(weights) ** 2)
    for batch in batches:
        differences = (
            batch["difference"]
            .flatten()
            .to_numpy()
            .reshape(-1, len(weights))
            .astype(np.float64)
        )
        margins = differences @ weights
        error_probs = 0.5 - 0.5 * np.tanh(margins / 2)
        hessian = (differences.T * (error_probs * (1 - error_probs))) @ differences
        totals += np.r_[
            np.logaddexp(0, -margins).sum(), -error_probs @ differences, hessian.ravel()
        ]
    yield pa.record_batch({"slot": np.arange(len(totals)), "value": totals})
