"""Evaluate a ranker's scores against held-out labels."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows
from tallygram.workspace import materialize_with_stats


class EvaluationMetrics(NamedTuple):
    """Counts of ``good`` and ``bad`` documents, plus classification metrics. A metric with a zero denominator is None.

    ``pair_accuracy`` is the ROC AUC: the fraction of (good, bad) pairs in which the good document scores higher, with
    ties counting as half. It evaluates the ranking, while ``good_kept`` (true positive rate) and ``bad_rejected``
    (true negative rate) evaluate the decision threshold.
    """

    good: int
    bad: int
    pair_accuracy: float | None
    good_kept: float | None
    bad_rejected: float | None


def evaluate_scores(scores: DataFrame, labels: DataFrame) -> EvaluationMetrics:
    """Evaluate the ``score`` and ``predicted`` of each ``doc_id`` against ``labels.quality``.

    The metrics are exact and are computed without generating pairs. Rows missing an id, a score or a 0/1 label are
    ignored. A document with several labels takes the minimum, and duplicate score rows each count. Rows are aggregated
    by score before ranking, so a frequent score does not become a hot key.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled = lookup(
        scores.select("doc_id", "score", "predicted").dropna(subset="score"),
        valid_labels,
        "doc_id",
    )
    conditions = {
        "good": "quality = 1",
        "bad": "quality = 0",
        "kept": "quality = 1 AND predicted = 1",
        "rejected": "quality = 0 AND predicted = 0",
    }
    counts_by_score = materialize_with_stats(
        labelled.groupBy("score").agg(
            *(expr(f"count_if({cond}) AS {name}") for name, cond in conditions.items())
        ),
        **{name: f"coalesce(sum({name}), 0)" for name in conditions},
    )
    ranked = number_rows(counts_by_score.rows, ["score"], "bad").rows
    (u_statistic,) = ranked.agg(expr("sum(good * (weight_before + bad / 2))")).first()
    good, bad, tp, tn = map(counts_by_score.totals.get, conditions)
    return EvaluationMetrics(
        good,
        bad,
        _safe_divide(u_statistic, good * bad),
        _safe_divide(tp, good),
        _safe_divide(tn, bad),
    )


def _safe_divide(numerator: float | None, denominator: int) -> float | None:
    return numerator / denominator if denominator else None
