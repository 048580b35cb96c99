"""A document quality classifier trained on pairwise preferences.

Preferences define a ranking but no decision threshold, so the threshold is set to a quantile of the utilities across
the whole corpus. Scores use only the document text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, floor, greatest, least, lit

from tallygram import files
from tallygram.llm.batches import map_texts
from tallygram.llm.bradley_terry import fit_utilities, preferences_from_labels
from tallygram.llm.documents import decodable
from tallygram.llm.text_features import FEATURES, TextFeatureExtractor
from tallygram.operators.joins import lookup
from tallygram.workspace import materialize

# The score of a document whose utility is exactly at the decision threshold.
KEEP_THRESHOLD = 0.3
RIDGE = 0.05

# Quantiles are computed from a histogram of all utilities, which has at most 2 * _MAX_BIN + 1 rows.
_BINS_PER_UNIT = 256
_MAX_BIN = 1 << 16


@dataclass(frozen=True)
class QualityRanker:
    """A linear model with ``weights`` by feature name. ``border`` is the minimum utility for keeping a document."""

    weights: Mapping[str, float]
    border: float = 0.0

    def utility(self) -> Column:
        return expr(
            " + ".join(
                f"{self.weights[name]!r}D * features[{i}]"
                for i, name in enumerate(FEATURES)
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` between 0 and 1, ``predicted`` label and ``utility``.

        ``predicted`` is 1 if the score is at least ``KEEP_THRESHOLD``. Null text is scored as an empty string. Null
        ids pass through, identical texts get the same score, duplicate rows are preserved, and empty input returns
        no rows. Requires no shuffle.
        """
        return _score_documents(extract_text_features(docs), self)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ranker to a new JSON file, so that later crawls can use the same threshold."""
        files.write_text(
            spark,
            path,
            json.dumps(
                {"weights": dict(self.weights), "border": self.border}, indent=2
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityRanker:
        """Load a saved ranker. Raises ``ValueError`` if it was fitted on a different feature set."""
        ranker = cls(**json.loads(files.read_text(spark, path)))
        if unmatched := ranker.weights.keys() ^ set(FEATURES):
            raise ValueError(
                f"{path} was fitted to other features: {sorted(unmatched)}"
            )
        return ranker


class Ranking(NamedTuple):
    """A fitted ``ranker``, the ``reject_share`` that set its threshold, and its ``scores`` on the training corpus."""

    ranker: QualityRanker
    reject_share: float
    scores: DataFrame


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``features`` extracted from its full text."""
    extractor = TextFeatureExtractor()
    texts = docs.select("doc_id", decodable("text"))
    return map_texts(
        texts,
        lambda text: (extractor.describe(text),),
        ["text"],
        "features ARRAY<FLOAT>",
    )


def rank_by_preferences(
    docs: DataFrame, preferences: DataFrame, reject_share: float, ridge: float = RIDGE
) -> Ranking:
    """Fit a ranker on all ``winner`` and ``loser`` id pairs, and reject the bottom ``reject_share`` of documents.

    Tied documents fall on the same side of the threshold, whichever is closer to that fraction. With no usable pairs,
    all documents tie. Edge cases are handled as in ``fit_utilities`` and ``QualityRanker.score``. Texts are read once.
    """
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    features = materialize(extract_text_features(docs))
    ranker = _fit_ranker(features, preferences, ridge)
    histogram = _build_histogram(
        features.select(_utility_bin(ranker), lit(None).cast("long").alias("quality"))
    )
    return _cut(features, ranker, histogram, reject_share)


def rank_by_labels(docs: DataFrame, labels: DataFrame, ridge: float = RIDGE) -> Ranking:
    """Fit a ranker as in ``rank_by_preferences``, preferring documents with a ``labels.quality`` of 1 over 0.

    The rejected fraction is the quantile that best separates the labelled documents. If only one class is present,
    all documents are assigned to it. If there are no labels, all documents are kept.
    """
    features = materialize(extract_text_features(docs))
    labelled = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled = materialize(
        labelled.join(features.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    ranker = _fit_ranker(features, preferences_from_labels(labelled, "quality"), ridge)
    histogram = _build_histogram(
        lookup(
            features.select("doc_id", _utility_bin(ranker)), labelled, "doc_id", "left"
        )
    )
    return _cut(features, ranker, histogram, histogram.best_share())


class _Histogram(NamedTuple):
    """Candidate thresholds between non-empty bins and beyond both ends, with cumulative statistics below each."""

    borders: np.ndarray
    gaps: np.ndarray
    shares: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    def quantile(self, fraction: float) -> float:
        return float(self.borders[np.abs(self.shares - fraction).argmin()])

    def best_share(self) -> float:
        """Return the rejected fraction that misclassifies the fewest labels, breaking ties by the widest margin."""
        return float(self.shares[np.lexsort([-self.gaps, self.good - self.bad])[0]])


def _fit_ranker(
    features: DataFrame, preferences: DataFrame, ridge: float
) -> QualityRanker:
    # Round away floating-point differences caused by task summation order, so that scores are reproducible.
    weights = fit_utilities(features, preferences, len(FEATURES), ridge).round(6)
    return QualityRanker(dict(zip(FEATURES, weights.tolist())))


def _utility_bin(ranker: QualityRanker) -> Column:
    raw_bin = floor(ranker.utility() * _BINS_PER_UNIT)
    return greatest(lit(-_MAX_BIN), least(raw_bin, lit(_MAX_BIN))).alias("bin")


def _build_histogram(binned: DataFrame) -> _Histogram:
    counts = binned.groupBy("bin").agg(
        *map(expr, ["count(*)", "count_if(quality = 1)", "count_if(quality = 0)"])
    )
    bins, *count_columns = np.array(sorted(counts.collect()) or [(0, 0, 0, 0)]).T
    centres = np.r_[bins[0] - _BINS_PER_UNIT, bins, bins[-1] + _BINS_PER_UNIT] + 0.5
    cum_docs, cum_good, cum_bad = (
        np.r_[0, np.cumsum(column)] for column in count_columns
    )
    thresholds = (centres[1:] + centres[:-1]) / (2 * _BINS_PER_UNIT)
    return _Histogram(
        thresholds, np.diff(centres), cum_docs / max(1, cum_docs[-1]), cum_good, cum_bad
    )


def _cut(
    features: DataFrame,
    ranker: QualityRanker,
    histogram: _Histogram,
    reject_share: float,
) -> Ranking:
    ranker = QualityRanker(ranker.weights, histogram.quantile(reject_share))
    return Ranking(ranker, reject_share, _score_documents(features, ranker))


def _score_documents(features: DataFrame, ranker: QualityRanker) -> DataFrame:
    log_odds = (
        col("utility") - ranker.border + math.log(KEEP_THRESHOLD / (1 - KEEP_THRESHOLD))
    )
    return (
        features.select("doc_id", ranker.utility().alias("utility"))
        .withColumn("score", 1 / (1 + exp(-log_odds)))
        .select(
            "doc_id",
            "score",
            (col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted"),
            "utility",
        )
    )
