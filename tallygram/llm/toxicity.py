"""Toxicity scoring with a weighted lexicon, either handwritten or learned from labelled documents.

Each text is normalized, then one Aho-Corasick pass finds all terms and exception phrases. Terms inside an exception
are ignored. The remaining term counts are normalized by text length, weighted, and summed to give the log odds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lit,
    log,
    nvl,
    pmod,
    sort_array,
    transform,
    xxhash64,
)

from tallygram.llm.batches import map_texts
from tallygram.llm.documents import decodable, words
from tallygram.llm.folding import (
    TextNormalizer,
    collapse_ambiguous_letters,
    matches_phrase,
)
from tallygram.operators.joins import lookup
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

# Harmless English phrases containing a word that is abusive in other contexts.
EXCEPTIONS = (
    "blue tit",
    "chink of light",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "maine coon",
    "pussy willow",
    "soap scum",
    "spick and span",
    "trash bag",
    "trash can",
)

# Term density is measured per this many words. It is also added to the text length to smooth scores for short texts.
PIVOT_WORDS = 100
STEM_LENGTHS = (5, 6)

_SKETCH_WORDS = 6
_MIN_ODDS_RATIO = 4
_MIN_EVIDENCE = 5.0
_RIDGE_PENALTY = 0.02
_ITERATIONS = 1000
_TOXIC_RATE = "sum(weight * toxic) / sum(weight)"


@dataclass(frozen=True)
class Lexicon:
    """Word and phrase ``weights`` (a trailing ``*`` matches any suffix) and the baseline log odds (``bias``)."""

    weights: Mapping[str, float]
    bias: float = -3.0
    exceptions: Sequence[str] = EXCEPTIONS


class LexiconMatcher:
    """A lexicon compiled into an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._folder = TextNormalizer()
        self._weights = list(lexicon.weights.values())
        self._bias = lexicon.bias
        term_patterns = [
            (self._pattern(term), term_index)
            for term_index, term in enumerate(lexicon.weights)
        ]
        self._automaton = ahocorasick.Automaton()
        for pattern, term_index in [
            *term_patterns,
            *((self._pattern(phrase), None) for phrase in lexicon.exceptions),
        ]:
            if pattern.strip():
                _, candidates = self._automaton.get(
                    collapse_ambiguous_letters(pattern), (0, {})
                )
                self._automaton.add_word(
                    collapse_ambiguous_letters(pattern),
                    (len(pattern), {**candidates, pattern: term_index}),
                )
        self._automaton.make_automaton()

    def _pattern(self, term: str) -> str:
        return (
            " "
            + " ".join(self._folder.words(term))
            + ("" if term.endswith("*") else " ")
        )

    def densities(self, text: str) -> dict[int, float]:
        """Return each matched term's length-normalized frequency, capped at 1 and keyed by lexicon index."""
        if not len(self._automaton):
            return {}
        normalized_words = self._folder.words(text)
        padded_text = f" {' '.join(normalized_words)} "
        # Sort by end offset, then length, both descending, so an exception precedes all matches it contains.
        matches = sorted(
            self._automaton.iter(collapse_ambiguous_letters(padded_text)),
            key=lambda hit: (-hit[0], -hit[1][0]),
        )
        term_counts, exception_start = Counter(), math.inf
        for end, (match_length, candidates) in matches:
            matched_text = padded_text[end + 1 - match_length : end + 1]
            matched_patterns = (
                [matched_text]
                if matched_text in candidates
                else [
                    pattern
                    for pattern in candidates
                    if matches_phrase(matched_text, pattern)
                ]
            )
            if not matched_patterns:
                continue
            term_index = candidates[matched_patterns[0]]
            if term_index is None:
                exception_start = min(exception_start, end - match_length)
            elif end - match_length < exception_start:
                term_counts[term_index] += 1
        smoothed_length = len(normalized_words) + PIVOT_WORDS
        return {
            term_index: min(1.0, count * PIVOT_WORDS / smoothed_length)
            for term_index, count in term_counts.items()
        }

    def score(self, text: str) -> float:
        log_odds = self._bias + sum(
            self._weights[term_index] * density
            for term_index, density in self.densities(text).items()
        )
        return 0.5 + 0.5 * math.tanh(log_odds / 2)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's ``doc_id``, full-text toxicity ``score`` in [0, 1], and ``predicted`` (1 if score >= 0.5).

    Null and empty texts score the same as texts with no matching terms. Null ids and duplicate rows are preserved,
    and empty input returns no rows. Does not shuffle.
    """
    matcher = LexiconMatcher(lexicon)
    texts = docs.select("doc_id", decodable("text"))
    scores = map_texts(
        texts, lambda text: (matcher.score(text),), ["text"], "score DOUBLE"
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> Lexicon:
    """Train a lexicon to predict the binary label ``labels.toxic``.

    Words and stems are counted across all labelled documents, with each group of near-duplicates counting once.
    Those significantly associated with the label become terms. Non-negative term weights are fitted by logistic
    regression on a hash-based sample of at most ``max_examples`` documents. A term absent from all toxic examples
    would get zero weight, so the sample also bounds the lexicon size. Null labels and ids are ignored, and a document
    with multiple labels uses the maximum. Unless both classes are present, the lexicon classifies nothing as toxic.
    """
    texts = docs.select("doc_id", decodable("text"))
    weighted_labels = _weighted_labels(texts, labels)
    if weighted_labels.totals["toxic"] in (0, weighted_labels.count):
        return Lexicon({}, exceptions=exceptions)

    sample_key = pmod(xxhash64("doc_id"), lit(weighted_labels.totals["copies"]))
    sample_columns = {"draw": sample_key, "is_example": sample_key < max_examples}
    labelled_docs = lookup(
        texts, weighted_labels, "doc_id", weight="copies"
    ).withColumns(sample_columns)
    terms = _select_predictive_terms(labelled_docs, weighted_labels.totals["base_rate"])
    matcher = LexiconMatcher(Lexicon(dict.fromkeys(terms, 0.0), exceptions=exceptions))
    weights, bias = _fit_logistic_regression(
        _sample_examples(labelled_docs, matcher, max_examples), len(terms)
    )
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        bias,
        exceptions,
    )


def _weighted_labels(texts: DataFrame, labels: DataFrame) -> MaterializedResult:
    """Return ``toxic``, row count (``copies``) and ``weight`` (1 / near-duplicate count) per labelled ``doc_id``.

    Without this weighting, every word in a heavily duplicated toxic text would appear predictive of toxicity.
    """
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    word_hashes = sort_array(
        array_distinct(transform(words("text"), lambda word: xxhash64(word)))
    )
    signature = xxhash64(F.slice(word_hashes, 1, _SKETCH_WORDS)).alias("family")
    doc_signatures = materialize(
        lookup(texts, doc_labels, "doc_id").select("doc_id", "toxic", signature)
    )
    weighted_labels = (
        lookup(
            doc_signatures,
            doc_signatures.groupBy("family").count(),
            "family",
            weight="count",
        )
        .groupBy("doc_id", "toxic")
        .agg(F.count("*").alias("copies"), (1 / F.max("count")).alias("weight"))
    )
    return materialize_with_stats(
        weighted_labels,
        toxic="count_if(toxic = 1)",
        copies="sum(copies)",
        base_rate=_TOXIC_RATE,
    )


def _select_predictive_terms(labelled_docs: DataFrame, base_rate: float) -> list[str]:
    normalizer = TextNormalizer()
    doc_words = map_texts(
        labelled_docs,
        lambda text: (list(set(normalizer.words(text))),),
        ["text"],
        "words ARRAY<STRING>",
    )
    stem_exprs = (
        f"transform(filter(words, w -> length(w) >= {n}), w -> left(w, {n}) || '*')"
        for n in STEM_LENGTHS
    )
    rate = col("rate")
    # Per-document log-likelihood ratio of the term's toxicity rate against the corpus base rate.
    kl_divergence = rate * log(rate / base_rate) + nvl(
        (1 - rate) * log((1 - rate) / (1 - base_rate)), lit(0)
    )
    agg_exprs = [
        "count(*) n",
        "sum(weight) mass",
        f"{_TOXIC_RATE} rate",
        "any(is_example AND toxic = 1) seen",
    ]
    predictive_terms = (
        doc_words.withColumn(
            "term",
            expr(f"explode(array_distinct(concat(words, {', '.join(stem_exprs)})))"),
        )
        .groupBy("term")
        .agg(*map(expr, agg_exprs))
        .where(
            col("seen")
            & (rate * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * (1 - rate))
        )
        .where(col("mass") * kl_divergence >= _MIN_EVIDENCE)
    )
    doc_frequencies = dict(predictive_terms.select("term", "n").collect())
    # A stem is redundant if a more specific term has the same document frequency.
    redundant_stems = {
        stem
        for term, count in doc_frequencies.items()
        for stem in (term[:n] + "*" for n in STEM_LENGTHS)
        if stem != term and doc_frequencies.get(stem) == count
    }
    return sorted(doc_frequencies.keys() - redundant_stems)


def _sample_examples(
    labelled_docs: DataFrame, matcher: LexiconMatcher, max_examples: int
) -> pa.Table:
    def extract_features(text: str) -> tuple[list[int], list[float]]:
        densities = matcher.densities(text)
        return list(densities), list(densities.values())

    sample = labelled_docs.where("is_example")
    features = map_texts(
        sample, extract_features, ["text"], "terms ARRAY<INT>, densities ARRAY<DOUBLE>"
    )
    return features.orderBy("draw", "doc_id").limit(max_examples).toArrow()


def _fit_logistic_regression(
    examples: pa.Table, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative ridge logistic regression by accelerated projected gradient descent.

    The bias is fitted as the last weight and may be negative.
    """
    example_indices = np.arange(examples.num_rows)
    row_indices = np.r_[
        pc.list_parent_indices(examples["terms"].combine_chunks()).to_numpy(),
        example_indices,
    ]
    term_indices = np.r_[
        pc.list_flatten(examples["terms"]).to_numpy(),
        np.full(len(example_indices), n_terms),
    ]
    values = np.r_[
        pc.list_flatten(examples["densities"]).to_numpy(), np.ones(len(example_indices))
    ]
    labels = examples["toxic"].to_numpy()
    lower_bounds = np.r_[np.zeros(n_terms), -np.inf]
    curvature = (
        np.bincount(
            term_indices,
            values * np.bincount(row_indices, values)[row_indices],
            n_terms + 1,
        )
        / 4
        + _RIDGE_PENALTY
    )
    weights = lookahead = np.zeros(n_terms + 1)
    for step in range(_ITERATIONS):
        residuals = (
            0.5
            + 0.5
            * np.tanh(np.bincount(row_indices, values * lookahead[term_indices]) / 2)
            - labels
        )
        gradient = (
            np.bincount(term_indices, values * residuals[row_indices], n_terms + 1)
            + _RIDGE_PENALTY * lookahead
        )
        prev_weights = weights
        weights = np.maximum(lower_bounds, lookahead - gradient / curvature)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])
