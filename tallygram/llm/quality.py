"""Quality filtering with weak supervision, using only built-in Spark functions.

Each rule votes for a document, votes against it, or abstains. No rule is assumed reliable: expectation-maximisation
(Dawid and Skene, 1979) estimates each rule's accuracy on good and bad documents from the agreement between rules.
Documents are scored by their posterior probability of being good, so a single unreliable rule can be outvoted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    xxhash64,
    zip_with,
)

from tallygram.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    null_to_empty,
    words,
)
from tallygram.operators.joins import lookup
from tallygram.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
KEEP_THRESHOLD = 0.5

# Limits the vote patterns collected to the driver to 3 ** 12, regardless of corpus size.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for with as was on be by
    der die das und ist den von zu mit nicht ein eine sich auf für
    le la les de des du et un une en que qui est dans pour
    el los las y del se por con una para no es
""".split()

# Each rule detects one defect, so it is expected to be correct on nearly all good documents and on some bad ones.
# These priors let the model detect every kind of defect rather than only the one on which most rules agree.
_PRIOR_ACCURACY = {1: 0.98, -1: 0.4}
_PRIOR_DOCUMENTS = 5
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelingRule:
    """A pair of SQL predicates over the columns of ``compute_text_signals``.

    The rule abstains if neither predicate holds or the document has too few words.
    """

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        when_clauses = f"WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1"
        return expr(f"CASE WHEN n_words < {MIN_WORDS} THEN 0 {when_clauses} ELSE 0 END")


RULES = (
    LabelingRule("symbols", "n_symbols > 0.25 * n_words", "n_symbols < 0.05 * n_words"),
    LabelingRule(
        "letters",
        "n_non_letters > 0.25 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    LabelingRule(
        "capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.1 * word_chars"
    ),
    LabelingRule(
        "word_length",
        "word_chars / n_words NOT BETWEEN 3 AND 10",
        "word_chars / n_words BETWEEN 3.5 AND 8",
    ),
    LabelingRule(
        "function_words",
        "n_function_words < 0.04 * n_words",
        "n_function_words > 0.1 * n_words",
    ),
    LabelingRule(
        "sentences",
        "n_sentences < 0.005 * n_words",
        "n_sentences / n_words BETWEEN 0.02 AND 0.25",
    ),
    LabelingRule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.6)",
        "n_distinct_words > pow(n_words, 0.75)",
    ),
    LabelingRule("repeated_lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines = 0"),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
)

VoteCounts = Sequence[tuple[Sequence[int], int]]


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracies: tuple[tuple[float, float], ...]

    def evidence(self) -> list[tuple[float, float, float]]:
        """Return each rule's contribution to the log odds of a good document, for votes of -1, 0 and 1.

        A rule that performs worse than chance is ignored, never inverted.
        """
        return [
            (
                min(0.0, math.log((1 - good_acc) / bad_acc)),
                0.0,
                max(0.0, math.log(good_acc / (1 - bad_acc))),
            )
            for good_acc, bad_acc in self.accuracies
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        terms = (
            lit(list(weights))[votes[rule] + 1]
            for rule, weights in enumerate(self.evidence())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds()))))


def fit_label_model(patterns: VoteCounts, n_rules: int) -> LabelModel:
    """Fit the label model by expectation-maximisation over the distinct vote patterns and their document counts."""
    model = LabelModel(0.5, ((_PRIOR_ACCURACY[1], _PRIOR_ACCURACY[-1]),) * n_rules)
    posteriors = _expectation_step(model, patterns)
    for _ in range(_MAX_ITERATIONS):
        model = _maximisation_step(patterns, posteriors, n_rules)
        previous, posteriors = posteriors, _expectation_step(model, patterns)
        if all(abs(old - new) < _TOLERANCE for old, new in zip(previous, posteriors)):
            break
    return model


def _expectation_step(model: LabelModel, patterns: VoteCounts) -> list[float]:
    evidence = model.evidence()
    prior = model.prior_log_odds()
    log_odds = (
        prior + sum(weights[vote + 1] for weights, vote in zip(evidence, votes))
        for votes, _ in patterns
    )
    return [1 / (1 + math.exp(-value)) for value in log_odds]


def _maximisation_step(
    patterns: VoteCounts, posteriors: list[float], n_rules: int
) -> LabelModel:
    good = [
        (votes, count * posterior)
        for (votes, count), posterior in zip(patterns, posteriors)
    ]
    bad = [
        (votes, count * (1 - posterior))
        for (votes, count), posterior in zip(patterns, posteriors)
    ]

    def accuracy(
        weighted_votes: list[tuple[Sequence[int], float]], rule: int, label: int
    ) -> float:
        correct = sum(
            weight for votes, weight in weighted_votes if votes[rule] == label
        )
        total = sum(weight for votes, weight in weighted_votes if votes[rule])
        return (correct + _PRIOR_ACCURACY[label] * _PRIOR_DOCUMENTS) / (
            total + _PRIOR_DOCUMENTS
        )

    good_share = (sum(weight for _, weight in good) + 1) / (
        sum(count for _, count in patterns) + 2
    )
    return LabelModel(
        good_share,
        tuple(
            (accuracy(good, rule, 1), accuracy(bad, rule, -1))
            for rule in range(n_rules)
        ),
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the document key and the full-text counts used by the rules. Requires no shuffle."""
    lines = F.filter(
        split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    # Most text is lowercase letters and spaces, which no pattern below counts. Collapse each run to one letter.
    collapsed = regexp_replace(null_to_empty("text"), "[a-z][a-z ]*", "a").alias(
        "marks"
    )
    # Sorting makes duplicate windows adjacent. Most texts have none, which is faster to check with a hash set.
    ranked = "sort_array(transform(windows, (hash, at) -> named_struct('hash', hash, 'at', at)))"
    duplicates = "filter(ranked, (this, i) -> this.hash IN (get(ranked, i - 1).hash, get(ranked, i + 1).hash))"
    newly_covered = f"transform(repeats, (at, i) -> least({WINDOW_WORDS}, at - get(repeats, i - 1)))"
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("marks", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(
            f"coalesce(aggregate({newly_covered}, 0, (total, n) -> total + n), 0)"
        ),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_function_words": size(
            F.filter("words", lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_capitals": regexp_count("marks", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("marks", lit(r"[^\p{L}\s\p{M}]")),
        "n_sentences": regexp_count("marks", lit(r"[.?!](?<![.?!]{2})(?!\S)")),
    }
    return (
        docs.select(
            "doc_id",
            *document_key(),
            collapsed,
            words("text").alias("words"),
            lines.alias("lines"),
        )
        .transform(_with_window_hashes)
        .withColumn(
            "ranked",
            expr(
                f"CASE WHEN size(array_distinct(windows)) < size(windows) THEN {ranked} END"
            ),
        )
        .withColumn("repeats", expr(f"sort_array({duplicates}.at)"))
        .select(
            "doc_id",
            *DOCUMENT_KEY,
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _with_window_hashes(docs: DataFrame) -> DataFrame:
    """Add ``windows``, the hashes of all sliding windows over ``words``, each built from the hashes of its halves."""
    column, width = "words", 1
    while width < WINDOW_WORDS:
        shift = min(width, WINDOW_WORDS - width)
        halves = (
            f"slice({column}, {start}, greatest(0, size({column}) - {shift}))"
            for start in (1, 1 + shift)
        )
        docs = docs.withColumn(
            "windows", zip_with(*map(expr, halves), lambda a, b: xxhash64(a, b))
        )
        column, width = "windows", width + shift
    return docs


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    threshold: float = KEEP_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``votes``, posterior ``quality``, ``base_failed`` and ``kept``.

    A text fails the base filter if it has fewer than 20 words, or if over 30% of its words are in repeated 8-word
    windows. Otherwise it is kept if its quality is at least ``threshold``. Null text has no words. Null ids pass
    through, duplicate rows are each counted and get the same result, and empty input returns no rows.
    """
    return _classify_documents(docs, rules, threshold).drop(*DOCUMENT_KEY)


def keep_good_documents(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    threshold: float = KEEP_THRESHOLD,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their original columns."""
    rejected = (
        _classify_documents(docs, rules, threshold)
        .where("NOT kept")
        .groupBy(*DOCUMENT_KEY)
        .count()
    )
    return lookup(
        to_keyed_rows(docs),
        rejected,
        DOCUMENT_KEY,
        "left_anti",
        weight="count",
        sparse=True,
    ).select("row.*")


def _classify_documents(
    docs: DataFrame, rules: Sequence[LabelingRule], threshold: float
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    with_votes = materialize(compute_text_signals(docs)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    model = fit_label_model(
        sorted(with_votes.groupBy("votes").count().collect()), len(rules)
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    scored = with_votes.withColumns(
        {"quality": model.posterior(col("votes")), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )
