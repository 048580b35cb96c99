"""Whether two author names mean one person, learned from judged pairs. The model sees only the names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr

from tallygram.functions.names import fold_name
from tallygram.models import logistic

# Every fifth judged pair is kept out of learning, to measure the model on.
HOLDOUT_CONDITION = "pair_id % 5 = 0"


def _fuzzy_match_sql(part: str) -> str:
    """SQL for: this part of both names is a whole word, and they differ by no more than a typo."""
    shorter = f"least(length(a.{part}), length(b.{part}))"
    return f"({shorter} > 1 AND levenshtein(a.{part}, b.{part}, 2) BETWEEN 0 AND {shorter} / 3)"


_SAME_INITIAL = "left(a.whole, 1) = left(b.whole, 1)"
_ABBREVIATED = "least(length(a.first), length(b.first)) = 1"
_BOTH_HAVE_MIDDLE_NAMES = "a.middle <> '' AND b.middle <> ''"
_SWAPPED = "(a.first = b.last OR a.last = b.first)"

# Each feature is symmetric in the two names, so their order cannot matter.
FEATURES = {
    "equal": "a.whole = b.whole",
    "same_words": "sort_array(a.words) = sort_array(b.words)",
    "near": _fuzzy_match_sql("whole"),
    "equal_last": "a.last = b.last",
    "near_last": _fuzzy_match_sql("last"),
    "near_last_length": f"if({_fuzzy_match_sql('last')}, ln(least(length(a.last), length(b.last))), 0)",
    "equal_first": "a.first = b.first AND length(a.first) > 1",
    "near_first": _fuzzy_match_sql("first"),
    "near_first_and_last": f"{_fuzzy_match_sql('first')} AND {_fuzzy_match_sql('last')}",
    "same_initial": _SAME_INITIAL,
    "abbreviated": _ABBREVIATED,
    "abbreviation_fits": f"{_ABBREVIATED} AND {_SAME_INITIAL} AND {_fuzzy_match_sql('last')}",
    "equal_middle": f"{_BOTH_HAVE_MIDDLE_NAMES} AND a.middle = b.middle",
    "conflicting_middle": f"{_BOTH_HAVE_MIDDLE_NAMES} AND NOT contains(a.middle, b.middle) AND NOT contains(b.middle, a.middle)",
    "swapped": _SWAPPED,
    "swapped_initials": f"{_SWAPPED} AND left(a.first, 1) = left(b.last, 1) AND left(a.last, 1) = left(b.first, 1)",
    "single_word": "least(size(a.words), size(b.words)) = 1",
    "shared_words": "least(3, size(array_intersect(a.long_words, b.long_words)))",
}


def _with_name_parts(pairs: DataFrame) -> DataFrame:
    """Add the structs ``a`` and ``b`` that describe the folded ``name_a`` and ``name_b``."""
    parts = (
        "struct(words, array_join(words, ' ') AS whole, words[0] AS first, element_at(words, -1) AS last,"
        " filter(words, word -> length(word) > 1) AS long_words,"
        " array_join(transform(slice(words, 2, greatest(0, size(words) - 2)), word -> left(word, 1)), '') AS middle)"
    )
    for side in "ab":
        # Coming out of a generator, the words are computed once rather than once per feature that uses them.
        split = pairs.withColumn(
            "words", explode(array(F.split(fold_name(f"name_{side}"), " ")))
        )
        pairs = split.withColumn(side, expr(parts)).drop("words")
    return pairs


def train(judgements: DataFrame, path: str) -> None:
    """Learn from the decided ``(pair_id, name_a, name_b, same_person)`` rows that are not held out, and save."""
    examples = judgements.where(f"same_person IS NOT NULL AND NOT {HOLDOUT_CONDITION}")
    logistic.fit(_with_name_parts(examples), FEATURES, "same_person", path)


def score(pairs: DataFrame, path: str) -> DataFrame:
    """Add the ``probability`` that ``name_a`` and ``name_b`` mean one person, by the saved model."""
    return logistic.predict(_with_name_parts(pairs), FEATURES, path).drop("a", "b")
