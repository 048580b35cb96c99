"""Group spelling variants by mapping rare words to much more frequent words at edit distance 1."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from tallygram.llm.near_words import CellSettings, find_similar_word_pairs
from tallygram.operators.graphs import to_bidirectional_edges
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows
from tallygram.workspace import materialize, materialize_with_stats

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class SpellingSettings:
    """Minimum word length in code points, minimum frequency, and minimum canonical-to-variant frequency ratio."""

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2
    cells: CellSettings = CellSettings()

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError(f"unusable settings: {self}")


def extract_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of Latin-1 letters in the full text, lowercasing ASCII letters.

    Null and empty texts produce no rows. Duplicate rows are processed independently.
    """
    tokens = docs.select(
        "doc_id",
        explode_outer(regexp_extract_all("text", lit(LETTER_RUN), 0)).alias("run"),
    )
    return tokens.where("run IS NOT NULL").select(
        "doc_id", normalize_word("run").alias("word")
    )


def normalize_word(word_col: str) -> Column:
    """Lowercase only the ASCII letters in ``word_col``."""
    # ``lower`` is much faster than ``translate`` and gives the same result for ASCII-only words.
    lowercased = when(octet_length(word_col) == length(word_col), lower(word_col))
    return lowercased.otherwise(translate(word_col, ascii_uppercase, ascii_lowercase))


def group_spellings(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return each distinct ``word`` with its canonical ``form``, ``root``, count ``n`` and neighbor count ``n_near``.

    The input has one row per occurrence. Neighbors differ by one inserted, deleted or substituted code point.
    ``form`` is the most frequent neighbor, with ties broken by code-point order. If no neighbor meets ``min_ratio``,
    ``form`` and ``form_n`` are null. ``root`` is the last word in the chain of forms. Null words are ignored, invalid
    UTF-8 bytes become the replacement character, and empty input returns no rows.
    """
    word_counts = (
        occurrences.select(make_valid_utf8("word").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n"))
        # Depending on the count prevents predicate pushdown, so length is checked per word, not per occurrence.
        .where(
            when(col("n") >= settings.min_count, length("word")) >= settings.min_length
        )
    )
    # Ids are assigned by descending frequency, so the neighbor with the minimum id is the best candidate form.
    ranked = number_rows(materialize(word_counts), [desc("n"), "word"])
    words = ranked.rows.withColumnRenamed("position", "id")
    neighbor_stats = (
        to_bidirectional_edges(
            find_similar_word_pairs(words, ranked.count, settings.cells)
        )
        .groupBy(col("source").alias("id"))
        .agg(count("*").alias("n_near"), F.min("target").alias("best"))
    )
    # A word's neighbor count is bounded by the number of possible single edits, so neither join has a hot key.
    candidates = neighbor_stats.join(
        words.selectExpr("id AS best", "word AS form", "n AS form_n"), "best"
    )
    is_variant = col("form_n") >= col("n") * settings.min_ratio
    word_forms = words.join(candidates, "id", "left").select(
        "word",
        when(is_variant, col("form")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_variant, col("form_n")).alias("form_n"),
    )
    return _with_roots(word_forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically along each chain, so few iterations are needed."""
    stat_exprs = {"unsettled": "count_if(NOT settled)"}
    state = materialize_with_stats(
        word_forms.selectExpr(
            "*", "coalesce(form, word) AS root", "form IS NULL AS settled"
        ),
        **stat_exprs,
    )
    while state.totals["unsettled"]:
        root_counts = state.rows.where("NOT settled").groupBy("root").count()
        next_roots = state.rows.selectExpr(
            "word AS root", "root AS further", "settled"
        ).join(root_counts, "root")
        joined = lookup(
            state.rows.where("NOT settled").drop("settled"),
            next_roots,
            "root",
            weight="count",
        )
        updated = joined.withColumn("root", col("further")).select(*state.rows.columns)
        state = materialize_with_stats(
            state.rows.where("settled").union(updated), **stat_exprs
        )
    return state.rows
