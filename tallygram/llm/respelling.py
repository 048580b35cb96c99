"""Normalize text by replacing each spelling variant with the root (canonical spelling) of its group."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    isnotnull,
    left,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
    zip_with,
)

from tallygram.llm.documents import DOCUMENT_KEY, document_key, to_keyed_rows
from tallygram.llm.spelling import LETTER_RUN, normalize_word
from tallygram.operators.joins import lookup


def normalize_spelling(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each spelling variant in ``text`` with its root, preserving all other columns.

    ``groups`` is the output of ``group_spellings``. Its variants may include rare but correctly spelled words, so
    filter it first (e.g. by ``form_n >= 50 * n``) if a wrong correction costs more than a missed one. All-uppercase
    words and initial capitals are preserved, for ASCII letters only.

    Text without variants, including null and empty text, is returned unchanged. In any other text, invalid UTF-8 bytes
    become the replacement character. Null ids and duplicate rows are processed like any other row. If a word has
    several roots, the minimum is used. An empty input returns no rows.
    """
    unchanged_sql = "transform(array_except(sequence(0, size(runs) - 1), fixes.at), at -> (at, runs[at] AS run))"
    words = expr(f"sort_array(concat({unchanged_sql}, fixes)).run")
    fragments = zip_with(
        split("row.text", LETTER_RUN), words, lambda sep, word: concat_ws("", sep, word)
    )
    text = when(isnotnull("fixes"), array_join(fragments, "")).otherwise(
        col("row.text")
    )
    return (
        lookup(
            to_keyed_rows(docs),
            _find_replacements(docs, groups),
            DOCUMENT_KEY,
            "left",
            weight="copies",
            sparse=True,
        )
        .withColumn("runs", when(isnotnull("fixes"), _extract_letter_runs("row.text")))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _extract_letter_runs(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(LETTER_RUN), 0)


def _find_replacements(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the key, ``fixes`` and row count (``copies``) of each document that contains variants.

    Each entry in ``fixes`` holds a word position (``at``) and its replacement (``run``).
    """
    variants = (
        groups.where("root <> word")
        .groupBy("word")
        .agg(F.min("root").alias("root"), F.max("n").alias("n"))
    )
    words = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY, posexplode(_extract_letter_runs("text")).alias("at", "run")
    )
    replacement = struct("at", _match_case(col("run"), col("root")).alias("run"))
    return (
        lookup(
            words.withColumn("word", normalize_word("run")),
            variants,
            "word",
            weight="n",
            sparse=True,
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(replacement).alias("fixes"), count("*").alias("copies"))
        .withColumn("copies", expr("copies DIV size(fixes)"))
    )


def _match_case(original: Column, root: Column) -> Column:
    uppercase = translate(root, ascii_lowercase, ascii_uppercase)
    capitalized = overlay(root, left(uppercase, lit(1)), 1)
    is_uppercase = original.rlike("[A-Z]") & ~original.rlike("[a-z]")
    return (
        when(is_uppercase, uppercase)
        .when(original.rlike("^[A-Z]"), capitalized)
        .otherwise(root)
    )
