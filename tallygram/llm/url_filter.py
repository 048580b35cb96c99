"""Allow or block URLs using explicit rules, falling back to path template purity when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    lower,
    regexp_extract,
    split,
    translate,
    when,
)

from tallygram.llm.documents import null_to_empty
from tallygram.llm.main_text import extract_main_text
from tallygram.llm.path_templates import TreeSettings, fit_template_tree
from tallygram.llm.quality import MIN_WORDS, score_quality
from tallygram.operators.joins import lookup
from tallygram.workspace import materialize

REJECT_THRESHOLD = 0.7

# Keywords typical of gambling, pharmacy, loan, adult and piracy sites.
SPAM_WORDS = "bets betting casino casinos cialis escorts gambling jackpot payday pills porn viagra warez xxx".split()

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, limited to paths starting with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        return concat(lit("."), "host").endswith(f".{self.host}") & col(
            "path"
        ).startswith(self.path)


def label_by_content(pages: DataFrame, rules: Sequence[UrlRule] = ()) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``junk`` (whether the quality model rejects its ``html`` main text).

    ``junk`` is null if the page was not fetched, has too few words to score, has no id, or already matches one of the
    ``rules``. Rows sharing an id are all marked as junk if any of them is. Empty input returns no rows.
    """
    unmatched_pages = pages.select("page_id", "url", "html", *_host_and_path()).where(
        isnull(_longest_matching_rule(rules))
    )
    quality_scores = score_quality(
        extract_main_text(unmatched_pages).selectExpr("page_id AS doc_id", "text")
    )
    scores_by_page = quality_scores.where(col("n_words") >= MIN_WORDS).groupBy(
        col("doc_id").alias("page_id")
    )
    return lookup(
        pages.select("page_id", "url"),
        scores_by_page.agg(expr("any(NOT kept) AS junk")),
        "page_id",
        "left",
    )


def has_spam_word(
    url_col: str = "url", spam_words: Sequence[str] = SPAM_WORDS
) -> Column:
    """Check whether any alphabetic token in the URL is one of the lowercase ``spam_words``. False for null URLs.

    This is a cheap heuristic label and blocks nothing by itself: a single article about a casino is outweighed by
    the other URLs in its template.
    """
    return arrays_overlap(
        split(lower(null_to_empty(url_col)), r"\P{L}+"), lit(list(spam_words))
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
    reject_threshold: float = REJECT_THRESHOLD,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest rule matching ``url`` takes precedence, with ties going to block rules. If no rule matches, the URL is
    blocked when its template's purity is at least ``reject_threshold``. The tree is fitted on all rows, labelled by
    the rule verdict if there is one and otherwise by ``is_bad``, which is null for unlabelled rows.

    Null URLs and URLs without ``://`` have an empty host and path. Null ids are passed through, duplicate rows are
    each counted and returned, and empty input returns no rows.
    """
    labelled_pages = materialize(
        pages.select("page_id", *_host_and_path(), is_bad.alias("bad"))
        .withColumn("rule", _longest_matching_rule(rules))
        .withColumn("bad", expr("coalesce(rule[1] = 'block', bad)"))
    )
    predicted_verdict = when(col("purity") >= reject_threshold, "block").otherwise(
        "allow"
    )
    return (
        fit_template_tree(labelled_pages, settings)
        .classify(labelled_pages)
        .withColumns(
            {
                "rule": col("rule")[0],
                "verdict": coalesce(col("rule")[1], predicted_verdict),
            }
        )
        .select("page_id", "host", "path", "rule", "verdict", "template", "purity")
    )


def _host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(null_to_empty("url"), _URL_PATTERN, group_index)
        for group_index in (1, 2)
    )
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name()), rule.verdict), reverse=True
    )
    cases = (
        when(rule.fits(), lit([rule.name(), rule.verdict])) for rule in sorted_rules
    )
    return coalesce(*cases, lit(None).cast("array<string>"))
