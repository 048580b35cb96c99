"""Term co-occurrence and frequent itemsets, ignoring token distance. A *basket* is the set of tokens in a text."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, sort_array

from tallygram.functions.text import distinct_tokens
from tallygram.operators.joins import lookup, get_parallelism
from tallygram.operators.terms import explode_distinct_terms, build_vocabulary
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

_STRIPE_SIZE = 64


def cooccurrence(
    texts: DataFrame, min_lines: int = 4, text: str = "line", key: str = "line_id"
) -> DataFrame:
    """Return term pairs that co-occur in at least ``min_lines`` texts, with their ``lift``.

    Pairs are generated only within a text, and only from terms that individually meet the threshold.
    Identical baskets are deduplicated and weighted by count. To avoid straggler tasks, long baskets are
    split into stripes, each pairing a subset of the terms with all subsequent terms.
    """
    frequent_terms = build_vocabulary(texts, text).where(f"doc_freq >= {min_lines}")
    baskets = _build_weighted_baskets(
        explode_distinct_terms(texts, text, [key]), key, frequent_terms, "doc_freq"
    )
    stripes = (
        baskets.selectExpr(
            "*", f"explode(sequence(1, size(rest) - 1, {_STRIPE_SIZE})) AS start"
        )
        .selectExpr("copies", "slice(rest, start, size(rest)) AS rest")
        .repartition(get_parallelism(texts.sparkSession), "rest")
    )
    pairs = (
        stripes.selectExpr(
            "*", f"posexplode(slice(rest, 1, {_STRIPE_SIZE})) AS (place, term_a)"
        )
        .selectExpr(
            "copies", "term_a", "explode(slice(rest, place + 2, size(rest))) AS term_b"
        )
        .groupBy("term_a", "term_b")
        .agg(expr("sum(copies) AS lines"))
        .where(f"lines >= {min_lines}")
    )
    for side in "ab":
        doc_freqs = frequent_terms.project(
            f"term AS term_{side}", f"doc_freq AS lines_{side}"
        )
        pairs = lookup(pairs, doc_freqs, f"term_{side}", weight=f"lines_{side}")
    lift_expr = f"lines * {frequent_terms.totals['documents']}D / (double(lines_a) * lines_b) AS lift"
    return pairs.selectExpr("term_a", "term_b", "lines", lift_expr)


def frequent_term_sets(
    texts: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_baskets: int = 10,
    text: str = "line",
) -> DataFrame:
    """Find all frequent itemsets of two or more ``terms``, with their ``set_size`` and count of distinct ``baskets``.

    Itemsets are extended one term at a time, in term order. Each frequent itemset keeps its projected baskets
    (the remaining terms), with duplicates merged, so the state shrinks as the itemsets grow.
    """
    baskets = materialize_with_stats(
        texts.select(sort_array(distinct_tokens(text)).alias("basket"))
        .distinct()
        .withColumn("basket_id", monotonically_increasing_id())
        .where("size(basket) > 0")
    )
    support_filter = (
        f"baskets >= {max(min_baskets, math.ceil(min_support * baskets.count))}"
    )
    basket_terms = baskets.rows.selectExpr("basket_id", "explode(basket) AS term")
    frequent_terms = materialize_with_stats(
        basket_terms.groupBy("term")
        .agg(expr("count(1) AS baskets"))
        .where(support_filter)
    )
    weighted_baskets = materialize(
        _build_weighted_baskets(basket_terms, "basket_id", frequent_terms, "baskets")
    )
    projected_baskets = _extend_term_sets(
        weighted_baskets.selectExpr("string(NULL) AS terms", "*")
    )
    levels = []
    for set_size in count(2):
        candidates = _extend_term_sets(projected_baskets)
        frequent_sets = materialize_with_stats(
            candidates.groupBy("terms")
            .agg(expr("sum(copies) AS baskets"))
            .where(support_filter)
        )
        levels.append(
            frequent_sets.rows.selectExpr("terms", f"{set_size} AS set_size", "baskets")
        )
        # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent_sets.count <= set_size:
            return reduce(DataFrame.union, levels)
        extendable = lookup(
            candidates.where("size(rest) > 0"),
            frequent_sets,
            "terms",
            "left_semi",
            weight="baskets",
        )
        projected_baskets = materialize(
            extendable.groupBy("terms", "rest").agg(expr("sum(copies) AS copies"))
        )


def _build_weighted_baskets(
    basket_terms: DataFrame, key: str, frequent_terms: MaterializedResult, weight: str
) -> DataFrame:
    """Return distinct baskets of two or more ``frequent_terms``, sorted in ``rest`` and counted in ``copies``."""
    return (
        lookup(basket_terms, frequent_terms, "term", "left_semi", weight=weight)
        .groupBy(key)
        .agg(expr("sort_array(collect_list(term)) AS rest"))
        .where("size(rest) > 1")
        .groupBy("rest")
        .agg(expr("count(1) AS copies"))
    )


def _extend_term_sets(projected_baskets: DataFrame) -> DataFrame:
    """Extend each itemset (``terms``) by one term, producing a row for each remaining basket term (``rest``)."""
    return projected_baskets.selectExpr(
        "*", "posexplode(rest) AS (place, term)"
    ).selectExpr(
        "concat_ws(' ', terms, term) AS terms",
        "slice(rest, place + 2, size(rest)) AS rest",
        "copies",
    )
