"""Record linkage from texts to their most similar catalogue entry, by the Jaccard similarity of their token sets.

The similarity join is exact but avoids comparing all pairs. With terms sorted by ascending frequency, two sets
that share ``t`` terms share at least two among the first ``size - t + 2`` of each (the extended prefix
filter of Wang, Li and Feng, 2012). Pairs of rare terms keep the candidate set small even when single terms
are no longer selective.

Titles generated from one template would still all collide on its words. However, entries of the same size with
an identical suffix from such a pair onwards score equally against a text whose overlap starts there, so they are
deduplicated to the one with the lowest id.

False-positive candidates grow quadratically with corpus size. Each signature therefore carries the length of its
suffix and a 64-bit sketch of it. These bound the overlap, pruning nearly all such pairs before they are shuffled.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from tallygram.functions.text import distinct_tokens
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import top_k
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

MIN_SIMILARITY = Fraction(4, 5)

# Larger sets would generate too many term pairs, so they probe with single-term signatures instead.
_LARGEST_PAIRED_SET = 60


def link_texts(
    texts: DataFrame, catalogue: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Link each ``(line_id, line)`` to the catalogue ``(doc_id, text)`` with the highest ``similarity``.

    Matches below ``threshold`` are dropped, and ties are broken by the lowest ``doc_id``.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("the similarity threshold must be above 1/2 and at most 1")
    queries = texts.select("line_id", _bag_of_words("line"))
    # Deduplicate by bag of words. A bag with a doc_id has an exact catalogue match and needs no similarity search.
    bags = materialize(
        queries.selectExpr("bag", "true AS asked")
        .unionByName(
            catalogue.select(_bag_of_words("text"), "doc_id"), allowMissingColumns=True
        )
        .groupBy("bag")
        .agg(expr("max(asked) AS asked"), expr("min(doc_id) AS doc_id"))
        .withColumn("bag_id", monotonically_increasing_id())
    )
    exact_matches = bags.where("asked AND doc_id IS NOT NULL AND bag <> ''").selectExpr(
        "bag", "doc_id", "1D AS similarity"
    )
    fuzzy_matches = _best_matches(_build_token_sets(bags, threshold), threshold)
    matches = exact_matches.unionByName(
        fuzzy_matches.join(bags.select("bag_id", "bag"), "bag_id").drop("bag_id")
    )
    return lookup(queries, matches, "bag").select("line_id", "doc_id", "similarity")


def _bag_of_words(text: str) -> Column:
    return concat_ws(" ", sort_array(distinct_tokens(text))).alias("bag")


def _min_overlap_sql(threshold: Fraction) -> str:
    """Return SQL for the minimum number of terms that a set of ``size`` terms must share with any match."""
    return f"int((size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator})"


def _build_token_sets(bags: DataFrame, threshold: Fraction) -> MaterializedResult:
    """Return each bag's ``size`` and its ``terms`` that occur on both sides of the join, by ascending frequency."""
    bag_terms = bags.selectExpr(
        "bag_id", "doc_id", "split(bag, ' ') AS terms"
    ).selectExpr(
        "bag_id", "doc_id", "size(terms) AS size", "explode_outer(terms) AS term"
    )
    shared_terms = (
        bag_terms.groupBy("term")
        .agg(expr("count(1) AS bags"), expr("count(doc_id) AS entries"))
        .where("entries > 0 AND entries < bags")
        .drop("entries")
    )
    return materialize_with_stats(
        lookup(bag_terms, shared_terms, "term", weight="bags")
        .groupBy("bag_id", "doc_id", "size")
        .agg(expr("sort_array(collect_list(struct(bags, term))).term AS terms"))
        .where(f"size(terms) >= {_min_overlap_sql(threshold)}")
    )


def _prefix_signatures(
    token_sets: DataFrame,
    threshold: Fraction,
    max_size_for_pairs: int,
    min_size_for_singles: int,
) -> DataFrame:
    """Generate a ``signature`` and its end position ``last`` for each possible start of a set's overlap with a match.

    ``later`` is the number of terms after that position, and ``bits`` is a sketch in which each of them sets one bit.
    """
    sketch_sql = "aggregate(slice(terms, last + 2, size), 0L, (bits, term) -> bits | shiftleft(1L, hash(term) & 63))"
    pair_ends_sql = (
        f"if(size <= {max_size_for_pairs}, sequence(first + 1, spare + 1), array())"
    )
    single_end_sql = f"if(size >= {min_size_for_singles}, array(first), array())"
    return (
        token_sets.selectExpr(
            "*", f"size(terms) - {_min_overlap_sql(threshold)} AS spare"
        )
        .selectExpr("*", "explode(sequence(0, spare)) AS first")
        .selectExpr("*", f"explode(concat({pair_ends_sql}, {single_end_sql})) AS last")
        .selectExpr("*", "xxhash64(terms[first], get(terms, last)) AS signature")
        .selectExpr(
            "*", "greatest(size(terms) - last - 1, 0) AS later", f"{sketch_sql} AS bits"
        )
    )


def _best_matches(token_sets: MaterializedResult, threshold: Fraction) -> DataFrame:
    numerator = threshold.numerator
    denominator = threshold.denominator
    size_limit = _LARGEST_PAIRED_SET
    query_signatures = _prefix_signatures(
        token_sets.rows.where("doc_id IS NULL"), threshold, size_limit, size_limit + 1
    )
    # Index each catalogue entry under every signature type that a query of compatible size may use.
    entry_signatures = (
        _prefix_signatures(
            token_sets.rows.where("doc_id IS NOT NULL"),
            threshold,
            int(size_limit / threshold),
            int(size_limit * threshold),
        )
        .selectExpr(
            "*", "md5(array_join(slice(terms, last + 1, size), ' ')) AS remainder"
        )
        .groupBy(
            "signature",
            "remainder",
            *(col(name).alias(f"entry_{name}") for name in ("size", "later", "bits")),
        )
        .agg(expr("min_by(bag_id, doc_id) AS entry_id"))
        .drop("remainder")
    )
    # A bit set in only one sketch implies at least one term missing from the other side.
    max_overlap_sql = "2 + least(later - bit_count(bits & ~entry_bits), entry_later - bit_count(entry_bits & ~bits))"
    candidates = (
        lookup(
            query_signatures.select("bag_id", "size", "signature", "later", "bits"),
            entry_signatures,
            "signature",
        )
        .where(
            f"({max_overlap_sql}) * {numerator + denominator}L >= (size + entry_size) * {numerator}L"
        )
        .where(
            f"least(size, entry_size) * {denominator} >= greatest(size, entry_size) * {numerator}"
        )
        .selectExpr("bag_id", "entry_id", "size + entry_size AS sizes")
        .distinct()
    )
    candidates = lookup(
        materialize(candidates), token_sets.project("bag_id", "terms"), "bag_id"
    )
    candidates = lookup(
        candidates,
        token_sets.project("bag_id AS entry_id", "terms AS entry", "doc_id"),
        "entry_id",
    )
    matches = (
        candidates.selectExpr(
            "bag_id", "doc_id", "sizes", "size(array_intersect(terms, entry)) AS common"
        )
        .where(f"common * {denominator} >= (sizes - common) * {numerator}")
        .selectExpr("bag_id", "doc_id", "common / (sizes - common) AS similarity")
    )
    return top_k(matches, ["bag_id"], [desc("similarity"), "doc_id"], 1)
