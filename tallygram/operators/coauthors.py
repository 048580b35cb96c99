"""Co-author graph of names that appear on the same line. The input comes from ``sources.lines.extract_name_lists``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallygram.functions.names import surname_key
from tallygram.operators.blocking import assign_blocks
from tallygram.operators.graphs import to_bidirectional_edges, hop_distances, page_rank
from tallygram.operators.joins import lookup, pairs_within
from tallygram.workspace import materialize, materialize_with_stats


def coauthor_links(name_lists: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-empty names that share a line, with ``name_a`` < ``name_b``."""
    pairs = name_lists.selectExpr(
        "inline(array(struct(array_min(names) AS name_a, array_max(names) AS name_b)))"
    )
    return pairs.where("name_a <> '' AND name_a < name_b").distinct()


def coauthor_distance(name_lists: DataFrame, probe: str) -> DataFrame:
    """Return every ``name`` with its shortest-path distance from ``probe`` in ``hops``, or null if unreachable."""
    names = materialize(
        name_lists.selectExpr("explode(names) AS name").where("name <> ''").distinct()
    )
    distances = hop_distances(
        coauthor_links(name_lists), names.where(col("name") == probe)
    )
    return names.join(distances.toDF("name", "hops"), "name", "left")


def coauthor_rank(name_lists: DataFrame, iterations: int = 15) -> DataFrame:
    """Return every linked ``name`` with its number of ``coauthors`` and its PageRank ``centrality``."""
    return page_rank(coauthor_links(name_lists), iterations).toDF(
        "name", "coauthors", "centrality"
    )


def shared_coauthor_pairs(name_lists: DataFrame) -> DataFrame:
    """Return name pairs in the same block with two or more ``shared`` co-authors, and their Jaccard ``overlap``.

    Names are joined on co-author, not on block alone. A high-degree co-author would still produce many
    pairs, so each name drops its highest-degree one (prefix filtering). No pair is lost: of two shared
    co-authors, neither name drops the one with the lower degree. The one co-author that the count may have
    missed is then looked up for each candidate pair. Pairing on any remaining hot key is spread across tasks.
    """
    edges = materialize_with_stats(
        to_bidirectional_edges(coauthor_links(name_lists)).toDF("name", "coauthor")
    )
    degrees = edges.rows.groupBy("coauthor").agg(expr("count(1) AS reach"))
    # A co-author with degree 1 cannot be shared.
    with_degrees = lookup(
        edges.rows, degrees.where("reach > 1"), "coauthor", "left", weight="reach"
    )
    name_stats = with_degrees.groupBy("name").agg(
        expr("count(1) AS coauthors"), expr("max(struct(reach, coauthor)) AS top")
    )
    candidates = lookup(
        with_degrees.where("reach IS NOT NULL"), name_stats, "name", weight="coauthors"
    )
    candidates = assign_blocks(candidates.where("coauthor <> top.coauthor"))
    # Count a pair that shares both blocks only in its surname block.
    is_canonical_block = (col("block_key") == surname_key("a.name")) | (
        surname_key("a.name") != surname_key("b.name")
    )
    pair_counts = (
        pairs_within(
            candidates.select("block_key", "coauthor", "name", "coauthors", "top"),
            ["block_key", "coauthor"],
        )
        .where(expr("a.name < b.name") & is_canonical_block)
        .groupBy("a", "b")
        .count()
        .selectExpr(
            "*",
            "least(a.top, b.top).coauthor AS coauthor",
            "if(a.top < b.top, b.name, a.name) AS name",
        )
    )
    return (
        lookup(
            pair_counts,
            edges.project("name", "coauthor", "1 AS missed"),
            ["name", "coauthor"],
            "left",
        )
        .selectExpr("a", "b", "count + coalesce(missed, 0) AS shared")
        .where("shared >= 2")
        .selectExpr(
            "a.name AS name_a",
            "b.name AS name_b",
            "shared",
            "shared / (a.coauthors + b.coauthors - shared) AS overlap",
        )
    )
