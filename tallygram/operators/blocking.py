"""Blocking of author names for entity resolution.

Each name is blocked by surname and, if the surname is long enough, also by initial and surname prefix.
Names are compared exactly: case, accents and inner spaces matter. The input has one row per mention with
a ``name`` column, as returned by ``sources.lines.extract_name_mentions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from tallygram.functions.names import (
    PREFIX_RULE,
    SURNAME_RULE,
    normalize_name,
    prefix_key,
    surname,
    surname_key,
    trim_name,
)
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows
from tallygram.workspace import materialize, materialize_with_stats

MAX_BLOCK_SIZE = 100


def count_names(mentions: DataFrame) -> DataFrame:
    """Count the ``mentions`` of each distinct ``name``."""
    return mentions.groupBy("name").agg(expr("count(1) AS mentions"))


def assign_blocks(names: DataFrame) -> DataFrame:
    """Explode each row into one row per block of its ``name``, with ``block_key`` as the first column."""
    keys = explode(array(surname_key("name"), prefix_key("name"))).alias("block_key")
    return names.select(keys, "*").where("block_key IS NOT NULL")


def block_members(mentions: DataFrame) -> DataFrame:
    """Return the distinct ``(block_key, name)`` pairs."""
    return assign_blocks(mentions.select("name").distinct())


def block_sizes(members: DataFrame) -> DataFrame:
    """Count the members of each ``block_key`` as ``block_size``."""
    return members.groupBy("block_key").agg(expr("count(1) AS block_size"))


def name_blocks(mentions: DataFrame) -> DataFrame:
    """Return every block member with its ``mentions`` count and the ``block_size``."""
    members = assign_blocks(materialize(count_names(mentions)))
    return lookup(members, block_sizes(members), "block_key", weight="block_size")


def normalized_name_blocks(mentions: DataFrame) -> DataFrame:
    """Assign normalized names to blocks, with the number of distinct ``spellings`` of each name."""
    spellings = (
        mentions.select("name").distinct().groupBy(normalize_name("name").alias("name"))
    )
    return assign_blocks(
        spellings.agg(expr("count(1) AS spellings")).where("name <> ''")
    )


def blocks_containing(mentions: DataFrame, probe: str | None) -> DataFrame:
    """Return the members of the blocks containing ``probe``: none for an unknown name, all for ``None``.

    The block keys are derived from the probe itself, so names in neither block are filtered out before the shuffle.
    """
    if probe is None:
        return block_members(mentions)
    name = lit(probe)
    candidates = mentions.where(
        (surname("name") == surname(name)) | (prefix_key("name") == prefix_key(name))
    )
    members = materialize_with_stats(
        candidates.select("name", (col("name") == name).alias("is_probe")).distinct(),
        known="any(is_probe)",
    )
    is_probe_block = col("block_key").isin(surname_key(name), prefix_key(name))
    return assign_blocks(members.rows.select("name")).where(
        is_probe_block & lit(bool(members.totals["known"]))
    )


def probe_blocks(mentions: DataFrame, probes: DataFrame) -> DataFrame:
    """Return all members of the blocks of each ``(probe_id, probe_name)`` whose name occurs in ``mentions``."""
    names = materialize(mentions.select("name").distinct())
    matched_probes = lookup(
        names, probes.selectExpr("probe_id", "probe_name AS name"), "name"
    )
    probe_keys = assign_blocks(matched_probes).select("probe_id", "block_key")
    return lookup(assign_blocks(names), probe_keys, "block_key").select(
        "probe_id", "block_key", "name"
    )


def block_size_profile(mentions: DataFrame) -> DataFrame:
    """Count the ``blocks`` and the pairwise ``comparisons`` they require, per ``rule`` and ``block_size``."""
    return (
        block_sizes(block_members(mentions))
        .groupBy(expr("substring_index(block_key, '_', 1) AS rule"), "block_size")
        .agg(
            expr("count(1) AS blocks"),
            expr("sum(block_size * (block_size - 1) div 2) AS comparisons"),
            expr("min(block_key) AS first_key"),
        )
    )


def candidate_pairs(
    mentions: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the name pairs that share a block of at most ``max_block_size``, and the oversized blocks.

    ``rules`` identifies the blocks a pair shares. Each name carries both its keys, so a pair that occurs in
    two blocks is deduplicated locally, without a shuffle. ``matching.find_similar_names`` handles blocks of
    any size.
    """
    names = materialize(mentions.select("name").distinct())
    oversized = materialize_with_stats(
        block_sizes(assign_blocks(names)).where(f"block_size > {max_block_size}")
    )
    for column, key in (
        ("surname_key", surname_key("name")),
        ("prefix_key", prefix_key("name")),
    ):
        joined = lookup(
            names.withColumn("block_key", key), oversized, "block_key", "left"
        )
        names = joined.selectExpr(
            *names.columns, f"if(block_size IS NULL, block_key, NULL) AS {column}"
        )
    blocks = (
        names.selectExpr(
            "explode(array(surname_key, prefix_key)) AS block_key",
            "struct(*) AS member",
        )
        .where("block_key IS NOT NULL")
        .groupBy("block_key")
        .agg(expr("sort_array(collect_list(member)) AS members"))
    )
    rules_expr = (
        f"CASE WHEN block_key = a.prefix_key THEN '{PREFIX_RULE}'"
        f" WHEN a.prefix_key = b.prefix_key THEN 'both' ELSE '{SURNAME_RULE}' END"
    )
    pairs = (
        blocks.selectExpr("*", "posexplode(members) AS (place, a)")
        .selectExpr(
            "block_key", "a", "explode(slice(members, place + 2, size(members))) AS b"
        )
        .where("if(a.surname_key = b.surname_key, block_key = a.surname_key, true)")
        .selectExpr("a.name AS name_a", "b.name AS name_b", f"{rules_expr} AS rules")
    )
    return pairs, oversized.rows


def sorted_neighbours(mentions: DataFrame, window: int = 3) -> DataFrame:
    """Pair each distinct name with the next ``window`` names in order of surname, then name."""
    names = mentions.select("name").distinct().withColumn("surname", surname("name"))
    numbered = number_rows(names, ["surname", "name"]).rows
    shifted = numbered.selectExpr(
        "*", f"explode(sequence(1, {window})) AS gap"
    ).selectExpr(
        "name AS name_a", "surname AS surname_a", "gap", "position + gap AS position"
    )
    return shifted.join(numbered, "position").selectExpr(
        "name_a", "name AS name_b", "gap", "surname_a = surname AS same_surname"
    )


def blocking_recall(labelled_pairs: DataFrame) -> DataFrame:
    """Compute recall and precision of each rule, and ``either``, on ``(name_a, name_b, same_person)`` pairs."""
    pairs = labelled_pairs.where("same_person IS NOT NULL").select(
        "same_person", trim_name("name_a").alias("a"), trim_name("name_b").alias("b")
    )
    same_surname = (col("a") != "") & (surname_key("a") == surname_key("b"))
    same_prefix = prefix_key("a") == prefix_key("b")
    rules = {
        SURNAME_RULE: same_surname,
        PREFIX_RULE: same_prefix,
        "either": same_surname | same_prefix,
    }
    count_exprs = ", ".join(
        f"struct('{rule}' AS rule, count_if(same_person) AS matches,"
        f" count_if({rule} AND same_person) AS matches_kept,"
        f" count_if({rule} AND NOT same_person) AS non_matches_kept)"
        for rule in rules
    )
    return (
        pairs.withColumns(rules)
        .selectExpr(f"inline(array({count_exprs}))")
        .selectExpr(
            "*",
            "try_divide(matches_kept, matches) AS pair_recall",
            "try_divide(matches_kept, matches_kept + non_matches_kept) AS pair_precision",
        )
    )
