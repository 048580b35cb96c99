"""Meta-blocking (Papadakis et al., 2014): weight the graph of names that share a block and keep the top edges.

The full blocking graph is quadratic in the size of a common surname's block, so it is never built. Each block is
supplemented with sub-blocks of names that also share a secondary key, such as their initials. Within each block or
sub-block, a name is linked only to the hubs, the few most mentioned members. This yields all pairs of a small block,
and in a large one it links each variant to its likely canonical spellings. For exact alternatives, see
``blocking.candidate_pairs`` and ``matching.find_similar_names``.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    greatest,
    least,
    struct,
    when,
    xxhash64,
)

from tallygram import files
from tallygram.functions.names import (
    fold_name,
    split_name,
    prefix_key,
    surname_key,
    trim_name,
)
from tallygram.operators.blocking import assign_blocks, count_names
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows, top_k
from tallygram.sinks.publish import publishing
from tallygram.sinks.tables import write_table
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

REPORT_FILE = "_PRUNING.json"

# Secondary keys that define the sub-blocks. The empty key covers the whole block.
_BLOCKING_KEY_EXPRESSIONS = (
    "''",
    "left(given, 1) || ' ' || family",
    "left(given, 1) || middle || ' ' || family",
    "left(given, 3) || ' ' || family",
    "right(given, 3) || ' ' || family",
    "given || ' ' || left(family, 4)",
    "given || ' ' || right(family, 2)",
    "given || ' ' || family",
)

# Coefficients of name similarity and mention counts in the edge weight, which is on a log-odds scale.
_LIKENESS, _MENTIONS = 8, 0.5


@dataclass(frozen=True)
class PruningSettings:
    """Settings for pruning the blocking graph.

    The total number of edges is capped at ``pairs_per_name`` times the number of names. Each block has up to
    ``hubs`` hubs. Edges with a name similarity below ``min_likeness`` are always dropped.
    """

    pairs_per_name: float = 5
    hubs: int = 12
    min_likeness: float = 0.2


@dataclass(frozen=True)
class PruningReport:
    """Candidate pair counts before and after pruning, the ``true_pairs`` before pruning, and their ``recall``."""

    pairs_before: int
    pairs_after: int
    true_pairs: int
    recall: float | None


def publish_pruned_pairs(
    mentions: DataFrame,
    judgements: DataFrame,
    path: str,
    settings: PruningSettings = PruningSettings(),
) -> tuple[DataFrame, PruningReport]:
    """Run ``prune_pairs`` on the ``name`` column of ``mentions`` and publish the pairs with an evaluation report.

    ``judgements`` are used only for the report.
    """
    spark = mentions.sparkSession
    names = materialize_with_stats(count_names(mentions))
    with publishing(spark, path) as folder:
        report = evaluate_pruning(
            names.rows,
            write_table(prune_pairs(names, settings), folder.draft),
            judgements,
        )
        files.write_text(
            spark, f"{folder.draft}/{REPORT_FILE}", json.dumps(asdict(report))
        )
    return spark.read.parquet(path), report


def prune_pairs(
    names: MaterializedResult, settings: PruningSettings = PruningSettings()
) -> DataFrame:
    """Return the highest-weighted edges as ``name_a``, ``name_b`` and ``weight``, with ``name_a < name_b``.

    ``names`` must contain distinct names with their mention counts.
    """
    ranked = number_rows(
        materialize(_build_weighted_edges(names.rows, settings)),
        [desc("weight"), "name_a", "name_b"],
    ).rows
    return ranked.where(
        col("position") <= int(settings.pairs_per_name * names.count)
    ).drop("position")


def evaluate_pruning(
    names: DataFrame, kept: DataFrame, judgements: DataFrame
) -> PruningReport:
    """Compute pair counts and recall for the ``kept`` pairs.

    A pair is a true match if any judgement labels it as the same person. The pair count before pruning is
    derived from the block sizes.
    """
    block_keys = names.select(
        surname_key("name").alias("a"), prefix_key("name").alias("b")
    )
    # Inclusion-exclusion: a pair that shares both blocks is counted in each, then subtracted once.
    signed_blocks = block_keys.selectExpr(
        "stack(3, a, 1, b, 1, a || ' ' || b, -1) AS (block, sign)"
    ).dropna()
    block_sizes = signed_blocks.groupBy("block", "sign").count()
    (pairs_before,) = block_sizes.selectExpr(
        "coalesce(sum(sign * (count * (count - 1) DIV 2)), 0)"
    ).first()

    a, b = trim_name("name_a"), trim_name("name_b")
    shares_block = (surname_key(a) == surname_key(b)) | (prefix_key(a) == prefix_key(b))
    true_pairs = judgements.where(col("same_person") & (a != b) & shares_block)
    true_pairs = true_pairs.select(
        least(a, b).alias("name_a"), greatest(a, b).alias("name_b")
    ).distinct()
    for name_col in true_pairs.columns:
        true_pairs = lookup(
            true_pairs, names.select(col("name").alias(name_col)), name_col, "left_semi"
        )
    metrics = true_pairs.join(kept, ["name_a", "name_b"], "left").selectExpr(
        "count(1)", "try_divide(count(weight), count(1))"
    )
    return PruningReport(pairs_before, kept.count(), *metrics.first())


def _build_weighted_edges(names: DataFrame, settings: PruningSettings) -> DataFrame:
    name_parts = names.withColumn("words", split_name(fold_name("name"))).selectExpr(
        "name",
        "mentions",
        "if(size(words) > 1, words[0], '') AS given",
        "if(size(words) > 2, left(words[1], 1), '') AS middle",
        "coalesce(try_element_at(words, -1), name) AS family",
    )
    members = (
        assign_blocks(materialize(name_parts))
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(_BLOCKING_KEY_EXPRESSIONS)})) AS (rule, trait)",
        )
        .select(
            concat_ws("\n", "block_key", "rule", "trait").alias("block"),
            struct(*name_parts.columns).alias("a"),
        )
    )
    block_sizes = members.groupBy("block").count().where("count > 1")
    hubs = top_k(
        members,
        ["block"],
        [desc("a.mentions"), xxhash64("block", "a.name"), "a.name"],
        settings.hubs,
    )
    blocks = (
        hubs.groupBy("block")
        .agg(collect_list("a").alias("hubs"))
        .join(block_sizes, "block")
    )
    edges = (
        lookup(members, blocks, "block", weight="count")
        .selectExpr("a", "explode(hubs) AS b", "count")
        .where("a.name <> b.name")
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(F.min("count").alias("block_size"))
        # Depend on the aggregate so that similarity is computed once per edge, not once per block containing it.
        .withColumn("likeness", when(col("block_size") > 1, _name_similarity()))
        .where(col("likeness") >= settings.min_likeness)
    )
    # Sharing a small block is stronger evidence than sharing a large one, and frequent spellings matter most.
    weight = expr(
        f"{_LIKENESS} * likeness - ln(block_size) + {_MENTIONS} * (ln(a.mentions) + ln(b.mentions))"
    )
    return edges.select(
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        weight.alias("weight"),
    )


def _name_similarity() -> Column:
    """Score the similarity of two names from 0 to 1, part by part. An initial matches any name starting with it."""

    def edit_similarity(part: str) -> str:
        return f"(1 - levenshtein(a.{part}, b.{part}) / greatest(length(a.{part}), length(b.{part})))"

    given_score = (
        "CASE least(length(a.given), length(b.given)) WHEN 0 THEN 0.5D"
        f" WHEN 1 THEN if(left(a.given, 1) = left(b.given, 1), 0.85D, 0) ELSE {edit_similarity('given')} END"
    )
    middle_score = (
        "if(a.middle = b.middle, 1, if('' IN (a.middle, b.middle), 0.9D, 0.6D))"
    )
    return expr(f"{given_score} * {middle_score} * {edit_similarity('family')}")
