"""A Merkle manifest of a dataset: one root that commits to every document, and an inclusion proof for each.

Publishing the root commits to a model's training data. Anyone with a document and its proof can later verify that it
was included unchanged, without access to other documents. Each source has its own tree, so two releases can be
compared source by source. All digests are lowercase hex SHA-256, and a parent hashes its children's digests as text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    split,
    struct,
    substring_index,
    transform,
)

from tallygram.llm.time_forward import (
    OWN_PLACE,
    STEP_END,
    TreeShape,
    build_merkle_forest,
)
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows
from tallygram.workspace import materialize, materialize_with_stats

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """The Merkle ``root``, the ``sources`` with ``n_documents`` and ``subroot``, and the per-document ``proofs``.

    Each row of ``proofs`` contains ``leaf``, ``subroot``, ``root`` and ``proof``. For each level from the leaf up,
    ``proof`` holds the sibling digests ``before`` and ``after`` the node.
    """

    root: str | None
    sources: DataFrame
    proofs: DataFrame


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<string value>``, or as ``-`` if null."""
    values = (concat(field).cast("string") for field in fields)
    length_prefixed = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*length_prefixed), 256)


def build_manifest(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id",),
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest from rows containing ``LEAF_FIELDS``. Each proof row includes ``passthrough_cols``.

    Each source's leaves are sorted by ``doc_id``, then by digest. The subroots, in byte order of their sources, are
    the leaves of the top-level tree. Null sources and ids sort first. Null and empty texts hash to different leaves,
    duplicate rows each get their own leaf, and empty input has no root and no proofs.

    Texts are read once and never shuffled. Ranking and hashing are distributed across tasks for sources of any size.
    """
    hashed_docs = materialize(
        docs.select(
            concat_ws("", concat(lit("+"), "source")).alias("source_key"),
            "doc_id",
            leaf_digest().alias("digest"),
            # Tie-breaker that lets range partitioning split duplicate rows across partitions.
            monotonically_increasing_id().alias("copy"),
            struct(*passthrough_cols).alias("cargo"),
        )
    )
    source_counts = number_rows(
        hashed_docs.groupBy("source_key").count(), ["source_key"], "count"
    )
    source_trees = materialize_with_stats(
        source_counts.rows.withColumnRenamed("position", "tree").withColumns(
            {
                "height": shape.height(col("count")),
                "top_height": shape.height(lit(source_counts.count)),
            }
        ),
        height="coalesce(max(height), 0)",
        top_height="coalesce(max(top_height), 0)",
    )
    ranked_docs = number_rows(
        hashed_docs, ["source_key", "doc_id", "digest", "copy"]
    ).rows
    leaves = lookup(ranked_docs, source_trees, "source_key", weight="count").selectExpr(
        "*", "position - weight_before - 1 index"
    )
    forest = build_merkle_forest(leaves, source_trees.totals["height"], shape)

    subroots = materialize(forest.tops().join(source_trees.rows.drop("height"), "tree"))
    top_leaf_exprs = [
        "0L AS tree",
        "top_height AS height",
        "tree - 1 AS index",
        "digest",
        "struct(tree, height) AS cargo",
    ]
    top_tree = build_merkle_forest(
        subroots.selectExpr(*top_leaf_exprs), source_trees.totals["top_height"], shape
    )
    root_node = materialize_with_stats(
        top_tree.tops().withColumn("suffix", lit("")), root="max(digest)"
    )

    proof_paths = forest.sweep_down(
        top_tree.sweep_down(root_node.rows).select("cargo.*", "digest", "suffix")
    )
    proofs = proof_paths.select(
        "cargo.*",
        col("digest").alias("leaf"),
        col("top").alias("subroot"),
        lit(root_node.totals["root"]).cast("string").alias("root"),
        transform(array_remove(split("suffix", STEP_END), ""), _sibling_digests).alias(
            "proof"
        ),
    )
    source_sql = "substring(nullif(source_key, ''), 2) AS source"
    return Manifest(
        root_node.totals["root"],
        subroots.selectExpr(source_sql, "count AS n_documents", "digest subroot"),
        proofs,
    )


def _sibling_digests(step: Column) -> Column:
    before, after = (substring_index(step, OWN_PLACE, side) for side in (1, -1))
    return struct(before.alias("before"), after.alias("after"))


def folded_root(leaf: Column | str = "leaf", proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if neither was modified."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["before"], digest, step["after"]), 256),
    )


def check_proofs(proofs: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Replace each ``proof`` with its digest ``proof_sha256``, the ``folded_root`` of ``leaf_col``, and ``verified``.

    A null leaf or proof fails verification. Returns one row per input row without a shuffle.
    """
    siblings = array_join(
        transform("proof", lambda step: concat(step["before"], step["after"])), ""
    )
    recomputed = proofs.withColumns(
        {"proof_sha256": sha2(siblings, 256), "folded_root": folded_root(leaf_col)}
    )
    return recomputed.drop("proof").withColumn(
        "verified", expr("coalesce(folded_root = root, false)")
    )


def verify_documents(docs: DataFrame, proofs: DataFrame, root: str | None) -> DataFrame:
    """Check each row against the stored ``proofs`` and a trusted ``root``, returning ``doc_id`` and ``verified``.

    A row fails verification unless it matches a manifest row in every hashed field. Duplicate rows are preserved,
    and empty input returns no rows.
    """
    verified_leaves = (
        proofs.where(folded_root() == lit(root))
        .select("leaf", lit(True).alias("verified"))
        .distinct()
    )
    hashed_docs = materialize(docs.select("doc_id", leaf_digest().alias("leaf")))
    return lookup(hashed_docs, verified_leaves, "leaf", "left").selectExpr(
        "doc_id", "verified IS NOT NULL AS verified"
    )
