"""Verify that a copy of a dataset contains everything a Merkle root commits to.

Checking membership alone is not enough: if a document is omitted along with its proof, all other proofs still verify.
However, a proof also determines its leaf's position in the tree and whether it has a successor. If the first leaf and
the successor of every present leaf are present, the dataset is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallygram.llm.manifest import folded_root, leaf_digest
from tallygram.operators.joins import lookup
from tallygram.workspace import materialize

_DIGEST_CHARS = 64


def find_gaps(docs: DataFrame, proofs: DataFrame, root: str | None) -> DataFrame:
    """Return one row per run of leaves under a trusted ``root`` that is missing from ``docs`` or ``proofs``.

    ``after_leaf`` and ``after_doc_id`` identify the document before the gap; both are null for a gap at the start. An
    empty result means the copy is complete. Only the root is trusted, so a modified document or a forged proof also
    produces a gap.

    Duplicate proofs and rows that were never part of the dataset are ignored, and one row covers all its duplicates.
    Null fields and empty texts are hashed as in the manifest. An empty table produces one gap, unless the root is None,
    which denotes an empty dataset. The texts are read once and never shuffled.
    """
    leaf_counts = docs.groupBy(leaf_digest().alias("leaf"), "doc_id").count()
    # A node is identified by its path of child indices, from the node up to the root. The root's path is empty.
    leaf_paths = proofs.where(folded_root() == lit(root)).selectExpr(
        "leaf",
        f"transform(proof, step -> int(length(step.before) DIV {_DIGEST_CHARS})) AS path",
        "int(array_position(transform(proof, step -> step.before <> ''), true)) AS first_until",
        "int(array_position(transform(proof, step -> step.after <> ''), true)) AS last_until",
    )
    # Find the largest subtree that starts at this leaf, and the largest that starts at the next leaf.
    subtree_expr = "if(first_until > 0, slice(path, first_until, size(path)), array())"
    next_subtree_expr = "array_prepend(slice(path, last_until + 1, size(path)), element_at(path, last_until) + 1)"
    leaf_links = leaf_paths.selectExpr(
        "leaf",
        f"{subtree_expr} AS opens",
        f"if(last_until > 0, {next_subtree_expr}, NULL) AS next",
    )
    leaves = materialize(lookup(leaf_links, leaf_counts, "leaf", weight="count"))

    expected_successors = leaves.where("next IS NOT NULL").selectExpr(
        "leaf after_leaf", "doc_id after_doc_id", "next AS opens"
    )
    expected_first = docs.sparkSession.range(int(root is not None)).selectExpr(
        "NULL", "NULL", "array()"
    )
    gaps = expected_successors.union(expected_first).join(
        leaves.select("opens").hint("merge"), "opens", "left_anti"
    )
    return gaps.distinct().drop("opens")
