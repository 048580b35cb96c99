"""Tests for the manifest, checked against Merkle trees built level by level in pure Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import expr, lit

from tallygram.llm.documents import SCHEMAS, read_corpus
from tallygram.llm.manifest import build_manifest, check_proofs, verify_documents
from tallygram.llm.time_forward import TreeShape
from tests.builders import make_df, collect_sorted, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    random_sentence,
    with_conflicting_columns,
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the root hash and each leaf's inclusion proof: the left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for pos, proof in zip(positions, proofs):
            start = pos - pos % fan_out
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fan_out]))
            )
        nodes = [
            digest(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [pos // fan_out for pos in positions]
    return nodes[0], proofs


def reference_manifest(rows, fan_out=3):
    """Return a (row, leaf hash, subroot, root, proof) tuple for each row."""
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is not None,
            row["doc_id"],
            reference_leaf_hash(row),
        ),
    )
    source_groups = [
        [row for row in sorted_rows if row["source"] == source] for source in sources
    ]
    trees = [
        reference_merkle_tree([reference_leaf_hash(row) for row in group], fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row, reference_leaf_hash(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def assert_matches_reference(manifest, rows, fan_out=3):
    expected = [
        (row["doc_id"], *rest) for row, *rest in reference_manifest(rows, fan_out)
    ]
    actual = [
        (*row[:-1], list(map(tuple, row.proof))) for row in manifest.proofs.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert manifest.root == expected[0][3]


def test_sample_corpus_matches_reference(spark, data_dir):
    assert_matches_reference(
        build_manifest(read_corpus(spark, data_dir, "documents")),
        read_table_rows(data_dir, "documents"),
    )


@pytest.mark.parametrize(
    "session, shape", [("at_scale", TreeShape(3, 2)), ("spark", TreeShape(2, 3))]
)
def test_trees_of_varying_sizes_match_reference_across_blocks(request, session, shape):
    rng = random.Random(1)
    sizes = {
        None: 2,
        "": 1,
        "a": 3,
        "B": 4,
        "é": 8,
        "～": 9,
        "😀": 10,
        "b": 27,
        "c": 28,
        "d": 81,
        "hot": 100,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    doc_ids = rng.sample(range(-500, 500), len(sources))
    rows = [
        (doc_id, random_sentence(rng), source)
        for doc_id, source in zip(doc_ids, sources)
    ]
    docs_df = make_documents_df(request.getfixturevalue(session), rows).repartition(3)
    manifest = build_manifest(docs_df, shape=shape)
    assert_matches_reference(
        manifest, [row.asDict() for row in docs_df.collect()], shape.fan_out
    )
    assert {row.source: row.n_documents for row in manifest.sources.collect()} == sizes


def test_only_unmodified_documents_with_valid_proofs_pass_verification(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, f"text {doc_id}", f"source {doc_id % 2}") for doc_id in range(8)],
    )
    manifest = build_manifest(docs_df)
    # Simulate tampering with a text, a source and a proof.
    tamper_exprs = {
        "text": "if(doc_id = 1, 'text 2', text)",
        "source": "if(doc_id = 2, NULL, source)",
    }
    tampered_df = with_conflicting_columns(
        docs_df.withColumns({name: expr(sql) for name, sql in tamper_exprs.items()})
    )
    proofs_df = manifest.proofs.withColumn(
        "proof", expr("if(doc_id = 3, reverse(proof), proof)")
    ).cache()
    result_df = verify_documents(tampered_df, proofs_df, manifest.root)
    assert collect_sorted(result_df) == [
        (doc_id, doc_id not in (1, 2, 3)) for doc_id in range(8)
    ]
    assert collect_sorted(
        check_proofs(proofs_df).where("NOT verified").select("doc_id")
    ) == [(3,)]
    assert (
        verify_documents(docs_df, proofs_df, digest("another root"))
        .where("verified")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None,) * 5,
        (1, None, "en", "a", 0),
        (1, "", "en", "a", 0),
        (2, "é\n" * 500_000, None, "a", -1),
    ]
    rows += [(3, "again", "", "a", None)] * 4
    docs_df = make_df(spark, rows, SCHEMAS["documents"])
    extra_columns = dict.fromkeys(
        ["leaf", "digest", "tree", "index", "cargo", "source_key", "root"], lit("extra")
    )
    manifest = build_manifest(
        with_conflicting_columns(docs_df).withColumns(extra_columns)
    )
    assert_matches_reference(manifest, [row.asDict() for row in docs_df.collect()])


def test_single_document_leaf_hash_equals_root(spark):
    (row,) = check_proofs(
        build_manifest(make_documents_df(spark, [(7, "alone")])).proofs
    ).collect()
    assert (
        row.leaf == row.subroot == row.root == row.folded_root
        and row.proof_sha256 == digest()
        and row.verified
    )


def test_handles_empty_input(spark):
    manifest = build_manifest(make_documents_df(spark, []))
    assert (
        manifest.root is None
        and manifest.proofs.isEmpty()
        and manifest.sources.isEmpty()
    )
