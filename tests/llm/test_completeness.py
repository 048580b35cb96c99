"""Tests for gap detection in dataset copies, checked against a sequential scan of the sorted rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, expr

from tallygram.llm.completeness import find_gaps
from tallygram.llm.manifest import build_manifest
from tallygram.llm.releases import read_manifest, write_manifest
from tests.llm.corpus import make_documents_df, with_conflicting_columns

# Listed in leaf order. The per-source Merkle trees vary in height, and some end in a single-node sibling group.
SOURCES = [
    source
    for source, size in [(None, 2), ("a", 1), ("b", 28), ("c", 9), ("d", 4)]
    for _ in range(size)
]
ROWS = [
    (doc_id, [None, "", "é\n" * 999][doc_id % 3], source)
    for doc_id, source in enumerate(SOURCES)
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("release") / "manifest")
    write_manifest(build_manifest(make_documents_df(spark, ROWS)), path)
    return path


def gaps(docs_df, proofs_df, root):
    return sorted(
        -1 if row.after_leaf is None else row.after_doc_id
        for row in find_gaps(docs_df, proofs_df, root).collect()
    )


@pytest.mark.parametrize(
    "hidden",
    [
        [],
        [0],
        [2],
        [30],
        [43],
        range(3, 31),
        range(44),
        *(random.Random(n).sample(range(44), n) for n in (9, 25)),
    ],
)
def test_detects_gaps_when_documents_and_their_proofs_are_omitted(
    spark, stored, hidden
):
    manifest = read_manifest(spark, stored)
    docs_df = make_documents_df(spark, [row for row in ROWS if row[0] not in hidden])
    proofs_df = manifest.proofs.where(~col("doc_id").isin(list(hidden)))
    assert gaps(docs_df, proofs_df, manifest.root) == sorted(
        doc_id - 1 for doc_id in hidden if doc_id - 1 not in hidden
    )


def test_detects_modified_documents_and_forged_proofs_but_ignores_extra_rows(
    at_scale, stored
):
    manifest = read_manifest(at_scale, stored)
    rows = [
        *ROWS[:7],
        (7, "changed for the test", "b"),
        *ROWS[8:] * 2,
        (None, None, None),
    ]
    proofs_df = manifest.proofs.withColumn(
        "proof", expr("if(doc_id = 20, reverse(proof), proof)")
    )
    assert gaps(
        with_conflicting_columns(make_documents_df(at_scale, rows)),
        proofs_df.union(proofs_df),
        manifest.root,
    ) == [6, 19]


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "copy")] * 4])
def test_empty_single_row_and_duplicate_datasets_have_no_gaps(spark, rows):
    manifest = build_manifest(make_documents_df(spark, rows))
    assert gaps(make_documents_df(spark, rows), manifest.proofs, manifest.root) == []
