"""Tests for stored manifests, checking release diffs against a direct row comparison."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from tallygram.llm.documents import SCHEMAS
from tallygram.llm.manifest import build_manifest, verify_documents
from tallygram.llm.releases import find_changed_documents, read_manifest, write_manifest
from tests.builders import make_df, collect_sorted

UNCHANGED_ROWS = [
    (doc_id, f"text {doc_id}", "en", "steady", 6) for doc_id in range(10, 20)
] + [(1, "stays", "en", "a", 5)]
RELEASES = {
    "empty": [],
    "first": [
        *UNCHANGED_ROWS,
        (2, None, "en", "a", 0),
        (3, "goes", "en", None, 4),
        (4, "moves", "en", "a", 5),
        (None,) * 5,
    ],
    "second": [
        *UNCHANGED_ROWS,
        UNCHANGED_ROWS[-1],
        (2, "", "en", "a", 0),
        (4, "moves", "en", "b", 5),
        (5, "é\n" * 9999, None, "", 1),
    ],
}


def reference_changes(old, new):
    removed_ids, added_ids = (
        {row[0] for row in Counter(a) - Counter(b)} for a, b in ((old, new), (new, old))
    )
    return (
        dict.fromkeys(removed_ids, "removed")
        | dict.fromkeys(added_ids, "added")
        | dict.fromkeys(removed_ids & added_ids, "changed")
    )


def test_stored_manifests_verify_documents_and_detect_changes(
    spark, at_scale, tmp_path
):
    stored = {}
    for name, rows in RELEASES.items():
        manifest = build_manifest(make_df(spark, rows, SCHEMAS["documents"]))
        assert write_manifest(manifest, str(tmp_path / name)).root == manifest.root
        stored[name] = read_manifest(at_scale, str(tmp_path / name))
    second_release_df = make_df(at_scale, RELEASES["second"], SCHEMAS["documents"])
    verification_df = verify_documents(
        second_release_df, stored["first"].proofs, stored["first"].root
    )
    assert collect_sorted(verification_df.where("NOT verified")) == [
        (2, False),
        (4, False),
        (5, False),
    ]

    for old, new in [
        *permutations(["first", "second"]),
        ("empty", "first"),
        ("first", "first"),
    ]:
        assert dict(
            collect_sorted(find_changed_documents(stored[old], stored[new]))
        ) == reference_changes(RELEASES[old], RELEASES[new])
