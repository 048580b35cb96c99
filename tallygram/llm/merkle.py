"""Document fingerprints as Merkle trees: equal roots mean equal texts, and differing subtrees locate the edits.

The levels below the root are sections, paragraphs, sentences and chunks of a few words. Chunks allow partial matches
in text without punctuation. A paragraph is a line including its line feed. A section ends after a blank line or a
paragraph whose digest meets the boundary condition, and a chunk ends after certain characters. Because boundaries are
content-defined rather than positional, an insertion changes only the nodes around it.
"""

from __future__ import annotations

import re
import struct
from collections import Counter
from collections.abc import Sequence
from hashlib import blake2s
from itertools import accumulate, compress, repeat
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallygram.llm.batches import map_texts
from tallygram.llm.documents import decodable

DIGEST_BYTES = 16
PARAGRAPHS_PER_SECTION = 8

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n?|\n")
_SENTENCE_PATTERN = re.compile(r"[^.!?。\n]+[.!?。]*|[.!?。]+|\n")
# A chunk has 12 to 64 code points and ends at the first eligible code point equal to 1 modulo 8, such as "a" or "i".
_CHUNK_PATTERN = re.compile(
    f".{{11}}[^{re.escape(''.join(map(chr, range(1, 0xD800, 8))))}]{{0,52}}.|.+",
    re.DOTALL,
)
_NODE_STRUCT_FORMAT = f"<{DIGEST_BYTES}sII"
_SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, length: BIGINT>>"
_COMPARISON_SCHEMA = f"STRUCT<fingerprint: STRING, likeness: DOUBLE, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}>"

# (digest, length in code points, children)
Node = tuple[bytes, int, Sequence["Node"]]
Span = tuple[int, int]


class Comparison(NamedTuple):
    """A diff against another version: that version's root digest and the removed and added ``(start, length)`` spans.

    ``likeness`` is the fraction of the two texts' code points covered by nodes present in both trees.
    """

    fingerprint: str
    likeness: float
    removed: list[Span]
    added: list[Span]


def build_merkle_tree(
    text: str, paragraph_cache: dict[str, Node] | None = None
) -> Node:
    """Build the Merkle tree of a text. The leaves cover the text exactly, and each level uses its own hash prefix.

    Versions of a text share most paragraphs, so nodes are reused from ``paragraph_cache`` and new ones are added to it.
    """
    sections = []
    paragraphs = []
    paragraph_cache = {} if paragraph_cache is None else paragraph_cache
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        if paragraph not in paragraph_cache:
            paragraph_cache[paragraph] = _build_parent_node(
                b"\2",
                list(map(_build_sentence_node, _SENTENCE_PATTERN.findall(paragraph))),
            )
        paragraphs.append(paragraph_cache[paragraph])
        if paragraph.isspace() or paragraphs[-1][0][0] % PARAGRAPHS_PER_SECTION == 0:
            sections.append(_build_parent_node(b"\3", paragraphs))
            paragraphs = []
    if paragraphs:
        sections.append(_build_parent_node(b"\3", paragraphs))
    return _build_parent_node(b"\4", sections)


def _build_sentence_node(text: str) -> Node:
    chunks = _CHUNK_PATTERN.findall(text)
    digests = [
        blake2s(b"\0" + chunk.encode()).digest()[:DIGEST_BYTES] for chunk in chunks
    ]
    leaves = tuple(zip(digests, map(len, chunks), repeat(())))
    return blake2s(b"\1" + b"".join(digests)).digest()[:DIGEST_BYTES], len(text), leaves


class _TreeBuilder:
    """Builds trees row by row, caching the previous row's trees since adjacent rows in a version history share texts."""

    def __init__(self) -> None:
        self._last_row: dict[str, Node] = {}

    def trees(self, texts: Sequence[str]) -> list[Node]:
        paragraph_cache: dict[str, Node] = {}
        self._last_row = {
            text: self._last_row.get(text) or build_merkle_tree(text, paragraph_cache)
            for text in texts
        }
        return [self._last_row[text] for text in texts]


def _build_parent_node(level_prefix: bytes, children: list[Node]) -> Node:
    digest = blake2s(
        level_prefix + b"".join([child[0] for child in children])
    ).digest()[:DIGEST_BYTES]
    return digest, sum([child[1] for child in children]), children


def compare_trees(tree: Node, other_tree: Node) -> Comparison:
    """Diff two trees level by level, descending only into unmatched subtrees. Moves do not count as edits."""
    left, right = [(0, tree)], [(0, other_tree)]
    for _ in ("sections", "paragraphs", "sentences"):
        left, right = _expand_children(
            _find_unmatched_nodes(left, right)
        ), _expand_children(_find_unmatched_nodes(right, left))
    left, right = _find_unmatched_nodes(left, right), _find_unmatched_nodes(right, left)
    common_leaves = _collect_leaves(left) & _collect_leaves(right)
    left = _expand_overlapping_sentences(left, common_leaves)
    right = _expand_overlapping_sentences(right, common_leaves)
    removed = _merge_spans(_find_unmatched_nodes(left, right))
    added = _merge_spans(_find_unmatched_nodes(right, left))
    changed_chars = sum(length for _, length in removed + added)
    return Comparison(
        other_tree[0].hex(),
        1 - changed_chars / max(1, tree[1] + other_tree[1]),
        removed,
        added,
    )


def _find_unmatched_nodes(
    nodes: list[tuple[int, Node]], other_nodes: list[tuple[int, Node]]
) -> list[tuple[int, Node]]:
    digests, other_digests = (
        [node[0] for _, node in side] for side in (nodes, other_nodes)
    )
    if not (common_digests := set(digests).intersection(other_digests)):
        return nodes
    remaining_matches = Counter(filter(common_digests.__contains__, other_digests))
    unmatched = list(nodes)
    for index in compress(
        range(len(digests)), map(common_digests.__contains__, digests)
    ):
        if remaining_matches[digests[index]]:
            remaining_matches[digests[index]] -= 1
            unmatched[index] = None
    return list(filter(None, unmatched))


def _collect_leaves(sentences: list[tuple[int, Node]]) -> set[Node]:
    return set().union(*[node[2] for _, node in sentences])


def _expand_overlapping_sentences(
    sentences: list[tuple[int, Node]], common_leaves: set[Node]
) -> list[tuple[int, Node]]:
    """Expand sentences containing any of ``common_leaves`` into chunks. The rest differ entirely and are left intact."""
    if not common_leaves:
        return sentences
    return [
        part
        for sentence in sentences
        for part in (
            [sentence]
            if common_leaves.isdisjoint(sentence[1][2])
            else _expand_children([sentence])
        )
    ]


def _expand_children(nodes: list[tuple[int, Node]]) -> list[tuple[int, Node]]:
    children_with_offsets = []
    for start, (_, _, children) in nodes:
        children_with_offsets += zip(
            accumulate([child[1] for child in children], initial=start), children
        )
    return children_with_offsets


def _merge_spans(nodes: list[tuple[int, Node]]) -> list[Span]:
    bounds = []
    for start, node in nodes:
        if bounds and bounds[-1] == start:
            bounds[-1] += node[1]
        else:
            bounds += start, start + node[1]
    return [(start, end - start) for start, end in zip(bounds[::2], bounds[1::2])]


def store(tree: Node) -> bytes:
    """Serialize a tree to bytes in pre-order."""
    digest, size, children = tree
    return struct.pack(_NODE_STRUCT_FORMAT, digest, size, len(children)) + b"".join(
        map(store, children)
    )


def load(serialized: bytes | None) -> Node:
    """Deserialize a tree written by ``store``. Null or empty input returns the tree of the empty string."""
    return (
        _read_node(struct.iter_unpack(_NODE_STRUCT_FORMAT, serialized))
        if serialized
        else build_merkle_tree("")
    )


def _read_node(records: Iterator[tuple[bytes, int, int]]) -> Node:
    digest, size, n_children = next(records)
    return digest, size, tuple(_read_node(records) for _ in range(n_children))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, hex root digest (``fingerprint``) and serialized ``tree`` for later comparisons.

    Null text is treated as empty. Null ids pass through, duplicate rows are preserved, and empty input returns no rows.
    """

    def fingerprint_text(text: str) -> tuple[str, bytes]:
        tree = build_merkle_tree(text)
        return tree[0].hex(), store(tree)

    return map_texts(
        docs.select("doc_id", decodable("text")),
        fingerprint_text,
        ["text"],
        "fingerprint STRING, tree BINARY",
    )


def compare_stored_trees(pairs: DataFrame) -> DataFrame:
    """Compare ``tree`` with ``other_tree`` without their texts, returning ``doc_id`` and the ``Comparison`` fields.

    A null or empty tree represents empty text. Null ids pass through, duplicate rows are preserved, and empty input
    returns no rows.
    """
    tree_cols = ["tree", "other_tree"]
    comparisons = map_texts(
        pairs.select("doc_id", *tree_cols),
        lambda left, right: (compare_trees(load(left), load(right)),),
        tree_cols,
        f"result {_COMPARISON_SCHEMA}",
    )
    return comparisons.select("doc_id", "result.*")


def compare_versions(
    docs: DataFrame,
    version_cols: Sequence[str],
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols``, the ``fingerprint`` of ``text``, and a ``Comparison`` for each of ``version_cols``.

    Null texts are treated as empty, and two empty texts have a ``likeness`` of 1. Returns one row per input row
    without a shuffle.
    """
    builder = _TreeBuilder()

    def compare_texts(*texts: str) -> tuple:
        tree, *other_trees = builder.trees(texts)
        return tree[0].hex(), *(
            compare_trees(tree, other_tree) for other_tree in other_trees
        )

    text_cols = ["text", *version_cols]
    output_schema = ", ".join(
        [
            "fingerprint STRING",
            *(f"`{name}` {_COMPARISON_SCHEMA}" for name in version_cols),
        ]
    )
    return map_texts(
        docs.select(*passthrough_cols, *map(decodable, text_cols)),
        compare_texts,
        text_cols,
        output_schema,
    )
