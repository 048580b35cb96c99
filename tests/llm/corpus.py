"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tallygram.llm.documents import SCHEMAS
from tests.builders import make_df

_SYLLABLES = (
    "ba co den fi gal hu jor ka lem mi nor op pra qui ras se tul um ver wo".split()
)
_FUNCTION_WORDS = "the of and to in is".split()

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = (
    "row key_id key_text line lines words size count length offset position copies fingerprint component node key "
    "hash rate draw votes kept removed score toxic host path bad rule template payload content original sequence_id"
).split()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_sentence(rng: random.Random, n_words: int = 12) -> str:
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for i in range(n_words)
    ]
    return " ".join(words).capitalize() + "."


def random_prose(
    rng: random.Random, n_paragraphs: int = 3, n_sentences: int = 3
) -> str:
    return "\n".join(
        " ".join(random_sentence(rng) for _ in range(n_sentences))
        for _ in range(n_paragraphs)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    full_rows = [
        (doc_id, text, "en", (*source, "web")[0], text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return make_df(spark, full_rows, SCHEMAS["documents"])


def make_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, SCHEMAS["pages"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in _CONFLICTING_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def reference_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(list(components), 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
