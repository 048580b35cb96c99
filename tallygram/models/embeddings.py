"""Term embeddings learned from word co-occurrence.

The vectors factorize the positive pointwise mutual information (PPMI) matrix of terms and their context terms
(Levy and Goldberg, 2014). Alternating least squares keeps both factors distributed, whereas Word2Vec would need
the whole vocabulary on every executor.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallygram.functions.text import tokens
from tallygram.operators.index import MIN_DOCUMENTS
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows
from tallygram.operators.terms import term_counts
from tallygram.workspace import materialize_with_stats

DIMENSIONS = 32

_SEED = 1

# ALS partitions the matrix into blocks along both axes, so the tile count is the block count squared.
_CELLS_PER_TILE = 25_000


def term_vectors(
    texts: DataFrame,
    text_column: str = "line",
    window: int = 2,
    dimensions: int = DIMENSIONS,
    min_docs: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return each indexed ``term`` and its ``vector``, which is null if no term within ``window`` tokens has positive PMI."""
    vocabulary = number_rows(
        term_counts(texts, text_column).where(f"doc_freq >= {min_docs}"), ["term"]
    ).rows
    terms = materialize_with_stats(
        vocabulary.selectExpr("term", "int(position) AS id", "occurrences"),
        tokens="sum(occurrences)",
    )
    pairs = (
        texts.select(tokens(text_column).alias("terms"))
        .selectExpr("terms", "posexplode_outer(terms) AS (place, term)")
        .selectExpr("term", f"explode(slice(terms, place + 2, {window})) AS other")
        .where("term <> other")
        .groupBy(expr("least(term, other) AS a"), expr("greatest(term, other) AS b"))
        .count()
    )
    for side in "ab":
        term_lookup = terms.project(
            f"term AS {side}", f"id AS id_{side}", f"occurrences AS count_{side}"
        )
        pairs = lookup(pairs, term_lookup, side, weight=f"count_{side}")
    pmi_expr = f"float(ln(count * {terms.totals['tokens'] or 1}D / ({2 * window}D * count_a * count_b))) AS rating"
    cells = materialize_with_stats(
        pairs.selectExpr(
            "stack(2, id_a, id_b, id_b, id_a) AS (user, item)", pmi_expr
        ).where("rating > 0")
    )
    if not cells.count:
        return terms.rows.selectExpr("term", "CAST(NULL AS ARRAY<FLOAT>) AS vector")
    num_blocks = math.ceil(math.sqrt(cells.count / _CELLS_PER_TILE))
    estimator = ALS(
        rank=dimensions, maxIter=4, implicitPrefs=True, seed=_SEED
    ).setNumBlocks(num_blocks)
    return terms.rows.join(
        estimator.fit(cells.rows).userFactors, "id", "left"
    ).selectExpr("term", "features AS vector")
