"""Approximate nearest neighbours of terms by cosine similarity, in time roughly linear in the vocabulary size.

Terms are sorted by several locality-sensitive hashing (LSH) signatures, which put similar vectors close together
(Charikar, 2002), and initial neighbours are found within blocks of each ordering. NN-Descent then refines the lists
by comparing neighbours of neighbours until convergence (Dong, Charikar and Li, 2011).
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    collect_set,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
)

from tallygram.operators.joins import lookup, get_parallelism
from tallygram.operators.ordering import number_rows, top_k
from tallygram.workspace import (
    MaterializedResult,
    materialize,
    materialize_with_stats,
    scratch_folder,
)

_SEED = 1
_EXTRA_NEIGHBOURS = 10
_CONVERGENCE_THRESHOLD = 0.005
_CANDIDATE_SCHEMA = "id BIGINT, other BIGINT, similarity DOUBLE"


def nearest_terms(vectors: DataFrame, k: int = 5, block_size: int = 1024) -> DataFrame:
    """Return ``k`` neighbours per ``term``, with rank ``choice``, ``related_term`` and cosine ``similarity``.

    A term with a null ``vector`` or no neighbours gets a single row with nulls in those three columns.
    """
    terms = materialize_with_stats(
        vectors.withColumn("id", monotonically_increasing_id()),
        placed="count(vector)",
        dimensions="coalesce(max(array_size(vector)), 2)",
    )
    kept = k + _EXTRA_NEIGHBOURS
    neighbours = terms.rows.where("vector IS NOT NULL").select(
        "id", "vector", array().alias("near")
    )
    candidates = _find_initial_neighbours(
        neighbours, terms.totals["placed"], terms.totals["dimensions"], kept, block_size
    )
    with scratch_folder(vectors.sparkSession, "neighbours") as folder:
        for step in count():
            state = materialize_with_stats(
                _merge_candidates(neighbours, candidates, kept),
                f"{folder}/{step}",
                changed="count_if(changed)",
            )
            if state.totals["changed"] <= _CONVERGENCE_THRESHOLD * state.count:
                break
            neighbours, candidates = state.rows, _generate_candidates(state, kept)
        top_neighbours = materialize(
            state.rows.selectExpr(
                "id", f"posexplode(slice(near, 1, {k})) AS (place, best)"
            )
        )

    related = lookup(
        top_neighbours.select("*", "best.*"),
        terms.project("id AS other", "term AS related_term"),
        "other",
    )
    return terms.rows.join(related, "id", "left").selectExpr(
        "term", "place + 1 AS choice", "related_term", "similarity"
    )


def _merge_candidates(
    neighbours: DataFrame, candidates: DataFrame, kept: int
) -> DataFrame:
    """Merge candidates into each term's ``near`` list. Candidates must be new and similar enough to enter it."""
    deduplicated = candidates.groupBy("id", "other").agg(
        expr("least(1D, max(similarity)) AS similarity")
    )
    top_candidates = top_k(deduplicated, ["id"], [desc("similarity"), "other"], kept)
    grouped = top_candidates.groupBy("id").agg(
        collect_list(struct("similarity", "other")).alias("found")
    )
    merge_expr = f"slice(sort_array(concat(near, coalesce(found, array())), false), 1, {kept}) AS near"
    return neighbours.join(grouped, "id", "left").selectExpr(
        "id", "vector", merge_expr, "found IS NOT NULL AS changed"
    )


def _find_initial_neighbours(
    vectors: DataFrame, n_terms: int, dimensions: int, kept: int, block_size: int
) -> DataFrame:
    # A larger vocabulary needs longer signatures to separate terms, and more orderings to maintain recall.
    n_bits = max(1, n_terms).bit_length()
    n_orderings = math.ceil(n_bits / 3)
    replicated = vectors.selectExpr(
        "id", "vector", f"explode(sequence(0, {n_orderings - 1})) AS ordering"
    )
    hashed = replicated.withColumn(
        "signature", _lsh_signature(dimensions, n_orderings, n_bits + 8)
    )
    ordered = number_rows(hashed, ["ordering", "signature", "id"]).rows
    blocks = ordered.groupBy("ordering", expr(f"position div {block_size} AS block"))
    return blocks.applyInArrow(
        lambda block: _search_block(block, kept), _CANDIDATE_SCHEMA
    )


def _lsh_signature(dimensions: int, n_orderings: int, n_bits: int) -> Column:
    """Build an integer signature whose bits each compare two ``vector`` coordinates, sampled per ``ordering``."""
    rng = random.Random(_SEED)
    bit_exprs = []
    for bit in range(n_bits):
        coordinates = zip(
            *(rng.sample(range(dimensions), 2) for _ in range(n_orderings))
        )
        a, b = (
            f"vector[array({', '.join(map(str, indices))})[ordering]]"
            for indices in coordinates
        )
        bit_exprs.append(f"if({a} > {b}, {1 << bit}L, 0L)")
    return expr(" + ".join(bit_exprs))


def _unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def _search_block(block: pa.Table, kept: int) -> pa.Table:
    ids = block["id"].to_numpy()
    matrix = _unit_vectors(block["vector"].combine_chunks())
    similarity = matrix @ matrix.T
    np.fill_diagonal(similarity, -np.inf)
    kept = min(kept, len(block) - 1)
    rows = np.repeat(np.arange(len(block)), kept)
    cols = np.argpartition(-similarity, kept, axis=1)[:, :kept].ravel()
    return pa.table(
        {"id": ids[rows], "other": ids[cols], "similarity": similarity[rows, cols]}
    )


def _generate_candidates(state: MaterializedResult, kept: int) -> DataFrame:
    """Generate candidates per changed neighbourhood: a term's neighbours and its top ``kept`` reverse neighbours."""
    edges = state.rows.selectExpr("id", "changed", "inline(near)")
    reverse_neighbours = top_k(edges, ["other"], [desc("similarity"), "id"], kept)
    members = (
        edges.selectExpr("id AS centre", "other AS id", "changed")
        .union(reverse_neighbours.select("other", "id", "changed"))
        .groupBy("centre")
        .agg(collect_set("id").alias("ids"), F.max("changed").alias("changed"))
        .where("changed")
        .selectExpr("centre", "explode(ids) AS id")
    )
    threshold_expr = f"coalesce(get(near, {kept - 1}).similarity, -2D) AS bar"
    neighbourhoods = (
        lookup(
            members,
            state.project("id", "vector", threshold_expr, "near.other AS known"),
            "id",
        )
        .repartition(get_parallelism(state.rows.sparkSession), "centre")
        .groupBy("centre")
        .agg(collect_list(struct("id", "vector", "bar", "known")).alias("circle"))
    )
    return neighbourhoods.mapInArrow(
        partial(_search_neighbourhoods, kept=kept), _CANDIDATE_SCHEMA
    )


def _search_neighbourhoods(
    batches: Iterator[pa.RecordBatch], kept: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors, thresholds, neighbours = batch["circle"].flatten().flatten()
        ids = ids.to_numpy()
        matrix = _unit_vectors(vectors)
        thresholds = thresholds.to_numpy()
        # Pad each neighbour list with the term's own id to exclude self-matches.
        known_ids = np.repeat(ids[:, None], kept + 1, axis=1)
        known_ids[
            np.arange(kept + 1) < neighbours.value_lengths().to_numpy()[:, None]
        ] = neighbours.flatten().to_numpy()
        candidates = []
        for start, end in pairwise(batch["circle"].offsets.to_pylist()):
            similarity = np.minimum(1, matrix[start:end] @ matrix[start:end].T)
            rows, cols = np.nonzero(similarity > thresholds[start:end, None])
            is_new = (known_ids[start + rows] != ids[start + cols, None]).all(axis=1)
            candidates.append(
                (
                    ids[start + rows[is_new]],
                    ids[start + cols[is_new]],
                    similarity[rows[is_new], cols[is_new]],
                )
            )
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*candidates)],
            ["id", "other", "similarity"],
        )
