"""Algorithms on undirected graphs. No step collects all neighbours of a node, so node degree is not limited."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallygram.operators.joins import fits_broadcast, lookup
from tallygram.workspace import (
    MaterializedResult,
    materialize,
    materialize_with_stats,
    scratch_folder,
)

DAMPING = 0.85
TASK_EDGES_SETTING = "spark.tallygram.taskEdges"
DEFAULT_TASK_EDGES = 100_000

_NEIGHBOURS_PER_ROW = 1000
_STEPS_PER_CHECKPOINT = 5

# After the initial steps, a search is considered slow if a step retains more than this fraction of the arcs.
_FIRST_STEPS = 3
_SLOW_SHARE = 0.9


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand a two-column edge list into ``source`` and ``target`` rows in both directions."""
    a, b = edges.columns
    return edges.selectExpr(f"stack(2, {a}, {b}, {b}, {a}) AS (source, target)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component``, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with the
    lowest hash among itself and its neighbours. This removes a constant fraction of the nodes regardless of
    topology, so even a long chain takes a logarithmic number of steps, each smaller than the last. Once at most
    ``spark.tallygram.taskEdges`` edges remain, further steps are not worth the overhead and a single task finishes.
    """
    spark = edges.sparkSession
    contractions = []
    with scratch_folder(spark, "contraction") as scratch_dir:
        graph = materialize_with_stats(edges.toDF("a", "b"))
        while graph.count > _get_task_edge_limit(graph):
            source, target = (
                f"(xxhash64({len(contractions)}, {endpoint}) AS rank, {endpoint} AS id)"
                for endpoint in ("source", "target")
            )
            contraction = materialize_with_stats(
                to_bidirectional_edges(graph.rows)
                .groupBy(col("source").alias("node"))
                .agg(
                    expr(f"min(least({source}, {target})).id AS into"),
                    expr("count(1) AS degree"),
                )
            )
            contractions.append(contraction)
            relabelled = graph.rows
            for endpoint in "ab":
                node_mapping = contraction.project(
                    f"node AS {endpoint}", f"into AS new_{endpoint}", "degree"
                )
                relabelled = lookup(
                    relabelled, node_mapping, endpoint, weight="degree"
                ).drop("degree")
            remaining_edges = relabelled.where("new_a <> new_b").selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            )
            graph = materialize_with_stats(
                remaining_edges.distinct(), f"{scratch_dir}/{len(contractions)}"
            )
        node_type = graph.rows.dtypes[0][1]
        components = materialize_with_stats(
            graph.rows.coalesce(1).mapInArrow(
                _compute_local_components, f"node {node_type}, component {node_type}"
            )
        )

    for mapping in reversed(contractions):
        resolved = lookup(
            mapping.rows,
            components.project("node AS into", "component"),
            "into",
            "left",
        )
        components = materialize_with_stats(
            resolved.selectExpr("node", "coalesce(component, into) AS component")
        )
    return components.rows


def spanning_edges(edges: DataFrame) -> DataFrame:
    """Return a reduced edge list ``a``, ``b`` with the same connectivity as the input, without a shuffle.

    Each task builds a spanning forest of its partition, reducing a dense cluster to one edge per node.
    To bound memory, a forest that exceeds ``DEFAULT_TASK_EDGES`` is flushed and a new one is started.
    """
    node_type = edges.dtypes[0][1]
    return (
        edges.toDF("a", "b")
        .mapInArrow(_build_spanning_forest, f"a {node_type}, b {node_type}")
        .where("a <> b")
    )


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    forest = []
    for batch in batches:
        forest = [
            roots.rename_columns(["a", "b"])
            for roots in _compute_local_components(iter([*forest, batch]))
        ]
        if len(forest[0]) > DEFAULT_TASK_EDGES:
            yield forest.pop()
    yield from forest


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in batches]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = union_find(
            np.arange(len(nodes)), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find in memory, returning the updated root of each index after linking every ``a[i]`` to ``b[i]``."""
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def hop_distances(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum number of ``hops`` from any of the ``origins``.

    Runs a breadth-first search on a shrinking graph. Each step appends the frontier to a table and removes those
    nodes. Their outgoing arcs get a null source and a length that is an upper bound on the target's distance. When
    progress is slow, a third of the interior nodes of every chain are also replaced with shortcuts, so a chain takes
    a logarithmic number of steps. Once at most ``spark.tallygram.taskEdges`` arcs remain, a single task finishes.
    """
    spark = edges.sparkSession
    schema = f"node {edges.dtypes[0][1]}, hops INT"
    unit_arcs = (
        to_bidirectional_edges(edges)
        .where("source <> target")
        .selectExpr("*", "1 AS length")
    )
    bypassed_nodes = []
    with scratch_folder(spark, "search") as scratch_dir:
        levels_path = f"{scratch_dir}/levels"
        arcs = _keep_shortest_arcs(
            unit_arcs.union(origins.select(lit(None), "*", lit(0))),
            f"{scratch_dir}/arcs",
        )
        for step in count():
            if arcs.totals["nearest"] is None or arcs.count <= _get_task_edge_limit(
                arcs
            ):
                break
            frontier_arcs = arcs.rows.where(
                f"source IS NULL AND length = {arcs.totals['nearest']}"
            )
            frontier = materialize_with_stats(
                frontier_arcs.selectExpr("target AS node", "length AS hops")
            )
            frontier.rows.write.parquet(levels_path, mode="append")
            previous_count, arcs = arcs.count, _keep_shortest_arcs(
                _settle(arcs.rows, frontier), f"{scratch_dir}/arcs-{step}"
            )
            if step >= _FIRST_STEPS and arcs.count > _SLOW_SHARE * previous_count:
                bypassed_nodes.append(_select_chain_nodes(arcs.rows, step))
                arcs = _keep_shortest_arcs(
                    _add_shortcut_arcs(arcs.rows, bypassed_nodes[-1]),
                    f"{scratch_dir}/shortcuts-{step}",
                )

        remaining_arcs = arcs.rows.where(lit(arcs.totals["nearest"] is not None))
        remaining_arcs.coalesce(1).mapInArrow(
            _compute_local_distances, schema
        ).write.parquet(levels_path, mode="append")
        for chain_nodes in reversed(bypassed_nodes):
            incoming_arcs = chain_nodes.rows.selectExpr("node", "inline(array(a, b))")
            reached = lookup(
                incoming_arcs,
                spark.read.schema(schema).parquet(levels_path).toDF("source", "hops"),
                "source",
            )
            reached.groupBy("node").agg(
                expr("min(hops + length) AS hops")
            ).write.parquet(levels_path, mode="append")
        return materialize(spark.read.schema(schema).parquet(levels_path))


def _get_task_edge_limit(graph: MaterializedResult) -> int:
    return int(
        graph.rows.sparkSession.conf.get(TASK_EDGES_SETTING, str(DEFAULT_TASK_EDGES))
    )


def _keep_shortest_arcs(arcs: DataFrame, table: str) -> MaterializedResult:
    shortest_arcs = arcs.groupBy("source", "target").agg(
        F.min("length").alias("length")
    )
    return materialize_with_stats(
        shortest_arcs, table, nearest="min(if(source IS NULL, length, NULL))"
    )


def _settle(arcs: DataFrame, level: MaterializedResult) -> DataFrame:
    remaining_arcs = lookup(
        arcs, level.project("node AS target"), "target", "left_anti"
    )
    return lookup(
        remaining_arcs, level.project("node AS source", "hops"), "source", "left"
    ).selectExpr(
        "if(hops IS NULL, source, NULL) AS source",
        "target",
        "length + coalesce(hops, 0) AS length",
    )


def _select_chain_nodes(arcs: DataFrame, seed: int) -> MaterializedResult:
    """Select nodes whose only incoming arcs are ``a`` and ``b``, which may be the same arc.

    Each selected node has a lower hash than its neighbours, so no two are adjacent.
    """
    incoming_arcs = arcs.groupBy(col("target").alias("node")).agg(
        expr(
            f"count(1) <= 2 AND every(source IS NOT NULL AND hash({seed}, target) < hash({seed}, source)) AS inner"
        ),
        expr("min(struct(source, length)) AS a"),
        expr("max(struct(source, length)) AS b"),
    )
    return materialize_with_stats(incoming_arcs.where(col("inner")).drop("inner"))


def _add_shortcut_arcs(arcs: DataFrame, chain_nodes: MaterializedResult) -> DataFrame:
    for endpoint in ("source", "target"):
        arcs = lookup(
            arcs, chain_nodes.project(f"node AS {endpoint}"), endpoint, "left_anti"
        )
    endpoints_sql = (
        "stack(2, a.source, b.source, b.source, a.source) AS (source, target)"
    )
    return arcs.unionByName(
        chain_nodes.rows.where("a <> b").selectExpr(
            endpoints_sql, "a.length + b.length AS length"
        )
    )


def _compute_local_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute shortest distances in memory with Dijkstra's algorithm."""
    adjacency = defaultdict(list)
    hops = {}
    node_type = None
    for batch in batches:
        node_type = batch["target"].type
        for source, target, length in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            adjacency[source].append((length, target))
    queue = sorted(adjacency[None])
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in hops:
            hops[node] = distance
            for length, target in adjacency[node]:
                heapq.heappush(queue, (distance + length, target))
    if hops:
        yield pa.record_batch(
            {
                "node": pa.array(hops.keys(), node_type),
                "hops": pa.array(hops.values(), pa.int32()),
            }
        )


def page_rank(
    edges: DataFrame, iterations: int = 15, damping: float = DAMPING
) -> DataFrame:
    """Return ``node``, ``degree`` and ``centrality`` after a fixed number of PageRank iterations over distinct edges.

    Neighbours are grouped into adjacency lists of about a thousand, so an iteration joins one row per list instead
    of one per edge, and the lists of a high-degree node are distributed across tasks.
    """
    arcs = materialize(to_bidirectional_edges(edges)).toDF("node", "target")
    degrees = materialize_with_stats(
        arcs.groupBy("node").agg(expr("count(1) AS degree"))
    )
    num_lists_sql = f"ceil(degree / {_NEIGHBOURS_PER_ROW})"
    adjacency_lists = materialize_with_stats(
        lookup(arcs, degrees, "node", weight="degree")
        .groupBy("node", expr(f"pmod(xxhash64(target), {num_lists_sql}) AS list"))
        .agg(expr("collect_list(target) AS targets"))
    )
    neighbours = adjacency_lists.rows.hint(
        "broadcast" if fits_broadcast(adjacency_lists) else "merge"
    )
    num_nodes = max(degrees.count, 1)
    ranks = degrees.rows.withColumn("centrality", lit(1 / num_nodes))
    for iteration in range(1, iterations + 1):
        contributions = ranks.selectExpr(
            "node",
            "centrality / degree AS share",
            f"explode(sequence(0, {num_lists_sql} - 1)) AS list",
        )
        ranks = (
            contributions.join(neighbours, ["node", "list"])
            .selectExpr("explode(targets) AS node", "share")
            .groupBy("node")
            .agg(
                expr("count(1) AS degree"),
                expr(
                    f"{(1 - damping) / num_nodes!r}D + {damping!r}D * sum(share) AS centrality"
                ),
            )
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0 and iteration < iterations:
            ranks = materialize(ranks)
    return ranks
