"""Fuzzy matching and clustering of distinct names. The input comes from ``blocking.count_names``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    levenshtein,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallygram.functions.edits import (
    LONG_TEXT_THRESHOLD,
    MAX_EDITS,
    generate_deletion_candidates,
    edit_signatures,
    segment_signatures,
)
from tallygram.functions.names import initial_and_surname_prefix, split_name
from tallygram.operators.graphs import connected_components, spanning_edges
from tallygram.operators.joins import lookup, pairs_within, get_parallelism
from tallygram.workspace import materialize, materialize_with_stats

# Up to this many names, pairwise comparison is cheaper than generating edit signatures.
DIRECT_COMPARISON_LIMIT = 256

# A short name has over a hundred edit signatures. Match groups up to this size in one task to avoid shuffling them.
TASK_NAMES = 100_000

# Each split removes a third of a name, so this many splits eliminate a shared substring covering 85% of it.
_MAX_CUTS = 5

_MOST_MENTIONED = "min(struct(-mentions, name)).name"


def find_similar_names(
    names: DataFrame,
    max_edits: int = MAX_EDITS,
    *,
    keep: Sequence[str] = (),
    direct_limit: int = DIRECT_COMPARISON_LIMIT,
) -> DataFrame:
    """Return ``name_a``, ``name_b`` and ``distance`` for names within ``max_edits`` that share a block and an initial.

    Sharing either block and the initial is equivalent to sharing ``initial_and_surname_prefix``, so each name belongs
    to exactly one group. Groups larger than ``direct_limit`` are split by edit signature; signatures of short names
    are shuffled only if the group exceeds ``TASK_NAMES``. When more than ``direct_limit`` long names share a segment,
    it is removed and new signatures are generated from the remainders. No matches are lost, and buckets that remain
    oversized are compared across multiple tasks. Columns in ``keep`` are passed through for both names.
    """
    pairs = _find_matches(names, max_edits, keep, direct_limit).distinct()
    return pairs.withColumn("distance", levenshtein("name_a", "name_b", max_edits))


def _find_matches(
    names: DataFrame, max_edits: int, keep: Sequence[str], direct_limit: int
) -> DataFrame:
    """Return the pairs for ``find_similar_names`` without deduplicating or repartitioning them."""

    def split_buckets(rows: DataFrame, signatures: Column) -> DataFrame:
        exploded = rows.repartition(
            get_parallelism(names.sparkSession), "name"
        ).withColumn("cut", explode(signatures))
        return exploded.selectExpr(
            "xxhash64(bucket, cut.key) AS bucket",
            "cut.rest",
            "cut.shorter",
            "stem",
            "name",
            *keep,
        )

    blocking_key = initial_and_surname_prefix("name").alias("stem")
    pending_buckets = materialize(
        names.select(
            xxhash64(blocking_key).alias("bucket"), blocking_key, "name", *keep
        )
    )
    columns, signatures, final_buckets = (
        pending_buckets.columns,
        edit_signatures("name", max_edits),
        [],
    )
    local_pairs = []
    for depth in range(_MAX_CUTS):
        large_buckets = materialize_with_stats(
            pending_buckets.groupBy("bucket")
            .agg(expr("count(1) AS size"))
            .where(f"size > {direct_limit}")
        )
        if not large_buckets.count:
            break
        with_sizes = lookup(
            pending_buckets, large_buckets, "bucket", "left", weight="size"
        )
        rows_to_split = with_sizes.where("size IS NOT NULL")
        if not depth:
            short_names = rows_to_split.where(
                f"size <= {TASK_NAMES} AND length(name) <= {LONG_TEXT_THRESHOLD + max_edits}"
            )
            local_pairs.append(_pairs_by_deletions(short_names, keep, max_edits))
            rows_to_split = rows_to_split.where(
                f"size > {TASK_NAMES} OR length(name) > {LONG_TEXT_THRESHOLD}"
            )
        rebucketed = materialize(split_buckets(rows_to_split, signatures))
        final_buckets += [
            with_sizes.where("size IS NULL"),
            rebucketed.where("rest IS NULL"),
        ]
        pending_buckets, signatures = rebucketed.where(
            "rest IS NOT NULL"
        ), segment_signatures("rest", "shorter", max_edits)

    bucketed_names = reduce(
        DataFrame.union,
        (rows.select(columns) for rows in [pending_buckets, *final_buckets]),
    )
    fields = [
        f"{side}.{column} AS {column}_{side}"
        for side in "ab"
        for column in ("name", *keep)
    ]
    # Flatten the structs before the union: Spark fails to bind a join after pruning its fields through a union.
    pairs = (
        df.selectExpr(*fields)
        for df in [pairs_within(bucketed_names, ["bucket", "stem"]), *local_pairs]
    )
    return reduce(DataFrame.union, pairs).where(
        f"name_a < name_b AND levenshtein(name_a, name_b, {max_edits}) >= 0"
    )


def _pairs_by_deletions(
    names: DataFrame, keep: Sequence[str], max_edits: int
) -> DataFrame:
    """Return candidate pairs within each ``stem`` as structs ``a`` and ``b``, ordered by name within each pair."""
    rows = names.select(
        "stem", struct(col("name").cast("binary").alias("name"), *keep).alias("row")
    )
    input_type = rows.schema["row"].dataType
    output_type = names.select("name", *keep).schema.toNullable()

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.concat_arrays([batch["row"] for batch in batches]).sort(by="name")
        for a, b in generate_deletion_candidates(
            [name.decode(errors="replace") for name in group.field(0).to_pylist()],
            max_edits,
        ):
            yield pa.record_batch({"a": group.take(a), "b": group.take(b)})

    # Groups are small but compute-intensive, so their partitions must not be coalesced by size.
    groups = rows.repartition(get_parallelism(names.sparkSession), "stem").groupBy(
        "stem"
    )
    pairs = groups.applyInArrow(
        generate_pairs, StructType().add("a", input_type).add("b", input_type)
    )
    return pairs.select(*(col(side).cast(output_type) for side in "ab"))


def name_clusters(names: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Cluster transitively matching names, returning each ``name`` with its ``canonical_name`` and ``cluster_size``."""
    nodes = assign_node_ids(names)
    # Matches grow quadratically with cluster size, so shuffle only enough edges to keep each cluster connected.
    edges = spanning_edges(
        _find_matches(nodes, max_edits, ["node"], DIRECT_COMPARISON_LIMIT).select(
            "node_a", "node_b"
        )
    )
    return cluster_names(nodes, edges).select("name", "canonical_name", "cluster_size")


def assign_node_ids(names: DataFrame) -> DataFrame:
    """Add a unique BIGINT ``node`` id to each row. The checkpoint keeps the ids stable across task retries."""
    return materialize(names.withColumn("node", monotonically_increasing_id()))


def cluster_names(
    nodes: DataFrame, edges: DataFrame, choice: str = _MOST_MENTIONED
) -> DataFrame:
    """Add each name's ``cluster_size`` and the ``canonical_name`` selected by the SQL aggregate ``choice``."""
    with_components = nodes.join(connected_components(edges), "node", "left")
    members = materialize(
        with_components.withColumn("component", coalesce("component", "node"))
    )
    aggregations = expr(f"{choice} AS canonical_name"), expr("count(1) AS cluster_size")
    clusters = members.groupBy("component").agg(*aggregations)
    return lookup(members, clusters, "component", weight="cluster_size").drop(
        "component"
    )


def resolve_abbreviations(names: DataFrame) -> DataFrame:
    """Return the number of full-name ``candidates`` and the most mentioned one for each name like ``A. B. Costa``.

    A candidate has the same initial and last word and, if the abbreviated name has middle words, the same
    middle initials. Full names are pre-aggregated by this pattern to avoid generating pairs.
    """
    middle_initials_sql = "array_join(transform(slice(words, 2, size(words) - 2), word -> left(word, 1)), '')"
    parsed_names = (
        names.withColumn("words", split_name("name"))
        .where("size(words) > 1")
        .selectExpr(
            "name",
            "mentions",
            "length(get(words, 0)) = 2 AND endswith(get(words, 0), '.') AS abbreviated",
            "concat(left(name, 1), try_element_at(words, -1)) AS ends",
            f"{middle_initials_sql} AS middle",
        )
    )
    parsed_names = materialize(parsed_names)
    patterns = (
        parsed_names.where("NOT abbreviated")
        .withColumn("middle", expr("explode(array_distinct(array('', middle)))"))
        .groupBy("ends", "middle")
        .agg(expr("count(1) AS candidates"), expr(f"{_MOST_MENTIONED} AS best_name"))
    )
    return lookup(
        parsed_names.where("abbreviated"), patterns, ["ends", "middle"], "left"
    ).selectExpr("name", "coalesce(candidates, 0) AS candidates", "best_name")
