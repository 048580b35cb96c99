"""Corpus-wide line deduplication by exact match or by an edit distance threshold relative to line length."""

from __future__ import annotations

from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    ltrim,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
)

from tallygram.llm.documents import DOCUMENT_KEY, decodable, document_key, to_keyed_rows
from tallygram.llm.edit_budget import EditJoinSettings
from tallygram.llm.edit_join import line_id, build_similarity_edges
from tallygram.llm.line_table import store_lines
from tallygram.operators.graphs import connected_components
from tallygram.operators.joins import lookup
from tallygram.workspace import (
    MaterializedResult,
    materialize,
    materialize_with_stats,
    releasing_shuffles,
    scratch_folder,
)


def deduplicate_lines(
    docs: DataFrame, settings: EditJoinSettings = EditJoinSettings()
) -> DataFrame:
    """Remove exact and near-duplicate lines and report the removals for each row.

    Returns ``doc_id``, the deduplicated ``text``, the original ``n_lines``, ``n_removed`` and ``removed``.

    Texts are split on line feeds. Identical lines and transitively connected near-duplicates form a cluster. Only
    the first line of each cluster, by id and line number, is kept, even within a single document. ``removed`` lists
    each dropped line's zero-based ``line_no`` with the ``kept_doc_id`` and ``kept_line_no`` identifying its cluster.

    Blank lines are always kept, so null and empty texts are returned unchanged. A null id is ordered and reported
    as the maximum BIGINT. Rows with the same id and text are treated as one document and each receive its result.
    Empty input returns no rows.
    """
    return _apply_line_removals(docs.select("doc_id", "text"), settings).selectExpr(
        "row.doc_id",
        "text",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "bigint(size(removed)) AS n_removed",
        "removed",
    )


def remove_repeated_lines(
    docs: DataFrame, settings: EditJoinSettings = EditJoinSettings()
) -> DataFrame:
    """Deduplicate as in ``deduplicate_lines``, keeping all columns and dropping rows that lose every non-blank line."""
    retained_docs = _apply_line_removals(docs, settings).where(
        (size("removed") == 0) | col("keeps_a_line")
    )
    return retained_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _apply_line_removals(docs: DataFrame, settings: EditJoinSettings) -> DataFrame:
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed.line_no), i -> lines[i])"
    non_blank_lines = F.filter("lines", _has_word)
    return (
        lookup(
            to_keyed_rows(docs),
            _find_line_removals(docs, settings),
            DOCUMENT_KEY,
            "left",
            weight="copies",
            sparse=True,
        )
        .withColumns(
            {"lines": split("row.text", "\n"), "removed": coalesce("removed", array())}
        )
        .withColumn(
            "text",
            expr(
                f"if(size(removed) > 0, array_join({retained_lines_sql}, '\\n'), row.text)"
            ),
        )
        .withColumn("keeps_a_line", size(non_blank_lines) > size("removed"))
    )


def _has_word(line: Column) -> Column:
    return ltrim(line, lit(whitespace)) != ""


def _find_line_removals(
    docs: DataFrame, settings: EditJoinSettings
) -> MaterializedResult:
    """Return the key, ``removed`` lines and input row count (``copies``) of each document with lines to remove."""
    # With an inner explode, the optimizer would add a filter that splits each text two more times.
    lines = (
        docs.select(*document_key(), decodable("text"))
        .select(
            *DOCUMENT_KEY,
            posexplode_outer(split("text", "\n")).alias("line_no", "line"),
        )
        .where(_has_word(col("line")))
    )
    location = struct(*DOCUMENT_KEY, "line_no").alias("place")
    removal = expr(
        "(place.line_no AS line_no, first.key_id AS kept_doc_id, first.line_no AS kept_line_no)"
    )
    with scratch_folder(docs.sparkSession, "lines") as scratch_dir, releasing_shuffles(
        docs.sparkSession
    ):
        stored_lines = store_lines(
            lines.select("line", line_id().alias("node"), location), scratch_dir
        )
        occurrences = stored_lines.select("node", "place")
        components = connected_components(
            build_similarity_edges(stored_lines, settings)
        )
        return materialize_with_stats(
            lookup(
                occurrences,
                _find_first_occurrences(occurrences, components),
                "node",
                weight="size",
                sparse=True,
            )
            .where("place <> first")
            .groupBy(*(f"place.{column}" for column in DOCUMENT_KEY))
            .agg(
                sort_array(collect_set(removal)).alias("removed"),
                count("*").alias("copies"),
            )
            .withColumn("copies", expr("copies DIV size(removed)"))
        )


def _find_first_occurrences(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``node`` in a duplicate cluster, the cluster's ``first`` occurrence and the node's own ``size``."""
    nodes = occurrences.groupBy("node").agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    # Most lines are unique and have no near-duplicate. Filter them out here without shuffling them again.
    labeled_nodes = nodes.join(components.hint("merge"), "node", "left")
    duplicates = materialize(labeled_nodes.where("size > 1 OR component IS NOT NULL"))
    connected_nodes = duplicates.where("component IS NOT NULL")
    first_occurrences = connected_nodes.groupBy("component").agg(
        F.min("first").alias("first"), count("*").alias("nodes")
    )
    near_duplicates = lookup(
        connected_nodes.drop("first"), first_occurrences, "component", weight="nodes"
    ).drop("nodes")
    return near_duplicates.unionByName(duplicates.where("component IS NULL")).drop(
        "component"
    )
