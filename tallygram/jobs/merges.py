"""Incrementally maintained tables, updated by merging batches of new data.

Each store uses one directory. A merge is identified by a batch label and writes only the changed rows.
Commits are atomic, so an interrupted merge leaves the store readable and can be retried. Merges are
idempotent: a label that is submitted twice is applied once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, lit, when

from tallygram.jobs.ingest import REQUIRED_USER_SCHEMA
from tallygram.operators.aggregates import distribution_by_key, require_fields
from tallygram.operators.index import MIN_DOCUMENTS, indexed_postings
from tallygram.operators.joins import lookup
from tallygram.operators.ngrams import MIN_OCCURRENCES, count_ngrams
from tallygram.operators.ordering import top_k
from tallygram.operators.posts import MISSING_VALUE, TITLE_STATISTICS, distinct_posts
from tallygram.operators.terms import explode_distinct_terms
from tallygram.operators.users import deduplicate_users
from tallygram.sinks.deliveries import AppendTable, UpsertTable
from tallygram.sources import dumps
from tallygram.sources.faults import QUARANTINE_SCHEMA, rejected, filter_valid_rows
from tallygram.sources.lines import parse_numbered_lines
from tallygram.workspace import materialize

INITIAL_LOAD = "initial"


class PostStore:
    """One row per post, with the batch that last wrote it (``delivery``) and whether it was inserted or updated."""

    _DUMP_SCHEMA = (
        dumps.POST_ID.as_required(),
        *dumps.POST_CONTENT,
        dumps.CREATED_AT,
        dumps.ACTIVE_AT,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = ", ".join(
            f"{attribute.column} {attribute.type}" for attribute in self._DUMP_SCHEMA
        )
        self.columns = [attribute.column for attribute in self._DUMP_SCHEMA]
        self.posts = UpsertTable(
            spark,
            f"{path}/posts",
            f"{schema}, action STRING, delivery STRING",
            ["post_id"],
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def load(self, posts: DataFrame) -> None:
        """Initialize the store from a typed DataFrame that may contain duplicate posts."""
        deduped = posts.select(*self.columns).distinct()
        self.posts.deliver(
            INITIAL_LOAD,
            deduped.selectExpr(
                "*", "'inserted' AS action", f"'{INITIAL_LOAD}' AS delivery"
            ),
        )

    def merge(self, lines: DataFrame, label: str) -> DataFrame:
        """Upsert a dump and return all posts with their merge ``action``: inserted, updated or kept.

        A post is replaced only by a version with a strictly later activity timestamp; nulls sort first. The
        comparison reads only ids and timestamps from the stored table.
        """
        if label not in self.posts.labels():
            parsed = dumps.parse_rows(lines, self._DUMP_SCHEMA)
            self.quarantine.deliver(label, rejected(parsed))
            latest = top_k(
                filter_valid_rows(parsed),
                ["post_id"],
                [desc_nulls_last("active_at"), desc("line_id")],
                1,
            )
            existing = self.posts.read().selectExpr(
                "post_id", "struct(active_at) AS stored"
            )
            changes = (
                latest.join(existing, "post_id", "left")
                .where("stored IS NULL OR struct(active_at) > stored")
                .selectExpr(
                    *self.columns, "if(stored IS NULL, 'inserted', 'updated') AS action"
                )
            )
            self.posts.deliver(label, changes.withColumn("delivery", lit(label)))
        return _with_merge_action(self.posts.read(), label)


class UserStore:
    """One complete row per user, plus a change log of all inserts and updates."""

    _COLUMNS = "user_id BIGINT, display_name STRING, up_votes BIGINT"

    def __init__(self, spark: SparkSession, path: str) -> None:
        log_schema = f"{self._COLUMNS}, action STRING, old_name STRING, old_up_votes BIGINT, delivery STRING"
        self.users = UpsertTable(spark, f"{path}/users", self._COLUMNS, ["user_id"])
        self.log = AppendTable(spark, f"{path}/log", log_schema)
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def load(self, users: DataFrame) -> None:
        """Initialize the store from a typed DataFrame that may contain duplicate or incomplete rows."""
        self.users.deliver(INITIAL_LOAD, deduplicate_users(users).drop("records"))

    def merge(self, lines: DataFrame, label: str) -> DataFrame:
        """Upsert a dump and return every user's new and old values with the merge ``action``.

        The action is inserted, updated, unchanged or absent. Absent users are missing from the dump but are retained.
        """
        parsed = dumps.parse_rows(lines, REQUIRED_USER_SCHEMA)
        self.quarantine.deliver(label, rejected(parsed))
        existing = self.users.read(before=label).toDF(
            "user_id", "old_name", "old_up_votes"
        )
        action = (
            "CASE WHEN old_name IS NULL THEN 'inserted' WHEN display_name IS NULL THEN 'absent'"
            " WHEN display_name = old_name AND up_votes = old_up_votes THEN 'unchanged' ELSE 'updated' END"
        )
        merged = materialize(
            deduplicate_users(filter_valid_rows(parsed))
            .join(existing, "user_id", "full")
            .selectExpr(
                "user_id",
                f"{action} AS action",
                "coalesce(display_name, old_name) AS display_name",
                "coalesce(up_votes, old_up_votes) AS up_votes",
                "old_name",
                "old_up_votes",
            )
        )
        changes = merged.where("action IN ('inserted', 'updated')")
        self.log.deliver(label, changes.withColumn("delivery", lit(label)))
        self.users.deliver(label, changes.select("user_id", "display_name", "up_votes"))
        return merged


class IndexStore:
    """An inverted index of ``id:text`` lines in which a document's latest version supersedes earlier ones.

    Postings are append-only and tagged with their batch. A versions table, written last, maps each document
    to the batch containing its current version. Its postings from other batches are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        version_schema = (
            "doc_id BIGINT, received_at TIMESTAMP, line_id BIGINT, delivery STRING"
        )
        self.postings = AppendTable(
            spark, f"{path}/postings", "term STRING, doc_id BIGINT, delivery STRING"
        )
        self.versions = UpsertTable(
            spark, f"{path}/versions", version_schema, ["doc_id"]
        )

    def merge(self, lines: DataFrame, label: str) -> None:
        """Upsert the documents in a line table. A line with no tokens removes its document from the index."""
        if label in self.versions.labels():
            return
        parsed = parse_numbered_lines(lines).where("fault IS NULL OR fault = 'no_text'")
        latest = top_k(parsed, ["doc_id"], [desc("received_at"), desc("line_id")], 1)
        existing = self.versions.read().selectExpr(
            "doc_id", "struct(received_at, line_id) AS stored"
        )
        changes = materialize(
            latest.join(existing, "doc_id", "left")
            .where("stored IS NULL OR struct(received_at, line_id) > stored")
            .select(
                "doc_id", "received_at", "line_id", "text", lit(label).alias("delivery")
            )
        )
        new_postings = explode_distinct_terms(changes, "text", ["doc_id", "delivery"])
        self.postings.deliver(
            label, new_postings.sortWithinPartitions("term", "doc_id")
        )
        self.versions.deliver(label, changes.drop("text"))

    def read(self, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
        """Return ``term`` and ``doc_id`` for terms that currently occur in at least ``min_docs`` documents."""
        return indexed_postings(self._live().select("term", "doc_id"), min_docs)

    def compact(self) -> None:
        """Rewrite the postings sorted by term, dropping superseded ones."""
        if set(self.postings.labels()) != set(self.versions.labels()):
            raise RuntimeError("a merge was stopped; run it again before compacting")
        self.postings.compact(self._live().orderBy("term", "doc_id"))

    def _live(self) -> DataFrame:
        return self.postings.read().join(
            self.versions.read(), ["doc_id", "delivery"], "left_semi"
        )


class NgramStore:
    """N-gram counts stored per batch. Batches are numbered from 1 in merge order."""

    def __init__(
        self, spark: SparkSession, path: str, min_count: int = MIN_OCCURRENCES
    ) -> None:
        self.counts = AppendTable(
            spark, path, "ngram STRING, occurrences BIGINT, delivery INT"
        )
        self.min_count = min_count

    def merge(self, lines: DataFrame, label: str) -> None:
        """Append the n-gram counts for ``lines`` without reading earlier text or counts."""
        batch_number = lit(len(self.counts.labels()) + 1).alias("delivery")
        self.counts.deliver(
            label, count_ngrams(lines).select("ngram", "occurrences", batch_number)
        )

    def totals(self) -> DataFrame:
        """Return each ``ngram`` with its total ``occurrences`` across all batches."""
        return (
            self.counts.read()
            .groupBy("ngram")
            .agg(expr("sum(occurrences) AS occurrences"))
        )

    def frequent(self) -> DataFrame:
        """Return totals of at least ``min_count``; ``frequent_since`` is the batch that reached the threshold."""
        # Prune first: a frequent n-gram must reach min_count / num_batches in at least one batch, and few others do.
        counts = self.counts.read()
        num_batches = max(1, len(self.counts.labels()))
        candidates = (
            counts.where(f"occurrences >= {math.ceil(self.min_count / num_batches)}")
            .select("ngram")
            .distinct()
        )
        summaries = self._summarize(lookup(counts, candidates, "ngram", "left_semi"))
        return summaries.where("frequent_since IS NOT NULL").drop("latest")

    def compact(self) -> None:
        """Compact all batches into one row per n-gram, with batch numbers that preserve the result of ``frequent``."""
        summaries = self._summarize(self.counts.read())
        self.counts.compact(
            summaries.selectExpr(
                "ngram", "occurrences", "coalesce(frequent_since, latest) AS delivery"
            )
        )

    def _summarize(self, counts: DataFrame) -> DataFrame:
        running_total = F.sum("occurrences").over(
            Window.partitionBy("ngram").orderBy("delivery")
        )
        return (
            counts.withColumn("so_far", running_total)
            .groupBy("ngram")
            .agg(
                expr("sum(occurrences) AS occurrences"),
                expr(
                    f"min(delivery) FILTER (WHERE so_far >= {self.min_count}) AS frequent_since"
                ),
                expr("max(delivery) AS latest"),
            )
        )


class OwnerStatisticsStore:
    """Per-owner title statistics, including exact medians.

    A median cannot be updated from its previous value, so the store also maintains a narrow ledger of
    processed posts. The ledger also prevents double counting.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "user_id BIGINT, posts BIGINT, title_mean DOUBLE, title_median DOUBLE, title_min DOUBLE,"
            " title_max DOUBLE, action STRING, delivery STRING"
        )
        self.ledger = AppendTable(
            spark, f"{path}/ledger", "post_id BIGINT, user_id BIGINT, title_len DOUBLE"
        )
        self.statistics = UpsertTable(spark, f"{path}/statistics", schema, ["user_id"])

    def merge(self, posts: DataFrame, label: str) -> DataFrame:
        """Refresh owners with new posts and return all owners with their ``action``: inserted, updated or kept."""
        if label not in self.statistics.labels():
            title_len = expr(
                f"coalesce(double(length(title)), {MISSING_VALUE}D) AS title_len"
            )
            incoming = distinct_posts(
                require_fields(posts, ["owner_user_id"]), title_len
            )
            self.ledger.deliver(
                label,
                incoming.join(self.ledger.read(before=label), "post_id", "left_anti"),
            )

            affected_owners = self.ledger.delivery(label).select("user_id").distinct()
            histogram = (
                self.ledger.read()
                .groupBy("user_id", "title_len")
                .count()
                .join(affected_owners, "user_id", "left_semi")
            )
            existing_owners = self.statistics.read().selectExpr(
                "user_id", "'updated' AS action"
            )
            refreshed = (
                distribution_by_key(histogram, ["user_id"], "title_len", weight="count")
                .join(existing_owners, "user_id", "left")
                .selectExpr(
                    "user_id",
                    "records AS posts",
                    *TITLE_STATISTICS,
                    "coalesce(action, 'inserted') AS action",
                )
            )
            self.statistics.deliver(label, refreshed.withColumn("delivery", lit(label)))
        return _with_merge_action(self.statistics.read(), label)


def _with_merge_action(df: DataFrame, label: str) -> DataFrame:
    """Return each row with its merge action for batch ``label``; rows written by other batches are marked ``kept``."""
    action = when(col("delivery") == label, col("action")).otherwise("kept")
    return df.withColumn("action", action).drop("delivery")
