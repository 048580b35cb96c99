"""Streaming jobs over line tables of titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import DataStreamWriter

from tallygram.functions.dates import utc_date
from tallygram.functions.text import tokens
from tallygram.operators.index import MIN_DOCUMENTS
from tallygram.operators.ngrams import count_ngrams
from tallygram.operators.search import match_searches, prepare_searches
from tallygram.operators.terms import explode_distinct_terms
from tallygram.sinks.deliveries import AppendTable, SumTable, UpsertTable
from tallygram.sources.lines import extract_numbered_texts, parse_numbered_lines
from tallygram.streaming.base import (
    StreamJob,
    foreach_batch_writer,
    deduplicate_stream,
    table_stream_writer,
)
from tallygram.streaming.keyed import emit_frequent_postings


class DocumentFrequencyStream(StreamJob):
    """Maintains each term's ``doc_freq``, ``first_seen`` and ``last_seen``. Each batch upserts only affected terms."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "term STRING, doc_freq BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"
        )
        self.frequencies = UpsertTable(spark, f"{folder}/frequencies", schema, ["term"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        frequencies = (
            explode_distinct_terms(stream, keep=["received_at"])
            .groupBy("term")
            .agg(
                expr("count(1) AS doc_freq"),
                expr("min(received_at) AS first_seen"),
                expr("max(received_at) AS last_seen"),
            )
        )
        return {"frequencies": table_stream_writer(frequencies, self.frequencies)}

    def result(self) -> DataFrame:
        return self.frequencies.read()


class SearchAlertStream(StreamJob):
    """Appends an alert when a numbered title matches a saved search, exactly once per (``query_id``, ``doc_id``)."""

    def __init__(self, spark: SparkSession, folder: str, searches: DataFrame) -> None:
        super().__init__(spark, folder)
        self.searches = prepare_searches(searches)
        self.alerts = AppendTable(
            spark, f"{folder}/alerts", "query_id BIGINT, doc_id BIGINT"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        titles = extract_numbered_texts(stream, full_text=True).select(
            "doc_id", tokens("text").alias("terms")
        )
        alerts = deduplicate_stream(match_searches(titles, "doc_id", self.searches))
        return {
            "alerts": table_stream_writer(alerts, self.alerts),
            "quarantine": self._set_aside(parse_numbered_lines(stream)),
        }

    def result(self) -> DataFrame:
        return self.alerts.read()


class InvertedIndexStream(StreamJob):
    """Appends a term's postings to the index once it has ``min_docs`` of them, and later postings as they arrive.

    Deduplication state is keyed by posting rather than by term, so frequent terms are distributed across all tasks.
    Per-term state holds only the buffered postings, always fewer than ``min_docs``. Batches never read the index.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_docs: int = MIN_DOCUMENTS
    ) -> None:
        super().__init__(spark, folder)
        self.min_docs = min_docs
        self.index = AppendTable(spark, f"{folder}/index", "term STRING, doc_id BIGINT")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        new_postings = deduplicate_stream(
            explode_distinct_terms(extract_numbered_texts(stream), "text", ["doc_id"])
        )
        index_writer = table_stream_writer(
            emit_frequent_postings(new_postings, self.min_docs), self.index
        )
        return {
            "index": index_writer,
            "quarantine": self._set_aside(parse_numbered_lines(stream)),
        }

    def result(self) -> DataFrame:
        return self.index.read()


class WindowedNgramStream(StreamJob):
    """Counts n-grams in sliding windows of ``window_days`` that start every ``slide_days`` from 1970-01-01 UTC.

    Late data can update any window, so counts are never finalized. There are too many to keep in streaming
    state, so they are stored in a table to which each batch appends partial counts without reading existing ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_days: int = 28,
        slide_days: int = 14,
        min_count: int = 4,
    ) -> None:
        super().__init__(spark, folder)
        self.window = window("received_at", f"{window_days} days", f"{slide_days} days")
        self.min_count = min_count
        schema = "window_start DATE, ngram STRING, occurrences BIGINT"
        self.counts = SumTable(
            spark, f"{folder}/counts", schema, ["window_start", "ngram"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        windowed = stream.select(
            "line", utc_date(self.window.start).alias("window_start")
        )
        return {"counts": foreach_batch_writer(windowed, self._add)}

    def _add(self, label: str, lines: DataFrame) -> None:
        self.counts.deliver(label, count_ngrams(lines, by=["window_start"]).drop("n"))

    def result(self) -> DataFrame:
        return self.counts.read().where(f"occurrences >= {self.min_count}")
