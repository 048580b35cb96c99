"""An inverted index of compressed bitmaps, based on Roaring (Chambi, Lemire, Kaser and Godin, 2016).

Documents are numbered densely and split into chunks of 65,536. A term has one container per chunk it occurs in: a
sorted array of 16-bit offsets if sparse, otherwise a bitmap. No container exceeds 8 KiB, and a stop word costs one bit
per document. A search combines containers chunk by chunk and expands only the matches into rows.

Stored files are immutable. An update appends a segment with new chunks for the new texts and tombstones for the
offsets they supersede in earlier chunks. A single commit log entry commits both.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, collect_set, expr

from tallygram.operators.joins import lookup, filter_by_keys
from tallygram.operators.ordering import number_rows
from tallygram.operators.search import prepare_searches
from tallygram.operators.terms import explode_distinct_terms
from tallygram.sinks.commits import CommitLog
from tallygram.sinks.publish import publishing
from tallygram.sinks.tables import write_table
from tallygram.workspace import materialize, materialize_with_stats

CHUNK_DOCUMENTS = 1 << 16
BITMAP_BYTES = CHUNK_DOCUMENTS // 8

_SEARCH_BATCH_SIZE = _CONTAINERS_AT_ONCE = 64

_TABLE_SCHEMAS = {
    "containers": "term STRING, chunk BIGINT, container BINARY",
    "chunks": "chunk BIGINT, doc_ids ARRAY<BIGINT>",
    "stale": "chunk BIGINT, place INT",
}
_SLOT_COLUMNS = ["chunk", "place"]


class BitmapIndex:
    """A snapshot of the index at a path, with its ``segments`` folders and the ``labels`` of committed updates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._log = CommitLog(spark, f"{path}/_log")
        entries = list(self._log.entries())
        self.labels = {label for entry in entries for label in entry["labels"]}
        self.segments = [
            path,
            *(f"{path}/{entry['segment']}" for entry in entries if "segment" in entry),
        ]

    def search(self, searches: DataFrame) -> DataFrame:
        """Find documents that contain every term of ``query_text`` and no term of ``exclude_text``.

        Returns ``query_id`` and ``doc_id``. A query without terms matches nothing. Only the containers of the
        queried terms are read.
        """
        terms_expr = "inline(transform(concat(wanted, unwanted), (term, at) -> (term, at < size(wanted)))) (term, wanted)"
        prepared = prepare_searches(searches).rows.withColumn(
            "wanted", array_distinct("wanted")
        )
        terms = materialize_with_stats(
            prepared.selectExpr("query_id", "size(wanted) AS needed", terms_expr)
        )
        hits = (
            lookup(
                filter_by_keys(self._read("containers"), terms, ["term"]), terms, "term"
            )
            .groupBy("query_id", "chunk", "needed")
            .agg(
                expr("collect_list(container) FILTER (WHERE wanted) AS all_of"),
                expr("collect_list(container) FILTER (WHERE NOT wanted) AS none_of"),
            )
            .where("size(all_of) = needed")
            .mapInArrow(
                _combine_batches, "query_id BIGINT, chunk BIGINT, places ARRAY<INT>"
            )
        )
        matched_chunks = hits.where("size(places) > 0").join(
            self._chunks().hint("merge"), "chunk"
        )
        doc_ids_expr = "transform(array_except(places, stale), place -> doc_ids[place])"
        return matched_chunks.selectExpr(
            "query_id", f"explode({doc_ids_expr}) AS doc_id"
        )

    def update(self, label: str, texts: DataFrame) -> BitmapIndex:
        """Upsert ``texts`` by ``doc_id`` and return the updated index. A null ``text`` deletes the document.

        Only the ids are read from the stored index. An interrupted update has no effect, and one whose ``label`` is
        already committed is skipped. Raises ``StaleCommitError`` if the index was updated after it was opened.
        """
        if label in self.labels:
            return self
        segment = f"segment-{uuid.uuid4().hex}"
        folder = f"{self.path}/{segment}"
        ids = _index_texts(texts, folder, first_chunk=len(self.segments) << 32)
        tombstones = lookup(
            self._documents(), ids, "doc_id", weight="count", sparse=True
        )
        tombstones.select(*_SLOT_COLUMNS).write.parquet(f"{folder}/stale")
        self._log.append({"labels": [label], "segment": segment})
        return BitmapIndex(self.spark, self.path)

    def compact(self, path: str) -> BitmapIndex:
        """Publish a copy with full chunks, no tombstones and the same ``labels``. The source text is not needed."""
        documents = materialize(
            self._documents().selectExpr(
                "doc_id", f"chunk * {CHUNK_DOCUMENTS} + place AS slot"
            )
        )
        numbered = _assign_slots(documents, first_chunk=0)
        postings = (
            self._read("containers")
            .mapInArrow(_decode_batches, "term STRING, chunk BIGINT, places ARRAY<INT>")
            .selectExpr(
                "term",
                f"explode(transform(places, place -> chunk * {CHUNK_DOCUMENTS} + place)) AS slot",
            )
        )
        remapped = lookup(
            postings,
            numbered.selectExpr("slot", *_SLOT_COLUMNS, "1L AS load"),
            "slot",
            weight="load",
        )
        with publishing(self.spark, path) as folder:
            _write_segment(remapped, numbered, folder.draft)
            CommitLog(self.spark, f"{folder.draft}/_log").append(
                {"labels": sorted(self.labels)}
            )
        return BitmapIndex(self.spark, path)

    def _read(self, table: str) -> DataFrame:
        folders = self.segments[1:] if table == "stale" else self.segments
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            *(f"{folder}/{table}" for folder in folders)
        )

    def _chunks(self) -> DataFrame:
        """Return each ``chunk`` with its ``doc_ids`` and its tombstoned (``stale``) offsets."""
        empty_array = F.array().cast("array<int>")
        if len(self.segments) == 1:
            return self._read("chunks").withColumn("stale", empty_array)
        tombstones = (
            self._read("stale")
            .groupBy("chunk")
            .agg(collect_set("place").alias("stale"))
        )
        chunks = self._read("chunks").join(tombstones.hint("merge"), "chunk", "left")
        return chunks.withColumn("stale", coalesce("stale", empty_array))

    def _documents(self) -> DataFrame:
        """Return each live ``doc_id`` with its current ``chunk`` and offset (``place``)."""
        live_expr = "transform(array_except(sequence(0, size(doc_ids) - 1), stale), place -> (place, doc_ids[place]))"
        return self._chunks().selectExpr(
            "chunk", f"inline({live_expr}) AS (place, doc_id)"
        )


def write_bitmap_index(texts: DataFrame, path: str) -> BitmapIndex:
    """Publish an index of ``doc_id`` and ``text``. Rows that share an id form one document; null ids are dropped."""
    with publishing(texts.sparkSession, path) as folder:
        _index_texts(texts, folder.draft, first_chunk=0)
    return BitmapIndex(texts.sparkSession, path)


def search_bitmaps(spark: SparkSession, path: str, searches: DataFrame) -> DataFrame:
    """Run ``BitmapIndex.search`` on the index at ``path``."""
    return BitmapIndex(spark, path).search(searches)


def _index_texts(texts: DataFrame, folder: str, first_chunk: int) -> DataFrame:
    """Write a segment for the documents with non-null text. Return every ``doc_id`` with its row ``count``."""
    texts = texts.selectExpr("bigint(doc_id) AS doc_id", "text").dropna(subset="doc_id")
    ids = materialize(
        texts.groupBy("doc_id").agg(
            expr("count(1) AS count"), expr("count(text) > 0 AS has_text")
        )
    )
    numbered = _assign_slots(ids.where("has_text"), first_chunk)
    with_slots = lookup(
        texts,
        numbered.select("doc_id", "count", *_SLOT_COLUMNS),
        "doc_id",
        weight="count",
    )
    _write_segment(
        explode_distinct_terms(with_slots, "text", _SLOT_COLUMNS), numbered, folder
    )
    return ids


def _assign_slots(documents: DataFrame, first_chunk: int) -> DataFrame:
    chunk = f"{first_chunk} + (position - 1) DIV {CHUNK_DOCUMENTS}"
    offset = f"int((position - 1) % {CHUNK_DOCUMENTS})"
    return number_rows(documents, ["doc_id"]).rows.withColumns(
        {"chunk": expr(chunk), "place": expr(offset)}
    )


def _write_segment(postings: DataFrame, documents: DataFrame, folder: str) -> None:
    posting_lists = postings.groupBy("term", "chunk").agg(
        expr("sort_array(collect_set(place)) AS places")
    )
    containers = materialize(
        posting_lists.mapInArrow(_encode_batches, _TABLE_SCHEMAS["containers"])
    )
    write_table(containers, f"{folder}/containers", ["term", "chunk"])
    chunks = documents.groupBy("chunk").agg(
        expr("sort_array(collect_list(doc_id)) AS doc_ids")
    )
    write_table(chunks, f"{folder}/chunks")


def encode(places: np.ndarray) -> bytes:
    """Encode sorted offsets within a chunk as an array or bitmap container. Its length identifies the type."""
    if 2 * len(places) < BITMAP_BYTES:
        return places.astype("<u2").tobytes()
    return np.packbits(
        np.bincount(places, minlength=CHUNK_DOCUMENTS), bitorder="little"
    ).tobytes()


def decode(container: bytes) -> np.ndarray:
    """Decode a container into its offsets, in ascending order."""
    if len(container) < BITMAP_BYTES:
        return np.frombuffer(container, "<u2").astype(np.int32)
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(container, np.uint8), bitorder="little")
    ).astype(np.int32)


def combine(all_of: Sequence[bytes], none_of: Sequence[bytes]) -> np.ndarray:
    """Return the offsets present in every ``all_of`` container and in no ``none_of`` container.

    Bitmaps are combined bytewise. If ``all_of`` has an array container, only its offsets are tested against the rest.
    """
    bitmap = np.full(BITMAP_BYTES, 0xFF, np.uint8)
    arrays = []
    for containers, include in ((sorted(all_of, key=len), True), (none_of, False)):
        for container in containers:
            if len(container) < BITMAP_BYTES:
                arrays.append((np.frombuffer(container, "<u2"), include))
            else:
                bitmap &= (
                    np.frombuffer(container, np.uint8)
                    if include
                    else ~np.frombuffer(container, np.uint8)
                )
    if arrays and arrays[0][1]:
        offsets, _ = arrays.pop(0)
        offsets = offsets[bitmap[offsets >> 3] >> (offsets & 7) & 1 == 1]
    else:
        offsets = np.flatnonzero(np.unpackbits(bitmap, bitorder="little"))
    for array, include in arrays:
        offsets = offsets[np.isin(offsets, array) == include]
    return offsets.astype(np.int32)


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = np.split(
            batch["places"].flatten().to_numpy(),
            np.cumsum(batch["places"].value_lengths()),
        )[:-1]
        yield batch.drop_columns("places").append_column(
            "container", pa.array(map(encode, offsets), pa.binary())
        )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CONTAINERS_AT_ONCE):
            sub_batch = batch.slice(start, _CONTAINERS_AT_ONCE)
            offsets = list(map(decode, sub_batch["container"].to_pylist()))
            yield sub_batch.drop_columns("container").append_column(
                "places", pa.array(offsets, pa.list_(pa.int32()))
            )


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SEARCH_BATCH_SIZE):
            sub_batch = batch.slice(start, _SEARCH_BATCH_SIZE)
            offsets = list(
                map(
                    combine,
                    sub_batch["all_of"].to_pylist(),
                    sub_batch["none_of"].to_pylist(),
                )
            )
            yield sub_batch.select(["query_id", "chunk"]).append_column(
                "places", pa.array(offsets, pa.list_(pa.int32()))
            )
