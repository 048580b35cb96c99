"""Tests that streaming results are unaffected by arrival order or a restart after a mid-batch failure."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallygram.plans import steps, streams
from tallygram.plans.catalogue import discover_queries
from tallygram.sinks.deliveries import AppendTable
from tallygram.sources.tables import SCHEMAS, read_table
from tallygram.streaming.base import read_parquet_stream
from tallygram.streaming.forum import DailyPostStream, UserActivityStream
from tallygram.streaming.names import NameBlockStream
from tallygram.streaming.replay import BATCH_BYTES_SETTING
from tallygram.streaming.text import (
    DocumentFrequencyStream,
    InvertedIndexStream,
    SearchAlertStream,
    WindowedNgramStream,
)
from tests.builders import make_lines_df, read_table_rows
from tests.compare import assert_matches_reference, assert_matches_sql

MALFORMED_TITLES = {"no_colon": 2, "bad_id": 9, "no_text": 2}


@pytest.fixture
def feed(spark, odd_dir, tmp_path, stop_once):
    """Return a helper that streams a table to a job as three files of randomly ordered rows.

    Duplicates and record versions therefore arrive out of order and in different micro-batches. If ``stop_after``
    names a table, the second batch fails after writing to that table but before Spark commits the batch.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream(job_cls, table_name, *static_tables, stop_after=None):
        def make_job():
            return job_cls(
                session,
                str(tmp_path / "job"),
                *(read_table(session, odd_dir, name) for name in static_tables),
            )

        rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
        stream_df = read_parquet_stream(
            session, str(input_dir), SCHEMAS[table_name], bytes_per_batch=1
        )
        pq.write_table(rows.take(shuffled_indices[:10]), input_dir / "first.parquet")
        make_job().catch_up(stream_df)
        pq.write_table(rows.take(shuffled_indices[10::2]), input_dir / "second.parquet")
        pq.write_table(rows.take(shuffled_indices[11::2]), input_dir / "third.parquet")
        if stop_after:
            failing_job = make_job()
            stop_once(getattr(failing_job, stop_after), after_storing=True)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                failing_job.catch_up(stream_df)
        resumed_job = make_job()
        resumed_job.catch_up(stream_df)
        return resumed_job

    return run_stream


def forbid_table_scans():
    return patch.object(
        AppendTable, "_scan", side_effect=AssertionError("a batch has read its history")
    )


def test_document_frequencies(feed, odd_dir):
    job = feed(DocumentFrequencyStream, "title_lines", stop_after="frequencies")
    assert_matches_sql(job.result(), streams.STREAM_DOCUMENT_FREQUENCY_SQL, odd_dir)
    assert job.frequencies.labels() == ["batch-0", "batch-1", "batch-2"]


def test_search_alerts(feed, odd_dir):
    job = feed(
        SearchAlertStream, "numbered_titles", "search_queries", stop_after="alerts"
    )
    assert_matches_sql(job.result(), streams.STREAM_SEARCH_ALERTS_SQL, odd_dir)
    assert Counter(row.reason for row in job.quarantine().collect()) == MALFORMED_TITLES


def test_inverted_index(feed, odd_dir):
    with forbid_table_scans():
        job = feed(InvertedIndexStream, "numbered_titles", stop_after="index")
    assert_matches_sql(job.result(), streams.STREAM_INVERTED_INDEX_SQL, odd_dir)
    assert Counter(row.reason for row in job.quarantine().collect()) == MALFORMED_TITLES
    first_batch_counts = Counter(
        row.term for row in job.index.delivery("batch-0").collect()
    )
    assert min(first_batch_counts.values()) > 3


def test_postings_are_buffered_across_restarts_and_emitted_together(spark, tmp_path):
    input_dir, published = str(tmp_path / "inbox"), []
    for doc_ids in ([1, 2**59 + 1, 1], [1, 3, 4], [4, 5]):
        make_lines_df(spark, [f"{doc_id}: rare" for doc_id in doc_ids]).write.parquet(
            input_dir, mode="append"
        )
        job = InvertedIndexStream(spark, str(tmp_path / "job"))
        job.catch_up(read_parquet_stream(spark, input_dir, SCHEMAS["numbered_titles"]))
        published.append(
            sorted(
                row.doc_id
                for row in job.index.delivery(job.index.labels()[-1]).collect()
            )
        )
    assert published == [[], [1, 3, 4, 2**59 + 1], [5]]


def test_windowed_ngrams(feed, odd_dir):
    job = feed(WindowedNgramStream, "title_lines", stop_after="counts")
    assert_matches_sql(job.result(), streams.STREAM_WINDOWED_NGRAMS_SQL, odd_dir)


@pytest.mark.parametrize("stop_after", ["members", "tallies"])
def test_name_blocks(feed, odd_dir, stop_after):
    job = feed(NameBlockStream, "name_lines", stop_after=stop_after)
    assert_matches_sql(job.result(), streams.STREAM_NAME_BLOCKS_SQL, odd_dir)
    assert_matches_sql(job.members.read(), steps.DISTINCT_BLOCK_MEMBERS_SQL, odd_dir)


def test_user_activity(feed, odd_dir):
    with forbid_table_scans():
        job = feed(
            UserActivityStream, "post_dump", "forum_users", stop_after="activity"
        )
    assert_matches_sql(job.result(), streams.STREAM_USER_ACTIVITY_SQL, odd_dir)
    assert {row.reason for row in job.quarantine().collect()} == {
        "cut_short",
        "bad_number:Id",
        "missing:Id",
    }


def test_daily_post_statistics(feed, odd_dir):
    job = feed(DailyPostStream, "forum_posts", stop_after="days")
    assert_matches_sql(job.result(), streams.STREAM_DAILY_POST_STATS_SQL, odd_dir)
    posts = read_table_rows(odd_dir, "forum_posts")
    late_post_ids = {
        row["post_id"]
        for row in posts
        if row["loaded_at"] - row["created_at"] > timedelta(hours=24)
    }
    assert sorted(row.post_id for row in job.late_posts.read().collect()) == sorted(
        late_post_ids
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name.startswith("stream_")]
)
def test_failed_query_resumes_on_rerun(spark, odd_dir, tmp_path, monkeypatch, name):
    session = spark.newSession()
    original_deliver = AppendTable.deliver
    seen_labels = set()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def fail_once_in_second_batch(table, label, df):
        was_written = original_deliver(table, label, df)
        if label not in seen_labels:
            seen_labels.add(label)
            if label == "batch-1":
                raise OSError("stopped for the test")
        return was_written

    monkeypatch.setattr(AppendTable, "deliver", fail_once_in_second_batch)
    query = discover_queries()[name]
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        query(session, odd_dir, str(tmp_path))
    assert_matches_reference(
        query(session, odd_dir, str(tmp_path)).toArrow(), name, odd_dir
    )
    assert len(seen_labels) >= 3


def test_multi_file_table_is_streamed_in_place_in_size_limited_batches(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    table_dir = tmp_path / "title_lines.parquet"
    job_dir = tmp_path / "job"
    read_table(spark, odd_dir, "title_lines").repartition(5).write.parquet(
        str(table_dir)
    )
    session.conf.set(
        BATCH_BYTES_SETTING,
        str(max(part.stat().st_size for part in table_dir.glob("part-*"))),
    )
    result_df = streams.stream_document_frequency(session, str(tmp_path), str(job_dir))
    assert_matches_sql(result_df, streams.STREAM_DOCUMENT_FREQUENCY_SQL, odd_dir)
    assert (
        len(list(job_dir.glob("frequencies/*-batch-*"))) == 5
        and not (job_dir / "inbox").exists()
    )
