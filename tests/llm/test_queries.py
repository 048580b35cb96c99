"""Tests that every query handles invalid UTF-8 text, using synthetic malformed bytes."""

from __future__ import annotations

import pytest

from tallygram.llm import queries


@pytest.fixture(scope="module")
def broken_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("broken")
    text_expr = (
        "'a line that is long enough to be joined ' || string(unhex('ffc3')) || id"
    )
    tables = {
        "documents": ["id AS doc_id", f"{text_expr} AS text"],
        "pages": ["id AS page_id", f"{text_expr} AS url", f"{text_expr} AS html"],
        "labels": ["id AS doc_id", "id % 2 AS toxic", "id % 2 AS quality"],
    }
    for name, columns in tables.items():
        spark.range(6, numPartitions=1).selectExpr(*columns).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return str(input_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.page_texts,
        queries.packed_documents,
        queries.document_quality,
        queries.source_mix,
        queries.simhash_groups,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.url_verdicts,
        queries.archived_pages,
    ],
)
def test_query_preserves_row_count_with_invalid_utf8(spark, broken_dir, query):
    assert len(query(spark, broken_dir).selectExpr("xxhash64(*)").collect()) == 6
