"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tallygram.llm.edit_distance import within_edits
from tests.builders import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    reference_connected_components,
    random_prose,
    random_sentence,
    with_conflicting_columns,
)


def test_pipeline_applies_every_stage_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    clean_texts = [random_prose(rng) for _ in range(40)]
    notice = "All the rights in this text are reserved to its authors."
    rows = [(n, text, "abc"[n % 3]) for n, text in enumerate(clean_texts)]
    rows += [
        (40, f"{random_prose(rng)}\n{notice}"),
        (41, f"{random_prose(rng)}\n{notice.replace('authors', 'author')}"),
    ]
    rows += [
        (42, clean_texts[0]),
        (43, clean_texts[1].replace("\n", " ").lower()),
        (2, clean_texts[2], "c"),
        (None, random_prose(rng), None),
    ]
    # Synthetic low-quality documents.
    rows += [
        (50, None),
        (51, ""),
        (52, "spam " * 50_000),
        (53, random_prose(rng).upper().replace(" ", "$$$ ")),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = tmp_path / "stages"

    def failing_stage(*_):
        raise OSError("stopped for the test")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(OSError, match="stopped for the test"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, failing_stage) for name, _ in stages[:2]] + stages[2:],
    )
    pieces = corpus_pipeline.run(
        spark, str(tmp_path), str(output_dir), sequences=True
    ).collect()

    filtered_df, line_deduped_df, doc_deduped_df, mixed_df = (
        spark.read.parquet(str(output_dir / name)) for name, _ in stages[:4]
    )
    assert all(
        df.columns == corpus_pipeline.COLUMNS
        for df in (filtered_df, line_deduped_df, doc_deduped_df, mixed_df)
    )
    id_counts = [
        Counter(row.doc_id for row in df.collect())
        for df in (filtered_df, line_deduped_df, doc_deduped_df, mixed_df)
    ]
    assert id_counts[0] == Counter([*range(44), 2, None])
    assert id_counts[1] == id_counts[0] - Counter([42])
    assert collect_sorted(
        line_deduped_df.where("text LIKE '%rights%' OR n_chars <> length(text)").select(
            "doc_id"
        )
    ) == [(40,)]
    assert id_counts[2] == Counter([*range(42), None])
    assert (
        id_counts[3].keys() < id_counts[2].keys()
        and 1 < max(id_counts[3].values()) <= 3
    )
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == id_counts[3]

    sequences = {
        row.sequence_id: row
        for row in spark.read.parquet(str(output_dir / "sequences")).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            zlib.crc32(sequence.ids[4 * piece.offset :][: 4 * piece.length])
            == piece.ids_crc32
        )
        assert not any(struct.unpack("<2048I", sequence.ids)[sum(sequence.lengths) :])

    with monkeypatch.context() as patch, pytest.raises(
        FileExistsError, match="source_mixing"
    ):
        patch.setitem(
            corpus_pipeline.SETTINGS,
            "source_mixing",
            (corpus_pipeline.MixSettings(weights=[1]),),
        )
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    make_documents_df(spark, [(99, "more")]).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )
    with pytest.raises(FileExistsError, match="quality_rules"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    text = random_prose(random.Random(2), 500)
    edge_case_df = make_documents_df(
        spark, [(None, None, None), (1, "", ""), (2, text), (2, text)]
    ).replace("en", None, ["lang"])
    result_df = stage(spark, with_conflicting_columns(edge_case_df), "")
    empty_result_df = stage(spark, make_documents_df(spark, []), "")
    assert (
        not result_df.where("doc_id = 2").isEmpty()
        and empty_result_df.isEmpty()
        and empty_result_df.dtypes == result_df.dtypes
    )
    assert name == "packing" or result_df.dtypes == edge_case_df.dtypes


def test_line_variants_sharing_many_buckets_deduplicate_to_one_per_cluster(spark):
    rng = random.Random(2)
    words = random_sentence(rng, 60).split()
    lines = [
        " ".join(rng.randbytes(3).hex() if rng.random() < 0.04 else w for w in words)
        for _ in range(120)
    ]
    clusters = reference_connected_components(
        set(lines), lambda a, b: within_edits(a, b, max(len(a), len(b)) // 20)
    )
    expected_ids = sorted({min(map(lines.index, clusters[line])) for line in lines})
    deduped_df = corpus_pipeline.deduplicate_lines(
        spark, make_documents_df(spark, enumerate(lines)), ""
    )
    assert 1 < len(expected_ids) < len(set(lines)) and collect_sorted(
        deduped_df.select("doc_id")
    ) == list(zip(expected_ids))
