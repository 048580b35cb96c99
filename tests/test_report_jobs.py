"""End-to-end tests for report jobs, from text input to exact output lines. Names and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
import re
from pathlib import Path

import pytest

from tallygram import cli
from tallygram.jobs import reports
from tallygram.jobs.runner import count_report_lines, run_jobs
from tallygram.plans.reports import ensure_text_files, word_search
from tallygram.sources.faults import MalformedInputError
from tallygram.sources.tables import LINE_SCHEMA
from tests.builders import (
    make_df,
    make_line_rows,
    read_report_lines,
    collect_sorted,
    write_text_file,
    write_tables,
    make_xml_row,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the input lines to files, runs a job on them and returns its report lines."""

    def run_job(job, *inputs, **settings):
        paths = [
            write_text_file(tmp_path / f"input{index}", lines)
            for index, lines in enumerate(inputs)
        ]
        output = tmp_path / f"report{len(list(tmp_path.iterdir()))}-"
        return read_report_lines(job(*paths, **settings).run(spark, str(output)).path)

    return run_job


def test_document_frequency_counts_lines_and_sorts_terms_in_byte_order(run):
    lines = ["Red red RED.", "red fox", "", "😀 ～ é"]
    assert run(reports.DocumentFrequency, lines) == [
        "fox\t1",
        "red\t2",
        "é\t1",
        "～\t1",
        "😀\t1",
    ]
    assert "red\t4" in run(reports.DocumentFrequency, lines, per_record=False)


def test_word_search_matches_whole_words_before_second_colon(run):
    lines = [
        "9: THE end",
        "2: the, end",
        "3: other",
        "4: Intro: the end",
        "05: the the",
        "9: THE end",
    ]
    assert run(reports.WordSearch, lines) == ["9", "5", "9"]
    assert run(reports.WordSearch, lines, full_text=True, tokenized=True) == [
        "9",
        "2",
        "4",
        "5",
        "9",
    ]
    assert run(reports.WordSearch, lines, word="OTHER") == ["3"]


def test_word_search_preserves_line_order_across_input_splits(spark, tmp_path):
    ids = [str(i * 37 % 1000) for i in range(1000)]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    source = write_text_file(
        tmp_path / "titles", (f"{doc_id}: the title" for doc_id in ids)
    )
    assert (
        read_report_lines(
            reports.WordSearch(source).run(session, str(tmp_path / "out")).path
        )
        == ids
    )


def test_inverted_index_lists_ids_in_numeric_order(run):
    lines = ["10: x y", "2: x x y", "3300000000: X y", "-4: x", "02: y"]
    assert run(reports.InvertedIndex, lines) == ["x\t-4,2,10,3300000000"]
    assert run(reports.InvertedIndex, lines, min_docs=3)[1] == "y\t2,10,3300000000"


def test_name_blocking_lists_blocks_containing_probe_name(run):
    lines = [
        "Ana Costa, Rui Costa",
        "Abe Cosby",
        "Eva Li",
        "Ana Costa",
        "X Costa,Y Costa,Z Costa",
    ]
    blocks = [
        "s1_Costa\tAna Costa",
        "s1_Costa\tRui Costa",
        "s2_ACos\tAbe Cosby",
        "s2_ACos\tAna Costa",
    ]
    assert run(reports.NameBlocking, lines, probe="Ana Costa") == blocks
    assert run(reports.NameBlocking, lines, probe="Eva Li") == ["s1_Li\tEva Li"]
    assert run(reports.NameBlocking, lines, probe="Axel Costa") == []
    assert len(run(reports.NameBlocking, lines, probe=None)) == 7


POSTS = [
    make_xml_row(OwnerUserId=5, Score=1, ViewCount=9, Body="a/"),
    make_xml_row(OwnerUserId=5, Score=3, ViewCount=4, Body="abc", Title="ten &amp;c"),
    *(make_xml_row(OwnerUserId=owner_id) for owner_id in (-100, -99, 43, 99, 100)),
]


def test_post_statistics_fill_missing_values_with_one_half(run):
    lines = run(reports.UserPostStats, POSTS)
    assert [line.split(":")[0] for line in lines[::6]] == ["-99", "43", "5", "99"]
    assert lines[12:18] == [
        "5:countPosting\t2.0",
        "5:average\t5.25",
        "5:median\t5.25",
        "5:minimal\t0.5",
        "5:maximal\t10.0",
        "5:corScoreViewCount\t1.0",
    ]


def test_post_statistics_can_skip_missing_values_and_correlate_with_view_count(run):
    lines = run(
        reports.UserPostStats, POSTS, id_range=(5, 43), fill=None, against="view_count"
    )
    assert [line.split("\t")[1] for line in lines[:6]] == ["1.0", "", "", "", "", "0.0"]
    assert [line.split("\t")[1] for line in lines[6:]] == [
        "2.0",
        "10.0",
        "10.0",
        "10.0",
        "10.0",
        "-1.0",
    ]


def test_user_activity_keeps_owners_without_matching_user(run):
    scores_by_owner = {19: [1], 20: [1, 2, None], 40: [1] + [0] * 7, 41: [1]}
    posts = [
        make_xml_row(OwnerUserId=owner_id, Score=score)
        for owner_id, scores in scores_by_owner.items()
        for score in scores
    ]
    users = [
        make_xml_row(Id=20, DisplayName="No Votes", UpVotes=""),
        make_xml_row(Id=21, DisplayName="No Posts", UpVotes=1),
        make_xml_row(Id=40, DisplayName="Bo &amp; Co", UpVotes=2),
        make_xml_row(Id="040", DisplayName="Al", UpVotes=9),
    ]
    assert run(reports.UserActivity, posts, users) == [
        "id: 20\t Posts: 2 AVGScore:1.50  ",
        "id: 40\tName:Bo &amp; Co Posts: 8 AVGScore:0.13  UpVotes:2",
    ]
    assert len(run(reports.UserActivity, posts, users, id_range=None)) == 4


def test_frequent_ngrams_require_more_than_1000_occurrences(run):
    long_word = "w" * 33
    lines = ["a"] * 1000 + ["😀"] * 1001 + [long_word] * 1002
    assert run(reports.FrequentNgrams, lines) == [
        f"# {long_word}\t1002",
        "# 😀".ljust(30) + "\t1001",
    ]


def test_ngrams_include_start_marker_unless_disabled(run):
    def get_ngrams(**settings):
        lines = run(reports.FrequentNgrams, ["a b. c", ""], min_count=1, **settings)
        return [line.split("\t")[0].strip() for line in lines]

    assert get_ngrams() == ["# a", "# a b", "# a b c", "a b", "a b c", "b c"]
    assert get_ngrams(start=None, sizes=[1, 3]) == ["a", "a b c", "b", "c"]


@pytest.mark.parametrize(
    "job, bad_line",
    [
        (reports.InvertedIndex, "no colon"),
        (reports.UserPostStats, make_xml_row(OwnerUserId=500, Score="n/a")),
    ],
)
def test_malformed_line_raises_in_strict_mode_and_is_quarantined_otherwise(
    spark, tmp_path, job, bad_line
):
    source = write_text_file(tmp_path / "input", [bad_line])
    with pytest.raises(MalformedInputError):
        job(source, strict=True).run(spark, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out*"))
    report = job(source).run(spark, str(tmp_path / "out"))
    assert collect_sorted(
        spark.read.parquet(f"{report.path}/{reports.REJECTED_DIR}").drop("reason")
    ) == [("input", bad_line)]


def modification_times(root):
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*")}


def test_failed_run_resumes_without_rewriting_completed_reports(
    spark, tmp_path, monkeypatch
):
    source = write_text_file(tmp_path / "input", ["1: the end", "2: the start"])
    root = tmp_path / "reports"
    settings = {
        name: {"source": source}
        for name in ("document_frequency", "word_search", "inverted_index")
    }
    settings["inverted_index"]["min_docs"] = 2

    def fail_after_partial_write(self, df, path):
        Path(path).mkdir(parents=True)
        Path(path, "part-00000").write_text("half a li")
        raise OSError("disk lost")

    with monkeypatch.context() as patch, pytest.raises(
        ExceptionGroup, match="inverted_index"
    ):
        patch.setattr(reports.InvertedIndex, "write", fail_after_partial_write)
        run_jobs(spark, settings, str(root))
    mtimes_after_failure = modification_times(root)

    published = run_jobs(spark, settings, str(root))
    mtimes_after_resume = modification_times(root)
    assert mtimes_after_failure.items() <= mtimes_after_resume.items()
    counts = dict(count_report_lines(spark, published).collect())
    assert counts == {"document_frequency": 5, "inverted_index": 1, "word_search": 2}
    report_names = " ".join(sorted(path.name for path in root.glob("[a-z]*")))
    assert re.fullmatch(
        r"document_frequency inverted_index\d{8}_\d{6} word_search\d{8}_\d{6}",
        report_names,
    )

    assert run_jobs(spark, settings, str(root)) == published
    assert modification_times(root) == mtimes_after_resume


def test_job_reruns_when_settings_change(spark, tmp_path):
    source = write_text_file(tmp_path / "posts", POSTS)
    run_jobs(spark, {"user_post_stats": {"source": source}}, str(tmp_path))
    published = run_jobs(
        spark,
        {"user_post_stats": {"source": source, "id_range": (5, 5)}},
        str(tmp_path),
    )
    assert len(read_report_lines(published["user_post_stats"])) == 6


def test_unknown_job_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="word_count"):
        run_jobs(spark, {"word_count": {}}, str(tmp_path))


def test_cli_runs_job_with_options(spark, tmp_path, capsys):
    source = write_text_file(tmp_path / "input", ["a b", "a b"])
    cli.main(
        [
            "frequent_ngrams",
            source,
            str(tmp_path / "out"),
            "--sizes",
            "[3]",
            "--min-count",
            "2",
            "--mode",
            "fail",
        ]
    )
    assert read_report_lines(capsys.readouterr().out.strip()) == [
        "# a b".ljust(30) + "\t2"
    ]


def test_cli_runs_jobs_from_settings_file(spark, tmp_path):
    settings = {
        "document_frequency": {"source": write_text_file(tmp_path / "input", ["a"])}
    }
    cli.main(
        [
            "run",
            write_text_file(tmp_path / "jobs.json", [json.dumps(settings)]),
            str(tmp_path),
        ]
    )
    assert read_report_lines(tmp_path / "document_frequency") == ["a\t1"]


def test_cli_archives_and_queries_files(spark, tmp_path, capsys):
    cli.main(
        [
            "archive",
            write_text_file(tmp_path / "input", ["B, b", "a"]),
            str(tmp_path / "abstract_lines.parquet"),
        ]
    )
    cli.main(["query", "tokenize_corpus", str(tmp_path), str(tmp_path / "result")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        (1, "b b", 2, 1),
        (2, "a", 1, 1),
    ]
    cli.main(["list"])
    assert "tokenize_corpus" in capsys.readouterr().out


def test_word_search_on_archived_lines_preserves_order_within_each_file(
    at_scale, tmp_path
):
    rng = random.Random(1)
    lines = make_line_rows(
        f"{line_id}: the {rng.randbytes(12).hex()}" for line_id in range(1, 60_001)
    )
    rng.shuffle(lines)
    tables_dir = write_tables(tmp_path, numbered_titles=lines)
    assert (tmp_path / "numbered_titles.parquet").stat().st_size > 1 << 20
    word_search(at_scale, tables_dir, str(tmp_path / "report-"))
    (report,) = tmp_path.glob("report-*")
    assert read_report_lines(report) == [
        str(row[0]) for row in sorted(lines, key=lambda row: (row[1], row[0]))
    ]


@pytest.mark.parametrize("interleaved", [False, True])
def test_ordered_restore_shuffles_only_when_part_files_are_interleaved(
    spark, tmp_path, interleaved
):
    lines = sorted(
        make_line_rows(f"{line_id}: the" for line_id in range(1, 301)),
        key=lambda row: (row[1], row[0]),
    )
    parts = (
        [lines[start::3] for start in range(3)]
        if interleaved
        else [lines[:20], lines[20:250], lines[250:]]
    )
    for part in parts:
        make_df(spark, part[::-1], LINE_SCHEMA).coalesce(1).write.parquet(
            f"{tmp_path}/numbered_titles.parquet", "append"
        )
    ensure_text_files(
        spark,
        str(tmp_path),
        "numbered_titles",
        str(tmp_path / "restored"),
        ordered=True,
    )
    assert len(list(tmp_path.glob("restored/piece=*"))) == (0 if interleaved else 3)
    word_search(spark, str(tmp_path), str(tmp_path / "report-"))
    assert read_report_lines(*tmp_path.glob("report-*")) == [
        str(row[0]) for row in lines
    ]
