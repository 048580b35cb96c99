"""Tests comparing the suffix array to a naive sort of all suffixes, and phrase counts to a sliding-window scan."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest

from tallygram.operators import suffixes
from tallygram.operators.suffix_ngrams import ngram_variety, repeated_ngrams
from tallygram.operators.suffixes import count_phrases, write_suffix_array
from tallygram.plans import corpus
from tests.builders import (
    make_df,
    make_line_rows,
    make_lines_df,
    plain_tokens,
    random_lines,
    collect_sorted,
    track_shuffle_bytes,
    read_table_rows,
    write_tables,
)

COLUMNS = ["line_id", "position", "suffix_rank", "shared"]


def reference_suffix_array(lines):
    tokenized = {
        line_id: [token.encode() for token in plain_tokens(line)]
        for line_id, line in lines
    }
    sorted_suffixes = sorted(
        (words[start:], line_id, start + 1)
        for line_id, words in tokenized.items()
        for start in range(len(words))
    )
    return sorted(
        (
            line_id,
            position,
            rank + 1,
            len(commonprefix([suffix, sorted_suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, line_id, position) in enumerate(sorted_suffixes)
    )


def reference_phrase_counts(lines, phrases):
    tokenized = list(map(plain_tokens, lines))
    return {
        phrase: sum(
            line[start : start + len(words)] == words
            for line in tokenized
            for start in range(len(line))
            if words
        )
        for phrase in set(phrases)
        for words in [plain_tokens(phrase)]
    }


def reference_ngram_counts(lines, n):
    tokenized = map(plain_tokens, lines)
    return Counter(
        " ".join(words[start : start + n])
        for words in tokenized
        for start in range(len(words) - n + 1)
    )


def reference_ngram_diversity(lines):
    max_tokens = max(len(plain_tokens(line)) for line in lines)
    return [
        (n, counts.total(), len(counts))
        for n in range(1, max_tokens + 1)
        for counts in [reference_ngram_counts(lines, n)]
    ]


@pytest.mark.parametrize("session, growth", [("spark", 2), ("at_scale", 16)])
def test_periodic_duplicate_and_near_duplicate_lines(
    request, tmp_path, session, growth
):
    rng = random.Random(1)
    spark = request.getfixturevalue(session)
    passage = " ".join(rng.choices("ab", k=40))
    lines = [
        "a " * 45,
        "a b " * 22,
        "a " * 6,
        "a " * 12,
        "",
        "?",
        "a\x01 a ～ 😀 a",
        *[passage] * 3,
    ]
    lines += [
        f"{rng.choice('abc')} {passage[: 2 * size]} {rng.choice('ac ')}"
        for size in range(0, 40, 3)
    ]
    rng.shuffle(lines)
    suffix_array = write_suffix_array(
        make_lines_df(spark, lines), str(tmp_path / "array"), growth
    )
    assert collect_sorted(
        suffix_array.suffixes.select(COLUMNS)
    ) == reference_suffix_array(enumerate(lines, 1))

    phrases = [
        None,
        "unseen",
        "A",
        *lines,
        *("a " * n for n in (1, 6, 7, 44, 46)),
        *(passage[n:] for n in range(70)),
    ]
    counts_df = count_phrases(
        suffix_array, make_df(spark, zip(phrases), "phrase STRING")
    )
    assert sorted(map(tuple, counts_df.collect()), key=repr) == sorted(
        reference_phrase_counts(lines, phrases).items(), key=repr
    )

    for sizes, min_count in (range(1, 47), 2), ([40, 7, 7], 4):
        ngram_counts = [
            (n, *item)
            for n in set(sizes)
            for item in reference_ngram_counts(lines, n).items()
        ]
        assert collect_sorted(
            repeated_ngrams(suffix_array, sizes, min_count)
        ) == sorted(row for row in ngram_counts if row[2] >= min_count)
    assert collect_sorted(ngram_variety(suffix_array)) == reference_ngram_diversity(
        lines
    )
    with pytest.raises(ValueError, match="two occurrences"):
        repeated_ngrams(suffix_array, [3], min_count=1)


def test_queries_match_reference_on_edge_case_tables(spark, odd_dir, tmp_path):
    abstracts = {
        row["line_id"]: row["line"]
        for row in read_table_rows(odd_dir, "abstract_lines")
    }
    titles = [row["line"] for row in read_table_rows(odd_dir, "title_lines")]
    quotations_df = corpus.title_quotations(spark, odd_dir, str(tmp_path / "array"))
    assert dict(quotations_df.collect()) == reference_phrase_counts(
        abstracts.values(), titles
    )
    suffixes_df = spark.read.parquet(str(tmp_path / "array/suffixes"))
    assert collect_sorted(suffixes_df.select(COLUMNS)) == reference_suffix_array(
        abstracts.items()
    )


def test_empty_tables(spark, empty_dir):
    result_df = corpus.corpus_suffix_array(spark, empty_dir)
    assert (
        result_df.columns == COLUMNS
        and result_df.isEmpty()
        and corpus.title_quotations(spark, empty_dir).isEmpty()
    )
    assert corpus.ngram_variety(spark, empty_dir).isEmpty()


def test_shuffle_bytes_per_token_are_bounded_when_all_lines_share_a_suffix(
    spark, tmp_path
):
    lines = [
        f"{line} all the rights in this text are reserved"
        for line in random_lines(1000, 60, 5000)
    ]
    get_shuffle_bytes = track_shuffle_bytes(spark)
    suffix_array = write_suffix_array(
        make_lines_df(spark, lines), str(tmp_path / "array")
    )
    assert 0 < get_shuffle_bytes() < 150 * 68_000
    assert collect_sorted(
        suffix_array.suffixes.select(COLUMNS)
    ) == reference_suffix_array(enumerate(lines, 1))


def test_suffix_array_handles_ties_across_tasks_and_control_characters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(suffixes, "SUFFIXES_PER_TASK", 7)
    # The control characters are synthetic test data.
    lines = [
        "a " * 60,
        "a " * 30 + "b",
        "a\0 a",
        "a\x01\x01 a \0",
        "a\x01\x02 a\x02",
        "a a\0b",
    ]
    suffix_array = write_suffix_array(
        make_lines_df(spark, lines), str(tmp_path / "array")
    )
    assert collect_sorted(
        suffix_array.suffixes.select(COLUMNS)
    ) == reference_suffix_array(enumerate(lines, 1))
    prefixes_df = suffix_array.suffixes.where("position = 1").select("line_id", "head")
    assert collect_sorted(prefixes_df) == [
        (line_id, plain_tokens(line)[:6]) for line_id, line in enumerate(lines, 1)
    ]


def test_long_ngrams_shuffle_bytes_per_token_are_bounded(spark, tmp_path):
    lines = [f"{line} a b c d e" for line in random_lines(500, 55, 5000)]
    get_shuffle_bytes = track_shuffle_bytes(spark)
    result_df = corpus.long_frequent_ngrams(
        spark, write_tables(tmp_path, abstract_lines=make_line_rows(lines))
    )
    assert collect_sorted(result_df) == sorted(
        (5, *item) for item in reference_ngram_counts(lines, 5).items() if item[1] >= 3
    )
    assert get_shuffle_bytes() < 150 * 30_000


def test_ngram_variety_shuffle_bytes_per_token_are_bounded(spark, tmp_path):
    lines = random_lines(1000, 30, 5000)
    get_shuffle_bytes = track_shuffle_bytes(spark)
    result_df = corpus.ngram_variety(
        spark, write_tables(tmp_path, abstract_lines=make_line_rows(lines))
    )
    assert (
        collect_sorted(result_df) == reference_ngram_diversity(lines)
        and get_shuffle_bytes() < 150 * 30_000
    )


def test_count_phrases_avoids_join_explosion_on_common_prefix(spark, tmp_path):
    lines = [f"a study of the effects of {i} on {i}" for i in range(1000)]
    suffix_array = write_suffix_array(
        make_lines_df(spark, lines + lines[:10]), str(tmp_path / "array")
    )
    get_shuffle_bytes = track_shuffle_bytes(spark)
    phrase_counts = dict(
        count_phrases(
            suffix_array, make_df(spark, zip(lines), "phrase STRING")
        ).collect()
    )
    assert phrase_counts == Counter(
        lines + lines[:10]
    ) and get_shuffle_bytes() < 1000 * len(lines)


def test_long_ngrams_shuffle_each_compressed_prefix_once(spark, tmp_path):
    lines = random_lines(1000, 60, 5000)
    lines, get_shuffle_bytes = lines + lines[:2] * 2, track_shuffle_bytes(spark)
    result_df = corpus.long_frequent_ngrams(
        spark, write_tables(tmp_path, abstract_lines=make_line_rows(lines))
    )
    expected = [
        (n, *item)
        for n in (5, 10, 20, 40)
        for item in reference_ngram_counts(lines, n).items()
        if item[1] >= 3
    ]
    assert collect_sorted(result_df) == sorted(expected)
    assert get_shuffle_bytes() < 35 * 60_000


def test_ngram_variety_shuffles_only_lines_with_long_repeats(spark, tmp_path):
    lines = [
        f"{line} all the rights here are now reserved"
        for line in random_lines(1000, 100, 5000)
    ]
    lines = lines + lines[:2]
    get_shuffle_bytes = track_shuffle_bytes(spark)
    actual = collect_sorted(
        corpus.ngram_variety(
            spark, write_tables(tmp_path, abstract_lines=make_line_rows(lines))
        )
    )
    assert get_shuffle_bytes() < 45 * 107_000
    assert actual == reference_ngram_diversity(lines)
