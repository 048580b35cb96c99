"""Tests for line deduplication, checked against brute-force pairwise Levenshtein distance."""

from __future__ import annotations

import random
import struct
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygram.llm import edit_join, long_lines, short_lines, signatures
from tallygram.llm.bucket_pairs import (
    CHANGES_PER_EDIT,
    changes,
    compute_bigram_sketches,
)
from tallygram.llm.edit_budget import EditJoinSettings
from tallygram.llm.edit_distance import pairs_within_edits, within_edits
from tallygram.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from tallygram.llm.line_table import (
    HASH_BITS,
    pack_lines,
    store_lines,
    with_line_tags,
    with_lines,
)
from tallygram.llm.segment_keys import SegmentSettings, compute_segment_keys
from tallygram.llm.signatures import SignatureBatch, pack_signatures
from tests.builders import (
    edit_distance,
    make_df,
    misspell,
    physical_plan,
    collect_sorted,
)
from tests.llm.corpus import (
    make_documents_df,
    reference_connected_components,
    reference_tokenize,
    random_sentence,
    with_conflicting_columns,
)


def get_segment_keys(line, segment_settings):
    return compute_segment_keys(
        pack_lines(pa.array([line])), np.zeros(1, np.int64), segment_settings
    )


def reference_dedup(texts, join):
    def are_near_duplicates(a, b):
        max_len = max(len(a), len(b))
        limit = max(
            min(join.max_edits, max_len * join.max_edits // join.min_length),
            max_len * join.edit_percent // 100,
        )
        return abs(len(a) - len(b)) <= limit and edit_distance(a, b) <= limit

    clusters = reference_connected_components(
        {
            line
            for text in texts
            for line in text.split("\n")
            if reference_tokenize(line)
        },
        are_near_duplicates,
    )
    first_seen, rows = {}, []
    for doc_id, text in enumerate(texts):
        retained, removed = [], []
        for line_no, line in enumerate(text.split("\n")):
            if line in clusters and first_seen.setdefault(
                clusters[line], (doc_id, line_no)
            ) != (doc_id, line_no):
                removed.append((line_no, *first_seen[clusters[line]]))
            else:
                retained.append(line)
        rows.append(
            (
                doc_id,
                "\n".join(retained),
                len(retained) + len(removed),
                len(removed),
                removed,
            )
        )
    return rows


@given(st.text("abé😀", max_size=14), st.text("abé😀", max_size=14), st.integers(0, 6))
@settings(max_examples=1500, deadline=None)
def test_banded_edit_distance_matches_full_matrix(a, b, limit):
    assert within_edits(a, b, limit) == (edit_distance(a, b) <= limit)


@pytest.mark.parametrize("limit", [3, 31, 32, 62, 70, 140])
def test_vectorized_edit_distance_matches_scalar(limit):
    rng = random.Random(limit)
    base_line = "".join(rng.choices("ab é😀", k=3 * limit + 20))
    lines = sorted(
        (misspell(base_line, limit, rng)[rng.randint(0, limit) :] for _ in range(30)),
        key=len,
    )
    a, b = np.tril_indices(len(lines), -1)
    expected = [(i, j) for i, j in zip(a, b) if within_edits(lines[i], lines[j], limit)]
    assert 0 < len(expected) < len(a)
    is_match = pairs_within_edits(lines, a, b, np.full(len(a), limit))
    assert list(zip(a[is_match], b[is_match])) == expected


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 5])
def test_near_duplicates_always_share_a_signature_and_pass_filters(max_edits):
    rng = random.Random(max_edits)
    join = EditJoinSettings(max_edits, min_length=2 * max_edits + 1)
    for _ in range(1500):
        line = "".join(
            rng.choices("abcdefghé", k=rng.randint(join.min_length + max_edits, 140))
        )
        shorter, longer = sorted([line, misspell(line, max_edits, rng)], key=len)
        index = {
            (seed, shorter[a:b])
            for seed, a, b, indexed in short_lines._uniform_layout(len(shorter), join)
            if indexed
        }
        assert len(index) == max_edits + 1
        assert index & {
            (seed, longer[a:b])
            for seed, a, b, _ in short_lines._uniform_layout(len(longer), join)
        }
        packed = pack_lines(pa.array([shorter, longer]))
        (n_changes,) = changes(
            compute_bigram_sketches(packed),
            packed.lengths,
            np.array([0]),
            np.array([1]),
        )
        assert n_changes <= CHANGES_PER_EDIT * max_edits and within_edits(
            shorter, longer, max_edits
        )


@pytest.mark.parametrize(
    "session, join",
    [
        ("spark", EditJoinSettings()),
        ("mid_scale", EditJoinSettings(2)),
        ("at_scale", EditJoinSettings(2, 10, block_lines=6)),
    ],
)
def test_clusters_match_brute_force_reference(request, session, join):
    rng = random.Random(1)
    base_lines = [random_sentence(rng, size) for size in (1, 2, 3, 4, 4, 5, 9)] + [
        "ab" * 16
    ]
    lines = [
        misspell(base_line, rng.randint(0, 5), rng)
        for base_line in base_lines
        for _ in range(22)
    ]
    lines += [
        f"Posted by user {rng.randrange(10**6)} in general" for _ in range(60)
    ] + ["", " \t"] * 5
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 4)]
    docs_df = make_documents_df(
        request.getfixturevalue(session), enumerate(texts)
    ).repartition(3)
    assert collect_sorted(deduplicate_lines(docs_df, join)) == reference_dedup(
        texts, join
    )


def test_long_lines_with_one_word_replaced_are_removed(spark):
    rng = random.Random(3)
    lines = [random_sentence(rng, size).split() for size in (51, 80, 150, 600, 5000)]
    variants = [
        [*words[:pos], "exchanged", *words[pos + 1 :]]
        for words in lines
        for pos in [len(words) // 3]
    ]
    texts = ["\n".join(map(" ".join, doc_lines)) for doc_lines in (lines, variants)]
    assert collect_sorted(
        deduplicate_lines(make_documents_df(spark, enumerate(texts)))
    ) == [
        (0, texts[0], 5, 0, []),
        (1, "", 5, 5, [(line_no, 0, line_no) for line_no in range(5)]),
    ]


@pytest.mark.parametrize(
    "session, join",
    [("spark", EditJoinSettings()), ("at_scale", EditJoinSettings(block_lines=1))],
)
def test_longer_line_determines_edit_threshold(request, session, join):
    rng = random.Random(4)
    texts = []
    expected_removed = []
    short_cases = [(7, 0), (8, 1), (15, 1), (16, 2), (23, 2), (24, 3), (60, 3), (79, 3)]
    for length, limit in [
        *short_cases,
        (80, 4),
        (99, 4),
        (100, 5),
        (256, 12),
        (1030, 51),
        (4100, 205),
    ]:
        for n_edits in (limit, limit + 1):
            for replacement in ("", "#"):
                line, positions = random_sentence(rng, length)[:length], {
                    i * length // n_edits for i in range(n_edits)
                }
                texts.append(
                    line
                    + "\n"
                    + "".join(
                        replacement if i in positions else char
                        for i, char in enumerate(line)
                    )
                )
                expected_removed.append(int(n_edits == limit))
    result_df = deduplicate_lines(
        make_documents_df(request.getfixturevalue(session), enumerate(texts)), join
    )
    assert collect_sorted(result_df.select("doc_id", "n_removed")) == list(
        enumerate(expected_removed)
    )


@pytest.mark.parametrize("percent", [1, 5, 12, 25])
@pytest.mark.parametrize("width_percent", [100, 60, 35])
def test_lines_within_edit_percent_always_share_a_segment_key(percent, width_percent):
    rng = random.Random(percent)
    segment_settings = SegmentSettings(percent, width_percent)
    for _ in range(800):
        line = "".join(
            rng.choices(
                "abcdefghé😀", k=rng.randint(100 // percent, rng.choice([200, 1500]))
            )
        )
        n_edits = len(line) * percent // 100
        chars = list(line)
        length_delta = 0
        # Evenly spaced edits leave the fewest segments intact.
        step = len(line) // (n_edits + 1)
        delta_choices = rng.choice([[-1], [0], [-1, 1], [-1, 0, 1]])
        deltas = []
        for _ in range(n_edits):
            deltas.append(min(rng.choice(delta_choices), -length_delta))
            length_delta += deltas[-1]
        deltas.sort(reverse=rng.random() < 0.5)
        for segment, delta in zip(
            sorted(rng.sample(range(n_edits + 1), n_edits)), deltas
        ):
            pos = segment * step + step // 2
            chars[pos] = ["", "#", "#" + chars[pos]][delta + 1]
        # A neighbour with the same prefix makes the line index its last segments where possible.
        neighbour = line[: len(line) // 2].ljust(len(line), "?")
        keys, tags, indexed = compute_segment_keys(
            pack_lines(pa.array([line, neighbour])), np.arange(2), segment_settings
        )
        probe_keys = get_segment_keys("".join(chars), segment_settings).keys
        assert np.isin(keys[indexed & (tags == 0)], probe_keys).any()
        keys, _, indexed = get_segment_keys(line, segment_settings)
        assert np.isin(keys[indexed], probe_keys).any()


def test_multiple_passes_and_skewed_buckets_miss_no_pairs(at_scale, monkeypatch):
    rng = random.Random(5)
    join = EditJoinSettings(block_lines=2)
    prefix = random_sentence(rng, 30)
    base_lines = [
        (prefix[:prefix_len] + random_sentence(rng, 30))[:98]
        for prefix_len in [0] * 5 + [30] * 20 + [90] * 20
    ]
    texts = [
        *base_lines,
        *(misspell(base_line, rng.randint(3, 7), rng) for base_line in base_lines),
    ]
    monkeypatch.setattr(long_lines, "_WAVE_CHARS", 1)
    assert collect_sorted(
        deduplicate_lines(make_documents_df(at_scale, enumerate(texts)), join)
    ) == reference_dedup(texts, join)


def test_common_prefix_alone_does_not_produce_candidates(spark, monkeypatch):
    rng = random.Random(6)
    fetched_dfs = []
    original_with_lines = long_lines.with_lines
    prefix = random_sentence(rng, 20)[:60]
    texts = [(prefix + random_sentence(rng, 40))[:200] for _ in range(20_000)]
    texts += [misspell(text, 5, rng) for text in texts[:10]]
    monkeypatch.setattr(
        long_lines,
        "with_lines",
        lambda *dfs: fetched_dfs.append(original_with_lines(*dfs)) or fetched_dfs[0],
    )
    duplicates_df = deduplicate_lines(make_documents_df(spark, enumerate(texts))).where(
        "n_removed > 0"
    )
    assert collect_sorted(duplicates_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(20_000, 20_010)
    ]
    assert fetched_dfs[0].count() < 100


def test_templated_lines_are_segmented_where_they_differ():
    rng = random.Random(2)
    lines = [f"{'x' * 200}{rng.randbytes(12).hex()}{'y' * 100}" for _ in range(16)]
    (bounds,) = short_lines._compute_balanced_bounds(lines[0], "".join(lines), parts=4)
    assert (
        bounds[0] == 0
        and all(200 < bound < 224 for bound in bounds[1:4])
        and bounds[4] == 324
    )


def test_hot_segment_key_is_distributed_across_shards():
    lines = [f"{'the same start ' * 9}{i:06}" for i in range(4000)]
    batch = pa.record_batch(
        {"line": lines, "tag": [i * 7919 for i in range(len(lines))]}
    )
    (signature_batch,) = short_lines._compute_signatures(
        [batch],
        lambda rows: short_lines._generate_uniform_spans(rows, EditJoinSettings()),
    )
    sizes = [
        len(blob)
        for blob in pack_signatures(signature_batch, shards=20, crowd=4)[
            "signatures"
        ].to_pylist()
    ]
    assert len(sizes) == 20 and max(sizes) < 1.5 * min(sizes)


@pytest.mark.parametrize("shards", [7, 200_000])
def test_signatures_are_sharded_by_key(shards):
    keys = np.random.default_rng(1).integers(0, 2**64, 3000, np.uint64)
    packed = pack_signatures(
        SignatureBatch(keys, np.arange(len(keys)), np.ones(len(keys), bool)),
        shards,
        crowd=1000,
    ).to_pylist()
    shard_by_tag = {
        tag: row["shard"]
        for row in packed
        for _, tag in struct.iter_unpack("<Iq", row["signatures"])
    }
    assert shard_by_tag == {
        tag: (key >> 32) * shards >> 32 for tag, key in enumerate(keys.tolist())
    }


def test_handles_edge_case_rows(spark):
    long_line = " ".join(random_sentence(random.Random(seed)) for seed in range(4000))
    edited = f"!{long_line[:150_000]}{long_line[150_001:]}?"
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\na\n"),
        (3, "a\n\na\n"),
        (None, "b\na"),
        (4, long_line),
        (5, edited),
        (6, "\n \n"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_sorted(deduplicate_lines(docs_df)) == [
        (None, "b", 2, 1, [(1, 3, 0)]),
        (1, None, 0, 0, []),
        (2, "", 1, 0, []),
        *[(3, "a\n\n", 4, 1, [(2, 3, 0)])] * 2,
        (4, long_line, 1, 0, []),
        (5, "", 1, 1, [(0, 4, 0)]),
        (6, "\n \n", 3, 0, []),
    ]
    deduped_df = remove_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for doc_id, in collect_sorted(deduped_df.select("doc_id"))] == [
        None,
        1,
        2,
        3,
        3,
        4,
        6,
    ]


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).isEmpty()


def test_pair_is_verified_only_in_first_bucket_indexing_both_lines(spark):
    lines_df = with_line_tags(
        make_df(spark, [("x" * 90,), ("x" * 91,), ("x" * 92,)], "line STRING")
    )
    members_df = lines_df.selectExpr(
        "tag",
        "explode(sequence(if(length = 92, 69L, 0L), 70L)) AS key",
        "true AS indexed",
    )
    tiles_df = with_lines(members_df, lines_df).selectExpr(
        "*", "0L low", "0L high", "false side", "length(line) length"
    )
    candidates = (
        tiles_df.withColumn("id", edit_join.line_id()).orderBy("length").toArrow()
    )
    bucket_batches = (
        candidates.filter(candidates["key"].to_numpy() == key).to_batches()
        for key in range(71)
    )
    edge_counts = [
        sum(map(len, edit_join._verify_candidates(batches, EditJoinSettings())))
        for batches in bucket_batches
    ]
    assert edge_counts == [1, *[0] * 68, 2, 0]


def test_line_variants_are_verified_in_few_buckets(spark, monkeypatch):
    rng = random.Random(7)
    fetched_dfs = []
    original_with_lines = long_lines.with_lines
    words = random_sentence(rng, 60).split()
    texts = [
        " ".join(rng.randbytes(3).hex() if rng.random() < 0.05 else w for w in words)
        for _ in range(200)
    ]
    clusters = reference_connected_components(
        set(texts), lambda a, b: within_edits(a, b, max(len(a), len(b)) // 20)
    )
    monkeypatch.setattr(
        long_lines,
        "with_lines",
        lambda *dfs: fetched_dfs.append(original_with_lines(*dfs)) or fetched_dfs[0],
    )
    retained_df = deduplicate_lines(make_documents_df(spark, enumerate(texts))).where(
        "n_removed = 0"
    )
    assert collect_sorted(retained_df.select("doc_id")) == sorted(
        {(min(map(texts.index, cluster)),) for cluster in clusters.values()}
    )
    assert fetched_dfs[0].count() < 3 * len(texts)


def get_line_signatures(lines, segment_settings):
    tags = np.array([len(line) << HASH_BITS | i for i, line in enumerate(lines)])
    return compute_segment_keys(
        pack_lines(pa.array(lines)), tags, segment_settings, sequels=True
    )


@pytest.mark.parametrize(
    "percent, width_percent", [(5, 100), (5, 35), (12, 100), (25, 60)]
)
def test_trailing_context_filter_has_no_false_negatives(percent, width_percent):
    rng = random.Random(percent)
    join = EditJoinSettings(edit_percent=percent)
    for _ in range(300):
        line = "".join(
            rng.choices("abcdefghijklmnop é😀", k=rng.randint(join.long_from(), 700))
        )
        n_edits = len(line) * percent // 100
        chars = list(line)
        length_delta = 0
        # Concentrate edits in alternating spans so that an intact segment is often followed by two edits.
        step = rng.choice([1, 2]) * len(line) // (n_edits + 1)
        positions = (
            [pos for pos in range(len(line)) if pos // step % 2]
            if rng.random() < 0.5
            else range(len(line))
        )
        for pos in rng.sample(positions, n_edits):
            delta = min(rng.choice([-1, 0, 1]), -length_delta)
            chars[pos], length_delta = ["", "#", "#" + chars[pos]][
                delta + 1
            ], length_delta + delta
        signature_batch = get_line_signatures(
            [line, "".join(chars)], SegmentSettings(percent, width_percent)
        )
        matches = signatures._filter_shared_keys(
            pa.table(pack_signatures(signature_batch, shards=1, crowd=1000)), join
        )
        assert len(set(matches["tag"].to_pylist())) == 2


def test_coincidental_phrase_matches_are_pruned_before_join(spark, monkeypatch):
    rng = random.Random(8)
    row_counts = []
    original_merge = long_lines._merge_overlapping
    # Synthetic lines of random letters. Each contains one of 400 phrases, so collisions grow with the number of lines.
    phrases = ["".join(rng.choices(ascii_lowercase, k=19)) for _ in range(400)]
    texts = [
        rng.choice(phrases) + "".join(rng.choices(ascii_lowercase, k=181))
        for _ in range(2000)
    ]
    texts += [misspell(text, 8, rng) for text in texts[:10]]
    monkeypatch.setattr(
        long_lines,
        "_merge_overlapping",
        lambda df: row_counts.append(df.count()) or original_merge(df),
    )
    duplicates_df = deduplicate_lines(make_documents_df(spark, enumerate(texts))).where(
        "n_removed > 0"
    )
    assert collect_sorted(duplicates_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(2000, 2010)
    ]
    assert row_counts[0] < len(texts) // 10


@pytest.mark.parametrize("length", [500, 1000, 2000, 8000])
def test_long_line_signature_count_is_bounded_across_length_bands(length):
    rng = random.Random(length)
    lines = ["".join(rng.choices(ascii_lowercase, k=length)) for _ in range(20)]
    assert len(
        get_line_signatures(lines, SegmentSettings(5)).keys
    ) < 0.4 * length * len(lines)


def test_small_tiles_can_be_coalesced_into_one_verification_task(spark, tmp_path):
    rng = random.Random(9)
    base_lines = [random_sentence(rng, 30) for _ in range(50)]
    lines = [
        (line,) for base_line in base_lines for line in (base_line, base_line + "!")
    ]
    edges_df = edit_join.build_similarity_edges(
        store_lines(make_df(spark, lines, "line STRING"), str(tmp_path / "lines"))
    )
    assert len(edges_df.collect()) == len(base_lines)
    assert "REPARTITION_BY_NUM" not in physical_plan(edges_df)


def test_overlapping_buckets_are_merged_with_one_lookup(spark, monkeypatch):
    lookup_calls = []
    original_lookup = long_lines.lookup
    rows = [(key, tag, True) for key in range(10) for tag in range(key, 40)] + [
        (50, 50, True),
        (50, 39, False),
    ]
    monkeypatch.setattr(
        long_lines,
        "lookup",
        lambda *args, **kwargs: lookup_calls.append(args)
        or original_lookup(*args, **kwargs),
    )
    merged_df = long_lines._merge_overlapping(
        make_df(spark, rows, "key BIGINT, tag BIGINT, indexed BOOLEAN")
    )
    assert collect_sorted(merged_df) == [
        *((0, tag, True) for tag in range(40)),
        (50, 39, False),
        (50, 50, True),
    ]
    assert len(lookup_calls) == 1
