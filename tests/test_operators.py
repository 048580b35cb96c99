"""Tests comparing scalable operators with naive reference implementations. All names are synthetic."""

from __future__ import annotations

import random
import re
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tallygram.operators import (
    blocking,
    graphs,
    index,
    linkage,
    matching,
    ngrams,
    phrases,
    term_sets,
)
from tallygram.operators.aggregates import distribution_by_key
from tallygram.operators.joins import BROADCAST_SETTING, lookup, pairs_within
from tallygram.operators.ordering import number_rows
from tests.builders import (
    edit_distance,
    make_df,
    large_scale_session,
    make_lines_df,
    misspell,
    physical_plan,
    reference_ngrams,
    random_lines,
    collect_sorted,
    track_shuffle_bytes,
)


def make_skewed_df(session):
    """Return a DataFrame where a third of the keys are 0, a third are null and the rest span 100 values."""
    return session.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(at_scale, how):
    df = make_skewed_df(at_scale)
    lookup_df = make_df(
        at_scale,
        [(0, 1), (0, 2), (7, 3), (500, 4), (None, 5)],
        "key BIGINT, fact BIGINT",
    )
    assert collect_sorted(lookup(df, lookup_df, "key", how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_broadcast_lookup_matches_plain_join(spark, how):
    session = large_scale_session(spark, partitions=5)
    session.conf.set(BROADCAST_SETTING, "2000")
    df = session.range(5000).selectExpr(
        "id", "CASE id % 10 WHEN 0 THEN id WHEN 1 THEN NULL ELSE id % 4 END AS key"
    )
    lookup_df = df.where("key < 4000").groupBy("key").count()
    joined_df = lookup(df, lookup_df, "key", how, weight="count")
    assert re.search(r"BroadcastHashJoin.* LeftAnti", physical_plan(joined_df))
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_matches_plain_join(mid_scale, how):
    df = make_skewed_df(mid_scale)
    lookup_rows = [
        (0, 1),
        (0, 2),
        (None, 5),
        *((key, key) for key in range(-300, 300, 7)),
    ]
    lookup_df = make_df(mid_scale, lookup_rows, "key BIGINT, fact BIGINT")
    joined_df = lookup(df, lookup_df, "key", how, sparse=True)
    assert "bit_or" in physical_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


def test_sparse_lookup_skips_shuffle_for_most_unmatched_rows(mid_scale):
    joined_df = lookup(
        mid_scale.range(10_000, numPartitions=1),
        mid_scale.range(20),
        "id",
        "left",
        sparse=True,
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "id").collect()
    )
    assert partition_sizes.total() == 10_000 and max(partition_sizes.values()) > 9000


def test_sparse_lookup_skips_oversized_filter_and_rejects_mismatched_key_types(
    mid_scale,
):
    joined_df = lookup(mid_scale.range(3000), mid_scale.range(1000), "id", sparse=True)
    assert "bit_or" not in physical_plan(joined_df) and joined_df.count() == 1000
    with pytest.raises(TypeError, match="one type"):
        lookup(
            mid_scale.range(30),
            mid_scale.range(20).selectExpr("int(id) AS id"),
            "id",
            sparse=True,
        )


@pytest.mark.parametrize("weight", ["count", None])
def test_salted_lookup_spreads_hot_and_null_keys_across_partitions(spark, weight):
    session = large_scale_session(spark, partitions=40)
    df = make_skewed_df(session)
    joined_df = lookup(df, df.groupBy("key").count(), "key", "left", weight=weight)
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "count").collect()
    )
    assert (
        partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 30_000 / 8
    )


def test_salted_lookup_spreads_duplicate_rows_across_partitions(spark):
    session = large_scale_session(spark, partitions=20)
    duplicates_df = session.range(30_000, numPartitions=60).selectExpr("0L AS id")
    joined_df = lookup(duplicates_df, session.range(3), "id")
    assert (
        max(
            Counter(
                row[0] for row in joined_df.select(spark_partition_id()).collect()
            ).values()
        )
        < 30_000 / 3
    )


def test_rows_are_numbered_across_range_partitions(at_scale):
    rows = [(key, key % 7) for key in random.Random(1).sample(range(10_000), 500)]
    numbered = number_rows(
        make_df(at_scale, rows, "key BIGINT, weight BIGINT"), [desc("key")], "weight"
    )
    rows.sort(reverse=True)
    prefix_sums = accumulate((weight for _, weight in rows), initial=0)
    expected = [
        (*row, row_number, total)
        for row_number, (row, total) in enumerate(zip(rows, prefix_sums), 1)
    ]
    assert collect_sorted(numbered.rows)[::-1] == expected
    assert (numbered.count, numbered.total_weight) == (
        500,
        sum(weight for _, weight in rows),
    )


@pytest.mark.parametrize("continuous", [False, True])
def test_medians_are_exact(at_scale, continuous):
    rng = random.Random(2)
    sizes = (1, 2, 3, 4, 400, 401)
    groups = {
        size: [rng.choice([0.5, 2.0, rng.random()]) for _ in range(size)]
        for size in sizes
    }
    groups[None] = [1.0, 4.0]
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    stats_df = distribution_by_key(
        make_df(at_scale, rows, "key BIGINT, x DOUBLE"),
        ["key"],
        "x",
        continuous=continuous,
    )
    summaries = {key: summary for key, *summary in stats_df.collect()}
    assert summaries.pop(0) == [1, 0, None, None, None, None]
    assert summaries == {
        key: [
            len(x) + 1,
            len(x),
            pytest.approx(statistics.mean(x)),
            statistics.median(x),
            min(x),
            max(x),
        ]
        for key, x in groups.items()
    }


@pytest.mark.parametrize("task_edges", [20, 10_000])
def test_connected_components_handles_long_chains_and_hubs(spark, task_edges):
    spark = spark.newSession()
    spark.conf.set(graphs.TASK_EDGES_SETTING, str(task_edges))
    chain = range(300)
    star = range(1000, 1200)
    pair = (-1, -2)
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), pair, pair]
    components = defaultdict(set)
    for node, component in graphs.connected_components(
        make_df(spark, edges, "a BIGINT, b BIGINT")
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=len) == [set(pair), set(star), set(chain)]


def test_page_rank_splits_hub_without_changing_its_rank(at_scale):
    num_leaves = 2500
    ranks_df = graphs.page_rank(
        make_df(
            at_scale,
            [(0, leaf + 1) for leaf in range(num_leaves)],
            "a BIGINT, b BIGINT",
        ),
        1,
    )
    hub = ranks_df.where("node = 0").first()
    assert hub.degree == num_leaves and hub.centrality == pytest.approx(
        (0.15 + 0.85 * num_leaves) / (num_leaves + 1)
    )


@pytest.mark.parametrize("direct_limit", [0, 1000])
def test_finds_all_similar_names_with_and_without_edit_keys(spark, direct_limit):
    rng = random.Random(3)
    base_names = [
        "A Li",
        "Ana Costa",
        "Anabela B. Costa",
        "Anabela Bernardina de Sa e Costa",
        "Association " * 5 + "Costa",
    ]
    names = sorted(
        {
            misspell(base_name, rng.randint(0, 3), rng).strip()
            for base_name in base_names
            for _ in range(30)
        }
    )

    def blocking_key(name):
        return name[0], name.split(" ")[-1][:3]

    expected = [
        (a, b, edit_distance(a, b))
        for a, b in combinations(names, 2)
        if blocking_key(a) == blocking_key(b)
    ]
    matches_df = matching.find_similar_names(
        make_df(spark, zip(names), "name STRING"), direct_limit=direct_limit
    )
    assert collect_sorted(matches_df) == [pair for pair in expected if pair[2] <= 2]


def test_oversized_blocks_are_reported_instead_of_paired(spark):
    names = [
        "Ana Costa",
        "Abel Costa",
        "Rui Costa",
        "Eva Lund",
        "Emil Lund",
        "Wei Li",
        "Na Li",
    ]
    pairs_df, oversized_df = blocking.candidate_pairs(
        make_df(spark, zip(names), "name STRING"), max_block_size=2
    )
    assert collect_sorted(pairs_df) == [
        ("Abel Costa", "Ana Costa", "s2"),
        ("Emil Lund", "Eva Lund", "both"),
        ("Na Li", "Wei Li", "s1"),
    ]
    assert collect_sorted(oversized_df) == [("s1_Costa", 3)]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5)])
def test_linkage_matches_brute_force_jaccard_across_set_sizes(spark, threshold):
    rng = random.Random(4)
    words = [f"w{number}" for number in range(200)]
    catalogue = [
        set(rng.sample(words[: 2 * size + 4], size))
        for size in [*range(1, 95), *range(1, 12)] * 2
    ]
    texts = [
        set(rng.sample(sorted(entry), len(entry) - rng.randint(0, len(entry) // 4)))
        | set(rng.sample([*words, "new"], rng.randint(0, 1 + len(entry) // 5)))
        for entry in catalogue * 3
    ]
    best_matches = [
        max(
            (Fraction(len(text & entry), len(text | entry)), -i)
            for i, entry in enumerate(catalogue)
        )
        for text in texts
    ]
    expected = [
        (line_id, -i, float(score))
        for line_id, (score, i) in enumerate(best_matches, 1)
        if score >= threshold
    ]
    catalogue_df = make_df(
        spark, enumerate(map(" ".join, catalogue)), "doc_id BIGINT, text STRING"
    )
    assert (
        collect_sorted(
            linkage.link_texts(
                make_lines_df(spark, map(" ".join, texts)), catalogue_df, threshold
            )
        )
        == expected
    )


def reference_maximal_phrases(texts, min_lines):
    line_counts = Counter()
    for words in (text.split() for text in set(texts)):
        line_counts.update(
            {
                tuple(words[a:b])
                for a in range(len(words))
                for b in range(a + 2, len(words) + 1)
            }
        )
    frequent = {phrase for phrase, count in line_counts.items() if count >= min_lines}
    maximal = (
        frequent
        - {phrase[1:] for phrase in frequent}
        - {phrase[:-1] for phrase in frequent}
    )
    return sorted(
        (" ".join(phrase), len(phrase), line_counts[phrase]) for phrase in maximal
    )


def test_maximal_phrases_of_overlapping_and_periodic_passages(spark):
    rng = random.Random(5)
    passages = [
        rng.choices("abc", k=150),
        rng.choices("abcdefghij", k=100),
        ["r", "c"] * 60,
    ]
    texts = ["", "a", "x y " * 4 + "1", "x y " * 4 + "2", "x y " * 4 + "3"]
    for passage in passages * 12:
        start = rng.randrange(len(passage) // 2)
        texts.append(
            " ".join(
                [
                    *passage[start : start + rng.randrange(110)],
                    *rng.choices("abcz", k=6),
                ]
            )
        )
    expected = reference_maximal_phrases(texts, 3)
    assert max(n for _, n, _ in expected) > 64
    assert (
        collect_sorted(
            phrases.maximal_frequent_phrases(
                make_lines_df(spark, texts * 2), min_lines=3
            )
        )
        == expected
    )


def test_phrase_mining_scales_to_very_long_phrases(spark):
    passage = " ".join(f"w{number}" for number in range(5000))
    texts_df = make_lines_df(
        spark, [f"start{number} {passage} end{number}" for number in range(3)]
    )
    assert collect_sorted(phrases.maximal_frequent_phrases(texts_df, min_lines=3)) == [
        (passage, 5000, 3)
    ]


def test_cooccurrence_emits_each_pair_once_for_large_term_set(spark):
    words = [f"w{number:03}" for number in range(130)]
    pairs_df = term_sets.cooccurrence(
        make_lines_df(spark, [" ".join(words)] * 4 + ["w000 rare"])
    )
    assert collect_sorted(pairs_df.drop("lift")) == [
        (a, b, 4) for a, b in combinations(words, 2)
    ]


def test_top_ngrams_are_exact_for_large_and_small_groups(spark):
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    documents = [
        (i, " ".join(words[i : i + 20]), "large" if i > 20 else "small")
        for i in range(0, 3000, 20)
    ]
    expected = []
    for lang in ("large", "small"):
        for n in (2, 3, 4):
            ngrams_per_doc = [
                reference_ngrams(text, n)
                for _, text, doc_lang in documents
                if doc_lang == lang
            ]
            counts = Counter(
                ngram for doc_ngrams in ngrams_per_doc for ngram in doc_ngrams
            )
            top_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:10]
            for rank, ngram in enumerate(top_ngrams, 1):
                expected.append(
                    (
                        lang,
                        n,
                        rank,
                        ngram,
                        counts[ngram],
                        sum(ngram in doc_ngrams for doc_ngrams in ngrams_per_doc),
                    )
                )
    documents_df = make_df(spark, documents, "doc_id BIGINT, text STRING, lang STRING")
    assert collect_sorted(ngrams.top_ngrams(documents_df, "lang", k=10)) == expected


def test_segments_decode_to_full_posting_list(at_scale):
    ids = sorted(random.Random(7).sample(range(-(10**17), 10**17), 300))
    texts_df = make_df(
        at_scale, [(doc_id, "the") for doc_id in ids * 2], "doc_id BIGINT, text STRING"
    )
    segments = collect_sorted(index.segmented_postings(texts_df))
    decoded = [
        list(accumulate(map(int, gaps.split(",")), initial=first_id))
        for *_, first_id, _, gaps in segments
    ]
    assert decoded == [ids[:128], ids[128:256], ids[256:]]


@pytest.mark.parametrize(
    "ids", [range(-100, 150), random.Random(8).sample(range(10**17), 250)]
)
def test_long_posting_lists_are_built_from_bounded_chunks(at_scale, ids):
    ids = [str(doc_id) for doc_id in sorted(ids)]
    rows = [
        (int(doc_id), "the" + " few" * (i < 4) + " rare" * (i < 3))
        for i, doc_id in enumerate(ids)
    ]
    texts_df = make_df(at_scale, rows * 2, "doc_id BIGINT, text STRING")
    assert collect_sorted(
        index.chunk_posting_lists(index.postings(texts_df), 4, piece_ids=124)
    ) == [
        ("few", 0, ",".join(ids[:4]), 4),
        ("the", 0, ",".join(ids[:124]), 124),
        ("the", 1, ",".join(ids[124:248]), 124),
        ("the", 2, ",".join(ids[248:]), 2),
    ]
    assert index.inverted_index(texts_df, piece_ids=124).collect() == [
        ("few", ",".join(ids[:4])),
        ("the", ",".join(ids)),
    ]


def test_pairs_within_spreads_large_group_across_partitions(at_scale):
    df = make_df(
        at_scale, [(min(n, 100) // 100, n) for n in range(103)], "key BIGINT, n BIGINT"
    )
    pairs = (
        pairs_within(df, ["key"], block_rows=10)
        .select("a.n", "b.n", spark_partition_id())
        .collect()
    )
    expected = [
        (a, b) for a in range(103) for b in range(103) if (a < 100) == (b < 100)
    ]
    assert sorted(pair[:2] for pair in pairs) == expected
    assert max(Counter(pair[2] for pair in pairs).values()) < 0.35 * len(pairs)


def test_long_names_with_common_prefix_do_not_cause_bucket_skew(spark, monkeypatch):
    rng, max_bucket_sizes = random.Random(9), []
    names = [
        f"Association for the Study of {rng.randbytes(8).hex()} Costa"
        for _ in range(3000)
    ]
    true_pairs = [(name, name.replace("Study", "Stu")) for name in names[:20]]

    def record_max_bucket_size(df, keys):
        max_bucket_sizes.append(
            df.groupBy(*keys).count().agg(F.max("count")).first()[0]
        )
        return pairs_within(df, keys)

    monkeypatch.setattr(matching, "pairs_within", record_max_bucket_size)
    matches_df = matching.find_similar_names(
        make_df(
            spark, zip(names + [variant for _, variant in true_pairs]), "name STRING"
        )
    )
    assert collect_sorted(matches_df) == sorted(
        (variant, name, 2) for name, variant in true_pairs
    )
    assert max_bucket_sizes[0] <= matching.DIRECT_COMPARISON_LIMIT


def test_hop_distances_converge_quickly_for_hub_with_long_chain(spark, monkeypatch):
    session = spark.newSession()
    calls = []
    original_settle = graphs._settle
    session.conf.set(graphs.TASK_EDGES_SETTING, "400")
    monkeypatch.setattr(
        graphs, "_settle", lambda *args: calls.append(1) or original_settle(*args)
    )
    chain = range(1001)
    cycle = [0, *range(2001, 2100), 0]
    leaves = range(3000, 3300)
    edges = [
        *pairwise(chain),
        *pairwise(cycle),
        *((0, leaf) for leaf in leaves),
        *pairwise(range(-50, 0)),
    ]
    distances_df = graphs.hop_distances(
        make_df(session, edges, "a BIGINT, b BIGINT"),
        make_df(session, [(0,)], "node BIGINT"),
    )
    cycle_distances = [
        (2000 + offset, min(offset, 100 - offset)) for offset in range(1, 100)
    ]
    assert collect_sorted(distances_df) == [
        *zip(chain, chain),
        *cycle_distances,
        *((leaf, 1) for leaf in leaves),
    ]
    assert 3 < len(calls) < 12


def test_phrase_mining_limits_shuffle_bytes_when_all_bigrams_are_frequent(spark):
    texts = random_lines(2000, 20, 25)
    get_shuffle_bytes = track_shuffle_bytes(spark)
    assert collect_sorted(
        phrases.maximal_frequent_phrases(make_lines_df(spark, texts))
    ) == reference_maximal_phrases(texts, 10)
    assert get_shuffle_bytes() < 100 * 40_000


def make_single_block_names():
    rng = random.Random(10)
    names = [f"A{rng.randbytes(7).hex()} Costa" for _ in range(1000)]
    return names, [name + "s" for name in names[:20]]


def test_edit_keys_are_shuffled_only_when_block_exceeds_task_limit(spark, monkeypatch):
    (names, variants), get_shuffle_bytes = (
        make_single_block_names(),
        track_shuffle_bytes(spark),
    )
    names_df = make_df(spark, zip(names + variants), "name STRING")
    expected = sorted(zip(names, variants, [1] * 20))
    assert collect_sorted(
        matching.find_similar_names(names_df)
    ) == expected and get_shuffle_bytes() < 500 * len(names)
    monkeypatch.setattr(matching, "TASK_NAMES", 500)
    assert collect_sorted(matching.find_similar_names(names_df)) == expected


def test_clustering_large_block_limits_shuffle_bytes_per_name(spark):
    (names, variants), get_shuffle_bytes = (
        make_single_block_names(),
        track_shuffle_bytes(spark),
    )
    clusters_df = matching.name_clusters(
        blocking.count_names(make_df(spark, zip(names + variants), "name STRING"))
    )
    assert collect_sorted(clusters_df.where("name <> canonical_name")) == sorted(
        zip(variants, names, [2] * 20)
    )
    assert get_shuffle_bytes() < 1000 * len(names)


def test_linkage_prunes_candidates_sharing_only_their_rarest_terms(spark, monkeypatch):
    rng = random.Random(11)
    words = [f"w{number}" for number in range(40)]
    candidate_counts = []
    titles = [
        f"first{n % 10} second{n % 10} {' '.join(rng.sample(words, 12))}"
        for n in range(1000)
    ]

    def record_candidate_count(df, lookup_df, on, **kwargs):
        if on == "bag_id":
            candidate_counts.append(df.count())
        return lookup(df, lookup_df, on, **kwargs)

    monkeypatch.setattr(linkage, "lookup", record_candidate_count)
    catalogue_df = make_df(spark, enumerate(titles[:500]), "doc_id BIGINT, text STRING")
    matches_df = linkage.link_texts(
        make_lines_df(spark, [f"{titles[7]} revisited", *titles[500:]]), catalogue_df
    )
    assert collect_sorted(matches_df) == [(1, 7, 14 / 15)] and candidate_counts[0] < 500


@pytest.mark.parametrize("start", ["#", None])
def test_count_ngrams_partitions_large_input_without_changing_counts(
    spark, monkeypatch, start
):
    lines = [*random_lines(200, 12, 9), "", None, "# é #", "word1"]
    texts_df = make_df(
        spark,
        [([None, "x", "y"][n % 3], line) for n, line in enumerate(lines)],
        "lang STRING, line STRING",
    )
    expected = collect_sorted(
        ngrams.count_ngrams(texts_df, sizes=[1, 2, 4], start=start, by=["lang"])
    )
    monkeypatch.setattr(ngrams, "TEXT_BYTES_PER_TASK", 1000)
    counts_df = ngrams.count_ngrams(texts_df, sizes=[1, 2, 4], start=start, by=["lang"])
    assert collect_sorted(counts_df) == expected
    assert (
        max(n for _, n in counts_df.groupBy(spark_partition_id()).count().collect())
        < len(expected) / 10
    )


def test_early_pruning_of_rare_contexts_preserves_continuations(spark, monkeypatch):
    texts_df = make_lines_df(spark, random_lines(200, 12, 12))
    unpruned_df = ngrams.count_ngrams(texts_df)
    monkeypatch.setattr(ngrams, "TEXT_BYTES_PER_TASK", 2000)
    pruned_df = ngrams.count_ngrams(texts_df, min_context=ngrams.MIN_CONTEXT)
    assert pruned_df.count() < 0.7 * unpruned_df.count()
    assert collect_sorted(ngrams.continuations(pruned_df)) == collect_sorted(
        ngrams.continuations(unpruned_df)
    )


def test_dense_cluster_is_reduced_to_about_one_edge_per_name(spark, monkeypatch):
    names = [
        f"A{a}{b} Costa" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"
    ]
    edge_counts = []

    def record_edge_count(edges_df):
        edge_counts.append(edges_df.count())
        return graphs.connected_components(edges_df)

    monkeypatch.setattr(matching, "connected_components", record_edge_count)
    clusters_df = matching.name_clusters(
        blocking.count_names(make_df(spark, zip(names), "name STRING"))
    )
    assert collect_sorted(clusters_df) == [
        (name, names[0], len(names)) for name in names
    ] and edge_counts[0] < len(names)


def test_clustering_handles_mixed_block_sizes(spark):
    (names, variants), small_block = make_single_block_names(), ["Eva Lund", "Eve Lund"]
    clusters_df = matching.name_clusters(
        blocking.count_names(
            make_df(spark, zip(names + variants + small_block), "name STRING")
        )
    )
    expected = [*sorted(zip(variants, names, [2] * 20)), ("Eve Lund", "Eva Lund", 2)]
    assert collect_sorted(clusters_df.where("name <> canonical_name")) == expected


def test_spanning_forest_preserves_connectivity_above_task_edge_limit(spark):
    num_edges = 3 * graphs.DEFAULT_TASK_EDGES // 2
    chain_df = spark.range(num_edges, numPartitions=1).selectExpr(
        "id", "id + 1 AS following"
    )
    components_df = graphs.connected_components(graphs.spanning_edges(chain_df))
    assert collect_sorted(
        components_df.groupBy("component").count().select("count")
    ) == [(num_edges + 1,)]
