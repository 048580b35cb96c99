"""Tests comparing pruned candidate pairs with all pairs that share a blocking key. All names are synthetic."""

from __future__ import annotations

import json
import random
from itertools import combinations

from tallygram.operators.meta_blocking import (
    REPORT_FILE,
    PruningSettings,
    publish_pruned_pairs,
)
from tallygram.plans.names import pruned_name_pairs
from tallygram.sources.tables import SCHEMAS
from tests.builders import make_df, misspell, collect_sorted


def share_a_block(a, b):
    last_a = a.split(" ")[-1]
    last_b = b.split(" ")[-1]
    return last_a == last_b or (
        min(len(last_a), len(last_b)) > 2 and a[0] + last_a[:3] == b[0] + last_b[:3]
    )


def test_pruning_keeps_high_recall_with_skewed_block(spark, at_scale, tmp_path):
    rng = random.Random(1)

    def random_name():
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)
        ).capitalize()

    surnames, mentions, true_pairs = (
        ["Costa"] * 30 + [random_name() for _ in range(60)],
        ["Li", "1 2"],
        set(),
    )
    for given_name, surname in [
        (random_name(), rng.choice(surnames)) for _ in range(500)
    ]:
        name = f"{given_name} {surname}"
        variants = {
            f"{given_name[0]}. {surname}",
            f"{misspell(given_name, 1, rng)} {surname}",
            name + "x",
        } - {name}
        mentions += [name] * 4 + sorted(variants)
        true_pairs |= {tuple(sorted([name, variant])) for variant in variants}
    names = sorted(set(mentions))
    all_pairs = {pair for pair in combinations(names, 2) if share_a_block(*pair)}
    labelled_pairs = [(0, f" {b}", a, True) for a, b in true_pairs] + [
        (0, "No Costa", names[9], True),
        (0, *min(true_pairs), False),
    ]

    def prune(session, names, judgements, subdir):
        input_dfs = make_df(session, zip(names), "name STRING"), make_df(
            session, judgements, SCHEMAS["name_judgements"]
        )
        return publish_pruned_pairs(
            *input_dfs, str(tmp_path / subdir), PruningSettings(pairs_per_name=2)
        )

    pairs_df, report = prune(spark, mentions, labelled_pairs, "judged")
    retained_pairs = [row[:2] for row in collect_sorted(pairs_df)]
    assert (
        set(retained_pairs) <= all_pairs
        and len(set(retained_pairs))
        == len(retained_pairs)
        == 2 * len(names)
        < len(all_pairs) / 19
    )
    assert (report.pairs_before, report.pairs_after) == (
        len(all_pairs),
        len(retained_pairs),
    )
    assert (
        report.true_pairs == len(true_pairs & all_pairs)
        and report.recall
        == len(true_pairs & {*retained_pairs}) / report.true_pairs
        > 0.9
    )
    assert (
        json.loads((tmp_path / "judged" / REPORT_FILE).read_text())["recall"]
        == report.recall
    )
    assert collect_sorted(
        prune(at_scale, mentions[::-1], [], "unjudged")[0]
    ) == collect_sorted(pairs_df)


def test_pruned_name_pairs_are_ordered_and_share_a_block(spark, tables):
    pairs = pruned_name_pairs(spark, tables).collect()
    assert all(
        a.encode() < b.encode() and share_a_block(a, b) and weight is not None
        for a, b, weight in pairs
    )
