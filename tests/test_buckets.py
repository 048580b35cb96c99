"""Test bucketed tables, and check rankings of new posts against a brute-force comparison with historical posts."""

from __future__ import annotations

import random
import re

import pytest

from tallygram import cli
from tallygram.jobs import standing
from tallygram.sources.tables import SCHEMAS
from tests.builders import (
    make_df,
    physical_plan,
    make_post,
    make_posts_df,
    collect_sorted,
)


def find_exchanges(df):
    return re.findall(r"^\(\d+\) (\w*Exchange)", physical_plan(df), re.MULTILINE)


def test_ranks_posts_against_skewed_owner_history(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    owners = [7] * 6 + [None, -1, 8, 9]
    scores = [None, *range(-2000, 2000)]
    history_posts = [
        make_post(post_id, rng.choice(owners), rng.choice(scores))
        for post_id in range(8000)
    ]
    batch = [
        make_post(10_000 + i, 7, score)
        for i, score in enumerate([*scores, -(2**63), 2**63 - 1])
    ]
    batch += [
        make_post(20_000 + i, owner, score)
        for i, (owner, score) in enumerate([(None, 1), (8, 0), (10, 5)])
    ]
    users_df = make_df(
        spark,
        [(7, "Ann", 1), (7, "Ann", 2), (8, "", 3), (10, "New", 0)],
        SCHEMAS["forum_users"],
    )
    standing.store_history(
        make_posts_df(spark, history_posts + history_posts[:99]),
        users_df,
        str(tmp_path / "history"),
    )

    expected = []
    scores_by_owner = {
        owner: [
            row[2] for row in history_posts if row[1] == owner and row[2] is not None
        ]
        for owner in (7, 8)
    }
    for post_id, owner, score, *_ in batch:
        owner_scores, user = scores_by_owner.get(owner, []), {
            7: ("Ann", 2),
            10: ("New", 0),
        }.get(owner, (None, None))
        n_lower = (
            None if score is None else sum(other < score for other in owner_scores)
        )
        expected.append(
            (
                post_id,
                owner,
                *user,
                len(owner_scores),
                (
                    pytest.approx(sum(owner_scores) / len(owner_scores))
                    if owner_scores
                    else None
                ),
                n_lower,
            )
        )

    history = standing.open_history(spark, str(tmp_path / "history"))
    captured_dfs = []
    original_lookup = standing.lookup
    monkeypatch.setattr(
        standing,
        "lookup",
        lambda *args, **kwargs: captured_dfs.append(args[1])
        or original_lookup(*args, **kwargs),
    )
    ranked_dfs = [
        standing.rank_posts_against_history(history, make_posts_df(spark, half * 2))
        for half in (batch[::2], batch[1::2])
    ]
    assert collect_sorted(ranked_dfs[0].union(ranked_dfs[1])) == expected
    # The batch is shuffled twice, to count and then repartition it. Neither bucketed table is shuffled.
    assert (
        find_exchanges(captured_dfs[0]) == ["Exchange"] * 2
        and physical_plan(captured_dfs[0]).count("Bucketed: true") == 2
    )


def test_incremental_history_matches_full_rebuild(spark, tmp_path):
    rng = random.Random(3)
    owners = [7] * 6 + [None, -1, 8, 9]
    scores = [None, *range(-2000, 2000)]
    history_posts = [
        make_post(post_id, rng.choice(owners), rng.choice(scores))
        for post_id in range(5000)
    ]
    batch = [
        make_post(5000 + i, rng.choice([7, 7, 7, 8, 10, None]), rng.choice(scores))
        for i in range(3000)
    ]
    batch += [make_post(9000, 7, -(2**63)), make_post(9001, 7, 2**63 - 1)]
    users = [(7, "Ann", 1), (8, "Bo", 3)]
    user_updates = [(7, "Anne", 0), (8, "", 4), (10, "New", 0)]
    incremental_path, new_posts_path, new_users_path = (
        str(tmp_path / name) for name in ("grown", "posts", "users")
    )
    standing.store_history(
        make_posts_df(spark, history_posts),
        make_df(spark, users, SCHEMAS["forum_users"]),
        incremental_path,
    )
    make_posts_df(spark, batch * 2).write.parquet(new_posts_path)
    make_df(spark, user_updates, SCHEMAS["forum_users"]).write.parquet(new_users_path)
    for _ in range(2):
        cli.main(
            [
                "extend-history",
                incremental_path,
                new_posts_path,
                "march",
                "--users",
                new_users_path,
            ]
        )
    compacted_path = str(tmp_path / "compacted")
    cli.main(["compact-history", incremental_path, compacted_path, "--buckets", "5"])
    cli.main(["extend-history", compacted_path, new_posts_path, "march"])

    all_users_df = make_df(
        spark, [user_updates[0], users[1], user_updates[2]], SCHEMAS["forum_users"]
    )
    rebuilt_history = standing.store_history(
        make_posts_df(spark, history_posts + batch),
        all_users_df,
        str(tmp_path / "whole"),
    )
    for actual, expected in zip(
        standing.open_history(spark, incremental_path), rebuilt_history
    ):
        assert collect_sorted(actual.read()) == collect_sorted(expected.read())
    for actual, expected in zip(
        standing.open_history(spark, compacted_path), rebuilt_history
    ):
        assert actual.buckets == 5 and collect_sorted(
            actual.matching(expected.scan())
        ) == collect_sorted(expected.read())
    assert not list(tmp_path.glob("compacted/*/update-*"))
