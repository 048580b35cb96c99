"""Tests that merges are idempotent and recover from interruptions. All posts and users are synthetic."""

from __future__ import annotations

import pytest

from tallygram.jobs.merges import (
    IndexStore,
    NgramStore,
    OwnerStatisticsStore,
    PostStore,
    UserStore,
)
from tallygram.sources.tables import SCHEMAS
from tests.builders import (
    make_df,
    make_lines_df,
    make_post,
    make_posts_df,
    collect_sorted,
    utc,
    make_xml_row,
)


def test_post_upsert_updates_only_when_strictly_newer(spark, tmp_path, stop_once):
    store = PostStore(spark, str(tmp_path))
    existing = [
        make_post(post_id, 1, title="old", active=utc(2023, 1, 1))
        for post_id in (1, 1, 2, 3, 4)
    ]
    store.load(make_posts_df(spark, [*existing, make_post(5, 1, title="old")]))
    versions = [
        (1, 2024, None),
        (2, 2023, "equal"),
        (3, 2022, "stale"),
        (5, 2020, "dated"),
    ]
    versions += [(6, 2024, "a"), (6, 2024, "b")]
    lines = [
        make_xml_row(Id=i, LastActivityDate=f"{year}-01-01T00:00:00.000", Title=title)
        for i, year, title in versions
    ]
    dump_df = make_lines_df(
        spark,
        [*lines, make_xml_row(Id=4, Title="undated"), make_xml_row(Title="no id")],
    )

    stop_once(store.posts)
    with pytest.raises(OSError):
        store.merge(dump_df, "dump")
    assert [row.title for row in store.posts.read().collect()] == ["old"] * 5

    merged = collect_sorted(
        store.merge(dump_df, "dump").select("post_id", "title", "action")
    )
    unchanged = [(post_id, "old", "kept") for post_id in (2, 3, 4)]
    assert merged == [
        (1, None, "updated"),
        *unchanged,
        (5, "dated", "updated"),
        (6, "b", "inserted"),
    ]
    assert [row.reason for row in store.quarantine.read().collect()] == ["missing:Id"]
    replayed = collect_sorted(
        store.merge(dump_df, "same-dump").select("post_id", "title", "action")
    )
    assert replayed == [(post_id, title, "kept") for post_id, title, _ in merged]


def test_user_changes_are_logged_once(spark, tmp_path, stop_once):
    store = UserStore(spark, str(tmp_path))
    existing = [(1, "Ann", 1), (2, "Bo", 1), (3, "Cy", 1)]
    store.load(make_df(spark, [*existing, (4, "", 1)], SCHEMAS["forum_users"]))
    incoming = [(1, "Ann", 1), (2, "Bo", 0), (4, "Di", 1)]
    dump_df = make_lines_df(
        spark,
        [
            make_xml_row(Id=user_id, DisplayName=name, UpVotes=votes)
            for user_id, name, votes in incoming
        ],
    )

    stop_once(store.users)
    with pytest.raises(OSError):
        store.merge(dump_df, "dump")
    assert collect_sorted(store.users.read()) == existing

    assert [row[1] for row in collect_sorted(store.merge(dump_df, "dump"))] == [
        "unchanged",
        "updated",
        "absent",
        "inserted",
    ]
    assert {row.action for row in store.merge(dump_df, "same-dump").collect()} == {
        "unchanged",
        "absent",
    }
    assert collect_sorted(store.users.read()) == sorted([*incoming, (3, "Cy", 1)])
    change_log = collect_sorted(
        store.log.read().select("user_id", "action", "old_up_votes")
    )
    assert change_log == [(2, "updated", 1), (4, "inserted", None)]


def test_index_adds_and_drops_terms_at_min_docs_threshold(spark, tmp_path, stop_once):
    store = IndexStore(spark, str(tmp_path))
    store.merge(
        make_lines_df(
            spark, ["1: a", "2: a b", "3: c", "4: c"], received_at=utc(2025, 2, 1)
        ),
        "first",
    )
    initial_postings = [("a", 1), ("a", 2), ("c", 3), ("c", 4)]
    update_df = make_lines_df(
        spark, ["1: a", "1: b", "3:"], first_id=10, received_at=utc(2025, 3, 1)
    )

    stop_once(store.versions)
    with pytest.raises(OSError):
        store.merge(update_df, "second")
    assert collect_sorted(store.read(min_docs=2)) == initial_postings
    with pytest.raises(RuntimeError, match="stopped"):
        store.compact()

    store.merge(update_df, "second")
    store.merge(update_df, "second-again")
    store.merge(
        make_lines_df(spark, ["3: c"], first_id=20, received_at=utc(2025, 1, 1)),
        "late-and-stale",
    )
    assert collect_sorted(store.read(min_docs=2)) == [("b", 1), ("b", 2)]
    store.compact()
    assert collect_sorted(store.postings.read().drop("delivery")) == collect_sorted(
        store.read(min_docs=1)
    )


def test_ngram_store_records_first_batch_to_reach_min_count(spark, tmp_path):
    store = NgramStore(spark, str(tmp_path), min_count=3)
    batches = {
        "one": ["a"] * 3 + ["b", "c"],
        "two": ["a", "b", "b", "c"],
        "three": ["b", "c", "d"],
    }
    for batch_id, lines in batches.items():
        store.merge(make_lines_df(spark, lines), batch_id)
        store.merge(make_lines_df(spark, lines), batch_id)
        if batch_id == "two":
            store.compact()
    assert collect_sorted(store.frequent()) == [
        ("# a", 4, 1),
        ("# b", 4, 2),
        ("# c", 3, 3),
    ]
    assert ("# d", 1) in collect_sorted(store.totals())


def test_incremental_refresh_rewrites_only_affected_owners(spark, tmp_path, stop_once):
    store = OwnerStatisticsStore(spark, str(tmp_path))
    existing = [
        make_post(1, 1, title="a"),
        make_post(2, 1, title="abc"),
        make_post(3, 2),
    ]
    update_df = make_posts_df(
        spark,
        [
            make_post(4, 1, title="x" * 8),
            make_post(5, 3, title=""),
            make_post(6, None),
            existing[2],
        ]
        * 2,
    )
    store.merge(make_posts_df(spark, existing), "earlier")

    stop_once(store.statistics)
    with pytest.raises(OSError):
        store.merge(update_df, "later")
    expected = [
        (1, 3, 4, 3, 1, 8, "updated"),
        (2, 1, 0.5, 0.5, 0.5, 0.5, "kept"),
        (3, 1, 0, 0, 0, 0, "inserted"),
    ]
    assert collect_sorted(store.merge(update_df, "later")) == expected
    assert collect_sorted(store.statistics.delivery("later").select("user_id")) == [
        (1,),
        (3,),
    ]
    assert collect_sorted(store.merge(update_df, "later-again")) == [
        (*row[:-1], "kept") for row in expected
    ]
