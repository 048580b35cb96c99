"""Reference implementations of the queries over forum dumps, posts and users."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from tests.builders import reference_clean_body, plain_tokens
from tests.plain.rules import (
    group_by_owner,
    correlation,
    distinct_posts,
    first,
    group_by_key,
    parse_integer,
    parse_xml_row,
    compute_summary_stats,
    build_user_lookup,
)


def _records(lines):
    return [
        record
        for row in sorted(lines, key=lambda row: row.line_id)
        if (record := parse_xml_row(row.line)) is not None
    ]


def _get_latest_records(lines):
    return {
        parse_integer(record["Id"]): record
        for record in _records(lines)
        if parse_integer(record.get("Id")) is not None
    }


def _has_invalid_integer(record, *field_names):
    return any(
        record.get(name) and parse_integer(record[name]) is None for name in field_names
    )


def _parse_creation_date(record):
    try:
        return datetime.strptime(record.get("CreationDate", ""), "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None


def _total(posts):
    return sum(post.score for post in posts)


def dump_attribute_profile(post_dump, user_dump):
    for dump, records in (
        ("post_dump", _records(post_dump)),
        ("user_dump", _records(user_dump)),
    ):
        for name, values in group_by_key(
            pair for record in records for pair in record.items()
        ).items():
            value_stats = (
                values.count(""),
                sum(parse_integer(value) is not None for value in values),
                len(set(values)),
            )
            yield dump, name, len(values), len(records) - len(
                values
            ), *value_stats, max(map(len, values))


def dump_validation(post_dump, user_dump):
    def validate_lines(lines):
        seen_ids = set()
        for row in sorted(lines, key=lambda row: row.line_id):
            record = parse_xml_row(row.line)
            if record is None:
                status = (
                    "cut_short"
                    if row.line.strip(" \t").startswith("<row ")
                    else "not_row"
                )
            elif _has_invalid_integer(
                record, "Id", "OwnerUserId", "Score", "ViewCount", "UpVotes"
            ):
                status = "bad_number"
            elif not record.get("Id"):
                status = "no_id"
            else:
                status = "repeated_id" if int(record["Id"]) in seen_ids else "ok"
                seen_ids.add(int(record["Id"]))
            yield (row.file_name, status), row.line_id

    for dump, lines in (("post_dump", post_dump), ("user_dump", user_dump)):
        yield from (
            (dump, *key, len(ids), min(ids))
            for key, ids in group_by_key(validate_lines(lines)).items()
        )


def question_threads(post_dump):
    posts = _get_latest_records(post_dump)
    ids_by_type = group_by_key(
        (parse_integer(record.get("PostTypeId")), post_id)
        for post_id, record in posts.items()
    )
    answers = group_by_key(
        (parse_integer(posts[post_id].get("ParentId")), post_id)
        for post_id in ids_by_type[2]
    )
    for question_id in {*ids_by_type[1], *answers} - {None}:
        question, answer_ids = (
            posts[question_id] if question_id in ids_by_type[1] else {}
        ), answers[question_id]
        owners = {parse_integer(posts[i].get("OwnerUserId")) for i in answer_ids} - {
            None
        }
        scores = [(parse_integer(posts[i].get("Score")), i) for i in answer_ids]
        *_, best_answer_id = min(
            ((score is None, -(score or 0), i) for score, i in scores), default=[None]
        )
        asked_at = _parse_creation_date(question)
        first_answer_at = min(
            filter(None, (_parse_creation_date(posts[i]) for i in answer_ids)),
            default=None,
        )
        response_time_ms = (
            asked_at
            and first_answer_at
            and (first_answer_at - asked_at) // timedelta(milliseconds=1)
        )
        yield question_id, bool(question), question.get("Title"), len(answer_ids), len(
            owners
        ), best_answer_id, response_time_ms


def replace_report(post_dump):
    def extract_features(record):
        body_len = (
            len(reference_clean_body(record["Body"]))
            if "Body" in record and record.get("ViewCount")
            else 0.5
        )
        return (
            len(record["Title"]) if "Title" in record else 0.5,
            float(record.get("Score") or 0.5),
            body_len,
        )

    def build_report(lines):
        valid_records = (
            record
            for record in _records(lines)
            if not _has_invalid_integer(record, "OwnerUserId", "Score", "ViewCount")
        )
        features_by_owner = group_by_key(
            (int(record["OwnerUserId"]), extract_features(record))
            for record in valid_records
            if record.get("OwnerUserId")
        )
        return {
            owner: [
                len(posts),
                *compute_summary_stats(post[0] for post in posts),
                correlation([post[1:] for post in posts]),
            ]
            for owner, posts in features_by_owner.items()
        }

    metrics = (
        "countPosting",
        "average",
        "median",
        "minimal",
        "maximal",
        "corScoreViewCount",
    )
    previous_report = build_report(
        [row for row in post_dump if row.received_at.isoformat() < "2025-07-01"]
    )
    for owner, new_stats in build_report(post_dump).items():
        old_stats = previous_report.get(owner, [None] * 6)
        if old_stats[0] != new_stats[0]:
            yield from ((owner, *row) for row in zip(metrics, old_stats, new_stats))


def observed_user_post_stats(forum_posts):
    for owner, posts in group_by_owner(forum_posts).items():
        title_lengths = [len(post.title) for post in distinct_posts(posts, "title")]
        pairs = [
            (post.score, post.view_count)
            for post in distinct_posts(posts, "score", "view_count")
        ]
        yield owner, len(posts), len(title_lengths), *compute_summary_stats(
            title_lengths
        ), len(pairs), correlation(pairs)


def user_ranking(forum_posts, forum_users):
    posts_by_owner = group_by_owner(forum_posts, "score")
    users = build_user_lookup(forum_users)
    totals = list(map(_total, posts_by_owner.values()))
    for (owner, posts), total in zip(posts_by_owner.items(), totals):
        higher_count = sum(other > total for other in totals)
        lower_count = sum(other < total for other in totals)
        yield owner, users[owner][0], len(
            posts
        ), total, 1 + higher_count, lower_count / len(totals)


def top_posts_per_user(forum_posts):
    for owner, posts in group_by_owner(forum_posts, "score").items():
        for rank, top_post in first(
            3,
            posts,
            lambda p: (-p.score, p.view_count is None, -(p.view_count or 0), p.post_id),
        ):
            yield owner, rank, top_post.post_id, top_post.score, top_post.title, compute_summary_stats(
                post.score for post in posts
            )[
                1
            ]


def join_coverage(forum_posts, forum_users):
    posts = group_by_owner(forum_posts)
    users = group_by_key(
        (user.user_id, (user.display_name, user.up_votes)) for user in forum_users
    )
    for user_id in {*posts, *users}:
        versions = {
            (name, votes)
            for name, votes in users[user_id]
            if name and votes is not None
        }
        checks = {
            "no_user": users[user_id],
            "incomplete_user": versions,
            "no_posts": posts[user_id],
        }
        status = next(
            (
                failure_status
                for failure_status, matches in checks.items()
                if not matches
            ),
            "matched",
        )
        yield user_id, len(posts[user_id]), len(users[user_id]), len(versions), status


def post_feature_correlations(forum_posts):
    features = [
        {
            "body_len": (
                None if post.body is None else len(reference_clean_body(post.body))
            ),
            "score": post.score,
            "title_len": None if post.title is None else len(post.title),
            "view_count": post.view_count,
        }
        for post in distinct_posts(forum_posts)
    ]
    for a, b in combinations(["body_len", "score", "title_len", "view_count"], 2):
        pairs = [
            (post[a], post[b]) for post in features if None not in (post[a], post[b])
        ]
        yield a, b, len(pairs), correlation(pairs), correlation(pairs, "ranked")


def monthly_user_activity(forum_posts):
    for owner, posts in group_by_owner(forum_posts, "score").items():
        cumulative_posts = []
        for month, monthly_posts in sorted(
            group_by_key(
                (post.created_at.date().replace(day=1), post) for post in posts
            ).items()
        ):
            cumulative_posts += monthly_posts
            yield owner, month, len(monthly_posts), _total(monthly_posts) / len(
                monthly_posts
            ), len(cumulative_posts), _total(cumulative_posts)


def post_stats_rollup(forum_posts):
    groups = group_by_key(
        ((period, category), post)
        for post in distinct_posts(forum_posts)
        for period in (f"{post.created_at:%Y-%m}", f"{post.created_at:%Y}", "all")
        for category in ("untitled" if post.title is None else "titled", "all")
    )
    return [
        (
            *key,
            len(posts),
            len(group_by_owner(posts)),
            *compute_summary_stats(p.score for p in posts),
        )
        for key, posts in groups.items()
    ]


def scores_by_upvote_band(forum_posts, forum_users):
    def get_upvote_band(votes):
        return -1 if votes is None else len(str(votes)) * (votes > 0)

    users = build_user_lookup(forum_users)
    scored_posts = distinct_posts(forum_posts, "owner_user_id", "score")
    for band, posts in group_by_key(
        (get_upvote_band(users[post.owner_user_id][1]), post) for post in scored_posts
    ).items():
        yield band, len(group_by_owner(posts)), len(posts), *compute_summary_stats(
            post.score for post in posts
        )[:2]


def user_top_terms(forum_posts):
    owner_posts = group_by_owner(forum_posts, "title").items()
    term_counts_by_owner = {
        owner: Counter(term for post in posts for term in set(plain_tokens(post.title)))
        for owner, posts in owner_posts
    }
    owner_count = sum(map(bool, term_counts_by_owner.values()))
    owner_count_by_term = Counter(
        term for terms in term_counts_by_owner.values() for term in terms
    )
    for owner, terms in term_counts_by_owner.items():
        tfidf_rows = [
            (term, n, n * math.log(owner_count / owner_count_by_term[term]))
            for term, n in terms.items()
        ]
        for rank, top_term in first(
            5, tfidf_rows, lambda row: (-round(row[2], 6), row[0])
        ):
            yield owner, rank, *top_term


def search_experts(forum_posts, forum_users, search_queries):
    users = build_user_lookup(forum_users)
    for query in search_queries:
        query_terms = set(plain_tokens(query.query_text))
        matching_posts = [
            post
            for post in forum_posts
            if query_terms
            and query_terms <= set(plain_tokens(reference_clean_body(post.body or "")))
        ]
        for rank, (owner, posts) in first(
            5,
            group_by_owner(matching_posts, "score").items(),
            lambda row: (-_total(row[1]), row[0]),
        ):
            yield query.query_id, rank, owner, len(posts), _total(posts), users[owner][
                0
            ]


def stream_user_activity(post_dump, forum_users):
    users = build_user_lookup(forum_users)
    owner_scores = [
        (parse_integer(record.get("OwnerUserId")), parse_integer(record.get("Score")))
        for record in _get_latest_records(post_dump).values()
    ]
    for owner, scores in group_by_key(
        pair for pair in owner_scores if None not in pair
    ).items():
        yield owner, users[owner][0], len(scores), sum(scores) / len(scores), users[
            owner
        ][1]


def stream_daily_post_stats(forum_posts):
    for day, posts in group_by_key(
        (post.created_at.date(), post) for post in distinct_posts(forum_posts)
    ).items():
        on_time_scores = [
            post.score
            for post in posts
            if post.loaded_at - post.created_at <= timedelta(hours=24)
        ]
        mean_score, _, min_score, max_score = compute_summary_stats(on_time_scores)
        yield day, len(on_time_scores), len(posts) - len(
            on_time_scores
        ), mean_score, min_score, max_score
