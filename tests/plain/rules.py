"""Helpers shared by the reference implementations. Python sorts strings by code point, matching UTF-8 byte order."""

from __future__ import annotations

import re
import statistics
from collections import Counter, defaultdict

from tests.builders import reference_ngrams


def parse_integer(text):
    return int(text) if re.fullmatch("-?[0-9]{1,18}", text or "") else None


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def first(k, items, key):
    return enumerate(sorted(items, key=key)[:k], 1)


def extract_ngrams(text):
    return [(n, ngram) for n in (2, 3, 4) for ngram in reference_ngrams(text, n)]


def parse_numbered_lines(lines):
    """Return the ID and full text of each well-formed line."""
    parts = (row.line.partition(":") for row in lines)
    return [
        (parse_integer(raw_id), text)
        for raw_id, _, text in parts
        if parse_integer(raw_id) is not None
    ]


def parse_xml_row(line):
    """Return the XML attributes as a dict, or None if the line is not a complete row element."""
    line = line.strip(" \t")
    return (
        dict(re.findall(r'(\w+)="([^"]*)"', line))
        if line.startswith("<row ") and line.endswith("/>")
        else None
    )


def parse_names(line):
    fields = line.split(",")
    while line and fields and not fields[-1]:
        fields.pop()
    return (
        [field.strip("".join(map(chr, range(33)))) for field in fields]
        if len(fields) <= 2
        else []
    )


def count_mentions(lines):
    return Counter(name for row in lines for name in parse_names(row.line) if name)


def block_keys(name):
    surname = name.split(" ")[-1]
    return (
        {f"s1_{surname}", f"s2_{name[0]}{surname[:3]}"}
        if len(surname) >= 3
        else {f"s1_{surname}"}
    )


def group_by_block_key(names):
    return group_by_key((key, name) for name in names for key in block_keys(name))


def distinct_posts(posts, *required_columns):
    deduplicated = {post.post_id: post for post in posts}.values()
    return [
        post
        for post in deduplicated
        if all(getattr(post, column) is not None for column in required_columns)
    ]


def group_by_owner(posts, *required_columns):
    return group_by_key(
        (post.owner_user_id, post)
        for post in distinct_posts(posts, "owner_user_id", *required_columns)
    )


def build_user_lookup(users):
    """Map each user ID to its greatest valid (display_name, up_votes) pair; unknown IDs map to (None, None)."""
    valid_users = [
        user for user in users if user.display_name and user.up_votes is not None
    ]
    versions_by_id = group_by_key(
        (user.user_id, (user.display_name, user.up_votes)) for user in valid_users
    )
    return defaultdict(
        lambda: (None, None),
        {user_id: max(versions) for user_id, versions in versions_by_id.items()},
    )


def compute_summary_stats(values):
    values = [value for value in values if value is not None]
    return (
        (statistics.fmean(values), statistics.median(values), min(values), max(values))
        if values
        else (None,) * 4
    )


def correlation(pairs, method="linear"):
    columns = list(zip(*pairs))
    return (
        statistics.correlation(*columns, method=method)
        if pairs and all(len(set(c)) > 1 for c in columns)
        else 0.0
    )
