"""Reference implementations for name blocking, matching and the co-author graph."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

from tests.builders import edit_distance
from tests.plain.rules import (
    block_keys,
    group_by_block_key,
    group_by_key,
    count_mentions,
    parse_names,
)


def _split_name(name):
    return [word for word in name.split(" ") if word]


def _build_coauthor_graph(lines):
    edges = {
        (a, b)
        for row in lines
        for a in parse_names(row.line)
        for b in parse_names(row.line)
        if a and b and a != b
    }
    return group_by_key(edges)


def _compute_hop_distances(start, graph):
    distances, queue = {start: 0}, [start]
    for name in queue:
        unvisited = [
            neighbour for neighbour in graph[name] if neighbour not in distances
        ]
        distances.update(dict.fromkeys(unvisited, distances[name] + 1))
        queue += unvisited
    return distances


def name_blocks(name_lines):
    counts = Counter(name for row in name_lines for name in parse_names(row.line))
    return [
        (key, name, counts[name], len(names))
        for key, names in group_by_block_key(counts).items()
        for name in names
    ]


def normalized_name_blocks(name_lines):
    normalized = (
        " ".join(_split_name(re.sub("[-.]", " ", re.sub("[0-9]", "", name)).lower()))
        for name in count_mentions(name_lines)
    )
    return [
        (key, name, n)
        for name, n in Counter(normalized).items()
        if name
        for key in block_keys(name)
    ]


def block_size_profile(name_lines):
    keys_by_size = group_by_key(
        ((key[:2], len(names)), key)
        for key, names in group_by_block_key(count_mentions(name_lines)).items()
    )
    return [
        (rule, n, len(keys), len(keys) * n * (n - 1) // 2, min(keys))
        for (rule, n), keys in keys_by_size.items()
    ]


def batch_name_probes(name_lines, name_probes):
    for key, names in group_by_block_key(count_mentions(name_lines)).items():
        yield from (
            (probe.probe_id, key, name)
            for probe in name_probes
            if probe.probe_name in names
            for name in names
        )


def sorted_neighbour_pairs(name_lines):
    sorted_names = sorted(
        (name.split(" ")[-1], name) for name in count_mentions(name_lines)
    )
    return [
        (a[1], b[1], offset, a[0] == b[0])
        for offset in (1, 2, 3)
        for a, b in zip(sorted_names, sorted_names[offset:])
    ]


def blocking_recall(name_judgements):
    def get_block_keys(name):
        name = name.strip("".join(map(chr, range(33))))
        return block_keys(name) if name else set()

    labelled_pairs = [
        (row.same_person, get_block_keys(row.name_a) & get_block_keys(row.name_b))
        for row in name_judgements
    ]
    n_matches = sum(is_match is True for is_match, _ in labelled_pairs)
    for rule, prefix in (("s1", "s1"), ("s2", "s2"), ("either", "s")):
        label_counts = Counter(
            is_match
            for is_match, shared_keys in labelled_pairs
            if any(key.startswith(prefix) for key in shared_keys)
        )
        metrics = (
            label_counts[True] / divisor if divisor else None
            for divisor in (n_matches, label_counts[True] + label_counts[False])
        )
        yield rule, n_matches, label_counts[True], label_counts[False], *metrics


def name_clusters(name_lines):
    counts = count_mentions(name_lines)
    candidate_pairs = {
        (a, b)
        for names in group_by_block_key(counts).values()
        for a in names
        for b in names
        if a[0] == b[0]
    }
    match_graph = group_by_key(
        pair for pair in candidate_pairs if edit_distance(*pair) <= 2
    )
    for name in counts:
        cluster = _compute_hop_distances(name, match_graph)
        yield name, min(cluster, key=lambda member: (-counts[member], member)), len(
            cluster
        )


def abbreviated_name_resolution(name_lines):
    counts = count_mentions(name_lines)
    name_parts = {
        name: _split_name(name) for name in counts if len(_split_name(name)) > 1
    }
    middle_initials = {
        name: [word[0] for word in parts[1:-1]] for name, parts in name_parts.items()
    }
    abbreviated = {name for name, parts in name_parts.items() if parts[0][1:] == "."}
    for name in abbreviated:
        candidates = (
            full
            for full in name_parts.keys() - abbreviated
            if (full[0], name_parts[full][-1]) == (name[0], name_parts[name][-1])
        )
        matches = [
            full
            for full in candidates
            if middle_initials[name] in ([], middle_initials[full])
        ]
        yield name, len(matches), min(
            matches, key=lambda full: (-counts[full], full), default=None
        )


def shared_coauthor_pairs(name_lines):
    coauthors = {
        name: set(neighbours)
        for name, neighbours in _build_coauthor_graph(name_lines).items()
    }
    for a, b in combinations(sorted(coauthors), 2):
        n_shared = len(coauthors[a] & coauthors[b])
        if n_shared >= 2 and block_keys(a) & block_keys(b):
            yield a, b, n_shared, n_shared / len(coauthors[a] | coauthors[b])


def coauthor_distance(name_lines):
    distances = _compute_hop_distances(
        "Zoéra T. Valdrimek", _build_coauthor_graph(name_lines)
    )
    return [(name, distances.get(name)) for name in count_mentions(name_lines)]


def stream_name_blocks(name_lines):
    mentions = [
        (name, row.received_at) for row in name_lines for name in parse_names(row.line)
    ]
    for key, block in group_by_key(
        (key, mention) for mention in mentions for key in block_keys(mention[0])
    ).items():
        names, timestamps = zip(*block)
        yield key, len(set(names)), len(names), min(timestamps)
