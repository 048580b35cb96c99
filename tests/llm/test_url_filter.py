"""Test URL rules and path templates on synthetic sites."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql.functions import col, expr, lit

from tallygram.llm import queries
from tallygram.llm.path_templates import TreeSettings, fit_template_tree
from tallygram.llm.url_filter import (
    UrlRule,
    has_spam_word,
    classify_urls,
    label_by_content,
)
from tests.builders import make_df, collect_sorted, read_table_rows
from tests.llm.corpus import (
    make_pages_df,
    random_prose,
    random_sentence,
    with_conflicting_columns,
)

URL_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/y#z",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
    ("http://example.org/EN/15", "example.org", "/EN/15", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("ftp://a.com/de/x://b.org/", "a.com", "/de/x://b.org/", "com/de/", "block"),
    ("://com/fr/\n", "com", "/fr/\n", "com/fr/", "allow"),
    ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
    ("http://telecom/de/", "telecom", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def is_junk_page():
    return col("html").contains("WIN")


def reference_purities(rows, parent_purity):
    """Compute the purity of each ``(row_id, segments, is_bad)`` row under a node by building the tree recursively."""

    def get_labels(subset):
        return [is_bad for *_, is_bad in subset if is_bad is not None]

    node_labels, branches = get_labels(rows), {}
    purities = {row_id: parent_purity for row_id, segments, _ in rows if not segments}
    for segment in {segments[0] for _, segments, _ in rows if segments}:
        child_rows = [
            (row_id, segments[1:], is_bad)
            for row_id, segments, is_bad in rows
            if segments[:1] == [segment]
        ]
        label_count = len(get_labels(child_rows))
        bad_rate = sum(node_labels) / max(1, len(node_labels))
        stddev = math.sqrt(
            label_count
            * bad_rate
            * (1 - bad_rate)
            * (1 - label_count / max(1, len(node_labels)))
        )
        z_score = (
            (sum(get_labels(child_rows)) - label_count * bad_rate) / stddev
            if stddev
            else 0
        )
        branches.setdefault(
            "rare" if len(child_rows) < 5 else (z_score >= 2) - (z_score <= -2), []
        ).extend(child_rows)
    for child_rows in branches.values():
        smoothed_total = len(node_labels) + 4
        label_count = len(get_labels(child_rows))
        bad_count = sum(get_labels(child_rows))
        purities |= reference_purities(
            child_rows,
            (
                bad_count
                + 4
                * (parent_purity * smoothed_total - bad_count)
                / (smoothed_total - label_count)
            )
            / (label_count + 4),
        )
    return purities


def test_purities_match_recursive_reference(spark):
    rng, rows = random.Random(2), []
    for row_id in range(1500):
        segments = rng.choices(
            [*"abcdef", "p7", "p81", random_sentence(rng, 1)], k=rng.randint(0, 3)
        )
        is_bad = rng.random() < 0.1 + 0.7 * ("a" in segments) + 0.3 * (
            segments[-1:] == ["b"]
        )
        rows.append(
            (
                row_id,
                rng.choice("hhhg"),
                "/".join(segments),
                rng.choice([is_bad, is_bad, None]),
            )
        )
    all_labels = [is_bad for *_, is_bad in rows if is_bad is not None]
    prior = sum(all_labels) / (len(all_labels) + 4)
    expected = {}
    for host in "hg":
        host_rows = [
            (n, re.findall("[^/]+", re.sub("[0-9]+", "0", path)), is_bad)
            for n, row_host, path, is_bad in rows
            if row_host == host
        ]
        host_labels = [is_bad for *_, is_bad in host_rows if is_bad is not None]
        expected |= reference_purities(
            host_rows, (sum(host_labels) + 4 * prior) / (len(host_labels) + 4)
        )
    urls_df = make_df(
        spark, rows, "number BIGINT, host STRING, path STRING, bad BOOLEAN"
    )
    assert dict(
        fit_template_tree(urls_df)
        .classify(urls_df)
        .select("number", "purity")
        .collect()
    ) == pytest.approx(expected)


def test_blocks_all_bad_sections_on_high_cardinality_host(spark):
    section_expr = "translate(string(id % 2200), '0123456789', 'ghijklmnop')"
    urls_df = spark.range(110_000).selectExpr(
        "id AS page_id", f"'http://wide.test/' || {section_expr} || '/' || id AS url"
    )
    classified_df = classify_urls(urls_df, expr("page_id % 4 = 0"))
    assert classified_df.where("(verdict = 'block') <> (page_id % 4 = 0)").isEmpty()


def test_content_quality_labels_generalise_to_held_out_urls(spark):
    rng, rows, is_junk = random.Random(3), [], {}
    for i in range(400):
        section = rng.choice(["essays", "notes", "offers", "feeds"])
        is_junk[i] = rng.random() < (0.95 if section in ("offers", "feeds") else 0.05)
        text = random_prose(rng, 1, 5)
        text = (
            text.upper().replace(" ", rng.choice(["$$$ ", " | "]))
            if is_junk[i]
            else text
        )
        rows.append(
            (i, f"http://site.test/{section}/{i}", f"<p>{text}" if i % 4 else None)
        )
    classified_df = classify_urls(
        label_by_content(with_conflicting_columns(make_pages_df(spark, rows))),
        col("junk"),
    )
    held_out = classified_df.where("page_id % 4 = 0").collect()
    assert (
        sum((row.verdict == "block") == is_junk[row.page_id] for row in held_out) >= 90
    )
    edge_case_rows = [(None, None, None), *[(1, "u", "")] * 2]
    assert collect_sorted(label_by_content(make_pages_df(spark, edge_case_rows))) == [
        (page_id, url, None) for page_id, url, _ in edge_case_rows
    ]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = make_pages_df(
        spark,
        [(page_id, case[0], "<p>text</p>") for page_id, case in enumerate(URL_CASES)],
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df), is_junk_page(), queries.URL_RULES
    ).drop("template", "purity")
    assert collect_sorted(classified_df) == [
        (page_id, *case[1:]) for page_id, case in enumerate(URL_CASES)
    ]


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_templates_are_generalised_merged_and_blocked(request, session):
    rng = random.Random(1)

    def make_slug():
        return random_sentence(rng, 3).replace(" ", "-")

    good_html = "<p>Plain words &copy; here.</p>"
    junk_html = "<p>WIN!! $$$ &amp;&amp; NOW!!</p>"
    sections = {
        "news": good_html,
        "blog": good_html,
        "tag": junk_html,
        "search": junk_html,
    }
    pages = [
        (f"shop.test/{name}/{make_slug()}", html)
        for name, html in sections.items()
        for _ in range(30)
    ]
    pages += [(f"shop.test/news/{day}.amp", junk_html) for day in range(60)]
    pages += [(f"other.test/tag/{make_slug()}", good_html) for _ in range(30)] + [
        ("small.test/once", junk_html)
    ]
    unfetched_urls = [
        "shop.test/tag/new",
        "shop.test/blog/new",
        "shop.test/news/77.amp",
        "other.test/tag/x",
        "shop.test/",
    ]
    pages += [(url, None) for url in unfetched_urls]
    pages_df = make_pages_df(
        request.getfixturevalue(session),
        [(0, f"http://{url}", html) for url, html in pages],
    )

    results_by_url = {
        row.host + row.path: (row.template, row.verdict)
        for row in classify_urls(pages_df, is_junk_page()).collect()
    }
    assert [results_by_url[url] for url in [*unfetched_urls, "small.test/once"]] == [
        ("/(search|tag)/*", "block"),
        ("/blog/*", "allow"),
        ("/news/{n}.amp", "block"),
        ("/tag/*", "allow"),
        ("/", "allow"),
        ("/*", "allow"),
    ]


def test_spam_words_block_host_but_not_single_article(spark):
    urls = [
        f"http://{host}/news/{n}"
        for host in ("Big-CASINO7.test", "alphabets.test")
        for n in range(20)
    ]
    urls += ["http://alphabets.test/news/casino-opens", None]
    classified_df = classify_urls(
        make_pages_df(spark, [(n, url, None) for n, url in enumerate(urls)]),
        has_spam_word(),
    )
    assert collect_sorted(
        classified_df.where("verdict = 'block'").select("page_id")
    ) == [(n,) for n in range(20)]


def test_purity_is_smoothed_towards_parent_and_applies_to_unseen_urls(spark):
    training_rows = [("h", f"/a/{n}", True) for n in range(12)] + [
        ("h", "/b", False)
    ] * 24
    tree = fit_template_tree(
        make_df(spark, training_rows, "host STRING, path STRING, bad BOOLEAN"),
        TreeSettings(max_depth=1),
    )
    host_purity = (12 + 4 * 0.3) / (36 + 4)
    sibling_purity = 4 * 0.3 / (24 + 4)
    unseen_df = make_df(
        spark,
        [("h", "/a/x/y"), ("h", "/c"), ("new", "/a"), (None, None)],
        "host STRING, path STRING",
    )
    assert [row[2:] for row in collect_sorted(tree.classify(unseen_df))] == [
        ("/", 0.3),
        ("/a/**", pytest.approx((12 + 4 * sibling_purity) / (12 + 4))),
        ("/*", pytest.approx(host_purity)),
        ("/*", 0.3),
    ]


def test_distinguishes_paths_that_differ_only_beyond_max_depth(spark):
    training_rows = [
        ("h", f"/a/b//c/{n}/{suffix}/", suffix == "print")
        for n in range(30)
        for suffix in ("print", "story")
    ]
    tree = fit_template_tree(
        make_df(spark, training_rows, "host STRING, path STRING, bad BOOLEAN"),
        TreeSettings(max_depth=2),
    )
    unseen_df = make_df(
        spark,
        [("h", f"/a/b/c/99/{suffix}") for suffix in ("new", "print", "story")],
        "host STRING, path STRING",
    )
    assert [
        (template, round(purity, 1))
        for *_, template, purity in collect_sorted(tree.classify(unseen_df))
    ] == [
        ("/a/b/**", 0.5),
        ("/a/b/c/{n}/print", 0.9),
        ("/a/b/c/{n}/story", 0.1),
    ]


def test_handles_edge_case_rows(spark):
    oversized_row = 2, "a://d" + "/e" * 50_000, "<script" * 10**5
    pages_df = make_pages_df(
        spark, [(None, None, None), *[(1, "a://b/c", "")] * 2, oversized_row]
    )
    conflicting_rules = [UrlRule("allow", "b"), UrlRule("block", "b")]
    classified_df = classify_urls(
        pages_df, is_junk_page(), conflicting_rules, TreeSettings(max_depth=2)
    ).select("page_id", "verdict")
    assert collect_sorted(classified_df) == [
        (None, "allow"),
        (1, "block"),
        (1, "block"),
        (2, "allow"),
    ]
    assert classify_urls(make_pages_df(spark, []), lit(True)).isEmpty()


def test_sample_pages_are_only_blocked_by_explicit_rules(spark, data_dir):
    classified_df = queries.url_verdicts(spark, data_dir)
    assert classified_df.count() == len(read_table_rows(data_dir, "pages"))
    assert classified_df.where("rule IS NULL AND verdict = 'block'").isEmpty()
