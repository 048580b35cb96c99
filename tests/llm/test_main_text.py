"""Tests for main text extraction on synthetic HTML pages."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygram.llm import queries
from tallygram.llm.main_text import extract_main_text, main_text
from tests.builders import physical_plan, collect_sorted, read_table_rows
from tests.llm.corpus import (
    make_pages_df,
    random_prose,
    random_sentence,
    with_conflicting_columns,
)

RNG = random.Random(1)
BLOCKS = [
    "A headline",
    *random_prose(RNG, 3).split("\n"),
    "Short.",
    *random_prose(RNG, 2).split("\n"),
    "End.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "\n".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">{random_sentence(RNG, 5)}</a></li>' for n in range(12)
    )
    + "</ul>"
)
BOILERPLATE_TEXT = random_sentence(RNG, 20)

LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE_TEXT}</header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_TEXT}</aside>"
    f"<div>{BOILERPLATE_TEXT * 9}</div><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f'<div id="siteHeader">{BOILERPLATE_TEXT}</div><div class="cookie-notice">{BOILERPLATE_TEXT}</div><div class="x has-sidebar">'
    f'<div>{ARTICLE_HTML}</div><div class="sidebar">{BOILERPLATE_TEXT * 9}</div></div><div id="comments"><p>{BOILERPLATE_TEXT * 20}</div>',
    "anonymous": f"<div>{LINK_LIST_HTML}</div><div>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div><p>{BOILERPLATE_TEXT}</p></div><div>{LINK_LIST_HTML}</div>",
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<td>{LINK_LIST_HTML}</table>",
    "form": f"<form><label>{BOILERPLATE_TEXT}</label><main>{ARTICLE_HTML}</main><button>Send</button></form>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>Short.",
        f'<div class="ad">{BOILERPLATE_TEXT}</div><script>"</p>"</script><div><div><p>Short.',
    )
    + f"</div></div><article><p>{BOILERPLATE_TEXT}</article></article>",
    "wrapped": f'<div>{BOILERPLATE_TEXT}</div><div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article>'
    f'<div class="sidebar">{BOILERPLATE_TEXT * 9}</div></div>',
    "laid out": f'<div class="layout right-sidebar"><div>{ARTICLE_HTML}</div><aside>{BOILERPLATE_TEXT}</aside></div>',
    "open for comments": f'<article class="post comments-open">{ARTICLE_HTML}</article>'
    f'<div id="comments"><article><p>{BOILERPLATE_TEXT * 20}</article></div>',
    "nested": f"<article><article>{ARTICLE_HTML}</article></article>",
    "menu within": f"<article>{ARTICLE_HTML.replace('<p>Short.', LINK_LIST_HTML + '<p>Short.')}{LINK_LIST_HTML}</article>",
    "unmarked comments": f"<main><div>{ARTICLE_HTML}</div><section><div>"
    + f"<div><div><p><a href=/u>A reader</a></p></div><div><p>{BOILERPLATE_TEXT}</p></div></div>"
    * 5
    + "</div></section></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><body>{LAYOUTS[layout]}"
    assert main_text(page) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "holder", ["<main>{}</main>", '<div role="main">{}</div>'], ids=["tag", "role"]
)
@pytest.mark.parametrize(
    "block",
    ["<section><p>{}</p></section>", "<p>{}</p><div><img src=x></div>"],
    ids=["sections", "images"],
)
def test_keeps_all_sections_of_main_regardless_of_length(holder, block):
    blocks = [random_sentence(random.Random(size), size) for size in (2, 140, 35, 3)]
    content = holder.format(
        LINK_LIST_HTML + "".join(map(block.format, blocks)) + LINK_LIST_HTML
    )
    assert main_text(
        f"<div>{BOILERPLATE_TEXT}</div>{content}<div>{BOILERPLATE_TEXT * 4}</div>"
    ) == "\n".join(blocks)


@pytest.mark.parametrize("tag", ["main", "article"])
def test_link_does_not_truncate_content_in_semantic_container(tag):
    page = (
        f"<{tag}>{ARTICLE_HTML}<h2><a href=#end>At last</a></h2><p>Goodbye.</p></{tag}>"
    )
    assert main_text(page) == "\n".join([*BLOCKS, "At last", "Goodbye."])


@pytest.mark.parametrize(
    "layout",
    [
        "<section><h1>{}</h1><p>{}</p></section><section><p>{}</p><p>{}</p></section>",
        "<div><h1>{}</h1></div><div><p>{}</p><p>{}</p><div><img src=x></div><p>{}</p></div>",
        "<article><h1>{}</h1><p>{}<p>{}</article><div></div><div></div><article><p>{}</article>",
        '<article><h1>{}</h1><p>{}<p><span class="social-class">{}</span><section id="related-work"><p>{}</article>',
    ],
    ids=["sections", "headline and image", "articles", "names"],
)
def test_keeps_short_article_blocks(layout):
    blocks = [random_sentence(random.Random(size), size) for size in (2, 140, 35, 9)]
    assert main_text(layout.format(*blocks)) == "\n".join(blocks)


@given(
    st.lists(st.sampled_from([0, 0, 5, 30, 70, 200]), max_size=40),
    st.sampled_from([("div", 160), ("article", 40)]),
)
@settings(max_examples=300, deadline=None)
def test_line_selection_matches_sliding_window_reference(lengths, container):
    tag, threshold = container
    window_sums = [
        sum(lengths[max(0, end - 2) : end + 1]) for end in range(len(lengths) + 2)
    ]
    dense_windows = [
        end
        for end, total in enumerate(window_sums)
        if total >= min(threshold, max(window_sums)) > 0
    ]
    expected_indices = [
        i
        for i in range(len(lengths))
        if any(
            all(window_sums[min(i, end) : max(i + 2, end) + 1]) for end in dense_windows
        )
    ]
    texts = [str(i).ljust(length, "x") for i, length in enumerate(lengths)]
    items = (
        f"<li>{text}" if length else f"<li><a href=x>{text}</a>"
        for text, length in zip(texts, lengths)
    )
    assert main_text(f"<{tag}>{''.join(items)}</{tag}>") == "\n".join(
        texts[i] for i in expected_indices
    )


def test_keeps_short_article_next_to_long_article():
    page = f"<article>{ARTICLE_HTML}</article><article><h1>Part two</h1><p>{BOILERPLATE_TEXT}</p></article>"
    assert main_text(page) == "\n".join([*BLOCKS, "Part two", BOILERPLATE_TEXT])


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a &amp;lt; b&#233;&#x1F600; \n\t <b>c</b>d <!-- no --></p>",
            "a &lt; bé😀 cd",
        ),
        ("<p><b>one<br><p>two<p class=ad>advert<p>three", "one\ntwo\nthree"),
        (
            "<p>see <a href=x>this</a> for all the details</p><ul><li>a<li>b</ul>",
            "see this for all the details\na\nb",
        ),
        ("<p hidden>no</p><p style='display: none'>no</p>plain", "plain"),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
        (f"<nav>{LINK_LIST_HTML}</nav>{LINK_LIST_HTML}", ""),
        (
            f'<div class="ad">{BOILERPLATE_TEXT}</div><article><h1></h1></article><footer>{BOILERPLATE_TEXT}</footer>',
            "",
        ),
    ],
    ids=["references", "unclosed", "list", "hidden", "endless", "links", "furniture"],
)
def test_blocks_are_decoded_and_trimmed(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <article> <li> <![ <!-- &# ; <script> <a href=x> \n x".split(
                " "
            )
        )
    )
)
@settings(deadline=None)
def test_malformed_html_yields_trimmed_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in main_text("".join(fragments)).splitlines()
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", inner_html)
                ),
            )
        )

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_table_rows(data_dir, "pages")
    }
    result_df = queries.page_texts(spark, data_dir)
    assert {row.page_id: row.text for row in result_df.collect()} == expected
    assert "Exchange" not in physical_plan(result_df)


def test_handles_edge_case_rows(spark):
    rows = [(None, None, None), (1, "u", ""), *[(2, "u", "<p>é😀")] * 2]
    rows += [(3, "u", "<div><b>" * 9000 + "<p>word" * 50_000)]
    assert collect_sorted(
        extract_main_text(with_conflicting_columns(make_pages_df(spark, rows)))
    ) == [
        (None, None, "", 0),
        (1, "u", "", 0),
        *[(2, "u", "é😀", 2)] * 2,
        (3, "u", "\n".join(["word"] * 50_000), 249_999),
    ]
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()
