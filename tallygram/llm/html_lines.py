"""Extract lines of text from HTML, preserving the blank lines that the markup leaves between them."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their effect on the text. Spacing tags occupy their own line, as in formatted source.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SPACING_TAGS = HEADING_TAGS | frozenset(
    "article body center div main p section".split()
)
BLOCK_TAGS = SPACING_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer form header "
    "hr li menu nav ol pre summary table td th tr ul".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Elements, ARIA roles and class name words that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that only describe a container's type or position. A name containing any other word is ambiguous.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content form header icons inner item items "
    "left link links list main page panel post posts primary right section site slot stories text thread top unit "
    "wrap wrapper".split()
)
# Class names such as "has-sidebar" or "tag-social" describe the content, not boilerplate.
MODIFIER_WORDS = frozenset("category has is no tag with without".split())
CONTENT_WORDS = frozenset("article entry post story".split())

# For each element with an optional end tag, the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")


# Boilerplate confidence levels: no match, partial class or id match, full class or id match, tag or role match.
UNMARKED, DOUBTFUL, NAMED, CERTAIN = range(4)


class ElementContext(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    ``block`` is the innermost block element, which may be the element itself. ``article`` and ``mark`` are the indices
    of the innermost ``<article>`` and the innermost boilerplate element, or 0 if there is none. ``declared`` is true
    inside an article or ``<main>`` with no boilerplate element in between.
    """

    tag: str = ""
    block: str = ""
    unseen: bool = False
    in_link: bool = False
    in_main: bool = False
    article: int = 0
    mark: int = 0
    declared: bool = False


class Line(NamedTuple):
    """A block of text. Empty text represents an image or a markup-only line."""

    place: ElementContext
    text: str = ""
    link_chars: int = 0
    is_picture: bool = False


class Page(NamedTuple):
    """A page's ``lines`` in order, and its boilerplate ``marks`` as (parent mark, confidence) tuples."""

    lines: list[Line]
    marks: list[tuple[int, int]]

    def certainties(self, void: int = 0) -> list[int]:
        """Return the maximum confidence of each mark and its ancestors, ignoring mark ``void`` and its ancestors."""
        ignored, confidences = set(), [UNMARKED]
        while void:
            ignored.add(void)
            void = self.marks[void][0]
        for mark, (parent, confidence) in enumerate(self.marks[1:], 1):
            confidences.append(
                UNMARKED if mark in ignored else max(confidence, confidences[parent])
            )
        return confidences


def strip_markup(html: str) -> Page:
    """Parse a page into lines, dropping scripts, styles and hidden elements."""
    parser = _HtmlLineParser()
    # Truncate overlong character references. They stay out of range, but Python refuses to convert thousands of digits.
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
        )
    )
    parser.close()
    parser.end_line()
    return parser.page


class _HtmlLineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page([], [(0, UNMARKED)])
        self._open = [ElementContext()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder = self._open[0]
        self._link_chars = self._articles = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
            self.handle_endtag(self._open[-1].block)
        element = self._enter(tag, {name: value or "" for name, value in attrs})
        self._cross(element)
        if tag not in VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            self._cross(element)
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not (element := self._open[-1]).unseen:
            self._holder = element
            self._pieces.append(data)
            # Article headings often link to themselves, so don't count them as link text.
            if element.in_link and not (
                element.declared and element.block in HEADING_TAGS
            ):
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. Python's parser may otherwise raise."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.page.lines.append(Line(self._holder, text, self._link_chars))
        self._pieces, self._link_chars = [], 0

    def _cross(self, element: ElementContext) -> None:
        if element.tag in BLOCK_TAGS:
            self.end_line()
        if (element.tag in SPACING_TAGS or element.tag == "img") and not element.unseen:
            self.page.lines.append(Line(element, is_picture=element.tag == "img"))

    def _enter(self, tag: str, attributes: dict[str, str]) -> ElementContext:
        parent = self._open[-1]
        is_main = tag == "main" or attributes.get("role") == "main"
        confidence = (
            UNMARKED if is_main else _boilerplate_confidence(tag, attributes, parent)
        )
        is_block_boilerplate = confidence != UNMARKED and tag in BLOCK_TAGS
        if is_block_boilerplate:
            self.page.marks.append((parent.mark, confidence))
        # Inline elements cannot be scored separately from their line, so drop them only at high confidence.
        is_inline_boilerplate = confidence >= NAMED and not is_block_boilerplate
        self._articles += tag == "article"
        return ElementContext(
            tag=tag,
            block=tag if tag in BLOCK_TAGS else parent.block,
            unseen=parent.unseen
            or tag in INVISIBLE_TAGS
            or _is_hidden(attributes)
            or is_inline_boilerplate,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_main=parent.in_main or is_main,
            article=self._articles if tag == "article" else parent.article,
            mark=(
                len(self.page.marks) - 1
                if is_block_boilerplate
                else 0 if is_main else parent.mark
            ),
            declared=is_main
            or tag == "article"
            or (parent.declared and not is_block_boilerplate),
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )


def _boilerplate_confidence(
    tag: str, attributes: dict[str, str], parent: ElementContext
) -> int:
    if (
        tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or (tag == "header" and not parent.declared)
    ):
        return CERTAIN
    # A nested article is usually a comment, but some sites wrap their main content in one, or in a form.
    if tag == "form" or (tag == "article" and parent.article):
        return NAMED
    # In code blocks and article headings, class names and ids are used for syntax highlighting or anchors.
    if (
        tag in ("html", "body")
        or parent.block == "pre"
        or (tag in HEADING_TAGS and parent.article)
    ):
        return UNMARKED
    confidence = UNMARKED
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        is_page_header = (
            "header" in words and not parent.article and not words & CONTENT_WORDS
        )
        if (is_page_header or words & BOILERPLATE_WORDS) and not words & MODIFIER_WORDS:
            if words - BOILERPLATE_WORDS <= LAYOUT_WORDS:
                return NAMED
            # Content sections are named after their topic, so ignore partial matches on them.
            confidence = UNMARKED if tag == "section" and parent.declared else DOUBTFUL
    return confidence
