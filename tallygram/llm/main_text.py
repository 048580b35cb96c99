"""Main text extraction from web pages using the line-block distribution algorithm (Chen, 2010).

Once markup is stripped, an article is a dense run of long lines, while other content is short lines between blank
ones. Text density is the sum of line lengths over a sliding window. A text region is detected where the density
reaches a threshold and ends where it drops to zero. All text in a region is kept, however short.

Semantic markup only adjusts line weights. Lines in an ``<article>`` weigh more, while lines outside it or in an
element whose name suggests boilerplate weigh less. Lines in an element clearly named as boilerplate are removed,
unless they form the page's main text region.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tallygram.llm.batches import map_texts
from tallygram.llm.documents import decodable
from tallygram.llm.html_lines import DOUBTFUL, NAMED, UNMARKED, Line, Page, strip_markup

_ARTICLE_WEIGHT = 4
_OUTSIDE_CONTENT_WEIGHT = 1 / 32
_BOILERPLATE_WEIGHT = 1 / 10

# Trust <article> or <main> only if it contains a headline or more than this fraction of the text.
_MIN_CONTENT_SHARE = 0.2


@dataclass(frozen=True)
class LineBlockSettings:
    """The sliding ``window`` size in lines and the density threshold (``surge``) in characters per window.

    A headline counts as at least ``surge`` characters, and the densest window always meets the threshold.
    """

    window: int = 3
    surge: int = 160


class _TextRegion(NamedTuple):
    """The lines of a dense text region and the sum of their weighted lengths."""

    mass: float
    lines: list[Line]


def main_text(html: str, settings: LineBlockSettings = LineBlockSettings()) -> str:
    """Return a page's main content as whitespace-normalized blocks joined by line feeds."""
    page = strip_markup(html)
    boilerplate_levels = page.certainties(void=_find_main_region_marker(page, settings))
    lines = [
        line for line in page.lines if boilerplate_levels[line.place.mark] <= DOUBTFUL
    ]
    penalties = (
        _BOILERPLATE_WEIGHT if boilerplate_levels[line.place.mark] else 1
        for line in lines
    )
    weights = (
        weight * penalty
        for weight, penalty in zip(_compute_semantic_weights(lines), penalties)
    )
    return "\n".join(
        line.text
        for region in _find_text_regions(lines, weights, settings)
        for line in region.lines
    )


def _find_main_region_marker(page: Page, settings: LineBlockSettings) -> int:
    """Return the boilerplate marker of the element containing the highest-scoring text region.

    This identifies false positives, such as a content wrapper named after its sidebar.
    """
    boilerplate_levels = page.certainties()
    lines = [
        line for line in page.lines if boilerplate_levels[line.place.mark] <= NAMED
    ]
    weights = (
        (
            1
            if not line.place.mark
            else 1 / 2 if line.place.declared else _BOILERPLATE_WEIGHT
        )
        for line in lines
    )
    scored_markers = [
        (
            region.mass * (_ARTICLE_WEIGHT if has_headline else 1),
            region.lines[0].place.mark,
        )
        for region in _find_text_regions(lines, weights, settings)
        for has_headline in [any(map(_is_headline, region.lines))]
        if has_headline
        or region.lines[0].place.declared
        or region.mass >= settings.surge
    ]
    return max(scored_markers)[1] if scored_markers else UNMARKED


def _compute_semantic_weights(lines: list[Line]) -> list[float]:
    """Weight each line using the page's ``<article>`` elements, falling back to ``<main>``."""
    min_content_length = _MIN_CONTENT_SHARE * sum(map(_non_link_length, lines))
    in_article = [line.place.article for line in lines]
    in_main = [line.place.in_main for line in lines]
    for content_mask, weight in ((in_article, _ARTICLE_WEIGHT), (in_main, 1)):
        content = [
            line
            for line, is_inside in zip(lines, content_mask)
            if is_inside and line.text
        ]
        if (
            any(map(_is_headline, content))
            or sum(map(_non_link_length, content)) > min_content_length
        ):
            return [
                weight if is_inside else _OUTSIDE_CONTENT_WEIGHT
                for is_inside in content_mask
            ]
    return [1] * len(lines)


def _find_text_regions(
    lines: list[Line], weights: Iterable[float], settings: LineBlockSettings
) -> Iterator[_TextRegion]:
    """Yield the dense text regions of the weighted lines.

    Lines with different weights or boilerplate markers are separated by a full window. Gaps inside ``<article>`` or
    ``<main>`` are halved.
    """
    padded_lines = []
    lengths = []
    gap = 0
    previous_key = None
    for line, weight in zip(lines, weights):
        if not line.text:
            gap = 0 if line.is_picture else gap + 1
            continue
        if (weight, line.place.mark) != previous_key:
            gap = settings.window
        elif line.place.article or line.place.in_main:
            gap = max(0, gap - 1) // 2
        padded_lines += [*[None] * gap, line]
        lengths += [
            *[0] * gap,
            weight * max(_non_link_length(line), settings.surge * _is_headline(line)),
        ]
        gap, previous_key = 0, (weight, line.place.mark)
    for span in _find_dense_ranges(lengths, settings):
        yield _TextRegion(sum(lengths[span]), list(filter(None, padded_lines[span])))


def _find_dense_ranges(
    lengths: list[float], settings: LineBlockSettings
) -> Iterator[slice]:
    """Yield a slice of lines for each run of positive window sums that reaches the density threshold."""
    if any(lengths):
        # window_sums[i] covers the window ending at line i.
        window_sums = np.convolve(lengths, np.ones(settings.window))
        threshold = min(settings.surge, window_sums.max())
        for start, stop in (
            np.flatnonzero(np.diff(window_sums > 0, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            if window_sums[start:stop].max() >= threshold:
                yield slice(start, stop - settings.window + 1)


def _non_link_length(line: Line) -> int:
    """Return the number of characters outside links, or 0 if the line is mostly links."""
    return (
        0 if 2 * line.link_chars > len(line.text) else len(line.text) - line.link_chars
    )


def _is_headline(line: Line) -> bool:
    return line.place.block == "h1" and _non_link_length(line) > 0


def extract_main_text(
    pages: DataFrame, settings: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Apply ``main_text`` to each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null, empty and boilerplate-only pages produce empty text. Null ids and URLs pass through, duplicate rows are
    preserved, and empty input returns no rows. No shuffle is required.
    """
    html_df = pages.select("page_id", "url", decodable("html"))
    text_df = map_texts(
        html_df, lambda html: (main_text(html, settings),), ["html"], "text STRING"
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))
