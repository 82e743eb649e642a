"""Extract the main text of web pages: parser events, text density per line, and the markup's own hints."""

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that never hold main text.
LEFT_OUT = frozenset(
    "script style noscript template head title nav header footer aside form button select textarea label fieldset dialog menu iframe object svg canvas".split()
)
#: What such a part of any element is called in a class, id or role, after other words ("site-nav") or before one that says no more ("share-bar").
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|respond|disqus|cookies?|consent|notice|newsletter|popup|modal|"
    r"promo\w*|sponsor\w*|related|share|sharing|social|sidebar|widget|nav\w*|menu|header|masthead|footer|search|complementary|contentinfo)"
    r"(?:[_-]?(?:\d+|area|bar|block|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|main|modal|notice|outer|posts?|right|section|slot|thread|top|unit|wrap|wrapper))*(?:$|\s)",
    re.I,
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay within a line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark meter q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
MAIN = frozenset(("article", "main"))
#: From this many items on, a list of links is a menu.
MENU_ITEMS = 3


_Line = tuple[str, int, bool, bool, bool]


class _Lines(HTMLParser):
    """Collects the lines of a page as ``text, tags, in_main, linked, listed``; a line ends wherever a block element starts or ends.

    ``tags`` counts those of the line, its block's own included; ``linked`` is true for a line of nothing but links, ``listed`` in an item of a list.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self._text: list[str] = []
        self._tags = 0
        self._plain = False
        self._open: list[tuple[str, bool, bool]] = []

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            listed = any(tag == "li" for tag, *_ in self._open)
            self.lines.append((text, self._tags, bool(self._open) and self._open[-1][2], not self._plain, listed))
        self._tags, self._plain = 0, False
        self._text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
        self._tags += 1
        if tag in VOID:
            return
        out, main = self._open[-1][1:] if self._open else (False, False)
        if tag not in ("html", "body") and not out:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            hidden = any(k == "hidden" for k, _ in attrs)
            out = tag in LEFT_OUT or hidden or bool(tag not in MAIN and names and LEFT_OUT_NAMES.search(names))
        self._open.append((tag, out, main or tag in MAIN))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self._tags += 1
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1][1]):
            self._text.append(data)
            self._plain |= bool(data.strip()) and not any(tag == "a" for tag, *_ in self._open)

    def close(self) -> None:
        super().close()
        self._end_line()


def dense_lines(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to content: their text-to-tag ratio, smoothed with a Gaussian, reaches the content cluster.

    The threshold separates the smoothed ratios into two clusters: it starts at
    their mean and moves to the middle between the means of the two sides.
    """
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    near = np.convolve(ratios, kernel)[3:-3] / np.convolve(np.ones(len(ratios)), kernel)[3:-3]
    threshold = near.mean()
    for _ in range(20):
        upper = near >= threshold
        if upper.all():
            break
        threshold, before = (near[upper].mean() + near[~upper].mean()) / 2, threshold
        if threshold == before:
            break
    return near >= min(threshold, near.max())


def _without_menus(lines: list[_Line]) -> list[_Line]:
    """Leave out lists of links: ``MENU_ITEMS`` or more items in a row that are links and nothing else."""
    kept = []
    for of_links, group in groupby(lines, key=lambda line: line[3] and line[4]):
        group = list(group)
        if not of_links or len(group) < MENU_ITEMS:
            kept += group
    return kept


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by one space; empty if there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments go by their element or by a telling class, id or role, and
    lists of links by their content. Of the lines left, those with much text per
    tag form the content. Where ``article`` and ``main`` elements hold most of it,
    they are the content region and are kept whole, short lines too. Otherwise
    the region reaches from the first such line to the last.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = _without_menus(parser.lines)
    if not lines:
        return ""
    dense = np.flatnonzero(dense_lines(np.array([len(text) / max(1, tags) for text, tags, *_ in lines])))
    marked = sum(len(lines[i][0]) for i in dense if lines[i][2])
    if 2 * marked >= sum(len(lines[i][0]) for i in dense):
        return " ".join(text for text, _, in_main, *_ in lines if in_main)
    ends = [i for i in dense if not lines[i][3]] or dense  # smoothing also lifts links beside the content
    return " ".join(text for text, *_ in lines[ends[0] : ends[-1] + 1])


def extract(html: Column) -> Column:
    """:func:`main_text` of a column."""

    @F.pandas_udf("string")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return of_batch(html)
