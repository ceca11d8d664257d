"""The main text of web pages.

A streaming parser turns a page into lines, one for each block of text, and counts
the tags that belong to each. Elements such as menus, forms and footers are never
part of an article. A class or id can mark others as such (a sidebar, a notice), but
not where the element holds most of the page's text: then it is the page's frame.

Of the lines left, the ratio of text to tags is smoothed over neighbours, and lines
above a threshold form the content regions. A region reaches as far as the article
that it lies in, or else as the smallest element around most of the content, so that
headings, lists and short paragraphs stay.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACES = frozenset("br td th option".split())
#: Elements whose text is never part of an article.
ASIDE = frozenset(
    "head script style noscript template svg math iframe object canvas audio video nav menu aside footer form button select "
    "textarea dialog fieldset".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
#: Words in a class or id that mark what is not the article, unless one of NEGATING stands before ("has-sidebar").
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertisements sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices gdpr popup modal overlay newsletter subscribe subscription signup login nav navbar navigation menu menus "
    "breadcrumb breadcrumbs sidebar sidebars widget widgets related recommended share sharing social footer masthead "
    "pagination pager toolbar skip".split())
#: Words that mark what readers wrote; there may be more of it than of the article.
COMMENTS = frozenset("comment comments commentlist disqus respond replies".split())
NEGATING = frozenset("has no with without".split())
#: Single blocks; a class says little about these within an article.
PARAGRAPHS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
ARTICLES = frozenset(["article", "main"])
#: Standard deviation of the smoothing, in lines.
SPREAD = 1.0


class _Element(NamedTuple):
    parent: int
    tag: str
    aside: bool  # never part of an article
    mark: int  # by class, id or role: 1 if not part of the article, 2 if readers' comments


class _Lines(HTMLParser):
    """Lines of a page, each with its text, number of tags and element; an element's parent comes before it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.elements = [_Element(0, "", False, 0)]
        self.open = [0]
        self.places: dict[str, list[int]] = {}  # of each tag, where in open it stands
        self.blocks: list[int] = []  # where in open blocks stand
        self.text: list[str] = []
        self.tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1]))
            self.tags = 0
        self.text = []

    def _close(self, place: int) -> None:
        """Close the open elements from this place on."""
        while len(self.open) > place:
            tag = self.elements[self.open.pop()].tag
            self.places[tag].pop()
            if tag in BLOCKS:
                self.blocks.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        elif tag in SPACES:
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        if tag == "body":  # also ends a head that was left open
            self._close(1)
        around = self.elements[self.open[-1]]
        mark = 0 if tag in ("html", "body") else _mark(attrs)
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in BLOCKS:
            self.blocks.append(len(self.open))
        self.elements.append(_Element(self.open[-1], tag, around.aside or tag in ASIDE, mark))
        self.open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "math", "path"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        places = self.places.get(tag)
        # A stray inline end tag closes no block.
        if places and (tag in BLOCKS or not self.blocks or self.blocks[-1] < places[-1]):
            self._close(places[-1])

    def handle_data(self, data: str) -> None:
        if not self.elements[self.open[-1]].aside:
            self.text.append(data)


def _mark(attrs: list[tuple[str, str | None]]) -> int:
    for name, value in attrs:
        if name in ("class", "id") and value:
            words = re.split(r"[^a-z]+", value.lower())
            named = {w for before, w in zip(["", *words], words) if before not in NEGATING}
            if not named.isdisjoint(COMMENTS):
                return 2
            if not named.isdisjoint(MARKS):
                return 1
        if name == "hidden" or name == "role" and value in ROLES or name == "aria-hidden" and value == "true":
            return 1
    return 0


def _held(elements: list[_Element], lines: list[tuple[str, int, int]]) -> list[int]:
    """The length of these lines' text within each element."""
    held = [0] * len(elements)
    for text, _, element in lines:
        held[element] += len(text)
    for at in range(len(elements) - 1, 0, -1):
        held[elements[at].parent] += held[at]
    return held


def _dense(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Whether the smoothed ratio of text to tags is high at each line."""
    density = np.array([len(text) / max(tags, 1) for text, tags, _ in lines])
    reach = np.arange(-3, 4)
    weights = np.exp(-((reach / SPREAD) ** 2) / 2)
    smooth = np.convolve(np.pad(density, 3, "edge"), weights / weights.sum(), "valid")
    return smooth >= min(smooth.std(), smooth.max())


def main_text(html: str | None) -> str:
    """The article's blocks, two line ends between them; empty if there is no text."""
    parser = _Lines()
    # The parser takes marked sections, which HTML doesn't have, for declarations that it may not know.
    parser.feed((html or "").replace("<![", "<!x["))
    parser.close()
    parser._end_line()
    elements = parser.elements
    comments, left_out, article = [False] * len(elements), [False] * len(elements), [0] * len(elements)
    for at, element in enumerate(elements[1:], 1):
        comments[at] = comments[element.parent] or element.mark == 2
    held = _held(elements, [line for line in parser.lines if not comments[line[2]]])
    for at, (parent, tag, _, mark) in enumerate(elements[1:], 1):
        article[at] = article[parent]
        marked = mark == 2 or mark == 1 and 2 * held[at] <= held[0]
        left_out[at] = left_out[parent] or tag == "header" and not article[at] or marked and not (article[at] and tag in PARAGRAPHS)
        if tag in ARTICLES and not left_out[at] and not article[at]:
            article[at] = at
    lines = [line for line in parser.lines if not left_out[line[2]]]
    if not lines:
        return ""
    content, inside = _dense(lines), np.array([article[element] for *_, element in lines])
    if inside.any():
        chosen = np.unique(inside[content & (inside > 0)])
        content = np.isin(inside, chosen) if len(chosen) else inside > 0
    else:
        # The elements around more than half of the content lie in each other; the last one is the smallest.
        held = _held(elements, [line for line, taken in zip(lines, content) if taken])
        frame = max(at for at, n in enumerate(held) if 2 * n > held[0])
        within = [at == frame for at in range(len(elements))]
        for at in range(frame + 1, len(elements)):
            within[at] = within[elements[at].parent]
        first, last = np.flatnonzero(content)[[0, -1]]
        whole_page = elements[frame].tag in ("", "html", "body")
        content |= np.array([within[element] and (not whole_page or first <= i <= last) for i, (*_, element) in enumerate(lines)])
    return "\n\n".join(text for (text, *_), taken in zip(lines, content) if taken)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text for every row of pages(page_id, url, html); a null page has an empty text."""
    extract = F.pandas_udf(lambda html: pd.Series([main_text(h) for h in html], dtype=object), "string")
    return pages.select("page_id", "url", extract("html").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
