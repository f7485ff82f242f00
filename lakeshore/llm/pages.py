"""Extract the main text of web pages.

A streaming parser cuts a page into lines at block elements and counts the tags in each.
The ratio of text to tags, smoothed over neighbouring lines by a Gaussian, is high in
running text and low in menus and lists of links; a threshold splits the lines into
content and the rest. The innermost element that holds nearly all content lines lies in the
article. The article or main element around it is returned whole, short lines included; in
a page without one, the outermost element that adds no lists of links.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import map_slices
from lakeshore.sources.tables import read_table

# Elements that never hold an article's own text.
OUTSIDE = frozenset("head script style noscript template nav header footer aside button select textarea "
                    "iframe object svg canvas audio video dialog menu".split())
# Words in an element's class, id or role that mark it as something beside the article.
BESIDE = re.compile(r"(?:^|[\s_-])(?:ads?(?:bygoogle|slot|box|unit|banner)?|adverts?|advertisements?|sponsor(?:ed)?|promo|banner|"
                    r"nav(?:bar|menu|igation)?|menu|breadcrumbs?|sidebar|complementary|header|masthead|footer|contentinfo|"
                    r"cookies?(?:bar|banner|box|consent|law|message|notice|popup)?|consent|gdpr|notice|alert|popup|modal|overlay|"
                    r"comments?(?:area|box|form|list|section|thread)?|respond|replies|disqus|share(?:bar|box|buttons)?|sharing|social|"
                    r"related(?:articles|links|posts)?|recommended|newsletter(?:box|form)?|subscribe|signup|login|search|"
                    r"pagination|pager)(?:$|[\s_-])", re.I)
# Classes that tell how an element is laid out or what it allows, not what it is.
STATE = re.compile(r"(?<!\S)(?:has|no|not|with|without|hide|show)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled|allowed|on|off)(?!\S)", re.I)
ARTICLES = frozenset(("main", "article"))
HOLDERS = frozenset("body main article section div td".split())
BLOCKS = HOLDERS | frozenset("html p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption pre "
                             "blockquote figure figcaption address center hr br details summary fieldset".split())
# HTML lets authors leave out end tags: each of these start tags ends the nearest open element
# of the second group, unless one of the third lies between.
CELL = ("table", "td", "th", "caption", "button", "object", "template")
LEFT_OPEN = (
    (frozenset("address article aside blockquote center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
               "h6 header hr li main menu nav ol p pre section summary table ul".split()), ("p",), CELL),
    (frozenset(("li",)), ("li",), ("ul", "ol", "menu", *CELL)),
    (frozenset(("dt", "dd")), ("dt", "dd"), ("dl", *CELL)),
    (frozenset(("td", "th", "tr", "tbody", "tfoot")), ("td", "th"), ("table",)),
    (frozenset(("tr", "tbody", "tfoot")), ("tr",), ("table",)),
)
IN_HEAD = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Line(NamedTuple):
    text: str
    tags: int
    holders: tuple[int, ...]  # numbers of the open holders
    beside: tuple[int, ...]  # numbers of the open elements that a class, id or role marks as side matter
    articles: tuple[int, ...]  # numbers of the open main and article elements
    linked: int  # characters inside links


class LineParser(HTMLParser):
    """Collects every line outside the elements that never hold an article's text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.tags = self.opened = self.linked = 0
        self.stack: list[str] = []
        self.articles: list[tuple[int, int]] = []  # stack depth and number of each open main or article
        self.holders: list[tuple[int, int]] = []  # stack depth and number of each open holder
        self.beside: list[tuple[int, int]] = []  # the same of each open element marked as side matter
        self.skipped = 0  # stack depth at which side matter began, or 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append(Line(text, self.tags, tuple(n for _, n in self.holders), tuple(n for _, n in self.beside),
                                   tuple(n for _, n in self.articles), self.linked))
            self.tags = 0
        self.text, self.linked = [], 0

    def end_left_open(self, tag: str) -> None:
        """Close the elements that the start of ``tag`` ends."""
        if "head" in self.stack and tag not in IN_HEAD and self.stack[-1] not in ("noscript", "template"):
            self.close_element(self.stack.index("head") + 1)
        for starts, ended, borders in LEFT_OPEN:
            if tag in starts:
                for depth in range(len(self.stack), 0, -1):
                    if self.stack[depth - 1] in ended:
                        self.close_element(depth)
                        break
                    if self.stack[depth - 1] in borders:
                        break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        self.end_left_open(tag)
        if tag in BLOCKS and not self.skipped:
            self.end_line()
        if tag in VOID:
            return
        self.stack.append(tag)
        if self.skipped:
            return
        if tag in OUTSIDE or tag not in ("html", "body") and any(k == "hidden" for k, _ in attrs):
            self.end_line()
            self.skipped = len(self.stack)
            return
        # A form can be wrapped around a whole page, so it is judged by what it holds.
        marked = tag == "form" or attrs and tag not in ARTICLES and tag not in ("html", "body") and any(
            v and k in ("class", "id", "role") and BESIDE.search(STATE.sub(" ", v)) for k, v in attrs)
        if marked or tag in HOLDERS:
            self.opened += 1
        if marked:
            self.end_line()
            self.beside.append((len(self.stack), self.opened))
        if tag in HOLDERS:
            self.holders.append((len(self.stack), self.opened))
        if tag in ARTICLES:
            self.articles.append((len(self.stack), self.opened))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an element of HTML

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        # A tag left open inside ends with the element around it; side matter ends only
        # with its own tag or that of an element outside it.
        depth = next((i for i in range(len(self.stack), 0, -1) if self.stack[i - 1] == tag), 0)
        if depth:
            self.close_element(depth)

    def close_element(self, depth: int) -> None:
        """End the open element at ``depth`` of the stack and all inside it."""
        if not self.skipped and (self.stack[depth - 1] in BLOCKS or self.beside and self.beside[-1][0] >= depth):
            self.end_line()
        if self.skipped and depth <= self.skipped:
            self.text, self.skipped = [], 0
        del self.stack[depth - 1:]
        for opened in (self.holders, self.articles, self.beside):
            while opened and opened[-1][0] >= depth:
                opened.pop()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            if "a" in self.stack:
                self.linked += len(data.strip())


def content_lines(lines: list[Line], width: float = 1.0) -> np.ndarray:
    """Which lines are running text by their smoothed ratio of text to tags."""
    ratio = np.array([len(line.text) / max(1, line.tags) for line in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / width) ** 2)
    smooth = np.convolve(ratio, kernel, "full")[3:-3] / np.convolve(np.ones(len(ratio)), kernel, "full")[3:-3]
    return smooth >= min(smooth.std(), smooth.mean())


def without_side_matter(lines: list[Line]) -> list[Line]:
    """Lines outside the elements marked as side matter.

    A mark does not count on an element that holds most of the running text, unless an
    article has running text outside all marked elements, as one with long comments has.
    """
    if not any(line.beside for line in lines):
        return lines
    running = [line for line, content in zip(lines, content_lines(lines), strict=True) if content]
    spared: set[int] = set()
    if not any(line.articles and not line.beside for line in running):
        held: dict[int, int] = {}
        for line in running:
            for n in line.beside:
                held[n] = held.get(n, 0) + len(line.text)
        total = sum(len(line.text) for line in running)
        spared = {n for n, size in held.items() if 2 * size > total}
    return [line for line in lines if spared.issuperset(line.beside)]


def whole_article(lines: list[Line], found: int) -> int:
    """The number of the element to return for the one that holds the running text; 0 is the page."""
    inside = next(line for line in lines if found in line.holders)
    around = inside.holders[:inside.holders.index(found) + 1]
    if articles := [n for n in inside.articles if n in around]:
        return articles[-1]
    for n in (0, *around):  # from the outermost
        if not any(2 * line.linked > len(line.text) for line in lines if found not in line.holders and (not n or n in line.holders)):
            return n
    return found


def main_text(html: str | None, share: float = 0.9) -> str:
    """The article's text: its lines in page order, joined by one space.

    White space in a line becomes one space. Null, empty and text-free pages give ''.
    """
    if not html:
        return ""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = without_side_matter(parser.lines)
    if not lines:
        return ""
    held: dict[int, int] = {0: 0}
    for line, content in zip(lines, content_lines(lines), strict=True):
        if content:
            for n in (0, *line.holders):
                held[n] = held.get(n, 0) + len(line.text)
    article = max(n for n, size in held.items() if size >= share * held[0])  # the innermost opened last
    article = article and whole_article(lines, article)
    return " ".join(line.text for line in lines if not article or article in line.holders)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, one row per input row.

    Repeated rows stay, null ids and urls pass through and other columns are not read.
    """
    def make():
        def work(batch: pa.RecordBatch) -> dict:
            return {"page_id": batch.column(0), "url": batch.column(1),
                    "text": [main_text(html) for html in batch.column(2).to_pylist()]}
        return work

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_slices(pages.select("page_id", "url", "html"), f"page_id {kind}, url string, text string", make)


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
