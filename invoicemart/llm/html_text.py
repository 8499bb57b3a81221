"""Main text of web pages from the distribution of text over their lines.

Markup is stripped into lines, one for each block of the page. Text lengths are summed
over windows of neighbouring lines: the sum surges where the article begins and dives
where it ends, and the lines between are the main text. Elements that never hold article
text (menus, forms, scripts and so on) leave no line, and links do not count as text.
Where a page marks articles, their lines are kept however short they are; lines elsewhere
are kept where they are dense and hold more text than the marked ones, since the marks may
be on teasers beside the story.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.llm.storage import read_table

WINDOW_LINES = 3
# A window of an article's lines holds more text than this many characters.
DENSE_CHARS = 80

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|math|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"'<]|\"[^\"<]*\"|'[^'<]*')*+|[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_ARTICLE = frozenset("nav footer aside form head button select dialog menu audio video canvas".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2"))
ARTICLE_WORDS = frozenset("article entry post story".split())
# Words in an element's class, id or role that mark it as something beside the article.
BESIDE_ARTICLE = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside "
    "menu nav navbar navigation breadcrumb breadcrumbs masthead header footer colophon copyright cookie cookies "
    "consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login share "
    "sharing social related recommended comment comments disqus respond reply replies search form widget toolbar "
    "pagination pager complementary contentinfo".split()
)
LAYOUT_WORDS = frozenset("with has no without".split())
# Those of them that names of an article's own parts may hold as well.
AMBIGUOUS = frozenset("alert form header menu notice notices search share social".split())
# Words that say nothing about what an element holds when they stand beside those above.
NEUTRAL_WORDS = frozenset(
    "area bar bars block body box button buttons card container content group icons info inner item items left "
    "links list main media message outer page panel right row section site text this tools top bottom unit user wrap wrapper".split()
)


def _beside_article(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's attributes say that it is hidden or not part of the article.

    Outside a marked article one telling word in a name is enough, unless it is the header
    of an article. Within one, an ambiguous word is enough only if the name says nothing else:
    "share-buttons" is beside the text, "share-price" and "chart-header" belong to it.
    """
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style":
            if re.search(r"display\s*:\s*none", value):
                return True
            continue
        for word in value.split():
            parts = set(re.findall(r"[a-z]+", word))
            telling = parts & BESIDE_ARTICLE
            if parts & ARTICLE_WORDS:
                telling.discard("header")
            elif in_article and parts - BESIDE_ARTICLE - NEUTRAL_WORDS:
                telling -= AMBIGUOUS
            if telling and not parts & LAYOUT_WORDS and tag not in ("html", "body", "main"):
                return True
    return False


class OpenElements:
    """The open elements of a page, innermost last; no question or change searches through them."""

    def __init__(self):
        self.stack: list[tuple[str, bool]] = []  # tags, and whether they are beside the article
        self.blocks: list[int] = []  # where in the stack the elements are that are not inline
        self.count: Counter[str] = Counter()

    def any_of(self, tags: frozenset[str]) -> bool:
        return any(self.count[tag] for tag in tags)

    def beside_article(self) -> bool:
        return bool(self.stack) and self.stack[-1][1]

    def open(self, tag: str, beside: bool) -> None:
        if tag not in INLINE:
            self.blocks.append(len(self.stack))
        self.stack.append((tag, beside))
        self.count[tag] += 1

    def close(self, tag: str) -> None:
        """End the innermost open ``tag`` and all in it."""
        ended = None if self.count[tag] else tag
        while ended != tag:
            ended, _ = self.stack.pop()
            self.count[ended] -= 1
        while self.blocks and self.blocks[-1] >= len(self.stack):
            self.blocks.pop()

    def close_block(self, tag: str) -> None:
        """End the innermost element that is not inline, if it is a ``tag``."""
        if self.blocks and self.stack[self.blocks[-1]][0] == tag:
            self.close(tag)


def page_lines(page: str) -> tuple[list[str], np.ndarray, set[int], np.ndarray]:
    """The page's blocks as lines of text, their lengths, the headings, and which lines are marked as article.

    Links do not count in a line's length, except in a marked article.
    """
    lines, lengths, marked = [], [], []
    text: list[str] = []
    linked = 0
    headings: set[int] = set()
    elements = OpenElements()

    def end_line() -> None:
        nonlocal linked
        if text:
            line = " ".join(html.unescape("".join(text)).split())
            if line:
                lines.append(line)
                marked.append(elements.any_of(ARTICLE))
                lengths.append(len(line) if marked[-1] else max(0, len(line) - linked))
                if elements.any_of(HEADINGS):
                    headings.add(len(lines) - 1)
            text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not elements.beside_article():
            text.append(piece)
            if elements.count["a"]:
                linked += len(piece.strip())

    at = 0
    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                add(" ")
        else:
            end_line()
        if found["close"]:
            elements.close(tag)
        elif tag not in VOID:
            if tag not in INLINE:
                elements.close_block("p")  # a block ends an open paragraph
                if tag in ("li", "td", "tr", "dd", "dt", "option"):
                    elements.close_block(tag)
            in_article = elements.any_of(ARTICLE)
            beside = elements.beside_article() or tag in NEVER_ARTICLE or tag == "header" and not in_article
            elements.open(tag, beside or _beside_article(tag, found["attributes"] or "", in_article))
    add(page[at:])
    end_line()
    return lines, np.array(lengths, np.int64), headings, np.array(marked, bool)


def window_sums(lengths: np.ndarray) -> np.ndarray:
    """Text in each window of neighbouring lines; the one at i ends with line i."""
    return np.convolve(lengths, np.ones(WINDOW_LINES, np.int64))


def article_span(lengths: np.ndarray, headings: set[int], dense_chars: int) -> np.ndarray:
    """Which lines lie between a surge and the next dive of the text lengths.

    A stretch of text counts if some window in it holds more than ``dense_chars``; it then
    reaches from the first such window, or a heading in it, to the last one. Lines without
    length stay within a stretch, but do not begin or end it.
    """
    sums = window_sums(lengths)
    dense = np.flatnonzero(sums > dense_chars)
    keep = np.zeros(len(lengths), bool)
    empty = np.flatnonzero(sums == 0)
    for windows in np.split(dense, np.searchsorted(dense, empty)):
        if len(windows):
            first = range(max(0, windows[0] - WINDOW_LINES + 1), windows[0] + 1)
            surge = next((i for i in first if i in headings), None)
            if surge is None:
                surge = next(i for i in first if lengths[i])
            dive = np.flatnonzero(lengths[: windows[-1] + 1])[-1] + 1
            keep[surge:dive] = True
    return keep


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by line ends; empty if there is none."""
    lines, lengths, headings, marked = page_lines(page or "")
    if not lines:
        return ""
    # A page without marks and without dense text still has its densest lines.
    dense_chars = DENSE_CHARS if marked.any() else max(0, min(DENSE_CHARS, window_sums(lengths).max() - 1))
    span = marked & article_span(np.where(marked, lengths, 0), headings & set(np.flatnonzero(marked)), 0)
    others = ~marked & article_span(np.where(marked, 0, lengths), headings - set(np.flatnonzero(marked)), dense_chars)
    if lengths[others].sum() > lengths[span].sum():  # else it is a box of text beside the article
        span |= others
    return "\n".join(line for line, keep in zip(lines, span) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of each row of ``pages`` (page_id, url, html).

    NULL and empty pages, and pages without text, have an empty text. Other columns are
    ignored; repeated rows are answered each; an empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    found = pages.select("page_id", "url", texts("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
