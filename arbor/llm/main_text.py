"""Main text of web pages, without the page around it.

A standard-library parser turns a page into lines, one for each block of text,
while leaving out elements that are never part of an article: menus, forms,
scripts and whatever is named or labelled as advert, notice or comments. For
every line the ratio of text to tags is taken, with link texts counting as
tags. Ratios are smoothed by a Gaussian and split at their deviation; the lines
above mark the regions of the page that hold its content. All lines of these
regions are kept, however short.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import exp
from statistics import pstdev

import pyarrow as pa
from pyspark.sql import DataFrame

from arbor.runtime import ship_package

#: Elements whose texts are never main text.
LEFT_OUT = frozenset("aside audio button canvas datalist dialog embed footer form head iframe input map menu nav noscript object "
                     "script select style svg template textarea title video".split())
#: Elements that don't end a block of text; unknown ones don't either.
BLOCKS = frozenset("address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
                   "tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of their kind begins.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())
#: Words in the class, id or role of elements around an article.
SURROUNDINGS = frozenset("ad ads advert advertisement adverts adsbygoogle alert alerts alertdialog banner breadcrumb breadcrumbs comment comments "
                         "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr login menu modal nav navbar "
                         "navigation newsletter notice notices notification pager pagination popup promo promoted promotion recommended related "
                         "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words by which a class tells what an element holds or lacks, not what it is.
ABOUT_OTHERS = frozenset(("has", "no", "with", "without"))

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_KERNEL = [exp(-k * k / 2) for k in (0, 1, 2)]


def _surrounds(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element belongs to the page rather than to its article."""
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or _HIDDEN.search(attrs.get("style") or ""):
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in ("class", "id", "role"):
        for value in (attrs.get(name) or "").split():
            words = {w.lower() for w in _WORD.findall(value)}
            if words & SURROUNDINGS and not words & ABOUT_OTHERS or "header" in words and not in_article:
                return True
    return False


class _Page(HTMLParser):
    """Collects ``lines``: text, length of link texts, tags, region and whether
    it is a main heading. Region 0 or less is not marked as an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.stack: list[tuple[str, bool, int]] = []  # tag, left out, region
        self.open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.link_chars = self.tags = self.links = self.number = 0
        self.heading = False

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.link_chars, self.tags, self.stack[-1][2] if self.stack else 0, self.heading))
        self.parts, self.link_chars, self.tags = [], 0, 0

    def _pop(self) -> None:
        tag, _, _ = self.stack.pop()
        self.open[tag] -= 1

    def handle_starttag(self, tag, attrs):
        block = tag in BLOCKS
        if block:
            self._end_line()
            if self.stack and (self.stack[-1][0] == "p" or self.stack[-1][0] == tag and tag in SELF_CLOSING) and tag != "br":
                self._pop()
        self.tags += 1
        self.links += tag == "a"
        if tag == "h1":
            self.heading = True
        if tag in VOID:
            return
        _, out, region = self.stack[-1] if self.stack else ("", False, 0)
        leave = out or _surrounds(tag, dict(attrs), region > 0)
        if block and tag != "p" or leave and not out:
            self.number += 1
            if not leave and region <= 0:
                region = self.number if tag in ("article", "main") or ("role", "main") in attrs else -self.number
            self.stack.append((tag, leave, region))
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        self.links = max(0, self.links - (tag == "a"))
        if tag == "h1":
            self.heading = False
        if self.open[tag]:
            while self.stack[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data):
        if not (self.stack and self.stack[-1][1]):
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def parse_bogus_comment(self, i, report=1):
        end = self.rawdata.find(">", i + 2)
        return end + 1 if end >= 0 else len(self.rawdata)


def _content_lines(lines: list[tuple]) -> list[bool]:
    """Lines whose smoothed ratio of text to tags exceeds the deviation of all."""
    ratio = [max(0, len(text) - linked) / max(1, tags) for text, linked, tags, _, _ in lines]
    padded = [0.0, 0.0, *ratio, 0.0, 0.0]
    total = _KERNEL[0] + 2 * (_KERNEL[1] + _KERNEL[2])
    smooth = [(_KERNEL[0] * padded[i] + _KERNEL[1] * (padded[i - 1] + padded[i + 1]) + _KERNEL[2] * (padded[i - 2] + padded[i + 2])) / total
              for i in range(2, len(padded) - 2)]
    limit = pstdev(smooth)
    return [s >= limit for s in smooth]


def main_text(html: str | None) -> str:
    """The main text of one page; empty if it has none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_line()
    lines = page.lines
    marked = any(region > 0 for *_, region, _ in lines)
    if marked:
        lines = [line for line in lines if line[3] > 0]
    if not lines:
        return ""
    content = _content_lines(lines)
    chars = Counter()
    for (text, linked, _, region, _), good in zip(lines, content):
        chars[region] += max(0, len(text) - linked) * good
    if not any(chars.values()):
        chars = Counter({max(lines, key=lambda line: len(line[0]))[3]: 1})
    keep = [chars[region] > 0 for *_, region, _ in lines]
    if not marked:  # regions are single elements here: keep what lies between them, and the heading before
        first, last = keep.index(True), len(keep) - keep[::-1].index(True)
        headings = [i for i in range(first) if lines[i][4]]
        first = headings[-1] if headings else first
        keep = [first <= i < last for i in range(len(keep))]
    return " ".join(line[0] for line, good in zip(lines, keep) if good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page: ``page_id``, ``url`` and ``text``.

    Null and empty pages, and pages without text, give an empty text. Character
    references are decoded and white space becomes single blanks. Repeated rows
    are treated alike and other columns are ignored; no pages give no rows.
    """
    ship_package(pages.sparkSession)

    def extract(batches):
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                texts = [main_text(html.as_py()) for html in part.column("html")]
                yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())})

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
