"""Main text of web pages: site templates out, article text in.

A site's template repeats the same elements on page after page. Elements are
hashed with everything inside them, Spark counts in how many different articles
(or, around the articles, on how many different pages) of a host each hash
occurs, and those that recur are deleted from the pages that have them. What a
page marks as furniture itself (menus, footers, forms, adverts and so on) goes
too. Copies of an article are still articles: equal ones count once, and what
recurs only amid much the same text stays.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.url_filter import url_host

#: In how many articles or pages of its host an element must occur to be part of the template.
TEMPLATE_PAGES = 10
#: Least variance of the marks of the text around it. Marks lie evenly between 0 and 1 (variance
#: 1/12) if the texts differ, and are nearly all equal if they are versions of one text.
TEMPLATE_VARIANCE = 0.02

#: A comment, a declaration or a tag. Quotes count only after an equals sign, as browsers read them.
#: No part gives back what it has taken, so a broken page is read in linear time.
TAG = re.compile(r"<!--(?:-?>|.*?(?:--!?>|(?P<unclosed>\Z)))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>|"
                 r"<(?P<slash>/?)(?P<name>[a-zA-Z][^\s/>]*+)"
                 r"(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S)
CUT_TAG = re.compile(r"<[a-zA-Z/!?]")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: The end of elements that hold plain characters only.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)|\Z", re.I)
       for name in ("script", "style", "textarea", "title")}
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main
    menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
CONTENT = frozenset(["article", "main"])
#: End tags, and starts that end a paragraph or item, have no effect outside the innermost of these.
FENCES = frozenset("button caption object table td template th".split())
ROW_GROUPS = frozenset(["tbody", "tfoot", "thead"])
ROWS = ROW_GROUPS | {"tr"}
CELLS = frozenset(["caption", "td", "th"])
TABLE = frozenset(["table"])
#: Elements whose start ends others that are still open: (starting, ended, not beyond these).
IMPLIED_ENDS = [
    (frozenset(["li"]), frozenset(["li"]), FENCES | CONTENT | {"menu", "ol", "ul"}),
    (frozenset(["dd", "dt"]), frozenset(["dd", "dt"]), FENCES | CONTENT | {"dl"}),
    (ROWS | CELLS, CELLS, TABLE),
    (ROWS, frozenset(["tr"]), TABLE),
    (ROW_GROUPS, ROW_GROUPS, TABLE),
    (BLOCKS - ROWS - CELLS - {"body", "head", "html", "option"}, frozenset(["p"]), FENCES)]
#: In an article a site's words need more than recurrence to go if they stand in one of these.
PROSE = frozenset("address blockquote figcaption h1 h2 h3 h4 h5 h6 p pre".split())
#: Inside an article these stay or go whole: one item or cell may well recur.
WHOLES = frozenset(["dl", "ol", "table", "ul"])
WORD = re.compile(r"<[^>]*>|(\w+)")
FURNITURE = frozenset("""aside button dialog footer form head header iframe menu nav noscript object
    script select style svg template textarea title""".split())
#: Whole names in class, id or role that mark furniture.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs
    consent cookie cookies footer header menu modal nav navbar navigation newsletter notice popup
    promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Whole names that mark readers' comments, which are often articles themselves.
COMMENT_NAMES = frozenset("""comment comment-body comment-list comment-respond comment-section
    comment-thread commentlist comments comments-area comments-list comments-section disqus_thread
    respond""".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


@dataclass
class Element:
    name: str
    attributes: str
    start: int
    body: int
    end: int = -1
    inside: int = -1  # index of the parent
    content: int = -1  # index of the outermost article or main element around it
    in_whole: bool = False  # lies in a list or table of an article
    holds_content: bool = False  # is an article or main element, or has one in it
    holds_first: bool = False  # the same for the page's first such element
    has_attributes: bool = False  # it, or an element in it

    def can_recur(self) -> bool:
        """Whether it may be part of a template; in an article, words in running text may not."""
        if self.holds_content or self.end <= self.body or self.name in ("html", "body"):
            return False
        if self.content < 0:
            return True
        if self.in_whole or self.name in PROSE and not self.has_attributes:
            return False
        return self.name in BLOCKS or "-" in self.name

    def is_furniture(self) -> bool:
        """By its tag or names.

        Names never condemn main content, nor does a form around it; but articles
        after the page's first one can be readers' comments.
        """
        if self.name in FURNITURE and not (self.name == "form" and self.holds_content):
            return True
        if not self.attributes or self.holds_first or self.name in ("html", "body"):
            return False
        names = {n for v in NAMES.findall(self.attributes) for n in v.strip("\"'").lower().split()}
        return not (names.isdisjoint(COMMENT_NAMES) and (
            self.holds_content or names.isdisjoint(FURNITURE_NAMES)))


@dataclass
class Page:
    """Elements in the order they begin, and start, end and name of each piece of markup."""

    html: str
    elements: list[Element]
    markup: list[tuple[int, int, str]]

    def hashes(self) -> list[int]:
        """A 64-bit hash of each element with all that is in it.

        The lowest bit says whether an article is around the element.
        """
        digests = [b""] * len(self.elements)
        children: list[list[int]] = [[] for _ in self.elements]
        for i in range(len(self.elements) - 1, -1, -1):
            e = self.elements[i]
            state, at = hashlib.blake2b(digest_size=8), e.start
            for child in reversed(children[i]):
                state.update(_bytes(self.html[at:self.elements[child].start]) + digests[child])
                at = self.elements[child].end
            state.update(_bytes(self.html[at:e.end]))
            digests[i] = state.digest()
            if e.inside >= 0:
                children[e.inside].append(i)
        return [int.from_bytes(d, "big", signed=True) & ~1 | (e.content >= 0)
                for d, e in zip(digests, self.elements)]


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def parse(html: str) -> Page:
    """Read a page as browsers do where tags are missing: paragraphs, items and cells end where the
    next one begins, and what is never closed ends with its parent."""
    page = Page(html, [], [])
    elements = page.elements
    stack: list[int] = []
    depths: dict[str, list[int]] = defaultdict(list)  # where in the stack a name is open

    def innermost(names: Iterable[str]) -> int:
        return max((depths[n][-1] for n in names if depths.get(n)), default=-1)

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            e = elements[stack.pop()]
            depths[e.name].pop()
            e.end = end

    def mark_around(i: int, sign: str) -> None:
        while i >= 0 and not getattr(elements[i], sign):
            setattr(elements[i], sign, True)
            i = elements[i].inside

    any_content = False
    at, last = 0, html.rfind(">") + 1  # no tag ends after this
    while found := TAG.search(html, at, last):
        start, at = found.span()
        name = (found["name"] or "").lower()
        if not name:
            if found["unclosed"] is not None:
                at = len(html)
            page.markup.append((start, at, ""))
            continue
        if found["slash"]:
            page.markup.append((start, at, name))
            depth = innermost([name])
            if depth >= max(0, innermost(TABLE if name in TABLE | ROWS | CELLS else FENCES)):
                close(depth + 1, start)
                close(depth, at)
            continue
        for starting, ended, fences in IMPLIED_ENDS:
            if name in starting and (depth := innermost(ended)) > innermost(fences):
                close(depth, start)
        i = len(elements)
        e = Element(name, found["attributes"].strip(" \t\r\n\f/"), start, at,
                    at if name in VOID else -1, stack[-1] if stack else -1)
        if stack:
            parent = elements[e.inside]
            e.content = parent.content
            if parent.content < 0 and parent.name in CONTENT:
                e.content = e.inside
            e.in_whole = e.content >= 0 and parent.name not in CONTENT and (
                parent.in_whole or parent.name in WHOLES)
        elements.append(e)
        if e.attributes:
            mark_around(i, "has_attributes")
        if name in CONTENT:
            if not any_content:
                mark_around(i, "holds_first")
            any_content = True
            mark_around(i, "holds_content")
        if name in RAW:
            at = e.end = RAW[name].search(html, at).end()
        elif name not in VOID:
            depths[name].append(len(stack))
            stack.append(i)
        page.markup.append((start, at, name))
    close(0, len(html))
    if cut := CUT_TAG.search(html, max(at, last)):
        page.markup.append((cut.start(), len(html), ""))
    return page


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(_bytes(text), digest_size=8).digest(), "big", signed=True)


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def recurring_candidates(page: Page) -> dict[int, int]:
    """Hash and index of each element that may be part of the site's template."""
    gone_until, out = 0, {}
    for i, (e, subtree) in enumerate(zip(page.elements, page.hashes())):
        if e.start < gone_until:
            continue
        if e.is_furniture():
            gone_until = e.end
        elif e.can_recur():
            out.setdefault(subtree, i)
    return out


def surroundings(html: str) -> list[tuple[int, int, float]]:
    """For each candidate: its hash, its article's or page's hash, and a mark of the text around it.

    The mark is drawn from the smallest hash of three words in a row outside the
    element, so versions of one text nearly always share it.
    """
    page = parse(html)
    elements = page.elements
    found = recurring_candidates(page)
    if not found:
        return []
    words = [(m.start(), m[1]) for m in WORD.finditer(html) if m[1]]
    starts = np.array([at for at, _ in words], np.int64)
    codes = np.zeros(len(words) + 2, np.uint64)
    codes[:len(words)] = [crc32(_bytes(w)) for _, w in words]
    threes = _mix(_mix(_mix(codes[:-2]) + codes[1:-1]) + codes[2:])
    whole = Element("", "", 0, 0, len(html))
    areas: dict[int, tuple[int, int, np.ndarray, np.ndarray]] = {}
    least, marks = np.full(1, 2**64 - 1, np.uint64), []
    for i in found.values():
        e = elements[i]
        if e.content not in areas:
            area = elements[e.content] if e.content >= 0 else whole
            first, last = np.searchsorted(starts, [area.start, area.end])
            own = threes[first:last]
            areas[e.content] = (_hash(html[area.start:area.end]), int(first),
                                np.minimum.accumulate(np.concatenate([least, own])),
                                np.minimum.accumulate(np.concatenate([least, own[::-1]]))[::-1])
        _, first, before, after = areas[e.content]
        a, b = np.searchsorted(starts, [e.start, e.end]) - first
        marks.append(min(before[a], after[b]))
    drawn = (_mix(np.array(marks, np.uint64)) >> np.uint64(11)) / 2.0**53
    return [(h, areas[elements[i].content][0], m)
            for (h, i), m in zip(found.items(), drawn.tolist())]


def main_text(html: str, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The page's main text: blocks in page order, an empty line between them.

    Takes what lies in ``article`` or ``main`` elements, or else the whole page,
    without furniture and without elements whose hash is in ``template``.
    """
    page = parse(html)
    hashes = page.hashes() if template else [0] * len(page.elements)
    content_until = gone_until = 0
    areas: list[tuple[int, int]] = []
    gaps: list[tuple[int, int, str]] = []
    for e, subtree in zip(page.elements, hashes):
        if e.start < gone_until:
            continue
        if e.is_furniture() or template and e.can_recur() and subtree in template:
            gaps.append((e.start, e.end, e.name))
            gone_until = e.end
        elif e.name in CONTENT and e.start >= content_until:
            areas.append((e.body, e.end))
            content_until = e.end
    blocks: list[str] = []
    block: list[str] = []

    def close() -> None:
        text = " ".join(unescape("".join(block)).split())
        if text:
            blocks.append(text)
        block.clear()

    # A gap sorts before the markup that lies in it, or begins with it.
    skipped = iter(sorted(gaps + page.markup, key=lambda m: (m[0], -m[1])))
    start, end, name = next(skipped, (len(html), len(html), ""))
    for at, area_end in areas or [(0, len(html))]:
        while at < area_end:
            if end <= at:
                start, end, name = next(skipped, (len(html), len(html) + 1, ""))
                continue
            block.append(html[at:min(start, area_end)])
            if start < area_end:
                if name in BLOCKS:
                    close()
                elif name == "br":
                    block.append(" ")
            at = max(at, end)
        close()
    return "\n\n".join(blocks)


def site_templates(pages: DataFrame, min_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """(page_id, template): for each page the hashes of its elements that its host repeats."""
    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(recurring_candidates(parse(h or ""))) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), pa.array(found, pa.list_(
                    pa.int64()))], ["page_id", "host", "subtrees"])

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, *found) for host, html in zip(
                batch.column("host").to_pylist(), batch.column("html").to_pylist())
                for found in surroundings(html or "")]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [
                    pa.string(), pa.int64(), pa.int64(), pa.float64()])],
                ["host", "subtree", "area", "mark"])

    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), "html")
    key = F.xxhash64("host", "subtree").alias("key")
    repeated = (pages.select("host", "html").mapInArrow(
        places, "host string, subtree long, area long, mark double")
        .groupBy(key, "area").agg(F.min("mark").alias("mark"))
        .groupBy("key").agg(F.count("*").alias("n"), F.var_pop("mark").alias("variance"))
        .where((F.col("n") >= min_pages) & (F.col("variance") >= TEMPLATE_VARIANCE))
        .select("key"))
    return pages.mapInArrow(candidates, "page_id long, host string, subtrees array<long>").select(
        "page_id", "host", F.explode("subtrees").alias("subtree")).select(
        "page_id", "subtree", key).join(repeated, "key").groupBy("page_id").agg(
        F.collect_set("subtree").alias("template"))


def extract_text(pages: DataFrame, min_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Per page: page_id, url, text and n_chars.

    A null or empty page has an empty text, and a page without a host is
    compared with the others that have none. Rows that share a page_id share
    the template elements found in any of them. Other columns play no part.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "", frozenset(t or ())) for h, t in zip(
                batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.join(site_templates(pages, min_pages), "page_id", "left").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def run_extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
