"""Main text of web pages, from containers on which the pages of a host agree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import map_arrow, small_batches

#: A comment, an element whose content is not text, or one tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that may hold the main text, and those whose start ends an open paragraph.
_CONTAINERS = frozenset("html body main article section div td center blockquote".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th thead tbody tfoot pre figure figcaption hr br address header footer nav aside form fieldset details summary".split())
_VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
#: Elements that never belong to the main text.
_ASIDE = frozenset("nav header footer aside form button menu dialog head".split())
#: Words in class, id or role that mark menus, adverts, notices and reader comments.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login"
    r"|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|header|footer|sidebar|widget|related|recommended|share|sharing|social|comments?|replies|respond|disqus|contentinfo|complementary|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
_MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|entry|story|body|text)(?:$|[\s_-])", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")


class Container(NamedTuple):
    """An element that may hold the main text: its path and the blocks inside it."""

    path: str
    score: float
    first: int
    end: int


def _step(tag: str, names: str) -> str:
    """A path step that pages of one template share: numbers in class names do not count."""
    return ".".join([tag, *sorted({_DIGITS.sub("#", n.lower()) for n in names.split()})])


def containers(html: str) -> tuple[list[Container], list[str]]:
    """Scored containers of a page in document order, and the page's text blocks.

    Text in menus, headers, footers, sidebars, notices, adverts, forms and
    comments makes no block. A container scores the text of its own
    paragraphs, less what is links, so that the smallest element with the
    whole article wins over its parents.
    """
    blocks: list[str] = []
    parts: list[str] = []
    stack: list[list] = [["", "", 0, 0.0, False]]  # tag, path, first block, own score, outside the text
    done: list[Container] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(text)
            holders = [e for e in stack if e[0] in _CONTAINERS][-2:]
            for share, holder in zip((1.0, 0.5), reversed(holders), strict=False):
                holder[3] += share * max(0, len(text) - 2 * linked)
        linked = 0

    def close() -> None:
        tag, path, first, score, _ = stack.pop()
        if tag in _CONTAINERS and len(blocks) > first:
            done.append(Container(path, score, first, len(blocks)))

    at, in_link = 0, False
    for found in _MARKUP.finditer(html):
        text, at = html[at : found.start()], found.end()
        if text and not stack[-1][4]:
            parts.append(text)
            linked += len(text) if in_link else 0
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        if tag not in _BLOCKS and tag not in _ASIDE:
            continue
        flush()
        if tag in _VOID:
            continue
        if found[2]:
            if any(e[0] == tag for e in stack):
                while stack[-1][0] != tag:
                    close()
                close()
            continue
        if stack[-1][0] == "p" or tag == stack[-1][0] == "li":
            close()
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[4])) if found[4] else ""
        outside = stack[-1][4] or tag in _ASIDE or (tag not in ("html", "body", "main", "article") and bool(_ASIDE_NAMES.search(names)))
        likely = 200.0 if tag in ("article", "main") or _MAIN_NAMES.search(names) else 0.0
        stack.append([tag, f"{stack[-1][1]}/{_step(tag, names)}", len(blocks), likely, outside])
    if not stack[-1][4]:
        parts.append(html[at:])
    flush()
    while len(stack) > 1:
        close()
    if blocks:
        done.append(Container("/", 0.0, 0, len(blocks)))
    return done, blocks


def _best(found: list[Container]) -> Container:
    return max(found, key=lambda c: (c.score, c.end - c.first))


def extract(html: str | None, agreed: list[str]) -> str:
    """The text of the page's best container among the ``agreed`` paths, or of its best one at all."""
    found, blocks = containers(html or "")
    if not found:
        return ""
    known = [c for c in found if c.path in agreed]
    path = _best(known or found).path
    return " ".join(b for c in sorted(found, key=lambda c: c.first) if c.path == path for b in blocks[c.first : c.end]) if path != "/" else " ".join(blocks)


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))


def host_paths(pages: DataFrame, least_share: float = 0.2) -> DataFrame:
    """``host, paths``: the container paths that win at least ``least_share`` of a host's votes.

    Every page with text votes once for its best container's path.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [(host, _best(found).path) for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True) if (found := containers(html or "")[0])]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["host", "path"])

    votes = map_arrow(pages.select(_host("url").alias("host"), "html"), vote, "host string, path string").groupBy("host", "path").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("host"))
    return votes.withColumn("share", share).where(F.col("share") >= least_share).groupBy("host").agg(F.array_sort(F.collect_list("path")).alias("paths"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page, ``text`` being its article without the rest of the page.

    Each page's containers are scored, each host's pages vote on tag-and-class
    paths, and the text is taken again from the paths that won; a page without
    any of them keeps its own best container. Character references are
    decoded, white space inside a block becomes one space, and blocks are
    joined by one. A null or empty page has an empty text; pages without a
    host vote together. Repeated rows are answered each.
    """

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [extract(html, paths or []) for html, paths in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html", _host("url").alias("host"))
    return map_arrow(own.join(host_paths(pages), "host", "left").select("page_id", "url", "html", "paths"), take, "page_id long, url string, text string")
