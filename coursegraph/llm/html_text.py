"""Main text of web pages, with each site's template removed.

Every block element of a page is hashed together with all it contains. Spark
counts on how many different pages of a host each hash occurs; subtrees that
recur on many of them are the site's template and are deleted. On hosts with
few pages, and for parts that change from page to page, element names and
class names tell menus, adverts, forms and comments apart from the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegraph.llm.tables import map_batches, small, stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "td", "th", "br", "img", "wbr"}
# Elements that are never part of the article.
FURNITURE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "object", "canvas"}
# Class, id or role names that mark page furniture. Outside the article one of them within a longer name is enough
# (cookie-notice); inside it only the whole name counts, as related-work or search-algorithms may be its sections.
FURNITURE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                   "complementary", "contentinfo", "cookie", "cookies", "footer", "masthead", "menu", "nav", "navbar",
                   "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing",
                   "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
                   "comment-list", "comments-area", "comments-list", "comments-section", "reader-comments", "user-comments"}
ARTICLE = {"article": 1, "main": 2}  # where a page has several, the text is in the highest
# The article's own frame and running text may recur, as in short paragraphs, and are never taken for template.
KEPT = {"html", "body", "article", "main", "p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "tr"}


class Element:
    __slots__ = ("name", "furniture", "article", "first", "hasher")

    def __init__(self, name: str, furniture: bool, article: int, first: int):
        self.name, self.furniture, self.article, self.first = name, furniture, article, first
        self.hasher = blake2b(name.encode(), digest_size=8) if name not in INLINE else None


class Page:
    """One parsed page: text ``blocks`` and, for every hashed ``subtree``, the blocks it spans."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, int, bool]] = []  # text, kind of article it is in (0: none), in page furniture
        self.subtrees: list[tuple[int, int, int]] = []  # hash, first block, last block + 1
        self._text: list[str] = []
        self._open: list[Element] = [Element("html", False, 0, 0)]
        at = 0
        for token in TOKEN.finditer(html):
            if token.start() > at:
                self._text.append(unescape(html[at:token.start()]))
            at = token.end()
            name = token[3]
            if name is None:
                continue
            name = name.lower()
            if name not in INLINE:
                self._end_block()
            elif name in ("br", "td", "th"):
                self._text.append(" ")
            if token[2]:
                self._close(name)
            elif name not in VOID:
                self._start(name, token[4])
        self._text.append(unescape(html[at:]))
        self._end_block()
        while len(self._open) > 1:
            self._pop()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            top = self._open[-1]
            self.blocks.append((text, top.article, top.furniture))
            self._hashed().update(text.encode("utf-8", "replace") + b"\0")

    def _hashed(self):
        return next(e.hasher for e in reversed(self._open) if e.hasher is not None)

    def _start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self._end_paragraph(name)
        if name in ARTICLE:  # an article does not lie in a menu or page header that was left open
            while self._open[-1].name in ("nav", "header", "head"):
                self._pop()
        outer = self._open[-1]
        furniture = outer.furniture or name in FURNITURE or name == "header" and not outer.article
        if not furniture and attributes and name not in ("html", "body"):
            names = {n for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()}
            if not outer.article and name not in ARTICLE:
                names |= {w for n in names for w in re.split(r"[_-]+", n)}
            furniture = not names.isdisjoint(FURNITURE_WORDS)
        self._open.append(Element(name, furniture, max(outer.article, ARTICLE.get(name, 0)), len(self.blocks)))

    def _end_paragraph(self, name: str) -> None:
        """A block element ends an open paragraph, and a list item or row the one before it."""
        ends = {"p", name} if name in ("li", "tr", "dd", "dt", "option") else {"p"}
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].name in ends:
                while len(self._open) > i:
                    self._pop()
                return
            if self._open[i].name not in INLINE:
                return

    def _close(self, name: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].name == name:
                while len(self._open) > i:
                    self._pop()
                return
            if name in INLINE and self._open[i].name not in INLINE:
                return  # a stray inline end tag closes nothing outside its block

    def _pop(self) -> None:
        done = self._open.pop()
        if done.hasher is not None:
            digest = done.hasher.digest()
            self._hashed().update(digest)
            if done.name not in KEPT and len(self.blocks) > done.first:
                self.subtrees.append((int.from_bytes(digest, "little", signed=True), done.first, len(self.blocks)))

    def text(self, template: set[int]) -> str:
        """The article's blocks, or those of the whole page if it marks no article, without template and furniture."""
        keep = [not furniture for _, _, furniture in self.blocks]
        for digest, first, last in self.subtrees:
            if digest in template:
                keep[first:last] = [False] * (last - first)
        best = max((inside for k, (_, inside, _) in zip(keep, self.blocks, strict=True) if k), default=0)
        return "\n\n".join(text for k, (text, inside, _) in zip(keep, self.blocks, strict=True) if k and inside == best)


def _subtree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        ids, hosts, digests, contents = [], [], [], []
        for page_id, host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            page = Page(html or "")
            whole = int.from_bytes(blake2b("\0".join(b[0] for b in page.blocks).encode("utf-8", "replace"), digest_size=8).digest(),
                                   "little", signed=True)
            found = {digest for digest, _, _ in page.subtrees}
            ids += [page_id] * len(found)
            hosts += [host] * len(found)
            contents += [whole] * len(found)
            digests += found
        yield {"row": ids, "host": hosts, "digest": digests, "content": contents}


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        texts = [Page(html or "").text(set(template or ())) for html, template in
                 zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
        yield {"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}


def main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.05, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` (empty if there is none) and ``n_chars``.

    A subtree is template if at least ``min_pages`` pages of its host have it,
    and ``min_share`` of them or, on large hosts, the square root of their
    number: a notice that takes turns with many others is still found. Pages with the same text count once, so
    copies of an article do not make it a template. Null html gives empty
    text; pages without a url share the null host. Rows that repeat a page id
    each give a row and are read with the templates of both.
    """
    url = F.col(f"`{url_col}`").cast("string")
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    held = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), url.alias("url"), F.col(f"`{html_col}`").alias("html"))
    rows = stored(map_batches(held.select("page_id", F.coalesce(host, F.lit("")).alias("host"), "html"), _subtree_rows,
                              "row long, host string, digest long, content long"), "subtrees")
    n_pages = rows.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    templates = (rows.select("host", "digest", "content").distinct().groupBy("host", "digest").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= min_pages).join(n_pages, "host").where(F.col("n") >= F.least(F.col("pages") * min_share, F.sqrt("pages")))
                 .select("host", "digest"))
    per_page = stored(rows.join(templates, ["host", "digest"]).groupBy("row").agg(F.collect_set("digest").alias("template")),
                      "templates")
    matched = held.join(small(per_page), held["page_id"] == per_page["row"], "left")
    return map_batches(matched.select("page_id", "url", "html", "template"), _text_rows,
                       "page_id long, url string, text string, n_chars long")
