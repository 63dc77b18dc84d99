"""The main text of web pages, without what their site repeats on every page.

Menus, notices and footers come from a site's template, so the same elements
stand on many pages of a host.  Every element is hashed with all it contains,
the pages of a host on which each hash occurs are counted, and elements that
recur on several of them are deleted.  Elements that say what they are, such as
scripts, forms or reader comments, are deleted in any case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowpane.llm.encoding import bound_batches
from windowpane.runtime import shared_root

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
              "sub sup time tt u var wbr".split())
_PROSE = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr blockquote pre".split())
_MAIN = {"article", "main"}
_NEVER_TEXT = set("head script style noscript template iframe object svg canvas form button select textarea dialog "
                  "nav footer aside menu".split())
# An element opens only outside these of its kind: the old one ends first.
_ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
_HOLDS_LISTS = {"ul", "ol", "dl", "table", "body"}
# Names in class, id or role that mark an element as no part of the article: those
# made of these words alone, or of these and _PLACE_WORDS.
_SIDE_WORDS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                  "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation "
                  "newsletter notice popup promo promoted related replies share sharing sidebar signup social "
                  "sponsored subscribe widget".split())
_PLACE_WORDS = set("area bar block bottom box container global inner left links list main page primary reader right "
                   "secondary section site the top user wrap wrapper".split())
_word_list = re.compile("[a-z]+").findall
_digits = re.compile("[0-9]+")


def _names_side(labels: str) -> bool:
    """Whether one of the names, such as ``cookie-banner`` but not ``has-sidebar``, marks a side element."""
    if _SIDE_WORDS.isdisjoint(_word_list(labels)):
        return False
    names = [set(_word_list(name)) for name in labels.split()]
    return any(name & _SIDE_WORDS and name <= _SIDE_WORDS | _PLACE_WORDS for name in names)


class _Page(HTMLParser):
    """Collects the text of a page, and its elements' hashes with their text's length."""

    def __init__(self, templates: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self._templates = templates
        self._out: list[str] = []   # text so far, without deleted elements
        self._main: list[tuple[int, int]] = []           # where articles stand in it
        self._labelled: list[tuple[int, int, int]] = []  # and elements with a side name, with their text's length
        self._chars = 0
        self._cut = 0              # characters deleted as templates,
        self.cut_articles = False  # which were most of an article
        self._open = [self._element("", False)]
        self._count: dict[str, int] = {}
        self.elements: list[tuple[int, int]] = []

    def _element(self, tag: str, side: bool, labelled: bool = False) -> dict:
        return {"tag": tag, "side": side, "labelled": labelled, "from": len(self._out), "chars": self._chars,
                "cut": self._cut, "parts": [tag], "main": tag in _MAIN}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_open(tag)
            self._out.append(" ")
        if tag in _VOID:
            return
        side, labelled = tag in _NEVER_TEXT, False
        inside_main = self._count.get("article", 0) + self._count.get("main", 0)
        if tag == "header" and not inside_main:
            side = True
        elif attrs and tag not in ("html", "body"):
            labels = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            labelled = not side and tag not in _MAIN and _names_side(labels.lower())
        element = self._element(tag, side, labelled)
        if element["main"] and not side:
            for outer in self._open:
                outer["main"] = True
        self._open.append(element)
        self._count[tag] = self._count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def _end_open(self, tag: str) -> None:
        """End what HTML ends by itself before ``tag``: paragraphs, list items, table cells."""
        if self._count.get("p"):
            self.handle_endtag("p")
        if ends := _ENDS_OPEN.get(tag):
            for element in reversed(self._open):
                if element["tag"] in ends:
                    self.handle_endtag(element["tag"])
                    break
                if element["tag"] in _HOLDS_LISTS:
                    break

    def handle_endtag(self, tag: str) -> None:
        if not self._count.get(tag):
            return
        while True:
            element = self._open.pop()
            self._close(element)
            if element["tag"] == tag:
                return

    def _close(self, element: dict) -> None:
        tag, start = element["tag"], element["from"]
        self._count[tag] -= 1
        digest = blake2b("\0".join(element["parts"]).encode(), digest_size=8).digest()
        self._open[-1]["parts"].append(digest.hex())
        delete = element["side"]
        if not element["main"] and tag not in _PROSE and tag not in _INLINE:
            subtree = int.from_bytes(digest, "little", signed=True)
            self.elements.append((subtree, self._chars - element["chars"]))
            if not delete and subtree in self._templates:
                delete = True
                self._cut += self._chars - element["chars"]
        if delete:
            del self._out[start:]
            for spans in (self._main, self._labelled):
                while spans and spans[-1][0] >= start:
                    spans.pop()
            self._chars = element["chars"]
        elif element["labelled"]:
            self._labelled.append((start, len(self._out), self._chars - element["chars"]))
        elif tag in _MAIN:
            self._main.append((start, len(self._out)))
            self.cut_articles |= self._cut - element["cut"] > self._chars - element["chars"]
        if tag not in _INLINE:
            self._out.append(" ")

    def handle_data(self, data: str) -> None:
        self._out.append(data)
        self._chars += len(data)
        # Numbers vary in notices, but they are what tells tables and articles apart.
        own = any(self._count.get(tag) for tag in ("article", "main", "table"))
        self._open[-1]["parts"].append(data if own else _digits.sub("0", data))

    def read(self, html: str | None) -> _Page:
        self.feed(html or "")
        self.close()
        while len(self._open) > 1:
            self._close(self._open.pop())
        return self

    def text(self) -> str:
        """Text of the articles and main elements, or else of all that wasn't deleted.

        Elements with a side name are left out.  If no article remains then,
        those that hold half of the page's text or more stay after all.
        """
        small = [span for span in self._labelled if 2 * span[2] < self._chars]
        return (self._joined(self._main, self._labelled) or self._joined(self._main, small)
                or self._joined([(0, len(self._out))], small))

    def _joined(self, wanted: list[tuple], unwanted: list[tuple]) -> str:
        parts, at, k = [], 0, 0
        left_out = _outermost(unwanted)
        for start, end in _outermost(wanted):
            parts.append(" ")
            at = max(at, start)
            while k < len(left_out) and left_out[k][0] < end:
                if left_out[k][1] > at:
                    parts += self._out[at:max(at, left_out[k][0])]
                    at = left_out[k][1]
                k += 1
            parts += self._out[at:end]
        return " ".join("".join(parts).split())

    def template_candidates(self) -> set[int]:
        """Hashes of elements that may be templates: none holds half of the page's text."""
        return {subtree for subtree, chars in self.elements if 2 * chars < self._chars}


def _signed_digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _outermost(spans: list[tuple]) -> list[tuple[int, int]]:
    """The spans that lie in no other one, in order."""
    found: list[tuple[int, int]] = []
    for start, end, *_ in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not found or start >= found[-1][1]:
            found.append((start, end))
    return found


def _text_without(html: str | None, templates: Iterable[int] | None) -> str:
    page = _Page(frozenset(templates if templates is not None else ())).read(html)
    return (_Page().read(html) if page.cut_articles else page).text()


def host_of(url: Column) -> Column:
    """Lower-case host and port of a URL; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def site_templates(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """Hashes of each page's elements that its host repeats: ``page``, ``templates`` (array of long).

    ``pages`` has the columns ``page`` (a long that tells pages apart), ``host``
    and ``html``.  An element recurs if it stands beside ``least_pages`` different
    texts of the host, however many pages the host has: templates of a section and
    rotating notices stand on a small share of a large one.  An article at several
    addresses is one text.  Pages without such elements have no row.
    """
    @F.pandas_udf("text long, subtrees array<long>")
    def candidates(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            read = [_Page().read(html) for html in series]
            yield pd.DataFrame({"text": [_signed_digest(page.text()) for page in read],
                                "subtrees": [list(page.template_candidates()) for page in read]})

    shared_root(pages.sparkSession)
    found = (pages.select("page", F.xxhash64("host").alias("host"), candidates("html").alias("found"))
             .select("page", "host", "found.text", F.explode("found.subtrees").alias("subtree")).checkpoint())
    recurring = (found.groupBy("host", "subtree").agg(F.count_distinct("text").alias("texts"))
                 .where(F.col("texts") >= least_pages).drop("texts"))
    return (found.join(recurring, ["host", "subtree"]).groupBy("page")
            .agg(F.collect_set("subtree").alias("templates")))


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, ``n_chars`` (code points).

    One row for each input row; other columns are dropped.  White space
    becomes single spaces.  A null or empty page has an empty text.  Pages
    without a URL count as one host.  Where templates would take most of an
    article, none is deleted from that page.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, templates in batches:
            yield pd.Series([_text_without(page, found) for page, found in zip(html, templates)], dtype=object)

    bound_batches(pages.sparkSession)
    pages = (pages.select("page_id", "url", "html")
             .withColumns({"page": F.xxhash64("page_id", "url", "html"), "host": host_of(F.col("url"))}))
    located = pages.join(site_templates(pages), "page", "left")
    return (located.select("page_id", "url", extract("html", "templates").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
