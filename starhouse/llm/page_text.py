"""Main text of web pages, found by scoring the containers of their paragraphs."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)"""
                   r"""((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|([^<]++|<)""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr br td th".split())
RAW = set("script style textarea title xmp noembed noframes".split())
# Parts of a page that never hold its article, by element, by ARIA role and by words in class or id.
DROPPED_TAGS = set("head nav header footer aside form button select datalist dialog menu noscript template iframe "
                   "object svg canvas audio video map script style textarea title xmp noembed noframes".split())
DROPPED_ROLES = set("navigation banner contentinfo complementary search form menu menubar toolbar dialog alert "
                    "alertdialog".split())
DROPPED_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu submenu breadcrumb breadcrumbs pagination pager header masthead footer sidebar aside widget widgets toolbar "
    "comment comments disqus reply replies respond cookie cookies consent gdpr notice notices notification alert popup "
    "modal overlay newsletter subscribe subscription signup login register search share sharing social related "
    "recommended recommendations teaser outbrain taboola skip".split())
ARTICLE_WORDS = set("article entry post story".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}


def _unwanted(tag: str, attributes: str) -> bool:
    if tag in DROPPED_TAGS:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id"):
            for part in value.split():
                words = set(re.split(r"[^a-z]+", re.sub(r"\d+", "", part)))
                found = words & DROPPED_WORDS
                if found and not (found <= {"header"} and words & ARTICLE_WORDS) and not words & {"has", "with", "no"}:
                    return True
        elif (name == "role" and value in DROPPED_ROLES or name == "hidden" or name == "aria-hidden" and value == "true"
              or name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value)):
            return True
    return False


class _Page:
    """The blocks of a page in order, and its containers as ranges of blocks."""

    def __init__(self, source: str):
        self.tags, self.parents, self.first, self.last = ["#page"], [-1], [0], [0]
        self.blocks: list[tuple[str, int, int]] = []  # text, characters in links, container
        self.open, self.dropped, self.links = [0], 0, 0
        self.counts: Counter[str] = Counter()
        self.drops: set[int] = set()
        self.parts: list[str] = []
        self.link_chars, at = 0, 0
        last = source.rfind(">")  # what follows is text, whatever it looks like
        while at <= last and (token := TOKEN.match(source, at)):
            at = token.end()
            closing, tag, attributes, text = token.groups()
            if text is not None:
                if not self.dropped:
                    text = html.unescape(text)
                    self.parts.append(text)
                    self.link_chars += len(text.strip()) if self.links else 0
            elif tag is None:
                continue
            elif closing:
                self._end(tag.lower())
            else:
                tag = tag.lower()
                self._start(tag, attributes)
                if tag in RAW:
                    end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(source, at)
                    at = end.end() if end else len(source)
                    self._end(tag)
        self.parts.append("" if self.dropped else html.unescape(source[at:]))
        while self.open:
            self._pop()

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.link_chars, self.open[-1]))
        self.parts, self.link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE and self.counts["p"]:
            self._end("p")
        for other in CLOSED_BY.get(tag, ()):
            if self.counts[other] and self.tags[self.open[-1]] in (other, *INLINE):
                self._end(other)
        if tag in INLINE:
            self.parts.append(" " if tag in ("br", "td", "th") and not self.dropped else "")
        else:
            self._flush()
        if tag in VOID:
            return
        node = len(self.tags)
        if _unwanted(tag, attributes):
            self.drops.add(node)
            self.dropped += 1
        self.links += tag == "a"
        self.counts[tag] += 1
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.first.append(len(self.blocks))
        self.last.append(0)
        self.open.append(node)

    def _end(self, tag: str) -> None:
        if self.counts[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self.tags[self.open[-1]]
        if tag not in INLINE:
            self._flush()
        node = self.open.pop()
        self.last[node] = len(self.blocks)
        self.counts[tag] -= 1
        self.links -= tag == "a"
        self.dropped -= node in self.drops
        return tag


def main_text(source: str | None) -> str:
    """The article of a page: its blocks in order, joined by an empty line.

    Each block earns its containers points for its length and commas, fewer
    the further up they are.  Text in links lowers a container's score.  The best
    container is widened to the article element around it, and neighbours that
    hold text rather than links stay with it; beside an article these are further
    articles.  A container whose text lies mostly in articles is narrowed to them.
    Lists of links stay inside an article and after the text of the best container;
    elsewhere they are menus and go.
    """
    page = _Page(source or "")
    if not page.blocks:
        return ""
    chars, linked, points = [0], [0], [0.0] * len(page.tags)
    for text, in_links, node in page.blocks:
        chars.append(chars[-1] + len(text))
        linked.append(linked[-1] + in_links)
        while page.tags[node] in INLINE or page.tags[node] in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "li"):
            node = page.parents[node]
        worth, share = 1 + text.count(",") + min(len(text) / 100, 3), 1.0
        for level in range(1, 6):
            points[node] += worth * share
            node, share = page.parents[node], 1 / (2 * level)
            if node < 0:
                break

    def density(node: int) -> float:
        size = chars[page.last[node]] - chars[page.first[node]]
        return min((linked[page.last[node]] - linked[page.first[node]]) / size, 1.0) if size else 1.0

    in_article = [False]
    for tag, parent in zip(page.tags[1:], page.parents[1:]):
        in_article.append(tag == "article" or in_article[parent])
    # An article may consist of links; elsewhere such text is a menu.
    scores = [p * (1 - density(n) * (0.9 if in_article[n] else 1)) if p else 0.0 for n, p in enumerate(points)]
    scored = best = max(range(len(scores)), key=scores.__getitem__)
    if not scores[best]:
        return ""
    node = best
    while node >= 0:
        if page.tags[node] in ("article", "main"):
            best = node
            break
        node = page.parents[node]
    kept = [best]
    if page.tags[best] not in ("main", "body", "html", "#page"):
        kept = [n for n in range(1, len(page.tags)) if n == best or page.parents[n] == page.parents[best]
                and density(n) < 0.5 and (page.tags[best] != "article" or page.tags[n] == "article")]

    def plain(nodes: list[int]) -> int:
        return sum(chars[page.last[n]] - chars[page.first[n]] - linked[page.last[n]] + linked[page.first[n]] for n in nodes)

    if not in_article[best]:
        articles = [n for n in range(best + 1, len(page.tags)) if page.tags[n] == "article" and density(n) < 0.5
                    and not in_article[page.parents[n]] and page.first[best] <= page.first[n] < page.last[n] <= page.last[best]]
        if 2 * plain(articles) > plain([best]):
            kept = articles

    def is_menu(node: int) -> bool:
        """A list of links, unless it belongs to an article or follows text in the best container."""
        first, last = page.first[node], page.last[node]
        if page.tags[node] not in ("ul", "ol", "div", "table") or last - first <= 2 or density(node) <= 0.8:
            return False
        start = page.first[scored]
        follows = start <= first and last <= page.last[scored] and chars[first] - chars[start] > linked[first] - linked[start]
        return not in_article[node] and not (follows and page.tags[scored] not in ("main", "body", "html", "#page"))

    hidden = {b for n in range(1, len(page.tags)) if is_menu(n) for b in range(page.first[n], page.last[n])}
    wanted = sorted({b for n in kept for b in range(page.first[n], page.last[n])} - hidden)
    return "\n\n".join(page.blocks[b][0] for b in wanted)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every whole page.

    A page that is NULL, empty or without an article has an empty text.  Repeated
    rows come out repeated, and further columns are ignored.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(page) for page in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"].astype("Int64"), "url": frame["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(
        run, "page_id long, url string, text string, n_chars long")
