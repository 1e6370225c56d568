"""Main text of web pages by tree scoring.

A page is parsed into a tree. Every paragraph passes points for its length
and its commas to the elements around it, fewer the further up, and an
element's points are discounted by the share of its text that is links. The
best element, with the siblings that score well next to it, is the article.
Menus, forms, adverts, reader comments and the like are left out beforehand,
unless such an element turns out to stand around the article itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.common import text_slices

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

#: Elements that never hold article text.
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog fieldset footer frame frameset head iframe input map menu nav noscript object script select style svg template textarea title video".split()
)

#: Words in an element's class, id or role that mark furniture around the article.
FURNITURE = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices outbrain overlay pager pagination paywall popup promo promotion "
    "related recommendations recommended replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola toolbar widget widgets".split()
)

#: Those of them that mark what readers wrote, which can be much longer than the article.
DISCUSSION = frozenset("comment comments disqus replies respond".split())

#: Those that mark notices, which are no wrapper of an article however long they are.
NOTICES = frozenset("consent cookie cookies gdpr notice notices".split())

#: An element marked as furniture is taken for a wrapper of the article if it has a heading or this many characters,
#: and this many times the text outside it.
ARTICLE_CHARS = 200
WRAPPER_SHARE = 3

#: Elements that an open paragraph ends before, and those that end an open one of their kind.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
ENDS_OWN_KIND = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

#: Elements whose text counts as a paragraph.
PARAGRAPHS = frozenset("p pre td blockquote li dd".split())

_NAMES = re.compile(r"[^\s_-]+")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"\s+")


class Region:
    """An element marked as furniture, or the page, with the text that no other marked element inside it holds."""

    __slots__ = ("inner", "discussion", "notice", "chars", "all_chars", "article", "title", "kept")

    def __init__(self, discussion: bool = False, notice: bool = False):
        self.inner: list[Region] = []
        self.discussion, self.notice, self.chars, self.all_chars = discussion, notice, 0, 0
        self.article = self.title = self.kept = False


class Node:
    __slots__ = ("tag", "parent", "region", "children", "out", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Node | None, region: Region, out: bool = False):
        self.tag, self.parent, self.region, self.out = tag, parent, region, out
        self.children: list[Node | str] = []
        self.points, self.chars, self.linked = 0.0, 0, 0


def _is_left_out(tag: str, attrs: list[tuple[str, str | None]], inside_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not inside_article:
        return True
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and value and _HIDDEN.search(value):
            return True
    return False


def _furniture(tag: str, attrs: list[tuple[str, str | None]]) -> Region | None:
    if tag in ("html", "body", "article", "main"):
        return None
    found = {"form"} if tag == "form" else set()
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            found.update(w for p in chain(_NAMES.findall(value), _PARTS.findall(value)) if (w := p.lower()) in FURNITURE)
    return Region(not found.isdisjoint(DISCUSSION), not found.isdisjoint(NOTICES)) if found else None


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.regions = [Region()]
        self.root = self.at = Node("", None, self.regions[0])
        self.nodes = [self.root]
        self.open: dict[str, int] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._end(("p",), ())
        elif tag in ENDS_OWN_KIND:
            self._end(ENDS_OWN_KIND[tag], ("ul", "ol", "dl", "table", "select"))
        inside = bool(self.open.get("article") or self.open.get("main"))
        node = Node(tag, self.at, self.at.region, self.at.out or _is_left_out(tag, attrs, inside))
        if not node.out:
            if region := _furniture(tag, attrs):
                node.region.inner.append(region)
                self.regions.append(region)
                node.region = region
            node.region.article |= tag in ("article", "main")
            node.region.title |= tag in ("h1", "main")
        self.at.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] = self.open.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,), ("table",) if tag in INLINE else ())

    def _end(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        """Close the nearest open element of ``tags``, looking no further than one of ``within``."""
        if not any(self.open.get(t) for t in tags):
            return
        node = self.at
        while node.tag not in tags:
            if node.tag in within or node.parent is None:
                return
            node = node.parent
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_data(self, data: str) -> None:
        if not self.at.out:
            self.at.children.append(data)
            if not self.open.get("a"):
                self.at.region.chars += len(data.strip())


def _leave_out_furniture(tree: _Tree) -> None:
    """Mark what stands in furniture as left out, but keep an element that holds the article, and look at the furniture inside it."""
    for region in reversed(tree.regions):  # inner ones stand after those around them
        region.all_chars = region.chars + sum(i.all_chars for i in region.inner)
        region.article |= any(i.article for i in region.inner if not i.discussion)
        region.title |= any(i.title for i in region.inner)
    page = tree.regions[0]
    page.kept, outside, todo = True, page.chars, page.inner
    while todo:
        region = max(todo, key=lambda i: (i.title or not i.discussion, i.article, i.all_chars))
        todo = [i for i in todo if i is not region]
        if region.discussion and outside and not region.title or region.notice and not (region.title or region.article):
            continue
        if region.article:
            region.kept = region.all_chars > outside
        else:
            region.kept = region.all_chars >= max(WRAPPER_SHARE * outside, 0 if region.title else ARTICLE_CHARS)
        if region.kept:
            outside += region.chars
            todo += region.inner
    for node in tree.nodes:
        node.out = node.out or not node.region.kept or node.parent is not None and node.parent.out


def _score(nodes: list[Node]) -> None:
    """Text and link lengths of every element, and the points that its paragraphs give it."""
    commas: dict[int, int] = {}
    for node in reversed(nodes):  # children stand after their parents
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
                commas[id(node)] = commas.get(id(node), 0) + child.count(",")
            elif not child.out:
                node.chars += child.chars
                node.linked += child.chars if child.tag == "a" else child.linked
                if child.tag in INLINE:
                    commas[id(node)] = commas.get(id(node), 0) + commas.get(id(child), 0)
    for node in nodes:
        if node.tag in PARAGRAPHS and not node.out and node.chars >= 25:
            points, up, share = 1 + commas.get(id(node), 0) + min(node.chars / 100, 3), node.parent, 1.0
            while up is not None and share >= 0.2:
                if up.tag not in INLINE:
                    up.points += points * share
                    share /= 2
                up = up.parent
    for node in nodes:
        node.points *= 1 - node.linked / node.chars if node.chars else 0


def _blocks(parts: list[Node | str]) -> Iterator[str]:
    line: list[str] = []
    todo: list[Node | str | None] = parts[::-1]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            line.append(item)
        elif item is None or item.tag not in INLINE:
            if text := _SPACE.sub(" ", "".join(line)).strip():
                yield text
            line = []
        if isinstance(item, Node) and not item.out:
            if item.tag == "br":
                line.append(" ")
            if item.tag not in INLINE:
                todo.append(None)
            todo += item.children[::-1]
    if text := _SPACE.sub(" ", "".join(line)).strip():
        yield text


def main_text(html: str) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _leave_out_furniture(tree)
    _score(tree.nodes)
    best = max(tree.nodes, key=lambda n: n.points)
    if best.points <= 0:  # no paragraph: whatever text stands outside furniture
        return "\n".join(_blocks([tree.root]))
    up = best
    while up is not None and up.tag not in ("article", "main"):
        up = up.parent
    if up is not None:  # the page itself says where the article is
        return "\n".join(_blocks([up]))
    if best.parent is None or best.tag == "body":
        return "\n".join(_blocks([best]))
    parts: list[Node | str] = []
    for loose, group in groupby(best.parent.children, lambda c: isinstance(c, str) or c.tag in INLINE and c is not best):
        if loose:  # text that stands in no element of its own, such as words around a link
            run = [c for c in group if isinstance(c, str) or not c.out]
            chars = sum(len(c.strip()) if isinstance(c, str) else c.chars for c in run)
            linked = sum(c.chars if c.tag == "a" else c.linked for c in run if not isinstance(c, str))
            parts += run if linked < 0.25 * chars else []
        else:
            parts += _article_parts(list(group), best)
    return "\n".join(_blocks(parts))


def _article_parts(siblings: list[Node], best: Node) -> Iterator[Node]:
    """The best container, and those beside it that score well or hold plain prose."""
    for child in siblings:
        if child.out:
            continue
        prose = child.tag in PARAGRAPHS or re.fullmatch(r"h[1-6]", child.tag)
        if child is best or child.points >= max(10, best.points * 0.2) or prose and child.linked < 0.25 * child.chars:
            yield child


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row, repeated or not; a null or empty page has an empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sources in text_slices(batches, "html"):
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(map(main_text, sources), pa.string())], ["page_id", "url", "text"])

    columns = F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html"
    return pages.select(*columns).mapInArrow(run, "page_id long, url string, text string")
