"""The text blocks of an HTML page and the elements that hold them.

Reads any markup in one pass: missing end tags are implied as browsers do,
stray ones are ignored, and a page that ends inside a tag or comment ends there.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

_TOKEN = re.compile(r"""
    <!--(?:-?>|.*?(?:--!?>|\Z))
  | <(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)
  | <[!?/][^>]*(?:>|\Z)""", re.S | re.X)
_LABEL = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr", "html",
          "li", "main", "menu", "nav", "ol", "option", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul"}
#: Elements that are an author's text inside an article, even where many articles quote the same.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dt", "dd", "td", "th", "tr", "figcaption"}
#: Start tags that end an open element: which ones, and the elements that they don't reach beyond.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}),
}
#: End tags of other elements than these don't reach beyond a table or cell.
TABLE_PARTS = {"table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"}

#: Elements that are never part of an article.
NOT_ARTICLE = {"head", "nav", "footer", "aside", "form", "noscript", "template", "button", "select", "object", "svg", "canvas", "audio", "video",
               "dialog", "menu", "search"}
#: Words in a class, id or role that say the same.
NOT_ARTICLE_LABELS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "sidebar", "complementary", "contentinfo", "footer",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "popup", "modal", "newsletter", "subscribe", "login", "search",
    "share", "sharing", "social", "related", "comment", "comments", "respond",
}
#: Labels that begin so speak of other elements, such as "has-sidebar".
ABOUT_OTHERS = {"has", "with", "without", "no"}


class Page(NamedTuple):
    """``blocks``: (text, index of its element); ``elements``: (index of the parent or -1, hash of the subtree; 0 for prose)."""

    blocks: list[tuple[str, int]]
    elements: list[tuple[int, int]]


def _is_labelled(attributes: str) -> bool:
    names = [[word.lower() for word in _WORD.findall(name)] for label in _LABEL.findall(attributes) for name in label.split()]
    return any(NOT_ARTICLE_LABELS.intersection(name) and name[0] not in ABOUT_OTHERS for name in names)


class _Tree:
    def __init__(self):
        self.parents, self.tags, self.items, self.hashes = [-1], ["page"], [[]], [0]
        self.blocks, self.inside = [], []
        self.open: list[tuple[str, int, bool, bool]] = [("page", 0, False, False)]
        self.names = Counter()
        self.text: list[str] = []

    def add(self, text: str) -> None:
        if text and not self.open[-1][2]:
            self.text.append(text)

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text:
                _, at, _, inside = self.open[-1]
                self.items[at].append(text)
                self.blocks.append((text, at))
                self.inside.append(inside)

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self.end_block()
            self._end_implied({"p"}, BLOCKS)
            if name in ENDED_BY:
                self._end_implied(*ENDED_BY[name])
        if name in VOID:
            self.add(" ")
            return
        _, at, skipped, inside = self.open[-1]
        skipped = skipped or name in NOT_ARTICLE or (name == "header" and not inside) \
            or (bool(attributes) and name not in ("html", "body", "main") and (name != "article" or inside) and _is_labelled(attributes))
        if name in BLOCKS and not skipped:
            self.parents.append(at)
            self.tags.append(name)
            self.items.append([])
            self.hashes.append(0)
            at = len(self.parents) - 1
        self.open.append((name, at, skipped, inside or name == "article"))
        self.names[name] += 1

    def _end_implied(self, ended: set[str], beyond: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ended:
                self._close(k)
                return
            if self.open[k][0] in beyond:
                return

    def end(self, name: str) -> None:
        if name in BLOCKS:
            self.end_block()
        if not self.names[name]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            here = self.open[k][0]
            if here == name:
                self._close(k)
                return
            if here in BLOCKS and (name not in BLOCKS or (here in TABLE_PARTS and name not in TABLE_PARTS)):
                return

    def _close(self, k: int) -> None:
        if any(entry[0] in BLOCKS for entry in self.open[k:]):
            self.end_block()
        for name, at, skipped, inside in reversed(self.open[k:]):
            self.names[name] -= 1
            if name in BLOCKS and not skipped:
                self._finish(at, inside and name in PROSE)
        del self.open[k:]

    def _finish(self, at: int, is_prose: bool) -> None:
        """Hash an element's tag, texts and subtrees, in order; without text it counts for nothing."""
        if self.items[at]:
            found = xxhash.xxh3_64_intdigest("\0".join([self.tags[at], *self.items[at]])) or 1
            self.items[self.parents[at]].append(f"\1{found:x}")
            self.hashes[at] = 0 if is_prose else found


def read_page(html: str) -> Page:
    """The text blocks of a page that may belong to its article, with their elements.

    Left out are elements that menus, headers, footers, forms, scripts and the
    like are made of, and those labelled so by class, id or role. If the page
    has ``article`` elements with text, only these count. White space in a block becomes one
    space; character references are decoded.
    """
    tree, at = _Tree(), 0
    while at < len(html):
        token = _TOKEN.search(html, at)
        tree.add(unescape(html[at:token.start() if token else len(html)]))
        if not token:
            break
        at = token.end()
        name = (token["name"] or "").lower()
        if token["end"]:
            tree.end(name)
        elif name in RAW:
            closed = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            at = closed.end() if closed else len(html)
        elif name:
            tree.start(name, token["attributes"])
    tree.end_block()
    tree._close(1)
    blocks = [b for b, inside in zip(tree.blocks, tree.inside, strict=True) if inside] or tree.blocks
    return Page(blocks, list(zip(tree.parents, tree.hashes, strict=True)))
