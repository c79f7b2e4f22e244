"""Main text of web pages by composite text density.

A page is read into a light tree.  Parts that never belong to an article
(menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
styles, reader comments) are left out, unless such a name stands on a wrapper
around the article or most of the page's text.  Every remaining node gets a density:
its characters for each tag, lowered where much of its text is in links.  The
container whose children's densities sum highest is the core of the article.
The densities on the path from there to the body set a threshold: what stands
beside that path belongs to the article only if it is dense enough or between
two parts that are, and thin blocks of links go first, wherever they are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, a declaration, or a tag with its attributes; a tag left open at the end of the page counts as one.
# A quote opens a value right after = only, so that a stray one hides no text.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)""", re.S
)
NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
SPACE = re.compile(r"\s+")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}  # their content is no markup
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
LEFT_OUT = RAW | {
    "head", "nav", "footer", "aside", "button", "select", "dialog", "menu", "svg", "object", "canvas", "audio", "video",
}
COMMENTS = {"comment", "comments", "disqus"}
LEFT_OUT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "cookie", "cookies", "consent", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
    "complementary", "contentinfo", "search",
}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "br",
}
# An opening tag of the first kind ends an open element of the second, up to the named container.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
CONTAINERS = {"article", "main", "body", "div", "section", "td", "center", "form", "html", "#page"}  # may be the core of an article
LINK_BLOCKS = {"div", "section", "ul", "ol", "dl", "table", "td", "center"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "header"}
PARAGRAPH = 150  # characters outside links, from which a paragraph is no notice, advert or list of links
DENSE_PART = 0.25  # of the highest density on the path: sections of one article differ, menus and footers are far thinner
HOLDERS = {"article", "main", "body", "div", "section", "td", "th", "li", "blockquote", "table", "html"}


class Node:
    __slots__ = ("tag", "parent", "parts", "left_out", "names", "text", "prose", "chars", "tags", "link_chars", "link_tags", "density", "children_sum")

    def __init__(self, tag: str, parent: Node | None, left_out: bool = False):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.names: set[str] = set()  # what marks the node as something beside the article
        self.text = 0  # characters outside links
        self.prose = False  # whether it holds a long paragraph
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.children_sum = 0.0


def _is_left_out(tag: str, parent: Node) -> bool:
    if tag == "header":  # an article's own header holds its headline
        return all(node.tag not in ("article", "main") for node in (parent, *_around(parent)))
    return tag in LEFT_OUT


def _names(tag: str, attributes: str) -> set[str]:
    """The words that mark an element as something beside the article, or as a wrapper that holds such a thing."""
    if tag in ("html", "body", "article", "main"):
        return set()
    names = NAMING.findall(attributes) if "=" in attributes else ()
    found = {word for name in names for word in re.split(r"[^a-z]+", name.lower()) if word in LEFT_OUT_NAMES}
    return found | {tag} if tag == "form" else found


def _around(node: Node) -> Iterator[Node]:
    while node.parent is not None:
        node = node.parent
        yield node


def _leave_out_named(nodes: list[Node]) -> Node:
    """Leave out what is named as something beside the article, but no wrapper around the article or most of the text.

    Within an article, such a name alone does not decide: whole paragraphs of unlinked text stay.
    Returns the article element, the main element or the page, whichever marks the article.
    """
    for node in reversed(nodes):
        if not node.left_out and node.tag != "a":
            node.text += sum(len(part) - part.count(" ") for part in node.parts if isinstance(part, str))
            node.prose = node.prose or (node.tag == "p" and node.text >= PARAGRAPH)
            if node.parent is not None:
                node.parent.text += node.text
                node.parent.prose = node.parent.prose or node.prose
        else:
            node.text = 0
    whole = nodes[0].text
    # The largest article element, unless it is a mere teaser or a reader's comment; else the main element or the page.
    marked = [node for node in nodes if node.tag == "article" and 10 * node.text > whole and not any(up.names & COMMENTS for up in _around(node))]
    marked = marked or [node for node in nodes if node.tag == "main" and 10 * node.text > whole]
    core = max(marked, key=lambda node: node.text, default=nodes[0])
    wrappers = set(_around(core))
    for node in nodes:
        if node.names and node not in wrappers:
            least = 0.9 if node.names & COMMENTS else 0.5  # comments can be longer than the article above them
            prose = node.prose and not node.names & COMMENTS and core.tag == "article" and core in _around(node)
            node.left_out = node.left_out or not prose and (node.text <= least * core.text or core not in _around(node))
        node.left_out = node.left_out or (node.parent is not None and node.parent.left_out)
    return core


def read_page(html: str) -> list[Node]:
    """All nodes of the page's tree, parents first.  Unclosed and stray tags are allowed."""
    root = here = Node("#page", None)
    nodes, at, end = [root], 0, len(html)
    opened: Counter[str] = Counter()  # elements around ``here`` by tag, so that none is searched for in vain

    def leave(node: Node) -> Node:
        """Close all elements up to ``node``, and return the one around it."""
        last = here
        while last is not node.parent:
            opened[last.tag] -= 1
            last = last.parent
        return last

    while at < end:
        found = MARKUP.search(html, at)
        if found is None:
            here.parts.append(html[at:])
            break
        if found.start() > at:
            here.parts.append(html[at:found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            node = here if opened[tag] else root
            while node is not root and node.tag != tag and not (tag not in HOLDERS and node.tag in HOLDERS):
                node = node.parent
            if node.tag == tag:
                here = leave(node)
            continue
        if tag in BLOCKS and tag != "br":  # a block ends an open paragraph
            node = here if opened["p"] else root
            while node is not root and node.tag != "p" and node.tag not in HOLDERS:
                node = node.parent
            if node.tag == "p":
                here = leave(node)
        if tag in ENDS:
            closed, within = ENDS[tag]
            node = here if any(opened[x] for x in closed) else root
            while node is not root and node.tag not in closed and node.tag not in within:
                node = node.parent
            if node.tag in closed:
                here = leave(node)
        new = Node(tag, here, here.left_out or _is_left_out(tag, here))
        new.names = _names(tag, found[3])
        here.parts.append(new)
        nodes.append(new)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else end
        elif tag not in VOID and not found[3].endswith("/"):
            here = new
            opened[tag] += 1
    return nodes


def _density(c: int, t: int, lc: int, lt: int, linked: float) -> float:
    """Composite density of ``c`` characters in ``t`` tags, ``lc`` and ``lt`` of them in links."""
    t, out = max(t, 1), max(c - lc, 1)
    lc, lt = max(lc, 1), max(lt, 1)
    base = math.log(c * lc / out + linked * c + math.e)
    return c / t * max(math.log(max(c * t / (lc * lt), 1.0)), 0.0) / max(math.log(max(base, math.e)), 1.0)


def _measure(kept: list[Node]) -> None:
    """Characters, tags and densities of every node, children before parents."""
    own = []
    for node in kept:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.density = node.children_sum = 0.0
    for node in reversed(kept):
        own.append(sum(len(part) - part.count(" ") for part in node.parts if isinstance(part, str)))
        node.chars += own[-1]
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = next((node for node in kept if node.tag == "body"), kept[0])
    linked = body.link_chars / max(body.chars, 1)
    for node, chars in zip(reversed(kept), own, strict=True):
        if node.chars:
            node.density = _density(node.chars, node.tags, node.link_chars, node.link_tags, linked)
        if chars and node.tag in CONTAINERS:  # text without a paragraph of its own counts as one
            node.children_sum += _density(chars, 1, 0, 0, linked)
        if node.parent is not None:
            node.parent.children_sum += node.density


def _path(kept: list[Node]) -> tuple[list[Node], float]:
    """The core of the article and the nodes around it up to the body, and the density that other parts must reach."""
    _measure(kept)
    path = [max((node for node in kept if node.tag in CONTAINERS), key=lambda node: node.children_sum)]
    while path[-1].parent is not None and path[-1].tag != "body":
        path.append(path[-1].parent)
    return path, DENSE_PART * max(node.density for node in path)


def _article(nodes: list[Node]) -> Node:
    """The node that holds the article; everything below it that does not belong there is cut off or left out."""
    marked = _leave_out_named(nodes)
    if marked.tag == "article" and not marked.left_out:  # it says itself where it ends, so nothing outside counts
        marked.parent, within = None, {marked}
        for node in nodes:  # parents come first
            if node.parent in within:
                within.add(node)
        nodes = [node for node in nodes if node in within]
    kept = [node for node in nodes if not node.left_out]
    path, threshold = _path(kept)
    links = [node for node in kept if node.tag in LINK_BLOCKS and node.link_tags > 1 and 2 * node.link_chars > node.chars
             and node.density < threshold and node not in path]
    if links:  # they also thin out what is around them, so the rest is measured again
        for node in links:
            node.left_out = True
        for node in kept:
            node.left_out = node.left_out or (node.parent is not None and node.parent.left_out)
        path, threshold = _path([node for node in kept if not node.left_out])
    core = max((at for at, node in enumerate(path) if node.tag == "article"), default=0)  # an article says itself where it ends
    for inner, outer in zip(path[core:], path[core + 1:], strict=False):
        parts = outer.parts
        dense = [at for at, part in enumerate(parts) if part is inner or (
            isinstance(part, Node) and not part.left_out and part.density >= threshold)]
        first = dense[0]
        for at in range(first - 1, -1, -1):  # headings right above the text belong to it
            if isinstance(parts[at], Node) and parts[at].tag in HEADINGS:
                first = at
            elif isinstance(parts[at], Node) or parts[at].strip():
                break
        outer.parts = parts[first:dense[-1] + 1]
    return path[-1]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one on each line, white space collapsed.

    A null page, or one without an article, gives an empty text.
    """
    if not html:
        return ""
    nodes = read_page(html)
    blocks: list[list[str]] = [[]]
    stack: list[Node | str | None] = [_article(nodes)]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif not part.left_out:
            if part.tag in BLOCKS:
                blocks.append([])
                stack.append(None)
            stack.extend(reversed(part.parts))
    lines = (SPACE.sub(" ", unescape("".join(block))).strip() for block in blocks)
    return "\n".join(line for line in lines if line)


def with_main_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Replace ``html_col`` by ``out``, the page's main text (empty where there is none); other columns stay."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html) for html in batch], dtype=object)

    return pages.withColumn(html_col, extract(F.col(html_col))).withColumnRenamed(html_col, out)
