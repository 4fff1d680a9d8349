"""Main text of web pages by composite text density.

A page is read into a tree of its elements. An element's density is its
number of text characters per tag (tags that only format a line don't count),
adjusted for links: many linked characters
per unlinked one lower it, as in menus. The sum of its children's densities
says how much running text an element holds side by side; the element with the
largest sum is the core of the article. All of the article is taken: the
outermost article or main element around the core or, on pages without one,
the closest element that also holds the page's title. The lowest density on the
path from the core up to the body is the threshold that any other part of the
page must reach to be taken as well.

Elements that never hold article text (menus, scripts, notices and the like,
known by tag, role or class name) are left out before densities are computed,
and so is the site's own header.
Class names and forms are only hints, as wrappers of whole pages have them too:
an element that holds the article, its title or most of the page's text stays.
White space inside a block becomes one space, and blocks are joined by newlines.
A page without text, an empty page and NULL give ''.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.session import ship_package

# Elements without content, so without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never article text.
SKIP_TAGS = set(
    "aside button datalist dialog footer head iframe input menu nav noscript object script select style svg "
    "template textarea".split()
)
SKIP_ROLES = set("alert banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
# Words of class names and ids that hint at the same.
SKIP_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo promotion promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Those of them that hold readers' texts, which can be longer than the article.
REPLIES = {"comment", "comments", "disqus"}
# Elements that flow inside a line; any other one starts a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
# What a start tag ends when it is still open.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "body": {"head"},
}
SCOPES = {"ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "select"}
NAME_WORDS = re.compile(r"[a-z]+")
SPACE = re.compile(r"[ \t\n\r\f\v]+")


class Node:
    """An element: its parts in order (texts and elements), and its counts."""

    __slots__ = (
        "tag", "parts", "parent", "skip", "hint", "article", "chars", "tags", "linked", "links", "density", "total",
    )

    def __init__(self, tag: str, parent: Node | None, skip: bool = False):
        self.tag, self.parent, self.skip = tag, parent, skip
        self.hint = 0
        self.article = tag in ("article", "main")
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.linked = self.links = 0
        self.density = self.total = 0.0


class PageTree(HTMLParser):
    """Builds the tree of a page, mending the tags that pages leave open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)
        self.feed(html)
        self.close()
        skip_site_headers(self.root)
        skip_hinted(self.root)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self._end({"head"}, set())
            return
        if tag not in INLINE and tag not in VOID:
            self._end({"p"}, SCOPES | {"article", "div", "section", "td"})
        if tag in CLOSES:
            self._end(CLOSES[tag], SCOPES)
        node = Node(tag, self.at, self._skipped(tag, attrs))
        node.article |= ("role", "main") in attrs
        node.hint = self._hint(tag, attrs)
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "body"):
            return
        self._end({tag}, set() if tag not in INLINE and tag != "p" else SCOPES | {"p", "div", "article"} - {tag})

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)

    def _end(self, tags: set[str], stops: set[str]) -> None:
        """Close the nearest open element of ``tags``, looking no further up than ``stops``."""
        node = self.at
        while node.parent is not None:
            if node.tag in tags:
                self.at = node.parent
                return
            if node.tag in stops:
                return
            node = node.parent

    @staticmethod
    def _skipped(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIP_TAGS:
            return True
        for name, value in attrs:
            value = (value or "").lower()
            if name == "role" and value in SKIP_ROLES:
                return True
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
        return False

    @staticmethod
    def _hint(tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """How much speaks against an element: 2 for a name that says just that, 1 for a part of a name or a form."""
        if tag == "article":
            return 0
        hint = int(tag == "form" or ("role", "form") in attrs)
        for name, value in attrs:
            if name in ("class", "id") and value:
                words = SKIP_NAMES.intersection(NAME_WORDS.findall(value.lower()))
                if words:
                    hint = max(hint, 1 + (bool(words & REPLIES) or not words.isdisjoint(value.lower().split())))
        return hint


def _preorder(root: Node) -> list[Node]:
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack.extend(p for p in reversed(node.parts) if isinstance(p, Node) and not p.skip)
    return nodes


def skip_site_headers(root: Node) -> None:
    """Skips each header of the site: one outside any article or section that has no paragraph beside it."""
    for node in _preorder(root):
        if node.tag == "header" and not any(a.article or a.tag == "section" for a in _ancestors(node)):
            beside = [p for p in node.parent.parts if isinstance(p, Node) and p.tag == "p"]
            node.skip = node.parent is root or not beside


def skip_hinted(root: Node) -> None:
    """Skips the elements with hints that hold neither the article nor its title nor most of the unlinked text."""
    nodes = _preorder(root)
    if not any(n.hint for n in nodes):
        return
    for node in reversed(nodes):
        if node.tag != "a":
            node.chars = sum(len(p.strip()) if isinstance(p, str) else p.chars for p in node.parts)
    articles = [n for n in nodes if n.article]
    held = {n for n in articles if n.tag != "article"}
    if articles:
        held.add(max(articles, key=lambda n: n.chars))
    holders: set[Node] = set()
    title = next((n for n in nodes if n.tag == "h1" and any(a in held for a in _ancestors(n))), None)
    for node in held | ({title} if title else set()):
        holders.update((node, *_ancestors(node)))
    for node in nodes:
        most = 2 * node.chars > root.chars and not (articles and node.hint == 2)
        node.skip = node.hint > 0 and not most and node not in holders


def _ancestors(node: Node) -> Iterator[Node]:
    while node.parent is not None:
        node = node.parent
        yield node


def measure(nodes: list[Node]) -> None:
    """Sets every node's link-adjusted density and the sum over its children."""
    for node in reversed(nodes):
        inside = [p for p in node.parts if isinstance(p, Node) and not p.skip]
        own = sum(len(SPACE.sub(" ", p).strip()) for p in node.parts if isinstance(p, str))
        node.chars = own + sum(c.chars for c in inside)
        node.tags = sum(c.tags + (c.tag not in INLINE or c.tag == "a") for c in inside)
        node.linked = node.chars if node.tag == "a" else sum(c.linked for c in inside)
        node.links = sum(c.links + (c.tag == "a") for c in inside)
    body = nodes[0]
    share = body.linked / body.chars if body.chars else 0.0
    for node in reversed(nodes):
        if node.chars:
            tags, linked, links = max(node.tags, 1), max(node.linked, 1), max(node.links, 1)
            base = math.log(node.chars / max(node.chars - node.linked, 1) * node.linked + share * node.chars + math.e)
            adjust = math.log(max(node.chars / linked * tags / links, 1.0) + 1e-9) / max(math.log(base), 1.0)
            node.density = node.chars / tags * max(adjust, 0.0)
        inside = [p for p in node.parts if isinstance(p, Node) and not p.skip]
        node.total = sum(c.total if c.tag in INLINE else c.density for c in inside)


def _whole_article(path: list[Node], nodes: list[Node]) -> Node:
    """The element on the path from the densest subtree up to the body that holds all of the article."""
    for node in reversed(path):
        if node.article:
            return node
    titled = set()
    for node in nodes:
        if node.tag == "h1":
            while node is not None:
                titled.add(id(node))
                node = node.parent
    for node in path:
        if id(node) in titled:
            return node if 4 * node.linked <= node.chars else path[0]  # many links: it holds menus as well
    return path[0]


def content_roots(nodes: list[Node]) -> set[int]:
    """ids() of the elements taken as content: the whole article, then others above its path's threshold."""
    best = max(reversed(nodes), key=lambda n: n.total * (n.tag not in INLINE))  # the innermost of equals
    if not best.total:  # text without any block inside
        best = nodes[0]
    path, node = [], best
    while node is not None:
        path.append(node)
        node = node.parent
    threshold = min(n.density for n in path)
    above = {id(n) for n in path}
    whole = _whole_article(path, nodes)
    chosen = {id(whole)}
    stack = [p for n in path[path.index(whole) + 1 :] for p in n.parts if isinstance(p, Node) and not p.skip and id(p) not in above]
    chosen.update(id(n) for n in stack if n.density >= threshold and n.density > 0)
    return chosen


def main_text(html: str | None) -> str:
    """The article text of one page."""
    if not html:
        return ""
    nodes = _preorder(PageTree(html).root)
    measure(nodes)
    chosen = content_roots(nodes)
    blocks: list[list[str]] = [[]]
    stack: list[tuple[Node | str | None, bool]] = [(nodes[0], False)]
    while stack:
        part, inside = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            if inside:
                blocks[-1].append(part)
        elif not part.skip:
            inside = inside or id(part) in chosen
            line = part.tag in INLINE
            if not line:
                blocks.append([])
                stack.append((None, inside))
            stack.extend((p, inside) for p in reversed(part.parts))
    lines = (SPACE.sub(" ", "".join(b)).strip(" ") for b in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(html: Column) -> Column:
    """The article text of a column of web pages."""

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return text(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every web page."""
    ship_package(spark)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
