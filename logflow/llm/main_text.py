"""Main text of web pages by scoring the page tree.

Each paragraph gives points for its length and commas to the elements around it, fewer the further
out they are, and an element's points shrink with the share of its text that is links. The best
element marks the article: the whole article or main element around it is kept, if there is one, and
else the element with the headings, paragraphs and like elements beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.common import slices, texts_of

# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run inside a line of text; every other element starts a block of its own.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that never hold article text.
DROPPED = {
    "aside", "audio", "button", "canvas", "dialog", "footer", "head", "iframe", "input", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "video",
}
# Words in a class, id or role that mark menus, notices, adverts, sidebars and reader comments.
BOILERPLATE = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|discussion|disqus|footer|masthead|menu|modal"
    r"|nav\w*|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
# Words that mark reader comments, also as the id of an article's own section.
COMMENTS = re.compile(r"(?:^|[^a-z])(?:comments?|disqus|replies|respond)(?![a-z])")
# Elements that may stand in a page's head; any other one ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# Elements that pages mark their article with.
MARKED = ("article", "main")
# Blocks that belong to the text beside them, however short.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = HEADINGS | {"p"}
# A start tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select", "article", "section", "main", "div", "body"}


class Node:
    __slots__ = ("children", "doubt", "junk", "links", "marked", "parent", "score", "size", "tag", "title")

    def __init__(self, tag: str, parent: Node | None, junk: bool = False, doubt: str = ""):
        self.tag, self.parent, self.junk, self.doubt = tag, parent, junk, doubt
        self.marked, self.title = tag in MARKED, tag == "h1"
        self.children: list[Node | str] = []
        self.score, self.size, self.links = 0.0, 0, 0


class TreeBuilder(HTMLParser):
    """A page's tree; end tags that are missing or misplaced are mended as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.nodes: list[Node] = []

    def _close(self, tags: set[str], scopes: set[str]) -> None:
        node = self.at
        while node.parent is not None and node.tag not in scopes - tags:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.at.tag == "head" and tag not in IN_HEAD:
            self.at = self.at.parent or self.root
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._close({"p"}, SCOPES)
        if tag in CLOSES:
            self._close(CLOSES[tag], SCOPES)
        inside = self._inside_article()
        junk = tag in DROPPED or any(name == "hidden" for name, _ in attrs) or (tag == "header" and not inside)
        node = Node(tag, self.at, junk, "" if junk else self._doubt(tag, attrs, inside))
        self.nodes.append(node)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    @staticmethod
    def _doubt(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> str:
        """Why an element may be no part of the article: ``comments``, ``form`` or ``mark``; else empty."""
        if tag in MARKED or tag in HEADINGS:
            return ""
        values = {name: (value or "").lower() for name, value in attrs if name in ("class", "id", "role")}
        marks = " ".join(values.values())
        if marks and COMMENTS.search(marks):
            return "comments"
        if tag == "form":
            return "form"
        if inside:  # the sections of an article are named after what they say
            marks = " ".join(value for name, value in values.items() if name != "id")
        return "mark" if marks and BOILERPLATE.search(marks) else ""

    def settle(self) -> None:
        """Drop the doubtful elements, but for those that hold most of the page's text and so the article.

        Comments can be longer than what they comment on, so they need the page's title too, and a form
        needs a title or a marked article.
        """
        for node in reversed(self.nodes):  # children come after their parents
            node.size += sum(len(child) for child in node.children if isinstance(child, str))
            if not node.junk:
                node.parent.size += node.size
                node.parent.marked |= node.marked
                node.parent.title |= node.title
        total = self.root.size + sum(len(child) for child in self.root.children if isinstance(child, str))
        for node in self.nodes:
            if node.doubt:
                most = 2 * node.size >= total
                node.junk = not (most and (node.doubt == "mark" or node.title or (node.doubt == "form" and node.marked)))
            node.size = 0
        self.root.size = 0

    def _inside_article(self) -> bool:
        node = self.at
        while node is not None:
            if node.tag in MARKED:
                return True
            node = node.parent
        return False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.at.tag == tag:
            self.at = self.at.parent or self.root

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag not in INLINE else SCOPES | {"p"})

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)


def blocks_of(top: Node) -> list[tuple[Node, str, int]]:
    """(element, text, characters in links) of each block of text below an element, in page order."""
    out: list[tuple[Node, str, int]] = []
    text: list[str] = []
    links = 0

    def end(node: Node) -> None:
        nonlocal links
        if joined := " ".join("".join(text).split()):
            out.append((node, joined, links))
        text.clear()
        links = 0

    stack = [(top, 0, top, False)]
    while stack:
        node, at, block, linked = stack.pop()
        if at == len(node.children):
            if node is block:
                end(block)
            continue
        stack.append((node, at + 1, block, linked))
        child = node.children[at]
        if isinstance(child, str):
            text.append(child)
            links += len(child) * linked
        elif child.junk:
            continue
        elif child.tag == "br":
            text.append(" ")
        elif child.tag in INLINE:
            stack.append((child, 0, block, linked or child.tag == "a"))
        else:
            end(block)
            stack.append((child, 0, child, linked))
    return out


def main_text(html: str) -> str:
    """The article's blocks, one line each; empty if the page has no text."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.settle()
    blocks = blocks_of(builder.root)
    scored: dict[int, Node] = {}
    for node, text, links in blocks:
        points, share = (1 + text.count(",") + min(len(text) / 100, 3)) * (len(text) >= 25), 1.0
        holder = node.parent if node.parent is not None else node
        while holder is not None:
            holder.score += points * share
            holder.size += len(text)
            holder.links += links
            scored[id(holder)] = holder
            share, holder = share / 2, holder.parent
    if not scored:
        return ""

    def rank(node: Node) -> float:
        return (node.score + 25 * (node.tag in MARKED)) * (1 - node.links / max(1, node.size))

    best = around = max(scored.values(), key=rank)
    while around is not None and around.tag not in MARKED:
        around = around.parent
    best = around or best
    kept = {id(best)}
    if best.parent is not None and (best.tag not in MARKED or best.parent.tag in MARKED):
        kept |= {id(node) for node, text, links in blocks if node.parent is best.parent and node.tag in PROSE and 4 * links <= len(text)}
    for sibling in best.parent.children if best.parent is not None else []:
        alike = isinstance(sibling, Node) and (sibling.tag == best.tag or best.tag not in MARKED)
        if alike and id(sibling) in scored and rank(sibling) >= max(10.0, rank(best) / 5):
            kept.add(id(sibling))

    def inside(node: Node | None) -> bool:
        while node is not None and id(node) not in kept:
            node = node.parent
        return node is not None

    return "\n".join(text for node, text, _ in blocks if inside(node))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(html) for html in texts_of(batch.column("html"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars): the article of each page, without menus, notices, adverts, forms and comments.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by \\n. A null or empty page, or one without text, gives an empty text. Repeated rows give
    repeated results.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    id_type = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(_extract, f"id {id_type}, url string, text string")
    return out.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))
